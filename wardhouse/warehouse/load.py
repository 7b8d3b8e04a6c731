"""Insert-only load of a single export into the warehouse."""

from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from wardhouse.schema import FACT_TABLE
from wardhouse.session import run_concurrently
from wardhouse.sources.storage import scratch_scope, unique_name
from wardhouse.warehouse import audit, constraints, dimensions, facts
from wardhouse.warehouse.dimensions import TableLoadResult
from wardhouse.warehouse.star import Warehouse


class Load:
    """Load an export into the warehouse: dimensions first, then facts, then audit rows.

    Each step commits independently and inserts only missing rows, so an interrupted load is safe to rerun.
    If ids may differ between attempts, pass the same ``label`` to every attempt as an idempotency key; facts
    and audit rows are then committed only by the first attempt to reach each step.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        export: DataFrame,
        source_name: str,
        label: str | None = None,
    ):
        self.warehouse = warehouse.create()
        self.export = export
        self.source_name = source_name
        self.label = label or unique_name("load")

    @cached_property
    def _extent(self) -> Row:
        return self.export.agg(
            *dimensions.day_span(),
            F.min("admission_id").alias("lowest_id"),
            F.max("admission_id").alias("highest_id"),
            count_if(constraints.is_loadable()).alias("loadable"),
            count("*").alias("rows"),
        ).first()

    @property
    def highest_id(self) -> int | None:
        return self._extent.highest_id

    def extend_dimensions(self) -> list[TableLoadResult]:
        """Insert missing dates and category values, including those from rows the fact load will reject."""
        calendar_result, category_results = run_concurrently(
            self.warehouse.spark,
            [
                lambda: dimensions.extend_calendar(
                    self.warehouse, self._extent.first_day, self._extent.last_day
                ),
                lambda: dimensions.extend_categories(self.warehouse, self.export),
            ],
        )
        return [calendar_result, *category_results]

    def nearby_facts(self) -> DataFrame:
        """Return stored facts in the export's id range. Predicate pushdown skips most data outside the range."""
        in_range = col("admission_id").between(
            self._extent.lowest_id, self._extent.highest_id
        )
        return self.warehouse.table(FACT_TABLE).read().filter(in_range)

    def new_facts(self) -> DataFrame:
        return facts.build_fact_rows(
            facts.select_new_admissions(self.export, self.nearby_facts()),
            self.warehouse.snapshot(),
        )

    def insert_facts(self) -> TableLoadResult:
        table = self.warehouse.table(FACT_TABLE)
        rows_inserted = (
            0 if table.has(self.label) else table.insert(self.new_facts(), self.label)
        )
        return TableLoadResult(
            FACT_TABLE,
            self._extent.loadable,
            self._extent.rows - self._extent.loadable,
            rows_inserted,
        )

    def run(self) -> list[TableLoadResult]:
        with scratch_scope(self.warehouse.spark):
            results = [*self.extend_dimensions(), self.insert_facts()]
            audit.record_load(self.warehouse, results, self.source_name, self.label)
        self.warehouse.announce()
        return results
