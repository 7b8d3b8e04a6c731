"""Load job: populate the warehouse from a clean export or directly from a raw extract."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardhouse.analytics import views
from wardhouse.checks import CheckReport
from wardhouse.cleaning.records import build_clean_table, deduplicate_and_assign_ids
from wardhouse.domain import VolumeExpectations
from wardhouse.plans.clean import CLEAN_TABLE
from wardhouse.schema import FACT_TABLE, LONG, TEXT, columns
from wardhouse.session import create_small_dataframe, run_concurrently
from wardhouse.sources.inputs import Extract, LineCounts, read_export, read_extract
from wardhouse.sources.outputs import OutputFolder
from wardhouse.sources.storage import scratch_scope
from wardhouse.warehouse import constraints, integrity
from wardhouse.warehouse.load import Load
from wardhouse.warehouse.star import Warehouse

_SUMMARY_SCHEMA = columns(
    table_name=TEXT,
    rows_attempted=LONG,
    rows_rejected=LONG,
    rows_inserted=LONG,
    detail=TEXT,
    rows_after=LONG,
)


@dataclass(frozen=True)
class LoadResult:
    fact_rows: int
    summary: DataFrame
    rejected: DataFrame
    checks: CheckReport
    line_counts: LineCounts | None


def load(
    source: str,
    warehouse: Warehouse,
    outputs: OutputFolder,
    expected: VolumeExpectations = VolumeExpectations(),
    raw_extract: Extract | None = None,
) -> LoadResult:
    """Load the clean export at ``source``, publish the views, and write the rejected rows, check results and summary.

    Rows that violate a constraint are quarantined without failing the load. The load is idempotent: rerunning or
    resuming it inserts only missing rows. Call ``checks.require_pass()`` to raise on a failed check. If
    ``raw_extract``, the extract the export was built from, is given, the report also includes its line counts.
    """
    spark = warehouse.spark
    with scratch_scope(spark):
        export_df = read_export(spark, source)
        table_loads, rejected_df = run_concurrently(
            spark,
            [
                Load(warehouse, export_df, source).run,
                lambda: outputs.parquet(
                    "rejected_records", constraints.rejected_rows(export_df)
                ),
            ],
        )
    star = warehouse.snapshot()
    checks, row_counts, _ = run_concurrently(
        spark,
        [
            lambda: integrity.validate_warehouse(star, outputs, expected),
            star.row_counts,
            lambda: views.publish_all_views(star),
        ],
    )
    summary_rows = [
        (*table_load, row_counts[table_load.table_name]) for table_load in table_loads
    ]
    summary_df = outputs.csv(
        "load_summary", create_small_dataframe(spark, summary_rows, _SUMMARY_SCHEMA)
    )
    sections = (raw_extract.report_sections if raw_extract else {}) | {
        "Tables": summary_df,
        checks.tally: checks.results,
    }
    outputs.markdown("report.md", f"Load of {source}", sections)
    return LoadResult(
        row_counts[FACT_TABLE],
        summary_df,
        rejected_df,
        checks,
        raw_extract.line_counts if raw_extract else None,
    )


def build(
    source: str,
    warehouse: Warehouse,
    outputs: OutputFolder,
    expected: VolumeExpectations = VolumeExpectations(),
) -> LoadResult:
    """Clean and load the raw extract at ``source`` in a single run, quarantining invalid rows instead of failing."""
    with scratch_scope(warehouse.spark):
        extract = read_extract(source, outputs)
        outputs.parquet(
            CLEAN_TABLE, build_clean_table(deduplicate_and_assign_ids(extract.rows))
        )
    return load(outputs.path_of(CLEAN_TABLE), warehouse, outputs, expected, extract)
