"""Read access to the star schema as DataFrames, and the warehouse tables that store it."""

from collections.abc import Callable, Iterable, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from wardhouse.operators.summaries import union_all
from wardhouse.schema import CALENDAR_TABLE, FACT_TABLE, STAR_SCHEMAS, WAREHOUSE_SCHEMAS
from wardhouse.session import run_concurrently
from wardhouse.sources import storage
from wardhouse.sources.inputs import read_table
from wardhouse.sources.table import Table
from wardhouse.warehouse import catalog

# On-disk size limit, roughly a hundred times the size of a date dimension spanning several decades.
_MAX_BROADCAST_BYTES = 32 * 2**20

_DATABASES_DIR = "_databases"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small on disk; otherwise rely on a shuffle join that splits skewed keys.

    Shuffling on a low-cardinality join key causes heavy skew, so this ignores the session's broadcast threshold.
    """
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return broadcast(df) if size_bytes <= _MAX_BROADCAST_BYTES else df


class Star:
    """A snapshot of the star schema. Each table's files are listed once, so all queries see the same rows.

    ``summaries`` are materialized aggregates of this snapshot's facts, which let some queries avoid a fact table scan.
    """

    def __init__(
        self,
        table_reader: Callable[[str], DataFrame],
        summaries: Sequence[DataFrame] = (),
    ):
        self.table = cache(table_reader)
        self.summaries = summaries

    @classmethod
    def of_folder(cls, spark: SparkSession, data_dir: str) -> "Star":
        return cls(partial(read_table, spark, data_dir))

    @property
    def fact(self) -> DataFrame:
        return self.table(FACT_TABLE)

    @property
    def calendar(self) -> DataFrame:
        return self.table(CALENDAR_TABLE)

    def lookup(self, name: str) -> DataFrame:
        """Return a dimension table for joining, with a broadcast hint if it is small."""
        return broadcast_if_small(self.table(name))

    def row_counts(self) -> dict[str, int]:
        """Return the row counts of the fact table and each dimension, using Parquet metadata."""
        table_names_df = union_all(
            self.table(name).select(lit(name).alias("table")) for name in STAR_SCHEMAS
        )
        return dict.fromkeys(STAR_SCHEMAS, 0) | dict(
            table_names_df.groupBy("table").count().collect()
        )


class Warehouse:
    """A directory of append-only tables: the fact table, its six dimensions and the audit trail."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def table(self, name: str) -> Table:
        """Return the named table. Fact files are sorted by admission date to enable data skipping on date filters."""
        sort_columns = (
            ["admission_date_id", "admission_id"] if name == FACT_TABLE else []
        )
        return Table(
            self.spark, f"{self.path}/{name}", WAREHOUSE_SCHEMAS[name], sort_columns
        )

    def create(self) -> "Warehouse":
        """Create any missing tables."""
        for name in WAREHOUSE_SCHEMAS:
            self.table(name).create()
        return self

    def copy_from(
        self, source: Star, table_names: Iterable[str] = tuple(WAREHOUSE_SCHEMAS)
    ) -> "Warehouse":
        """Seed the given tables from ``source``. Idempotent: tables that already have commits are skipped."""
        empty_tables = [name for name in table_names if not self.table(name).commits()]
        run_concurrently(
            self.spark,
            [
                partial(self.table(name).append, source.table(name), "copy")
                for name in empty_tables
            ],
        )
        return self.create()

    def snapshot(self) -> Star:
        """Return a snapshot of the currently committed data.

        Tables are listed in reverse load order, which preserves referential integrity even during a concurrent load.
        """
        return Star(
            {
                name: self.table(name).read() for name in reversed(WAREHOUSE_SCHEMAS)
            }.__getitem__
        )

    def register(self, database: str) -> None:
        """Register the tables and five views in the catalog for all sessions, and record the database for refreshes."""
        database_dir = f"{self.path}/{_DATABASES_DIR}/{database}"
        catalog.register(
            self.spark,
            database,
            database_dir,
            {name: self.table(name) for name in WAREHOUSE_SCHEMAS},
        )
        storage.make_dir(self.spark, database_dir)

    def announce(self) -> None:
        """Refresh each existing catalog database registered for this warehouse to expose the latest commits."""
        for database in storage.entries(self.spark, f"{self.path}/{_DATABASES_DIR}"):
            if self.spark.catalog.databaseExists(database):
                self.register(database)


def create_scratch_warehouse(
    spark: SparkSession,
    data_dir: str,
    table_names: Iterable[str] = tuple(WAREHOUSE_SCHEMAS),
) -> Warehouse:
    """Create a warehouse in a scratch directory, seeded with the given tables from ``data_dir``."""
    warehouse = Warehouse(spark, storage.new_scratch_dir(spark, "warehouse"))
    return warehouse.copy_from(Star.of_folder(spark, data_dir), table_names)
