"""A month-partitioned copy of the fact table for date filters, and an incrementally updated monthly summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from wardhouse.functions.dates import format_year_month, date_to_year_month
from wardhouse.functions.numbers import null_to_false
from wardhouse.operators.groups import rebalance_groups
from wardhouse.operators.summaries import min_max_filter
from wardhouse.schema import (
    CALENDAR_TABLE,
    DOUBLE,
    BOOLEAN,
    INT,
    LONG,
    MONEY,
    TEXT,
    columns,
)
from wardhouse.sources.outputs import OutputFolder
from wardhouse.sources.table import COMMIT_COLUMN, Table
from wardhouse.warehouse.facts import select_new_admissions
from wardhouse.warehouse.star import Star

UNKNOWN_MONTH = "unknown"

# A partition with more rows than this may be split across multiple files.
_ROWS_PER_FILE = 50_000

_MEASURE_TYPES = {
    "billing_amount": MONEY,
    "stay_duration_days": INT,
    "abnormal_test_flag": BOOLEAN,
    "is_billing_negative": BOOLEAN,
}
_LEDGER_SCHEMA = columns(admission_id=LONG, year_month=TEXT, **_MEASURE_TYPES)
_SUMMARY_SCHEMA = columns(
    year_month=TEXT,
    admission_count=LONG,
    added_count=LONG,
    abnormal_count=LONG,
    total_billing=DecimalType(32, 2),
    stay_days=LONG,
)


def _months(star: Star) -> DataFrame:
    year_month = format_year_month(col("year"), col("month")).alias("year_month")
    return star.lookup(CALENDAR_TABLE).select(
        col("date_id").alias("admission_date_id"), year_month
    )


def write_monthly_partitions(
    star: Star, output_folder: OutputFolder, *months: str
) -> DataFrame:
    """Write the fact table partitioned by admission ``year_month``, or overwrite only the given months.

    Rebalancing keeps the file count per partition low while still spreading large months across multiple tasks.
    """
    fact_df = star.fact.join(_months(star), "admission_date_id", "left").fillna(
        {"year_month": UNKNOWN_MONTH}
    )
    if months:
        fact_df = fact_df.filter(col("year_month").isin(*months))
    rebalanced_df = rebalance_groups(
        fact_df, "year_month", "admission_id", _ROWS_PER_FILE
    )
    return output_folder.partitions(
        rebalanced_df.select(*star.fact.columns, "year_month"), "year_month"
    )


def summarize_partitions(partitioned_df: DataFrame) -> DataFrame:
    """Return summary statistics for each monthly partition."""
    return partitioned_df.groupBy("year_month").agg(
        count("*").alias("admission_count"),
        F.min("admission_id").alias("min_admission_id"),
        F.max("admission_id").alias("max_admission_id"),
        count_distinct("hospital_name").alias("hospital_count"),
        F.sum("billing_amount").cast(DOUBLE).alias("total_billing"),
    )


def _aggregate_by_month(admissions_df: DataFrame, added: bool) -> DataFrame:
    charge = when(~null_to_false(col("is_billing_negative")), col("billing_amount"))
    return admissions_df.groupBy("year_month").agg(
        count("*").alias("admission_count"),
        count_if(lit(added)).alias("added_count"),
        count_if("abnormal_test_flag").alias("abnormal_count"),
        zeroifnull(F.sum(charge)).alias("total_billing"),
        F.sum("stay_duration_days").alias("stay_days"),
    )


class MonthlySummary:
    """Monthly totals updated incrementally from new exports, without re-aggregating the fact table.

    New admissions are first written to a ledger table to prevent double counting. Each ledger commit is then
    applied only to the affected months. If a refresh fails between the two steps, the next one catches up.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._months = Table(spark, f"{path}/months", _SUMMARY_SCHEMA).create()
        self._ledger = Table(spark, f"{path}/added_admissions", _LEDGER_SCHEMA).create()

    def read(self) -> DataFrame:
        return self._months.latest(["year_month"])

    def counted_ids(self, star: Star, export_df: DataFrame) -> DataFrame:
        """Return already counted ids in the export's id range. The range filter is pushed down to the scans."""
        counted_ids_df = star.fact.select("admission_id").union(
            self._ledger.read().select("admission_id")
        )
        return counted_ids_df.filter(min_max_filter(export_df, "admission_id"))

    def refresh(self, star: Star, export_df: DataFrame) -> None:
        """Apply an export before it is loaded into the star schema. The first refresh also backfills existing facts."""
        if not self._months.commits():
            self._months.append(
                _aggregate_by_month(
                    star.fact.join(_months(star), "admission_date_id"), added=False
                ),
                "facts",
            )

        new_admissions_df = select_new_admissions(
            export_df, self.counted_ids(star, export_df)
        )
        self._ledger.insert(
            new_admissions_df.withColumn(
                "year_month", date_to_year_month(col("date_of_admission"))
            ),
            "export",
        )
        for commit in self._ledger.commits():
            if not self._months.has(commit):
                self._add(commit)

    def _add(self, commit: str) -> None:
        increment_df = _aggregate_by_month(
            self._ledger.history().filter(col(COMMIT_COLUMN) == commit), added=True
        )
        combined_df = (
            self.read()
            .withColumn("gained", lit(False))
            .unionByName(increment_df.withColumn("gained", lit(True)))
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in increment_df.drop("year_month").columns
        ]
        updated_df = (
            combined_df.groupBy("year_month")
            .agg(*sum_exprs, F.max("gained").alias("gained"))
            .filter("gained")
        )
        self._months.append(updated_df, commit)
