"""Predefined queries that run the streaming jobs. Each takes a SparkSession and a data directory.

Each query replays the directory's feed in several micro-batches, then reads the result from the job's tables.
"""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardhouse.analytics.totals import measure_as_double, join_calendar_attributes
from wardhouse.cleaning.thresholds import MissingThresholdsError
from wardhouse.schema import CONDITION, FACT_TABLE, INSURER, VISIT_KEY_FIELDS
from wardhouse.sources.inputs import FEED_TABLE, table_path
from wardhouse.sources.storage import new_scratch_dir
from wardhouse.sources.table import COMMIT_COLUMN
from wardhouse.streaming.feed import replay_feed
from wardhouse.streaming.intake import Deduplicator, DimensionValidator, WarehouseLoader
from wardhouse.streaming.monitors import (
    AmendmentMonitor,
    Monitor,
    MonthlyKpis,
    QualityMonitor,
)
from wardhouse.warehouse.star import Star, create_scratch_warehouse


def _replay_feed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_feed(spark, table_path(data_dir, FEED_TABLE))


def _run_monitor(
    monitor_cls: type[Monitor], spark: SparkSession, data_dir: str
) -> DataFrame:
    monitor = monitor_cls(spark, new_scratch_dir(spark, "monitor"))
    monitor.catch_up(_replay_feed_table(spark, data_dir))
    return monitor.current()


def stream_dedup_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct feed record once, no matter how often or how late it is resent."""
    job = Deduplicator(spark, new_scratch_dir(spark, "deduplicator"))
    job.catch_up(_replay_feed_table(spark, data_dir))
    return job.records.read()


def stream_reject_unmapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed messages rejected because a category has no match in the dimension tables."""
    job = DimensionValidator(
        spark, new_scratch_dir(spark, "gate"), Star.of_folder(spark, data_dir)
    )
    job.catch_up(_replay_feed_table(spark, data_dir))
    return job.rejected.read().select(
        "source_row", "batch_no", "received_at", "unmapped_fields", "reject_reason"
    )


def stream_load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into a copy of the warehouse and return the new facts joined to the updated dimensions.

    Nothing is loaded if the warehouse has no existing facts to derive banding thresholds from.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    with suppress(MissingThresholdsError):
        WarehouseLoader(spark, new_scratch_dir(spark, "loader"), warehouse).catch_up(
            _replay_feed_table(spark, data_dir)
        )
    star = warehouse.snapshot()
    fact_table = warehouse.table(FACT_TABLE)
    new_facts_df = join_calendar_attributes(
        fact_table.history().filter(col(COMMIT_COLUMN) != fact_table.commits()[0]),
        star,
        "full_date",
    )
    for dimension in (CONDITION, INSURER):
        new_facts_df = new_facts_df.join(star.lookup(dimension.table), dimension.key)
    return new_facts_df.select(
        "admission_id",
        col("full_date").alias("admission_date"),
        "patient_name",
        "hospital_name",
        "condition_name",
        "provider_name",
        measure_as_double("billing_amount"),
        "stay_duration_days",
        "billing_range",
        "is_long_stay",
    )


def stream_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly dashboard KPIs after processing the whole feed, including late data."""
    return _run_monitor(MonthlyKpis, spark, data_dir)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's data quality metrics for each day on which messages were received."""
    return _run_monitor(QualityMonitor, spark, data_dir)


def stream_near_duplicate_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the admissions that were resent with changed values, with their first and latest versions."""
    return _run_monitor(AmendmentMonitor, spark, data_dir).drop(*VISIT_KEY_FIELDS)
