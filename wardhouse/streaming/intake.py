"""Streaming ingestion jobs that deduplicate admissions, validate them, or load them into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from wardhouse.cleaning import rules
from wardhouse.cleaning.thresholds import FrozenThresholds, MissingThresholdsError
from wardhouse.functions.text import concat_matching_names
from wardhouse.operators.ordering import (
    number_by_partition_offset,
    with_partition_offsets,
)
from wardhouse.schema import (
    CLEAN_TYPES,
    DIMENSIONS,
    ENVELOPE_TYPES,
    FACT_TABLE,
    FIELD_TYPES,
    LONG,
    TEXT,
    columns,
)
from wardhouse.session import run_concurrently
from wardhouse.sources.storage import materialize
from wardhouse.sources.table import Table
from wardhouse.streaming.feed import with_message_dedup_key, with_record_dedup_key
from wardhouse.streaming.job import StreamJob
from wardhouse.warehouse import constraints, facts
from wardhouse.warehouse.load import Load
from wardhouse.warehouse.star import Star, Warehouse

_MESSAGE_TYPES = ENVELOPE_TYPES | FIELD_TYPES
_ACCEPTED_SCHEMA = columns(
    **_MESSAGE_TYPES, **{dimension.key: LONG for dimension in DIMENSIONS}
)
_REJECTED_SCHEMA = columns(**_MESSAGE_TYPES, unmapped_fields=TEXT, reject_reason=TEXT)
_CLEAN_TYPES_WITHOUT_ID = {
    name: dtype for name, dtype in CLEAN_TYPES.items() if name != "admission_id"
}
_QUARANTINE_SCHEMA = columns(**_CLEAN_TYPES_WITHOUT_ID, reject_reason=TEXT)


class Deduplicator(StreamJob):
    """Appends each distinct record to ``records`` exactly once, no matter how often or how late it is resent."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.records = Table(spark, f"{path}/records", columns(**FIELD_TYPES)).create()

    def transform(self, feed_df: DataFrame) -> DataFrame:
        return with_record_dedup_key(feed_df)

    def store(self, new_df: DataFrame, label: str) -> None:
        self.records.append_once(new_df, label)


class DimensionValidator(StreamJob):
    """Routes each message to ``accepted``, with its five dimension keys, or to ``rejected``.

    The dimensions are never extended, so an unknown category is detected immediately.
    """

    def __init__(self, spark: SparkSession, path: str, star: Star):
        super().__init__(spark, path)
        self.star = star
        self.accepted = Table(spark, f"{path}/accepted", _ACCEPTED_SCHEMA).create()
        self.rejected = Table(spark, f"{path}/rejected", _REJECTED_SCHEMA).create()

    def transform(self, feed_df: DataFrame) -> DataFrame:
        return rules.normalize_text(
            with_message_dedup_key(feed_df),
            [dimension.field for dimension in DIMENSIONS],
        )

    def store(self, new_df: DataFrame, label: str) -> None:
        unmapped_fields = concat_matching_names(
            {dimension.field: isnull(dimension.key) for dimension in DIMENSIONS}
        )
        messages_df = facts.with_category_keys(new_df, self.star).withColumn(
            "unmapped_fields", unmapped_fields
        )
        is_mapped = col("unmapped_fields") == ""
        rejected_df = messages_df.filter(~is_mapped).withColumn(
            "reject_reason", lit(facts.UNMAPPED_KEY_REASON)
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.accepted.append_once(messages_df.filter(is_mapped), label),
                lambda: self.rejected.append_once(rejected_df, label),
            ],
        )


class WarehouseLoader(StreamJob):
    """Cleans and loads each distinct record into a warehouse, routing constraint violations to ``quarantine``.

    Banding thresholds are frozen from the existing facts on the first start, so the job fails to start before an
    initial load. IDs continue from the highest existing one, so no other load may run concurrently.
    """

    def __init__(self, spark: SparkSession, path: str, warehouse: Warehouse):
        super().__init__(spark, path)
        self.warehouse = warehouse.create()
        self.thresholds = FrozenThresholds(spark, f"{path}/thresholds")
        self.quarantine = Table(
            spark, f"{path}/quarantine", _QUARANTINE_SCHEMA
        ).create()
        self._last_id = 0

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        facts_df = self.warehouse.table(FACT_TABLE).read()
        if not self.thresholds.freeze(facts_df).is_complete:
            raise MissingThresholdsError(
                f"{self.warehouse.path} has no facts to take thresholds from; load an export first"
            )
        self._last_id = facts_df.agg(F.max("admission_id")).first()[0] or 0
        return super().start(feed_df, interval)

    def transform(self, feed_df: DataFrame) -> DataFrame:
        return self.thresholds.read().apply(
            rules.apply_row_rules(with_record_dedup_key(feed_df))
        )

    def store(self, new_df: DataFrame, label: str) -> None:
        offsets_df = materialize(with_partition_offsets(new_df), "placed")
        numbered_df = number_by_partition_offset(
            offsets_df, "admission_id", start=self._last_id + 1
        )
        export_df = numbered_df.withColumn("source_row", col("admission_id"))
        load = Load(self.warehouse, export_df, f"feed increment {label}", label)
        rejected_df = constraints.rejected_rows(export_df)
        run_concurrently(
            self.spark,
            [load.run, lambda: self.quarantine.append_once(rejected_df, label)],
        )
        self._last_id = load.highest_id or self._last_id
