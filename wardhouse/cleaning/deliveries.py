"""Incremental loading of delivery batches into the clean table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import BinaryType

from wardhouse.cleaning.records import (
    LINEAGE_COLUMN_TYPES,
    clean_records,
    measures,
    deduplicate_and_assign_ids,
)
from wardhouse.cleaning.thresholds import FrozenThresholds
from wardhouse.functions.keys import content_hash
from wardhouse.operators.ordering import number_rows
from wardhouse.operators.summaries import count_by_columns
from wardhouse.schema import CLEAN_TYPES, FIELDS, INT, LONG, columns
from wardhouse.sources.storage import scratch_scope
from wardhouse.sources.table import Table

_INITIAL_LOAD_ID = "first-load"

# Cleaning overwrites the raw values, so each row stores their hash in record_key to detect redelivered records.
_SCHEMA = columns(
    batch_no=INT,
    source_row=LONG,
    **CLEAN_TYPES,
    **LINEAGE_COLUMN_TYPES,
    record_key=BinaryType(),
)


class IncrementalCleanTable:
    """Append-only table of cleaned rows from the initial load and later batches. IDs are sequential and stable.

    Rows from the initial load have a null ``batch_no``. All rows are bucketed with the initial load's thresholds.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, f"{path}/admissions", _SCHEMA)
        self.thresholds = FrozenThresholds(spark, f"{path}/thresholds")

    def is_started(self) -> bool:
        return self.table.has(_INITIAL_LOAD_ID)

    def start_with(self, raw_df: DataFrame) -> None:
        """Clean and write the initial load. Do nothing if it is already committed."""
        if self.is_started():
            return
        with scratch_scope(self.table.spark):
            deduplicated_df = deduplicate_and_assign_ids(
                raw_df.withColumn("record_key", content_hash(FIELDS)), "record_key"
            )
            clean_df = clean_records(
                deduplicated_df, self.thresholds.freeze(measures(deduplicated_df))
            )
            self.table.append(
                clean_df.withColumn("batch_no", lit(None).cast(INT)), _INITIAL_LOAD_ID
            )

    def append(self, deliveries_df: DataFrame) -> list[int]:
        """Append new records, one commit per ``batch_no``, and return the numbers of the batches that added rows.

        All batches share one anti-join against the existing keys, one sort and one write. They are committed in
        ascending order, so a retry after a failure skips committed batches and assigns the same IDs to the rest.
        """
        existing_df = self.table.read()
        deduplicated_df = count_by_columns(
            deliveries_df,
            FIELDS,
            F.min(struct("batch_no", "source_row")).alias("first"),
        )
        keyed_df = deduplicated_df.select(
            *FIELDS, "first.*", content_hash(FIELDS).alias("record_key")
        )
        new_records_df = keyed_df.join(
            existing_df.select("record_key"), "record_key", "left_anti"
        )

        max_id = existing_df.agg(F.max("admission_id")).first()[0] or 0
        numbered_df = number_rows(
            new_records_df, ["batch_no", "source_row"], "admission_id", start=max_id + 1
        )
        clean_df = clean_records(
            numbered_df, self.thresholds.freeze(measures(numbered_df))
        )
        staged_batches = self.table.stage_parts(clean_df, "batch_no")
        for batch_no, staged_batch in staged_batches.items():
            self.table.commit(staged_batch, f"batch-{batch_no}")
        return list(staged_batches)
