"""Streaming readers and deduplication keys for the admissions feed."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardhouse.functions.keys import content_hash
from wardhouse.schema import DATE, FEED_SCHEMA, FIELDS
from wardhouse.sources import storage
from wardhouse.sources.inputs import parse_fields

FILES_PER_TRIGGER = 1000


def read_feed(
    spark: SparkSession, feed_dir: str, files_per_increment: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Stream parsed admissions from Parquet files arriving in ``feed_dir`` or its subdirectories."""
    reader = spark.readStream.schema(FEED_SCHEMA).options(
        maxFilesPerTrigger=files_per_increment, recursiveFileLookup=True
    )
    return parse_fields(
        reader.parquet(storage.require_path(spark, feed_dir, "feed folder"))
    )


def replay_feed(spark: SparkSession, feed_path: str, num_batches: int = 3) -> DataFrame:
    """Replay a stored feed from the start in about ``num_batches`` micro-batches, or more if it is large.

    A table with enough files is streamed in place. Otherwise it is first copied, partitioned by ``batch_no``.
    """
    feed_df = spark.read.schema(FEED_SCHEMA).parquet(
        storage.require_path(spark, feed_path, "feed")
    )
    if len(feed_df.inputFiles()) < num_batches:
        feed_path = storage.new_scratch_dir(spark, "feed")
        feed_df.withColumn("delivery", col("batch_no")).write.partitionBy(
            "delivery"
        ).parquet(feed_path)
        feed_df = spark.read.schema(FEED_SCHEMA).parquet(feed_path)
    files_per_batch = math.ceil(len(feed_df.inputFiles()) / num_batches)
    return read_feed(spark, feed_path, min(files_per_batch, FILES_PER_TRIGGER) or 1)


def with_record_dedup_key(feed_df: DataFrame) -> DataFrame:
    """Select the 15 admission fields and add a dedup key that hashes them, ignoring ``source_row``."""
    return feed_df.select(
        content_hash(FIELDS).alias("mark"),
        col("date_of_admission").alias("mark_day"),
        *FIELDS
    )


def with_message_dedup_key(feed_df: DataFrame) -> DataFrame:
    """Add a dedup key that hashes ``source_row``, so each message is counted once."""
    return feed_df.withColumns(
        {
            "mark": content_hash(["source_row"]),
            "mark_day": col("received_at").cast(DATE),
        }
    )
