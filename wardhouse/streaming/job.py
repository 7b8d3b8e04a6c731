"""Base class for streaming jobs, providing checkpointing, deduplication and exactly-once writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType

from wardhouse.operators.summaries import date_spans_filter
from wardhouse.schema import DATE, columns
from wardhouse.session import run_concurrently
from wardhouse.sources.storage import materialize, scratch_scope
from wardhouse.sources.table import Table

_DEDUP_STATE_SCHEMA = columns(mark=BinaryType(), mark_day=DATE)


class StreamJob(ABC):
    """A streaming query that deduplicates its input and stores its checkpoint and tables under ``path``.

    Duplicates can arrive arbitrarily late, so no watermark could bound a state store, and its partitioning could
    never be changed. Previously seen dedup keys (``mark``) are kept in a table instead. Duplicates within a
    micro-batch are combined before any shuffle, so a heavily repeated record does not become a hot key, and only
    the stored keys near the micro-batch's dates are read.

    After a restart, Spark replays the in-flight micro-batch. It gets the same label as before, and tables commit
    each label only once, so no rows are lost or duplicated.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._seen = Table(
            spark, f"{path}/seen", _DEDUP_STATE_SCHEMA, sort_by=["mark_day"]
        ).create()

    @abstractmethod
    def transform(self, feed_df: DataFrame) -> DataFrame:
        """Transform parsed admissions into the stream to store, including the ``mark`` and ``mark_day`` columns.

        Rows with the same dedup key (``mark``) must be interchangeable and have the same, possibly null, ``mark_day``.
        """

    @abstractmethod
    def store(self, new_df: DataFrame, label: str) -> None:
        """Commit a micro-batch under its label. ``new_df`` has one row per dedup key not seen in earlier batches."""

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``. Without one, process the available files and stop."""
        writer = self.transform(feed_df).writeStream.foreachBatch(self._store_increment)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.start(checkpointLocation=f"{self.path}/checkpoint")

    def catch_up(self, feed_df: DataFrame) -> None:
        self.start(feed_df).awaitTermination()

    def _first_arrivals(self, batch_df: DataFrame, label: str) -> DataFrame:
        """Deduplicate a micro-batch and drop rows whose key was seen in an earlier batch.

        Running the semi join first avoids shuffling the stored keys as long as the micro-batch is small.
        """
        deduped_df = materialize(
            batch_df.dropDuplicates(["mark"]), "increment", self.spark
        )
        seen_keys_df = self._seen.without(label).filter(
            date_spans_filter(deduped_df, "mark_day")
        )
        duplicate_keys_df = seen_keys_df.join(deduped_df, "mark", "left_semi")
        return materialize(
            deduped_df.join(duplicate_keys_df, "mark", "left_anti"), "arrivals"
        )

    def _store_increment(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at 0 with a new checkpoint, but the query ID also changes, so labels stay unique.
        label = f"{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        with scratch_scope(self.spark):
            new_df = self._first_arrivals(batch_df, label)
            run_concurrently(
                self.spark,
                [
                    lambda: self._seen.append_once(new_df, label),
                    lambda: self.store(new_df, label),
                ],
            )
