"""Row numbers, running totals and sequence checks over a global order, without a single-partition window.

A global sort range-partitions the rows. A row's prefix sum is the sum within its own partition plus the
totals of all earlier partitions, so only one total per partition is collected. The sorted rows are
materialized because Spark resamples the range boundaries each time it runs a sort.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    when,
    zeroifnull,
)

from wardhouse.functions.numbers import numeric_array_literal
from wardhouse.session import create_small_dataframe
from wardhouse.sources.storage import materialize

# monotonically_increasing_id stores the row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33
_BLOCK_BITS = 16


def with_partition_offsets(df: DataFrame) -> DataFrame:
    """Add each row's partition ID (``_slice``) and offset (``_place``). Materialize the result before using either."""
    row_offset = monotonically_increasing_id().bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    return df.withColumns({"_slice": spark_partition_id(), "_place": row_offset})


def _materialize_sorted(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    return materialize(with_partition_offsets(df.orderBy(*order_by)), "sorted")


def _partition_prefix_sums(
    df: DataFrame, measures: Mapping[str, Column]
) -> dict[str, Column]:
    """Return an expression per measure for its sum over all partitions before the row's own."""
    sums_df = df.groupBy("_slice").agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()]
    )
    by_partition = {row["_slice"]: row for row in sums_df.collect()}
    prefix_sums = {}
    for name in measures:
        totals = [
            by_partition[n][name] or 0 if n in by_partition else 0
            for n in range(max(by_partition, default=0))
        ]
        prefix_sums[name] = numeric_array_literal(
            accumulate(totals, initial=0), sums_df.schema[name].dataType
        )[col("_slice")]
    return prefix_sums


class GroupedSum:
    """A sum grouped by a low-cardinality key, computed in the same scan as row numbering.

    After numbering, ``sums`` has one row per key, with the key in ``trait`` and its total in ``sum_col``.
    """

    sums: DataFrame

    def __init__(self, group_key: Column, sum_col: str):
        self._trait, self._summed = group_key, sum_col

    def take(self, df: DataFrame) -> DataFrame:
        """Populate ``sums`` and return each partition's row count as ``_size``, in a single scan."""
        grouped = df.withColumn("trait", self._trait).groupingSets(
            [["_slice"], ["trait"]], "_slice", "trait"
        )
        agg_df = grouped.agg(
            F.sum(self._summed).alias(self._summed), count("*").alias("_size")
        )
        collected_df = create_small_dataframe(
            df.sparkSession, agg_df.collect(), agg_df.schema
        )
        self.sums = collected_df.filter(isnull("_slice")).select("trait", self._summed)
        return collected_df.filter(isnotnull("_slice"))


def number_by_partition_offset(
    df: DataFrame, output_col: str, start: int = 1, tally: GroupedSum | None = None
) -> DataFrame:
    """Convert the materialized output of ``with_partition_offsets`` to consecutive row numbers from ``start``."""
    counts_df, row_count = (tally.take(df), col("_size")) if tally else (df, lit(1))
    preceding_rows = _partition_prefix_sums(counts_df, {output_col: row_count})[
        output_col
    ]
    return df.withColumn(output_col, preceding_rows + col("_place") + start).drop(
        "_slice", "_place"
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
    tally: GroupedSum | None = None,
) -> DataFrame:
    """Add consecutive row numbers from ``start``. The ``order_by`` columns must have no ties."""
    return number_by_partition_offset(
        _materialize_sorted(df, order_by), output_col, start, tally
    )


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], measures: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum column for each named measure, up to and including the current row."""
    sorted_df = _materialize_sorted(df, order_by)
    prefix_sums = _partition_prefix_sums(sorted_df, measures)
    window = (
        Window.partitionBy("_slice")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: prefix_sums[name] + zeroifnull(F.sum(measure).over(window))
        for name, measure in measures.items()
    }
    return sorted_df.withColumns(totals).drop("_slice", "_place")


def count_sequence_breaks(
    df: DataFrame, position_col: str, value_col: str
) -> DataFrame:
    """Count adjacent rows, ordered by ``position_col``, where ``value_col`` doesn't increase by exactly 1.

    Returns one row with ``breaks`` and ``nulls``. Null values are counted in ``nulls`` and never as breaks.

    Positions are distinct 64-bit integers, so those that differ only in their lowest 16 bits form a block of
    at most 65,536 rows. Each block is aggregated into one run with its first value, last value and break
    count, and the runs are aggregated in the same way until one remains.
    """
    runs_df = df.select(
        col(position_col).cast("long").bitwiseXOR(lit(-(2**63))).alias("place"),
        col(value_col).alias("head"),
        col(value_col).alias("tail"),
        lit(0).alias("breaks"),
        isnull(value_col).cast("int").alias("nulls"),
    )
    block_window = Window.partitionBy("block").orderBy("place")
    prev_tail = lag("tail").over(block_window)
    is_break = when(col("head") > prev_tail, col("head") - 1 != prev_tail).otherwise(
        col("head") <= prev_tail
    )
    for _ in range(64 // _BLOCK_BITS):
        runs_df = (
            runs_df.withColumn("block", shiftrightunsigned("place", _BLOCK_BITS))
            .withColumn("broken", is_break)
            .groupBy("block")
            .agg(
                min_by("head", "place").alias("head"),
                max_by("tail", "place").alias("tail"),
                (F.sum("breaks") + count_if("broken")).alias("breaks"),
                F.sum("nulls").alias("nulls"),
            )
            .withColumnRenamed("block", "place")
        )
    return runs_df.agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in ("breaks", "nulls")]
    )
