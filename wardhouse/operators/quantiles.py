"""Exact quantiles at scale, using iterative histogram refinement.

Spark's ``percentile`` collects every distinct value in one task, and a sort would shuffle them all. Instead, one
scan builds a histogram with a bounded number of buckets to locate the bucket containing a target rank. Each
further scan splits only that bucket 4,096 ways, until the rank falls on a known value. Small integers take one
scan, and no input takes more than five. Only bucket counts are shuffled, and ties add no cost.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    isnotnull,
    lit,
    ln,
    posexplode,
    signum,
    struct,
    when,
    zeroifnull,
)

# The value range is unknown on the first scan, so it uses log-scale buckets. All finite doubles fit in 373,000
# such buckets, and four splits are enough to separate all the doubles in any one of them.
_LOG_LOWER_BOUND = -746
_BUCKETS_PER_LOG_UNIT = 128
_SPLIT_FANOUT = 4096


class _Bucket(NamedTuple):
    """A histogram bucket covering a column's values from ``low`` to ``high``, with their ascending ``ranks``."""

    column: str
    low: float = -math.inf
    high: float = math.inf
    ranks: range = range(0)

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank`` if the bucket's bounds determine it, otherwise ``None``."""
        if rank == self.ranks[0] or self.low == self.high:
            return self.low
        return self.high if rank == self.ranks[-1] else None

    def placement(self) -> Column:
        """Return a struct of the row's value and its sub-bucket index, or null if the value is outside this bucket."""
        value = col(self.column).cast("double")
        if math.isinf(self.low):
            sub_bucket = (
                signum(value)
                * (zeroifnull(ln(F.abs(value))) - _LOG_LOWER_BOUND)
                * _BUCKETS_PER_LOG_UNIT
            )
        else:
            sub_bucket = (value - self.low) / (self.high - self.low) * _SPLIT_FANOUT
        return when(
            value.between(self.low, self.high),
            struct(value.alias("value"), floor(sub_bucket).alias("part")),
        )


def _split_buckets(
    df: DataFrame, weight: Column, buckets: Sequence[_Bucket]
) -> list[_Bucket]:
    """Split all buckets in one scan and return the non-empty sub-buckets, in ascending order within each parent."""
    histogram_df = (
        df.select(
            posexplode(array(*[bucket.placement() for bucket in buckets])),
            weight.alias("weight"),
        )
        .filter(isnotnull("col"))
        .groupBy("pos", "col.part")
        .agg(F.min("col.value"), F.max("col.value"), F.sum("weight"))
    )
    next_rank = [bucket.ranks.start for bucket in buckets]
    sub_buckets = []
    for index, _, low, high, size in sorted(histogram_df.collect()):
        sub_buckets.append(
            _Bucket(
                buckets[index].column,
                low,
                high,
                range(next_rank[index], next_rank[index] + size),
            )
        )
        next_rank[index] += size
    return sub_buckets


def _find_values_at_ranks(
    df: DataFrame, weight: Column, buckets: list[_Bucket], targets: set[tuple[str, int]]
) -> dict[tuple[str, int], float]:
    """Return the value at each ``(column, rank)`` in ``targets``. The buckets must cover every target."""
    resolved, unresolved = {}, set()
    for column, rank in targets:
        bucket = next(
            bucket
            for bucket in buckets
            if bucket.column == column and rank in bucket.ranks
        )
        value = bucket.value_at(rank)
        if value is None:
            unresolved.add(bucket)
        else:
            resolved[column, rank] = value
    if unresolved:
        resolved |= _find_values_at_ranks(
            df,
            weight,
            _split_buckets(df, weight, list(unresolved)),
            targets - resolved.keys(),
        )
    return resolved


def exact_quantiles(
    df: DataFrame,
    probabilities: Mapping[str, Sequence[float]],
    weight: Column | int = 1,
) -> dict[str, list[float | None]]:
    """Compute each column's quantiles, linearly interpolated at position ``p * (n - 1)`` of its n sorted values.

    Nulls are ignored, and a column with no values yields ``None``. Values must be finite. The input may be scanned
    several times, so pass a materialized table rather than an expensive plan. Each row counts ``weight`` times.
    """
    weight = lit(weight)
    buckets = _split_buckets(df, weight, [_Bucket(column) for column in probabilities])
    max_ranks = {bucket.column: bucket.ranks[-1] for bucket in buckets}
    positions = {
        column: [p * max_rank for p in probabilities[column]]
        for column, max_rank in max_ranks.items()
    }
    targets = {
        (column, rank)
        for column in positions
        for pos in positions[column]
        for rank in (math.floor(pos), math.ceil(pos))
    }
    values = _find_values_at_ranks(df, weight, buckets, targets)

    def interpolate(column: str, pos: float) -> float:
        lower = values[column, math.floor(pos)]
        upper = values[column, math.ceil(pos)]
        return lower + (upper - lower) * (pos % 1)

    defaults = {column: [None] * len(probs) for column, probs in probabilities.items()}
    return defaults | {
        column: [interpolate(column, pos) for pos in positions[column]]
        for column in positions
    }
