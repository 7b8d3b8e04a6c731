"""Skew-safe operators that join per-group aggregates back to their rows.

A window would send an entire group to one task. So would a plain join to the aggregate, and adaptive query
execution (AQE) can't split a join that reuses an aggregate's partitioning. Windows are therefore used only for
groups that a prior count has shown to be small.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wardhouse.functions.admission import all_not_null
from wardhouse.functions.numbers import numeric_array_literal
from wardhouse.schema import INT, LONG
from wardhouse.sources.storage import materialize

HOT_GROUP_ROWS = 2000
_SALTS_PER_PARTITION = 8

# Any group outside the 1,000 largest holds less than 0.1% of the rows. It is joined unsalted, and since both
# sides are then plain shuffles, AQE can still split it.
_MAX_SALTED_GROUPS = 1000

_COUNT_BUCKETS = 4096
# Low enough for a task to sort in memory even after each row is exploded into about a dozen.
_SMALL_GROUP_ROWS_PER_TASK = 100_000


def _salt_count(
    groups_df: DataFrame, keys: Sequence[str], hot_rows: int
) -> Column | None:
    """Return an expression for the number of salts in a row's group, or ``None`` if there are no hot keys.

    Salt buckets are roughly equal in size, with a few per shuffle partition regardless of group size.
    """
    key_hash = xxhash64(*keys)
    hot_groups_df = (
        groups_df.filter(col("group_size") > hot_rows)
        .orderBy(desc("group_size"))
        .limit(_MAX_SALTED_GROUPS)
    )
    sizes = dict(hot_groups_df.select(key_hash, "group_size").collect())
    if not sizes:
        return None
    num_partitions = int(
        groups_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_salt = max(
        hot_rows, sum(sizes.values()) / (num_partitions * _SALTS_PER_PARTITION)
    )
    salt_counts = map_from_arrays(
        numeric_array_literal(sizes, LONG),
        numeric_array_literal(
            (math.ceil(size / rows_per_salt) for size in sizes.values()), INT
        ),
    )
    return when(key_hash.isin(*sizes), salt_counts[key_hash]).otherwise(1)


def rebalance_groups(df: DataFrame, key: str, row_id: str, hot_rows: int) -> DataFrame:
    """Repartition by ``key``, salting keys with more than ``hot_rows`` rows across several tasks."""
    num_salts = _salt_count(
        df.groupBy(key).agg(count("*").alias("group_size")), [key], hot_rows
    )
    salted_df = df.withColumn(
        "_salt", lit(0) if num_salts is None else pmod(F.hash(row_id), num_salts)
    )
    return salted_df.hint("rebalance", key, "_salt").drop("_salt")


def join_groups(
    df: DataFrame,
    groups_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
    only: Column | None = None,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Inner or left join ``df`` to ``groups_df``, which has one row per key with its ``group_size``.

    Rows with a hot key are salted by ``row_id``, and the matching group row is replicated for each salt.
    A hot key causes skew even if it matches nothing, so don't filter out large groups beforehand: pass
    a predicate in ``only`` to select the groups to join.
    """
    only = lit(True) if only is None else only
    materialized_df = materialize(
        groups_df.filter(only | (col("group_size") > hot_rows)), "groups"
    )
    groups_df = materialized_df.filter(only)
    num_salts = _salt_count(materialized_df, keys, hot_rows)
    if num_salts is None:
        return df.join(groups_df, list(keys), how)
    salted_df = df.withColumn("_salt", pmod(F.hash(row_id), num_salts))
    replicated_df = groups_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _find_duplicate_keys(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    groups_df = df.groupBy(*keys).agg(
        F.min(row_id).alias("group_first"), count("*").alias("group_size")
    )
    return groups_df.filter(col("group_size") > 1)


def find_duplicate_rows(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Return the rows whose non-null keys occur more than once.

    Adds ``group_first`` (the group's lowest row ID) and ``group_size`` (its row count).
    """
    return join_groups(df, _find_duplicate_keys(df, keys, row_id), keys, row_id)


def with_group_stats(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Add the same columns as ``find_duplicate_rows``, but keep unique rows as groups of one."""
    joined_df = join_groups(
        df, _find_duplicate_keys(df, keys, row_id), keys, row_id, "left"
    )
    return joined_df.withColumns(
        {
            "group_first": coalesce("group_first", row_id),
            "group_size": coalesce("group_size", lit(1)),
        }
    )


def link_by_equal_keys(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Return edges ``(a, b)`` linking each row to the lowest row ID with the same keys, rather than all pairs."""
    duplicates_df = find_duplicate_rows(df, keys, row_id).filter(
        col(row_id) != col("group_first")
    )
    return duplicates_df.select(col(row_id).alias("a"), col("group_first").alias("b"))


def split_by_group_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into small groups, partitioned by ``keys``, and the remaining rows, keeping each group intact.

    The first DataFrame can be exploded and grouped by a superset of ``keys`` without another shuffle. The second holds
    null keys, every hot group with over 0.1% of the rows, and any groups that share a hash bucket with one.
    """
    bucket = when(all_not_null(keys), pmod(xxhash64(*keys), _COUNT_BUCKETS)).otherwise(
        -1
    )
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    max_bucket_rows = max(HOT_GROUP_ROWS, total_rows / _MAX_SALTED_GROUPS)
    is_hot_or_null = bucket.isin(
        [
            bucket_id
            for bucket_id, size in bucket_sizes.items()
            if size > max_bucket_rows or bucket_id < 0
        ]
    )
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_rows / _SMALL_GROUP_ROWS_PER_TASK),
    )
    return df.filter(~is_hot_or_null).repartition(num_partitions, *keys), df.filter(
        is_hot_or_null
    )


def with_group_stats_single_shuffle(
    df: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Compute ``with_group_stats`` with a single shuffle of the small groups. Faster when most keys are duplicated."""
    small_groups_df, remaining_df = split_by_group_size(df, keys)
    window = Window.partitionBy(*keys)
    stats_df = small_groups_df.withColumns(
        {
            "group_first": F.min(row_id).over(window),
            "group_size": count("*").over(window),
        }
    )
    return with_group_stats(remaining_df, keys, row_id).unionByName(stats_df)


def link_by_any_match_key(
    df: DataFrame, keys: Sequence[str], match_keys: Sequence[Column], row_id: str
) -> DataFrame:
    """Like ``link_by_equal_keys``, but rows must also share a non-null value from any of the ``match_keys``.

    Match keys must all have the same type. Rows in small groups are shuffled once, regardless of the number of match keys.
    """

    def explode_match_keys(subset_df: DataFrame) -> DataFrame:
        return subset_df.select(
            row_id, *keys, explode(array(*match_keys)).alias("_mark")
        ).filter(isnotnull("_mark"))

    small_groups_df, remaining_df = split_by_group_size(
        df.filter(all_not_null(keys)), keys
    )
    min_id = F.min(row_id).over(Window.partitionBy(*keys, "_mark"))
    edges_df = (
        explode_match_keys(small_groups_df)
        .select(col(row_id).alias("a"), min_id.alias("b"))
        .filter(col("a") != col("b"))
    )
    return edges_df.union(
        link_by_equal_keys(explode_match_keys(remaining_df), [*keys, "_mark"], row_id)
    )


def find_duplicate_candidates(
    df: DataFrame, cols: Sequence[str], row_id: str, also_include: Column | bool = False
) -> DataFrame:
    """Return the rows whose hash of ``cols`` occurs more than once: all duplicates, plus rare hash collisions.

    Only hashes are shuffled to find them, which is efficient for wide rows with few duplicates. Rows matching
    ``also_include`` are selected in the same scan.
    """
    hashed_df = with_group_stats(
        df.withColumn("_hash", xxhash64(*cols)), ["_hash"], row_id
    )
    return hashed_df.filter((col("group_size") > 1) | also_include).select(*df.columns)
