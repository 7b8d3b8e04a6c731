"""Match strings that differ by a single-character deletion, without pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    lit,
    overlay,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from wardhouse.operators.bloom import bloom_prefilter


def link_by_one_deletion(
    longer_df: DataFrame,
    shorter_df: DataFrame,
    text_col: str,
    row_id: str,
    blocking_keys: Sequence[str] = (),
) -> DataFrame:
    """Return edges ``(a, b)`` where deleting one character from a ``longer_df`` string gives a ``shorter_df`` string.

    Rows must also match on ``blocking_keys``, and each side should be unique on those keys and ``text_col``. Every
    deletion is generated, but only its hash is shuffled, and only if it passes a Bloom filter built from
    ``shorter_df``. Candidates are then verified to rule out hash collisions.
    """

    def is_run_end(pos: Column) -> Column:
        """Select the last of a run of identical characters, since deleting any of them gives the same string."""
        return ~get("characters", pos - 1).eqNullSafe(get("characters", pos))

    deletion_variant = overlay(text_col, lit(""), "cut", 1)
    deletions_df = (
        longer_df.filter(col(text_col) != "")
        .withColumn("characters", split(text_col, ""))
        .withColumn(
            "cut", explode(F.filter(sequence(lit(1), size("characters")), is_run_end))
        )
        .select(
            col(row_id).alias("a"),
            "cut",
            xxhash64(*blocking_keys, deletion_variant).alias("hash"),
        )
    )
    targets_df = shorter_df.select(
        col(row_id).alias("b"),
        struct(*blocking_keys, text_col).alias("whole"),
        xxhash64(*blocking_keys, text_col).alias("hash"),
    )
    # Spark estimates exploded rows to be no larger than their source, so it might broadcast them without the hint.
    hash_matches_df = (
        bloom_prefilter(deletions_df, targets_df, "hash")
        .hint("merge")
        .join(targets_df, "hash")
        .hint("merge")
    )
    candidates_df = hash_matches_df.join(
        longer_df.select(col(row_id).alias("a"), *blocking_keys, text_col), "a"
    )
    return candidates_df.filter(
        struct(*blocking_keys, deletion_variant.alias(text_col)) == col("whole")
    ).select("a", "b")
