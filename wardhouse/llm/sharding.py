"""Stratified sharding that preserves the corpus's source distribution through proportional interleaving.

The rows of each source are shuffled by a seeded hash and spaced evenly between 0 and 1. Sorting all rows by
this fractional rank interleaves the sources proportionally, so any contiguous range, such as a shard or a
training batch, matches the overall distribution. Both rankings are range-partitioned sorts of narrow rows,
so a large source is never concentrated in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, pmod, struct, xxhash64

from wardhouse.llm.rows import wrap_with_key, unwrap_rows
from wardhouse.operators.groups import join_groups
from wardhouse.operators.ordering import number_rows

_PHASES = 2**20


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _interleave_strata(df: DataFrame, seed: int) -> DataFrame:
    """Interleave ``(key, stratum)`` rows and return ``(key, position)`` with zero-based positions."""
    shuffled = number_rows(df, ["stratum", xxhash64(lit(seed), "key"), "key"], "number")
    strata = shuffled.groupBy("stratum").agg(
        F.min("number").alias("first"), count("*").alias("group_size")
    )
    # Give each stratum its own phase offset; otherwise rows from many small sources would cluster in the same shards.
    phase = pmod(xxhash64(lit(seed), "stratum"), lit(_PHASES)) / _PHASES
    fraction = (col("number") - col("first") + phase) / col("group_size")
    ranked = join_groups(shuffled, strata, ["stratum"], "key").select(
        "key", fraction.alias("fraction")
    )
    return number_rows(ranked, ["fraction", "key"], "position", start=0).drop(
        "fraction"
    )


def assign_shards(
    documents: DataFrame, shards: int, stratum_col: str = "source", seed: int = 0
) -> DataFrame:
    """Add a zero-based ``shard`` and a zero-based, contiguous ``slot`` within that shard to each document.

    Shard sizes differ by at most one row, and the result is independent of the input partitioning. Null is treated
    as its own stratum. Every row gets a unique slot, including duplicates and rows with a null ``doc_id``, and the
    text is not inspected. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    documents = wrap_with_key(documents, "doc_id")
    # Wrap the stratum in a struct to make the join null-safe: structs containing null compare equal.
    positions = _interleave_strata(
        documents.select("key", struct(col("row")[stratum_col]).alias("stratum")), seed
    )
    total = max(positions.count(), 1)
    shard = _int_div(col("position") * shards, total)
    slot = col("position") - _int_div(shard * total + shards - 1, shards)
    return unwrap_rows(
        documents.join(positions.hint("shuffle_hash"), "key"),
        shard=shard.cast("int"),
        slot=slot,
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one ``shard=N`` partition per shard. Reading its files in name order yields the rows in slot order.

    A large shard is written by multiple tasks. The path must not already exist.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
