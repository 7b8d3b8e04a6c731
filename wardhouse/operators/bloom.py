"""Prefilter the large side of a selective join with a Bloom filter to reduce the shuffle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    floor,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

# One byte per key gives a false positive rate of about one in thirty.
_KEYS_PER_WORD = 8
_BIT_HASH_SHIFTS = (0, 6, 12, 18)
_WORD_HASH_SHIFT = 24

_PAGE_WORDS = 1024
MAX_PAGES = 8192


def _bits(key_hash: Column) -> Column:
    """Build a 64-bit mask with up to four bits set, chosen by the low-order bits of the hash."""
    mask, one = lit(0), lit(1).cast("long")
    for shift in _BIT_HASH_SHIFTS:
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", one, bit_index))
    return mask


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key: str, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Keep the rows whose ``key`` occurs in ``keys_df``, plus some false positives. The key types must match.

    The keys of ``keys_df`` are broadcast as a Bloom filter of at most ``max_pages`` pages of 8 KB, so ``df`` is not
    shuffled. An undersized filter yields more false positives, but never false negatives.
    """
    num_pages = min(
        math.ceil((keys_df.count() + 1) / (_KEYS_PER_WORD * _PAGE_WORDS)), max_pages
    )
    key_hash, mask = xxhash64(key), col("_bits")
    word_index = pmod(shiftright(key_hash, _WORD_HASH_SHIFT), num_pages * _PAGE_WORDS)
    page_index = floor(col("_slot") / _PAGE_WORDS)
    hash_cols = {"_slot": word_index, "_bits": _bits(key_hash)}

    zero_words_df = df.sparkSession.range(num_pages * _PAGE_WORDS).select("id", lit(0))
    masks_df = (
        keys_df.withColumns(hash_cols)
        .select(*hash_cols)
        .union(zero_words_df)
        .withColumn("_page", page_index)
        .repartition("_page")
    )
    words_df = masks_df.groupBy("_page", "_slot").agg(bit_or(mask).alias("word"))
    bloom_df = words_df.groupBy("_page").agg(
        sort_array(collect_list(struct("_slot", "word")))["word"].alias("_words")
    )

    word = get("_words", (col("_slot") % _PAGE_WORDS).cast("int"))
    might_contain = (page_index == col("_page")) & (word.bitwiseAND(mask) == mask)
    return (
        df.withColumns(hash_cols)
        .join(broadcast(bloom_df), might_contain, "left_semi")
        .drop(*hash_cols)
    )
