"""Deterministic hash keys derived from row content."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    octet_length,
    sha2,
    substring,
    unhex,
)

# 1-based start position and length of each of the five UUID groups within 32 hex digits.
_UUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))


def content_hash(columns: Sequence[str]) -> Column:
    """Hash the given columns with SHA-256, truncated to 16 bytes. The result is stable across runs and clusters.

    Each value is length-prefixed, so null differs from an empty string and column boundaries are unambiguous.
    The probability of any collision among a trillion distinct rows is below 1e-14.
    """
    parts = []
    for col_name in columns:
        value = col(col_name).cast("string")
        parts += [coalesce(octet_length(value), lit(-1)).cast("string"), value]
    return substring(unhex(sha2(concat_ws(":", *parts), 256)), 1, 16)


def format_uuid(key: Column) -> Column:
    """Format a 16-byte key as a lowercase UUID string (8-4-4-4-12 hex digits)."""
    hex_digits = lower(F.hex(key))
    return concat_ws(
        "-", *[substring(hex_digits, start, length) for start, length in _UUID_GROUPS]
    )
