"""Unicode-aware string expressions. Spark's ``trim`` and ``initcap`` only recognize the ASCII space."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    get,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring,
    when,
)

# All Unicode whitespace characters; ``\s`` matches the same set with the ``(?U)`` flag.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches words separated by single whitespace characters, with no leading or trailing whitespace.
_NORMALIZED_WHITESPACE_PATTERN = r"(?U)\A\S++(?:\s\S++)*+\z"

# Matches strings in which no run of letters starts in lowercase or has a capital after its first letter.
_TITLE_CASE_PATTERN = (
    r"\A(?:\P{L}*+[\p{Lu}\p{Lt}\p{Lo}\p{Lm}][\p{Ll}\p{Lo}\p{Lm}]*+(?!\p{L}))*+\P{L}*+\z"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace.

    ``btrim`` scans the whole string, so it is skipped for values that start and end with a visible ASCII character.
    """
    starts_visible, ends_visible = (
        substring(text.cast("binary"), pos, 1).between(b"!", b"~") for pos in (1, -1)
    )
    return when(starts_visible & ends_visible, text).otherwise(
        btrim(text, lit(WHITESPACE_CHARS))
    )


def normalize_whitespace(text: Column) -> Column:
    """Trim the string and collapse each run of two or more whitespace characters into one space."""
    normalized = regexp_replace(btrim(text, lit(WHITESPACE_CHARS)), r"(?U)\s\s+", " ")
    return when(text.rlike(_NORMALIZED_WHITESPACE_PATTERN), text).otherwise(normalized)


def has_surrounding_whitespace(text: Column) -> Column:
    return strip(text) != text


def has_repeated_whitespace(text: Column) -> Column:
    return text.rlike(r"(?U)\s\s")


def is_title_case(text: Column) -> Column:
    return text.rlike(_TITLE_CASE_PATTERN)


def title_case(text: Column) -> Column:
    """Convert each run of letters to title case: ``o'dorn-VESK 3rd`` becomes ``O'Dorn-Vesk 3Rd``.

    ``initcap`` only treats spaces as word boundaries, so a temporary space is inserted after any other
    delimiter and removed afterwards.
    """
    padded = regexp_replace(text, r"[^\p{L} ] *+(?=\p{L})", "$0 ")
    return (
        when(is_title_case(text), text)
        .when(~text.rlike(r"[^\p{L} ]\p{L}"), initcap(text))
        .otherwise(regexp_replace(initcap(padded), r"([^\p{L} ] *) (?=\p{L})", "$1"))
    )


def regex_alternation(literals: Iterable[str]) -> str:
    """Build a regex that matches any of the given literal strings."""
    return f"(?:{'|'.join(map(re.escape, literals))})"


def words(text: Column) -> Column:
    """Tokenize the string into lowercase runs of letters and digits."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{Nd}]+"), 0)


def without(text: Column, *patterns: str) -> Column:
    """Remove all matches of each pattern, applying the patterns in order."""
    for pattern in patterns:
        text = regexp_replace(text, pattern, "")
    return text


def regexp_extract_or_null(text: Column, pattern: str) -> Column:
    """Extract the first capture group, or return null if the pattern doesn't match."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def concat_matching_names(
    conditions: Mapping[str, Column], separator: str = ","
) -> Column:
    """Concatenate, in order, the names whose condition is true. Return an empty string if none is."""
    return concat_ws(
        separator, *[when(condition, name) for name, condition in conditions.items()]
    )
