"""Remove repeated passages across a corpus using overlapping chunks of lines.

A chunk is a sliding window of lines, identified by a rolling hash of its line hashes. A passage at least one window
long therefore produces the same chunks wherever it appears, and they cover it from its first line to its last.
Overlapping duplicate chunks are merged, so a match extends over adjacent identical lines.

Only chunk hashes are shuffled to find duplicate candidates. The candidates are then grouped by their exact bytes,
so a hash collision never causes text to be removed.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wardhouse.functions.numbers import null_to_false
from wardhouse.llm.rows import wrap_with_key, unwrap_rows
from wardhouse.operators.groups import find_duplicate_rows
from wardhouse.sources.storage import materialize

_ROTATION_BITS = 7


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return transform(array(value), body)[0]


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _rotate_left(bits: Column, shift: int) -> Column:
    return shiftleft(bits, shift).bitwiseOR(shiftrightunsigned(bits, 64 - shift))


def _rolling_hash(line_hashes: Column, last_line: Column, window: int) -> Column:
    """Return the cyclic polynomial hash of the ``window`` lines ending at ``last_line``."""
    return reduce(
        lambda left, right: left.bitwiseXOR(right),
        [
            _rotate_left(get(line_hashes, last_line - lag), lag * _ROTATION_BITS % 64)
            for lag in range(window)
        ],
    )


def _make_span(first_line: Column, n_lines: Column) -> Column:
    return struct(first_line.alias("first_line"), n_lines.alias("n_lines"))


def _span_end(span: Column) -> Column:
    return span["first_line"] + span["n_lines"]


def _span_text(lines: Column, span: Column) -> Column:
    return array_join(F.slice(lines, span["first_line"] + 1, span["n_lines"]), "\n")


def chunk_spans(lines: Column, window: int = 2) -> Column:
    """Return the zero-based ``(first_line, n_lines)`` span of each chunk in an array of lines."""
    spans = transform(
        lines, lambda _, last_line: _make_span(last_line - (window - 1), lit(window))
    )
    return F.filter(spans, lambda span: span["first_line"] >= 0)


def _hash_chunks(
    documents: DataFrame, window: int, fingerprint: Callable[[Column], Column]
) -> DataFrame:
    """Return ``(key, span, hash)`` for every chunk of every document."""

    def build_chunks(line_hashes: Column) -> Column:
        return transform(
            chunk_spans(line_hashes, window),
            lambda span: struct(
                span.alias("span"),
                _rolling_hash(line_hashes, _span_end(span) - 1, window).alias("hash"),
            ),
        )

    hashes = transform(
        _split_lines(col("row.text")), lambda line: fingerprint(line).cast("long")
    )
    return documents.select("key", inline(_let(hashes, build_chunks)))


def _find_first_occurrences(documents: DataFrame) -> DataFrame:
    """Return ``(key, span)`` for each entry in ``spans`` that is the first occurrence of its exact text.

    When one line repeats consecutively, an identical chunk starts inside the first occurrence. It is treated as a
    first occurrence too, because removing it would truncate the original.
    """

    def build_chunk(lines: Column, span: Column) -> Column:
        def with_overlapping_matches(passage: Column) -> Column:
            starts = sequence(span["first_line"], _span_end(span) - 1)
            overlapping = transform(
                starts, lambda start: _make_span(start, span["n_lines"])
            )
            matches = F.filter(
                overlapping, lambda other: _span_text(lines, other) == passage
            )
            return struct(passage.alias("passage"), matches.alias("equals"))

        return _let(_span_text(lines, span), with_overlapping_matches)

    chunks = _let(
        _split_lines(col("row.text")),
        lambda lines: transform("spans", lambda span: build_chunk(lines, span)),
    )
    passages = documents.select("key", inline(chunks))
    first_occurrences = passages.groupBy("passage").agg(
        F.min(struct("key", "equals")).alias("first")
    )
    return first_occurrences.select("first.key", explode("first.equals").alias("span"))


def _merge_overlapping_spans(lines: Column, spans: Column) -> Column:
    """Merge overlapping spans in a sorted array, dropping merged spans that contain only whitespace."""
    first_spans = F.filter(
        spans,
        lambda span, i: ~null_to_false(
            _span_end(get(spans, i - 1)) > span["first_line"]
        ),
    )
    last_spans = F.filter(
        spans,
        lambda span, i: ~null_to_false(
            _span_end(span) > get(spans, i + 1)["first_line"]
        ),
    )
    merged = zip_with(
        first_spans,
        last_spans,
        lambda first, last: _make_span(
            first["first_line"], _span_end(last) - first["first_line"]
        ),
    )
    return F.filter(merged, lambda span: _span_text(lines, span).rlike(r"\S"))


def _remove_spans(lines: Column, spans: Column) -> Column:
    """Return the text that remains after removing the sorted ``spans`` from ``lines``."""
    starts = concat(array(lit(0)), transform(spans, _span_end))
    ends = concat(spans["first_line"], array(size(lines)))
    segments = zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return array_join(flatten(segments), "\n")


def _collect_spans_per_document(chunks: DataFrame) -> DataFrame:
    """Collect each document's spans into a sorted array. The hint avoids sorting the texts in the subsequent join."""
    return (
        chunks.groupBy("key")
        .agg(sort_array(collect_list("span")).alias("spans"))
        .hint("shuffle_hash")
    )


def remove_repeated_chunks(
    documents: DataFrame,
    window: int = 2,
    fingerprint: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Remove from ``text`` every passage of ``window`` or more lines that occurs earlier in the corpus.

    Lines are split on line feeds. Occurrences are ordered by ``doc_id`` (nulls last), then by line number; among
    duplicate rows, one is treated as the first. Adds ``removed_chunks`` (non-overlapping ``first_line`` and
    ``n_lines`` spans in the original text) and ``removed_lines``, replacing any existing columns with those names.

    Every row is returned. Null and empty texts, texts shorter than the window and whitespace-only passages are left
    unchanged; a later duplicate of any other text becomes empty. The first occurrence of a line is never removed.
    """
    if window < 1:
        raise ValueError("the rolling hash needs a window of at least one line")
    documents = wrap_with_key(documents, "doc_id")
    hashed = materialize(_hash_chunks(documents, window, fingerprint), "chunks")
    with_position_hash = hashed.withColumn("place", xxhash64("key", "span"))
    candidates = materialize(
        find_duplicate_rows(with_position_hash, ["hash"], "place").select(
            "key", "span"
        ),
        "suspects",
    )

    first_occurrences = _find_first_occurrences(
        documents.join(_collect_spans_per_document(candidates), "key")
    )
    duplicates = _collect_spans_per_document(
        candidates.join(first_occurrences, ["key", "span"], "left_anti")
    )

    text = col("row.text")
    spans = col("spans")
    removed = col("removed")
    merged_spans = when(spans.isNull(), array()).otherwise(
        _let(_split_lines(text), lambda lines: _merge_overlapping_spans(lines, spans))
    )
    return unwrap_rows(
        documents.join(duplicates, "key", "left").withColumn("removed", merged_spans),
        text=when(size(removed) == 0, text).otherwise(
            _let(_split_lines(text), lambda lines: _remove_spans(lines, removed))
        ),
        removed_chunks=removed,
        removed_lines=aggregate(
            removed, lit(0), lambda total, span: total + span["n_lines"]
        ),
    )
