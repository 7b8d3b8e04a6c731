"""Test line-chunk deduplication against a brute-force search for earlier occurrences of every passage."""

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import length, split, xxhash64

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    to_sorted_tuples,
    lines,
    make_partitioned_df,
    with_conflicting_columns,
    words,
)
from tests.support import as_tuples
from wardhouse.llm.line_chunks import chunk_spans, remove_repeated_chunks


def compute_line_chunks(spark, texts: list[str]) -> list[list[tuple[str, ...]]]:
    spans_by_doc = as_tuples(
        documents(spark, texts).select("doc_id", chunk_spans(split("text", "\n")))
    )
    lines_by_doc = [text.split("\n") for text in texts]
    return [
        [tuple(lines_by_doc[doc_id][start : start + size]) for start, size in spans]
        for doc_id, spans in spans_by_doc
    ]


def reference_line_dedup(
    texts: list[str], min_lines: int = 2
) -> list[tuple[int, str, int]]:
    seen, results = {}, []
    for doc_id, text in enumerate(texts):
        doc_lines, duplicate_indices = text.split("\n"), set()
        for start, end in combinations(range(len(doc_lines) + 1), 2):
            first_occurrence_end = seen.setdefault(
                tuple(doc_lines[start:end]), (doc_id, end)
            )
            if end - start >= min_lines and first_occurrence_end <= (doc_id, start):
                duplicate_indices.update(range(start, end))
        results.append(
            (
                doc_id,
                "\n".join(
                    line
                    for i, line in enumerate(doc_lines)
                    if i not in duplicate_indices
                ),
                len(duplicate_indices),
            )
        )
    return results


def test_chunks_cover_text_and_span_multiple_lines(spark):
    rng = random.Random(1)
    texts = ["\n".join(lines(rng, count)) for count in [*range(2, 12), 600]]
    for text, chunks in zip(texts, compute_line_chunks(spark, texts)):
        assert chunks == list(pairwise(text.split("\n")))
        assert min(map(len, chunks)) >= 2
    assert len(chunks) == 599


def test_chunking_is_shift_invariant(spark):
    rng = random.Random(2)
    passage = lines(rng, 80)
    baseline, *shifted = compute_line_chunks(
        spark,
        [
            "\n".join(lines(rng, offset) + passage + lines(rng, offset))
            for offset in range(6)
        ],
    )
    assert all(set(baseline) <= set(chunks) for chunks in shifted)


def test_chunking_of_identical_lines_is_shift_invariant_without_single_line_chunks(
    spark,
):
    rng = random.Random(4)
    passage = [line for line in lines(rng, 60) for _ in range(rng.randint(1, 9))]
    texts = [
        "\n".join(lines(rng, offset) + passage + lines(rng, offset))
        for offset in range(4)
    ]
    baseline, *shifted = compute_line_chunks(spark, texts)
    assert all(set(baseline) <= set(chunks) for chunks in shifted)
    texts += ["\n".join(["same"] * count) for count in range(2, 9)]
    for text, chunks in zip(texts, compute_line_chunks(spark, texts)):
        assert chunks == list(pairwise(text.split("\n")))
        assert min(map(len, chunks)) >= 2


def test_collapses_long_run_of_identical_lines(spark):
    rng = random.Random(5)
    prefix, suffix = lines(rng, 5), lines(rng, 5)
    deduped_df = remove_repeated_chunks(
        documents(spark, ["\n".join(prefix + ["again"] * 500 + suffix)])
    )
    remaining_lines = deduped_df.first().text.split("\n")
    assert [line for line in remaining_lines if line != "again"] == prefix + suffix
    assert remaining_lines.count("again") == 2


@pytest.mark.parametrize(
    "fingerprint",
    [xxhash64, lambda passage: length(passage) % 2],
    ids=["sound", "colliding"],
)
def test_keeps_only_first_occurrence_of_exact_duplicates(spark, fingerprint):
    rng = random.Random(3)
    passages = [lines(rng, count) for count in (2, 9, 30)] + [
        ["same"] * 7,
        ["a", "b"] * 9,
    ]
    texts = [
        "\n".join(lines(rng, rng.randrange(4)) + sum(rng.choices(passages, k=2), []))
        for _ in range(60)
    ]
    texts += [
        "\n".join(lines(rng, 10)),
        "\n".join(passages[2]).upper(),
        "\r\n".join(passages[2]),
    ]
    expected = reference_line_dedup(texts)
    deduped_df = remove_repeated_chunks(
        documents(spark, texts), fingerprint=fingerprint
    )
    assert as_tuples(deduped_df, "doc_id", "text", "removed_lines") == expected
    assert [num_removed for *_, num_removed in expected[-3:]] == [0, 0, 0]


def test_fully_removes_short_duplicate_passage_between_other_lines(spark):
    rng, texts, expected = random.Random(6), [], []
    for size in [*range(2, 9)] * 20:
        passage = [" ".join(words(rng, 27)) for _ in range(size)]
        original_text = "\n".join(
            lines(rng, rng.randrange(5)) + passage + lines(rng, rng.randrange(5))
        )
        prefix = lines(rng, rng.randrange(5))
        suffix = lines(rng, rng.randrange(5))
        expected += [
            (len(texts), original_text, []),
            (len(texts) + 1, "\n".join(prefix + suffix), [(len(prefix), size)]),
        ]
        texts += [original_text, "\n".join(prefix + passage + suffix)]
    assert (
        as_tuples(
            remove_repeated_chunks(documents(spark, texts)),
            "doc_id",
            "text",
            "removed_chunks",
        )
        == expected
    )


@pytest.mark.parametrize("window", [2, 3])
def test_overlapping_and_self_overlapping_passages_match_reference(spark, window):
    rng = random.Random(7)
    texts = [
        "\n".join(f"{i // 3} {rng.choice('aaabc')}" for _ in range(rng.randint(1, 12)))
        for i in range(300)
    ]
    deduped_df = remove_repeated_chunks(documents(spark, texts), window)
    assert as_tuples(
        deduped_df, "doc_id", "text", "removed_lines"
    ) == reference_line_dedup(texts, window)


def test_removes_blank_lines_only_inside_duplicate_passages(spark):
    texts = ["a\n\n\n\nb", "c\na\n\n\n\nb\nd", "e\n\n\n\nf"]
    deduped_df = remove_repeated_chunks(documents(spark, texts))
    assert as_tuples(deduped_df, "doc_id", "text") == [
        (0, texts[0]),
        (1, "c\nd"),
        (2, texts[2]),
    ]


def test_preserves_single_lines_blank_chunks_and_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "one line", "one line", "\n \n", "\n \n", None]
    deduped_df = remove_repeated_chunks(
        with_conflicting_columns(documents(spark, texts), "spans", "removed_lines")
    )
    assert as_tuples(
        deduped_df,
        "doc_id",
        "text",
        "removed_lines",
        "removed_chunks",
        "spans",
        "`a.b`",
    ) == [(doc_id, text, 0, [], "own", "own") for doc_id, text in enumerate(texts)]


def test_treats_duplicate_rows_and_null_ids_as_later_occurrences(spark):
    deduped_df = remove_repeated_chunks(
        make_partitioned_df(
            spark, [(None, "a\nb"), (7, "a\nb"), (7, "a\nb"), (7, "c\nd")]
        )
    )
    expected = [(None, ""), (7, "a\nb"), (7, ""), (7, "c\nd")]
    assert to_sorted_tuples(
        deduped_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(expected)


def test_handles_very_long_text_and_hot_key(spark):
    long_text = "\n".join(map(str, range(100_000)))
    deduped_df = remove_repeated_chunks(
        documents(spark, [long_text, long_text, *["hot\nchunk"] * 5000])
    )
    assert as_tuples(deduped_df.filter("text != ''"), "doc_id", "text") == [
        (0, long_text),
        (2, "hot\nchunk"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(documents(spark, [])).collect() == []
