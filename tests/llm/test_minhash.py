"""Test MinHash near-duplicate detection against brute-force pairwise Jaccard similarity."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    to_sorted_tuples,
    reference_component_ids,
    reference_tokenize,
    make_partitioned_df,
    with_conflicting_columns,
    words,
)
from tests.support import as_tuples
from wardhouse.llm.minhash import (
    TILE_BYTES,
    drop_near_duplicates,
    near_duplicate_groups,
)
from wardhouse.llm.shingles import Similarity

TRIGRAM_SIMILARITY = Similarity(shingle_words=3, threshold=0.85)


def brute_force_dedup(texts: list[str | None], similarity: Similarity) -> list[tuple]:
    def extract_shingles(text: str | None) -> set[tuple[str, ...]]:
        tokens = reference_tokenize(text)
        shingle_size = similarity.shingle_words
        return {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }

    shingle_sets = list(map(extract_shingles, texts))
    threshold = Fraction(str(similarity.threshold))
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a & b and len(a & b) >= threshold * len(a | b)
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in reference_component_ids(
            range(len(shingle_sets)), edges
        ).items()
    ]


@pytest.fixture(scope="module")
def texts():
    """Return a shuffled corpus for near-duplicate detection.

    It contains exact duplicates, template variants on both sides of the similarity threshold, a long chain of
    near-duplicates, and texts that share a passage.
    """
    rng = random.Random(1)
    template = words(rng, 150)
    passage = words(rng, 60)
    chain = [words(rng, 120)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 2))
    variants = [
        replace_random_words(rng, template, rng.choice([1, 2, 2, 3, 3, 4, 6]))
        for _ in range(120)
    ]
    outlier_pairs = [
        replace_random_words(rng, outlier, 1)
        for outlier in [replace_random_words(rng, template, 7) for _ in range(15)] * 2
    ]
    shared_prefix_docs = [passage + words(rng, rng.randrange(3, 50)) for _ in range(60)]
    all_texts = [
        " ".join(tokens)
        for tokens in [
            *chain,
            *variants,
            *variants[:9],
            *outlier_pairs,
            *shared_prefix_docs,
        ]
    ]
    all_texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  Words",
        "two\twords\n",
        "É",
        "é",
    ]
    return rng.sample(all_texts, len(all_texts))


@pytest.mark.parametrize(
    ("similarity", "tile_bytes"),
    [
        (TRIGRAM_SIMILARITY, TILE_BYTES),
        (TRIGRAM_SIMILARITY, 12_000),
        (Similarity(), 40_000),
    ],
)
def test_components_match_brute_force(spark, texts, similarity, tile_bytes):
    groups_df = near_duplicate_groups(documents(spark, texts), similarity, tile_bytes)
    assert as_tuples(groups_df) == brute_force_dedup(texts, similarity)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_text(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    long_text = make_text("c", 100_000)
    texts = [
        make_text("a", 102),
        make_text("a", 87),
        make_text("b", 102),
        make_text("b", 86),
        long_text,
        f"{long_text} {make_text('d', 30_000)}",
        f"x {long_text}",
    ]
    actual = as_tuples(
        near_duplicate_groups(documents(spark, texts), TRIGRAM_SIMILARITY)
    )
    assert [component_id for _, _, component_id, _ in actual] == [0, 0, 2, 3, 4, 5, 4]


def test_half_key_collision_rate_matches_independent_permutations():
    def compute_half_keys(offset: int) -> np.ndarray:
        texts = [
            " ".join(f"{pair_id}-{i + offset}" for i in range(92))
            for pair_id in range(2000)
        ]
        return np.array(
            TRIGRAM_SIMILARITY.sketch(pa.array(texts)).field("half_keys").to_pylist()
        )

    match_counts = (compute_half_keys(0) == compute_half_keys(10)).sum(axis=1)
    num_half_keys = TRIGRAM_SIMILARITY.halves
    match_prob = 0.8**4
    assert match_counts.mean() == pytest.approx(num_half_keys * match_prob, rel=0.03)
    assert match_counts.var() == pytest.approx(
        num_half_keys * match_prob * (1 - match_prob), rel=0.15
    )


def test_large_exact_and_near_duplicate_groups_each_form_one_component(spark):
    rng = random.Random(2)
    template = words(rng, 100)
    texts = [
        "an exact copy",
        *[" ".join(replace_random_words(rng, template, 1)) for _ in range(3000)],
        *["an exact copy"] * 3000,
    ]
    groups_df = near_duplicate_groups(
        documents(spark, texts), TRIGRAM_SIMILARITY, tile_bytes=2**18
    )
    assert as_tuples(groups_df.groupBy("component_id").count()) == [
        (0, 3001),
        (1, 3000),
    ]


def test_deduplicates_rows_and_preserves_columns(spark):
    rows = [
        (None, "a b"),
        (5, "a b"),
        (5, "a b"),
        (5, "c"),
        (None, "d"),
        (6, None),
        (6, None),
    ]
    corpus_df = with_conflicting_columns(
        make_partitioned_df(spark, rows), "kept", "digest"
    )
    deduped_df = drop_near_duplicates(corpus_df)
    assert deduped_df.columns == corpus_df.columns
    assert to_sorted_tuples(
        row[:2] for row in deduped_df.collect()
    ) == to_sorted_tuples(rows[2:])


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
