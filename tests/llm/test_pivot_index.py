"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    to_sorted_tuples,
    reference_component_ids,
    make_partitioned_df,
    with_conflicting_columns,
)
from tests.support import as_tuples
from wardhouse.llm.pivot_index import PivotIndex, near_duplicate_vectors

COSINE_THRESHOLD = 0.93


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """Return random unit vectors with exactly the given cosine similarity to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (
        l2_normalize(vectors) @ l2_normalize(vectors).T >= COSINE_THRESHOLD
    ) & (labels[:, None] == labels)
    component_ids = reference_component_ids(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (n, match_count - 1, component_ids[n], component_ids[n] == n)
        for n, match_count in enumerate(adjacency.sum(axis=1).tolist())
    ]


def dedup_with_index(
    spark, vectors: np.ndarray, labels: np.ndarray, index: PivotIndex
) -> list[tuple]:
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    return as_tuples(
        near_duplicate_vectors(
            make_partitioned_df(spark, rows, EMBEDDINGS_SCHEMA), COSINE_THRESHOLD, index
        )
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [
            originals,
            rotate_to_cosine(rng, originals[:1500], 0.9301),
            rotate_to_cosine(rng, originals[1500:], 0.9299),
        ]
    )
    labels = np.zeros(len(vectors), int)
    actual = np.array(dedup_with_index(spark, vectors, labels, PivotIndex()))
    expected = np.array(brute_force_dedup(vectors, labels))
    assert (actual[:, 1] <= expected[:, 1]).all()
    assert actual[:, 1].sum() / expected[:, 1].sum() >= 0.99


@pytest.mark.parametrize(
    ("piece_rows", "closeness"), [(1024, 0.995), (60, 0.991), (60, 0.975)]
)
def test_dense_clusters_chains_and_duplicates_match_brute_force(
    spark, piece_rows, closeness
):
    rng = np.random.default_rng(2)
    centre, chain_start = l2_normalize(rng.normal(size=(2, 32)))
    cluster = rotate_to_cosine(rng, np.tile(centre, (400, 1)), closeness)
    chain = [chain_start]
    for _ in range(40):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.96))
    vectors = np.vstack(
        [cluster, cluster[:50], 3 * cluster[:5], chain, rng.normal(size=(500, 32))]
    )
    labels = np.where(np.arange(len(vectors)) < 100, 1, 0)
    order = rng.permutation(len(vectors))
    vectors, labels = vectors[order], labels[order]
    assert dedup_with_index(
        spark, vectors, labels, PivotIndex(piece_rows=piece_rows)
    ) == brute_force_dedup(vectors, labels)


def test_counts_neighbours_in_cluster_too_large_for_pairwise_comparison(spark):
    rng, size = np.random.default_rng(3), 100_000
    cluster = rotate_to_cosine(
        rng, np.tile(l2_normalize(rng.normal(size=8)), (size, 1)), 0.998
    )
    actual = dedup_with_index(spark, cluster, np.zeros(size, int), PivotIndex())
    assert actual == [(n, size - 1, 0, n == 0) for n in range(size)]


def test_invalid_vectors_match_nothing_and_duplicate_rows_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    unmatched_rows = [(10 + n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    unmatched_rows += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0, 0.0], 0),
    ]
    duplicate_rows = [
        (1, [1.0, 1.0], 0),
        (1, [1.0, 1.0], 0),
        (2, [1e300, 1e300], 0),
        (None, [1e-300, 1e-300], 0),
    ]
    result_df = near_duplicate_vectors(
        with_conflicting_columns(
            make_partitioned_df(
                spark, unmatched_rows + duplicate_rows, EMBEDDINGS_SCHEMA
            ),
            "vector",
        ),
        COSINE_THRESHOLD,
    )
    expected = [
        (1, 3, 1, True),
        (1, 3, 1, False),
        (2, 3, 1, False),
        (None, 3, 1, False),
    ]
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        expected + [(n, 0, n, True) for n, *_ in unmatched_rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_vectors(
            make_partitioned_df(spark, [], EMBEDDINGS_SCHEMA), COSINE_THRESHOLD
        ).collect()
        == []
    )
