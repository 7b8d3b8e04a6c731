"""Test the top-k threshold algorithm against a brute-force sort of all scores."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    to_sorted_tuples,
    make_partitioned_df,
    with_conflicting_columns,
)
from wardhouse.llm.top_k import threshold_search, top_inner_products

SMALL_VECTORS = st.lists(
    st.lists(st.integers(-3, 3), min_size=3, max_size=3), min_size=1, max_size=40
)


def brute_force_top_k(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    quantized = {
        n: [math.floor(1024 * x) for x in vector] for n, vector in vectors.items()
    }

    def score(a: int, b: int) -> int:
        return max(
            min(sum(x * y for x, y in zip(quantized[a], quantized[b])), 2**63 - 1),
            1 - 2**63,
        )

    ranked = {
        query: sorted((-score(query, n), n) for n in quantized if n != query)[:k]
        for query in query_ids
    }
    return [
        (query, rank, n, -neg_score)
        for query in query_ids
        for rank, (neg_score, n) in enumerate(ranked[query], 1)
    ]


@settings(deadline=None)
@given(SMALL_VECTORS, SMALL_VECTORS, st.integers(1, 5))
def test_early_termination_matches_full_sort_including_ties(queries, candidates, k):
    queries = np.array(queries, float)
    candidates = np.array(candidates, float)
    top_indices, _, _ = threshold_search(
        queries, candidates, np.full(len(queries), -1), k
    )
    assert (
        top_indices[:, : len(candidates)]
        == np.argsort(-queries @ candidates.T, axis=1, kind="stable")[:, :k]
    ).all()


def test_tight_bound_prunes_most_candidates():
    rng = np.random.default_rng(1)
    queries, candidates = (
        np.floor(rng.normal(size=(count, 3)) * 1000) for count in (20, 20_000)
    )
    assert (
        threshold_search(queries, candidates, np.full(20, -1), 10)[2]
        < 0.25 * 20 * 20_000
    )


@pytest.mark.parametrize(
    "blocks",
    [{}, {"query_rows": 7, "candidate_cells": 900}],
    ids=["one block", "many blocks"],
)
def test_matches_brute_force_with_many_ties(spark, blocks):
    rng = np.random.default_rng(2)
    distinct_vectors = rng.normal(size=(300, 8))
    vectors = dict(
        zip(
            range(-200, 400),
            distinct_vectors[
                rng.integers(0, 300, 600) * rng.integers(0, 2, 600)
            ].tolist(),
        )
    )
    result_df = top_inner_products(
        make_partitioned_df(spark, vectors.items(), EMBEDDINGS_SCHEMA),
        col("vec_id") % 20 == 0,
        10,
        **blocks,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        vectors, list(range(-200, 400, 20)), 10
    )


def test_invalid_vectors_are_excluded_and_large_scores_stay_exact(spark):
    valid_vectors = {
        0: [1.0, -2.0],
        1: [],
        2: [0.5],
        3: [1e6 + 0.001, 3.0, 1.0],
        4: [1e6 + 0.003, 0.0],
        5: [-1e30, 0.0],
    }
    invalid_vectors = {6: None, 7: [None, 1.0], 8: [math.nan, 1.0], 9: [-math.inf, 1.0]}
    embeddings = with_conflicting_columns(
        make_partitioned_df(
            spark, (valid_vectors | invalid_vectors).items(), EMBEDDINGS_SCHEMA
        ),
        "score",
        "rank",
        "is_query",
    )
    result_df = top_inner_products(embeddings, lit(True), 10)
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        valid_vectors, list(valid_vectors), 10
    )


def test_duplicate_rows_match_each_other_and_null_ids_rank_last_in_ties(spark):
    embeddings = make_partitioned_df(
        spark, [(None, [1.0]), (1, [1.0]), (1, [1.0])], EMBEDDINGS_SCHEMA
    )
    result_df = top_inner_products(embeddings, col("vec_id") == 1, 5, scale=1)
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        [(1, 1, 1, 1), (1, 2, None, 1)] * 2
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]],
    ids=["empty", "alone", "no query"],
)
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert (
        top_inner_products(
            make_partitioned_df(spark, rows, EMBEDDINGS_SCHEMA), col("vec_id") == 0, 3
        ).collect()
        == []
    )
