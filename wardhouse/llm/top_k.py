"""Exact top-k inner product search using Fagin's threshold algorithm.

Candidates are sorted along each dimension. A query scans each sorted list from the top or bottom, depending on
the sign of its component, and fully scores every candidate it sees. The values at the current depth give an upper
bound on the score of any unseen candidate, so the scan stops once that bound falls below the kth best score.

Queries and candidates are hash-partitioned into blocks, and each (query block, candidate block) pair is processed
in a task of bounded size; nothing is broadcast. The queries in a block scan the lists in lockstep, so scoring is
a matrix multiplication. Components are quantized to integers, which makes scores and ties exact.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from wardhouse.llm import arrays
from wardhouse.llm.rows import all_finite, wrap_with_key
from wardhouse.llm.workers import prepare_workers

_SCORE_BATCH_SIZE = 512
_MAX_SCORE = 2**63 - 1
_NO_SCORE = -_MAX_SCORE - 1


def _quantize(
    queries: np.ndarray, candidates: np.ndarray, scale: float
) -> list[np.ndarray]:
    """Return ``floor(scale * x)`` as doubles if they can represent every score exactly, otherwise as Python ints."""
    with np.errstate(over="ignore"):
        matrices = [
            np.nan_to_num(np.floor(matrix * scale)) for matrix in (queries, candidates)
        ]
        score_bound = (
            np.abs(matrices[0]).max(initial=0)
            * np.abs(matrices[1]).max(initial=0)
            * queries.shape[1]
        )
    return (
        matrices
        if score_bound < 2**53
        else [np.frompyfunc(int, 1, 1)(matrix) for matrix in matrices]
    )


def _to_int64_scores(products: np.ndarray) -> np.ndarray:
    return (
        np.clip(products, -_MAX_SCORE, _MAX_SCORE)
        if products.dtype == object
        else products
    ).astype(np.int64)


class _TopK:
    """Running top ``k`` candidates per query, ordered by descending score and then ascending candidate index."""

    def __init__(self, n_queries: int, k: int):
        self.scores = np.full((n_queries, k), _NO_SCORE)
        self.candidates = np.full((n_queries, k), -1)

    def offer(
        self, queries: np.ndarray, candidates: np.ndarray, scores: np.ndarray
    ) -> None:
        k = self.scores.shape[1]
        row, column = np.nonzero(scores >= self.scores[queries, -1:])
        all_rows = np.concatenate([np.repeat(np.arange(len(queries)), k), row])
        all_scores = np.concatenate([self.scores[queries].ravel(), scores[row, column]])
        all_candidates = np.concatenate(
            [self.candidates[queries].ravel(), candidates[column]]
        )
        order = np.lexsort((all_candidates, ~all_scores, all_rows))
        top_idx = order[
            arrays.lengths_to_offsets(np.bincount(all_rows))[:-1, None] + np.arange(k)
        ]
        self.scores[queries], self.candidates[queries] = (
            all_scores[top_idx],
            all_candidates[top_idx],
        )


def threshold_search(
    queries: np.ndarray, candidates: np.ndarray, exclude_idx: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each query's top ``k`` candidate indices (padded with -1), their scores, and the number of scores computed.

    ``exclude_idx`` holds the index of the candidate to skip for each query, or -1 for none.
    """
    sorted_idx = np.argsort(candidates, axis=0)
    dimensions = np.arange(candidates.shape[1])
    top_k = _TopK(len(queries), k)
    active = np.arange(len(queries))
    seen = np.zeros(len(candidates), bool)
    depth = n_scored = 0
    while active.size and not seen.all():
        active_queries = queries[active]
        next_depth = min(depth + depth // 4 + 1, len(candidates))
        from_top = sorted_idx[::-1][depth:next_depth]
        from_bottom = sorted_idx[depth:next_depth]
        scanned = np.append(
            from_top[:, (active_queries >= 0).any(axis=0)],
            from_bottom[:, (active_queries < 0).any(axis=0)],
        )
        unscored = arrays.distinct(scanned[~seen[scanned]])
        seen[unscored] = True
        for start in range(0, len(unscored), _SCORE_BATCH_SIZE):
            batch = unscored[start : start + _SCORE_BATCH_SIZE]
            scores = _to_int64_scores(active_queries @ candidates[batch].T)
            scores[exclude_idx[active, None] == batch] = _NO_SCORE
            top_k.offer(active, batch, scores)
        n_scored = n_scored + len(active) * len(unscored)
        depth = next_depth

        highest = candidates[from_top[-1], dimensions]
        lowest = candidates[from_bottom[-1], dimensions]
        upper_bound = _to_int64_scores(
            np.maximum(active_queries, 0) @ highest
            + np.minimum(active_queries, 0) @ lowest
        )
        # Keep scanning on equality: an unseen candidate that matches the kth score may still win the tie-break.
        active = active[upper_bound >= top_k.scores[active, -1]]
    return top_k.candidates, top_k.scores, n_scored


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, scale: float
) -> pa.Table:
    candidates = candidates.sort_by("key")
    embedding_cols = queries["embedding"], candidates["embedding"]
    dim = max(pc.max(pc.list_value_length(col)).as_py() or 1 for col in embedding_cols)
    self_idx = (
        pc.index_in(queries["key"], candidates["key"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    top_idx, scores, _ = threshold_search(
        *_quantize(
            *[arrays.to_dense_matrix(col, dim) for col in embedding_cols], scale
        ),
        self_idx,
        k
    )
    query_idx, rank = np.nonzero(top_idx >= 0)
    columns = {
        "query_key": queries["key"].take(query_idx),
        "query_id": queries["vec_id"].take(query_idx),
        "key": candidates["key"].take(top_idx[query_idx, rank]),
        "vec_id": candidates["vec_id"].take(top_idx[query_idx, rank]),
        "score": scores[query_idx, rank],
    }
    return pa.table(columns)


def _assign_block(n_blocks: int) -> Column:
    return pmod(xxhash64("key"), lit(n_blocks)).cast("int")


def _explode_blocks(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def top_inner_products(
    embeddings: DataFrame,
    is_query: Column,
    k: int,
    scale: float = 1024,
    query_rows: int = 4096,
    candidate_cells: int = 2**20,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the ``k`` highest-scoring other rows of each ``is_query`` row.

    Each ``embedding`` component ``x`` is quantized to ``floor(scale * x)``, and the score is the inner product,
    clamped to the bigint range. Ties are broken by ascending ``vec_id``, nulls last. Each task processes about
    ``query_rows`` queries against candidates totalling about ``candidate_cells`` components.

    Vectors that are null or contain a null or non-finite component are excluded. Shorter vectors are zero-padded.
    Duplicate rows count as separate queries and candidates. Other columns are used only to evaluate ``is_query``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare_workers(embeddings.sparkSession)
    flagged = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        "embedding",
        is_query.alias("is_query"),
    )
    valid_df = (
        wrap_with_key(flagged, "vec_id")
        .select("key", "row.*")
        .filter(all_finite(F.col("embedding")))
    )
    n_queries, n_cells = valid_df.agg(
        count_if("is_query"), F.sum(size("embedding") + 1)
    ).first()
    query_blocks = max(math.ceil(n_queries / query_rows), 1)
    candidate_blocks = math.ceil((n_cells or 1) / candidate_cells)

    def group_by_block(
        df: DataFrame, query_block: Column, candidate_block: Column
    ) -> GroupedData:
        names = ["query_block", "candidate_block", "key", "vec_id", "embedding"]
        return (
            df.select(query_block, candidate_block, *names[2:])
            .toDF(*names)
            .groupBy(*names[:2])
        )

    queries = group_by_block(
        valid_df.filter("is_query"),
        _assign_block(query_blocks),
        _explode_blocks(candidate_blocks),
    )
    candidates = group_by_block(
        valid_df, _explode_blocks(query_blocks), _assign_block(candidate_blocks)
    )
    block_results = queries.cogroup(candidates).applyInArrow(
        lambda query_table, candidate_table: _search_block(
            query_table, candidate_table, k, scale
        ),
        "query_key long, query_id long, key long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_key").orderBy(desc("score"), "key")
    )
    return block_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)
