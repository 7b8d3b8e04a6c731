"""Near-duplicate embedding detection using a pivot-permutation index.

Nearby vectors rank a set of reference points (pivots) by distance in nearly the same order. Each distinct vector
is therefore represented by a permutation of its nearest pivots, nearest first, and added to the inverted lists of
the first few. Two vectors in a list are candidates if their permutations share enough pivots, and candidates are
verified by cosine similarity.

Long lists are split into blocks (the ``piece`` column), and each pair of blocks is compared in its own task. A pair
of vectors is counted only in the lowest-numbered list containing both, so tasks return additive counts and one edge
per vector rather than all pairs.

A large cluster of near-duplicates almost certainly contains a pivot. The vectors within half the threshold angle of
a pivot form its core. They all match each other by the triangle inequality, so they are counted without comparison.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    exists,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wardhouse.llm import arrays
from wardhouse.llm.rows import (
    all_finite,
    wrap_with_key,
    with_struct_fields,
    with_component_ids,
)
from wardhouse.llm.workers import prepare_workers
from wardhouse.operators.groups import join_groups
from wardhouse.sources.storage import materialize, materialize_with_cleanup

_MAX_MATMUL_CELLS = 2**21
_PIVOTS_PER_SQRT_N = 4
_ROUNDING_MARGIN = 1e-9

# Minimum cosine distance between pivots, as a multiple of the threshold distance. Near-duplicates would rank
# tightly clustered pivots in random order.
_PIVOT_SPACING = 3


@dataclass(frozen=True)
class PivotIndex:
    """Parameters of the pivot-permutation index.

    Pivots are selected from a sample of ``4 * sqrt(n)`` of the ``n`` distinct vectors, capped at ``max_pivots``.
    Each vector is represented by its ``described_by`` nearest pivots and indexed under the first ``listed_under``.
    Candidate pairs must share at least ``min_shared`` pivots. Inverted lists are split into blocks of about
    ``piece_rows`` vectors.
    """

    max_pivots: int = 16_384
    described_by: int = 24
    listed_under: int = 8
    min_shared: int = 7
    piece_rows: int = 1024

    def __post_init__(self):
        if (
            min(vars(self).values()) < 1
            or max(self.listed_under, self.min_shared) > self.described_by
        ):
            raise ValueError(f"impossible parameters: {self}")


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise each vector, first scaling by its largest component so the squares don't overflow or underflow."""
    rows = arrays.to_dense_matrix(vectors)
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _select_pivots(nodes: DataFrame, threshold: float, index: PivotIndex) -> np.ndarray:
    sample_size = min(
        index.max_pivots, math.ceil(_PIVOTS_PER_SQRT_N * math.sqrt(nodes.count()))
    )
    sample = _normalize_rows(
        nodes.orderBy(xxhash64("node"), "node")
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
    )
    pivots, n_pivots = np.empty_like(sample), 0
    for vector in sample:
        if not n_pivots or (pivots[:n_pivots] @ vector).max() < 1 - _PIVOT_SPACING * (
            1 - threshold
        ):
            pivots[n_pivots], n_pivots = vector, n_pivots + 1
    return pivots[:n_pivots]


def _with_nearest_pivots(
    nodes: DataFrame, pivots: np.ndarray, threshold: float, index: PivotIndex
) -> DataFrame:
    """Add each vector's dimension (``width``), its ``permutation`` of nearest pivots, and its ``core``, if any."""
    core_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    broadcast_pivots = nodes.sparkSession.sparkContext.broadcast(pivots)
    n_nearest = min(index.described_by, len(pivots))
    batch_size = _MAX_MATMUL_CELLS // max(len(pivots), 1) + 1

    def rank_pivots(vectors: pa.Array) -> pa.StructArray:
        rows = _normalize_rows(vectors)[:, : broadcast_pivots.value.shape[1]]
        cosines = rows @ broadcast_pivots.value[:, : rows.shape[1]].T
        nearest = np.argpartition(-cosines, n_nearest - 1, axis=1)[
            :, :n_nearest
        ].astype(np.int32)
        nearest = np.take_along_axis(
            nearest, np.argsort(-np.take_along_axis(cosines, nearest, 1), axis=1), 1
        )
        permutations = pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * n_nearest, nearest.ravel()
        )
        cores = pa.array(nearest[:, 0], mask=cosines.max(axis=1) < core_cosine)
        return pa.StructArray.from_arrays(
            [permutations, cores], ["permutation", "core"]
        )

    @arrow_udf("permutation array<int>, core int")
    def rank_pivots_udf(vectors: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                rank_pivots(vectors.slice(start, batch_size))
                for start in range(0, len(vectors), batch_size)
            ]
        )

    return with_struct_fields(
        nodes.withColumn("width", size("vector")),
        rank_pivots_udf("vector"),
        ["permutation", "core"],
    )


def _find_core_links(indexed_nodes: DataFrame) -> DataFrame:
    """Return ``(node, links, root)`` for the links within each core."""
    members = indexed_nodes.filter(isnotnull("core"))
    keys = ["label", "width", "core"]
    cores = members.groupBy(*keys).agg(
        count("*").alias("group_size"),
        F.sum("copies").alias("rows"),
        F.min("node").alias("root"),
    )
    joined = join_groups(members, cores, keys, "node", only=col("group_size") > 1)
    return joined.select("node", (col("rows") - col("copies")).alias("links"), "root")


def _build_comparison_groups(indexed_nodes: DataFrame, index: PivotIndex) -> DataFrame:
    """Replicate each inverted-list entry once for every block of its list that it must be compared with.

    The largest core in a list (``crowd``) gets dedicated blocks, which are compared only with the ``mixed`` blocks
    and not with each other.
    """
    entries = indexed_nodes.withColumn(
        "pivot", explode(F.slice("permutation", 1, index.listed_under))
    )
    keys = ["label", "width", "pivot"]
    n_mixed_blocks = col("mixed")
    largest_core = F.max(when(isnotnull("core"), struct("count", "core")))
    list_stats = (
        entries.groupBy(*keys, "core")
        .count()
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("group_size"),
            largest_core["core"].alias("crowd"),
            ceil(zeroifnull(largest_core["count"]) / index.piece_rows).alias("crowded"),
            ceil(
                (F.sum("count") - zeroifnull(largest_core["count"])) / index.piece_rows
            ).alias("mixed"),
        )
    )
    in_largest_core = col("core") == col("crowd")
    node_hash = xxhash64("node")
    block_id = when(
        in_largest_core, n_mixed_blocks + pmod(node_hash, "crowded")
    ).otherwise(pmod(node_hash, n_mixed_blocks))
    n_replicas = when(in_largest_core, n_mixed_blocks).otherwise(
        n_mixed_blocks + col("crowded")
    )
    replicated = join_groups(
        entries,
        list_stats,
        keys,
        "node",
        only=(col("group_size") > 1) & (n_mixed_blocks > 0),
    ).select(
        *entries.columns,
        block_id.alias("piece"),
        explode(sequence(lit(0), n_replicas - 1)).alias("met"),
    )
    return replicated.withColumns(
        {"low": least("piece", "met"), "high": greatest("piece", "met")}
    ).drop("met")


def _count_shared_pivots(
    left: np.ndarray, right: np.ndarray, below: float = math.inf
) -> np.ndarray:
    """Count the pivots with an id less than ``below`` shared by each pair of ``left`` and ``right`` permutations."""
    pivots, columns = np.unique(np.vstack([left, right]), return_inverse=True)
    inverted = np.zeros((len(pivots), len(right)), np.min_scalar_type(left.shape[1]))
    inverted[columns[len(left) :], np.arange(len(right))[:, None]] = right < below
    return sum(inverted[column] for column in columns[: len(left)].T)


def _find_component_roots(
    n_rows: int, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Return the lowest index in each row's connected component, given a ``left``-by-``right`` adjacency matrix."""
    roots = np.arange(n_rows, dtype=np.int32)
    while True:
        new_roots = roots.copy()
        np.minimum.at(
            new_roots,
            roots[left],
            np.where(adjacency, roots[right], n_rows).min(axis=1, initial=n_rows),
        )
        np.minimum.at(
            new_roots,
            roots[right],
            np.where(adjacency.T, roots[left], n_rows).min(axis=1, initial=n_rows),
        )
        while not np.array_equal(new_roots, new_roots[new_roots]):
            new_roots = new_roots[new_roots]
        if np.array_equal(new_roots, roots):
            return roots
        roots = new_roots


def _compare_group(entries: pa.Table, threshold: float, index: PivotIndex) -> pa.Table:
    """Compare two blocks, or one block with itself, and return ``(node, links, root)`` for vectors with a match."""
    pivot, low, high = (entries[name][0].as_py() for name in ("pivot", "low", "high"))
    nodes, copies, block_ids = (
        entries[name].to_numpy() for name in ("node", "copies", "piece")
    )
    permutations = (
        pc.list_flatten(entries["permutation"]).to_numpy().reshape(len(nodes), -1)
    )
    indexed_pivots = permutations[:, : index.listed_under]
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)

    min_shared = min(index.min_shared, permutations.shape[1])
    candidates = (
        _count_shared_pivots(permutations[left], permutations[right]) >= min_shared
    )
    candidates &= (
        _count_shared_pivots(indexed_pivots[left], indexed_pivots[right], below=pivot)
        == 0
    )
    cores = entries["core"].fill_null(-1).to_numpy()
    candidates &= (cores[left, None] != cores[right]) | (cores[right] < 0)
    if low == high:
        candidates = np.triu(candidates, 1)
    row_mask = candidates.any(axis=1)
    column_mask = candidates.any(axis=0)
    left = left[row_mask]
    right = right[column_mask]
    vectors = _normalize_rows(entries["vector"])
    adjacency = candidates[row_mask][:, column_mask] & (
        vectors[left] @ vectors[right].T >= threshold
    )

    link_counts = np.zeros(len(nodes), np.int64)
    link_counts[left] += adjacency @ copies[right]
    link_counts[right] += copies[left] @ adjacency
    roots = nodes[_find_component_roots(len(nodes), left, right, adjacency)]
    return pa.table(
        {
            "node": nodes[link_counts > 0],
            "links": link_counts[link_counts > 0],
            "root": roots[link_counts > 0],
        }
    )


def _cluster_distinct_vectors(
    valid_rows: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    """Return one row per distinct ``(label, vector)``, with its ``n_links`` and connected component."""
    distinct_vectors = valid_rows.groupBy("label", "vector").agg(
        F.min("key").alias("node"),
        F.min("vec_id").alias("node_id"),
        count("*").alias("copies"),
    )
    nodes = materialize(distinct_vectors, "distinct-vectors")
    pivots = _select_pivots(nodes, threshold, index)
    indexed_nodes = materialize(
        _with_nearest_pivots(nodes.drop("node_id"), pivots, threshold, index),
        "permutations",
    )
    block_links = (
        _build_comparison_groups(indexed_nodes, index)
        .groupBy("label", "width", "pivot", "low", "high")
        .applyInArrow(
            lambda entries: _compare_group(entries, threshold, index),
            "node long, links long, root long",
        )
    )
    links = materialize(
        block_links.unionByName(_find_core_links(indexed_nodes)), "links"
    )
    edges = links.filter(col("node") != col("root")).select(
        col("node").alias("a"), col("root").alias("b")
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = zeroifnull("links") + col("copies") - 1
    labelled = with_component_ids(nodes, edges).join(link_counts, "node", "left")
    return labelled.select(
        "label",
        "vector",
        "first_key",
        "component_id",
        n_links.alias("n_links"),
        col("copies").alias("group_size"),
    )


def near_duplicate_vectors(
    embeddings: DataFrame, threshold: float, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return each row's ``vec_id``, its ``n_links`` to other rows, its ``component_id`` and a ``kept`` flag.

    Two rows are linked if they have the same ``label``, the index selects them as candidates, and the cosine
    similarity of their ``embedding`` (in double precision) is at least ``threshold``. There are no false positives
    and few false negatives. Each connected component is identified by its lowest id, and that row is kept.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains a null or
    non-finite value. Vectors of different dimensions are not compared. Duplicate rows are treated like any other
    duplicates, so only one is kept. Null ids sort last. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")

    def compute() -> DataFrame:
        wrapped = wrap_with_key(
            embeddings.select("vec_id", "label", col("embedding").alias("vector")),
            "vec_id",
        )
        rows = wrapped.select("key", "row.*")
        vector = col("vector")
        is_valid = (
            col("label").isNotNull()
            & all_finite(vector)
            & exists(vector, lambda value: value != 0)
        )
        valid_rows = rows.filter(is_valid)
        clustered = join_groups(
            valid_rows,
            _cluster_distinct_vectors(valid_rows, threshold, index),
            ["label", "vector"],
            "key",
        )
        is_kept = col("key") == col("first_key")
        invalid_rows = rows.filter(~is_valid).select(
            "vec_id", lit(0).cast("long"), "vec_id", lit(True)
        )
        return clustered.select(
            "vec_id", "n_links", "component_id", is_kept.alias("kept")
        ).union(invalid_rows)

    prepare_workers(embeddings.sparkSession)
    return materialize_with_cleanup(embeddings.sparkSession, compute, "near-duplicates")
