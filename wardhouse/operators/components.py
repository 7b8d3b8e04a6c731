"""Connected components by iterative graph contraction.

Each task contracts its edges, in bounded batches, into star graphs around local roots. If a node is assigned
different roots in different batches, those roots are connected, and these connections form the edges of a
smaller graph for the next iteration. Roots are chosen in hashed id order, so even a long path shrinks by a
constant fraction of its nodes per iteration. High-degree nodes do not cause skew: each batch emits a single
row per node, regardless of its degree.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull

from wardhouse.sources.storage import materialize

BATCH_EDGES = 500_000

# Multiplying by an odd number permutes the 64-bit ids; this one is 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

_Batches = Iterator[pa.RecordBatch]


def _make_contraction_fn(
    edges_per_batch: int, seed: int
) -> Callable[[_Batches], _Batches]:
    """Build the ``mapInArrow`` function from edges to ``(node, root)``, as a closure so executors don't need this package."""

    def contract_edges(edges: pa.Table) -> pa.RecordBatch:
        nodes, endpoints = np.unique(
            np.concatenate([column.to_numpy() for column in edges.columns]),
            return_inverse=True,
        )
        hashes = (nodes.view(np.uint64) + np.uint64(seed)) * np.uint64(_HASH_MULTIPLIER)
        order = np.argsort(
            (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_HASH_MULTIPLIER)
        )
        nodes = nodes[order]
        endpoints = np.argsort(order)[endpoints].reshape(2, -1)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch({"node": nodes, "root": nodes[parent]})

    def contract_partition(batches: _Batches) -> _Batches:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_batch:
                yield contract_edges(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield contract_edges(pa.Table.from_batches(buffer))

    return contract_partition


def connected_components(
    edges_df: DataFrame, edges_per_batch: int = BATCH_EDGES
) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the bigint edges ``(a, b)``.

    ``component`` is the id of one of the component's nodes. The choice of node may differ between runs.
    """
    edges_df = edges_df.select(col("a").cast("long"), col("b").cast("long"))
    levels = []
    while True:
        # Sort so that a task retried after an executor failure produces the same batches.
        sorted_edges_df = edges_df.sortWithinPartitions("b", "a")
        local_roots_df = sorted_edges_df.mapInArrow(
            _make_contraction_fn(edges_per_batch, seed=len(levels)),
            "node long, root long",
        )
        min_roots_df = local_roots_df.withColumn(
            "component", F.min("root").over(Window.partitionBy("node"))
        )
        level_df = materialize(min_roots_df.distinct(), "components")
        is_min_root = col("root") == col("component")
        levels.append(level_df.filter(is_min_root).select("node", "component"))
        edges_df = level_df.filter(~is_min_root).select(
            col("root").alias("a"), col("component").alias("b")
        )
        remaining_edge_count = edges_df.count()
        if not remaining_edge_count:
            break
        edges_df = edges_df.coalesce(math.ceil(remaining_edge_count / edges_per_batch))

    labels_df = levels.pop()
    for level_df in reversed(levels):
        parent_labels_df = labels_df.select(
            col("node").alias("component"), col("component").alias("merged")
        )
        labels_df = level_df.join(parent_labels_df, "component", "left").select(
            "node", coalesce("merged", "component").alias("component")
        )
    return labels_df


def with_component(
    df: DataFrame, id_col: str, edges_df: DataFrame, flag: str | None = None
) -> DataFrame:
    """Add each row's ``component``, given edges between row ids. A row without edges is its own component.

    If given, ``flag`` names an extra boolean column that indicates whether the row has an edge.
    """
    labelled_df = df.join(
        connected_components(edges_df).withColumnRenamed("node", id_col), id_col, "left"
    )
    if flag:
        labelled_df = labelled_df.withColumn(flag, isnotnull("component"))
    return labelled_df.withColumn("component", coalesce("component", id_col))
