"""Near-duplicate document detection using MinHash LSH with tensored banding.

1. Compute a few half-keys per text (see ``Similarity``) and collapse exact duplicates into one node.
2. Combine each pair of a node's half-keys into a bucket key. Half-keys that no other node shares are dropped
   first, so texts with no similar candidates avoid the cost of the many hash tables.
3. Sort nodes that share buckets into tiles of bounded size. One task compares each tile with the leaders of its
   buckets and verifies edges on full shingle sets. This resolves small groups and large groups of duplicates.
4. Where a bucket still spans several components and tiles, compare those tiles pairwise. Pairs within the same
   component are skipped, so a huge group costs little beyond the few similar texts that don't belong to it.

Bucket sizes are not capped and pairs are never enumerated: a comparison group (the ``meeting`` column) returns at
most one edge per text.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    mode,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from wardhouse.functions.numbers import null_to_false
from wardhouse.llm.rows import (
    wrap_with_key,
    sanitize_text,
    unwrap_rows,
    with_component_ids,
)
from wardhouse.llm.shingles import Similarity
from wardhouse.llm.workers import prepare_workers
from wardhouse.operators.components import with_component
from wardhouse.operators.groups import join_groups, find_duplicate_rows
from wardhouse.operators.ordering import running_totals
from wardhouse.sources.storage import materialize, materialize_with_cleanup

TILE_BYTES = 2 * 2**20

# Fixed overhead added to each text's size, which also bounds the number of texts per tile.
_BYTES_PER_TEXT = 1024


def _compute_signatures(documents: DataFrame, similarity: Similarity) -> DataFrame:
    @arrow_udf("n_shingles long, half_keys array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        return similarity.sketch(texts)

    texts = documents.select(
        "key", "row.doc_id", sanitize_text("row.text").alias("text")
    )
    digest = unhex(sha2("text", 256)).alias("digest")
    size = octet_length("text").alias("size")
    sketched = texts.select(
        "key", "doc_id", digest, size, sketch("text").alias("sketch")
    )
    # Texts with no words never count as duplicates, even if identical, so use the row key instead of the digest.
    dedup_key = when(col("sketch.n_shingles") > 0, col("digest")).otherwise(
        unhex(F.hex("key"))
    )
    return sketched.select(
        "key", "doc_id", dedup_key.alias("digest"), "size", "sketch.*"
    )


def _lsh_bucket_keys(half_keys: Column) -> Column:
    def xor_with_preceding(half_key: Column, index: Column) -> Column:
        return transform(
            F.slice(half_keys, 1, index), lambda other: half_key.bitwiseXOR(other)
        )

    return flatten(transform(half_keys, xor_with_preceding))


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, size, leader)`` for buckets with multiple nodes. The leader is the lowest node."""
    half_keys = nodes.filter(col("n_shingles") > 0).select(
        "node", "size", explode("half_keys").alias("half")
    )
    shared_keys = (
        find_duplicate_rows(half_keys, ["half"], "node")
        .groupBy("node", "size")
        .agg(collect_list("half").alias("halves"))
    )
    candidates = materialize(shared_keys.filter(F.size("halves") > 1), "shared-halves")
    entries = candidates.select(
        "node", "size", explode(_lsh_bucket_keys(col("halves"))).alias("bucket")
    )
    members = find_duplicate_rows(entries, ["bucket"], "node")
    return members.select("bucket", "node", "size", col("group_first").alias("leader"))


def _assign_tiles(nodes: DataFrame, order_by: list[str], tile_bytes: int) -> DataFrame:
    weight = col("size").cast("long") + _BYTES_PER_TEXT
    with_totals = running_totals(nodes, [*order_by, "node"], {"so_far": weight})
    return with_totals.withColumn(
        "tile", floor((col("so_far") - weight) / tile_bytes)
    ).drop("so_far")


def _verify_candidates(
    comparison_groups: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare texts within each group of ``(meeting, node)`` rows and return edges ``(a, b)`` between components."""

    def compare_group(group: pa.Table) -> pa.Table:
        old_labels = group["component"].to_numpy()
        new_labels = similarity.merge_labels(group["text"].combine_chunks(), old_labels)
        return pa.table(
            {
                "a": old_labels[old_labels != new_labels],
                "b": new_labels[old_labels != new_labels],
            }
        )

    candidates = comparison_groups.join(texts, "node").select(
        "meeting", "component", "text"
    )
    return materialize(
        candidates.groupBy("meeting").applyInArrow(compare_group, "a long, b long"),
        "links",
    )


def _find_unresolved_buckets(members: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return ``(bucket, node)`` for buckets with two unconnected nodes that may not have been compared."""
    labelled_members = members.join(
        labelled.select("node", "tile", "component"), "node"
    )
    non_leader_tile = when(col("node") != col("leader"), col("tile"))
    buckets = labelled_members.groupBy("bucket").agg(
        count("*").alias("group_size"),
        (
            (F.min("component") < F.max("component"))
            & (F.min(non_leader_tile) < F.max(non_leader_tile))
        ).alias("open"),
    )
    return join_groups(members, buckets, ["bucket"], "node", only=col("open")).select(
        "bucket", "node"
    )


def _build_comparison_groups(members: DataFrame, tiled: DataFrame) -> DataFrame:
    """Return ``(meeting, node)`` groups covering every pair of nodes in the same bucket but different components.

    A cell is the part of a bucket that falls in one tile. Each cell not entirely within the bucket's main component
    is paired with all cells of that bucket.
    """
    single_component = when(
        F.min("component") == F.max("component"), F.min("component")
    )
    grouped = members.join(tiled, "node").groupBy("bucket", "tile")
    cells = materialize(
        grouped.agg(
            sort_array(collect_list("node")).alias("nodes"),
            single_component.alias("sole"),
        ),
        "cells",
    )
    main_components = cells.groupBy("bucket").agg(
        mode("sole", deterministic=True).alias("main")
    )
    non_main_cells = cells.join(main_components, "bucket").filter(
        ~null_to_false(col("sole") == col("main"))
    )
    cell_pairs = non_main_cells.select(
        "bucket", struct("tile", "nodes", "sole").alias("visitor")
    ).join(cells, "bucket")
    tile_pair = struct(
        least("tile", "visitor.tile").alias("low"),
        greatest("tile", "visitor.tile").alias("high"),
    )
    node_lists = (
        cell_pairs.filter(~null_to_false(col("sole") == col("visitor.sole")))
        .groupBy(tile_pair.alias("meeting"))
        .agg(collect_set(concat("nodes", "visitor.nodes")).alias("lists"))
    )
    return node_lists.select(
        "meeting", explode(array_distinct(flatten("lists"))).alias("node")
    )


def _find_similarity_edges(
    documents: DataFrame, nodes: DataFrame, similarity: Similarity, tile_bytes: int
) -> DataFrame:
    members = materialize(_bucket_members(nodes), "buckets")
    node_leaders = members.groupBy("node", "size").agg(
        F.min("leader").alias("anchor"), collect_set("leader").alias("leaders")
    )
    tiled = materialize(_assign_tiles(node_leaders, ["anchor"], tile_bytes), "tiles")
    candidates = documents.withColumnRenamed("key", "node").join(
        tiled.select("node").hint("shuffle_hash"), "node"
    )
    texts = materialize(
        candidates.select("node", sanitize_text("row.text").alias("text")), "candidates"
    )

    node_and_leaders = explode(array_append("leaders", col("node")))
    comparison_groups = tiled.select(
        col("tile").alias("meeting"), node_and_leaders.alias("node")
    ).distinct()
    edges = _verify_candidates(
        comparison_groups, texts.withColumn("component", col("node")), similarity
    )
    labelled = materialize(
        with_component(tiled.drop("leaders"), "node", edges), "labels"
    )

    unresolved = materialize(_find_unresolved_buckets(members, labelled), "unsettled")
    if unresolved.isEmpty():
        return edges
    unresolved_nodes = labelled.join(unresolved.select("node").distinct(), "node").drop(
        "tile"
    )
    retiled = _assign_tiles(
        unresolved_nodes, ["anchor", "component"], tile_bytes
    ).select("node", "component", "tile")
    comparison_groups = _build_comparison_groups(unresolved, retiled)
    return edges.unionByName(
        _verify_candidates(comparison_groups, texts.join(retiled, "node"), similarity)
    )


def _compute_duplicate_groups(
    documents: DataFrame, similarity: Similarity, tile_bytes: int
) -> DataFrame:
    def compute() -> DataFrame:
        signatures = materialize(_compute_signatures(documents, similarity), "sketches")
        distinct_texts = signatures.groupBy(
            "digest", "size", "n_shingles", "half_keys"
        ).agg(
            F.min("key").alias("node"),
            F.min("doc_id").alias("node_id"),
            count("*").alias("copies"),
        )
        nodes = materialize(distinct_texts, "distinct-texts")
        edges = _find_similarity_edges(documents, nodes, similarity, tile_bytes)
        labelled = with_component_ids(
            nodes.select("digest", "node", "node_id", "copies"), edges
        )
        text_components = labelled.select(
            "digest", "first_key", "component_id", col("copies").alias("group_size")
        )
        rows = join_groups(
            signatures.select("key", "doc_id", "n_shingles", "digest"),
            text_components,
            ["digest"],
            "key",
        )
        is_kept = col("key") == col("first_key")
        return rows.select(
            "key", "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
        )

    prepare_workers(documents.sparkSession)
    return materialize_with_cleanup(documents.sparkSession, compute, "near-duplicates")


def near_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` (over its full ``text``), ``component_id`` and ``kept`` flag.

    Groups are the connected components of the similarity graph. Each is identified by its lowest id, and that row
    is kept. A text that is null or has no words matches nothing. Duplicate rows are treated like any other
    duplicates, so only one is kept. Null ids sort last. Other columns are ignored.
    """
    return _compute_duplicate_groups(
        wrap_with_key(documents.select("doc_id", "text"), "doc_id"),
        similarity,
        tile_bytes,
    ).drop("key")


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, with all their columns."""
    documents = wrap_with_key(documents, "doc_id")
    duplicate_keys = (
        _compute_duplicate_groups(documents, similarity, tile_bytes)
        .filter(~col("kept"))
        .select("key")
    )
    return unwrap_rows(
        documents.join(duplicate_keys.hint("shuffle_hash"), "key", "left_anti")
    )
