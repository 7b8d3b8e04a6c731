"""Test that shards are balanced, have contiguous slots and preserve the corpus's source distribution."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    to_sorted_tuples,
    make_partitioned_df,
    with_conflicting_columns,
)
from tests.support import as_tuples
from wardhouse.llm.sharding import assign_shards, write_shards

SOURCE_ROW_COUNTS = {"hot": 5000, "warm": 1500, None: 333, "rare": 30, "single": 1}
NUM_SHARDS = 24


@pytest.fixture(scope="module")
def corpus(spark):
    sources = list(Counter(SOURCE_ROW_COUNTS).elements())
    random.Random(1).shuffle(sources)
    return make_partitioned_df(
        spark,
        [(3 * n - 99, f"text {n}", None, source) for n, source in enumerate(sources)],
    )


@pytest.fixture(scope="module")
def sharded(corpus):
    return assign_shards(corpus, NUM_SHARDS)


def assert_shards_balanced_and_contiguous(rows, num_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_each_shard_and_its_first_batch_preserve_source_distribution(sharded):
    rows = sharded.collect()
    assert_shards_balanced_and_contiguous(rows, NUM_SHARDS)
    for shard in range(NUM_SHARDS):
        shard_rows = [row for row in rows if row.shard == shard]
        for subset in (shard_rows, [row for row in shard_rows if row.slot < 50]):
            source_counts = Counter(row.source for row in subset)
            assert all(
                abs(source_counts[source] - size * len(subset) / len(rows)) < 3
                for source, size in SOURCE_ROW_COUNTS.items()
            )


def test_assignment_depends_on_seed_and_not_on_partitioning(corpus, sharded):
    assignments = as_tuples(sharded, "doc_id", "shard", "slot")
    assert (
        as_tuples(
            assign_shards(corpus.repartition(11), NUM_SHARDS), "doc_id", "shard", "slot"
        )
        == assignments
    )
    reseeded = as_tuples(
        assign_shards(corpus, NUM_SHARDS, seed=1), "doc_id", "shard", "slot"
    )
    assert len(set(reseeded) & set(assignments)) < 20


def test_assigns_slots_to_edge_case_and_duplicate_rows(spark):
    rows = [(n % 4 or None, text) for n, text in enumerate(EDGE_CASE_TEXTS)] * 2
    sharded_rows = assign_shards(
        with_conflicting_columns(
            make_partitioned_df(spark, rows), "Shard", "slot", "position"
        ),
        NUM_SHARDS,
    ).collect()
    assert_shards_balanced_and_contiguous(sharded_rows, NUM_SHARDS)
    assert to_sorted_tuples(row[:2] for row in sharded_rows) == to_sorted_tuples(rows)
    assert {(row.position, row.key) for row in sharded_rows} == {("own", "own")}


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), NUM_SHARDS).collect() == []


def test_written_shards_are_in_slot_order(sharded, tmp_path):
    write_shards(sharded, str(tmp_path / "shards"))
    for shard, size in sharded.groupBy("shard").count().collect():
        files = sorted(Path(tmp_path, f"shards/shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))
