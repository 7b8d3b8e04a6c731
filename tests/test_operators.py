"""Test the distributed operators against brute-force reference implementations."""

import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from tests.support import as_tuples, find_connected_components, group_by_label
from wardhouse.operators.bloom import bloom_prefilter
from wardhouse.operators.components import connected_components
from wardhouse.operators.groups import (
    split_by_group_size,
    join_groups,
    link_by_any_match_key,
    rebalance_groups,
    with_group_stats,
    with_group_stats_single_shuffle,
)
from wardhouse.operators.ordering import (
    count_sequence_breaks,
    number_by_partition_offset,
    number_rows,
    running_totals,
    with_partition_offsets,
)
from wardhouse.operators.quantiles import exact_quantiles
from wardhouse.operators.spelling import link_by_one_deletion
from wardhouse.schema import DOUBLE, LONG, TEXT, columns
from wardhouse.session import create_small_dataframe
from wardhouse.sources.storage import materialize


@pytest.fixture
def spread(spark):
    """Return a session with partition coalescing and auto-broadcast disabled, to mimic plans for large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("partitions", [1, 4, 17])
def test_row_numbers_follow_sort_order_for_any_partition_count(spread, partitions):
    spread.conf.set("spark.sql.shuffle.partitions", partitions)
    keys = random.Random(1).sample(range(-(10**15), 10**15), 2000)
    df = create_small_dataframe(
        spread, [(key,) for key in keys], columns(key=LONG)
    ).repartition(5)
    assert as_tuples(number_rows(df, ["key"], "n", start=2**40), "n", "key") == list(
        enumerate(sorted(keys), 2**40)
    )


def test_unordered_row_numbers_are_contiguous_across_empty_partitions(spread):
    df = spread.range(100, numPartitions=20).filter("id < 7 OR id > 80")
    numbered_df = number_by_partition_offset(
        materialize(with_partition_offsets(df), "rows"), "n"
    )
    assert sorted(row.n for row in numbered_df.collect()) == list(range(1, 27))


def test_running_totals_accumulate_across_partitions(spread):
    rng = random.Random(2)
    amounts = [rng.choice([None, rng.randrange(-(10**12), 10**12)]) for _ in range(500)]
    df = create_small_dataframe(
        spread, enumerate(amounts), columns(key=LONG, amount=LONG)
    ).repartition(3)
    totals_df = running_totals(df, ["key"], {"total": col("amount")})
    assert as_tuples(totals_df, "key", "total") == list(
        enumerate(accumulate(amount or 0 for amount in amounts))
    )


def test_counts_sequence_breaks_within_and_across_blocks(spread):
    rng = random.Random(3)
    boundaries = (-(2**63) + 5, -(2**32), 0, 2**16, 2**32, 2**48, 2**63 - 6)
    positions = [
        boundary + offset for boundary in boundaries for offset in range(-5, 5)
    ]
    values = [
        -(2**63),
        2**63 - 1,
        *accumulate(rng.choice([1, 1, 1, 0, 2, -1]) for _ in positions[2:]),
    ]
    df = create_small_dataframe(
        spread, zip(positions, values), columns(position=LONG, value=LONG)
    )
    expected = sum(current != previous + 1 for previous, current in pairwise(values))
    assert count_sequence_breaks(df, "position", "value").first()[0] == expected


DISTRIBUTIONS = {
    "long tail": lambda rng: rng.lognormal(10, 1, 20_000),
    "a third tied": lambda rng: np.where(
        rng.random(20_000) < 1 / 3, 500.0, rng.normal(500, 0.01, 20_000)
    ),
    "last bits apart": lambda rng: 1e9
    + rng.integers(0, 9000, 20_000) * np.spacing(1e9),
    "all magnitudes": lambda rng: rng.choice([-1, 1], 5000)
    * 10.0 ** rng.uniform(-300, 300, 5000),
    "single value": lambda rng: np.array([-3.5]),
}


@pytest.mark.parametrize("distribution", DISTRIBUTIONS)
def test_quantiles_are_exact(spark, distribution):
    values = DISTRIBUTIONS[distribution](np.random.default_rng(4))
    probabilities = [0, 0.25, 0.5, 0.75, 0.999, 1]
    df = create_small_dataframe(
        spark,
        [(value, None) for value in [None, *values]],
        columns(x=DOUBLE, nothing=DOUBLE),
    )
    actual = exact_quantiles(df.repartition(4), {"x": probabilities, "nothing": [0.5]})
    assert actual["x"] == pytest.approx(
        np.quantile(values, probabilities), rel=3e-16, abs=0
    )
    assert actual["nothing"] == [None]


@pytest.fixture
def lopsided(spread):
    """Return a skewed DataFrame of 9,000 rows, a third of which have the hot key -1."""
    return spread.range(9000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 2000)
    )


def assert_partitions_complete_and_balanced(df) -> list:
    rows = df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.id for row in rows) == list(range(9000))
    assert max(Counter(row.task for row in rows).values()) < 9000 / 6
    return rows


def test_join_groups_distributes_hot_key_without_losing_rows(lopsided):
    groups_df = lopsided.groupBy("key").agg(count("*").alias("group_size"))
    joined_rows = assert_partitions_complete_and_balanced(
        join_groups(lopsided, groups_df, ["key"], "id", hot_rows=100)
    )
    group_sizes = Counter(row.key for row in joined_rows)
    assert all(row.group_size == group_sizes[row.key] for row in joined_rows)


def test_join_groups_distributes_hot_key_excluded_from_join(lopsided):
    groups_df = lopsided.groupBy("key").agg(count("*").alias("group_size"))
    joined_df = join_groups(
        lopsided, groups_df, ["key"], "id", "left", only=col("key") >= 0, hot_rows=100
    )
    assert all(
        (row.group_size is None) == (row.key == -1)
        for row in assert_partitions_complete_and_balanced(joined_df)
    )


def test_rebalance_groups_splits_only_hot_key(lopsided):
    key_partitions = {
        (row.key, row.task)
        for row in assert_partitions_complete_and_balanced(
            rebalance_groups(lopsided, "key", "id", 100)
        )
    }
    assert [
        key
        for key, partition_count in Counter(key for key, _ in key_partitions).items()
        if partition_count > 1
    ] == [-1]


def test_unique_and_null_keys_form_singleton_groups(spark):
    df = create_small_dataframe(
        spark,
        [(5, "a"), (3, "a"), (7, "b"), (8, None), (9, None)],
        columns(id=LONG, key=TEXT),
    )
    actual = as_tuples(
        with_group_stats(df, ["key"], "id"), "id", "group_first", "group_size"
    )
    assert actual == [(3, 3, 2), (5, 3, 2), (7, 7, 1), (8, 8, 1), (9, 9, 1)]


def test_only_small_groups_are_colocated_and_all_groups_get_stats(lopsided):
    df = lopsided.withColumn("key", nullif("key", lit(5)))
    small_groups_df, remaining_df = split_by_group_size(df, ["key"])
    partitions_per_key = Counter(
        key
        for key, _ in set(small_groups_df.select("key", spark_partition_id()).collect())
    )
    remaining_keys = {row.key for row in remaining_df.collect()}
    assert {-1, None} <= remaining_keys and len(remaining_keys) < 5
    assert set(partitions_per_key.values()) == {1} and remaining_keys.isdisjoint(
        partitions_per_key
    )
    compared_columns = ("id", "key", "group_first", "group_size")
    expected = as_tuples(with_group_stats(df, ["key"], "id"), *compared_columns)
    assert (
        as_tuples(with_group_stats_single_shuffle(df, ["key"], "id"), *compared_columns)
        == expected
    )


def test_any_shared_match_key_links_rows_in_small_and_hot_groups(spread):
    rng = random.Random(7)
    keys = [rng.choice([-1, -1, None, rng.randrange(200)]) for _ in range(6000)]
    records = [
        (row_id, key, rng.randrange(5) or None, -rng.randrange(9) or None)
        for row_id, key in enumerate(keys)
    ]
    first_id_by_key, expected = {}, []
    for row_id, key, *match_keys in records:
        first_ids = [
            first_id_by_key.setdefault((key, match_key), row_id)
            for match_key in match_keys
            if None not in (key, match_key)
        ]
        expected += [(row_id, first_id) for first_id in first_ids if first_id != row_id]
    df = create_small_dataframe(
        spread, records, columns(id=LONG, key=LONG, x=LONG, y=LONG)
    ).repartition(3)
    assert sorted(
        link_by_any_match_key(df, ["key"], [col("x"), col("y")], "id").collect()
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("keys", "max_pages", "strays"), [(0, 9, 0), (24_000, 9, 0.05), (24_000, 1, 0.5)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spread, keys, max_pages, strays
):
    filtered_df = bloom_prefilter(
        spread.range(-50_000, keys), spread.range(keys), "id", max_pages
    )
    candidate_ids = [row.id for row in filtered_df.collect()]
    assert sorted(key for key in candidate_ids if key >= 0) == list(range(keys))
    assert len(candidate_ids) - keys <= strays * 50_000


def test_connected_components_of_chain_hub_and_sparse_graphs_in_small_batches(spark):
    rng = random.Random(5)
    chain_edges = list(pairwise(range(2**62, 2**62 + 3000)))
    hub_edges = [(-1, -spoke) for spoke in range(1, 2000)]
    sparse_edges = [(rng.randrange(3000), rng.randrange(3000)) for _ in range(1500)]
    edges = chain_edges + hub_edges + sparse_edges + sparse_edges[:50]
    rng.shuffle(edges)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    labels = connected_components(
        create_small_dataframe(session, edges, columns(a=LONG, b=LONG)).repartition(4),
        300,
    ).collect()
    assert len(labels) == len({node for edge in edges for node in edge})
    assert group_by_label(labels) == find_connected_components(edges)


def test_component_roots_are_independent_of_edge_order(spark):
    rng = random.Random(7)
    edges = [(rng.randrange(600), rng.randrange(600)) for _ in range(300)]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    original_labels, reordered_labels = (
        as_tuples(
            connected_components(
                create_small_dataframe(session, edge_list, columns(a=LONG, b=LONG)), 100
            )
        )
        for edge_list in (edges, edges[::-1][50:] + edges[::-1][:50])
    )
    assert original_labels == reordered_labels


def test_deletion_links_match_all_pairs_comparison(spread):
    rng = random.Random(6)
    long_text = "".join(rng.choices("ab", k=3000))
    short_entries = {
        (rng.randrange(2), "".join(rng.choices("aбé ", k=rng.randrange(6))))
        for _ in range(400)
    }
    records = [
        (row_id, *entry)
        for row_id, entry in enumerate(
            [
                *sorted(short_entries),
                (0, long_text),
                (0, long_text[:-2] + long_text[-1]),
            ]
        )
    ]
    df = create_small_dataframe(
        spread, records, columns(id=LONG, block=LONG, text=TEXT)
    )
    expected = {
        (longer_id, shorter_id)
        for longer_id, block, longer in records
        for shorter_id, other_block, shorter in records
        if block == other_block
        and len(longer) == len(shorter) + 1
        and any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))
    }
    assert (
        set(as_tuples(link_by_one_deletion(df, df, "text", "id", ["block"])))
        == expected
    )


def test_row_numbers_stay_contiguous_and_ordered_after_shuffle_output_loss(spread):
    env = spread._jsc.sc().env()
    tracker = env.mapOutputTracker()

    def simulate_executor_loss() -> None:
        """Unregister all shuffle output, as Spark does when an executor is lost."""
        tracker.removeOutputsOnExecutor(env.executorId())

    spread.conf.set("spark.sql.shuffle.partitions", 40)
    shuffled_jdf = (
        spread.range(200_000).select(floor(col("id") / 2).alias("key")).distinct()._jdf
    )
    # Build on the executed plan so that the keys depend on a shuffle that has already run.
    keys_df = DataFrame(
        spread._jsparkSession.createDataFrame(
            shuffled_jdf.rdd(), shuffled_jdf.schema()
        ),
        spread,
    )
    shuffle_id = spread._jsc.sc().newShuffleId() - 1
    assert tracker.getNumAvailableOutputs(shuffle_id) > 0
    simulate_executor_loss()
    assert tracker.getNumAvailableOutputs(shuffle_id) == 0
    numbered_df = number_rows(keys_df, ["key"], "n", start=0)
    simulate_executor_loss()
    assert numbered_df.agg(count("*"), count_if(col("n") == col("key"))).first() == (
        100_000,
        100_000,
    )
