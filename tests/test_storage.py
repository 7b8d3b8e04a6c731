"""Test atomic table commits, safe output replacement, and scratch directory placement and cleanup."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.support import SimulatedCrash, as_tuples
from wardhouse.schema import LONG, columns
from wardhouse.session import create_small_dataframe, run_concurrently
from wardhouse.sources import storage
from wardhouse.sources.table import Table

ID_VALUE_SCHEMA = columns(id=LONG, value=LONG)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"), ID_VALUE_SCHEMA).create()


@pytest.fixture
def dying_rows(spark):
    """Return a DataFrame whose last task fails, likely after the other tasks have written their files."""
    value = when(col("id") == 99, raise_error("task lost")).otherwise(col("id"))
    return spark.range(100, numPartitions=20).withColumn("value", value)


def test_failed_append_exposes_no_rows_and_can_be_retried(spark, table, dying_rows):
    with pytest.raises(Exception, match="task lost"):
        table.append(dying_rows, "first")
    assert table.read().count() == 0
    table.append(create_small_dataframe(spark, [(1, 10)], ID_VALUE_SCHEMA), "first")
    assert as_tuples(spark.read.parquet(table.path), "id", "value") == [(1, 10)]


def test_append_once_is_idempotent_and_empty_insert_skips_commit(spark, table):
    table.append_once(
        create_small_dataframe(spark, [(1, 10)], ID_VALUE_SCHEMA), "batch-1"
    )
    table.append_once(
        create_small_dataframe(spark, [(2, 20)], ID_VALUE_SCHEMA), "batch-1"
    )
    assert (
        table.insert(create_small_dataframe(spark, [], ID_VALUE_SCHEMA), "batch-2") == 0
    )
    assert len(table.commits()) == 1
    assert as_tuples(table.read()) == [(1, 10)]


def test_reads_are_snapshot_isolated_and_latest_returns_newest_row_per_key(
    spark, table
):
    table.append(
        create_small_dataframe(spark, [(1, 10), (2, 20)], ID_VALUE_SCHEMA), "z"
    )
    snapshot_df = table.read()
    table.append(create_small_dataframe(spark, [(2, 5), (3, 30)], ID_VALUE_SCHEMA), "a")
    assert as_tuples(snapshot_df) == [(1, 10), (2, 20)]
    assert as_tuples(table.latest(["id"])) == [(1, 10), (2, 5), (3, 30)]


def test_roll_up_preserves_latest_row_per_key(spark, table):
    for value in range(5):
        table.append(
            create_small_dataframe(
                spark, [(0, value), (value + 1, value)], ID_VALUE_SCHEMA
            ),
            "upsert",
        )
        table.roll_up(["id"], every=4)
    assert len(table.commits()) == 6
    assert as_tuples(table.latest(["id"])) == [
        (0, 4),
        (1, 0),
        (2, 1),
        (3, 2),
        (4, 3),
        (5, 4),
    ]


def test_output_survives_failed_overwrite_and_is_archived_after_successful_overwrite(
    spark, outputs, dying_rows
):
    original_df = outputs.parquet(
        "pairs", create_small_dataframe(spark, [(1, 10)], ID_VALUE_SCHEMA)
    )
    with pytest.raises(Exception, match="task lost"):
        outputs.parquet("pairs", dying_rows)
    updated_df = outputs.parquet(
        "pairs", original_df.withColumn("value", col("value") + 1)
    )
    assert as_tuples(updated_df) == [(1, 11)]
    assert as_tuples(spark.read.parquet(outputs.path_of("_replaced/*/pairs"))) == [
        (1, 10)
    ]


def test_output_is_restored_after_crash_between_renames(spark, outputs, dying_rows):
    outputs.parquet(
        "tables/pairs", create_small_dataframe(spark, [(1, 10)], ID_VALUE_SCHEMA)
    )
    original_move = storage.move

    def failing_move(session, source: str, target: str) -> None:
        if "_pending" in source:
            raise SimulatedCrash
        original_move(session, source, target)

    with mock.patch.object(storage, "move", failing_move), pytest.raises(
        SimulatedCrash
    ):
        outputs.parquet(
            "tables/pairs", create_small_dataframe(spark, [(2, 20)], ID_VALUE_SCHEMA)
        )
    assert not Path(outputs.path_of("tables/pairs")).exists()
    with pytest.raises(Exception, match="task lost"):
        outputs.parquet("tables/pairs", dying_rows)
    assert as_tuples(spark.read.parquet(outputs.path_of("tables/pairs"))) == [(1, 10)]


def test_scratch_scope_removes_only_directories_created_inside_it(spark):
    def get_input_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    outer_df = storage.materialize(spark.range(3), "outer")
    with storage.scratch_scope(spark):
        (inner_dir,) = run_concurrently(
            spark, [lambda: get_input_dir(storage.materialize(outer_df, "inner"))]
        )
        assert inner_dir.exists()
    assert not inner_dir.exists()
    assert outer_df.count() == 3


def create_cluster_session(shared_dir: str | None):
    session = mock.Mock()
    session.conf.get.return_value = shared_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_dir_is_under_configured_shared_dir_on_cluster(tmp_path):
    assert Path(
        storage.new_scratch_dir(create_cluster_session(str(tmp_path)), "rows")
    ).is_relative_to(tmp_path)


def test_scratch_dir_raises_on_cluster_without_shared_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_scratch_dir(create_cluster_session(None), "rows")
