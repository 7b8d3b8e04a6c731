"""Helpers for comparing results and simulating job crashes."""

import csv
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DataType

from wardhouse.schema import LONG, columns
from wardhouse.session import create_small_dataframe
from wardhouse.sources.inputs import TABLE_SCHEMAS, table_path
from wardhouse.sources.outputs import OutputFolder
from wardhouse.sources.table import Table


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')"
        )
    return connection


def _as_arrow(result) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else pa.table(result)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return sorted rows, with floating-point columns last in the sort key so rounding errors don't reorder them."""
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    sorted_table = table.sort_by([(name, "ascending") for name in sort_columns])
    return list(zip(*[column.to_pylist() for column in sorted_table.columns]))


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that two Spark, DuckDB or Arrow results have the same columns, types and rows, ignoring row order."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for name in actual.column_names:
        assert (
            actual[name].type == expected[name].type
        ), f"{name}: {actual[name].type} != {expected[name].type}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Sequence, data_type: DataType
) -> list:
    """Evaluate the expression over ``values`` as a column named ``x`` and return the results in input order."""
    df = create_small_dataframe(
        spark, enumerate(values), columns(position=LONG, x=data_type)
    )
    return [result for _, result in sorted(df.select("position", expression).collect())]


def as_tuples(df: DataFrame, *column_names: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by the first column."""
    return sorted(
        (
            tuple(row)
            for row in (df.select(*column_names) if column_names else df).collect()
        ),
        key=lambda row: row[0],
    )


def group_by_label(pairs: Iterable[Sequence]) -> set[frozenset]:
    """Group (item, label) pairs into sets of items that share a label."""
    groups = defaultdict(set)
    for item, label in pairs:
        groups[label].add(item)
    return set(map(frozenset, groups.values()))


def find_connected_components(edges: Iterable[Sequence]) -> set[frozenset]:
    """Return the connected components of a graph, computed by merging node sets."""
    component_by_node: dict[object, set] = {}
    for a, b in edges:
        smaller, larger = sorted(
            [
                component_by_node.setdefault(a, {a}),
                component_by_node.setdefault(b, {b}),
            ],
            key=len,
        )
        larger |= smaller
        component_by_node.update(dict.fromkeys(smaller, larger))
    return group_by_label(
        (node, id(component)) for node, component in component_by_node.items()
    )


def read_report(outputs: OutputFolder, name: str) -> list[dict[str, str]]:
    """Read a published CSV report without Spark."""
    rows = []
    for part_file in sorted(Path(outputs.path_of(name)).glob("*.csv")):
        with part_file.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def crash_at_commit(
    table_name: str, skip: int = 0, after: bool = False
) -> Iterator[None]:
    """Inject and expect a crash just before a commit to ``table_name``, or just after it if ``after`` is set."""
    original_commit = Table.commit
    commit_counter = count()

    def crashing_commit(table: Table, pending: str, label: str) -> None:
        should_crash = (
            table.path.endswith(f"/{table_name}") and next(commit_counter) == skip
        )
        if after or not should_crash:
            original_commit(table, pending, label)
        if should_crash:
            raise SimulatedCrash("stopped on purpose")

    with mock.patch.object(Table, "commit", crashing_commit), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
