"""Compare each built-in query with its reference SQL, where one exists, on regular, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import assert_same_rows, connect_duckdb
from wardhouse.cli import discover_queries
from wardhouse.sources.storage import scratch_scope

QUERIES = discover_queries()

# Queries whose reference SQL covers only part of the result, mapped to (SQL constant name, ignored columns).
QUERIES_WITH_PARTIAL_SQL = {
    "explore_extract": ("QUALITY_ISSUES", ["action"]),
    "run_all_phases": ("PHASES_WHEN_CLEANING_FAILS", []),
    "transformation_log": ("ROWS_AFFECTED_PER_RULE", ["column_name", "detail"]),
    "stream_load_warehouse": ("STREAMED_FACTS_WITHOUT_IDS", ["admission_id"]),
    "trace_delivered_lines": ("OUTCOME_OF_EACH_LINE", ["reason"]),
    "stable_admission_keys": ("COPIES_OF_EACH_ROW", ["admission_key"]),
}

# These queries have their own brute-force or accuracy tests, so they are only smoke-tested here.
QUERIES_WITHOUT_SQL = {
    "approx_cardinality",
    "approx_thresholds",
    "billing_density",
    "expected_billing_model",
    "link_patient_identities",
    "long_stay_model",
}


def expected_sql(name: str) -> tuple[str, list[str]]:
    constant_name, ignored_columns = QUERIES_WITH_PARTIAL_SQL.get(
        name, (name.upper(), [])
    )
    package = QUERIES[name].__module__.rpartition(".")[0]
    return (
        getattr(import_module(f"{package}.expected_sql"), constant_name),
        ignored_columns,
    )


@pytest.fixture(scope="module")
def folders(data_dir, awkward_dir, empty_dir):
    return {"regular": data_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected queries, run concurrently because planning dominates on small tables."""

    def run_query(name: str, tables: str):
        with scratch_scope(spark):
            return QUERIES[name](spark.newSession(), folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["regular", "awkward", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_reference_sql(results, folders, name, tables):
    sql, ignored_columns = expected_sql(name)
    actual = results[name, tables].result().drop_columns(ignored_columns)
    assert_same_rows(actual, connect_duckdb(folders[tables]).sql(sql))


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_query_without_sql_handles_edge_case_and_empty_tables(results, name, tables):
    result = results[name, tables].result()
    assert len(result) > 0 or tables == "empty"
