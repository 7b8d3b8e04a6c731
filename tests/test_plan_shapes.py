"""Test the physical plan properties that performance at scale depends on."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from wardhouse.analytics.totals import with_summaries
from wardhouse.cleaning.records import build_clean_table, deduplicate_and_assign_ids
from wardhouse.cli import discover_queries
from wardhouse.plans import dashboard
from wardhouse.sources.inputs import read_raw_admissions, read_staged_admissions
from wardhouse.warehouse.facts import find_conflicting_ids, resolve_keys
from wardhouse.warehouse.load import Load
from wardhouse.warehouse.monthly import MonthlySummary
from wardhouse.warehouse.star import Star, create_scratch_warehouse

QUERIES = discover_queries()
ANALYTICS_QUERY_NAMES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ == "wardhouse.analytics.queries"
]

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8000


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


@pytest.mark.parametrize(
    "name",
    [
        "clean_patient_names",
        "clean_doctor_names",
        "clean_hospital_names",
        "normalize_whitespace",
        "round_and_flag_billing",
        "parse_and_check_dates",
        "derive_age_and_outcome",
        "derived_column_consistency",
        "impute_missing_values",
    ],
)
def test_row_level_rules_use_no_shuffles_or_python_udfs(spark, awkward_dir, name):
    assert not re.search(
        "Exchange|Python|Arrow", get_query_plan(QUERIES[name](spark, awkward_dir))
    )


@pytest.mark.parametrize("name", ANALYTICS_QUERY_NAMES)
def test_analytics_queries_use_only_equi_joins(spark, awkward_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python",
        get_query_plan(QUERIES[name](spark.newSession(), awkward_dir)),
    )


def test_cleaning_stage_codegen_fits_jit_method_size_limit(spark, awkward_dir):
    generated_code = get_query_plan(
        build_clean_table(
            deduplicate_and_assign_ids(read_raw_admissions(spark, awkward_dir))
        ),
        "codegen",
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        <= JIT_METHOD_SIZE_LIMIT
    )


@pytest.mark.parametrize(
    "name", ["top_values", "top_doctors_per_hospital", "data_dictionary"]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, awkward_dir, name):
    assert re.search(
        "WindowGroupLimit .*Partial", get_query_plan(QUERIES[name](spark, awkward_dir))
    )


def test_data_dictionary_reuses_distinct_values_exchange(spark, awkward_dir):
    dictionary_df = QUERIES["data_dictionary"](spark, awkward_dir)
    dictionary_df.collect()
    assert "ReusedExchange" in get_query_plan(dictionary_df)


def test_load_pushes_down_id_range_and_avoids_shuffle(spark, awkward_dir):
    load = Load(
        create_scratch_warehouse(spark, awkward_dir),
        read_staged_admissions(spark, awkward_dir),
        "export",
    )
    assert "hashpartitioning" not in get_query_plan(load.new_facts())
    plan = get_query_plan(
        find_conflicting_ids(load.export, load.nearby_facts()), "formatted"
    )
    assert re.search(
        r"GreaterThanOrEqual\(admission_id.*\nReadSchema: struct<admission_id:bigint>",
        plan,
    )


def test_monthly_summary_pushes_down_export_id_range(spark, awkward_dir, tmp_path):
    star = Star.of_folder(spark, awkward_dir)
    export_df = read_staged_admissions(spark, awkward_dir)
    plan = get_query_plan(
        MonthlySummary(spark, str(tmp_path)).counted_ids(star, export_df), "formatted"
    )
    assert (
        len(
            re.findall(
                r"PushedFilters: .*GreaterThanOrEqual\(admission_id.*LessThanOrEqual",
                plan,
            )
        )
        == 2
    )


def test_dashboard_scans_fact_table_only_for_top_hospitals(spark, awkward_dir):
    star = with_summaries(Star.of_folder(spark, awkward_dir), *dashboard.GROUPINGS)
    assert (
        get_query_plan(dashboard.card_points(star), "formatted").count(
            "fact_admissions.parquet"
        )
        == 1
    )


@pytest.mark.parametrize(("limit", "shuffles"), [(2**20, False), (10, True)])
def test_dimensions_are_broadcast_by_size_regardless_of_session_threshold(
    spark, awkward_dir, limit, shuffles
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with mock.patch("wardhouse.warehouse.star._MAX_BROADCAST_BYTES", limit):
        resolved_df = resolve_keys(
            read_staged_admissions(session, awkward_dir),
            Star.of_folder(session, awkward_dir),
        )
    assert ("hashpartitioning" in get_query_plan(resolved_df)) == shuffles
