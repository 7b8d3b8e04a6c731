"""Tests that the profiling reports share table scans. All admissions are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col

from tests.builders import write_parquet
from tests.support import as_tuples, assert_same_rows
from tests.test_cleaning_scans import EDGE_CASE_ROWS
from tests.test_plan_shapes import get_query_plan
from wardhouse.profiling import charts, diagnosis
from wardhouse.profiling.census import Census
from wardhouse.profiling.columns import numeric_summary
from wardhouse.schema import DOUBLE, FIELDS, RAW_SCHEMA, TEXT_FIELDS, columns
from wardhouse.session import create_small_dataframe
from wardhouse.sources.inputs import parse_fields


@pytest.fixture
def odd_extract(spark, tmp_path):
    return parse_fields(
        spark.read.parquet(
            write_parquet(tmp_path / "raw.parquet", EDGE_CASE_ROWS, RAW_SCHEMA)
        )
    )


def test_diagnosis_scans_twice_and_counts_all_duplicates_and_nulls(odd_extract):
    report_df = diagnosis.build_report(odd_extract, "extract")
    assert get_query_plan(report_df, "formatted").count("raw.parquet") == 2
    (report,) = report_df.collect()
    overview = report.structural_overview
    name_stats = report.text_quality["name"]
    assert (overview.row_count, overview.null_cells, overview.negative_amounts) == (
        6,
        30,
        3,
    )
    assert (
        name_stats.total,
        name_stats.not_title_case,
        name_stats.not_title_case_pct,
    ) == (4, 3, 75.0)
    assert report.duplicate_analysis == (6, 3, 50.0, 2, 3)
    assert len(report.date_analysis) == 13


def test_sampling_prunes_materialized_census_to_text_column_partitions(odd_extract):
    census = Census.of(odd_extract)
    dictionary_df = census.stored().dictionary()
    (positions,) = re.findall(
        r"PartitionFilters: \[pos#\d+ IN \(([\d,]+)\)",
        get_query_plan(dictionary_df, "formatted"),
    )
    assert tuple(FIELDS[int(pos)] for pos in positions.split(",")) == TEXT_FIELDS
    assert as_tuples(dictionary_df) == as_tuples(census.dictionary())


@pytest.mark.parametrize(
    "amounts",
    [
        [],
        [None],
        [0.1] * 3,
        [
            None,
            *[n / 10 for n in range(51)] * 3,
            *(random.Random(n).random() for n in range(900)),
        ],
    ],
    ids=["empty", "null", "constant", "on bin edges"],
)
def test_pre_aggregation_preserves_histogram_and_density(spark, amounts):
    df = create_small_dataframe(spark, zip(amounts), columns(billing_amount=DOUBLE))
    summary = numeric_summary(df, ["billing_amount"]).first()
    aggregated_df = charts.pre_aggregate_values(df, summary)
    for chart in (charts.build_histogram, charts.density):
        assert_same_rows(
            chart(aggregated_df, weight=col("weight"), summary=summary),
            chart(df, summary=summary),
        )
