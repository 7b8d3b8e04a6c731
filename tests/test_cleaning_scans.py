"""Test that the cleaning job's reports reuse its existing scans. All admissions here are synthetic."""

import re
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql.functions import col, desc, lit, nullif

from tests.builders import admission, write_parquet
from tests.support import as_tuples, read_report
from tests.test_plan_shapes import JIT_METHOD_SIZE_LIMIT, get_query_plan
from wardhouse.cleaning import validation
from wardhouse.domain import VolumeExpectations
from wardhouse.operators.ordering import GroupedSum, number_rows
from wardhouse.plans.clean import clean
from wardhouse.schema import RAW_SCHEMA
from wardhouse.sources.inputs import read_staged_admissions

DIRTY_ADMISSION = admission(
    name="ada VESK",
    doctor="Ulmo Dorn MD",
    hospital="Tarn Clinic,",
    billing_amount=-12.3456,
)
EDGE_CASE_ROWS = [
    *(DIRTY_ADMISSION | {"source_row": position} for position in (1, 1, 2)),
    *({"source_row": position} for position in (3, 4)),
    admission(source_row=None),
]


@pytest.mark.parametrize(
    ("rows", "before", "after"),
    [
        (EDGE_CASE_ROWS, [6, 3, 15, 3, 3, 3, 3, 4, 3], [3, 0, 32, 0, 0, 1, 1, 2, 0]),
        ([], [0, 0, 15, 0, 0, 0, 0, 1, 0], [0, 0, 32, 0, 0, 0, 0, 1, 0]),
    ],
    ids=["nulls and repeats", "empty"],
)
def test_before_after_report_does_not_rescan_records(
    spark, outputs, tmp_path, rows, before, after
):
    with mock.patch.object(outputs, "csv", wraps=outputs.csv) as csv_spy:
        cleaned = clean(
            spark, write_parquet(tmp_path / "raw.parquet", rows, RAW_SCHEMA), outputs
        )
    assert cleaned.row_count == cleaned.rows.count()
    report_rows = read_report(outputs, "quality_before_after")
    assert [
        (int(row["before_value"]), int(row["after_value"])) for row in report_rows
    ] == list(zip(before, after))
    written_dfs = dict(call.args for call in csv_spy.call_args_list)
    assert "_place" not in get_query_plan(
        written_dfs["quality_before_after"], "extended"
    )


def test_grouped_sum_aggregates_across_partitions_without_changing_row_numbers(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    grouped_sum = GroupedSum(nullif(col("id") % 3, lit(0)), "id")
    numbered_df = number_rows(session.range(300), [desc("id")], "n", tally=grouped_sum)
    assert as_tuples(numbered_df, "id", "n") == [(n, 300 - n) for n in range(300)]
    sums = Counter()
    for group_key, partial_sum in grouped_sum.sums.select("trait", "id").collect():
        sums[group_key] += partial_sum
    assert sums == {
        remainder or None: sum(range(remainder, 300, 3)) for remainder in range(3)
    }


def test_row_check_codegen_stays_within_jit_method_size_limit(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    violations_df = read_staged_admissions(session, awkward_dir).agg(
        *validation._row_violation_aggregates(VolumeExpectations()).values()
    )
    assert (
        max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)", get_query_plan(violations_df, "codegen")
                ),
            )
        )
        <= JIT_METHOD_SIZE_LIMIT
    )
