"""Test export validation and incremental loads into the clean table."""

import pytest
from pyspark.sql.functions import col

from tests.builders import admission, extract, frame, make_feed_message, staged
from tests.support import as_tuples, read_report, crash_at_commit
from wardhouse.checks import ChecksFailedError
from wardhouse.cleaning import rules
from wardhouse.cleaning.deliveries import IncrementalCleanTable
from wardhouse.cleaning.validation import inspect_export, validate_export
from wardhouse.domain import VolumeExpectations
from wardhouse.schema import EXPORT_SCHEMA, FEED_SCHEMA
from wardhouse.sources.inputs import parse_fields

SMALL_EXPECTATIONS = VolumeExpectations(min_admissions=2)


def test_suffix_matches_before_single_trailing_newline(spark):
    line_endings = ("\n", "\n\n", "\r")
    rows = [
        admission(
            name=f"Ada Jr{ending}", doctor=f"Bo MD{ending}", hospital=f"X, and{ending}"
        )
        for ending in line_endings
    ]
    cleaned_df = rules.apply_row_rules(extract(spark, rows))
    assert as_tuples(
        cleaned_df, "source_row", "name", "name_suffix", "doctor_title", "hospital"
    ) == [
        (1, "Ada", "Jr", "MD", "X"),
        (2, "Ada Jr", None, None, "X, And"),
        (3, "Ada Jr", None, None, "X, And"),
    ]


def test_schema_mismatch_fails_only_schema_checks(spark):
    export_df = frame(spark, [staged(1, 7), staged(2, 8, age=41)], EXPORT_SCHEMA)
    invalid_df = export_df.drop("is_long_stay", "admission_year").withColumn(
        "age", col("age").cast("string")
    )
    failed_checks = {
        check.name: check.observed
        for check in inspect_export(invalid_df, SMALL_EXPECTATIONS).checks
        if not check.passed
    }
    assert failed_checks == {"V14_DERIVED_COLS_PRESENT": 2, "V16_DTYPES": 1}


def test_validation_report_is_written_before_failure_is_raised(spark, outputs):
    report = validate_export(
        frame(spark, [staged(1, 7), staged(2, 9, age=41)], EXPORT_SCHEMA),
        outputs,
        SMALL_EXPECTATIONS,
    )
    report_rows = read_report(outputs, "validation")
    assert len(report_rows) == 22
    assert {(row["checks_passed"], row["checks_total"]) for row in report_rows} == {
        ("21", "22")
    }
    with pytest.raises(ChecksFailedError, match="V03_PK_SEQUENTIAL"):
        report.require_pass()


def test_incremental_append_keeps_ids_sequential_after_crash_and_replay(
    spark, tmp_path
):
    clean_table = IncrementalCleanTable(spark, str(tmp_path))
    clean_table.start_with(
        extract(
            spark,
            [
                admission(billing_amount=amount)
                for amount in (100.0, 200.0, 100.0, 300.0)
            ],
        )
    )
    messages = [
        make_feed_message(
            9, batch_no=1, billing_amount=120.004, hospital="and tarn clinic,"
        ),
        make_feed_message(8, batch_no=1, billing_amount=200.0),
        make_feed_message(
            2, batch_no=2, billing_amount=120.004, hospital="and tarn clinic,"
        ),
        make_feed_message(7, batch_no=2, billing_amount=9000.0),
        make_feed_message(1, batch_no=3, billing_amount=8000.0),
    ]
    feed_df = parse_fields(frame(spark, messages, FEED_SCHEMA))
    with crash_at_commit("admissions", skip=1):
        clean_table.append(feed_df)
    files_before = set(clean_table.table.read().inputFiles())

    assert clean_table.append(feed_df) == [2, 3]
    assert clean_table.append(feed_df) == []
    assert files_before < set(clean_table.table.read().inputFiles())
    stored_rows = as_tuples(
        clean_table.table.read(),
        "admission_id",
        "batch_no",
        "billing_amount",
        "billing_range",
        "hospital",
    )
    assert stored_rows[3:] == [
        (4, 1, 120.0, "Low", "Tarn Clinic"),
        (5, 2, 9000.0, "Very High", "Tarn Clinic"),
        (6, 3, 8000.0, "Very High", "Tarn Clinic"),
    ]
