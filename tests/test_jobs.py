"""End-to-end tests that run the jobs through the CLI against files on disk."""

import json
import os
from pathlib import Path

import pytest

from tests.builders import (
    CSV_HEADER,
    admission,
    make_feed_message,
    make_varied_admission,
    write_parquet,
)
from tests.support import as_tuples, read_report
from wardhouse.analytics.views import PUBLISHED_VIEWS
from wardhouse.cli import main, discover_queries
from wardhouse.schema import FEED_SCHEMA, FIELDS
from wardhouse.sources.outputs import OutputFolder

NUM_ADMISSIONS = 120
MIN_ADMISSIONS_ARGS = ("--min-admissions", "100")


def write_extract(path: Path, rows: list[dict]) -> Path:
    path.write_text(
        "\n".join([CSV_HEADER, *(",".join(map(str, row.values())) for row in rows)])
    )
    return path


def wardhouse(*args: object) -> int:
    return main([str(arg) for arg in args])


def statuses(outputs: OutputFolder) -> list[tuple[str, ...]]:
    return [tuple(row.values())[1:] for row in read_report(outputs, "phase_status")]


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory) -> Path:
    """Run all three phases on a valid extract with one duplicate row and return the base directory."""
    base_dir = tmp_path_factory.mktemp("home")
    source = write_extract(
        base_dir / "raw.csv",
        [make_varied_admission(n) for n in [*range(NUM_ADMISSIONS), 5]],
    )
    assert (
        wardhouse(
            "run",
            source,
            base_dir / "warehouse",
            base_dir / "out",
            *MIN_ADMISSIONS_ARGS,
        )
        == 0
    )
    return base_dir


@pytest.fixture
def published(spark, home) -> OutputFolder:
    return OutputFolder(spark, str(home / "out"))


def test_valid_extract_passes_all_phases_and_checks(published):
    assert statuses(published) == [
        ("explore", "success", "121", "0"),
        ("clean", "success", "120", "0"),
        ("load", "success", "120", "0"),
    ]
    assert [row["status"] for row in read_report(published, "clean/validation")] == [
        "PASS"
    ] * 22
    assert [
        row["status"] for row in read_report(published, "load/post_load_checks")
    ] == ["PASS"] * 16


def test_every_report_is_written(published):
    expected = {
        "explore/nulls_summary": 15,
        "explore/duplicates_summary": 1,
        "explore/numeric_summary": 3,
        "explore/category_summary": 32,
        "explore/data_dictionary": 15,
        "explore/quality_issues": 5,
        "explore/issues_per_severity": 4,
        "explore/charts/nulls": 15,
        "explore/charts/top_conditions": 6,
        "explore/charts/billing_histogram": 50,
        "explore/charts/billing_density": 200,
        "explore/charts/monthly_admissions": 75,
        "clean/transformation_log": 25,
        "clean/quality_before_after": 9,
        "clean/added_columns": 17,
        "load/load_summary": 7,
    }
    assert {name: len(read_report(published, name)) for name in expected} == expected


@pytest.mark.parametrize(
    ("phase", "line"),
    [
        (
            "explore",
            "| 1 | HIGH | Exact duplicate rows | 1 | Keep the first copy of each record |",
        ),
        ("clean", "| Low billing (\\|<$100\\|) | 0 | 0 | 0 |"),
        ("load", "## 16 of 16 checks passed"),
    ],
)
def test_each_phase_writes_markdown_report(home, phase, line):
    assert line in (home / "out" / phase / "report.md").read_text().splitlines()


def test_diagnosis_is_written_as_single_nested_json_document(home):
    (file,) = (home / "out/explore/diagnosis").glob("*.json")
    document = json.loads(file.read_text())
    assert document["source_file"] == str(home / "raw.csv")
    assert document["generated_at"]
    assert tuple(document["structural_overview"]["column_types"]) == FIELDS
    assert document["duplicate_analysis"]["exact_duplicates"] == 1
    assert document["date_analysis"]["admission_min"] == "2015-01-01"
    assert document["text_quality"]["hospital"]["contains_comma"] == 0
    assert [issue["priority"] for issue in document["quality_issues"]] == [
        1,
        2,
        3,
        7,
        9,
    ]


def test_load_publishes_views(spark, home):
    assert all(spark.sql(f"SELECT * FROM {name}").head() for name in PUBLISHED_VIEWS)


def test_sql_command_resolves_tables_from_relative_warehouse_path(spark, home, outputs):
    statement = "SELECT count(*) AS n FROM default.fact_admissions JOIN dim_date ON admission_date_id = date_id"
    assert (
        wardhouse(
            "sql",
            os.path.relpath(home / "warehouse"),
            statement,
            outputs.path,
            "--database",
            "default",
        )
        == 0
    )
    assert read_report(outputs, "result") == [{"n": str(NUM_ADMISSIONS)}]


def test_dashboard_refresh_overwrites_previous_output(spark, home, outputs):
    for _ in range(2):
        assert wardhouse("dashboard", home / "warehouse", outputs.path) == 0
    assert len(list(Path(outputs.path_of("cards")).glob("card=*"))) == 10
    assert [
        row.value
        for row in spark.read.parquet(
            outputs.path_of("cards/card=total_admissions")
        ).collect()
    ] == [120]


def test_failed_clean_phase_keeps_outputs_and_skips_load(tmp_path, outputs):
    invalid_row = admission(discharge_date="2020-03-01", billing_amount=-20)
    source = write_extract(tmp_path / "raw.csv", [admission(), invalid_row])
    args = ("run", source, tmp_path / "warehouse", outputs.path, "--min-admissions", 2)
    assert wardhouse(*args, "--phase", "load", "--phase", "clean") == 1
    assert statuses(outputs) == [
        ("clean", "error", "2", "2"),
        ("load", "skipped", "", ""),
    ]
    (flagged_row,) = read_report(outputs, "clean/invalid_records")
    assert (
        flagged_row["flag_reason"] == "negative_billing;low_billing;date_incoherence;"
    )
    assert not (tmp_path / "warehouse").exists()


@pytest.mark.parametrize(
    ("command", "folder"),
    [
        ("explore raw.csv out", "out"),
        ("clean raw.csv out", "out"),
        ("run raw.csv warehouse out --phase=clean", "out/clean"),
        ("build raw.csv warehouse out", "out"),
        ("append raw.csv feed out", "out"),
    ],
)
def test_every_job_reconciles_input_line_counts(
    spark, tmp_path, caplog, command, folder
):
    # The unquoted comma and the unclosed quote deliberately make their lines malformed.
    rows = [
        admission(),
        admission(hospital="Tarn, Vesk"),
        {},
        admission(name='"Ada'),
        admission(age=41),
    ]
    write_extract(tmp_path / "raw.csv", rows)
    write_parquet(tmp_path / "feed/1.parquet", [], FEED_SCHEMA)
    subcommand, *args = command.split()
    wardhouse(
        subcommand, *[arg if arg.startswith("-") else tmp_path / arg for arg in args]
    )

    job_outputs = OutputFolder(spark, str(tmp_path / folder))
    assert read_report(job_outputs, "line_counts") == [
        {"lines": "6", "rows": "2", "quarantined": "2", "skipped": "2"}
    ]
    assert sorted(
        row.line_no
        for row in spark.read.parquet(job_outputs.path_of("quarantine")).collect()
    ) == [3, 5]
    assert "2 malformed lines" in caplog.text
    assert (
        subcommand == "append"
        or "| 6 | 2 | 2 | 2 |" in Path(job_outputs.path_of("report.md")).read_text()
    )


def test_trace_records_outcome_of_every_line_and_requires_new_warehouse(
    spark, tmp_path, outputs
):
    rows = [
        admission(age=200),
        {},
        admission(name="mr. bo"),
        admission(hospital="A, B"),
        admission(name="mr. bo"),
    ]
    args = (
        "trace",
        write_extract(tmp_path / "raw.csv", rows),
        tmp_path / "warehouse",
        outputs.path,
    )
    assert wardhouse(*args) == 0
    trace_df = spark.read.parquet(outputs.path_of("trace"))
    assert as_tuples(
        trace_df, "line_no", "outcome", "admission_id", "patient_name", "reason"
    ) == [
        (1, "header", None, None, None),
        (2, "rejected", 1, None, "not_null_age_group,chk_age"),
        (3, "empty", None, None, None),
        (4, "loaded", 2, "Bo", None),
        (5, "malformed", None, None, "too many fields"),
        (6, "duplicate", 2, None, None),
    ]
    assert [row["line_count"] for row in read_report(outputs, "lines_per_outcome")] == [
        "1"
    ] * 6
    assert all(
        row["criteria"] and row["residual_risk"]
        for row in read_report(outputs, "clean/transformation_log")
    )
    assert wardhouse(*args) == 1


def test_missing_extract_fails_run_and_records_phase_status(tmp_path, outputs):
    assert (
        wardhouse("run", tmp_path / "nowhere.csv", tmp_path / "warehouse", outputs.path)
        == 1
    )
    assert [status for _, status, _, _ in statuses(outputs)] == [
        "error",
        "skipped",
        "skipped",
    ]


def test_ingest_writes_file_manifest(home, outputs):
    assert wardhouse("ingest", home / "raw.csv", outputs.path) == 0
    (manifest,) = read_report(outputs, "file_manifest")
    assert (manifest["file_name"], manifest["row_count"]) == ("raw.csv", "121")


def test_stream_without_trigger_interval_stops_after_processing_available_data(
    spark, tmp_path, home, outputs
):
    write_parquet(
        tmp_path / "feed/1.parquet",
        [make_feed_message(1), make_feed_message(2, medication="Unheard Of")],
        FEED_SCHEMA,
    )
    assert wardhouse("gate", tmp_path / "feed", home / "warehouse", outputs.path) == 0
    assert [
        row.source_row
        for row in spark.read.parquet(outputs.path_of("rejected")).collect()
    ] == [2]


def test_append_continues_id_sequence_and_is_idempotent(spark, tmp_path, home, outputs):
    write_parquet(
        tmp_path / "feed/1.parquet",
        [make_feed_message(1), make_feed_message(2, **make_varied_admission(3))],
        FEED_SCHEMA,
    )
    for _ in range(2):
        assert (
            wardhouse("append", home / "raw.csv", tmp_path / "feed", outputs.path) == 0
        )
    appended_df = spark.read.parquet(outputs.path_of("admissions")).filter(
        "batch_no IS NOT NULL"
    )
    assert [(row.source_row, row.admission_id) for row in appended_df.collect()] == [
        (1, NUM_ADMISSIONS + 1)
    ]


def test_help_lists_every_predefined_query(capsys):
    with pytest.raises(SystemExit):
        wardhouse("query", "--help")
    help_text = capsys.readouterr().out
    assert all(f"  {name}: " in help_text for name in discover_queries())
