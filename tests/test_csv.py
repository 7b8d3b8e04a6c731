"""Tests for CSV ingestion and for reading and writing the clean export. The malformed lines are synthetic."""

import csv
import gzip
from datetime import date

import pytest

from tests.builders import CSV_HEADER, admission, staged
from tests.support import as_tuples, assert_same_rows, read_report
from wardhouse.schema import CLEAN_SCHEMA
from wardhouse.sources import csv_lines, inputs
from wardhouse.sources.inputs import (
    LINES_TABLE,
    read_export,
    read_table,
    read_staged_admissions,
)
from wardhouse.sources.outputs import OutputFolder


def line(**overrides) -> str:
    return ",".join(map(str, admission(**overrides).values()))


def read_extract(spark, path: str):
    return inputs.read_extract(path, OutputFolder.scratch(spark, "extract")).rows


def test_read_lines_preserves_file_name_and_order_across_partitions(spark, tmp_path):
    lines_by_file = {
        "a b+c.csv": [CSV_HEADER, *(line(age=n) for n in range(300)), "", line()],
        "d.csv.gz": [CSV_HEADER, line(name="Žel")],
    }
    (tmp_path / "a b+c.csv").write_text(
        "\r\n".join(lines_by_file["a b+c.csv"]), encoding="utf-8-sig"
    )
    (tmp_path / "d.csv.gz").write_bytes(
        gzip.compress("\n".join(lines_by_file["d.csv.gz"]).encode())
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    expected = [
        (name, line_no, text)
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
    ]
    assert as_tuples(csv_lines.read_lines(session, str(tmp_path))) == [
        (i, *row) for i, row in enumerate(expected, 1)
    ]


def test_ingest_parses_valid_lines_and_quarantines_malformed_lines(
    spark, tmp_path, outputs
):
    quoted_line = line(
        hospital='"Tarn, ""Old"" Wing "', age="40 yrs", medication='"N/A"'
    )
    valid_lines = [quoted_line, "Ada,7", line(discharge_date="soon")]
    malformed_lines = [line() + ",", line(test_results='"Normal')]
    (tmp_path / "delivery.csv").write_text(
        "\n".join([CSV_HEADER, *valid_lines, "", *malformed_lines])
    )
    ingested = csv_lines.ingest(
        csv_lines.read_lines(spark, str(tmp_path / "delivery.csv")), outputs
    )
    assert as_tuples(
        ingested.rows, "source_row", "hospital", "age", "medication", "discharge_date"
    ) == [
        (2, 'Tarn, "Old" Wing ', None, None, date(2020, 3, 5)),
        (3, None, 7, None, None),
        (4, "Tarn Clinic", 40, "Aspirin", None),
    ]
    expected_quarantine = [
        (6, malformed_lines[0], "too many fields"),
        (7, malformed_lines[1], "unclosed quote"),
    ]
    assert (
        as_tuples(ingested.quarantine, "line_no", "line_text", "fault")
        == expected_quarantine
    )
    assert [
        row["unreadable_dates"] for row in read_report(outputs, "unreadable_dates")
    ] == ["1", "2"]


def test_every_line_is_returned_quarantined_or_skipped(spark, awkward_dir, outputs):
    lines_df = read_table(spark, awkward_dir, LINES_TABLE)
    ingested = csv_lines.ingest(lines_df, outputs)
    subsets = [
        ingested.rows,
        ingested.quarantine,
        lines_df.filter("line_no = 1 OR line_text = ''"),
    ]
    assert sorted(
        row for df in subsets for row in as_tuples(df, "source_row")
    ) == as_tuples(lines_df, "source_row")


@pytest.mark.parametrize("reader", [csv_lines.read_lines, read_extract, read_export])
def test_missing_input_error_includes_path(spark, tmp_path, reader):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        reader(spark, str(tmp_path / "nowhere"))


@pytest.mark.parametrize("reader", [read_extract, read_export])
def test_rejects_table_missing_required_columns(spark, awkward_dir, reader):
    with pytest.raises(ValueError, match="lacks the columns.*billing_amount"):
        reader(spark, f"{awkward_dir}/load_audit.parquet")


@pytest.mark.parametrize("odd_file", ["a.csv", "z.csv"])
def test_read_extract_rejects_inconsistent_column_order(spark, tmp_path, odd_file):
    (tmp_path / "m.csv").write_text("\n".join([CSV_HEADER, line()]))
    (tmp_path / odd_file).write_text(
        "\n".join([CSV_HEADER.replace("Doctor,Hospital", "Hospital,Doctor"), line()])
    )
    with pytest.raises(ValueError, match=f"{odd_file} .* in this order"):
        read_extract(spark, str(tmp_path))


@pytest.mark.parametrize("odd_file", ["a.csv", "z.csv"])
def test_read_export_rejects_inconsistent_column_order(spark, tmp_path, odd_file):
    swapped_names = [
        {"age": "room_number", "room_number": "age"}.get(name, name)
        for name in CLEAN_SCHEMA.names
    ]
    for file, names in {"m.csv": CLEAN_SCHEMA.names, odd_file: swapped_names}.items():
        (tmp_path / file).write_text(
            ",".join(names)
            + "\n"
            + ",".join(str(staged(0, 1).get(n, "")) for n in names)
        )
    with pytest.raises(ValueError, match=f"{odd_file} .*differ in their headers"):
        read_export(spark, str(tmp_path))


def test_headers_are_detected_regardless_of_partitioning(spark, tmp_path):
    for num_rows in (3, 40, 41):
        (tmp_path / f"{num_rows}.csv").write_text(
            "\n".join([CSV_HEADER, *[line()] * num_rows])
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    assert read_extract(session, str(tmp_path)).count() == 84


def test_export_round_trip_is_idempotent(spark, awkward_dir, outputs):
    outputs.csv("first", read_staged_admissions(spark, awkward_dir))
    first_export_df = read_export(spark, outputs.path_of("first"))
    outputs.csv("second", first_export_df)
    assert_same_rows(read_export(spark, outputs.path_of("second")), first_export_df)


def test_external_export_columns_are_mapped_by_header(spark, tmp_path):
    names = [
        name for name in reversed(CLEAN_SCHEMA.names) if name != "date_quality_flag"
    ]
    rows = [staged(0, 9, is_long_stay=True), staged(0, 4)]
    header = [name.replace("_", " ").title() for name in names]
    lines = [header, *([str(row.get(name, "")) for name in names] for row in rows)]
    (tmp_path / "clean.csv").write_text(
        "".join(",".join(cells) + "\r\n" for cells in lines)
    )
    df = read_export(spark, str(tmp_path / "clean.csv"))
    assert as_tuples(
        df,
        "source_row",
        "admission_id",
        "is_long_stay",
        "discharge_date",
        "date_quality_flag",
    ) == [
        (1, 9, True, date(2020, 3, 5), None),
        (2, 4, False, date(2020, 3, 5), None),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    ("hospital", "is_split"), [('Tarn, "Old" Wing', True), ("Tarn\nWing", False)]
)
def test_large_export_file_is_split_unless_it_has_multiline_records(
    spark, tmp_path, line_end, hospital, is_split
):
    rows = [
        staged(0, 500 - n, hospital=hospital if n == 70 else f" Clinic {n}")
        for n in range(100)
    ]
    with (tmp_path / "clean.csv").open("w", newline="") as file:
        writer = csv.DictWriter(
            file, CLEAN_SCHEMA.names, extrasaction="ignore", lineterminator=line_end
        )
        writer.writeheader()
        writer.writerows(rows)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    assert (
        inputs._read_export_csv(session, str(tmp_path)).rdd.getNumPartitions() > 1
    ) == is_split
    assert as_tuples(
        read_export(session, str(tmp_path)), "source_row", "admission_id", "hospital"
    ) == [(i, row["admission_id"], row["hospital"]) for i, row in enumerate(rows, 1)]
