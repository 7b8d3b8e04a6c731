"""Readers for raw extracts, clean exports and the tables in a data directory.

A data directory stores each table as ``<name>.parquet``.
"""

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    replace,
    split,
    struct,
    transform,
)

from wardhouse import schema
from wardhouse.functions.dates import parse_date
from wardhouse.functions.numbers import finite_or_null
from wardhouse.operators.ordering import number_rows
from wardhouse.session import create_small_dataframe, run_concurrently
from wardhouse.sources import csv_lines, storage
from wardhouse.sources.outputs import CSV_OPTIONS, OutputFolder

logger = logging.getLogger(__name__)

RAW_TABLE = "admissions_raw"
FEED_TABLE = "admission_feed"
LINES_TABLE = "extract_lines"
STAGED_TABLE = "admissions_staged"

TABLE_SCHEMAS = {
    RAW_TABLE: schema.RAW_SCHEMA,
    FEED_TABLE: schema.FEED_SCHEMA,
    LINES_TABLE: schema.LINES_SCHEMA,
    STAGED_TABLE: schema.EXPORT_SCHEMA,
    **schema.WAREHOUSE_SCHEMAS,
}

# If an export omits these, source_row is assigned in file order and date_quality_flag defaults to null.
_OPTIONAL_EXPORT_COLUMNS = ("source_row", "date_quality_flag")


class SchemaMismatchError(ValueError):
    """Raised when an input's columns don't match what the job requires."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema, with no transformations."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        storage.require_path(spark, table_path(data_dir, name), "table")
    )


def _normalize_billing_amount(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null. Adding zero turns -0.0 into 0.0, so equal amounts format identically."""
    return df.withColumn("billing_amount", finite_or_null(col("billing_amount")) + 0.0)


def parse_fields(raw_df: DataFrame) -> DataFrame:
    """Parse string dates and normalize billing amounts. Invalid dates and amounts become null."""
    string_date_fields = [
        field
        for field in schema.DATE_FIELDS
        if raw_df.schema[field].dataType == schema.TEXT
    ]
    return _normalize_billing_amount(
        raw_df.withColumns(
            {field: parse_date(col(field)) for field in string_date_fields}
        )
    )


def read_raw_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_fields(read_table(spark, data_dir, RAW_TABLE))


def read_feed_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_fields(read_table(spark, data_dir, FEED_TABLE))


def read_staged_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalize_billing_amount(read_table(spark, data_dir, STAGED_TABLE))


def _require_columns(df: DataFrame, required_columns: Iterable[str], path: str) -> None:
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise SchemaMismatchError(
            f"{path} lacks the columns {', '.join(missing_columns)}"
        )


def _normalize_header(header: Column) -> Column:
    """Split a header line into snake_case column names, e.g. ``Blood Type`` becomes ``blood_type``."""

    def normalize_name(raw_name: Column) -> Column:
        return replace(lower(btrim(raw_name, lit('\ufeff\r" '))), lit(" "), lit("_"))

    return transform(split(header, ","), normalize_name)


def read_extract_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of an extract's CSV files. Fields are mapped by position, so unexpected headers are rejected."""
    lines_df = csv_lines.read_lines(spark, path)
    invalid_headers_df = lines_df.filter(
        (col("line_no") == 1)
        & (_normalize_header(col("line_text")) != lit(list(schema.FIELDS)))
    )
    if file_name := invalid_headers_df.agg(F.min("file_name")).first()[0]:
        raise SchemaMismatchError(
            f"the header of {file_name} in {path} must name {', '.join(schema.FIELDS)}, in this order"
        )
    return lines_df


class LineCounts(NamedTuple):
    """Line counts by parse outcome for an extract's CSV files. Headers and empty lines count as skipped."""

    lines: int
    rows: int
    quarantined: int
    skipped: int

    def frame(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(
            spark, [self], schema.columns(**dict.fromkeys(self._fields, schema.LONG))
        )


class Extract(NamedTuple):
    """A raw extract with ``source_row`` and the 15 typed fields. ``line_counts`` is None for Parquet input."""

    rows: DataFrame
    line_counts: LineCounts | None

    @property
    def report_sections(self) -> dict[str, DataFrame]:
        return (
            {"Delivered lines": self.line_counts.frame(self.rows.sparkSession)}
            if self.line_counts
            else {}
        )


def _read_extract_csv(path: str, outputs: OutputFolder) -> tuple[DataFrame, LineCounts]:
    spark = outputs.spark
    lines_df = read_extract_lines(outputs.spark, path)
    parsed_df, quarantine_df = run_concurrently(
        spark,
        [
            lambda: storage.materialize(csv_lines.parse_lines(lines_df), "extract"),
            lambda: outputs.parquet("quarantine", csv_lines.malformed_lines(lines_df)),
        ],
    )
    total_count, skipped_count = lines_df.agg(
        count("*"), count(csv_lines.skip_reason())
    ).first()
    line_counts = LineCounts(
        total_count, parsed_df.count(), quarantine_df.count(), skipped_count
    )
    outputs.csv("line_counts", line_counts.frame(spark))
    if line_counts.quarantined:
        logger.warning(
            "%d malformed lines of %s are in %s",
            line_counts.quarantined,
            path,
            outputs.path_of("quarantine"),
        )
    return parsed_df, line_counts


def read_extract(path: str, outputs: OutputFolder) -> Extract:
    """Read a raw extract from Parquet or CSV. For CSV, also write the ``quarantine`` and ``line_counts`` outputs."""
    if storage.is_csv_path(
        outputs.spark, storage.require_path(outputs.spark, path, "raw extract")
    ):
        df, line_counts = _read_extract_csv(path, outputs)
    else:
        df = outputs.spark.read.parquet(path)
        line_counts = None
    _require_columns(df, schema.RAW_SCHEMA.names, path)
    return Extract(
        parse_fields(df).to(
            schema.columns(source_row=schema.LONG, **schema.FIELD_TYPES)
        ),
        line_counts,
    )


def _read_common_header(spark: SparkSession, path: str) -> tuple[list[str], bool]:
    """Return the column names and whether the headers end in CRLF. All files must agree on both."""
    file_path = col("_metadata.file_path")
    header = col("header")
    first_blocks_df = spark.read.text(path, lineSep="\n").filter(
        col("_metadata.file_block_start") == 0
    )
    indexed_df = first_blocks_df.select(
        file_path.alias("file"), "value", monotonically_increasing_id().alias("place")
    )
    headers_df = indexed_df.groupBy("file").agg(
        min_by("value", "place").alias("header")
    )
    layouts = (
        headers_df.groupBy(_normalize_header(header), header.endswith("\r"))
        .agg(F.min("file").alias("file"))
        .take(2)
    )
    if len(layouts) > 1:
        raise SchemaMismatchError(
            f"{layouts[0].file} and {layouts[1].file} differ in their headers or their line ends"
        )
    return layouts[0][:2] if layouts else ([], False)


def _read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export, matching columns by header name.

    Files are splittable only if no record spans multiple lines, so an initial scan checks if ``multiLine`` is needed.
    """
    column_names, uses_crlf = _read_common_header(spark, path)
    column_types = {
        name: (
            schema.EXPORT_SCHEMA[name].dataType
            if name in schema.EXPORT_SCHEMA.names
            else schema.TEXT
        )
        for name in column_names
    }
    line_sep = "\r\n" if uses_crlf else "\n"
    partial_records_df = spark.read.text(path, lineSep=line_sep).filter(
        ~csv_lines.is_complete_record(col("value"))
    )
    read_options = CSV_OPTIONS | {
        "lineSep": line_sep,
        "multiLine": not partial_records_df.isEmpty(),
    }
    df = (
        spark.read.schema(schema.columns(**column_types))
        .options(**read_options)
        .csv(path)
    )
    return df.withColumns(
        {
            name: csv_lines.nullify_missing(col(name))
            for name in column_names
            if column_types[name] == schema.TEXT
        }
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean export from CSV or Parquet and conform it to the export schema."""
    storage.require_path(spark, path, "clean export")
    df = (
        _read_export_csv(spark, path)
        if storage.is_csv_path(spark, path)
        else spark.read.parquet(path)
    )
    _require_columns(
        df,
        [
            name
            for name in schema.EXPORT_SCHEMA.names
            if name not in _OPTIONAL_EXPORT_COLUMNS
        ],
        path,
    )
    if "source_row" not in df.columns:
        file_position = struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id(),
        )
        df = number_rows(
            df.withColumn("stored_at", file_position), ["stored_at"], "source_row"
        )
    if "date_quality_flag" not in df.columns:
        df = df.withColumn("date_quality_flag", lit(None).cast(schema.TEXT))
    return _normalize_billing_amount(df.to(schema.EXPORT_SCHEMA))
