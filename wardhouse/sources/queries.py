"""Predefined queries over CSV extracts. Each takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.sources import csv_lines
from wardhouse.sources.inputs import (
    LINES_TABLE,
    read_export,
    read_table,
    read_staged_admissions,
)
from wardhouse.sources.outputs import OutputFolder


def _read_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINES_TABLE)


def ingest_csv_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV lines into typed admissions, quarantining malformed lines."""
    return csv_lines.ingest(
        _read_lines_table(spark, data_dir), OutputFolder.scratch(spark, "ingest")
    ).rows.drop("line_no")


def csv_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ingestion outcome of each file's lines, so bad files can be traced to their sender."""
    return csv_lines.file_manifest(_read_lines_table(spark, data_dir))


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred and expected type of each column in each input file."""
    return csv_lines.column_types(_read_lines_table(spark, data_dir))


def clean_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged export to CSV and read it back the way the load job does."""
    outputs = OutputFolder.scratch(spark, "export")
    outputs.csv("admissions", read_staged_admissions(spark, data_dir))
    return read_export(spark, outputs.path_of("admissions"))
