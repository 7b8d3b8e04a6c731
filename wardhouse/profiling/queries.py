"""Profiling queries for the raw extract. Each takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.operators.summaries import value_counts
from wardhouse.profiling import charts, columns, diagnosis, records, sketches
from wardhouse.profiling.census import Census
from wardhouse.schema import CATEGORY_FIELDS, NAME_FIELDS
from wardhouse.sources.inputs import RAW_TABLE, read_raw_admissions, table_path
from wardhouse.sources.outputs import OutputFolder


def profile_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of the extract and the position and data type of each column."""
    return columns.describe_schema(read_raw_admissions(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column. Unparseable dates count as null; blank strings do not."""
    return columns.count_nulls(read_raw_admissions(spark, data_dir))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates and duplicates on the visit key (patient, admission date, doctor, hospital)."""
    return records.duplicates(read_raw_admissions(spark, data_dir))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrounded summary and outlier statistics for age, billing and room. Also write a rounded CSV copy."""
    outputs = OutputFolder.scratch(spark, "profile")
    summary_df = outputs.parquet(
        "numeric_figures", columns.numeric_summary(read_raw_admissions(spark, data_dir))
    )
    outputs.csv("numeric_summary", columns.round_summary(summary_df))
    return summary_df


def profile_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency table for each of the seven categorical columns."""
    return columns.build_frequency_table(
        value_counts(read_raw_admissions(spark, data_dir), CATEGORY_FIELDS)
    )


def profile_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize nulls, ranges and consistency of the admission and discharge dates, plus length of stay."""
    return records.summarize_dates(read_raw_admissions(spark, data_dir))


def profile_text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count casing, whitespace and formatting issues in patient, doctor and hospital names."""
    return records.text_quality(read_raw_admissions(spark, data_dir))


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, exact cardinality, null count, role and sample values of each column."""
    return Census.of(read_raw_admissions(spark, data_dir)).dictionary().drop("rows")


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent conditions, patient names, doctors and hospitals."""
    return columns.get_top_k_values(
        value_counts(
            read_raw_admissions(spark, data_dir), ["medical_condition", *NAME_FIELDS]
        )
    )


def category_uniformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each categorical column's deviation from a uniform distribution. Near zero suggests synthetic data."""
    return columns.measure_uniformity(read_raw_admissions(spark, data_dir))


def billing_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50-bin histogram of raw billing amounts, with their mean and median."""
    return charts.build_histogram(read_raw_admissions(spark, data_dir))


def billing_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the density curve to overlay on the billing histogram."""
    return charts.density(read_raw_admissions(spark, data_dir))


def monthly_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw admissions per month, filling missing months with zero."""
    return charts.build_monthly_series(read_raw_admissions(spark, data_dir))


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count, shuffling sketches instead of values."""
    return sketches.estimate_cardinality(read_raw_admissions(spark, data_dir))


def approx_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the billing quartiles and the long-stay threshold in a single pass."""
    return sketches.thresholds(read_raw_admissions(spark, data_dir))


def _build_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnosis.build_report(
        read_raw_admissions(spark, data_dir), table_path(data_dir, RAW_TABLE)
    )


def diagnosis_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data quality report as JSON and return the key metrics read back from it."""
    return diagnosis.extract_key_metrics(
        OutputFolder.scratch(spark, "diagnosis").json(
            "diagnosis", _build_diagnosis(spark, data_dir)
        )
    )


def issues_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extract's data quality issues by severity."""
    return diagnosis.issues_per_severity(_build_diagnosis(spark, data_dir))
