"""Standalone queries that each run one cleaning step or report. Each takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from wardhouse.cleaning import imputation, names, records, reports, rules, validation
from wardhouse.cleaning.deliveries import IncrementalCleanTable
from wardhouse.cleaning.thresholds import FrozenThresholds, Thresholds
from wardhouse.operators.groups import find_duplicate_candidates
from wardhouse.operators.ordering import number_rows
from wardhouse.profiling.columns import find_unknown_values
from wardhouse.schema import CATEGORY_FIELDS, DATE_FIELDS, FIELDS, TEXT_FIELDS
from wardhouse.sources.inputs import (
    STAGED_TABLE,
    read_feed_admissions,
    read_raw_admissions,
    read_staged_admissions,
    table_path,
)
from wardhouse.sources.outputs import OutputFolder
from wardhouse.sources.storage import materialize, new_scratch_dir


def _read_raw_fields(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return read_raw_admissions(spark, data_dir).select("source_row", *fields)


def _read_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.distinct_records(read_raw_admissions(spark, data_dir))


def _materialize_distinct_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        records.measures(_read_distinct_records(spark, data_dir)), "measures"
    )


def dedup_and_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the extract, keeping first occurrences, and assign sequential IDs from 1 in source order."""
    deduplicated_df = _read_distinct_records(spark, data_dir).select(
        "source_row", "copies"
    )
    return number_rows(deduplicated_df, ["source_row"], "admission_id").select(
        "admission_id", "source_row", "copies"
    )


def clean_patient_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title-case patient names and split their prefixes and suffixes into separate columns."""
    cleaned_df = names.clean_patient_name(_read_raw_fields(spark, data_dir, "name"))
    return rules.normalize_text(cleaned_df, ["name"]).select(
        "source_row", "name", "name_prefix", "name_suffix"
    )


def clean_doctor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title-case doctor names, drop courtesy titles and split credentials into a separate column."""
    cleaned_df = names.clean_doctor_name(_read_raw_fields(spark, data_dir, "doctor"))
    return rules.normalize_text(cleaned_df, ["doctor"]).select(
        "source_row", "doctor", "doctor_title"
    )


def clean_hospital_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize hospital names, removing stray commas and a dangling 'and', and flag the ones that changed."""
    cleaned_df = names.clean_hospital_name(
        _read_raw_fields(spark, data_dir, "hospital").withColumn(
            "delivered", col("hospital")
        )
    )
    is_changed = ~col("hospital").eqNullSafe(col("delivered"))
    return rules.normalize_text(cleaned_df, ["hospital"]).select(
        "source_row", "hospital", is_changed.alias("changed")
    )


def round_and_flag_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round billing amounts to whole cents and flag negative or very low ones."""
    return (
        _read_raw_fields(spark, data_dir, "billing_amount")
        .transform(rules.round_billing)
        .transform(rules.flag_billing)
    )


def parse_and_check_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed dates with the length of stay, date quality flag and admission month, year and quarter."""
    return rules.add_stay_columns(_read_raw_fields(spark, data_dir, *DATE_FIELDS))


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and collapse whitespace in text fields so that visually identical values compare equal."""
    return rules.normalize_text(_read_raw_fields(spark, data_dir, *TEXT_FIELDS))


def derive_age_and_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each row's age group and its pediatric, abnormal-test and negative-outcome flags."""
    prepared_df = rules.round_billing(
        rules.normalize_text(read_raw_admissions(spark, data_dir), ["test_results"])
    )
    enriched_df = rules.add_patient_columns(prepared_df)
    return enriched_df.select(
        "source_row",
        "age_group",
        "is_pediatric",
        "abnormal_test_flag",
        "negative_outcome_flag",
    )


def billing_quartile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each distinct record a billing band based on the exact quartiles of the whole extract."""
    measures_df = _materialize_distinct_measures(spark, data_dir)
    return (
        Thresholds.measure(measures_df)
        .apply(measures_df)
        .select("source_row", "billing_amount", "billing_range")
    )


def flag_long_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag distinct records whose length of stay exceeds the exact 75th percentile of the whole extract."""
    stays_df = materialize(
        records.measures(_read_distinct_records(spark, data_dir)).drop(
            "billing_amount"
        ),
        "stays",
    )
    thresholds = Thresholds.measure_stays(stays_df)
    return stays_df.withColumns(
        {
            "threshold_days": thresholds.long_stay_days(),
            "is_long_stay": thresholds.is_long_stay(),
        }
    )


def frozen_threshold_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the feed's admissions using the thresholds persisted for the raw extract."""
    threshold_store = FrozenThresholds(spark, new_scratch_dir(spark, "thresholds"))
    thresholds = threshold_store.freeze(_materialize_distinct_measures(spark, data_dir))
    return thresholds.apply(
        records.measures(read_feed_admissions(spark, data_dir)).distinct()
    )


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric and categorical values and list the imputed fields of each row."""
    return imputation.impute(
        _read_raw_fields(spark, data_dir, *imputation.IMPUTED_FIELDS)
    )


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorical values that are outside their domain after whitespace normalization."""
    return find_unknown_values(
        rules.normalize_text(read_raw_admissions(spark, data_dir), CATEGORY_FIELDS)
    )


def transformation_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows affected by each cleaning rule and derived column, without writing the clean table."""
    lineage_df = materialize(
        rules.apply_row_rules(_read_distinct_records(spark, data_dir)).drop(
            *TEXT_FIELDS
        ),
        "traces",
    )
    log_df = reports.build_rule_log(
        lineage_df.withColumn(
            "is_long_stay", Thresholds.measure_stays(lineage_df).is_long_stay()
        )
    )
    return log_df.drop("criteria", "residual_risk")


def quality_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare nine data quality metrics of the extract before and after cleaning."""
    distinct_df = materialize(_read_distinct_records(spark, data_dir), "records")
    clean_df = materialize(
        rules.apply_row_rules(distinct_df).select("source_row", *FIELDS), "clean"
    )
    candidates_df = find_duplicate_candidates(clean_df, FIELDS, "source_row")
    return reports.compare_quality_metrics(
        distinct_df, clean_df.agg(reports.clean_quality_metrics()), candidates_df
    )


def invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned admissions that have a quality flag to CSV for review, and read them back."""
    flagged_df = reports.get_flagged_records_from_extract(
        read_raw_admissions(spark, data_dir)
    )
    written_df = OutputFolder.scratch(spark, "flagged").csv(
        "invalid_records", flagged_df
    )
    return written_df.select(
        "admission_id", "source_row", "billing_amount", *DATE_FIELDS, "flag_reason"
    )


def validate_clean_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 22 checks on the staged export. It is read with its own schema, which is also validated."""
    export_df = spark.read.parquet(table_path(data_dir, STAGED_TABLE))
    return validation.validate_export(
        export_df, OutputFolder.scratch(spark, "validation")
    ).results


def derived_column_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the derived values in the staged export that are inconsistent with their source fields."""
    return validation.find_stale_derived_values(read_staged_admissions(spark, data_dir))


def append_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw extract into a clean table, append the feed batch by batch, and return the appended rows."""
    clean_table = IncrementalCleanTable(spark, new_scratch_dir(spark, "deliveries"))
    clean_table.start_with(read_raw_admissions(spark, data_dir))
    clean_table.append(read_feed_admissions(spark, data_dir))
    appended_df = clean_table.table.read().filter(isnotnull("batch_no"))
    return appended_df.select(
        "admission_id",
        "batch_no",
        "source_row",
        "date_of_admission",
        "hospital",
        "billing_amount",
    )
