"""Data quality report for an extract: its profiles as one nested document, and the issues derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    inline,
    lit,
    localtimestamp,
    map_from_arrays,
    size,
    struct,
    when,
)

from wardhouse.functions.admission import is_negative_billing, null_cells, null_severity
from wardhouse.operators.summaries import aggregate_pairs, record
from wardhouse.profiling import records
from wardhouse.schema import FIELDS, LONG, NAME_FIELDS

SEVERITIES = ("HIGH", "MEDIUM", "LOW", "OBSERVATION")


def _overview_aggregates() -> dict[str, Column]:
    """Return the per-row expressions that are summed for the structural overview."""
    return {
        "null_cells": null_cells(),
        "negative_amounts": is_negative_billing().cast(LONG),
    }


def _name_quality_aggregates() -> Column:
    """Return a map of text quality statistics per name field, aggregated over visits weighted by ``rows``."""
    field_stats = [
        records.text_quality_stats(field, col("rows")).dropFields("column_name")
        for field in NAME_FIELDS
    ]
    return map_from_arrays(lit(list(NAME_FIELDS)), array(*field_stats))


def _as_scalar_subquery(single_row_df: DataFrame) -> Column:
    return single_row_df.select(struct("*")).scalar()


def _build_issue(
    priority: int,
    severity: Column | str,
    issue: str,
    action: str,
    affected: Column | None = None,
) -> Column:
    """Build an issue struct. If an ``affected`` count is given, the result is null unless that count is positive."""
    affected_count = lit(affected).cast(LONG)
    issue_struct = record(
        priority=priority,
        severity=severity,
        issue=issue,
        affected=affected_count,
        action=action,
    )
    return issue_struct if affected is None else when(affected > 0, issue_struct)


def _quality_issues() -> Column:
    """Return an array of the issues derived from the report's sections, ordered by priority."""
    duplicate_count = col("duplicate_analysis.exact_duplicates")
    null_count = col("structural_overview.null_cells")
    missing_severity = null_severity(null_count, col("structural_overview.row_count"))
    no_nulls_issue = _build_issue(
        3,
        "OBSERVATION",
        "Zero nulls in all columns",
        "Ask the sender whether gaps were filled",
    )
    miscased_count = col("text_quality.name.not_title_case")
    negative_count = col("structural_overview.negative_amounts")
    comma_count = col("text_quality.hospital.contains_comma")
    reversed_stay_count = col("date_analysis.reversed_stays")
    candidates = [
        _build_issue(
            1,
            "HIGH",
            "Exact duplicate rows",
            "Keep the first copy of each record",
            duplicate_count,
        ),
        _build_issue(
            2, "HIGH", "No natural primary key", "Number the admissions in source order"
        ),
        _build_issue(
            3,
            missing_severity,
            "Missing values",
            "Fill measures and categories, reject rows that lack more",
            null_count,
        ),
        when(null_count == 0, no_nulls_issue.withField("affected", null_count)),
        _build_issue(
            4,
            "MEDIUM",
            "Erratic capitalization in patient names",
            "Recase names, set titles apart",
            miscased_count,
        ),
        _build_issue(
            5,
            "MEDIUM",
            "Negative billing amounts",
            "Mark them and leave them out of revenue",
            negative_count,
        ),
        _build_issue(
            6,
            "MEDIUM",
            "Malformed hospital names",
            "Drop stray commas and a dangling 'and'",
            comma_count,
        ),
        _build_issue(
            7,
            "LOW",
            "Excessive decimal precision in Billing Amount",
            "Keep whole cents",
        ),
        _build_issue(
            8,
            "HIGH",
            "Discharge date before admission date",
            "Return these to the sender",
            reversed_stay_count,
        ),
        _build_issue(
            9,
            "OBSERVATION",
            "Perfectly uniform distributions in all categorical columns",
            "Measure the uniformity before comparing categories",
        ),
    ]
    return array_compact(array(*candidates))


def build_report(df: DataFrame, source_name: str) -> DataFrame:
    """Build the report as a single nested row. Its two scans are scalar subqueries, which Spark runs concurrently."""
    overview_exprs = _overview_aggregates()
    profiles_df = df.sparkSession.range(1, numPartitions=1).select(
        _as_scalar_subquery(
            records.duplicates(df, faults=_name_quality_aggregates())
        ).alias("visits"),
        _as_scalar_subquery(records.summarize_dates(df, **overview_exprs)).alias(
            "days"
        ),
    )
    overview = record(
        row_count=col("visits.row_count"),
        column_count=len(FIELDS),
        column_types=record(**dict(df.select(*FIELDS).dtypes)),
        **{name: col("days")[name] for name in overview_exprs},
    )
    sections_df = profiles_df.select(
        localtimestamp().alias("generated_at"),
        lit(source_name).alias("source_file"),
        overview.alias("structural_overview"),
        col("visits").dropFields("faults").alias("duplicate_analysis"),
        col("days").dropFields(*overview_exprs).alias("date_analysis"),
        col("visits.faults").alias("text_quality"),
    )
    return sections_df.withColumn("quality_issues", _quality_issues())


def issues(report_df: DataFrame) -> DataFrame:
    """Explode the report's issues into rows, highest priority first."""
    return report_df.select(inline("quality_issues"))


def issues_per_severity(report_df: DataFrame) -> DataFrame:
    count_exprs = {
        severity: count_if(col("severity") == severity) for severity in SEVERITIES
    }
    return aggregate_pairs(issues(report_df), count_exprs, "severity", "issue_count")


def extract_key_metrics(report_df: DataFrame) -> DataFrame:
    """Flatten the report's key metrics into a single row."""

    def count_issues(severity: str) -> Column:
        return size(
            F.filter("quality_issues", lambda issue: issue["severity"] == severity)
        )

    return report_df.select(
        "structural_overview.row_count",
        "structural_overview.column_count",
        "duplicate_analysis.exact_duplicates",
        col("date_analysis.admission_nulls").alias("bad_admission_dates"),
        col("date_analysis.admission_min").alias("first_admission"),
        col("date_analysis.admission_max").alias("last_admission"),
        col("date_analysis.reversed_stays").alias("discharge_before_admission"),
        col("text_quality.hospital.contains_comma").alias("hospitals_with_comma"),
        count_issues("HIGH").alias("high_issues"),
        count_issues("MEDIUM").alias("medium_issues"),
        (size("quality_issues") - count_issues("HIGH") - count_issues("MEDIUM")).alias(
            "other_issues"
        ),
    )
