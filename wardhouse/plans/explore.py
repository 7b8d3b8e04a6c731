"""Exploration job: profile a raw extract and report its data quality issues."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from wardhouse.profiling import charts, columns, diagnosis
from wardhouse.profiling.census import Census
from wardhouse.schema import CATEGORY_FIELDS, NUMERIC_FIELDS
from wardhouse.session import create_small_dataframe, run_concurrently
from wardhouse.sources.inputs import LineCounts, read_extract
from wardhouse.sources.outputs import OutputFolder
from wardhouse.sources.storage import materialize, scratch_scope

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExploreResult:
    row_count: int
    issues: DataFrame
    issues_per_severity: dict[str, int]
    line_counts: LineCounts | None = None


def _publish_diagnosis(
    df: DataFrame, source: str, outputs: OutputFolder
) -> tuple[DataFrame, ExploreResult]:
    """Write the data quality report as JSON, and its issue and duplicate summaries as CSV."""
    report_df = outputs.json("diagnosis", diagnosis.build_report(df, source))
    overview, severity_counts, *_ = run_concurrently(
        df.sparkSession,
        [
            report_df.select("structural_overview.row_count").first,
            lambda: outputs.csv(
                "issues_per_severity", diagnosis.issues_per_severity(report_df)
            ).collect(),
            lambda: outputs.csv("quality_issues", diagnosis.issues(report_df)),
            lambda: outputs.csv(
                "duplicates_summary", report_df.select("duplicate_analysis.*")
            ),
        ],
    )
    return report_df, ExploreResult(
        overview.row_count, diagnosis.issues(report_df), dict(severity_counts)
    )


def _publish_numeric_summary(profile: Census, outputs: OutputFolder) -> DataFrame:
    spark = outputs.spark
    weight = col("value_count")
    stats_df = columns.numeric_summary(profile.values(*NUMERIC_FIELDS), weight=weight)
    stats_by_column = {row.column_name: row for row in stats_df.collect()}
    rounded_df = columns.round_summary(
        create_small_dataframe(spark, stats_by_column.values(), stats_df.schema)
    )
    amounts_df = charts.pre_aggregate_values(
        profile.values("billing_amount"),
        stats_by_column["billing_amount"],
        weight=weight,
    )
    chart_kwargs = {
        "rows": materialize(amounts_df, "amounts"),
        "weight": col("weight"),
        "summary": stats_by_column["billing_amount"],
    }
    numeric_summary_df, *_ = run_concurrently(
        spark,
        [
            lambda: outputs.csv("numeric_summary", rounded_df),
            lambda: outputs.csv(
                "charts/billing_histogram", charts.build_histogram(**chart_kwargs)
            ),
            lambda: outputs.csv(
                "charts/billing_density", charts.density(**chart_kwargs)
            ),
        ],
    )
    return numeric_summary_df


def _publish_data_dictionary(profile: Census, outputs: OutputFolder) -> DataFrame:
    dictionary_df = materialize(profile.dictionary(), "dictionary")
    outputs.csv(
        "charts/nulls",
        outputs.csv("nulls_summary", columns.compute_null_percentages(dictionary_df)),
    )
    return outputs.csv("data_dictionary", dictionary_df.drop("rows"))


def _publish_column_profiles(df: DataFrame, outputs: OutputFolder) -> list[DataFrame]:
    """Write all column profiles, and return the data dictionary and the numeric summary."""
    profile = Census.of(df).stored()
    monthly_df = charts.build_monthly_series(
        profile.values("date_of_admission"), weight=col("value_count")
    )
    tasks = [
        lambda: _publish_data_dictionary(profile, outputs),
        lambda: _publish_numeric_summary(profile, outputs),
        lambda: outputs.csv(
            "category_summary",
            columns.build_frequency_table(profile.counts(*CATEGORY_FIELDS)),
        ),
        lambda: outputs.csv(
            "charts/top_conditions",
            columns.get_top_k_values(profile.counts("medical_condition")),
        ),
        lambda: outputs.csv("charts/monthly_admissions", monthly_df),
    ]
    return run_concurrently(outputs.spark, tasks)[:2]


def explore(spark: SparkSession, source: str, outputs: OutputFolder) -> ExploreResult:
    """Profile the extract at ``source`` and publish its summaries, data dictionary, quality report and chart data.

    The extract is scanned three times: for value counts, for duplicate and name analysis, and for date analysis.
    """
    with scratch_scope(spark):
        extract = read_extract(source, outputs)
        (report_df, result), (dictionary_df, numeric_summary_df) = run_concurrently(
            spark,
            [
                lambda: _publish_diagnosis(extract.rows, source, outputs),
                lambda: _publish_column_profiles(extract.rows, outputs),
            ],
        )
    sections = {
        **extract.report_sections,
        "Issues": result.issues,
        "Duplicates": report_df.select("duplicate_analysis.*"),
        "Columns": dictionary_df.select(
            "column_name", "data_type", "role", "unique_values", "null_count"
        ),
        "Numbers": numeric_summary_df,
        "Dates": report_df.select("date_analysis.*"),
        "Names": report_df.select(
            explode("text_quality").alias("field", "faults")
        ).select("field", "faults.*"),
    }
    outputs.markdown("report.md", f"Exploration of {source}", sections)
    logger.info(
        "explored %d rows of %s; issues: %s",
        result.row_count,
        source,
        result.issues_per_severity,
    )
    return replace(result, line_counts=extract.line_counts)
