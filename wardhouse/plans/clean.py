"""Cleaning job: transform a raw extract into a validated clean table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from wardhouse.checks import CheckReport
from wardhouse.cleaning import reports
from wardhouse.cleaning.records import build_clean_table, deduplicate_and_assign_ids
from wardhouse.cleaning.validation import inspect_export
from wardhouse.domain import VolumeExpectations
from wardhouse.operators.ordering import GroupedSum
from wardhouse.schema import EXPORT_SCHEMA
from wardhouse.session import run_concurrently
from wardhouse.sources.inputs import LineCounts, read_extract
from wardhouse.sources.outputs import OutputFolder
from wardhouse.sources.storage import scratch_scope

CLEAN_TABLE = "admissions"


@dataclass(frozen=True)
class CleanResult:
    rows: DataFrame
    checks: CheckReport
    line_counts: LineCounts | None
    row_count: int


def clean(
    spark: SparkSession,
    source: str,
    outputs: OutputFolder,
    expected: VolumeExpectations = VolumeExpectations(),
) -> CleanResult:
    """Clean the extract at ``source`` and publish the table, transformation log, quality comparison, flagged rows and checks.

    All outputs are written even if checks fail; call ``checks.require_pass()`` to raise on failure.
    The expensive text cleaning rules run once, when the table is written. Reports on that table share the scans
    used for its checks, and quality issues in the raw records are counted in the scan that assigns their IDs.
    """
    with scratch_scope(spark):
        extract = read_extract(source, outputs)
        raw_issue_counts = GroupedSum(reports.row_quality_flags(), "copies")
        deduplicated_df = deduplicate_and_assign_ids(
            extract.rows, tally=raw_issue_counts
        )
        clean_df = outputs.parquet(CLEAN_TABLE, build_clean_table(deduplicated_df))
        inspection = inspect_export(
            clean_df,
            expected,
            reports.is_flagged(),
            log=reports.rule_log_entries(),
            quality=reports.clean_quality_metrics(),
        )
        quality_metrics_df = reports.compare_quality_metrics(
            raw_issue_counts.sums,
            inspection.figures.select("quality"),
            inspection.suspects,
            faults=col("trait"),
        )
        checks, comparison_df, log_df, dictionary_df, _ = run_concurrently(
            spark,
            [
                lambda: inspection.publish(outputs),
                lambda: outputs.csv("quality_before_after", quality_metrics_df),
                lambda: outputs.csv(
                    "transformation_log", inspection.figures.select(inline("log"))
                ),
                lambda: outputs.csv("added_columns", reports.added_columns(spark)),
                lambda: outputs.csv(
                    "invalid_records", reports.get_flagged_records(inspection.suspects)
                ),
            ],
        )
    sections = {
        checks.tally: checks.results,
        "Before and after": comparison_df,
        "Rules": log_df,
        "Added columns": dictionary_df,
    }
    outputs.markdown(
        "report.md", f"Cleaning of {source}", extract.report_sections | sections
    )
    return CleanResult(
        clean_df.select(*EXPORT_SCHEMA.names),
        checks,
        extract.line_counts,
        inspection.row_count,
    )
