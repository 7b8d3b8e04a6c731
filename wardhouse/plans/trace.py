"""Row-level lineage job: load delivered CSV lines into a new warehouse and record the outcome of each line."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, struct

from wardhouse.analytics.totals import measure_as_double
from wardhouse.domain import VolumeExpectations
from wardhouse.operators.groups import join_groups
from wardhouse.operators.summaries import aggregate_pairs, union_all
from wardhouse.plans.clean import CLEAN_TABLE, clean
from wardhouse.plans.load import load
from wardhouse.schema import FACT_TABLE, FIELDS
from wardhouse.sources import csv_lines
from wardhouse.sources.inputs import parse_fields
from wardhouse.sources.outputs import OutputFolder
from wardhouse.sources.storage import scratch_scope
from wardhouse.warehouse.star import Warehouse

OUTCOMES = ("header", "empty", "malformed", "duplicate", "rejected", "loaded")

_LINE_COLUMNS = ("source_row", "file_name", "line_no")


class WarehouseNotEmpty(ValueError):
    """Raised when the target warehouse already contains facts.

    Cleaning assigns admission IDs starting at 1, so existing facts would be wrongly matched to the traced lines.
    """


@dataclass(frozen=True)
class TraceResult:
    lines: DataFrame
    lines_per_outcome: dict[str, int]


def _find_duplicates(typed_df: DataFrame, cleaned_df: DataFrame) -> DataFrame:
    """Return the duplicate rows, each with the ``admission_id`` of its first occurrence."""
    records = parse_fields(typed_df).select(
        *_LINE_COLUMNS, struct(*FIELDS).alias("record")
    )
    first_occurrences = (
        cleaned_df.filter(col("copies") > 1)
        .withColumnRenamed("copies", "group_size")
        .join(records, "source_row")
    )
    duplicate_groups = first_occurrences.select(
        "record", "admission_id", "group_size", col("source_row").alias("first")
    )
    return join_groups(records, duplicate_groups, ["record"], "source_row").filter(
        col("source_row") != col("first")
    )


def _resolve_line_outcomes(
    lines: DataFrame,
    ingest_result: csv_lines.IngestResult,
    cleaned_df: DataFrame,
    rejected_df: DataFrame,
    fact_df: DataFrame,
) -> DataFrame:
    """Determine each line's outcome from the table it ended up in."""
    typed_df = ingest_result.rows.select(*_LINE_COLUMNS)
    facts = fact_df.select(
        "admission_id",
        "patient_name",
        "hospital_name",
        measure_as_double("billing_amount"),
    )
    loaded_df = typed_df.join(
        cleaned_df.select("source_row", "admission_id"), "source_row"
    ).join(facts, "admission_id")
    reject_reasons = rejected_df.select(
        "source_row", "admission_id", col("reject_reason").alias("reason")
    )
    dfs_by_outcome = {
        "loaded": loaded_df,
        "rejected": typed_df.join(reject_reasons, "source_row"),
        "duplicate": _find_duplicates(ingest_result.rows, cleaned_df).select(
            *_LINE_COLUMNS, "admission_id"
        ),
        "malformed": ingest_result.quarantine.select(
            *_LINE_COLUMNS, col("fault").alias("reason")
        ),
    }
    skipped_df = lines.select(
        *_LINE_COLUMNS, csv_lines.skip_reason().alias("outcome")
    ).dropna(subset="outcome")
    outcomes_df = union_all(
        [
            skipped_df,
            *[
                df.withColumn("outcome", lit(outcome))
                for outcome, df in dfs_by_outcome.items()
            ],
        ]
    )
    return outcomes_df.select(*_LINE_COLUMNS, "outcome", *facts.columns, "reason")


def trace(
    lines: DataFrame,
    warehouse: Warehouse,
    outputs: OutputFolder,
    expectations: VolumeExpectations = VolumeExpectations(),
) -> TraceResult:
    """Ingest, clean and load the lines, even if checks fail, and write a ``trace`` table with one row per line.

    Each step writes its usual tables and reports to a subfolder of ``outputs``.
    """
    if warehouse.table(FACT_TABLE).commits():
        raise WarehouseNotEmpty(
            f"lines can only be traced into a new warehouse, and {warehouse.path} has facts"
        )
    spark, (ingest_outputs, clean_outputs, load_outputs) = outputs.spark, map(
        outputs.subfolder, ("ingest", "clean", "load")
    )
    ingest_result = csv_lines.ingest(lines, ingest_outputs)
    clean(
        spark,
        ingest_outputs.path_of(csv_lines.TYPED_TABLE),
        clean_outputs,
        expectations,
    )
    clean_path = clean_outputs.path_of(CLEAN_TABLE)
    rejected_df = load(clean_path, warehouse, load_outputs, expectations).rejected
    with scratch_scope(spark):
        outcomes_df = _resolve_line_outcomes(
            lines,
            ingest_result,
            spark.read.parquet(clean_path),
            rejected_df,
            warehouse.snapshot().fact,
        )
        trace_df = outputs.parquet("trace", outcomes_df)
    count_exprs = {outcome: count_if(col("outcome") == outcome) for outcome in OUTCOMES}
    counts_df = outputs.csv(
        "lines_per_outcome",
        aggregate_pairs(trace_df, count_exprs, "outcome", "line_count"),
    )
    return TraceResult(trace_df, dict(counts_df.collect()))
