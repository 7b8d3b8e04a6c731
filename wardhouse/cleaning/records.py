"""Deduplicate the rows of an extract, assign IDs and apply the cleaning rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.cleaning import rules
from wardhouse.cleaning.thresholds import Thresholds
from wardhouse.operators.ordering import GroupedSum, number_rows
from wardhouse.operators.summaries import count_by_columns
from wardhouse.schema import EXPORT_SCHEMA, FIELDS, BOOLEAN, INT, LONG, NAME_FIELDS

# How the rules changed each row. Stored in the clean table so the rule log can be built without reapplying any rule.
LINEAGE_COLUMN_TYPES = {
    "copies": LONG,
    **{f"{field}_changed": BOOLEAN for field in NAME_FIELDS},
    "changed_cells": INT,
}


def distinct_records(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate on the 15 fields, returning each record's lowest ``source_row`` and its row count as ``copies``.

    ``dropDuplicates`` would keep an arbitrary row. This aggregation keeps the first and combines duplicates before
    the shuffle, so even a record that makes up most of the extract causes no skew. ``extra_columns`` lists other
    columns to keep, which must be functionally dependent on the fields.
    """
    return count_by_columns(
        df, [*FIELDS, *extra_columns], F.min("source_row").alias("source_row")
    )


def deduplicate_and_assign_ids(
    df: DataFrame, *extra_columns: str, tally: GroupedSum | None = None
) -> DataFrame:
    """Deduplicate and assign a sequential ``admission_id`` from 1 in source order. The result is cheap to rescan."""
    return number_rows(
        distinct_records(df, *extra_columns),
        ["source_row"],
        "admission_id",
        tally=tally,
    )


def measures(records_df: DataFrame) -> DataFrame:
    """Select each record's rounded billing amount and length of stay, the only inputs to thresholds and bands."""
    measures_df = records_df.transform(rules.round_billing).transform(
        rules.add_stay_columns
    )
    return measures_df.select("source_row", "billing_amount", "stay_duration_days")


def clean_records(
    records_df: DataFrame, thresholds: Thresholds | None = None
) -> DataFrame:
    """Apply all cleaning rules. If ``thresholds`` is not given, it is computed from the input records."""
    return (thresholds or Thresholds.measure(measures(records_df))).apply(
        rules.apply_row_rules(records_df)
    )


def build_clean_table(numbered_df: DataFrame) -> DataFrame:
    """Clean the output of ``deduplicate_and_assign_ids`` and select the export and lineage columns to store."""
    return clean_records(numbered_df).select(
        *EXPORT_SCHEMA.names, *LINEAGE_COLUMN_TYPES
    )
