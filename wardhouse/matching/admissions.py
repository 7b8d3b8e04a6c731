"""Detect duplicate admission rows: exact duplicates, amended versions and clusters of near-duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnan, isnotnull, when

from wardhouse.cleaning.records import distinct_records
from wardhouse.functions.admission import all_not_null
from wardhouse.functions.keys import format_uuid, content_hash
from wardhouse.functions.text import concat_matching_names
from wardhouse.operators.components import connected_components
from wardhouse.operators.groups import (
    link_by_any_match_key,
    find_duplicate_rows,
    with_group_stats,
)
from wardhouse.operators.summaries import record
from wardhouse.schema import FIELDS, VISIT_KEY_FIELDS
from wardhouse.sources.storage import materialize

# Where and when an admission took place. Duplicate entries share these fields even if others contain errors.
ENCOUNTER_FIELDS = ("date_of_admission", "doctor", "hospital")


def stable_keys(df: DataFrame) -> DataFrame:
    """Return each row's content hash as a UUID, with the first ``source_row`` and the row count for that hash."""
    hashed_df = materialize(
        df.select("source_row", content_hash(FIELDS).alias("key")), "keys"
    )
    return with_group_stats(hashed_df, ["key"], "source_row").select(
        "source_row",
        format_uuid(col("key")).alias("admission_key"),
        col("group_first").alias("first_source_row"),
        col("group_size").alias("copies"),
    )


def _has_multiple_values(field: str) -> Column:
    """Check whether a field varies within a group, counting null as a value. Min and max avoid collecting values."""
    return (F.min(field) != F.max(field)) | count(field).between(1, count("*") - 1)


def find_duplicate_visits(df: DataFrame) -> DataFrame:
    """Return the visits that have multiple rows, with the fields in which those rows differ.

    Most visits have a single row, so they are filtered out by the four key fields before other fields are compared.
    """
    candidates_df = find_duplicate_rows(
        df.filter(all_not_null(VISIT_KEY_FIELDS)), VISIT_KEY_FIELDS, "source_row"
    )
    grouped_by_visit = distinct_records(candidates_df).groupBy(*VISIT_KEY_FIELDS)
    return grouped_by_visit.agg(
        F.min("source_row").alias("first_source_row"),
        F.sum("copies").alias("row_count"),
        count("*").alias("distinct_records"),
        concat_matching_names(
            {
                field: _has_multiple_values(field)
                for field in FIELDS
                if field not in VISIT_KEY_FIELDS
            }
        ).alias("differing_fields"),
    ).select(
        "first_source_row",
        *VISIT_KEY_FIELDS,
        "row_count",
        "distinct_records",
        "differing_fields"
    )


def find_duplicate_entry_edges(df: DataFrame) -> DataFrame:
    """Return ``source_row`` edges between rows that match on ``ENCOUNTER_FIELDS`` plus name, or room and amount."""
    name_key = record(by_name=True, name=col("name"), room_number=0, billing_amount=0.0)
    billing_key = record(
        by_name=False,
        name="",
        room_number=col("room_number"),
        billing_amount=col("billing_amount"),
    )
    has_billing_key = all_not_null(["room_number", "billing_amount"]) & ~isnan(
        "billing_amount"
    )
    match_keys = [when(isnotnull("name"), name_key), when(has_billing_key, billing_key)]
    return link_by_any_match_key(df, ENCOUNTER_FIELDS, match_keys, "source_row")


def find_duplicate_clusters(df: DataFrame) -> DataFrame:
    """Return the rows linked to another row, with the first ``source_row`` and size of their connected component."""
    return find_duplicate_rows(
        connected_components(find_duplicate_entry_edges(df)), ["component"], "node"
    ).select(
        col("node").alias("source_row"),
        col("group_first").alias("cluster_id"),
        col("group_size").alias("cluster_size"),
    )
