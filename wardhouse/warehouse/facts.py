"""Build fact rows from cleaned data: resolve foreign keys, select new admissions and reconcile existing ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from wardhouse.functions.admission import all_not_null, count_true
from wardhouse.functions.dates import date_id
from wardhouse.functions.numbers import null_to_false
from wardhouse.operators.groups import join_groups
from wardhouse.operators.summaries import union_all
from wardhouse.schema import (
    DATE_FIELDS,
    DATE_KEYS,
    DIMENSIONS,
    DOUBLE,
    FACT_SCHEMA,
    FACT_COLUMN_RENAMES,
    BOOLEAN,
    MONEY,
)
from wardhouse.sources.outputs import OutputFolder
from wardhouse.warehouse.constraints import is_loadable
from wardhouse.warehouse.star import Star

UNMAPPED_KEY_REASON = "Unmapped foreign key"
MISSING_DATE_REASON = "Missing date"

_NATURAL_KEY_COLUMNS = (
    "patient_name",
    "doctor_name",
    "hospital_name",
    "admission_date_id",
)
_MEASURE_COLUMNS = ("age", "room_number", "stay_duration_days", "billing_amount")


def _date_keys() -> dict[str, Column]:
    return {key: date_id(col(field)) for key, field in DATE_KEYS.items()}


def with_category_keys(df: DataFrame, star: Star) -> DataFrame:
    """Add foreign keys for the five category dimensions. A key is null if its value is null or unmatched."""
    joined_df = df
    for dimension in DIMENSIONS:
        lookup_df = star.lookup(dimension.table).withColumnRenamed(
            dimension.label, dimension.field
        )
        joined_df = joined_df.join(lookup_df, dimension.field, "left")
    return joined_df.select(*df.columns, *[dimension.key for dimension in DIMENSIONS])


def resolve_keys(export_df: DataFrame, star: Star) -> DataFrame:
    """Add all seven foreign keys and a ``reject_reason`` column that is null when every key resolves."""
    is_mapped = all_not_null(dimension.key for dimension in DIMENSIONS)
    reject_reason = when(~is_mapped, UNMAPPED_KEY_REASON).when(
        ~all_not_null(DATE_FIELDS), MISSING_DATE_REASON
    )
    return with_category_keys(export_df.withColumns(_date_keys()), star).withColumn(
        "reject_reason", reject_reason
    )


def write_unresolved_rows(resolved_df: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Write the rows rejected by ``resolve_keys``, then write and return the row count per reject reason."""
    rejected_df = outputs.parquet(
        "rejected_records", resolved_df.filter(isnotnull("reject_reason"))
    )
    return outputs.csv(
        "rejected_counts",
        rejected_df.groupBy("reject_reason").agg(count("*").alias("row_count")),
    )


def _to_fact_columns(df: DataFrame) -> DataFrame:
    """Add date keys, cast the billing amount to decimal, default null flags to false and apply fact column names."""
    flag_cols = {
        field.name: null_to_false(col(field.name))
        for field in FACT_SCHEMA
        if field.dataType == BOOLEAN
    }
    amount_cols = {"billing_amount": col("billing_amount").try_cast(MONEY)}
    return df.withColumns(_date_keys() | flag_cols | amount_cols).withColumnsRenamed(
        FACT_COLUMN_RENAMES
    )


def build_fact_rows(df: DataFrame, star: Star) -> DataFrame:
    """Convert loadable rows to the fact schema. The dimensions must already contain their category values."""
    return _to_fact_columns(with_category_keys(df, star)).select(*FACT_SCHEMA.names)


def find_conflicting_ids(export_df: DataFrame, existing_ids_df: DataFrame) -> DataFrame:
    """Return loadable ids that already exist or are duplicated within the export.

    ``winner`` is the first loadable ``source_row`` for a new id, and null for an existing one.
    """
    grouped = export_df.filter(is_loadable()).groupBy("admission_id")
    id_counts_df = grouped.agg(
        F.min("source_row").alias("first_row"), count("*").alias("group_size")
    )
    is_new = isnull("stored")
    return (
        id_counts_df.join(
            existing_ids_df.select("admission_id", lit(True).alias("stored")),
            "admission_id",
            "left",
        )
        .filter(~is_new | (col("group_size") > 1))
        .select(
            "admission_id", "group_size", when(is_new, col("first_row")).alias("winner")
        )
    )


def select_new_admissions(
    export_df: DataFrame, existing_ids_df: DataFrame
) -> DataFrame:
    """Return the first loadable row for each ``admission_id`` that is not already stored.

    Conflicts are resolved on the ids alone. There are usually few, in which case the full rows are not shuffled.
    """
    conflicts_df = find_conflicting_ids(export_df, existing_ids_df)
    joined_df = join_groups(
        export_df.filter(is_loadable()),
        conflicts_df,
        ["admission_id"],
        "source_row",
        "left",
    )
    return joined_df.filter(
        isnull("group_size") | (col("source_row") == col("winner"))
    ).select(*export_df.columns)


def reconcile(export_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Compare each row that a load would skip because its id already exists with the stored fact row.

    The fact row is looked up once per distinct id, then joined back with salting to handle heavily duplicated ids.
    """
    id_counts_df = export_df.groupBy("admission_id").agg(count("*").alias("group_size"))
    matched_df = id_counts_df.join(
        fact_df.select(
            "admission_id",
            struct(*_NATURAL_KEY_COLUMNS, *_MEASURE_COLUMNS).alias("stored"),
        ),
        "admission_id",
    )
    staged_df = _to_fact_columns(
        export_df.withColumn("staged_billing", F.round("billing_amount", 2))
    )

    def has_mismatch(column_names: Sequence[str]) -> Column:
        return (
            count_true(
                ~col(name).eqNullSafe(col("stored")[name]) for name in column_names
            )
            > 0
        )

    outcome = (
        when(has_mismatch(_NATURAL_KEY_COLUMNS), "other_admission")
        .when(has_mismatch(_MEASURE_COLUMNS), "amended")
        .otherwise("same")
    )
    groups_df = union_all([matched_df, id_counts_df])
    return join_groups(
        staged_df, groups_df, ["admission_id"], "source_row", only=isnotnull("stored")
    ).select(
        "source_row",
        "admission_id",
        outcome.alias("outcome"),
        "staged_billing",
        col("stored.billing_amount").cast(DOUBLE).alias("stored_billing"),
    )
