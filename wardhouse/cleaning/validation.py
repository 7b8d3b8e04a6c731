"""Data quality checks run on a clean export before it is loaded. Each counts violations and passes if there are none."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from wardhouse import domain
from wardhouse.checks import CheckResult, CheckReport, publish_checks
from wardhouse.cleaning import rules
from wardhouse.functions import admission
from wardhouse.functions.numbers import decimal_places, finite_or_null, round_cents
from wardhouse.functions.text import has_surrounding_whitespace, is_title_case
from wardhouse.operators.groups import find_duplicate_candidates
from wardhouse.operators.ordering import count_sequence_breaks
from wardhouse.operators.summaries import record, count_duplicates
from wardhouse.profiling.columns import find_unknown_values
from wardhouse.schema import (
    CATEGORY_FIELDS,
    CLEAN_TYPES,
    DATE_FIELDS,
    DERIVED_TYPES,
    FIELDS,
    LONG,
    TEXT,
)
from wardhouse.session import run_concurrently
from wardhouse.sources.outputs import OutputFolder
from wardhouse.sources.storage import materialize, scratch_scope

# An admission with a null in any of these columns can't be analysed.
CRITICAL_COLUMNS = (
    "admission_id",
    "name",
    "age",
    "gender",
    *DATE_FIELDS,
    "billing_amount",
    "stay_duration_days",
)

# Derived columns that depend only on the row itself, not on thresholds.
ROW_DERIVED_COLUMNS = (
    "is_billing_negative",
    "is_billing_low",
    *(name for name in DERIVED_TYPES if name not in ("billing_range", "is_long_stay")),
)

_DOMAIN_CHECK_PREFIX = "V08_DOMAIN_"


def _count_schema_violations(export_df: DataFrame) -> dict[str, int]:
    actual_types = {field.name: field.dataType for field in export_df.schema}
    numeric_types = {
        name: dtype
        for name, dtype in CLEAN_TYPES.items()
        if isinstance(dtype, NumericType) and name in actual_types
    }
    return {
        "V14_DERIVED_COLS_PRESENT": len(DERIVED_TYPES.keys() - actual_types.keys()),
        "V16_DTYPES": sum(
            actual_types[name] != dtype for name, dtype in numeric_types.items()
        ),
    }


def _conform_to_schema(export_df: DataFrame) -> DataFrame:
    """Cast the export to the declared schema so that a mismatch fails the schema checks rather than the job."""
    actual_types = {field.name: field.dataType for field in export_df.schema}
    cast_columns = {
        name: (col(name) if name in actual_types else lit(None)).try_cast(dtype)
        for name, dtype in CLEAN_TYPES.items()
        if actual_types.get(name) != dtype
    }
    conformed_df = export_df.withColumns(cast_columns)
    return conformed_df.withColumn(
        "billing_amount", finite_or_null(col("billing_amount"))
    )


def _row_violation_aggregates(
    expectations: domain.VolumeExpectations,
) -> dict[str, Column]:
    """Return the checks that are simple aggregates and can share one scan.

    Spark generates one method for all ``count_if`` conditions. One per text column would make it too large to compile.
    """
    amount = col("billing_amount")
    text_columns = [name for name, dtype in CLEAN_TYPES.items() if dtype == TEXT]
    return {
        "V04_DATES_COMPLETE": F.sum(admission.null_cells(DATE_FIELDS)),
        "V05_DATE_COHERENCE": count_if(admission.is_reversed_stay()),
        "V06_LOS_POSITIVE": count_if(col("stay_duration_days") < domain.MIN_STAY_DAYS),
        "V07_AGE_RANGE": count_if(~col("age").between(*domain.VALID_AGE_RANGE)),
        "V09_BILLING_PRECISION": count_if(
            when(round_cents(amount) != amount, decimal_places(amount) > 2)
        ),
        "V10_NO_WHITESPACE": sum(
            F.count(when(has_surrounding_whitespace(col(name)), 1))
            for name in text_columns
        ),
        "V11_ROW_COUNT": greatest(expectations.min_admissions - F.count("*"), lit(0)),
        "V12_NAME_TITLE_CASE": count_if(~is_title_case(col("name"))),
        "V13_HOSPITAL_NO_COMMA": count_if(col("hospital").endswith(",")),
        "V15_CRITICAL_NULLS": F.sum(admission.null_cells(CRITICAL_COLUMNS)),
    }


def _count_key_violations(df: DataFrame) -> dict[str, int]:
    """Count primary key violations. Consecutive IDs are unique, so duplicates are only checked after a break or null."""
    break_count, null_count = count_sequence_breaks(
        df, "source_row", "admission_id"
    ).first()
    duplicate_count = (
        count_duplicates(df, ["admission_id"]).first()[0]
        if break_count or null_count
        else 0
    )
    return {"V02_PK_UNIQUE": duplicate_count, "V03_PK_SEQUENTIAL": break_count}


def _count_candidate_violations(candidates_df: DataFrame) -> dict[str, int]:
    non_key_columns = [name for name in CLEAN_TYPES if name != "admission_id"]
    unknown_df = (
        find_unknown_values(candidates_df)
        .groupBy(concat(lit(_DOMAIN_CHECK_PREFIX), "column_name"))
        .count()
    )
    duplicates_df = count_duplicates(candidates_df, non_key_columns).select(
        lit("V01_NO_EXACT_DUPES"), "surplus"
    )
    return {_DOMAIN_CHECK_PREFIX + field: 0 for field in CATEGORY_FIELDS} | dict(
        unknown_df.union(duplicates_df).collect()
    )


class ExportInspection(NamedTuple):
    """Results of the 22 export checks, plus the intermediate results of their scans.

    ``figures`` is a single row of aggregates. ``suspects`` includes every row that is a duplicate on the 15 fields.
    """

    checks: list[CheckResult]
    figures: DataFrame
    suspects: DataFrame
    row_count: int

    def publish(self, outputs: OutputFolder) -> CheckReport:
        return publish_checks(outputs, "validation", self.checks, LONG)


def inspect_export(
    export_df: DataFrame,
    expectations: domain.VolumeExpectations = domain.VolumeExpectations(),
    extra_condition: Column | bool = False,
    **extra_aggregates: Column,
) -> ExportInspection:
    """Run the checks on an export sorted by ``source_row``. Takes four scans if its IDs are valid.

    Reports can reuse these scans: ``extra_condition`` adds rows to ``suspects`` and ``extra_aggregates`` extends ``figures``.
    """
    conformed_df = _conform_to_schema(export_df)
    violation_exprs = _row_violation_aggregates(expectations)

    def compute_metrics() -> tuple[DataFrame, int, dict[str, int]]:
        aggregates = [
            aggregate.alias(name)
            for name, aggregate in (violation_exprs | extra_aggregates).items()
        ]
        metrics_df = materialize(
            conformed_df.agg(*aggregates, F.count("*").alias("row_count")), "figures"
        )
        row_count, *counts = metrics_df.select("row_count", *violation_exprs).first()
        return metrics_df, row_count, dict(zip(violation_exprs, counts))

    def check_candidates() -> tuple[DataFrame, dict[str, int]]:
        has_unknown = (
            admission.count_true(
                ~admission.is_known_category(field) for field in CATEGORY_FIELDS
            )
            > 0
        )
        candidates_df = materialize(
            find_duplicate_candidates(
                conformed_df, FIELDS, "source_row", has_unknown | extra_condition
            ),
            "suspects",
        )
        return candidates_df, _count_candidate_violations(candidates_df)

    tasks = [
        compute_metrics,
        check_candidates,
        lambda: _count_key_violations(conformed_df),
    ]
    (
        (metrics_df, row_count, row_violations),
        (candidates_df, candidate_violations),
        key_violations,
    ) = run_concurrently(export_df.sparkSession, tasks)
    violation_counts = (
        row_violations
        | candidate_violations
        | key_violations
        | _count_schema_violations(export_df)
    )
    checks = [
        CheckResult(name, count or 0, not count)
        for name, count in sorted(violation_counts.items())
    ]
    return ExportInspection(checks, metrics_df, candidates_df, row_count)


def validate_export(
    export_df: DataFrame,
    outputs: OutputFolder,
    expectations: domain.VolumeExpectations = domain.VolumeExpectations(),
) -> CheckReport:
    """Run the checks, publish their results and report which failed."""
    with scratch_scope(outputs.spark):
        return inspect_export(export_df, expectations).publish(outputs)


def find_stale_derived_values(export_df: DataFrame) -> DataFrame:
    """Return one row per stored derived value that differs from its recomputed value, e.g. after a manual edit."""
    recomputed_df = (
        export_df.withColumn("stored", struct(*ROW_DERIVED_COLUMNS))
        .transform(rules.flag_billing)
        .transform(rules.add_stay_columns)
        .transform(rules.add_patient_columns)
    )

    def build_mismatch(name: str) -> Column:
        stored = col("stored")[name]
        expected = col(name)
        mismatch = record(
            column_name=name,
            stored_value=stored.cast(TEXT),
            expected_value=expected.cast(TEXT),
        )
        return when(~stored.eqNullSafe(expected), mismatch)

    exploded_df = recomputed_df.select(
        "source_row",
        explode(array(*map(build_mismatch, ROW_DERIVED_COLUMNS))).alias("cell"),
    )
    return exploded_df.filter(isnotnull("cell")).select("source_row", "cell.*")
