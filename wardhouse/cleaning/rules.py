"""Stateless row-level cleaning rules that work on both batch and streaming DataFrames."""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, quarter, when, year

from wardhouse import domain
from wardhouse.cleaning import names
from wardhouse.functions import admission
from wardhouse.functions.dates import date_to_year_month
from wardhouse.functions.numbers import null_to_false, round_cents
from wardhouse.functions.text import normalize_whitespace
from wardhouse.schema import CATEGORY_FIELDS, TEXT_FIELDS

REVERSED_STAY_FLAG = "discharge_before_admission"


@cache
def _normalize_field_whitespace(field: str) -> Column:
    """Normalize whitespace, skipping known category values: nearly all are known, and a lookup is far cheaper than a regex."""
    normalized = normalize_whitespace(col(field))
    return (
        when(admission.is_known_category(field), col(field)).otherwise(normalized)
        if field in CATEGORY_FIELDS
        else normalized
    )


def normalize_text(rows: DataFrame, fields: Iterable[str] = TEXT_FIELDS) -> DataFrame:
    """Trim text fields and collapse repeated whitespace, counting each row's modified values in ``changed_cells``.

    Each normalized expression deliberately appears twice in one projection. Subexpression elimination evaluates it
    once in a separate generated method, which keeps the stage's main method small enough for the JVM to compile.
    """
    normalized_columns = {field: _normalize_field_whitespace(field) for field in fields}
    changed_count = admission.count_true(
        col(field) != normalized for field, normalized in normalized_columns.items()
    )
    return rows.withColumns(normalized_columns | {"changed_cells": changed_count})


def round_billing(rows: DataFrame) -> DataFrame:
    return rows.withColumn("billing_amount", round_cents(col("billing_amount")))


def flag_billing(rows: DataFrame) -> DataFrame:
    """Flag negative and very low amounts. The rows are kept because they may be refunds or adjustments."""
    return rows.withColumns(
        {
            "is_billing_negative": null_to_false(admission.is_negative_billing()),
            "is_billing_low": null_to_false(admission.is_low_billing()),
        }
    )


def add_stay_columns(rows: DataFrame) -> DataFrame:
    """Add the length of stay, a discharge-before-admission flag, and the admission month, year and quarter."""
    admission_date = col("date_of_admission")
    return rows.withColumns(
        {
            "stay_duration_days": admission.stay_days(),
            "date_quality_flag": when(admission.is_reversed_stay(), REVERSED_STAY_FLAG),
            "admission_month": date_to_year_month(admission_date),
            "admission_year": year(admission_date),
            "admission_quarter": quarter(admission_date),
        }
    )


def add_patient_columns(rows: DataFrame) -> DataFrame:
    """Add the age group and the pediatric and outcome flags. Expects normalized text and a rounded billing amount."""
    return rows.withColumns(
        {
            "age_group": admission.age_group(),
            "is_pediatric": null_to_false(col("age") < domain.ADULT_AGE),
            "abnormal_test_flag": null_to_false(admission.is_abnormal()),
            "negative_outcome_flag": null_to_false(
                admission.is_abnormal() & admission.is_negative_billing()
            ),
        }
    )


def apply_row_rules(rows: DataFrame) -> DataFrame:
    """Apply all row-level rules in order. The ID and the two quantile-based columns are added separately.

    Materialize the result before filtering on a cleaned name: predicate pushdown would repeat its rules in the filter.
    """
    return (
        rows.transform(names.clean_patient_name)
        .transform(names.clean_doctor_name)
        .transform(names.clean_hospital_name)
        .transform(normalize_text)
        .transform(round_billing)
        .transform(flag_billing)
        .transform(add_stay_columns)
        .transform(add_patient_columns)
    )
