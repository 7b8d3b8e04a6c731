"""Derived columns and predicates for admission records. Expressions on field values propagate nulls."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnotnull, isnull, try_divide, when

from wardhouse import domain
from wardhouse.functions.numbers import bucketize, null_to_false
from wardhouse.schema import FIELDS


def stay_days() -> Column:
    return datediff("discharge_date", "date_of_admission")


def is_reversed_stay() -> Column:
    return col("discharge_date") < col("date_of_admission")


def is_negative_billing() -> Column:
    return col("billing_amount") < 0


def is_low_billing() -> Column:
    return F.abs("billing_amount") < domain.LOW_BILLING_THRESHOLD


def is_abnormal() -> Column:
    return col("test_results") == domain.ABNORMAL_RESULT


def is_known_category(field: str) -> Column:
    """Check whether a categorical field contains one of its allowed values."""
    return col(field).isin(*domain.KNOWN_VALUES[field])


def age_group() -> Column:
    return when(col("age") > 0, bucketize(col("age"), domain.AGE_BANDS.items()))


def all_not_null(fields: Iterable[str]) -> Column:
    """Check whether all the given fields are non-null."""
    return reduce(operator.and_, [isnotnull(field) for field in fields])


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true in each row, treating null as false."""
    return reduce(
        operator.add, [null_to_false(condition).cast("int") for condition in conditions]
    )


def null_cells(fields: Iterable[str] = FIELDS) -> Column:
    return count_true(isnull(field) for field in fields)


def null_severity(null_count: Column, row_count: Column) -> Column:
    """Return a severity level based on the number of null cells per row."""
    return (
        when(null_count == 0, "OBSERVATION")
        .when(
            try_divide(null_count, row_count) > domain.NULL_CELLS_PER_ROW_THRESHOLD,
            "HIGH",
        )
        .otherwise("MEDIUM")
    )
