"""Rounding, bucketing and other numeric expressions.

Two rounding modes are used. Profiling statistics and cleaned amounts are doubles, rounded half to even.
Warehouse metrics are exact ratios, rounded half away from zero as in a SQL database.
"""

import math
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    length,
    lit,
    nullif,
    rint,
    rtrim,
    split,
    substring_index,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType, DataType


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def null_to_false(condition: Column) -> Column:
    """Convert a condition to a non-nullable boolean, treating null as false."""
    return coalesce(condition, lit(False))


def numeric_array_literal(
    values: Iterable[int | Decimal], element_type: DataType
) -> Column:
    """Build a non-empty array literal from a single string, avoiding the JVM call per element that ``lit`` makes."""
    return split(lit(",".join(map(str, values))), ",").cast(ArrayType(element_type))


def round_cents(amount: Column) -> Column:
    """Round a double to two decimals, half to even. ``round`` would use its decimal string representation."""
    return rint(amount * 100) / 100


def ratio_half_even(numerator: Column, denominator: Column) -> Column:
    """Divide two integers and round to two decimals, half to even. Return null if the denominator is 0."""
    return rint(try_divide(numerator * 100.0, denominator)) / 100


def percent_half_even(part: Column, total: Column) -> Column:
    return ratio_half_even(part * 100, total)


def ratio_half_away(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide an exact sum by a count and round once, half away from zero. Return null if the count is 0.

    Decimal or double division would add an intermediate rounding step, which can change the result near a tie.
    """
    scale = 10**decimals
    doubled_numerator = F.abs(numerator).cast("decimal(24,2)") * (2 * scale)
    scaled_quotient = call_function(
        "div", doubled_numerator + denominator, nullif(denominator, lit(0)) * 2
    )
    return when(numerator < 0, -scaled_quotient).otherwise(scaled_quotient) / scale


def decimal_places(value: Column) -> Column:
    """Count the decimal places in a double's shortest round-trip representation, with a minimum of 1.

    The string cast is expensive. Subexpression elimination evaluates it only once, provided that at least one
    use is outside a ``when``.
    """
    value_str = value.cast("string")
    fraction = rtrim(
        substring_index(substring_index(value_str, "E", 1), ".", -1), lit("0")
    )
    exponent = when(
        value_str.contains("E"), substring_index(value_str, "E", -1).cast("int")
    ).otherwise(0)
    return greatest(length(fraction) - exponent, when(value.isNotNull(), 1))


def bucketize(value: Column, upper_bounds: Iterable[tuple[str, float]]) -> Column:
    """Return the label of the first bucket whose upper bound is at least the value, or null if there is none."""
    (label, bound), *remaining_bounds = upper_bounds
    bucket = when(value <= bound, label)
    for label, bound in remaining_bounds:
        bucket = bucket.when(value <= bound, label)
    return bucket
