"""Estimate the billing amount from length of stay, condition, admission type and insurer, to help detect outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, zeroifnull

from wardhouse.models.equations import MAX_DENSE_UNKNOWNS, solve
from wardhouse.operators.summaries import record
from wardhouse.schema import ADMISSION_TYPE, CONDITION, DOUBLE, INSURER, LONG
from wardhouse.warehouse.star import broadcast_if_small

FACTORS = (CONDITION.key, ADMISSION_TYPE.key, INSURER.key)

# Each unknown is a (term, level) pair. Factor terms are numbered from 0; this term id is the cost per day.
_STAY_COEFFICIENT_ID = -1


def _build_normal_equations(facts_df: DataFrame) -> DataFrame:
    """Compute the sums per level and per pair of levels, after pre-aggregating the facts by factor combination."""
    stay_days = col("stay_duration_days").cast(DOUBLE)
    amount = col("billing_amount").cast(DOUBLE)
    aggregated_df = facts_df.groupBy(*FACTORS).agg(
        array(
            count("*").cast(DOUBLE), F.sum(stay_days), F.sum(stay_days * stay_days)
        ).alias("stay_powers"),
        array(F.sum(amount), F.sum(amount * stay_days)).alias("amounts"),
    )
    # Pair each unknown with the exponent of the stay duration that multiplies it.
    unknowns = [
        (record(term=term, level=col(factor).cast(LONG)), 0)
        for term, factor in enumerate(FACTORS)
    ]
    unknowns.append((record(term=_STAY_COEFFICIENT_ID, level=lit(0).cast(LONG)), 1))
    entries = [
        record(
            row=row,
            column=column,
            value=col("stay_powers")[row_power + column_power],
            target=col("amounts")[row_power],
        )
        for row, row_power in unknowns
        for column, column_power in unknowns
    ]
    grouped_entries = aggregated_df.select(inline(array(*entries))).groupBy(
        "row", "column"
    )
    return grouped_entries.agg(
        F.sum("value").alias("value"), F.sum("target").alias("target")
    )


def with_expected_billing(
    facts_df: DataFrame, max_dense: int = MAX_DENSE_UNKNOWNS
) -> DataFrame:
    """Add ``expected_billing``, the least-squares fit of the amount on stay duration and one effect per factor.

    One scan builds the normal equations and another applies the coefficients. A factor may have any number of levels.
    """
    coefficients_df = solve(_build_normal_equations(facts_df), max_dense).select(
        "unknown.*", "solution"
    )
    cost_per_day = (
        coefficients_df.filter(col("term") == _STAY_COEFFICIENT_ID)
        .agg(zeroifnull(F.sum("solution")))
        .first()[0]
    )
    joined_df = facts_df
    prediction = cost_per_day * col("stay_duration_days")
    for term, factor in enumerate(FACTORS):
        effects_df = (
            coefficients_df.filter(col("term") == term)
            .select("level", "solution")
            .toDF(factor, f"{factor}_effect")
        )
        joined_df = joined_df.join(broadcast_if_small(effects_df), factor)
        prediction = prediction + col(f"{factor}_effect")
    return joined_df.select(*facts_df.columns, prediction.alias("expected_billing"))
