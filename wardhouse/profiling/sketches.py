"""Single-pass approximations for extracts where exact cardinalities and quantiles are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    zeroifnull,
)

from wardhouse import domain
from wardhouse.functions.admission import is_negative_billing, stay_days
from wardhouse.operators.summaries import aggregate_rows, record
from wardhouse.schema import DOUBLE, FIELDS

# A sketch retains the 2^14 smallest hashes: exact up to that many distinct values, with about 0.8% error above it.
_SKETCH_LOG_SIZE = 14

# Per-task sketches are first merged into this many groups, so no single task has to fetch all of them.
_MERGE_GROUPS = 256

# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 5000


def estimate_cardinality(
    df: DataFrame, column_names: Sequence[str] = FIELDS
) -> DataFrame:
    """Return each column's exact non-null count and a theta sketch estimate of its distinct count.

    The estimate depends only on the set of values, not on their order or frequency.
    """
    partial_aggs = [
        record(
            count=count(name),
            sketch=theta_sketch_agg(
                when(isnotnull(name), xxhash64(name)), _SKETCH_LOG_SIZE
            ),
        ).alias(name)
        for name in column_names
    ]
    final_aggs = [
        record(
            column_name=name,
            value_count=zeroifnull(F.sum(col(name)["count"])),
            approx_unique=theta_sketch_estimate(
                theta_union_agg(col(name)["sketch"], _SKETCH_LOG_SIZE)
            ),
        )
        for name in column_names
    ]
    grouped = df.withColumn(
        "_merge_group", spark_partition_id() % _MERGE_GROUPS
    ).groupBy("_merge_group")
    return aggregate_rows(grouped.agg(*partial_aggs), final_aggs)


def thresholds(df: DataFrame) -> DataFrame:
    """Estimate the quartiles of non-negative billing amounts and the long-stay threshold."""
    non_negative_billing = when(~is_negative_billing(), col("billing_amount"))
    quantile_specs = [
        (
            non_negative_billing,
            dict(zip(("billing_q1", "billing_median", "billing_q3"), domain.QUARTILES)),
        ),
        (stay_days().cast(DOUBLE), {"stay_p75": domain.LONG_STAY_QUANTILE}),
    ]
    quantile_aggs = [
        record(
            threshold_name=name,
            fraction=probability,
            value_count=count(value),
            estimate=percentile_approx(
                value, list(probabilities.values()), _RANK_ACCURACY
            )[index],
        )
        for value, probabilities in quantile_specs
        for index, (name, probability) in enumerate(probabilities.items())
    ]
    return aggregate_rows(df, quantile_aggs)
