"""Datasets for the exploration charts.

Each row is counted ``weight`` times. Passing the column's precomputed numeric ``summary`` row lets a chart be
computed in a single scan.
"""

import math

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    trunc,
    when,
)

from wardhouse.profiling.columns import numeric_summary
from wardhouse.schema import DOUBLE, INT, LONG, columns
from wardhouse.session import create_small_dataframe

_HISTOGRAM_SCHEMA = columns(
    bin=INT,
    lower_edge=DOUBLE,
    upper_edge=DOUBLE,
    value_count=LONG,
    mean=DOUBLE,
    median=DOUBLE,
)
_DENSITY_SCHEMA = columns(point=INT, amount=DOUBLE, density=DOUBLE)

_BINS = 50
_CELLS_PER_BANDWIDTH = 64

# Kernel cutoff in bandwidths. At this distance the Gaussian kernel is below 1e-17 of its peak.
_KERNEL_RADIUS = 9


def _sum_by_index(df: DataFrame, num_indices: int) -> DataFrame:
    """Sum the second column by the index in the first, zero-filling missing indices below ``num_indices``."""
    index_col, value_col = df.columns
    zeros_df = df.sparkSession.range(num_indices, numPartitions=1).select(
        col("id").cast(INT), lit(0)
    )
    return (
        df.union(zeros_df)
        .groupBy(index_col)
        .agg(F.sum(value_col).alias(value_col))
        .sortWithinPartitions(index_col)
    )


def _weighted_values(rows: DataFrame, name: str, weight: Column | int) -> DataFrame:
    return rows.select(
        col(name).cast(DOUBLE).alias("value"), lit(weight).alias("weight")
    ).dropna()


def _bin_start_and_width(summary: Row, bins: int) -> tuple[float, float]:
    """Return the lower edge of the first bin and the bin width."""
    low, high = summary.min_value, summary.max_value
    if low == high:
        low, high = low - 0.5, high + 0.5
    return low, (high - low) / bins


def _bin_index(summary: Row, bins: int) -> Column:
    """Return a value's histogram bin index.

    Floating-point division can be off by one near an edge, so the index is corrected against the reported bin edges.
    """
    value, (low, width) = col("value"), _bin_start_and_width(summary, bins)
    estimate = floor((value - low) / width).cast(INT)
    lower = low + estimate * width
    upper = low + (estimate + 1) * width
    return least(
        when(value < lower, estimate - 1)
        .when(value >= upper, estimate + 1)
        .otherwise(estimate),
        lit(bins - 1),
    )


def _kde_bandwidth(summary: Row) -> float:
    return summary.std * summary.value_count**-0.2


def _kde_cell_index(summary: Row) -> Column:
    return floor(
        (col("value") - summary.min_value)
        / _kde_bandwidth(summary)
        * _CELLS_PER_BANDWIDTH
    )


def pre_aggregate_values(
    rows: DataFrame,
    summary: Row,
    name: str = "billing_amount",
    bins: int = _BINS,
    weight: Column | int = 1,
) -> DataFrame:
    """Aggregate values that share a histogram bin and a KDE cell into one row with their mean and total ``weight``.

    Neither chart distinguishes such values, so both can be computed from this smaller table.
    """
    value = col("value")
    group_keys = (
        [value]
        if summary.min_value == summary.max_value
        else [_bin_index(summary, bins), _kde_cell_index(summary)]
    )
    # Clamp the mean so that rounding error cannot push it into an adjacent bin.
    mean = least(
        greatest(F.sum(value * col("weight")) / F.sum("weight"), F.min(value)),
        F.max(value),
    )
    aggregated_df = (
        _weighted_values(rows, name, weight)
        .groupBy(*group_keys)
        .agg(mean.alias("mean"), F.sum("weight").alias("weight"))
    )
    return aggregated_df.select(col("mean").alias(name), "weight")


def build_histogram(
    rows: DataFrame,
    name: str = "billing_amount",
    bins: int = _BINS,
    weight: Column | int = 1,
    summary: Row | None = None,
) -> DataFrame:
    """Build an equal-width histogram of a column, including empty bins, with the column's mean and exact median."""
    values = _weighted_values(rows, name, weight)
    summary = summary or numeric_summary(rows, [name], weight).first()
    if summary.mean is None:
        return create_small_dataframe(rows.sparkSession, [], _HISTOGRAM_SCHEMA)
    low, width = _bin_start_and_width(summary, bins)

    def bin_edge(index: Column) -> Column:
        return low + index * width

    counts = values.groupBy(_bin_index(summary, bins).alias("bin")).agg(
        F.sum("weight").alias("value_count")
    )
    return _sum_by_index(counts, bins).select(
        "bin",
        bin_edge(col("bin")).alias("lower_edge"),
        bin_edge(col("bin") + 1).alias("upper_edge"),
        "value_count",
        lit(summary.mean).alias("mean"),
        lit(summary.median).alias("median"),
    )


def density(
    rows: DataFrame,
    name: str = "billing_amount",
    points: int = 200,
    weight: Column | int = 1,
    summary: Row | None = None,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate (KDE) at evenly spaced points over a column's range.

    The bandwidth follows Scott's rule. Values are first binned into cells of 1/64 bandwidth, each represented by its
    mean, and a cell contributes only to nearby points. The approximation error stays far below 1% of the peak density.
    """
    values = _weighted_values(rows, name, weight)
    summary = summary or numeric_summary(rows, [name], weight).first()
    count = summary.value_count
    low = summary.min_value
    high = summary.max_value
    if low == high:
        return create_small_dataframe(rows.sparkSession, [], _DENSITY_SCHEMA)
    bandwidth = _kde_bandwidth(summary)
    step = (high - low) / (points - 1)

    offset = F.sum((col("value") - low) * col("weight")) / F.sum("weight")
    cells = values.groupBy(_kde_cell_index(summary)).agg(
        offset.alias("offset"), F.sum("weight").alias("size")
    )
    first_point = greatest(
        floor((col("offset") - _KERNEL_RADIUS * bandwidth) / step), lit(0)
    )
    last_point = least(
        ceil((col("offset") + _KERNEL_RADIUS * bandwidth) / step), lit(points - 1)
    )
    distance = (col("point") * step - col("offset")) / bandwidth
    kernel_weights = cells.withColumn(
        "point", explode(sequence(first_point.cast(INT), last_point.cast(INT)))
    ).select("point", (col("size") * exp(-distance * distance / 2)).alias("weight"))
    return _sum_by_index(kernel_weights, points).select(
        "point",
        (low + col("point") * (high - low) / (points - 1)).alias("amount"),
        (col("weight") / (count * bandwidth * math.sqrt(math.tau))).alias("density"),
    )


def build_monthly_series(
    rows: DataFrame, name: str = "date_of_admission", weight: Column | int = 1
) -> DataFrame:
    """Count admissions per month from the first month to the last, zero-filling missing months.

    The unpartitioned window processes only one row per month. Each row is exploded into its own month and any
    missing months that follow it.
    """
    counts = rows.groupBy(trunc(name, "month").alias("month")).agg(
        F.sum(lit(weight)).alias("count")
    )
    next_month = lead("month").over(Window.orderBy("month"))
    gap_end = coalesce(add_months(next_month, -1), col("month"))
    admissions = when(col("month_start") == col("month"), col("count")).otherwise(0)
    return (
        counts.filter(isnotnull("month"))
        .withColumn("gap_end", gap_end)
        .withColumn(
            "month_start",
            explode(sequence("month", "gap_end", expr("INTERVAL 1 MONTH"))),
        )
        .select("month_start", admissions.alias("admissions"))
    )
