"""Single-column profiles: nulls, frequencies, cardinality and dispersion.

All rows are counted, including duplicates. ``df`` holds parsed admissions with their ``source_row``, and ``counts_df``
is the output of ``value_counts``. Functions that take a ``weight`` also accept pre-aggregated values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    asc,
    broadcast,
    col,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    size,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from wardhouse import domain
from wardhouse.functions.admission import is_known_category
from wardhouse.functions.numbers import percent_half_even, round_cents
from wardhouse.operators.ordering import number_rows
from wardhouse.operators.quantiles import exact_quantiles
from wardhouse.operators.summaries import aggregate_rows, record, value_counts
from wardhouse.schema import CATEGORY_FIELDS, DOUBLE, FIELDS, INT, NUMERIC_FIELDS

# Tukey's fences lie this many interquartile ranges outside the quartiles.
OUTLIER_IQR_MULTIPLIER = 1.5


def describe_schema(df: DataFrame, col_names: Sequence[str] = FIELDS) -> DataFrame:
    """Return each column's position and data type, with the table's row and column counts."""
    dtypes = dict(df.dtypes)
    column_stats = [
        record(
            position=position,
            column_name=name,
            data_type=dtypes[name],
            row_count=F.count("*"),
            column_count=len(col_names),
        )
        for position, name in enumerate(col_names, start=1)
    ]
    return aggregate_rows(df, column_stats)


def count_nulls(df: DataFrame, col_names: Sequence[str] = FIELDS) -> DataFrame:
    """Return each column's null count and percentage, sorted by descending count."""
    null_counts = {name: count_if(isnull(name)) for name in col_names}
    column_stats = [
        record(column_name=name, null_count=null_count, rows=F.count("*"))
        for name, null_count in null_counts.items()
    ]
    return compute_null_percentages(aggregate_rows(df, column_stats))


def compute_null_percentages(stats_df: DataFrame) -> DataFrame:
    """Return the same profile as ``count_nulls`` from each column's precomputed ``null_count`` and ``rows``."""
    null_pct = percent_half_even(col("null_count"), col("rows")).alias("null_pct")
    return stats_df.select("column_name", "null_count", null_pct).orderBy(
        desc("null_count"), "column_name"
    )


def _frequency_sort_order() -> list[Column]:
    """Return the sort keys for a column's values: descending count, then first occurrence."""
    return [desc("value_count"), asc("first_position"), asc("value")]


def build_frequency_table(counts_df: DataFrame) -> DataFrame:
    """Build the full frequency table of each categorical column. Percentages are of all rows, including nulls.

    Values are ranked with a range-partitioned sort, so free text in a categorical field cannot overload a single
    task. The broadcast side of the join has only one row per column.
    """
    ranked_df = number_rows(
        counts_df, ["column_name", isnull("value"), *_frequency_sort_order()], "number"
    )
    column_totals = ranked_df.groupBy("column_name").agg(
        F.min("number").alias("first"), F.sum("value_count").alias("rows")
    )
    pct = percent_half_even(col("value_count"), col("rows")).alias("pct")
    position = (col("number") - col("first") + 1).cast(INT).alias("position")
    non_null_df = ranked_df.filter(isnotnull("value")).join(
        broadcast(column_totals), "column_name"
    )
    return non_null_df.select("column_name", "value", "value_count", pct, position)


def get_top_k_values(counts_df: DataFrame, k: int = 15) -> DataFrame:
    """Return the ``k`` most frequent values of each column.

    Spark applies the rank limit in every task before the shuffle, so a column's window receives
    at most ``k`` rows per task, regardless of cardinality.
    """
    non_null_df = counts_df.filter(isnotnull("value"))
    position = row_number().over(
        Window.partitionBy("column_name").orderBy(*_frequency_sort_order())
    )
    ranked_df = non_null_df.select(
        "column_name", position.alias("position"), "value", "value_count"
    )
    return ranked_df.filter(col("position") <= k)


def find_unknown_values(df: DataFrame) -> DataFrame:
    """Return categorical values outside the known set, with their row count and first source row."""
    unknown_df = df.withColumns(
        {
            field: when(~is_known_category(field), col(field))
            for field in CATEGORY_FIELDS
        }
    )
    counts_df = value_counts(unknown_df, CATEGORY_FIELDS).filter(isnotnull("value"))
    return counts_df.withColumnsRenamed(
        {"value_count": "row_count", "first_position": "first_source_row"}
    )


def measure_uniformity(df: DataFrame) -> DataFrame:
    """Compute each categorical field's chi-square statistic against a uniform distribution over its known values.

    Real-world data is expected to be far from uniform.
    """
    category_counts = [
        record(
            column_name=field,
            counts=array(*[count_if(col(field) == value) for value in values]),
        )
        for field, values in domain.KNOWN_VALUES.items()
    ]
    total = aggregate("counts", lit(0).cast("long"), lambda acc, count: acc + count)
    expected_count = total / size("counts")
    sum_squared_deviations = aggregate(
        "counts", lit(0.0), lambda acc, count: acc + (count - expected_count) ** 2
    )
    return aggregate_rows(df, category_counts).select(
        "column_name",
        size("counts").alias("category_count"),
        total.alias("value_count"),
        try_divide(sum_squared_deviations, expected_count).alias("chi_square"),
        try_divide(array_min("counts") * 100.0, total).alias("min_share_pct"),
        try_divide(array_max("counts") * 100.0, total).alias("max_share_pct"),
    )


def _numeric_stats(
    name: str, quartiles: Sequence[float | None], weight: Column
) -> Column:
    """Build a struct of weighted summary statistics for one numeric column.

    The variance uses deviations from the median, which is close enough to the mean to avoid catastrophic cancellation.
    """
    value = col(name).cast(DOUBLE)
    q1, median, q3 = (lit(quartile).cast(DOUBLE) for quartile in quartiles)
    lower = q1 - OUTLIER_IQR_MULTIPLIER * (q3 - q1)
    upper = q3 + OUTLIER_IQR_MULTIPLIER * (q3 - q1)
    count, outlier_count, negative_count = (
        zeroifnull(F.sum(when(condition, weight)))
        for condition in (value.isNotNull(), ~value.between(lower, upper), value < 0)
    )
    sum_deviations = F.sum((value - median) * weight)
    sum_squares = F.sum((value - median) ** 2 * weight)
    return record(
        column_name=name,
        value_count=count,
        mean=F.sum(value * weight) / count,
        std=sqrt(
            try_divide(
                sum_squares - sum_deviations * (sum_deviations / count), count - 1
            )
        ),
        min_value=F.min(value),
        q1=q1,
        median=median,
        q3=q3,
        max_value=F.max(value),
        iqr=q3 - q1,
        lower_fence=lower,
        upper_fence=upper,
        outlier_count=outlier_count,
        outlier_pct=try_divide(outlier_count * 100.0, count),
        negative_values=negative_count,
    )


def numeric_summary(
    df: DataFrame, col_names: Sequence[str] = NUMERIC_FIELDS, weight: Column | int = 1
) -> DataFrame:
    """Compute unrounded moments, exact quartiles, and outlier and negative counts for each numeric column."""
    quartiles = exact_quantiles(df, dict.fromkeys(col_names, domain.QUARTILES), weight)
    return aggregate_rows(
        df, [_numeric_stats(name, quartiles[name], lit(weight)) for name in col_names]
    )


def round_summary(summary_df: DataFrame) -> DataFrame:
    """Round a summary's double columns to two decimal places."""
    return summary_df.withColumns(
        {
            name: round_cents(col(name))
            for name, dtype in summary_df.dtypes
            if dtype == "double"
        }
    )
