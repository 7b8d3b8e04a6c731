"""Aggregations that summarize many columns in a single scan and return the results in long format."""

import heapq
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    floor,
    inline,
    isnull,
    lit,
    struct,
    unix_date,
    zeroifnull,
)

_PERIOD_DAYS = 32


def record(**values: object) -> Column:
    """Build a struct from named expressions or literals."""
    return struct(*[lit(value).alias(name) for name, value in values.items()])


def aggregate_rows(df: DataFrame, records: Iterable[Column]) -> DataFrame:
    """Return one row per ``record`` of aggregates, all computed in a single aggregation."""
    return df.agg(array(*records).alias("records")).select(inline("records"))


def aggregate_pairs(
    df: DataFrame, aggregates: Mapping[str, Column], key_col: str, value_col: str
) -> DataFrame:
    """Return one ``(key_col, value_col)`` row per named aggregate."""
    return aggregate_rows(
        df,
        [
            record(**{key_col: name, value_col: agg_expr})
            for name, agg_expr in aggregates.items()
        ],
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    combined_df, *other_dfs = dfs
    for df in other_dfs:
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    return combined_df


def min_max_filter(df: DataFrame, col_name: str) -> Column:
    """Build a min/max predicate on ``col_name`` that matches every row of ``df`` and can be pushed down to skip files."""
    bound_exprs = [agg_fn(col_name).cast("string") for agg_fn in (F.min, F.max)]
    *bounds, has_null = df.agg(*bound_exprs, count(col_name) < count("*")).first()
    in_range = col(col_name).between(
        *[lit(bound).cast(df.schema[col_name].dataType) for bound in bounds]
    )
    return in_range | isnull(col_name) if has_null else in_range


def date_spans_filter(df: DataFrame, col_name: str, max_spans: int = 16) -> Column:
    """Like ``min_max_filter`` for dates, but exclude the largest gaps so an outlier doesn't add years to the scan.

    Collects one row per 32-day period present in the data.
    """
    epoch_day = unix_date(col_name)
    period_bounds = (
        df.groupBy(floor(epoch_day / _PERIOD_DAYS))
        .agg(F.min(epoch_day), F.max(epoch_day))
        .collect()
    )
    periods = sorted(
        (first, last) for _, first, last in period_bounds if first is not None
    )
    null_filter = isnull(col_name) if len(periods) < len(period_bounds) else lit(False)
    split_points = heapq.nlargest(
        max_spans - 1,
        range(1, len(periods)),
        key=lambda i: periods[i][0] - periods[i - 1][1],
    )
    spans = [
        (periods[start][0], periods[stop - 1][1])
        for start, stop in pairwise(sorted({0, *split_points, len(periods)}))
    ]
    span_filters = [
        col(col_name).between(*[date_from_unix_date(lit(bound)) for bound in span])
        for span in spans
    ]
    return reduce(operator.or_, span_filters, null_filter)


def value_counts(
    df: DataFrame, cols: Sequence[str], position_col: str = "source_row"
) -> DataFrame:
    """Compute ``value_count`` and ``first_position`` per ``column_name`` and ``value``, including nulls.

    The columns must share a type. Counts are partially aggregated before the shuffle, so frequent values cause no skew.
    """
    unpivoted_df = df.unpivot(position_col, list(cols), "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").agg(
        count("*").alias("value_count"), F.min(position_col).alias("first_position")
    )


def count_by_columns(
    df: DataFrame, cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by ``cols``, treating nulls as equal, and return the row count as ``copies`` with any extra aggregates.

    Grouping by one struct is faster for many columns, because Spark hashes and compares it as a single byte sequence.
    """
    grouped_df = df.groupBy(struct(*cols).alias("_key")).agg(
        *aggregates, count("*").alias("copies")
    )
    return grouped_df.select("_key.*", *grouped_df.columns[1:])


def count_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with ``surplus``: the row count minus the distinct key count, treating nulls as equal."""
    return count_by_columns(df, keys).agg(
        zeroifnull(F.sum(col("copies") - 1)).alias("surplus")
    )
