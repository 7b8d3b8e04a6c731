"""Insert an export's missing dates and category values into the dimensions. Existing rows and ids never change."""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_format,
    dayofmonth,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    month,
    quarter,
    weekday,
    year,
    zeroifnull,
)

from wardhouse.functions.dates import date_id
from wardhouse.operators.ordering import number_rows
from wardhouse.operators.summaries import union_all
from wardhouse.schema import CALENDAR_TABLE, DATE_FIELDS, DIMENSIONS, Dimension
from wardhouse.session import run_concurrently
from wardhouse.warehouse.star import Star, Warehouse

_SATURDAY = 5


class TableLoadResult(NamedTuple):
    """Attempted, rejected and inserted row counts for one table in a load."""

    table_name: str
    rows_attempted: int = 0
    rows_rejected: int = 0
    rows_inserted: int = 0
    detail: str = ""


def day_span() -> list[Column]:
    """Return aggregate expressions for ``first_day`` and ``last_day`` across admission and discharge dates."""
    return [
        F.min(least(*DATE_FIELDS)).alias("first_day"),
        F.max(greatest(*DATE_FIELDS)).alias("last_day"),
    ]


def build_calendar(spark: SparkSession, first_day: date, num_days: int) -> DataFrame:
    """Build date dimension rows for consecutive days. Weeks start on Monday, which is day 0."""
    day = date_add(lit(first_day.isoformat()).cast("date"), col("id").cast("int"))
    return spark.range(num_days, numPartitions=1).select(
        date_id(day).alias("date_id"),
        day.alias("full_date"),
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        date_format(day, "MMMM").alias("month_name"),
        dayofmonth(day).alias("day"),
        weekday(day).alias("day_of_week"),
        date_format(day, "EEEE").alias("day_name"),
        (weekday(day) >= _SATURDAY).alias("is_weekend"),
    )


def extend_calendar(
    warehouse: Warehouse, first_day: date | None, last_day: date | None
) -> TableLoadResult:
    """Insert any dates in the inclusive range that are missing from the date dimension."""
    if first_day is None or last_day is None:
        return TableLoadResult(CALENDAR_TABLE)
    table = warehouse.table(CALENDAR_TABLE)
    num_days = (last_day - first_day).days + 1
    missing_df = build_calendar(warehouse.spark, first_day, num_days).join(
        table.read(), "date_id", "left_anti"
    )
    rows_inserted = 0 if missing_df.isEmpty() else table.insert(missing_df, "days")
    return TableLoadResult(
        CALENDAR_TABLE,
        num_days,
        0,
        rows_inserted,
        f"{first_day} to {last_day} ({num_days} days)",
    )


def _union_dimension_members(star: Star) -> DataFrame:
    """Union the five category dimensions into ``table_name``, ``member_id`` and ``member_name`` columns."""
    return union_all(
        star.table(dimension.table).select(
            lit(dimension.table).alias("table_name"),
            col(dimension.key).alias("member_id"),
            col(dimension.label).alias("member_name"),
        )
        for dimension in DIMENSIONS
    )


def _merge_dimension_members(star: Star, export_df: DataFrame) -> DataFrame:
    """Merge existing members with the export's distinct values, numbering each dimension's new ones consecutively."""
    category_cols = [
        col(dimension.field).alias(dimension.table) for dimension in DIMENSIONS
    ]
    unpivoted_df = (
        export_df.select(*category_cols)
        .unpivot([], None, "table_name", "member_name")
        .filter(isnotnull("member_name"))
    )
    merged_df = (
        union_all(
            [
                unpivoted_df.withColumn("offered", lit(True)),
                _union_dimension_members(star),
            ]
        )
        .groupBy("table_name", "member_name")
        .agg(F.max("member_id").alias("stored_id"), F.max("offered").alias("offered"))
    )
    return number_rows(
        merged_df, ["table_name", isnull("stored_id"), "member_name"], "number"
    )


def extend_categories(
    warehouse: Warehouse, export_df: DataFrame
) -> list[TableLoadResult]:
    """Insert missing category values, assigning surrogate keys in name order after each dimension's maximum id.

    All five dimensions share one scan of the export. Values are numbered with a range-partitioned sort, which
    scales to high cardinality.
    """
    members_df = _merge_dimension_members(warehouse.snapshot(), export_df)
    is_new = isnull("stored_id")
    stats_df = members_df.groupBy("table_name").agg(
        count("offered"),
        count_if(is_new),
        zeroifnull(F.max("stored_id")),
        F.max("number"),
    )
    stats_by_table = {table: stats for table, *stats in stats_df.collect()}

    def insert_new_members(dimension: Dimension) -> TableLoadResult:
        rows_attempted, new_count, max_id, max_row_number = stats_by_table.get(
            dimension.table, (0, 0, 0, 0)
        )
        if not new_count:
            return TableLoadResult(dimension.table, rows_attempted)
        new_members_df = members_df.filter(
            is_new & (col("table_name") == dimension.table)
        )
        member_id = col("number") - (max_row_number - new_count) + max_id
        insert_df = new_members_df.select(
            member_id.alias(dimension.key), col("member_name").alias(dimension.label)
        )
        return TableLoadResult(
            dimension.table,
            rows_attempted,
            0,
            warehouse.table(dimension.table).insert(insert_df, "members"),
        )

    return run_concurrently(
        warehouse.spark,
        [partial(insert_new_members, dimension) for dimension in DIMENSIONS],
    )
