"""Aggregate measures and derived ratios shared by all views, dashboard cards and analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from wardhouse.functions.numbers import ratio_half_away
from wardhouse.schema import CALENDAR_SCHEMA, CALENDAR_TABLE, DIMENSIONS, DOUBLE
from wardhouse.sources.storage import materialize
from wardhouse.warehouse.star import Star

_SUM_OR_ZERO_SQL = "coalesce(sum({}), 0)"

# Measure name -> (aggregate over fact rows, roll-up template). A charge is a fact row not flagged as negative
# billing, and only charges count as revenue. Monetary amounts stay exact decimals until the final output.
_MEASURES = {
    "admissions": ("count(*)", _SUM_OR_ZERO_SQL),
    "abnormal": ("count_if(abnormal_test_flag)", _SUM_OR_ZERO_SQL),
    "pediatric": ("count_if(is_pediatric)", _SUM_OR_ZERO_SQL),
    "long_stays": ("count_if(is_long_stay)", _SUM_OR_ZERO_SQL),
    "low_bills": ("count_if(is_billing_low)", _SUM_OR_ZERO_SQL),
    "negative_outcomes": ("count_if(negative_outcome_flag)", _SUM_OR_ZERO_SQL),
    "stay_days": ("sum(stay_duration_days)", "sum({})"),
    "charges": ("count_if(NOT is_billing_negative)", _SUM_OR_ZERO_SQL),
    "revenue": (
        "sum(billing_amount) FILTER (WHERE NOT is_billing_negative)",
        "sum({})",
    ),
    "billed": ("sum(billing_amount)", "sum({})"),
    "lowest_bill": ("min(billing_amount)", "min({})"),
    "highest_bill": ("max(billing_amount)", "max({})"),
}


def charges(star: Star) -> DataFrame:
    """Return the fact rows that count as revenue, excluding negative billing."""
    return star.fact.filter(~col("is_billing_negative"))


def join_calendar_attributes(
    fact_df: DataFrame, star: Star, *attributes: str
) -> DataFrame:
    """Join calendar attributes on the admission date, dropping rows with no match in the date dimension."""
    calendar_df = star.lookup(CALENDAR_TABLE).select(
        col("date_id").alias("admission_date_id"), *attributes
    )
    return fact_df.join(calendar_df, "admission_date_id")


def join_stay_dates(fact_df: DataFrame, star: Star, how: str = "inner") -> DataFrame:
    """Add ``admission_date`` and ``discharge_date`` from the date dimension."""
    for name in ("admission_date", "discharge_date"):
        calendar_df = star.lookup(CALENDAR_TABLE).select(
            col("date_id").alias(f"{name}_id"), col("full_date").alias(name)
        )
        fact_df = fact_df.join(calendar_df, f"{name}_id", how)
    return fact_df


def _aggregate_measures(grouped: GroupedData, **extra_aggs: Column) -> DataFrame:
    return grouped.agg(
        *[expr(f"{aggregate} AS {name}") for name, (aggregate, _) in _MEASURES.items()],
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
    )


def with_summaries(star: Star, *grouping_sets: Sequence[str]) -> Star:
    """Return a copy of the star schema with measures pre-aggregated for the given grouping sets in a single scan.

    ``totals`` then reads the first summary that has the required columns, falling back to the fact table.
    """
    group_cols = list(
        dict.fromkeys(name for grouping_set in grouping_sets for name in grouping_set)
    )
    summaries_df = materialize(
        _aggregate_measures(
            star.fact.groupingSets(grouping_sets, *group_cols), left_out=F.grouping_id()
        ),
        "summaries",
    )

    def select_summary(grouping_set: Sequence[str]) -> DataFrame:
        grouping_id = int(
            "".join("0" if name in grouping_set else "1" for name in group_cols), 2
        )
        return summaries_df.filter(col("left_out") == grouping_id).select(
            *grouping_set, *_MEASURES
        )

    return Star(star.table, list(map(select_summary, grouping_sets)))


def totals(
    star: Star, *attributes: str, only_charges: bool = False, **extra_aggs: Column
) -> DataFrame:
    """Group by ``attributes`` and compute all measures, plus any ``extra_aggs`` over the fact rows.

    An attribute is a column of the fact table, the date dimension (joined on admission date) or a category
    dimension. Rows with no match in a required dimension are dropped. Categories are grouped by surrogate key and
    labeled afterwards, so the shuffle uses numeric keys. Spark prunes unused measures and their input columns.
    """
    dimensions_by_label = {
        dimension.label: dimension
        for dimension in DIMENSIONS
        if dimension.label in attributes
    }
    group_keys = [
        dimensions_by_label[name].key if name in dimensions_by_label else name
        for name in attributes
    ]
    calendar_cols = [key for key in group_keys if key in CALENDAR_SCHEMA.names]
    required_cols = {
        "admission_date_id" if key in calendar_cols else key for key in group_keys
    }
    if only_charges:
        required_cols.add("is_billing_negative")
    matching_summaries = [
        summary
        for summary in star.summaries
        if required_cols <= set(summary.columns) and not extra_aggs
    ]

    source_df = matching_summaries[0] if matching_summaries else star.fact
    source_df = (
        source_df.filter(~col("is_billing_negative")) if only_charges else source_df
    )
    grouped = (
        join_calendar_attributes(source_df, star, *calendar_cols)
        if calendar_cols
        else source_df
    ).groupBy(*group_keys)
    totals_df = (
        roll_up_totals(grouped)
        if matching_summaries
        else _aggregate_measures(grouped, **extra_aggs)
    )
    for dimension in dimensions_by_label.values():
        totals_df = totals_df.join(star.lookup(dimension.table), dimension.key)
    return totals_df


def roll_up_totals(grouped: GroupedData, **extra_aggs: Column) -> DataFrame:
    """Roll up the measures from ``totals`` to a coarser grain."""
    return grouped.agg(
        *[
            expr(rollup_template.format(name)).alias(name)
            for name, (_, rollup_template) in _MEASURES.items()
        ],
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
    )


def report(df: DataFrame, *passthrough_cols: str, **metrics: Column | str) -> DataFrame:
    """Select ``passthrough_cols``, followed by each metric aliased to its keyword name."""
    metric_cols = {
        name: col(metric) if isinstance(metric, str) else metric
        for name, metric in metrics.items()
    }
    return df.select(
        *passthrough_cols, *[metric.alias(name) for name, metric in metric_cols.items()]
    )


def measure_as_double(measure: str) -> Column:
    return col(measure).cast(DOUBLE)


def _ratio(total: Column, count_col: str, decimals: int | None) -> Column:
    if decimals is None:
        return try_divide(total.cast(DOUBLE), count_col)
    return ratio_half_away(total, col(count_col), decimals)


def mean_charge(decimals: int | None = None) -> Column:
    return _ratio(col("revenue"), "charges", decimals)


def mean_billing_amount(decimals: int | None = None) -> Column:
    """Return the mean billing amount, including refunds."""
    return _ratio(col("billed"), "admissions", decimals)


def mean_stay(decimals: int | None = None) -> Column:
    return _ratio(col("stay_days"), "admissions", decimals)


def percent_of_admissions(measure: str, decimals: int | None = None) -> Column:
    return _ratio(col(measure) * 100, "admissions", decimals)
