"""Dashboard job: compute all ten cards from one warehouse snapshot and publish them together."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from wardhouse.analytics import cards
from wardhouse.analytics.totals import with_summaries
from wardhouse.operators.summaries import union_all
from wardhouse.schema import ADMISSION_TYPE, CONDITION, DOUBLE, INSURER
from wardhouse.sources.outputs import OutputFolder
from wardhouse.sources.storage import scratch_scope
from wardhouse.warehouse.star import Star

# These groupings cover every card except top hospitals, which needs a second scan of the fact table.
GROUPINGS = (
    (ADMISSION_TYPE.key, "age_group"),
    (CONDITION.key, "stay_duration_days"),
    (CONDITION.key, INSURER.key, "is_billing_negative"),
    ("admission_date_id",),
)


def _long_to_points(
    df: DataFrame, label_col: str, value_col: str, series_col: str | None = None
) -> DataFrame:
    """Convert a long-format DataFrame (one value per row) to chart points."""
    series = col(series_col) if series_col else lit("")
    return df.select(
        col(label_col).alias("label"),
        series.alias("series"),
        col(value_col).cast(DOUBLE).alias("value"),
    )


def _wide_to_points(
    df: DataFrame, label_col: str, series_names: Mapping[str, str]
) -> DataFrame:
    """Unpivot a wide-format DataFrame (one column per series) to chart points, dropping null values."""
    renamed_df = df.select(
        col(label_col).alias("label"),
        *[col(column).alias(name) for column, name in series_names.items()]
    )
    return renamed_df.unpivot("label", None, "series", "value").filter(
        isnotnull("value")
    )


def card_points(star: Star) -> DataFrame:
    """Return every dashboard data point as a row of ``card``, ``label``, ``series`` and ``value``."""
    stay_series = {"avg_los": "avg_los", "median_los": "median_los"}
    charts = {
        "monthly_volume": _long_to_points(
            cards.monthly_volume(star), "year_month", "admission_count"
        ),
        "top_hospitals": _long_to_points(
            cards.top_hospitals(star), "hospital_name", "total_billing"
        ),
        "billing_by_insurer": _long_to_points(
            cards.billing_by_insurer(star),
            "provider_name",
            "avg_billing",
            "condition_name",
        ),
        "stay_by_condition": _wide_to_points(
            cards.stay_by_condition(star), "condition_name", stay_series
        ),
        "abnormal_pivot": _wide_to_points(
            cards.abnormal_pivot(star), "condition_name", cards.PIVOT_INSURERS
        ),
        "age_by_admission_type": _long_to_points(
            cards.age_by_admission_type(star),
            "age_group",
            "admission_count",
            "admission_type_name",
        ),
    }
    empty_labels = {"label": lit(""), "series": lit("")}
    kpis_df = (
        cards.kpis(star).unpivot([], None, "card", "value").withColumns(empty_labels)
    )
    points_df = union_all(
        [kpis_df, *[df.withColumn("card", lit(card)) for card, df in charts.items()]]
    )
    return points_df.select("card", "label", "series", "value")


def refresh(star: Star, outputs: OutputFolder) -> DataFrame:
    """Publish ``cards``, partitioned by card. All ten cards replace the previous refresh together."""
    with scratch_scope(outputs.spark):
        return outputs.parquet(
            "cards",
            card_points(with_summaries(star, *GROUPINGS)),
            partition_by=["card"],
        )
