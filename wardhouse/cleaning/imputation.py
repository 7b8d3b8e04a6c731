"""Impute missing numeric values with the median and missing categorical values with the mode."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, min_by, struct

from wardhouse.functions.text import concat_matching_names
from wardhouse.operators.quantiles import exact_quantiles
from wardhouse.operators.summaries import value_counts
from wardhouse.schema import CATEGORY_FIELDS, DOUBLE, FIELDS
from wardhouse.session import run_concurrently

# Names, dates and rooms identify an admission, so imputing them would produce incorrect data.
NUMERIC_FIELDS = ("age", "billing_amount")
IMPUTED_FIELDS = tuple(
    field for field in FIELDS if field in (*NUMERIC_FIELDS, *CATEGORY_FIELDS)
)


def _compute_medians(df: DataFrame) -> dict[str, float]:
    quantiles = exact_quantiles(df, dict.fromkeys(NUMERIC_FIELDS, [0.5]))
    return {
        field: median for field, (median,) in quantiles.items() if median is not None
    }


def _compute_modes(df: DataFrame) -> dict[str, str]:
    counts_df = value_counts(df, CATEGORY_FIELDS).filter(isnotnull("value"))
    mode_expr = min_by("value", struct(-col("value_count"), "first_position"))
    return dict(counts_df.groupBy("column_name").agg(mode_expr).collect())


def impute(df: DataFrame) -> DataFrame:
    """Fill nulls with the exact median in numeric columns and with the mode in categorical columns.

    ``imputed_fields`` lists the fields imputed in each row. An all-null column stays null.
    """
    medians, modes = run_concurrently(
        df.sparkSession, [lambda: _compute_medians(df), lambda: _compute_modes(df)]
    )
    fill_values = medians | modes
    fillable_fields = [field for field in IMPUTED_FIELDS if field in fill_values]
    return df.withColumns(
        {field: col(field).cast(DOUBLE) for field in NUMERIC_FIELDS}
    ).withColumns(
        {field: coalesce(field, lit(fill_values[field])) for field in fillable_fields}
        | {
            "imputed_fields": concat_matching_names(
                {field: isnull(field) for field in fillable_fields}
            )
        }
    )
