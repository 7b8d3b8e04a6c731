"""Record-level profiling: duplicates, date consistency and name formatting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    when,
    zeroifnull,
)

from wardhouse.functions import text
from wardhouse.functions.admission import all_not_null, stay_days
from wardhouse.functions.numbers import percent_half_even, ratio_half_even
from wardhouse.operators.summaries import aggregate_rows, count_by_columns, record
from wardhouse.schema import DATE_FIELDS, FIELDS, LONG, NAME_FIELDS, VISIT_KEY_FIELDS

# Canonical spellings of titles and credentials. The cleaning job also accepts non-standard variants.
VALID_PREFIXES = ("Mr.", "Mrs.", "Ms.", "Dr.", "Miss")
VALID_SUFFIXES = ("MD", "DVM", "PhD", "Jr.", "Sr.")


def duplicates(rows: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return one row counting exact duplicates and visit-key duplicates (which include exact ones).

    ``extra_aggs`` are evaluated over the distinct visits and can use the four key columns and the ``rows`` count.
    """
    record_counts_df = count_by_columns(rows, FIELDS)
    visits_df = record_counts_df.groupBy(*VISIT_KEY_FIELDS).agg(
        F.sum("copies").alias("rows"), count("*").alias("records")
    )
    row_count = zeroifnull(F.sum("rows"))
    distinct_count = zeroifnull(F.sum("records"))
    return visits_df.agg(
        row_count.alias("row_count"),
        (row_count - distinct_count).alias("exact_duplicates"),
        percent_half_even(row_count - distinct_count, row_count).alias("exact_pct"),
        zeroifnull(F.sum(when(all_not_null(VISIT_KEY_FIELDS), col("rows") - 1))).alias(
            "suspicious_near_duplicates"
        ),
        distinct_count.alias("rows_after_dedup"),
        *[agg_expr.alias(name) for name, agg_expr in extra_aggs.items()],
    )


def _weighted_count_if(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col("count"))))


def summarize_dates(rows: DataFrame, **extra_sums: Column) -> DataFrame:
    """Return one row with null counts, ranges and consistency checks for both dates, plus length-of-stay statistics.

    Rows are pre-aggregated by date pair, so the two distinct counts run over pairs rather than all rows.
    ``extra_sums`` are additional expressions to sum over all rows in the same scan.
    """
    stay_length = stay_days()
    date_aggs = []
    for prefix, field in zip(("admission", "discharge"), DATE_FIELDS):
        date_aggs += [
            _weighted_count_if(isnull(field)).alias(f"{prefix}_nulls"),
            F.min(field).alias(f"{prefix}_min"),
            F.max(field).alias(f"{prefix}_max"),
            count_distinct(field).alias(f"{prefix}_days"),
        ]
    sum_aggs = [F.sum(expr).alias(name) for name, expr in extra_sums.items()]
    date_pairs_df = rows.groupBy(*DATE_FIELDS).agg(count("*").alias("count"), *sum_aggs)
    return date_pairs_df.agg(
        *date_aggs,
        _weighted_count_if(stay_length < 0).alias("reversed_stays"),
        _weighted_count_if(stay_length == 0).alias("zero_day_stays"),
        F.min(stay_length).alias("stay_min"),
        F.max(stay_length).alias("stay_max"),
        ratio_half_even(
            F.sum(stay_length * col("count")),
            _weighted_count_if(stay_length.isNotNull()),
        ).alias("stay_mean"),
        *[zeroifnull(F.sum(name)).alias(name) for name in extra_sums],
    )


def text_quality_stats(field: str, weight: Column | int = 1) -> Column:
    """Build the aggregate of ``text_quality`` metrics for one name column, weighting each row by ``weight``."""

    def count_if(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, weight)))

    def count_if_applicable(
        applicable_fields: tuple[str, ...], condition: Column
    ) -> Column:
        return (
            count_if(condition) if field in applicable_fields else lit(None).cast(LONG)
        )

    value = col(field)
    total = count_if(value.isNotNull())
    not_title_case = count_if(~text.is_title_case(value))
    return record(
        column_name=field,
        total=total,
        leading_trailing_spaces=count_if(text.has_surrounding_whitespace(value)),
        multiple_spaces=count_if(text.has_repeated_whitespace(value)),
        not_title_case=not_title_case,
        not_title_case_pct=zeroifnull(percent_half_even(not_title_case, total)),
        with_prefix=count_if_applicable(
            ("name", "doctor"),
            value.rlike(rf"(?U)\A\s*+{text.regex_alternation(VALID_PREFIXES)}(?!\S)"),
        ),
        with_suffix=count_if_applicable(
            ("doctor",),
            value.rlike(rf"(?U)(?<!\S){text.regex_alternation(VALID_SUFFIXES)}\s*+\z"),
        ),
        contains_comma=count_if_applicable(("hospital",), value.contains(",")),
        starts_with_and=count_if_applicable(("hospital",), value.startswith("and ")),
        ends_with_and=count_if_applicable(("hospital",), value.endswith(" and")),
        ends_with_comma=count_if_applicable(("hospital",), value.endswith(",")),
    )


def text_quality(rows: DataFrame) -> DataFrame:
    """Count casing, whitespace and formatting issues per name column. Metrics that don't apply are null."""
    return aggregate_rows(rows, map(text_quality_stats, NAME_FIELDS))
