"""Analytical views. Those in ``PUBLISHED_VIEWS`` are registered as temp views after every load."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, percentile, try_divide

from wardhouse.analytics.totals import (
    measure_as_double,
    mean_billing_amount,
    mean_charge,
    mean_stay,
    roll_up_totals,
    percent_of_admissions,
    report,
    totals,
)
from wardhouse.functions.dates import format_year_month
from wardhouse.operators.ordering import running_totals
from wardhouse.schema import DOUBLE
from wardhouse.warehouse.star import Star


def monthly_admissions(star: Star) -> DataFrame:
    """Return admission count, abnormal rate, billing, mean stay and pediatric count per admission month."""
    group_cols = ("year", "quarter", "month", "month_name")
    return report(
        totals(star, *group_cols),
        *group_cols,
        year_month=format_year_month(col("year"), col("month")),
        admission_count="admissions",
        abnormal_count="abnormal",
        abnormal_pct=percent_of_admissions("abnormal", 2),
        avg_billing=mean_billing_amount(2),
        total_billing=measure_as_double("revenue"),
        avg_los=mean_stay(1),
        pediatric_count="pediatric",
    ).orderBy("year", "month")


def summarize_hospitals(star: Star) -> DataFrame:
    """Return admission count, revenue, mean stay and distinct condition count per hospital, highest volume first."""
    hospital_condition_df = totals(
        star, "hospital_name", "condition_name", only_charges=True
    )
    return report(
        roll_up_totals(
            hospital_condition_df.groupBy("hospital_name"), conditions=count("*")
        ),
        "hospital_name",
        admission_count="admissions",
        total_billing=measure_as_double("revenue"),
        avg_billing=mean_charge(2),
        avg_los=mean_stay(1),
        abnormal_count="abnormal",
        conditions_treated="conditions",
    ).orderBy(desc("admission_count"), "hospital_name")


def stay_by_condition(star: Star) -> DataFrame:
    """Return length-of-stay statistics per condition. The exact median is computed from a frequency table."""
    duration_col = "stay_duration_days"
    condition_totals_df = roll_up_totals(
        totals(star, "condition_name", duration_col).groupBy("condition_name"),
        shortest=F.min(duration_col),
        longest=F.max(duration_col),
        median=percentile(duration_col, 0.5, col("admissions")),
    )
    return report(
        condition_totals_df,
        "condition_name",
        admission_count="admissions",
        avg_los=mean_stay(2),
        min_los="shortest",
        max_los="longest",
        median_los="median",
        long_stay_count="long_stays",
        long_stay_pct=percent_of_admissions("long_stays", 2),
    ).orderBy(desc("avg_los"), "condition_name")


def compute_abnormal_rate(star: Star) -> DataFrame:
    """Return the abnormal test result rate per condition and insurer."""
    group_cols = ("condition_name", "provider_name")
    return report(
        totals(star, *group_cols),
        *group_cols,
        total_admissions="admissions",
        abnormal_count="abnormal",
        abnormal_pct=percent_of_admissions("abnormal", 2),
    ).orderBy("condition_name", desc("abnormal_pct"))


def compute_billing_distribution(star: Star) -> DataFrame:
    """Return revenue statistics per insurer, condition and billing range."""
    group_cols = ("provider_name", "condition_name", "billing_range")
    return report(
        totals(star, *group_cols, only_charges=True),
        *group_cols,
        admission_count="admissions",
        total_billing=measure_as_double("revenue"),
        avg_billing=mean_charge(2),
        min_billing=measure_as_double("lowest_bill"),
        max_billing=measure_as_double("highest_bill"),
    ).orderBy(*group_cols)


def summarize_conditions(star: Star) -> DataFrame:
    """Return one row of unrounded summary metrics per condition."""
    return report(
        totals(star, "condition_name"),
        "condition_name",
        admission_count="admissions",
        avg_billing=mean_charge(),
        avg_los_days=mean_stay(),
        abnormal_rate_pct=percent_of_admissions("abnormal"),
        long_stay_count="long_stays",
    )


def _share_of_admissions() -> Column:
    """Return each row's percentage of all admissions.

    The window is unpartitioned, so use this only on small results with one row per category.
    """
    return col("admissions") * 100.0 / F.sum("admissions").over(Window.partitionBy())


def summarize_insurers(star: Star) -> DataFrame:
    """Return admission count, revenue and market share per insurer."""
    return report(
        totals(star, "provider_name"),
        "provider_name",
        admission_count="admissions",
        total_billing=measure_as_double("revenue"),
        avg_billing=mean_charge(),
        market_share_pct=_share_of_admissions(),
    )


def compute_age_distribution(star: Star) -> DataFrame:
    """Return admission count, share of admissions and mean billing per age group."""
    return report(
        totals(star, "age_group"),
        "age_group",
        admission_count="admissions",
        pct_of_total=_share_of_admissions(),
        avg_billing=mean_charge(),
        pediatric_count="pediatric",
    )


def rank_hospitals(star: Star) -> DataFrame:
    """Rank hospitals by revenue and compute the cumulative share of total revenue."""
    hospital_totals_df = totals(star, "hospital_name", only_charges=True)
    ranked_df = running_totals(
        hospital_totals_df.select("hospital_name", "admissions", "billed", "stay_days"),
        [desc("billed"), "hospital_name"],
        {"billing_rank": lit(1), "billed_so_far": col("billed")},
    )
    grand_total = ranked_df.agg(F.sum("billed").cast(DOUBLE)).scalar()
    return report(
        ranked_df,
        "hospital_name",
        "billing_rank",
        admission_count="admissions",
        total_billing=measure_as_double("billed"),
        avg_billing=mean_billing_amount(),
        avg_los_days=mean_stay(),
        cumulative_share_pct=try_divide(
            measure_as_double("billed_so_far") * 100, grand_total
        ),
    )


PUBLISHED_VIEWS = {
    "vw_monthly_admissions": monthly_admissions,
    "vw_top_hospitals": summarize_hospitals,
    "vw_avg_los_by_condition": stay_by_condition,
    "vw_abnormal_rate": compute_abnormal_rate,
    "vw_billing_distribution": compute_billing_distribution,
}


def publish(star: Star, view_name: str) -> DataFrame:
    """Create or replace the named temp view and return it from the session catalog."""
    view_df = PUBLISHED_VIEWS[view_name](star)
    view_df.createOrReplaceTempView(view_name)
    return view_df.sparkSession.table(view_name)


def publish_all_views(star: Star) -> None:
    for view_name in PUBLISHED_VIEWS:
        publish(star, view_name)
