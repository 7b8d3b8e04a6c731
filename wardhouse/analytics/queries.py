"""Entry points for warehouse views, cards and analyses. Each takes a Spark session and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.analytics import care, views
from wardhouse.warehouse.star import Star


def view_monthly_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a temp view of monthly admissions, abnormal rate, billing, mean stay and pediatric count."""
    return views.publish(Star.of_folder(spark, data_dir), "vw_monthly_admissions")


def view_top_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a temp view of admissions, billing, mean stay and distinct condition count per hospital."""
    return views.publish(Star.of_folder(spark, data_dir), "vw_top_hospitals")


def view_stay_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a temp view of length of stay per condition, with the exact median and long-stay rate."""
    return views.publish(Star.of_folder(spark, data_dir), "vw_avg_los_by_condition")


def view_abnormal_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a temp view of the abnormal test result rate per condition and insurer."""
    return views.publish(Star.of_folder(spark, data_dir), "vw_abnormal_rate")


def view_billing_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a temp view of billing per insurer, condition and billing range."""
    return views.publish(Star.of_folder(spark, data_dir), "vw_billing_distribution")


def view_condition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admission count, mean billing, mean stay, abnormal rate and long-stay count per condition."""
    return views.summarize_conditions(Star.of_folder(spark, data_dir))


def view_insurance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admission count, revenue and market share per insurer."""
    return views.summarize_insurers(Star.of_folder(spark, data_dir))


def view_hospital_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hospitals by revenue, with cumulative share to show billing concentration."""
    return views.rank_hospitals(Star.of_folder(spark, data_dir))


def view_age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admission count, share of admissions and mean billing per age group."""
    return views.compute_age_distribution(Star.of_folder(spark, data_dir))


def top_doctors_per_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's top ten doctors by admission count, with their titles and revenue."""
    return care.rank_top_doctors(Star.of_folder(spark, data_dir))


def possible_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions that match an earlier admission on patient name, doctor and hospital."""
    return care.find_readmissions(Star.of_folder(spark, data_dir))


def daily_bed_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions, discharges and occupied beds per condition and day."""
    return care.compute_bed_census(Star.of_folder(spark, data_dir))
