"""Register warehouse tables and views in the catalog so any session can query them by name.

Each commit is a partition of its table. Sessions fetch partitions from the catalog at query planning time, so
a load is visible as soon as its partitions are registered, without a refresh. The catalog stores views as SQL text.
The views below return the same rows as their DataFrame equivalents in ``analytics.views``.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from wardhouse.sources.storage import qualify_path
from wardhouse.sources.table import COMMIT_COLUMN, Table


def _rounded_average_sql(sum_expr: str, decimals: int) -> str:
    """Return SQL that divides an exact sum by the row count and rounds once, half away from zero."""
    scaled_avg = f"(abs(CAST({sum_expr} AS DECIMAL(24, 2))) * {2 * 10**decimals} + count(*)) DIV (2 * count(*))"
    return f"if({sum_expr} < 0, -1, 1) * ({scaled_avg}) / {10**decimals}"


_ABNORMAL_COUNT = "count_if(abnormal_test_flag)"
_TOTAL_BILLING = "sum(billing_amount)"
_TOTAL_STAY_DAYS = "sum(stay_duration_days)"
_CONDITION_JOIN = "{database}.fact_admissions JOIN {database}.dim_medical_condition USING (condition_id)"
_CONDITION_INSURER_JOIN = (
    _CONDITION_JOIN + " JOIN {database}.dim_insurance USING (insurance_id)"
)

VIEWS = {
    "vw_monthly_admissions": f"""
        SELECT year, quarter, month, month_name, format_string('%04d-%02d', year, month) AS year_month,
            count(*) AS admission_count, {_ABNORMAL_COUNT} AS abnormal_count,
            {_rounded_average_sql(f"100 * {_ABNORMAL_COUNT}", 2)} AS abnormal_pct, {_rounded_average_sql(_TOTAL_BILLING, 2)} AS avg_billing,
            double({_TOTAL_BILLING} FILTER (WHERE NOT is_billing_negative)) AS total_billing,
            {_rounded_average_sql(_TOTAL_STAY_DAYS, 1)} AS avg_los, count_if(is_pediatric) AS pediatric_count
        FROM {{database}}.fact_admissions JOIN {{database}}.dim_date ON admission_date_id = date_id
        GROUP BY year, quarter, month, month_name ORDER BY year, month""",
    "vw_top_hospitals": f"""
        SELECT hospital_name, count(*) AS admission_count, double({_TOTAL_BILLING}) AS total_billing,
            {_rounded_average_sql(_TOTAL_BILLING, 2)} AS avg_billing, {_rounded_average_sql(_TOTAL_STAY_DAYS, 1)} AS avg_los, {_ABNORMAL_COUNT} AS abnormal_count,
            count(DISTINCT condition_name) AS conditions_treated
        FROM {_CONDITION_JOIN} WHERE NOT is_billing_negative
        GROUP BY hospital_name ORDER BY admission_count DESC, hospital_name""",
    "vw_avg_los_by_condition": f"""
        SELECT condition_name, count(*) AS admission_count, {_rounded_average_sql(_TOTAL_STAY_DAYS, 2)} AS avg_los,
            min(stay_duration_days) AS min_los, max(stay_duration_days) AS max_los,
            median(stay_duration_days) AS median_los, count_if(is_long_stay) AS long_stay_count,
            {_rounded_average_sql("100 * count_if(is_long_stay)", 2)} AS long_stay_pct
        FROM {_CONDITION_JOIN} GROUP BY condition_name ORDER BY avg_los DESC, condition_name""",
    "vw_abnormal_rate": f"""
        SELECT condition_name, provider_name, count(*) AS total_admissions, {_ABNORMAL_COUNT} AS abnormal_count,
            {_rounded_average_sql(f"100 * {_ABNORMAL_COUNT}", 2)} AS abnormal_pct
        FROM {_CONDITION_INSURER_JOIN} GROUP BY condition_name, provider_name ORDER BY condition_name, abnormal_pct DESC""",
    "vw_billing_distribution": f"""
        SELECT provider_name, condition_name, billing_range, count(*) AS admission_count,
            double({_TOTAL_BILLING}) AS total_billing, {_rounded_average_sql(_TOTAL_BILLING, 2)} AS avg_billing,
            double(min(billing_amount)) AS min_billing, double(max(billing_amount)) AS max_billing
        FROM {_CONDITION_INSURER_JOIN} WHERE NOT is_billing_negative
        GROUP BY provider_name, condition_name, billing_range ORDER BY provider_name, condition_name, billing_range""",
}


class DatabaseConflictError(ValueError):
    """Raised when a catalog database already contains tables from another warehouse."""


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register(
    spark: SparkSession, database: str, location: str, tables: Mapping[str, Table]
) -> None:
    """Create the database at ``location`` and its tables if missing, recover partitions, and replace the views."""
    if not database.isidentifier():
        raise ValueError(f"{database!r} can't be the name of a database")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_sql_string_literal(qualify_path(spark, location))}"
    )
    for name, table in tables.items():
        # Qualify the path, since the catalog resolves relative paths against the database location.
        qualified_name = f"{database}.{name}"
        path = qualify_path(spark, table.create().path)
        if not spark.catalog.tableExists(qualified_name):
            spark.sql(
                f"CREATE TABLE {qualified_name} ({table.schema.toDDL()}, `{COMMIT_COLUMN}` STRING) USING parquet"
                f" PARTITIONED BY (`{COMMIT_COLUMN}`) LOCATION {_sql_string_literal(path)} COMMENT {_sql_string_literal(path)}"
            )
        elif (
            registered_path := spark.catalog.getTable(qualified_name).description
        ) != path:
            raise DatabaseConflictError(
                f"{qualified_name} is {registered_path or 'some other table'}, not {path}"
            )
        spark.catalog.recoverPartitions(qualified_name)
    for name, query in VIEWS.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{name} AS {query.format(database=database)}"
        )
