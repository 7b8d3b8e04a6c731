"""Standalone queries for the individual load steps. Each takes a Spark session and a data directory.

Queries that insert rows run against a scratch copy of the tables and never modify the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardhouse.operators.summaries import union_all
from wardhouse.schema import AUDIT_TABLE, CALENDAR_TABLE, DIMENSIONS, DOUBLE, FACT_TABLE
from wardhouse.sources.inputs import STAGED_TABLE, read_table, read_staged_admissions
from wardhouse.sources.jdbc import open_database
from wardhouse.sources.outputs import OutputFolder
from wardhouse.sources.storage import new_scratch_dir
from wardhouse.sources.table import COMMIT_COLUMN, Table
from wardhouse.warehouse import audit, dimensions, facts, integrity, monthly
from wardhouse.warehouse.load import Load
from wardhouse.warehouse.star import Star, create_scratch_warehouse

_CATEGORY_TABLES = tuple(dimension.table for dimension in DIMENSIONS)


def _with_is_new(table: Table) -> DataFrame:
    return (
        table.history()
        .withColumn("is_new", col(COMMIT_COLUMN) != table.commits()[0])
        .drop(COMMIT_COLUMN)
    )


def extend_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension after extending it to cover the staged export's full date range."""
    warehouse = create_scratch_warehouse(spark, data_dir, [CALENDAR_TABLE])
    dimensions.extend_calendar(
        warehouse,
        *read_staged_admissions(spark, data_dir).agg(*dimensions.day_span()).first()
    )
    return _with_is_new(warehouse.table(CALENDAR_TABLE))


def extend_category_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five category dimensions after inserting the staged export's new values."""
    warehouse = create_scratch_warehouse(spark, data_dir, _CATEGORY_TABLES)
    dimensions.extend_categories(warehouse, read_staged_admissions(spark, data_dir))
    dimension_dfs = (
        _with_is_new(warehouse.table(name)).select(lit(name), "*")
        for name in _CATEGORY_TABLES
    )
    return union_all(
        df.toDF("table_name", "member_id", "member_name", "is_new")
        for df in dimension_dfs
    )


def resolve_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each staged row's foreign keys against the current dimensions. Unresolved rows are also written as rejects."""
    resolved_df = facts.resolve_keys(
        read_staged_admissions(spark, data_dir), Star.of_folder(spark, data_dir)
    )
    facts.write_unresolved_rows(resolved_df, OutputFolder.scratch(spark, "unresolved"))
    return resolved_df.select(
        "source_row", "admission_id", *integrity.FOREIGN_KEYS, "reject_reason"
    )


def insert_new_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after inserting the staged export's new admissions."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, [*_CATEGORY_TABLES, FACT_TABLE]
    )
    load = Load(warehouse, read_staged_admissions(spark, data_dir), STAGED_TABLE)
    dimensions.extend_categories(warehouse, load.export)
    load.insert_facts()
    return _with_is_new(warehouse.table(FACT_TABLE)).withColumn(
        "billing_amount", col("billing_amount").cast(DOUBLE)
    )


def reconcile_staged_with_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify staged rows whose id already exists as unchanged, amended or a different admission."""
    return facts.reconcile(
        read_staged_admissions(spark, data_dir), read_table(spark, data_dir, FACT_TABLE)
    )


def post_load_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 16 checks that determine whether the warehouse is ready for the dashboard."""
    return integrity.validate_warehouse(
        Star.of_folder(spark, data_dir), OutputFolder.scratch(spark, "checks")
    ).results


def orphan_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows with no matching dimension row for each of the seven foreign keys."""
    return integrity.count_orphan_keys(Star.of_folder(spark, data_dir))


def audit_rerun_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source files in the audit trail, flagging reruns and row count changes."""
    return audit.detect_reruns(read_table(spark, data_dir, AUDIT_TABLE))


def partition_fact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by admission month and summarize each partition."""
    partitioned_df = monthly.write_monthly_partitions(
        Star.of_folder(spark, data_dir), OutputFolder.scratch(spark, "fact-by-month")
    )
    return monthly.summarize_partitions(partitioned_df)


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly summary of stored facts after applying the staged export, including late-arriving admissions."""
    summary = monthly.MonthlySummary(spark, new_scratch_dir(spark, "monthly-summary"))
    summary.refresh(
        Star.of_folder(spark, data_dir), read_staged_admissions(spark, data_dir)
    )
    return summary.read().withColumn("total_billing", col("total_billing").cast(DOUBLE))
