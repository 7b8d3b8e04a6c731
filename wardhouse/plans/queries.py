"""Entry points for the end-to-end jobs. Each takes a session and a data directory, and writes to scratch storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count_distinct, lit

from wardhouse.analytics.totals import measure_as_double, report, totals
from wardhouse.operators.summaries import union_all
from wardhouse.plans import dashboard
from wardhouse.plans.clean import clean
from wardhouse.plans.explore import explore
from wardhouse.plans.load import LoadResult, build, load
from wardhouse.plans.phases import run_phases
from wardhouse.plans.trace import trace
from wardhouse.schema import AUDIT_TABLE, FACT_TABLE
from wardhouse.sources.inputs import (
    LINES_TABLE,
    RAW_TABLE,
    STAGED_TABLE,
    read_table,
    read_staged_admissions,
    table_path,
)
from wardhouse.sources.outputs import OutputFolder
from wardhouse.sources.storage import materialize, new_scratch_dir, unique_name
from wardhouse.sources.table import COMMIT_COLUMN
from wardhouse.warehouse.load import Load
from wardhouse.warehouse.star import Star, Warehouse, create_scratch_warehouse

# Key columns and primary metric of each view.
_VIEW_METRICS = {
    "vw_monthly_admissions": (
        ("year", "quarter", "month", "month_name"),
        "avg_billing",
    ),
    "vw_top_hospitals": (("hospital_name",), "total_billing"),
    "vw_avg_los_by_condition": (("condition_name",), "avg_los"),
    "vw_abnormal_rate": (("condition_name", "provider_name"), "abnormal_pct"),
    "vw_billing_distribution": (
        ("provider_name", "condition_name", "billing_range"),
        "total_billing",
    ),
}


def _load_staged(warehouse: Warehouse, data_dir: str) -> LoadResult:
    return load(
        table_path(data_dir, STAGED_TABLE),
        warehouse,
        OutputFolder.scratch(warehouse.spark, "load"),
    )


def explore_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job on the raw extract and return its data quality issues by priority."""
    return explore(
        spark, table_path(data_dir, RAW_TABLE), OutputFolder.scratch(spark, "explore")
    ).issues


def clean_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the raw extract and return the clean table, even if it fails validation."""
    return clean(
        spark, table_path(data_dir, RAW_TABLE), OutputFolder.scratch(spark, "clean")
    ).rows.drop("source_row")


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged export into a copy of the stored warehouse and return the load summary."""
    return _load_staged(
        create_scratch_warehouse(spark, data_dir), data_dir
    ).summary.drop("detail")


def run_all_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explore, clean and load the raw extract, stopping at a failed check, and return each phase's status."""
    warehouse = Warehouse(spark, new_scratch_dir(spark, "warehouse"))
    return run_phases(
        table_path(data_dir, RAW_TABLE),
        warehouse,
        OutputFolder.scratch(spark, "phases"),
    ).statuses


def build_warehouse_from_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new star schema from the raw extract, quarantining invalid rows, and return the fact table."""
    warehouse = Warehouse(spark, new_scratch_dir(spark, "warehouse"))
    build(
        table_path(data_dir, RAW_TABLE), warehouse, OutputFolder.scratch(spark, "build")
    )
    return (
        warehouse.table(FACT_TABLE)
        .read()
        .withColumn("billing_amount", measure_as_double("billing_amount"))
    )


def reload_same_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged export twice and return both runs' audit rows with their actual inserted row counts."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    audit_table = warehouse.table(AUDIT_TABLE)

    def run_load(run_no: int) -> DataFrame:
        inserted_counts = _load_staged(warehouse, data_dir).summary.select(
            "table_name", "rows_inserted"
        )
        audit_df = (
            audit_table.history()
            .filter(col(COMMIT_COLUMN) == audit_table.last_commit())
            .withColumn("run_no", lit(run_no))
        )
        return audit_df.join(inserted_counts, "table_name")

    return (
        run_load(1)
        .union(run_load(2))
        .select(
            "run_no", "table_name", "load_id", "rows_loaded", "rows_inserted", "status"
        )
    )


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery from two interrupted loads and return fact totals per day and condition.

    The first attempt stops after loading the dimensions. The second also stages its facts but does not commit them.
    The third runs to completion.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    staged_df = read_staged_admissions(spark, data_dir)
    Load(warehouse, staged_df, STAGED_TABLE).extend_dimensions()

    second_attempt = Load(warehouse, staged_df, STAGED_TABLE)
    second_attempt.extend_dimensions()
    warehouse.table(FACT_TABLE).stage(second_attempt.new_facts())

    Load(warehouse, staged_df, STAGED_TABLE).run()
    group_cols = ("admission_date_id", "condition_name")
    totals_df = totals(
        warehouse.snapshot(), *group_cols, ids=count_distinct("admission_id")
    )
    return report(
        totals_df,
        *group_cols,
        admission_count="admissions",
        distinct_ids="ids",
        total_billing=measure_as_double("billed"),
    )


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all ten dashboard cards from the stored warehouse and return their metrics."""
    return dashboard.refresh(
        Star.of_folder(spark, data_dir), OutputFolder.scratch(spark, "dashboard")
    )


def serve_warehouse_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the five catalog views from a separate session, before and after loading the staged export."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    database = unique_name("warehouse").replace("-", "_")
    warehouse.register(database)
    reader_session = spark.newSession()

    def read_views(stage: str) -> DataFrame:
        view_dfs = [
            report(
                reader_session.table(f"{database}.{name}").withColumnRenamed(
                    "total_admissions", "admission_count"
                ),
                stage=lit(stage),
                view_name=lit(name),
                label=concat_ws("|", *key_cols),
                admission_count="admission_count",
                value=metric_col,
            )
            for name, (key_cols, metric_col) in _VIEW_METRICS.items()
        ]
        return materialize(union_all(view_dfs), stage, spark)

    before_df = read_views("before")
    _load_staged(warehouse, data_dir)
    return before_df.union(read_views("after"))


def trace_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV lines into a new warehouse and return each line's outcome and fact row, if any."""
    warehouse = Warehouse(spark, new_scratch_dir(spark, "warehouse"))
    return trace(
        read_table(spark, data_dir, LINES_TABLE),
        warehouse,
        OutputFolder.scratch(spark, "trace"),
    ).lines
