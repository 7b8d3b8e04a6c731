"""Load audit log, with one row per load and table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, localtimestamp, struct

from wardhouse.schema import AUDIT_SCHEMA, AUDIT_TABLE, FACT_TABLE
from wardhouse.session import create_small_dataframe
from wardhouse.warehouse.dimensions import TableLoadResult
from wardhouse.warehouse.star import Warehouse

STATUS_OK = "OK"


def record_load(
    warehouse: Warehouse,
    results: Sequence[TableLoadResult],
    source_name: str,
    label: str,
) -> None:
    """Append audit rows for a completed load, once per label. ``rows_loaded`` counts attempted rows, new or not."""
    audit_table = warehouse.table(AUDIT_TABLE)
    last_id = audit_table.read().agg(F.max("load_id")).first()[0] or 0
    rows = [
        (
            load_id,
            None,
            source_name,
            result.table_name,
            result.rows_attempted,
            STATUS_OK,
            result.detail,
        )
        for load_id, result in enumerate(results, start=last_id + 1)
    ]
    audit_table.append_once(
        create_small_dataframe(warehouse.spark, rows, AUDIT_SCHEMA).withColumn(
            "loaded_at", localtimestamp()
        ),
        label,
    )


def detect_reruns(audit_df: DataFrame) -> DataFrame:
    """Return the number of fact loads per source file and whether the row count changed between them."""
    latest_load = F.max(struct("loaded_at", "load_id", "rows_loaded"))
    return (
        audit_df.filter(col("table_name") == FACT_TABLE)
        .groupBy("source_file")
        .agg(
            count("*").alias("load_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            latest_load["loaded_at"].alias("last_loaded_at"),
            latest_load["load_id"].alias("last_load_id"),
            latest_load["rows_loaded"].alias("last_rows_loaded"),
            (count("*") > 1).alias("is_rerun"),
            (F.min("rows_loaded") != F.max("rows_loaded")).alias("size_changed"),
        )
    )
