"""Post-load warehouse checks for completeness, key integrity and readable dashboard views."""

import logging
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from wardhouse.analytics.totals import mean_charge, totals, with_summaries
from wardhouse.analytics.views import PUBLISHED_VIEWS
from wardhouse.checks import FAIL, PASS, CheckResult, CheckReport, publish_checks
from wardhouse.domain import VolumeExpectations
from wardhouse.operators.summaries import count_duplicates, union_all
from wardhouse.schema import (
    CALENDAR_TABLE,
    CONDITION,
    DATE_KEYS,
    DIMENSIONS,
    DOUBLE,
    FACT_TABLE,
    INSURER,
    STAR_SCHEMAS,
    TEXT,
    columns,
)
from wardhouse.session import create_small_dataframe, run_concurrently
from wardhouse.sources.outputs import OutputFolder
from wardhouse.sources.storage import scratch_scope
from wardhouse.warehouse.star import Star

logger = logging.getLogger(__name__)

# Maps each foreign key in the fact table to the table it references. A table's primary key is its first column.
FOREIGN_KEYS = dict.fromkeys(DATE_KEYS, CALENDAR_TABLE) | {
    dimension.key: dimension.table for dimension in DIMENSIONS
}

# These pre-aggregations cover all checks except duplicate ids and the hospital view, which each scan the fact table once.
_GROUPINGS = (
    (CONDITION.key, "stay_duration_days"),
    (CONDITION.key, INSURER.key, "billing_range", "is_billing_negative"),
    ("admission_date_id",),
)


def _collect_metrics(star: Star) -> dict[str, float | None]:
    """Collect table row counts, the count of facts with a known condition, the admission date span and the mean charge."""
    grand_totals_df = totals(star)
    daily_totals_df = totals(star, "full_date")
    metric_dfs = {
        **{table: star.table(table).agg(count("*")) for table in STAR_SCHEMAS},
        FACT_TABLE: grand_totals_df.select("admissions"),
        "with_condition": totals(star, CONDITION.label).agg(
            zeroifnull(F.sum("admissions"))
        ),
        "day_span": daily_totals_df.agg(
            datediff(F.max("full_date"), F.min("full_date"))
        ),
        "mean_billing": grand_totals_df.select(mean_charge(2)),
    }
    labeled_dfs = (
        df.select(lit(name), "*").toDF("name", "value")
        for name, df in metric_dfs.items()
    )
    return dict(union_all(labeled_dfs).collect())


def _count_view_rows(star: Star, name: str) -> int | None:
    try:
        return PUBLISHED_VIEWS[name](star).count()
    except (PySparkException, Py4JJavaError):
        logger.exception("view %s can't be read", name)
        return None


def run_post_load_checks(
    star: Star, expectations: VolumeExpectations = VolumeExpectations()
) -> list[CheckResult]:
    """Run the 16 post-load checks. A metric that cannot be computed is null and fails its check."""
    with scratch_scope(star.fact.sparkSession):
        star = with_summaries(star, *_GROUPINGS)
        metrics, duplicate_count, *view_row_counts = run_concurrently(
            star.fact.sparkSession,
            [
                partial(_collect_metrics, star),
                lambda: count_duplicates(star.fact, ["admission_id"]).first()[0],
                *[partial(_count_view_rows, star, name) for name in PUBLISHED_VIEWS],
            ],
        )
    orphan_count = metrics[FACT_TABLE] - metrics["with_condition"]
    mean_billing = metrics["mean_billing"]
    return [
        CheckResult(
            "V1_FACT_COUNT",
            metrics[FACT_TABLE],
            metrics[FACT_TABLE] >= expectations.min_admissions,
        ),
        *[
            CheckResult(
                f"V2_{table.upper()}", metrics[table], metrics[table] >= min_rows
            )
            for table, min_rows in expectations.min_dimension_rows.items()
        ],
        CheckResult("V3_FK_INTEGRITY", orphan_count, orphan_count == 0),
        CheckResult(
            "V4_DATE_RANGE", metrics["day_span"], metrics["day_span"] is not None
        ),
        CheckResult("V5_NO_DUP_PK", duplicate_count, duplicate_count == 0),
        *[
            CheckResult(f"V6_{name.upper()}", row_count, bool(row_count))
            for name, row_count in zip(PUBLISHED_VIEWS, view_row_counts)
        ],
        CheckResult(
            "V7_BILLING_SANITY",
            mean_billing,
            mean_billing is not None and mean_billing > expectations.min_mean_billing,
        ),
    ]


def validate_warehouse(
    star: Star,
    outputs: OutputFolder,
    expectations: VolumeExpectations = VolumeExpectations(),
) -> CheckReport:
    """Run the checks, publish their results and report which failed."""
    return publish_checks(
        outputs, "post_load_checks", run_post_load_checks(star, expectations), DOUBLE
    )


def count_orphan_keys(star: Star) -> DataFrame:
    """Count fact rows with no matching dimension row, per foreign key. Ids are aggregated before the anti join."""
    referenced_ids_df = (
        star.fact.select(
            "admission_id", posexplode(array(*FOREIGN_KEYS)).alias("key_no", "id")
        )
        .groupBy("key_no", "id")
        .agg(count("*").alias("facts"), F.min("admission_id").alias("first_fact"))
        .withColumn("key_column", lit(list(FOREIGN_KEYS))[col("key_no")])
    )
    dimension_ids_df = union_all(
        star.table(table).select(
            lit(key).alias("key_column"), col(STAR_SCHEMAS[table].names[0]).alias("id")
        )
        for key, table in FOREIGN_KEYS.items()
    )
    foreign_keys_df = create_small_dataframe(
        star.fact.sparkSession,
        FOREIGN_KEYS.items(),
        columns(key_column=TEXT, table_name=TEXT),
    )
    return (
        union_all(
            [
                foreign_keys_df,
                referenced_ids_df.join(
                    dimension_ids_df, ["key_column", "id"], "left_anti"
                ),
            ]
        )
        .groupBy("key_column")
        .agg(
            F.max("table_name").alias("table_name"),
            zeroifnull(F.sum("facts")).alias("orphan_rows"),
            count("facts").alias("orphan_ids"),
            F.min("first_fact").alias("first_admission_id"),
            when(count("facts") == 0, PASS).otherwise(FAIL).alias("status"),
        )
    )
