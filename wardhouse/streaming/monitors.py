"""Streaming jobs that maintain feed metrics incrementally. Late data always updates earlier results."""

from abc import abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, DecimalType

from wardhouse.cleaning import rules
from wardhouse.functions import admission
from wardhouse.functions.dates import date_to_year_month
from wardhouse.functions.keys import content_hash
from wardhouse.functions.numbers import null_to_false, ratio_half_away
from wardhouse.operators.summaries import record, min_max_filter
from wardhouse.schema import (
    DATE,
    DATE_FIELDS,
    DOUBLE,
    FIELD_TYPES,
    FIELDS,
    INT,
    LONG,
    TEXT,
    VISIT_KEY_FIELDS,
    columns,
)
from wardhouse.session import run_concurrently
from wardhouse.sources.storage import materialize
from wardhouse.sources.table import Table, newest
from wardhouse.streaming.feed import with_message_dedup_key, with_record_dedup_key
from wardhouse.streaming.job import StreamJob

_COUNT_AGGREGATE = (F.sum, LONG)


class Monitor(StreamJob):
    """Maintains an aggregate of the feed in a table. Each micro-batch upserts only the groups it affects.

    ``transform`` must produce the grouping ``keys``, the first of which is a time period, and each row's
    contribution to the ``measures``. Each measure has an aggregate function that merges any number of
    contributions, and a data type.
    """

    keys: Mapping[str, DataType]
    measures: Mapping[str, tuple[Callable[[str], Column], DataType]]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = columns(
            **self.keys, **{name: dtype for name, (_, dtype) in self.measures.items()}
        )
        self._totals = Table(
            spark, f"{path}/totals", schema, sort_by=schema.names[:1]
        ).create()
        self.table = Table(
            spark,
            f"{path}/figures",
            self.figures(self._totals.read()).schema.toNullable(),
        ).create()

    @abstractmethod
    def figures(self, totals_df: DataFrame) -> DataFrame:
        """Derive the published metrics from each group's aggregated measures."""

    def store(self, new_df: DataFrame, label: str) -> None:
        keys = list(self.keys)
        contributions_df = new_df.to(self._totals.schema)
        history_df = self._totals.without(label).filter(
            min_max_filter(contributions_df, keys[0])
        )
        previous_totals_df = newest(
            history_df.join(
                contributions_df.select(*keys).distinct(), keys, "left_semi"
            ),
            keys,
        )
        agg_exprs = [
            agg_fn(name).alias(name) for name, (agg_fn, _) in self.measures.items()
        ]
        totals_df = materialize(
            previous_totals_df.unionByName(contributions_df)
            .groupBy(*keys)
            .agg(*agg_exprs),
            "totals",
        )
        run_concurrently(
            self.spark,
            [
                lambda: self._totals.append_once(totals_df, label),
                lambda: self.table.append_once(self.figures(totals_df), label),
            ],
        )
        self.table.roll_up(keys)

    def current(self) -> DataFrame:
        return self.table.latest(list(self.keys))


def _indicator(condition: Column) -> Column:
    return null_to_false(condition).cast(LONG)


def _select_contributions(keyed_df: DataFrame, **contributions: Column) -> DataFrame:
    return keyed_df.select(
        "mark", "mark_day", *[expr.alias(name) for name, expr in contributions.items()]
    )


class MonthlyKpis(Monitor):
    """Computes the dashboard KPIs per admission month, counting each distinct record once.

    Billing is summed as a decimal because a sum of doubles depends on arrival order. Only extreme amounts that
    could overflow the decimal sum are summed as doubles.
    """

    keys = {"year_month": TEXT}
    measures = {
        **dict.fromkeys(
            ["admission_count", "abnormal_count", "stays", "stay_days"],
            _COUNT_AGGREGATE,
        ),
        "charged": (F.sum, DecimalType(38, 2)),
        "absurdly_charged": (F.sum, DOUBLE),
    }

    def transform(self, feed_df: DataFrame) -> DataFrame:
        records_df = with_record_dedup_key(feed_df.dropna(subset="date_of_admission"))
        charge = when(~admission.is_negative_billing(), col("billing_amount"))
        decimal_charge = charge.try_cast(DecimalType(24, 2))
        return _select_contributions(
            rules.round_billing(rules.normalize_text(records_df, ["test_results"])),
            year_month=date_to_year_month(col("date_of_admission")),
            admission_count=lit(1),
            abnormal_count=_indicator(admission.is_abnormal()),
            stays=_indicator(admission.stay_days().isNotNull()),
            stay_days=admission.stay_days(),
            charged=decimal_charge,
            absurdly_charged=when(decimal_charge.isNull(), charge),
        )

    def figures(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.select(
            "year_month",
            "admission_count",
            "abnormal_count",
            (
                zeroifnull(col("charged").cast(DOUBLE)) + zeroifnull("absurdly_charged")
            ).alias("total_billing"),
            ratio_half_away(col("stay_days"), col("stays"), 1).alias("avg_los"),
        )


class QualityMonitor(Monitor):
    """Computes data quality metrics per received date, including a severity level for null values."""

    keys = {"received_date": DATE}
    measures = {
        **dict.fromkeys(
            ["row_count", "null_cells", "bad_dates", "reversed_stays"], _COUNT_AGGREGATE
        ),
        **dict.fromkeys(["negative_billing", "low_billing"], _COUNT_AGGREGATE),
        "max_delay_days": (F.max, INT),
    }

    def transform(self, feed_df: DataFrame) -> DataFrame:
        received_date = col("received_at").cast(DATE)
        return _select_contributions(
            with_message_dedup_key(feed_df),
            received_date=received_date,
            row_count=lit(1),
            null_cells=admission.null_cells(),
            bad_dates=_indicator(~admission.all_not_null(DATE_FIELDS)),
            reversed_stays=_indicator(admission.is_reversed_stay()),
            negative_billing=_indicator(admission.is_negative_billing()),
            low_billing=_indicator(admission.is_low_billing()),
            max_delay_days=datediff(received_date, "discharge_date"),
        )

    def figures(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.withColumn(
            "null_severity",
            admission.null_severity(col("null_cells"), col("row_count")),
        )


class AmendmentMonitor(Monitor):
    """Tracks visits received in more than one version, with their first and latest versions.

    Each row is exploded into two, one with the record dedup key and one with the message dedup key. After
    deduplication, counting them gives both distinct counts, so the state per visit has a constant size.
    """

    _VERSION = columns(source_row=LONG, billing_amount=DOUBLE, test_results=TEXT)

    keys = {"date_of_admission": DATE} | {
        field: FIELD_TYPES[field] for field in VISIT_KEY_FIELDS
    }
    measures = {
        **dict.fromkeys(["version_count", "message_count"], _COUNT_AGGREGATE),
        "first": (F.min, _VERSION),
        "latest": (F.max, _VERSION),
    }

    def transform(self, feed_df: DataFrame) -> DataFrame:
        keyed_counts = array(
            record(version_count=1, message_count=0, mark=content_hash(FIELDS)),
            record(version_count=0, message_count=1, mark=content_hash(["source_row"])),
        )
        return feed_df.filter(admission.all_not_null(VISIT_KEY_FIELDS)).select(
            *VISIT_KEY_FIELDS,
            *[struct(*self._VERSION.names).alias(name) for name in ("first", "latest")],
            col("date_of_admission").alias("mark_day"),
            inline(keyed_counts),
        )

    def figures(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.filter(col("version_count") > 1).select(
            *VISIT_KEY_FIELDS,
            col("first.source_row").alias("first_source_row"),
            col("latest.source_row").alias("latest_source_row"),
            "version_count",
            "message_count",
            col("first.billing_amount").alias("first_billing"),
            col("latest.billing_amount").alias("latest_billing"),
            col("latest.test_results").alias("latest_test_results"),
        )
