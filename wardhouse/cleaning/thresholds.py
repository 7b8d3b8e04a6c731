"""Quantile thresholds for bucketing billing amounts and flagging long stays."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wardhouse import domain
from wardhouse.functions.admission import is_negative_billing
from wardhouse.functions.numbers import bucketize, null_to_false
from wardhouse.operators.quantiles import exact_quantiles
from wardhouse.schema import DOUBLE, TEXT, columns
from wardhouse.session import create_small_dataframe
from wardhouse.sources.table import Table

_STAY_QUANTILE = {"stay_duration_days": [domain.LONG_STAY_QUANTILE]}


class MissingThresholdsError(ValueError):
    """Raised when there are no billing amounts or no stay durations to compute thresholds from."""


class Thresholds(NamedTuple):
    """Quartiles of non-negative billing amounts and the 75th percentile of length of stay; ``None`` if there is no data."""

    billing_q1: float | None = None
    billing_median: float | None = None
    billing_q3: float | None = None
    stay_p75: float | None = None

    @classmethod
    def measure(cls, df: DataFrame) -> "Thresholds":
        """The exact thresholds of a table with ``billing_amount`` and ``stay_duration_days``."""
        charges_df = df.withColumn(
            "charge", when(~is_negative_billing(), col("billing_amount"))
        )
        quantiles = exact_quantiles(
            charges_df, {"charge": domain.QUARTILES, **_STAY_QUANTILE}
        )
        return cls(*quantiles["charge"], *quantiles["stay_duration_days"])

    @classmethod
    def measure_stays(cls, df: DataFrame) -> "Thresholds":
        """Compute only the long-stay threshold, which takes a single scan."""
        return cls(
            stay_p75=exact_quantiles(df, _STAY_QUANTILE)["stay_duration_days"][0]
        )

    @property
    def is_complete(self) -> bool:
        return None not in self

    def billing_range(self) -> Column:
        """Return the band of each billing amount. Upper bounds are inclusive."""
        if self.billing_q1 is None:
            return lit(None).cast(TEXT)
        upper_bounds = (self.billing_q1, self.billing_median, self.billing_q3, math.inf)
        return bucketize(col("billing_amount"), zip(domain.BILLING_BANDS, upper_bounds))

    def long_stay_days(self) -> Column:
        return lit(self.stay_p75).cast(DOUBLE)

    def is_long_stay(self) -> Column:
        return null_to_false(col("stay_duration_days") > self.long_stay_days())

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"billing_range": self.billing_range(), "is_long_stay": self.is_long_stay()}
        )


class FrozenThresholds:
    """Thresholds persisted on the initial load so that bands stay comparable across later loads."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(
            spark, path, columns(**dict.fromkeys(Thresholds._fields, DOUBLE))
        )

    def read(self) -> Thresholds:
        """Return the persisted thresholds. All values are ``None`` if nothing has been persisted yet."""
        return (
            Thresholds(*self._table.read().first())
            if self._table.commits()
            else Thresholds()
        )

    def freeze(self, df: DataFrame) -> Thresholds:
        """Return the persisted thresholds. If there are none, compute them from ``df`` and persist them if complete."""
        if not self._table.commits():
            if not (thresholds := Thresholds.measure(df)).is_complete:
                return thresholds
            self._table.append(
                create_small_dataframe(
                    self._table.spark, [thresholds], self._table.schema
                ),
                "first-load",
            )
        return self.read()
