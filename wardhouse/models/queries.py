"""Predefined model queries. Each takes a Spark session and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.analytics.totals import charges, measure_as_double
from wardhouse.models.expected_billing import with_expected_billing
from wardhouse.models.long_stay import LongStayModel
from wardhouse.sources.inputs import read_staged_admissions
from wardhouse.warehouse.star import Star


def long_stay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged admission's long-stay probability, using a model trained on the fact table."""
    scored_df = LongStayModel.fit(Star.of_folder(spark, data_dir)).score(
        read_staged_admissions(spark, data_dir)
    )
    return scored_df.select("source_row", "admission_id", "long_stay_probability")


def expected_billing_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and expected billing amount for each charge in the fact table."""
    predictions_df = with_expected_billing(charges(Star.of_folder(spark, data_dir)))
    return predictions_df.select(
        "admission_id", measure_as_double("billing_amount"), "expected_billing"
    )
