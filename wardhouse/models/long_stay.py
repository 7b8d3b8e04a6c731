"""Predict the probability of a long stay from features known at admission time."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from wardhouse.domain import VALID_AGE_RANGE
from wardhouse.schema import ADMISSION_TYPE, CONDITION, DOUBLE
from wardhouse.sources.storage import materialize, scratch_scope
from wardhouse.warehouse.star import Star

_DIMENSIONS = (CONDITION, ADMISSION_TYPE)

# Age is mean-centred and divided by this many years, so that its coefficients are on the same scale as the others.
_AGE_SCALE = 25


def _aggregate_training_rows(star: Star) -> DataFrame:
    """Count the fact rows per age, condition, admission type and label, as the weight column ``facts``."""
    label = col("is_long_stay").cast(DOUBLE).alias("label")
    training_df = star.fact.groupBy(
        "age", CONDITION.key, ADMISSION_TYPE.key, label
    ).agg(count("*").alias("facts"))
    for dimension in _DIMENSIONS:
        lookup_df = star.lookup(dimension.table).withColumnRenamed(
            dimension.label, dimension.field
        )
        training_df = training_df.join(lookup_df, dimension.key, "left")
    return materialize(training_df, "cases")


def _with_age_features(df: DataFrame, mean_age: float) -> DataFrame:
    """Add the scaled age and its square, imputing the mean for null or out-of-range ages."""
    scaled_age = when(
        col("age").between(*VALID_AGE_RANGE), (col("age") - mean_age) / _AGE_SCALE
    ).otherwise(0.0)
    return df.withColumns(
        {"age_term": scaled_age, "age_square": scaled_age * scaled_age}
    )


def _build_regression_pipeline(fact_count: int) -> Pipeline:
    """Build the pipeline. Its L2 penalty, weighted as one fact, shrinks rare categories towards the average.

    Unseen categories get the average.
    """
    categorical_cols = [dimension.field for dimension in _DIMENSIONS]
    index_cols, one_hot_cols = (
        [f"{field}_{suffix}" for field in categorical_cols]
        for suffix in ("number", "indicator")
    )
    stages = [
        StringIndexer(
            inputCols=categorical_cols,
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols, dropLast=False),
        VectorAssembler(
            inputCols=["age_term", "age_square", *one_hot_cols], outputCol="features"
        ),
        LogisticRegression(
            weightCol="facts", regParam=1 / fact_count, standardization=False, tol=1e-9
        ),
    ]
    return Pipeline(stages=stages)


@dataclass(frozen=True)
class LongStayModel:
    """A logistic regression on age and one-hot encoded condition and admission type.

    If the training data is empty or has a single class, no regression is fitted and every row scores ``base_rate``.
    """

    base_rate: float
    mean_age: float = 0.0
    regression: PipelineModel | None = None

    @classmethod
    def fit(cls, star: Star) -> "LongStayModel":
        """Fit the model with a single scan of the fact table.

        Facts with the same features and label are aggregated first. Training on these weighted rows gives the same
        model as training on the individual facts.
        """
        with scratch_scope(star.fact.sparkSession):
            training_df = _aggregate_training_rows(star)
            weighted_means = [
                try_divide(F.sum(col(col_name) * col("facts")), F.sum("facts"))
                for col_name in ("label", "age")
            ]
            fact_count, base_rate, mean_age = training_df.agg(
                F.sum("facts"), *weighted_means
            ).first()
            if base_rate in (None, 0, 1):
                return cls(base_rate or 0.0)
            return cls(
                base_rate,
                mean_age,
                _build_regression_pipeline(fact_count).fit(
                    _with_age_features(training_df, mean_age)
                ),
            )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a non-null ``long_stay_probability`` based on ``age``, ``medical_condition`` and ``admission_type``."""
        if self.regression is None:
            return df.withColumn("long_stay_probability", lit(self.base_rate))
        scored_df = self.regression.transform(_with_age_features(df, self.mean_age))
        return scored_df.select(
            *df.columns,
            vector_to_array("probability")[1].alias("long_stay_probability"),
        )
