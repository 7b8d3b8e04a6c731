"""Tests that validate approximations and models against exact computations and held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import admission, extract
from tests.support import as_tuples
from wardhouse.analytics.totals import charges
from wardhouse.functions.admission import stay_days
from wardhouse.models import expected_billing
from wardhouse.models.long_stay import LongStayModel
from wardhouse.models.queries import long_stay_model
from wardhouse.profiling import charts, queries, sketches
from wardhouse.schema import CONDITION, DOUBLE, FACT_TABLE, FIELDS, columns
from wardhouse.session import create_small_dataframe
from wardhouse.sources.inputs import read_raw_admissions, read_staged_admissions
from wardhouse.warehouse.star import Star

AMOUNT_DISTRIBUTIONS = {
    "long tail": lambda rng: rng.lognormal(10, 0.8, 20_000),
    "far outlier": lambda rng: np.append(rng.normal(0, 1, 20_000), [-3e5, 1e9]),
    "two values": lambda rng: np.array([-5.0, 7.0]),
}


@pytest.mark.parametrize("distribution", AMOUNT_DISTRIBUTIONS)
def test_density_approximates_exact_gaussian_kde(spark, distribution):
    values = AMOUNT_DISTRIBUTIONS[distribution](np.random.default_rng(1))
    df = create_small_dataframe(
        spark, [(value,) for value in [None, *values]], columns(billing_amount=DOUBLE)
    )
    points, amounts, estimate = np.array(as_tuples(charts.density(df))).T
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    exact = np.exp(-(((amounts[:, None] - values) / bandwidth) ** 2) / 2).mean(
        axis=1
    ) / (bandwidth * np.sqrt(2 * np.pi))
    assert points.tolist() == list(range(200))
    assert amounts == pytest.approx(np.linspace(values.min(), values.max(), 200))
    assert estimate.min() >= 0
    assert np.abs(estimate - exact).max() <= 0.002 * exact.max()


def test_constant_amounts_yield_empty_density_and_single_populated_bin(spark):
    df = extract(spark, [admission()] * 3)
    assert charts.density(df).isEmpty()
    assert [
        (row.bin, row.value_count)
        for row in charts.build_histogram(df).collect()
        if row.value_count
    ] == [(25, 3)]


def test_small_cardinalities_are_exact(spark, awkward_dir):
    raw_pdf = read_raw_admissions(spark, awkward_dir).toPandas()
    expected = sorted(
        (field, raw_pdf[field].count(), raw_pdf[field].nunique()) for field in FIELDS
    )
    assert as_tuples(queries.approx_cardinality(spark, awkward_dir)) == expected


def test_large_cardinality_estimate_is_accurate_and_ignores_duplicates(spark):
    df = spark.range(300_000).select(col("id").cast("string").alias("name"))
    (baseline,) = sketches.estimate_cardinality(df, ["name"]).collect()
    (duplicated,) = sketches.estimate_cardinality(
        df.union(df).repartition(3), ["name"]
    ).collect()
    assert baseline.approx_unique == pytest.approx(300_000, rel=0.03)
    assert (duplicated.value_count, duplicated.approx_unique) == (
        600_000,
        baseline.approx_unique,
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_approx_thresholds_are_within_rank_error_bound(spark, request, folder):
    folder = request.getfixturevalue(folder)
    pdf = (
        read_raw_admissions(spark, folder)
        .select("billing_amount", stay_days().alias("stay"))
        .toPandas()
    )
    estimates = queries.approx_thresholds(spark, folder).collect()
    assert [row.threshold_name for row in estimates] == [
        "billing_q1",
        "billing_median",
        "billing_q3",
        "stay_p75",
    ]
    for name, quantile, count, estimate in estimates:
        values = (
            pdf.stay.dropna()
            if name == "stay_p75"
            else pdf.billing_amount[pdf.billing_amount >= 0]
        )
        assert count == len(values)
        assert (values < estimate).sum() <= (quantile + 0.001) * count + 1
        assert (values <= estimate).sum() >= (quantile - 0.001) * count - 1


def assert_equals_least_squares(facts_df, **options) -> None:
    fitted = expected_billing.with_expected_billing(facts_df, **options).toPandas()
    dummies = pd.get_dummies(fitted[list(expected_billing.FACTORS)].astype(str))
    design = np.column_stack(
        [np.ones(len(fitted)), fitted.stay_duration_days, dummies]
    ).astype(float)
    amounts = fitted.billing_amount.astype(float)
    assert len(fitted) == facts_df.count()
    assert fitted.expected_billing.to_numpy() == pytest.approx(
        design @ np.linalg.lstsq(design, amounts)[0], rel=1e-8
    )


@pytest.mark.parametrize(
    ("folder", "changes"),
    [
        ("data_dir", {}),
        ("awkward_dir", {}),
        (
            "data_dir",
            {
                "insurance_id": "condition_id + 1",
                "stay_duration_days": "int(2 * admission_type_id)",
            },
        ),
    ],
    ids=["regular", "awkward", "collinear"],
)
def test_expected_billing_matches_least_squares_for_every_fact_row(
    spark, request, folder, changes
):
    facts_df = charges(Star.of_folder(spark, request.getfixturevalue(folder)))
    assert_equals_least_squares(
        facts_df.withColumns({name: F.expr(expr) for name, expr in changes.items()})
    )


@pytest.mark.parametrize("max_dense", [1000, 0], ids=["in memory", "in tables"])
def test_expected_billing_handles_many_factor_combinations(spark, max_dense):
    facts_df = spark.range(40_000, numPartitions=2).selectExpr(
        "pmod(xxhash64(id, 1), 300) AS condition_id",
        "pmod(xxhash64(id, 2), 3) AS admission_type_id",
        "pmod(xxhash64(id, 3), 40) AS insurance_id",
        "int(1 + pmod(xxhash64(id, 4), 9) + condition_id % 7) AS stay_duration_days",
        "9000 + 800 * stay_duration_days + condition_id * insurance_id + pmod(xxhash64(id), 999) AS billing_amount",
    )
    assert facts_df.select(*expected_billing.FACTORS).distinct().count() > 20_000
    assert_equals_least_squares(facts_df, max_dense=max_dense)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_long_stay_model_outperforms_per_condition_baseline_on_held_out_data(
    spark, data_dir
):
    star = Star.of_folder(spark, data_dir)
    facts_pdf = star.fact.join(
        star.table(CONDITION.table), CONDITION.key, "left"
    ).toPandas()
    held_out_df = read_staged_admissions(spark, data_dir).dropna(subset="is_long_stay")
    scored_pdf = held_out_df.join(
        long_stay_model(spark, data_dir), "source_row"
    ).toPandas()
    labels = scored_pdf.is_long_stay
    probabilities = scored_pdf.long_stay_probability
    rate_by_condition = facts_pdf.groupby(CONDITION.label).is_long_stay.mean()
    baseline = scored_pdf.medical_condition.map(rate_by_condition).fillna(
        facts_pdf.is_long_stay.mean()
    )
    assert (
        compute_roc_auc(probabilities, labels)
        >= compute_roc_auc(baseline, labels) + 0.03
    )
    assert ((probabilities - labels) ** 2).mean() < ((baseline - labels) ** 2).mean()


def test_long_stay_model_scores_null_and_unseen_values(spark, awkward_dir):
    model = LongStayModel.fit(Star.of_folder(spark, awkward_dir))
    rows = [
        admission(age=None, medical_condition=None),
        admission(age=2**31 - 1, medical_condition="Unheard Of"),
    ]
    null_prob, unseen_prob = (
        row.long_stay_probability for row in model.score(extract(spark, rows)).collect()
    )
    assert 0 < null_prob == unseen_prob < 1


def test_long_stay_model_fits_separate_effect_for_rare_condition(spark, awkward_dir):
    star = Star.of_folder(spark, awkward_dir)
    common, rare = star.table(CONDITION.table).dropna().take(2)
    facts_df = spark.range(200_000).selectExpr(
        "int(20 + id % 50) AS age",
        f"if(id < 60, {rare.condition_id}, {common.condition_id}) AS condition_id",
        "1 AS admission_type_id",
        "id < 60 OR hash(id) % 4 = 0 AS is_long_stay",
    )
    model = LongStayModel.fit(
        Star(lambda name: facts_df if name == FACT_TABLE else star.table(name))
    )
    admissions_df = extract(
        spark,
        [
            admission(medical_condition=member.condition_name)
            for member in (common, rare)
        ],
    )
    common_prob, rare_prob = (
        row.long_stay_probability for row in model.score(admissions_df).collect()
    )
    assert common_prob == pytest.approx(0.25, abs=0.01)
    assert rare_prob > 0.9
