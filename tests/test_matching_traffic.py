"""Tests that matching shuffles each row about once, not once per key or character. All names are synthetic."""

import random
from string import ascii_lowercase
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from tests.builders import admission, extract
from wardhouse.matching import admissions, evidence
from wardhouse.operators.spelling import link_by_one_deletion
from wardhouse.schema import INT, LONG, TEXT, columns
from wardhouse.session import create_small_dataframe
from wardhouse.sources.storage import materialize


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def stored(df: DataFrame) -> DataFrame:
    return materialize(df.repartition(4), "rows")


def count_shuffled_rows(executed_df: DataFrame) -> int:
    total = 0
    stack = [executed_df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total


def test_unmatched_deletion_variants_are_not_shuffled(session):
    rng = random.Random(1)
    names = ["".join(rng.choices(ascii_lowercase, k=30)) for _ in range(1000)]
    df = stored(
        create_small_dataframe(
            session, enumerate([*names, names[7][1:]]), columns(id=LONG, name=TEXT)
        )
    )
    edges_df = link_by_one_deletion(df, df, "name", "id")
    assert edges_df.collect() == [(7, 1000)]
    assert 1000 < count_shuffled_rows(edges_df) < 6000


def test_duplicate_entry_detection_shuffles_each_admission_once(session):
    rows = [admission(doctor=f"Doctor {n // 2}", room_number=n) for n in range(1000)]
    edges_df = admissions.find_duplicate_entry_edges(stored(extract(session, rows)))
    assert sorted(edges_df.collect()) == [
        (first_row + 1, first_row) for first_row in range(1, 1000, 2)
    ]
    assert count_shuffled_rows(edges_df) == 1000


def test_agreement_pattern_counting_shuffles_each_visit_once(session):
    schema = columns(
        name_id=LONG, commonness=LONG, day=INT, body=TEXT, birth_year=INT, hospital=LONG
    )
    visits_df = stored(
        create_small_dataframe(
            session, [(n // 2, 1, n, "FA+", 1980, n) for n in range(1000)], schema
        )
    )
    with mock.patch.object(
        evidence, "_by_commonness", wraps=evidence._by_commonness
    ) as by_commonness_spy:
        counts = evidence.count_agreement_patterns(visits_df)
    assert counts[1] == pytest.approx(
        [500 * (pattern == ("body", "birth_year")) for pattern in evidence.PATTERNS]
    )
    assert 1000 <= count_shuffled_rows(*by_commonness_spy.call_args.args) < 2000
