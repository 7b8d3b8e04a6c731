"""Tests for frequency tables of categorical columns, including high-cardinality columns that contain free text."""

from pyspark.sql.functions import col

from tests.builders import admission, extract
from tests.support import as_tuples
from wardhouse.operators.summaries import value_counts
from wardhouse.profiling.columns import build_frequency_table


def test_percentages_include_nulls_and_ties_break_by_first_occurrence(spark):
    df = extract(
        spark,
        [
            admission(gender=gender)
            for gender in (None, None, None, "b", "Male", "a", "Male", None)
        ],
    )
    assert sorted(
        map(
            tuple,
            build_frequency_table(value_counts(df, ["gender", "medication"])).collect(),
        )
    ) == [
        ("gender", "Male", 2, 25.0, 1),
        ("gender", "a", 1, 12.5, 3),
        ("gender", "b", 1, 12.5, 2),
        ("medication", "Aspirin", 8, 100.0, 1),
    ]


def test_high_cardinality_column_is_ranked_across_partitions(spark):
    session, num_rows = spark.newSession(), 4000
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(num_rows).select(
        col("id").alias("source_row"), col("id").cast("string").alias("medication")
    )
    frequency_df = build_frequency_table(value_counts(df, ["medication"]))
    assert as_tuples(frequency_df, "position", "value") == [
        (n + 1, str(n)) for n in range(num_rows)
    ]
    assert len(frequency_df.inputFiles()) >= 4
