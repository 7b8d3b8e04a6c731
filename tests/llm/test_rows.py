"""Test that every row is assigned a unique key that preserves ID order."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, when

from tests.llm.corpus import make_partitioned_df
from tests.support import as_tuples
from wardhouse.llm.rows import wrap_with_key


def test_unique_non_null_ids_are_used_as_keys(spark):
    assert as_tuples(
        wrap_with_key(make_partitioned_df(spark, [(9,), (-4,)]), "doc_id"),
        "key",
        "row.doc_id",
    ) == [(-4, -4), (9, 9)]


def test_duplicate_and_null_ids_get_surrogate_keys_with_nulls_last(spark):
    keyed_df = wrap_with_key(
        make_partitioned_df(spark, [(None,), (9,), (9,), (-4,)]), "doc_id"
    )
    assert as_tuples(keyed_df, "key", "row.doc_id") == [
        (1, -4),
        (2, 9),
        (3, 9),
        (4, None),
    ]


def test_skewed_id_is_spread_across_partitions(spark):
    session, num_rows = spark.newSession(), 30_000
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", 30)
    doc_id = when(col("id") % 3 == 0, 7).otherwise(col("id"))
    keyed_df = wrap_with_key(
        session.range(num_rows, numPartitions=30).select(doc_id.alias("doc_id")),
        "doc_id",
    )
    assert as_tuples(keyed_df, "key") == [(key,) for key in range(1, num_rows + 1)]
    assert (
        keyed_df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]
        < num_rows / 10
    )
