"""Row key and result column helpers shared by the operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    forall,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from wardhouse.operators.components import with_component
from wardhouse.operators.groups import join_groups
from wardhouse.operators.ordering import number_rows
from wardhouse.sources.storage import unique_name


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for UDFs: replace null with an empty string and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def all_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite component."""
    return coalesce(
        forall(vector, lambda component: F.abs(component) < float("inf")), lit(False)
    )


def wrap_with_key(rows: DataFrame, id_col: str) -> DataFrame:
    """Return ``(key, row)``: a unique bigint key that preserves id order, and the original row as a struct.

    The struct prevents name collisions with intermediate columns. Unique, non-null ids are used as keys directly.
    Otherwise the rows are numbered, null ids last, at the cost of one sorted copy. A sort can't split identical
    rows across partitions, so the source partition id breaks ties to keep heavily duplicated rows from causing skew.
    """
    wrapped = rows.select(
        col(id_col).cast("long").alias("key"), struct("*").alias("row")
    )
    if wrapped.agg(count("*") == count_distinct("key")).first()[0]:
        return wrapped
    sort_cols = [asc_nulls_last("key"), "content", "origin"]
    sortable = wrapped.withColumns(
        {"content": xxhash64(to_json("row")), "origin": spark_partition_id()}
    )
    return number_rows(sortable, sort_cols, "key").select("key", "row")


def with_struct_fields(
    rows: DataFrame, struct_col: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named struct fields as top-level columns, replacing existing columns with the same names."""
    tmp_col = unique_name("result")
    return (
        rows.withColumn(tmp_col, struct_col)
        .withColumns({name: col(tmp_col)[name] for name in names})
        .drop(tmp_col)
    )


def unwrap_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct from ``wrap_with_key`` and add ``results``, replacing columns with the same names."""
    original_cols = {
        name: col("row")[name] for name in rows.schema["row"].dataType.names
    }
    retained_cols = {
        name: column
        for name, column in original_cols.items()
        if name in results or name.lower() not in results
    }
    return rows.select(
        *[column.alias(name) for name, column in (retained_cols | results).items()]
    )


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``first_key`` and ``component_id``: the minimum ``node`` and ``node_id`` of each connected component.

    ``edges`` has the columns ``(a, b)``.
    """
    labelled = with_component(nodes, "node", edges)
    components = labelled.groupBy("component").agg(
        F.min("node").alias("first_key"),
        F.min("node_id").alias("component_id"),
        count("*").alias("group_size"),
    )
    return join_groups(labelled, components, ["component"], "node").drop(
        "component", "group_size"
    )
