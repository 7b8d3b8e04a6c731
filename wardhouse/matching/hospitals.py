"""Build a hospital master list by clustering the spelling variants of hospital names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    count,
    sort_array,
    struct,
)

from wardhouse.functions.text import words
from wardhouse.operators.components import with_component
from wardhouse.operators.groups import join_groups, link_by_equal_keys
from wardhouse.operators.spelling import link_by_one_deletion
from wardhouse.sources.storage import materialize


def _tokenize_name(hospital: Column) -> Column:
    return array_remove(words(hospital), "and")


def token_sort_key(hospital: Column) -> Column:
    """Join a hospital name's sorted tokens into a match key that ignores case, punctuation and word order."""
    return array_join(sort_array(_tokenize_name(hospital)), " ")


def _distinct_spellings(df: DataFrame) -> DataFrame:
    """Return the distinct spellings with at least one token, using each one's first ``source_row`` as its id."""
    hospital = col("hospital")
    counts_df = df.groupBy("hospital").agg(
        count("*").alias("row_count"), F.min("source_row").alias("id")
    )
    spellings_df = counts_df.withColumns(
        {
            "plain": array_join(_tokenize_name(hospital), " "),
            "bag": token_sort_key(hospital),
        }
    )
    return materialize(spellings_df, "spellings").filter(col("plain") != "")


def build_master_list(df: DataFrame) -> DataFrame:
    """Map each spelling to the most frequent spelling of the same hospital.

    Two spellings match if they have the same tokens or differ by a single-character deletion.
    Matches are clustered transitively.
    """
    spellings_df = _distinct_spellings(df)
    normalized_df = spellings_df.groupBy("plain").agg(F.min("id").alias("id"))
    edges_df = link_by_equal_keys(spellings_df, ["bag"], "id").union(
        link_by_one_deletion(normalized_df, normalized_df, "plain", "id")
    )
    clustered_df = with_component(
        spellings_df.select("id", "hospital", "row_count"), "id", edges_df
    )
    master_names_df = clustered_df.groupBy("component").agg(
        F.min(struct(-col("row_count"), "hospital"))["hospital"].alias("master_name"),
        count("*").alias("group_size"),
        F.sum("row_count").alias("master_row_count"),
    )
    return join_groups(clustered_df, master_names_df, ["component"], "id").select(
        "hospital",
        "row_count",
        "master_name",
        col("group_size").alias("spelling_count"),
        "master_row_count",
    )
