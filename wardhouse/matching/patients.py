"""Patient entity resolution: assign a patient id to admissions that arrive without one."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    log2,
    lower,
    map_from_entries,
    mode,
    regexp_replace,
    size,
    sort_array,
    struct,
    upper,
    when,
    zeroifnull,
)

from wardhouse import domain
from wardhouse.cleaning.names import strip_affixes
from wardhouse.functions.text import strip
from wardhouse.matching import evidence
from wardhouse.matching.admissions import find_duplicate_entry_edges
from wardhouse.matching.hospitals import token_sort_key
from wardhouse.operators.bloom import bloom_prefilter
from wardhouse.operators.components import with_component
from wardhouse.operators.groups import (
    join_groups,
    link_by_any_match_key,
    with_group_stats,
    with_group_stats_single_shuffle,
)
from wardhouse.operators.spelling import link_by_one_deletion
from wardhouse.operators.summaries import record
from wardhouse.schema import DATE_FIELDS
from wardhouse.sources.storage import materialize


def _normalize_patient_fields(df: DataFrame) -> DataFrame:
    """Select and normalize the fields used for patient matching.

    Names are reduced to lowercase letters, and ``body`` is gender concatenated with blood type.
    """
    trimmed_df = df.withColumns(
        {
            field: strip(col(field))
            for field in ("name", "gender", "blood_type", "hospital")
        }
    )
    gender = upper("gender")
    blood_type = upper("blood_type")
    hospital = col("hospital")
    gender_code = when(gender.isin("F", "FEMALE"), "F").when(
        gender.isin("M", "MALE"), "M"
    )
    normalized_name = regexp_replace(lower(strip_affixes(col("name"))), r"\P{L}", "")
    visit_date = coalesce(*DATE_FIELDS)
    return trimmed_df.select(
        "source_row",
        visit_date.alias("day"),
        normalized_name.alias("name"),
        when(
            blood_type.isin(*domain.KNOWN_VALUES["blood_type"]),
            concat(gender_code, blood_type),
        ).alias("body"),
        when(
            col("age").between(*domain.VALID_AGE_RANGE), F.year(visit_date) - col("age")
        ).alias("birth_year"),
        when(hospital != "", token_sort_key(hospital)).alias("hospital"),
    )


def _with_admission_group(df: DataFrame) -> DataFrame:
    """Return the normalized fields with an ``admission`` group id. Each group gets its most frequent birth year."""
    clustered_df = with_component(
        _normalize_patient_fields(df),
        "source_row",
        find_duplicate_entry_edges(df),
        flag="is_repeated",
    )
    is_repeated = col("is_repeated")
    flagged_df = clustered_df.withColumn(
        "is_repeated",
        is_repeated | (count("*").over(Window.partitionBy("source_row")) > 1),
    )
    entries_df = materialize(
        flagged_df.withColumnRenamed("component", "admission"), "traits"
    )
    duplicates_df = entries_df.filter(is_repeated)
    admission_stats_df = duplicates_df.groupBy("admission").agg(
        mode("birth_year", deterministic=True).alias("agreed_year"),
        count("*").alias("group_size"),
    )
    joined_df = join_groups(
        duplicates_df,
        admission_stats_df,
        ["admission"],
        "source_row",
        "left",
        only=col("group_size") > 1,
    )
    reconciled_df = joined_df.withColumn(
        "birth_year", coalesce("agreed_year", "birth_year")
    )
    reconciled_entries_df = materialize(
        reconciled_df.select(*entries_df.columns), "entries"
    )
    return (
        entries_df.filter(~is_repeated).union(reconciled_entries_df).drop("is_repeated")
    )


def _with_name_frequency(entries_df: DataFrame) -> DataFrame:
    """Keep the entries with a non-empty name, and add ``name_id`` and the frequency level ``commonness``."""
    name_stats_df = with_group_stats_single_shuffle(
        entries_df.filter(col("name") != ""), ["name"], "source_row"
    )
    named_df = name_stats_df.withColumns(
        {"name_id": col("group_first"), "commonness": floor(log2("group_size"))}
    )
    return materialize(named_df, "named-entries")


def _with_name_aliases(named_df: DataFrame) -> DataFrame:
    """Append a copy of each entry for every more frequent name that differs from its own by one deletion."""
    distinct_names_df = named_df.filter(col("source_row") == col("name_id"))
    typo_pairs_df = link_by_one_deletion(
        distinct_names_df, distinct_names_df, "name", "name_id"
    )
    for side in ("a", "b"):
        name_stats = struct("group_size", "name_id", "commonness").alias(f"{side}_name")
        typo_pairs_df = typo_pairs_df.join(
            distinct_names_df.select(col("name_id").alias(side), name_stats), side
        )
    less_frequent = least("a_name", "b_name")
    more_frequent = greatest("a_name", "b_name")
    aliases_df = materialize(
        typo_pairs_df.select(
            less_frequent["name_id"].alias("name_id"), more_frequent.alias("meant")
        ),
        "aliases",
    )
    alias_cols = {field: col("meant")[field] for field in ("name_id", "commonness")}
    aliased_df = (
        bloom_prefilter(named_df, aliases_df, "name_id")
        .join(aliases_df, "name_id")
        .withColumns(alias_cols)
        .drop("meant")
    )
    return named_df.unionByName(materialize(aliased_df, "renamed-entries"))


def _find_same_name_edges(
    named_df: DataFrame, patterns_by_level: Mapping[int, list[evidence.Pattern]]
) -> DataFrame:
    match_keys = [
        when(
            col("commonness").isin(
                [
                    level
                    for level in patterns_by_level
                    if pattern in patterns_by_level[level]
                ]
            ),
            key,
        )
        for pattern in evidence.PATTERNS
        for key in evidence.blocking_keys(pattern)
    ]
    return link_by_any_match_key(named_df, ["name_id"], match_keys, "source_row")


def _map_birth_year_cohorts(years: Column) -> Column:
    """Map each birth year to its cohort's representative year. ``years`` must be ordered by descending frequency.

    A patient spans at most two adjacent years, so a year merges with a more frequent adjacent year that is unpaired.
    """

    def assign_cohort(acc: Column, year: Column) -> Column:
        def is_unpaired_neighbor(candidate: Column) -> Column:
            cohort_members = F.filter(
                acc, lambda member: member["cohort"] == candidate["cohort"]
            )
            return (F.abs(candidate["year"] - year) == 1) & (size(cohort_members) == 1)

        neighbor = get(F.filter(acc, is_unpaired_neighbor), 0)
        return array_append(
            acc, record(year=year, cohort=coalesce(neighbor["year"], year))
        )

    return map_from_entries(
        aggregate(
            years, array().cast("array<struct<year: int, cohort: int>>"), assign_cohort
        )
    )


def _with_cohort(clustered_df: DataFrame) -> DataFrame:
    """Split each ``component`` into birth-year cohorts. Rows with a null year join the most frequent year's cohort."""
    year_counts_df = clustered_df.groupBy("component", "birth_year").count()
    year_sort_key = when(
        isnotnull("birth_year"), record(rarity=-col("count"), year=col("birth_year"))
    )
    components_df = year_counts_df.groupBy("component").agg(
        F.sum("count").alias("group_size"),
        sort_array(collect_list(year_sort_key))["year"].alias("years"),
    )
    cohorts_df = components_df.withColumn(
        "cohorts", _map_birth_year_cohorts(col("years"))
    )
    joined_df = join_groups(
        clustered_df,
        cohorts_df,
        ["component"],
        "source_row",
        "left",
        only=size("years") > 1,
    )
    return joined_df.withColumn(
        "cohort", zeroifnull(col("cohorts")[coalesce("birth_year", get("years", 0))])
    )


def resolve_patient_ids(df: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Return each row's ``patient_id`` (the patient's first ``source_row``) and the patient's row count.

    Rows are linked if they are entries of the same admission, or if their names match up to one deleted letter
    and enough other fields agree to reach the given ``confidence``. Links are clustered transitively, and a cluster
    that spans more birth years than one patient can have is split. Entries of the same admission always stay
    together, and an unlinked row gets its own patient id.
    """
    entries_df = _with_admission_group(df)
    named_df = _with_name_frequency(entries_df)
    visits_df = named_df.select(
        "name_id", "commonness", "day", *evidence.COMPARISON_FIELDS
    )
    patterns_by_level = evidence.find_sufficient_patterns(visits_df, confidence)
    duplicate_edges_df = entries_df.filter(
        col("source_row") != col("admission")
    ).select("source_row", "admission")
    edges_df = _find_same_name_edges(
        _with_name_aliases(named_df), patterns_by_level
    ).union(duplicate_edges_df)
    clustered_df = materialize(
        with_component(
            entries_df.select("source_row", "birth_year"), "source_row", edges_df
        ),
        "linked",
    )
    patients_df = _with_cohort(clustered_df).select("source_row", "component", "cohort")
    return with_group_stats(patients_df, ["component", "cohort"], "source_row").select(
        "source_row",
        col("group_first").alias("patient_id"),
        col("group_size").alias("patient_rows"),
    )
