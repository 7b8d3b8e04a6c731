"""Learn, without labels, which fields must agree for two same-name admissions to be the same patient.

This is the record linkage model of Fellegi and Sunter (1969), fitted by expectation maximisation. It needs
the number of pairs with each agreement pattern, which is computed without generating the pairs: n visits
that share some field values form n(n-1)/2 pairs that agree on at least those fields.

Names are stratified by frequency level (``commonness``), the floor of log2 of their row count. The more rows a
name has, the less likely two of them are the same patient, and the more fields must agree.
"""

from collections.abc import Mapping
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    inline,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from wardhouse.functions.admission import all_not_null
from wardhouse.operators.groups import split_by_group_size
from wardhouse.operators.summaries import record, union_all
from wardhouse.session import run_concurrently

COMPARISON_FIELDS = ("body", "birth_year", "hospital")

Pattern = tuple[str, ...]
PATTERNS = [
    pattern
    for size in range(len(COMPARISON_FIELDS) + 1)
    for pattern in combinations(COMPARISON_FIELDS, size)
]

_ITERATIONS = 200


def blocking_keys(pattern: Pattern) -> list[Column]:
    """Build blocking keys such that two rows share at least one if and only if they agree on ``pattern``.

    Keys are null if a field of the pattern is null. Ages are whole years, so a patient's derived birth year can be
    either of two adjacent years. Those always share a two-year bucket in one of two bucketings offset by a year.
    """
    if "birth_year" not in pattern:
        return [_key(pattern, lit(0))]
    return [
        _key(pattern, floor((col("birth_year") + offset) / 2) * 2 + offset)
        for offset in (0, 1)
    ]


def _key(pattern: Pattern, year_bucket: Column) -> Column:
    key_fields = {
        field: when(lit(field in pattern), col(field)) for field in COMPARISON_FIELDS
    } | {"birth_year": year_bucket.cast("long")}
    key = record(pattern=PATTERNS.index(pattern), **key_fields)
    return when(all_not_null(pattern), key) if pattern else key


def _count_agreeing_pairs(
    visits_df: DataFrame, patterns: list[Pattern], *group_cols: str
) -> DataFrame:
    """Count, per ``commonness`` and pattern, the pairs that agree on at least that pattern and on ``group_cols``."""
    signed_keys = [
        (pattern, key, 1) for pattern in patterns for key in blocking_keys(pattern)
    ]
    # Pairs with the same birth year match in both bucketings, so subtract them once to avoid double counting.
    signed_keys += [
        (pattern, _key(pattern, col("birth_year")), -1)
        for pattern in patterns
        if "birth_year" in pattern
    ]
    key_array = array(
        *[
            record(pattern=PATTERNS.index(pattern), key=key, sign=sign)
            for pattern, key, sign in signed_keys
        ]
    )
    block_size = col("count").cast("double")
    return (
        visits_df.select("commonness", *group_cols, inline(key_array))
        .filter(isnotnull("key"))
        .groupBy("commonness", *group_cols, "pattern", xxhash64("key"), "sign")
        .count()
        .groupBy("commonness", "pattern")
        .agg(F.sum(col("sign") * block_size * (block_size - 1) / 2))
    )


def _by_commonness(pairs: DataFrame) -> dict[int, np.ndarray]:
    """Collect the pair counts into one array per frequency level, indexed by pattern. There are at most 64 levels."""
    counts_by_level: dict[int, np.ndarray] = {}
    for level, pattern_index, count in pairs.collect():
        counts_by_level.setdefault(level, np.zeros(len(PATTERNS)))[
            pattern_index
        ] += count
    return counts_by_level


def count_agreement_patterns(visits_df: DataFrame) -> dict[int, np.ndarray]:
    """Count, per frequency level, the pairs of distinct same-name visits that agree on exactly each pattern."""
    # Each visit explodes into sixteen keys. Partitioning by name first avoids shuffling the exploded rows.
    split_dfs = split_by_group_size(
        visits_df.filter(col("commonness") > 0), ["name_id"]
    )
    cumulative_counts = _by_commonness(
        union_all(
            [
                _count_agreeing_pairs(split_df.distinct(), PATTERNS, "name_id")
                for split_df in split_dfs
            ]
        )
    )
    subset_matrix = np.array(
        [[set(pattern) <= set(other) for other in PATTERNS] for pattern in PATTERNS],
        dtype=float,
    )
    return {
        level: np.linalg.solve(subset_matrix, counts).clip(min=0)
        for level, counts in cumulative_counts.items()
    }


def _estimate_u_probabilities(visits_df: DataFrame) -> np.ndarray:
    """Estimate each field's u-probability: the chance that two random visits agree on it."""
    marginal_patterns = [(), *((field,) for field in COMPARISON_FIELDS)]
    counts = _by_commonness(
        _count_agreeing_pairs(
            visits_df.withColumn("commonness", lit(0)), marginal_patterns
        )
    )
    total_pairs, *agreeing_pairs = counts.get(0, np.zeros(len(PATTERNS)))[
        [PATTERNS.index(pattern) for pattern in marginal_patterns]
    ]
    return (np.array(agreeing_pairs) + 0.5) / (total_pairs + 1)


def _estimate_match_probabilities(
    counts: np.ndarray, u_probs: np.ndarray
) -> np.ndarray:
    """Estimate the posterior match probability per frequency level and pattern by expectation maximisation."""
    agreement_matrix = np.array(
        [[field in pattern for field in COMPARISON_FIELDS] for pattern in PATTERNS]
    )
    non_match_likelihood = np.where(agreement_matrix, u_probs, 1 - u_probs).prod(axis=1)
    m_probs = np.full(len(COMPARISON_FIELDS), 0.9)
    prior = np.full((len(counts), 1), 0.5)
    for _ in range(_ITERATIONS):
        joint_match_prob = prior * np.where(
            agreement_matrix, m_probs, 1 - m_probs
        ).prod(axis=1)
        posterior = joint_match_prob / (
            joint_match_prob + (1 - prior) * non_match_likelihood
        )
        expected_matches = counts * posterior
        prior = (expected_matches.sum(axis=1, keepdims=True) + 0.5) / (
            counts.sum(axis=1, keepdims=True) + 1
        )
        # Common names have quadratically many pairs, nearly all non-matches, and must not dominate the m-probabilities.
        weighted_matches = (expected_matches * prior).sum(axis=0)
        m_probs = np.maximum(
            (weighted_matches @ agreement_matrix + 0.9) / (weighted_matches.sum() + 1),
            u_probs,
        )
    return posterior


def find_sufficient_patterns(
    visits_df: DataFrame, confidence: float
) -> Mapping[int, list[Pattern]]:
    """Return, per frequency level, the minimal patterns with a match probability of at least ``confidence``.

    ``visits_df`` has ``name_id``, ``commonness`` and the comparison fields; duplicate rows count as one visit. A name
    alone is never sufficient, however rare. Single-row names form no pairs, so they use the next rarest level's patterns.
    """
    counts, u_probs = run_concurrently(
        visits_df.sparkSession,
        [
            lambda: count_agreement_patterns(visits_df),
            lambda: _estimate_u_probabilities(visits_df),
        ],
    )
    if not counts:
        return {}
    patterns_by_level = {}
    for level, match_probs in zip(
        counts, _estimate_match_probabilities(np.array(list(counts.values())), u_probs)
    ):
        candidates = [
            pattern
            for pattern, match_prob in zip(PATTERNS, match_probs)
            if pattern and match_prob >= confidence
        ]
        patterns_by_level[level] = [
            pattern
            for pattern in candidates
            if not any(set(other) < set(pattern) for other in candidates)
        ]
    return {0: patterns_by_level[min(patterns_by_level)]} | patterns_by_level
