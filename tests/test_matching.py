"""Tests for near-duplicate clustering and for patient identity resolution against synthetic ground truth."""

import math
import random
from collections import Counter, namedtuple
from datetime import date, timedelta
from itertools import accumulate, combinations

import pytest

from tests.builders import admission, extract
from tests.support import as_tuples, group_by_label
from wardhouse.domain import KNOWN_VALUES
from wardhouse.matching import admissions, evidence, hospitals, patients
from wardhouse.schema import INT, LONG, TEXT, columns
from wardhouse.session import create_small_dataframe

PLACEHOLDER_NAME = "Unknown Person"
VISITS_SCHEMA = columns(
    name_id=LONG, commonness=LONG, day=INT, body=TEXT, birth_year=INT, hospital=LONG
)
Visit = namedtuple("Visit", VISITS_SCHEMA.names)


def test_near_duplicates_cluster_transitively_and_nulls_do_not_match(spark):
    chain = [
        admission(name=f"Name {n // 2}", billing_amount=float((n + 1) // 2))
        for n in range(400)
    ]
    random.Random(1).shuffle(chain)
    rows_with_nulls = [admission(name=None, room_number=None)] * 2 + [
        admission(name="Name 1", doctor=None)
    ] * 2
    clusters_df = admissions.find_duplicate_clusters(
        extract(spark, rows_with_nulls + chain).repartition(6)
    )
    assert as_tuples(clusters_df) == [
        (source_row, 5, 400) for source_row in range(5, 405)
    ]


def test_spelling_variants_resolve_transitively_to_master_name(spark):
    variants = [
        "clinic, VESK tarn",
        "Clinic Vesk Tar",
        "Tar Clinic Vesk",
        "Tar Clinc Vesk",
    ]
    cluster = ["Tarn and Vesk Clinic"] * 2 + variants
    df = extract(
        spark,
        [
            admission(hospital=name)
            for name in [*cluster, "Torn Vesk Clinic", "and, and", None]
        ],
    )
    actual = {
        row.hospital: row[2:] for row in hospitals.build_master_list(df).collect()
    }
    assert actual == dict.fromkeys(cluster, (cluster[0], 5, 6)) | {
        "Torn Vesk Clinic": ("Torn Vesk Clinic", 1, 1)
    }


def test_agreement_pattern_counts_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(2)
    years = [None, *range(1980, 1986)]
    levels = (1, 30)
    visits = [
        Visit(
            name_id,
            levels[name_id % 2],
            day,
            rng.choice(["FA+", "MO-", None]),
            rng.choice(years),
            rng.randrange(3),
        )
        for name_id in range(6)
        for day in range(25)
    ]
    expected = Counter()
    for a, b in combinations(visits, 2):
        birth_years_agree = (
            a.birth_year and b.birth_year and abs(a.birth_year - b.birth_year) <= 1
        )
        agreements = (
            a.body and a.body == b.body,
            birth_years_agree,
            a.hospital == b.hospital,
        )
        pattern = tuple(
            field
            for field, agrees in zip(evidence.COMPARISON_FIELDS, agreements)
            if agrees
        )
        expected[a.commonness, pattern] += a.name_id == b.name_id
    visits_df = create_small_dataframe(spark, visits + visits[::7], VISITS_SCHEMA)
    counts = evidence.count_agreement_patterns(visits_df)
    for level in levels:
        assert counts[level] == pytest.approx(
            [expected[level, pattern] for pattern in evidence.PATTERNS]
        )


def add_name_noise(rng: random.Random, name: str) -> str:
    if name != PLACEHOLDER_NAME and rng.random() < 0.08:
        drop_index = rng.randrange(len(name))
        name = name[:drop_index] + name[drop_index + 1 :]
    return rng.choice(["{}", "{}", "Mrs. {}", " {} jr"]).format(
        "".join(rng.choice([c, c.upper()]) for c in name)
    )


def generate_labelled_visits(
    rng: random.Random, num_people: int, name_skew: float
) -> list[tuple[int, dict]]:
    """Return (person ID, visit) pairs. Many people share a name, and one in ten has the placeholder name."""
    names = [
        " ".join("".join(rng.choices("aeioudklmnrstv", k=6)) for _ in range(2))
        for _ in range(num_people)
    ]
    cum_weights = list(
        accumulate(rank**-name_skew for rank in range(1, num_people + 1))
    )
    visits = []
    for person_id in range(num_people):
        name = (
            PLACEHOLDER_NAME
            if person_id % 10 == 0
            else rng.choices(names, cum_weights=cum_weights)[0]
        )
        demographics = {
            field: rng.choice(KNOWN_VALUES[field]) for field in ("gender", "blood_type")
        }
        birth_date = date(1935, 1, 1) + timedelta(days=rng.randrange(25_000))
        primary_hospital = rng.randrange(200)
        for _ in range(1 if name == PLACEHOLDER_NAME else rng.choice([1, 1, 2, 3, 5])):
            admission_date = date(2020, 1, 1) + timedelta(days=rng.randrange(1800))
            visit = admission(
                **demographics,
                name=add_name_noise(rng, name),
                age=int((admission_date - birth_date).days / 365.25),
                date_of_admission=str(admission_date),
                hospital=f"Ward {primary_hospital if rng.random() < 0.7 else rng.randrange(200)}"
                + rng.choice(["", ","]),
                billing_amount=rng.uniform(100, 50_000),
            )
            visits.append(
                (
                    person_id,
                    visit
                    | {
                        field: None
                        for field in ("age", "gender")
                        if rng.random() < 0.01
                    },
                )
            )
    rng.shuffle(visits)
    return visits


def count_intra_cluster_pairs(labels) -> int:
    return sum(math.comb(size, 2) for size in Counter(labels).values())


@pytest.mark.parametrize(
    ("name_skew", "recall"),
    [(0, 0.95), (1, 0.75)],
    ids=["even names", "heavy-tailed names"],
)
def test_patient_resolution_has_high_precision_and_recall(spark, name_skew, recall):
    true_ids, visits = zip(*generate_labelled_visits(random.Random(3), 3000, name_skew))
    resolved = as_tuples(patients.resolve_patient_ids(extract(spark, visits)))
    predicted_ids = [patient_id for _, patient_id, _ in resolved]
    true_positives = count_intra_cluster_pairs(
        zip(true_ids, predicted_ids, strict=True)
    )
    assert true_positives / count_intra_cluster_pairs(predicted_ids) > 0.98
    assert true_positives / count_intra_cluster_pairs(true_ids) > recall
    for cluster in group_by_label(row[:2] for row in resolved):
        assert {resolved[source_row - 1][1:] for source_row in cluster} == {
            (min(cluster), len(cluster))
        }


def test_rows_without_name_are_linked_only_within_same_admission(spark):
    rows = [
        admission(name=None),
        admission(name=" "),
        admission(name=None, billing_amount=5.0),
    ]
    assert as_tuples(patients.resolve_patient_ids(extract(spark, rows))) == [
        (1, 1, 2),
        (2, 1, 2),
        (3, 3, 1),
    ]


def test_same_name_patients_do_not_chain_and_misspelt_common_name_links_on_full_agreement(
    spark,
):
    def make_visit(n: int, **overrides) -> dict:
        return (
            admission(
                date_of_admission=str(date(2020, 3, 1) + timedelta(days=n % 28)),
                room_number=n,
            )
            | overrides
        )

    same_name = [
        make_visit(n, name="Ida Marr", age=30 + n, hospital=f"Hall {n}")
        for n in range(15)
    ]
    amended = [make_visit(20, name="Uno Fell", age=age) for age in (25, 52)]
    misspelt = [
        make_visit(n, name=name, hospital="Far Hall")
        for n, name in enumerate(["Jon Doe", "Jon De"], 30)
    ]
    other_hospital = [make_visit(40, name="Jn Doe", hospital="Near Hall")]
    background = [row for _, row in generate_labelled_visits(random.Random(4), 500, 0)]
    common_name = [
        row | {"name": "Jon Doe"}
        for _, row in generate_labelled_visits(random.Random(5), 300, 0)
    ]
    df = extract(
        spark,
        same_name + amended + misspelt + other_hospital + common_name + background,
    )
    predicted_ids = [
        patient_id for _, patient_id, _ in as_tuples(patients.resolve_patient_ids(df))
    ]
    assert max(Counter(predicted_ids[:15]).values()) <= 2
    assert predicted_ids[15:20] == [16, 16, 18, 18, 20]
