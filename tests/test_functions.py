"""Tests that compare column expressions with their plain Python equivalents. The malformed names are synthetic."""

import math
import random
import re
import sys
import uuid
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, regexp_replace

from tests.builders import admission, extract
from tests.support import as_tuples, evaluate_expression
from wardhouse.cleaning import rules
from wardhouse.functions import dates, keys, numbers, text
from wardhouse.schema import DOUBLE, FIELDS, LONG, MONEY, TEXT, columns
from wardhouse.session import create_small_dataframe

TEXTS = st.lists(
    st.text("abZÉéøЖж3 '-.,\t\n\xa0 ", max_size=14), min_size=60, max_size=120
)
FAST_HYPOTHESIS_SETTINGS = settings(max_examples=6, deadline=None, database=None)


@FAST_HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_title_case_matches_python(spark, texts):
    assert evaluate_expression(spark, text.title_case(col("x")), texts, TEXT) == [
        value.title() for value in texts
    ]
    assert evaluate_expression(spark, text.is_title_case(col("x")), texts, TEXT) == [
        value == value.title() for value in texts
    ]


@FAST_HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_normalize_whitespace_matches_python_and_is_idempotent(spark, texts):
    expected = [re.sub(r"\s{2,}", " ", value.strip()) for value in texts]
    assert (
        evaluate_expression(
            spark, text.normalize_whitespace(col("x")), texts + expected, TEXT
        )
        == expected + expected
    )


def test_whitespace_chars_match_regex_whitespace_class(spark):
    characters = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    assert evaluate_expression(
        spark, regexp_replace("x", r"(?U)\S+", ""), [characters], TEXT
    ) == [text.WHITESPACE_CHARS]


def test_very_long_names_are_cleaned_without_truncation(spark):
    name = "mr. " + "o'dorn-vesk " * 20_000 + " " * 100_000 + "zed jr."
    (cleaned,) = rules.apply_row_rules(extract(spark, [admission(name=name)])).collect()
    assert cleaned.name == "O'Dorn-Vesk " * 20_000 + "Zed"
    assert (cleaned.name_prefix, cleaned.name_suffix) == ("mr.", "jr.")


@pytest.mark.parametrize(
    ("field", "shown", "cases"),
    [
        (
            "name",
            ["name", "name_prefix", "name_suffix"],
            {
                "mR. o'dorn-VESK iv": ("O'Dorn-Vesk", "mR.", "iv"),
                "MRS y": ("Y", "MRS", None),
                "Missy biv": ("Missy Biv", None, None),
                "Dr.No": ("Dr.No", None, None),
                "Mr. Jr.": ("Jr.", "Mr.", "Jr."),
                " Dr. Ada Jr ": ("Dr. Ada Jr", None, None),
                "\xa0 ": ("", None, None),
                None: (None, None, None),
            },
        ),
        (
            "doctor",
            ["doctor", "doctor_title"],
            {"DR ulmo VESK MD PhD": ("Ulmo Vesk Md", "PhD"), "MD": ("Md", None)},
        ),
        (
            "hospital",
            ["hospital"],
            {
                "and X, and": ("X",),
                "A,, B": ("A, B",),
                "and and X": ("And X",),
                "X and ": ("X And",),
                "Orland": ("Orland",),
            },
        ),
        (
            "age",
            ["age_group", "is_pediatric"],
            {
                0: (None, True),
                1: ("13-17", True),
                18: ("18-30", False),
                100: ("76-89", False),
                101: (None, False),
            },
        ),
        (
            "billing_amount",
            ["billing_amount", "is_billing_negative", "is_billing_low"],
            {
                0.125: (0.12, False, True),
                0.285: (0.28, False, True),
                -0.004: (0.0, False, True),
                99.996: (100.0, False, False),
                -50.0: (-50.0, True, True),
                math.nan: (None, False, False),
            },
        ),
    ],
)
def test_row_rules_on_edge_cases(spark, field, shown, cases):
    cleaned_df = rules.apply_row_rules(
        extract(spark, [admission(**{field: value}) for value in cases])
    )
    assert [row[1:] for row in as_tuples(cleaned_df, "source_row", *shown)] == list(
        cases.values()
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-1-05",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05 10:00",
        "2024",
        "0000-01-01",
        "",
        None,
    ]
    assert (
        evaluate_expression(
            spark, dates.parse_date(col("x")), ["2024-02-29", *invalid], TEXT
        )
        == [date(2024, 2, 29)] + [None] * 9
    )


def test_decimal_places_uses_shortest_representation(spark):
    rng = random.Random(1)
    values = [
        0.0,
        5.0,
        25539316.09,
        1.25e-7,
        3e10,
        -0.004,
        *(math.exp(rng.uniform(-10, 25)) for _ in range(500)),
    ]
    expected = [
        max(1, -Decimal(repr(value)).normalize().as_tuple().exponent)
        for value in values
    ]
    assert evaluate_expression(
        spark, numbers.decimal_places(col("x")), [*values, None], DOUBLE
    ) == [*expected, None]


def test_ratios_round_half_away_from_zero_without_double_rounding(spark):
    # The third ratio is 0.00499999999..., which a division to six decimal places would first round up to 0.005.
    cases = [
        ("0.01", 2),
        ("-0.01", 2),
        ("499999999.99", 10**11),
        ("2.01", 2),
        ("-0.01", 3),
        ("9999999999.99", 1),
    ]
    df = create_small_dataframe(
        spark,
        [(Decimal(total), n) for total, n in cases] + [(1, 0)],
        columns(total=MONEY, n=LONG),
    )
    expected = [
        float((Decimal(total) / n).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for total, n in cases
    ]
    ratios_df = df.select(numbers.ratio_half_away(col("total"), col("n"), 2))
    assert [row[0] for row in ratios_df.collect()] == [*expected, None]


def test_percentages_round_half_to_even(spark):
    numerators = list(range(200))
    expected = [
        float(round(Fraction(100 * numerator, 20_000), 2)) for numerator in numerators
    ]
    assert (
        evaluate_expression(
            spark, numbers.percent_half_even(col("x"), lit(20_000)), numerators, LONG
        )
        == expected
    )


def compute_content_keys(spark, rows) -> list[str]:
    keyed_df = extract(spark, rows).select(
        "source_row", keys.format_uuid(keys.content_hash(FIELDS))
    )
    return [key for _, key in as_tuples(keyed_df)]


def test_content_keys_distinguish_field_boundaries_nulls_and_empty_strings(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("abc", ""),
        ("abc", None),
        (None, "abc"),
        ("", None),
        (None, ""),
        ("1:a", "b"),
    ]
    actual = compute_content_keys(
        spark,
        [admission(doctor=doctor, hospital=hospital) for doctor, hospital in pairs],
    )
    assert len(set(actual)) == len(pairs)
    assert all(str(uuid.UUID(key)) == key for key in actual)


def test_content_keys_ignore_row_position_and_normalize_invalid_dates_and_negative_zero(
    spark,
):
    first = admission(discharge_date="pending", billing_amount=0.0)
    second = admission(discharge_date=None, billing_amount=-0.0)
    assert (
        compute_content_keys(spark, [first])
        == compute_content_keys(spark, [admission(), second])[1:]
    )
