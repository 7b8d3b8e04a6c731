"""Normalization rules for patient, doctor and hospital names.

Each pattern is applied once to the raw name, before any trimming. The result is then trimmed and
converted to title case; internal whitespace is handled by ``rules.normalize_text``.

Regex matching is the most expensive part of cleaning and few names match. Each rule therefore runs a cheap
pre-check on the first and last characters of a name, and only evaluates its patterns if a match is possible.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, regexp_replace, substring, when

from wardhouse.functions.text import (
    regex_alternation,
    regexp_extract_or_null,
    strip,
    title_case,
    without,
)

# Courtesy titles, generational suffixes and doctors' credentials. Matching is case-insensitive.
COURTESY_TITLES = ("Mr", "Mr.", "Mrs", "Mrs.", "Ms", "Ms.", "Dr", "Dr.", "Miss")
GENERATIONAL_SUFFIXES = ("Jr", "Jr.", "Sr", "Sr.", "II", "III", "IV")
CREDENTIALS = ("MD", "DVM", "PhD", "Jr", "Jr.", "Sr", "Sr.")

# Match at the end of the string or just before a trailing newline.
_END_ANCHOR = r"(?=\n?\z)"

COURTESY_PREFIX_PATTERN = rf"(?iU)\A({regex_alternation(COURTESY_TITLES)})\s+"
GENERATIONAL_SUFFIX_PATTERN = (
    rf"(?iU)\s({regex_alternation(GENERATIONAL_SUFFIXES)}){_END_ANCHOR}"
)
CREDENTIAL_SUFFIX_PATTERN = rf"(?iU)\s({regex_alternation(CREDENTIALS)}){_END_ANCHOR}"

# Formatting artifacts in hospital names.
TRAILING_COMMA_PATTERN = r"(?U),\s*\z"
DANGLING_AND_PATTERN = rf"(?iU)\Aand\s+|\sand{_END_ANCHOR}"
DOUBLE_COMMA_PATTERN = r"(?U),\s*,"


def _may_start_with(text: Column, *words: str) -> Column:
    return lower(substring(text, 1, 2)).isin(
        sorted({word[:2].lower() for word in words})
    )


def _may_end_with(text: Column, *words: str) -> Column:
    endings = {
        (word + line_feed)[-2:].lower() for word in words for line_feed in ("", "\n")
    }
    return lower(substring(text, -2, 2)).isin(sorted(endings))


def _normalize_name_column(
    rows: DataFrame, field: str, suspect: Column, bare: Column, **affix_exprs: Column
) -> DataFrame:
    """Replace the name with ``bare`` where ``suspect`` is true, trim and title-case it, and set ``<field>_changed``."""
    name = col(field)
    affix_columns = {
        column: when(suspect, expr) for column, expr in affix_exprs.items()
    }
    stripped_df = rows.withColumns(
        {
            "_delivered": name,
            field: strip(when(suspect, bare).otherwise(name)),
            **affix_columns,
        }
    )
    title_cased = title_case(name)
    is_changed = ~title_cased.eqNullSafe(col("_delivered"))
    return stripped_df.withColumns(
        {field: title_cased, f"{field}_changed": is_changed}
    ).drop("_delivered")


def _may_have_affix(name: Column) -> Column:
    return _may_start_with(name, *COURTESY_TITLES) | _may_end_with(
        name, *GENERATIONAL_SUFFIXES
    )


def strip_affixes(name: Column) -> Column:
    """Remove the courtesy title and generational suffix from a patient name, leaving the rest unchanged."""
    return when(
        _may_have_affix(name),
        without(name, COURTESY_PREFIX_PATTERN, GENERATIONAL_SUFFIX_PATTERN),
    ).otherwise(name)


def clean_patient_name(rows: DataFrame) -> DataFrame:
    """Normalize ``name``, moving its title to ``name_prefix`` and its suffix to ``name_suffix`` verbatim."""
    name = col("name")
    return _normalize_name_column(
        rows,
        "name",
        suspect=_may_have_affix(name),
        bare=without(name, COURTESY_PREFIX_PATTERN, GENERATIONAL_SUFFIX_PATTERN),
        name_prefix=regexp_extract_or_null(name, COURTESY_PREFIX_PATTERN),
        name_suffix=regexp_extract_or_null(name, GENERATIONAL_SUFFIX_PATTERN),
    )


def clean_doctor_name(rows: DataFrame) -> DataFrame:
    """Normalize ``doctor``, dropping any courtesy title and moving the credential to ``doctor_title``."""
    doctor = col("doctor")
    return _normalize_name_column(
        rows,
        "doctor",
        suspect=_may_start_with(doctor, *COURTESY_TITLES)
        | _may_end_with(doctor, *CREDENTIALS),
        bare=without(doctor, COURTESY_PREFIX_PATTERN, CREDENTIAL_SUFFIX_PATTERN),
        doctor_title=regexp_extract_or_null(doctor, CREDENTIAL_SUFFIX_PATTERN),
    )


def clean_hospital_name(rows: DataFrame) -> DataFrame:
    """Normalize ``hospital``, removing stray commas and a dangling 'and' so that it is a consistent grouping key."""
    hospital = col("hospital")
    has_stray_comma = hospital.contains(",") & hospital.rlike(
        f"{TRAILING_COMMA_PATTERN}|{DOUBLE_COMMA_PATTERN}"
    )
    cleaned_name = regexp_replace(
        without(hospital, TRAILING_COMMA_PATTERN, DANGLING_AND_PATTERN),
        DOUBLE_COMMA_PATTERN,
        ",",
    )
    return _normalize_name_column(
        rows,
        "hospital",
        suspect=has_stray_comma
        | _may_start_with(hospital, "and")
        | _may_end_with(hospital, "and"),
        bare=without(cleaned_name, TRAILING_COMMA_PATTERN),
    )
