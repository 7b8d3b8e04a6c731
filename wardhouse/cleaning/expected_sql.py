"""DuckDB SQL that computes the expected results of the cleaning queries."""

from wardhouse.domain import KNOWN_VALUES
from wardhouse.functions.expected_sql import (
    ALL_FIELDS,
    FEED_CTE,
    RAW_CTE,
    WHITESPACE_PATTERN,
    STAGED_CTE,
    round_cents_sql,
    render_for_each,
    to_sql_list,
    quantile_sql,
    strip,
    normalize_whitespace_sql,
    title,
    union_for_each,
)
from wardhouse.schema import CLEAN_TYPES, FIELDS, NAME_FIELDS, TEXT, TEXT_FIELDS

_PREFIX_PATTERN = rf"'(?i)^(Mr\.?|Mrs\.?|Ms\.?|Dr\.?|Miss){WHITESPACE_PATTERN}+'"
_SUFFIX_PATTERN = rf"'(?i){WHITESPACE_PATTERN}+(Jr\.?|Sr\.?|II|III|IV)\n?$'"
_CREDENTIAL_PATTERN = rf"'(?i){WHITESPACE_PATTERN}+(MD|DVM|PhD|Jr\.?|Sr\.?)\n?$'"

_DERIVED_COLUMN_SQL = {
    "is_billing_negative": "coalesce(billing_amount < 0, false)",
    "is_billing_low": "coalesce(abs(billing_amount) < 100, false)",
    "stay_duration_days": "(discharge_date - date_of_admission)::INT",
    "age_group": """CASE WHEN age BETWEEN 1 AND 17 THEN '13-17' WHEN age BETWEEN 18 AND 30 THEN '18-30'
        WHEN age BETWEEN 31 AND 45 THEN '31-45' WHEN age BETWEEN 46 AND 60 THEN '46-60'
        WHEN age BETWEEN 61 AND 75 THEN '61-75' WHEN age BETWEEN 76 AND 100 THEN '76-89' END""",
    "is_pediatric": "coalesce(age < 18, false)",
    "admission_month": "strftime(date_of_admission, '%Y-%m')",
    "admission_year": "year(date_of_admission)::INT",
    "admission_quarter": "quarter(date_of_admission)::INT",
    "abnormal_test_flag": "coalesce(test_results = 'Abnormal', false)",
    "negative_outcome_flag": "coalesce(test_results = 'Abnormal' AND billing_amount < 0, false)",
}


def row_rules_ctes(source: str) -> str:
    """Build CTEs that apply the row-level cleaning rules to ``source``.

    The final CTE, ``ruled``, keeps the original row in its ``delivered`` column.
    """
    return f"""
bare AS (
    SELECT * REPLACE (
        name.regexp_replace({_PREFIX_PATTERN}, '').regexp_replace({_SUFFIX_PATTERN}, '') AS name,
        doctor.regexp_replace({_PREFIX_PATTERN}, '').regexp_replace({_CREDENTIAL_PATTERN}, '') AS doctor,
        hospital.regexp_replace(',{WHITESPACE_PATTERN}*$', '').regexp_replace('(?i)^and{WHITESPACE_PATTERN}+', '')
            .regexp_replace('(?i){WHITESPACE_PATTERN}+and\\n?$', '').regexp_replace(',{WHITESPACE_PATTERN}*,', ',', 'g')
            .regexp_replace(',{WHITESPACE_PATTERN}*$', '') AS hospital),
        nullif(regexp_extract(name, {_PREFIX_PATTERN}, 1), '') AS name_prefix,
        nullif(regexp_extract(name, {_SUFFIX_PATTERN}, 1), '') AS name_suffix,
        nullif(regexp_extract(doctor, {_CREDENTIAL_PATTERN}, 1), '') AS doctor_title, {source} AS delivered
    FROM {source}
),
styled AS (SELECT * REPLACE ({render_for_each(NAME_FIELDS, title(strip("@")) + " AS @")}) FROM bare),
tidied AS (
    SELECT * REPLACE ({render_for_each(TEXT_FIELDS, normalize_whitespace_sql("@") + " AS @")}, {round_cents_sql("billing_amount")} AS billing_amount)
    FROM styled
),
ruled AS (
    SELECT *, if(discharge_date < date_of_admission, 'discharge_before_admission', NULL) AS date_quality_flag,
        {", ".join(f"{expr} AS {name}" for name, expr in _DERIVED_COLUMN_SQL.items())}
    FROM tidied
)"""


def banded(source: str, threshold_source: str) -> str:
    """Build CTEs ending in ``banded``, which buckets ``source`` using quantiles of ``threshold_source``."""
    charge_expr = "if(billing_amount >= 0, billing_amount, NULL)"
    return f"""
thresholds AS (
    SELECT {quantile_sql(charge_expr, 0.25)} AS q1, {quantile_sql(charge_expr, 0.5)} AS q2, {quantile_sql(charge_expr, 0.75)} AS q3,
        {quantile_sql("stay_duration_days", 0.75)} AS threshold_days
    FROM {threshold_source}
),
banded AS (
    SELECT *, CASE WHEN billing_amount <= cut.q1 THEN 'Low' WHEN billing_amount <= cut.q2 THEN 'Medium'
            WHEN billing_amount <= cut.q3 THEN 'High' WHEN billing_amount > cut.q3 THEN 'Very High'
        END AS billing_range,
        coalesce(stay_duration_days > cut.threshold_days, false) AS is_long_stay
    FROM (SELECT *, (SELECT thresholds FROM thresholds) AS cut FROM {source})
)"""


def _decimal_places_sql(amount: str) -> str:
    fraction_digits = (
        rf"length(regexp_extract({amount}::VARCHAR, '\.([0-9]*[1-9])', 1))"
    )
    return f"greatest({fraction_digits} - coalesce(try_cast(split_part({amount}::VARCHAR, 'e', 2) AS INT), 0), 1)"


def export_checks_sql(source: str) -> str:
    """Build a query returning ``check_name`` and ``observed`` for an export that matches the declared schema."""
    text_cols = [name for name, data_type in CLEAN_TYPES.items() if data_type == TEXT]
    critical_cols = (
        "name",
        "age",
        "gender",
        "date_of_admission",
        "discharge_date",
        "billing_amount",
        "stay_duration_days",
    )
    domain_checks = [
        f"count(DISTINCT {field}) FILTER ({field} NOT IN ({to_sql_list(values)})) AS V08_DOMAIN_{field}"
        for field, values in KNOWN_VALUES.items()
    ]
    return f"""
UNPIVOT (
    SELECT count(*) - count(DISTINCT ({", ".join(list(CLEAN_TYPES)[1:])})) AS V01_NO_EXACT_DUPES,
        count(*) - count(DISTINCT admission_id) AS V02_PK_UNIQUE,
        count(*) FILTER (admission_id <> previous_id + 1) AS V03_PK_SEQUENTIAL,
        2 * count(*) - count(date_of_admission) - count(discharge_date) AS V04_DATES_COMPLETE,
        count(*) FILTER (discharge_date < date_of_admission) AS V05_DATE_COHERENCE,
        count(*) FILTER (stay_duration_days < 1) AS V06_LOS_POSITIVE,
        count(*) FILTER (age < 0 OR age > 120) AS V07_AGE_RANGE, {", ".join(domain_checks)},
        count(*) FILTER ({_decimal_places_sql("billing_amount")} > 2) AS V09_BILLING_PRECISION,
        {render_for_each(text_cols, f"count(*) FILTER (@ <> {strip('@')})", " + ")} AS V10_NO_WHITESPACE,
        greatest(54000 - count(*), 0) AS V11_ROW_COUNT,
        count(*) FILTER (name <> {title("name")}) AS V12_NAME_TITLE_CASE,
        count(*) FILTER (hospital LIKE '%,') AS V13_HOSPITAL_NO_COMMA, 0::BIGINT AS V14_DERIVED_COLS_PRESENT,
        {render_for_each(critical_cols, "count(*) - count(@)", " + ")} AS V15_CRITICAL_NULLS, 0::BIGINT AS V16_DTYPES
    FROM (SELECT *, lag(admission_id::HUGEINT) OVER (ORDER BY source_row) AS previous_id FROM {source})
) ON COLUMNS(*) INTO NAME check_name VALUE observed"""


_DEDUPLICATED_CTES = f"""
{RAW_CTE},
kept AS (
    SELECT row_number() OVER (ORDER BY min(source_row)) AS admission_id, min(source_row) AS source_row,
        count(*) AS copies, {ALL_FIELDS}
    FROM raw GROUP BY {ALL_FIELDS}
)"""
_ALL_ROWS_WITH_CLAUSE = f"WITH {RAW_CTE}, {row_rules_ctes('raw')}"
CLEANED_CTES = (
    f"{_DEDUPLICATED_CTES}, {row_rules_ctes('kept')}, {banded('ruled', 'ruled')}"
)

DEDUP_AND_NUMBER = (
    f"WITH {_DEDUPLICATED_CTES} SELECT admission_id, source_row, copies FROM kept"
)

CLEAN_PATIENT_NAMES = f"{_ALL_ROWS_WITH_CLAUSE} SELECT source_row, name, name_prefix, name_suffix FROM ruled"

CLEAN_DOCTOR_NAMES = (
    f"{_ALL_ROWS_WITH_CLAUSE} SELECT source_row, doctor, doctor_title FROM ruled"
)

CLEAN_HOSPITAL_NAMES = f"""
{_ALL_ROWS_WITH_CLAUSE} SELECT source_row, hospital, hospital IS DISTINCT FROM delivered.hospital AS changed FROM ruled
"""

ROUND_AND_FLAG_BILLING = f"""
{_ALL_ROWS_WITH_CLAUSE} SELECT source_row, billing_amount, is_billing_negative, is_billing_low FROM ruled
"""

PARSE_AND_CHECK_DATES = f"""
{_ALL_ROWS_WITH_CLAUSE}
SELECT source_row, date_of_admission, discharge_date, stay_duration_days, date_quality_flag, admission_month,
    admission_year, admission_quarter
FROM ruled
"""

NORMALIZE_WHITESPACE = f"""
SELECT source_row, {render_for_each(TEXT_FIELDS, normalize_whitespace_sql("raw.@") + " AS @")},
    {render_for_each(TEXT_FIELDS, f"(raw.@ IS DISTINCT FROM {normalize_whitespace_sql('raw.@')})::INT", " + ")} AS changed_cells
FROM admissions_raw AS raw
"""

DERIVE_AGE_AND_OUTCOME = f"""
{_ALL_ROWS_WITH_CLAUSE} SELECT source_row, age_group, is_pediatric, abnormal_test_flag, negative_outcome_flag FROM ruled
"""

BILLING_QUARTILE_BANDS = (
    f"WITH {CLEANED_CTES} SELECT source_row, billing_amount, billing_range FROM banded"
)

FLAG_LONG_STAYS = f"WITH {CLEANED_CTES} SELECT source_row, stay_duration_days, cut.threshold_days, is_long_stay FROM banded"

_MEASURES_CTE_TEMPLATE = f"""
@_measures AS (
    SELECT source_row, {round_cents_sql("billing_amount")} AS billing_amount,
        {_DERIVED_COLUMN_SQL["stay_duration_days"]} AS stay_duration_days
    FROM @
)"""

FROZEN_THRESHOLD_BANDS = f"""
WITH {_DEDUPLICATED_CTES}, {FEED_CTE}, {render_for_each(["kept", "feed"], _MEASURES_CTE_TEMPLATE)}, {banded("feed_measures", "kept_measures")}
SELECT source_row, billing_amount, stay_duration_days, billing_range, is_long_stay FROM banded
"""

_IMPUTED_FIELDS = (
    "age",
    "gender",
    "blood_type",
    "medical_condition",
    "insurance_provider",
    "billing_amount",
    "admission_type",
    "medication",
    "test_results",
)
_MEDIAN_TEMPLATE = "@ := (SELECT median(@::DOUBLE) FROM raw)"
_MODE_TEMPLATE = "@ := (SELECT @ FROM raw WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, min(source_row) LIMIT 1)"
_FILL_VALUES_SQL = ", ".join(
    render_for_each([name], _MODE_TEMPLATE if name in TEXT_FIELDS else _MEDIAN_TEMPLATE)
    for name in _IMPUTED_FIELDS
)

IMPUTE_MISSING_VALUES = f"""
WITH {RAW_CTE}
SELECT source_row, {render_for_each(_IMPUTED_FIELDS, "coalesce(known.@, typical.@) AS @")},
    concat_ws(',', {render_for_each(_IMPUTED_FIELDS, "if(known.@ IS NULL AND typical.@ IS NOT NULL, '@', NULL)")}) AS imputed_fields
FROM (SELECT *, struct_pack({_FILL_VALUES_SQL}) AS typical FROM raw) AS known
"""

DOMAIN_VIOLATIONS = _ALL_ROWS_WITH_CLAUSE + "\nUNION ALL".join(
    f"""
SELECT '{field}' AS column_name, {field} AS value, count(*) AS row_count, min(source_row) AS first_source_row
FROM ruled WHERE {field} NOT IN ({to_sql_list(values)}) GROUP BY {field}"""
    for field, values in KNOWN_VALUES.items()
)

ROWS_AFFECTED_PER_RULE = f"""
WITH {CLEANED_CTES},
changes AS (
    SELECT {render_for_each(NAME_FIELDS, "count(*) FILTER (styled.@ <> delivered.@) AS @s")},
        {render_for_each(TEXT_FIELDS, f"count(*) FILTER (@ <> {normalize_whitespace_sql('@')})", " + ")} AS cells
    FROM styled
),
events AS (
    SELECT [
        ('R1_DEDUP', (SELECT count(*) FROM raw) - count(*)), ('R2_PK', count(*)),
        ('R3_NAME', (SELECT names FROM changes)), ('R3_PREFIX', count(name_prefix)), ('R3_SUFFIX', count(name_suffix)),
        ('R4_DOCTOR', (SELECT doctors FROM changes)), ('R4_TITLE', count(doctor_title)),
        ('R5_HOSPITAL', (SELECT hospitals FROM changes)), ('R6_BILLING', count(*)),
        ('R7_NEG_BILLING', count(*) FILTER (is_billing_negative)), ('R8_LOW_BILLING', count(*) FILTER (is_billing_low)),
        ('R9_DATE', count(*) - count(date_of_admission)), ('R9_DATE', count(*) - count(discharge_date)),
        ('R9_COHERENCE', count(*) FILTER (stay_duration_days < 0)), ('R10_WHITESPACE', (SELECT cells FROM changes)),
        ('D1_STAY', count(*)), ('D2_AGE_GROUP', count(*)), ('D3_PEDIATRIC', count(*) FILTER (is_pediatric)),
        ('D4_BILLING_RANGE', count(*)), ('D5_ADM_MONTH', count(*)), ('D6_ADM_YEAR', count(*)),
        ('D7_ADM_QUARTER', count(*)), ('D8_ABNORMAL', count(*) FILTER (abnormal_test_flag)),
        ('D9_LONG_STAY', count(*) FILTER (is_long_stay)), ('D10_NEG_OUTCOME', count(*) FILTER (negative_outcome_flag))
    ]::STRUCT(rule VARCHAR, rows_affected BIGINT)[] AS logged
    FROM banded
)
SELECT generate_subscripts(logged, 1)::INT AS position, unnest(logged, recursive := true) FROM events
"""

_QUALITY_CTE_TEMPLATE = f"""
@_quality AS (
    UNPIVOT (
        SELECT count(*) AS "Total rows", count(*) - count(DISTINCT ({ALL_FIELDS})) AS "Exact duplicates",
            if('@' = 'raw', 15, 32)::BIGINT AS "Total columns",
            greatest(max({_decimal_places_sql("billing_amount")}), 1) AS "Max billing decimal places",
            count(*) FILTER (name <> {title("name")}) AS "Names not Title Case",
            count(*) FILTER (hospital LIKE '%,') AS "Hospitals ending with comma",
            count(*) FILTER (billing_amount < 0) AS "Negative billing amounts",
            count(*) FILTER (abs(billing_amount) < 100) AS "Low billing (|<$100|)",
            count(*) FILTER (regexp_matches(doctor, '(?i){WHITESPACE_PATTERN}+(MD|DVM|PhD){WHITESPACE_PATTERN}*$'))
                AS "Doctors with embedded professional titles"
        FROM @
    ) ON COLUMNS(*) INTO NAME metric VALUE measured
)"""

QUALITY_BEFORE_AFTER = f"""
WITH {CLEANED_CTES}, {render_for_each(["raw", "ruled"], _QUALITY_CTE_TEMPLATE)}
SELECT metric, raw_quality.measured AS before_value, ruled_quality.measured AS after_value,
    CASE WHEN metric IN ('Exact duplicates', 'Max billing decimal places') THEN NULL
        WHEN metric LIKE '%billing%' THEN 0 ELSE after_value - before_value END AS delta
FROM raw_quality JOIN ruled_quality USING (metric)
"""

INVALID_RECORDS = f"""
WITH {CLEANED_CTES}
SELECT admission_id, source_row, billing_amount, date_of_admission, discharge_date,
    concat(if(billing_amount < 0, 'negative_billing;', ''), if(abs(billing_amount) < 100, 'low_billing;', ''),
        if(discharge_date < date_of_admission, 'date_incoherence;', '')) AS flag_reason
FROM ruled WHERE flag_reason <> ''
"""

VALIDATE_CLEAN_FILE = f"""
WITH {STAGED_CTE}
SELECT check_name, observed, if(observed = 0, 'PASS', 'FAIL') AS status FROM ({export_checks_sql("staged")})
"""

_STALE_VALUES_TEMPLATE = """
SELECT source_row, '@' AS column_name, staged.@::VARCHAR AS stored_value, expected.@::VARCHAR AS expected_value
FROM staged JOIN expected USING (source_row) WHERE stored_value IS DISTINCT FROM expected_value"""

DERIVED_COLUMN_CONSISTENCY = f"""
WITH {STAGED_CTE},
expected AS (SELECT source_row, {", ".join(f"{expr} AS {name}" for name, expr in _DERIVED_COLUMN_SQL.items())} FROM staged)
{union_for_each(_DERIVED_COLUMN_SQL, _STALE_VALUES_TEMPLATE)}
"""

APPEND_DELIVERIES = f"""
WITH {_DEDUPLICATED_CTES}, {FEED_CTE},
unseen AS (
    SELECT * FROM feed
    WHERE NOT EXISTS (FROM raw WHERE {render_for_each(FIELDS, "raw.@ IS NOT DISTINCT FROM feed.@", " AND ")})
    QUALIFY row_number() OVER (PARTITION BY {ALL_FIELDS} ORDER BY batch_no, source_row) = 1
),
{row_rules_ctes("unseen")}
SELECT (SELECT count(*) FROM kept) + row_number() OVER (ORDER BY batch_no, source_row) AS admission_id,
    batch_no, source_row, date_of_admission, hospital, billing_amount
FROM ruled
"""
