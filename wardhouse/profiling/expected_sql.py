"""DuckDB reference queries that compute the expected results of the exact (non-approximate) profiles."""

from wardhouse.domain import KNOWN_VALUES
from wardhouse.functions.expected_sql import (
    ALL_FIELDS,
    RAW_CTE,
    WHITESPACE_PATTERN,
    render_for_each,
    ratio_half_even_sql,
    to_sql_list,
    quantile_sql,
    strip,
    title,
    union_for_each,
)
from wardhouse.schema import (
    CATEGORY_FIELDS,
    DATE_FIELDS,
    FIELD_TYPES,
    FIELDS,
    NAME_FIELDS,
    NUMERIC_FIELDS,
    TEXT_FIELDS,
)

_ROW_COUNT = "(SELECT count(*) FROM raw)"

PROFILE_STRUCTURE = f"""
WITH {RAW_CTE}
SELECT unnest(range(1, 16))::INT AS position, unnest([{to_sql_list(FIELDS)}]) AS column_name,
    unnest([{to_sql_list(dtype.simpleString() for dtype in FIELD_TYPES.values())}]) AS data_type,
    {_ROW_COUNT} AS row_count, 15 AS column_count
"""

_NULL_COUNTS = f"""
SELECT '@' AS column_name, count(*) - count(@) AS null_count, {ratio_half_even_sql("100 * null_count", "count(*)")} AS null_pct
FROM raw"""

PROFILE_NULLS = f"WITH {RAW_CTE} {union_for_each(FIELDS, _NULL_COUNTS)}"

PROFILE_DUPLICATES = f"""
WITH {RAW_CTE},
visits AS (
    SELECT name, date_of_admission, doctor, hospital FROM raw
    WHERE name IS NOT NULL AND date_of_admission IS NOT NULL AND doctor IS NOT NULL AND hospital IS NOT NULL
)
SELECT count(*) AS row_count, count(*) - count(DISTINCT ({ALL_FIELDS})) AS exact_duplicates,
    {ratio_half_even_sql("100 * exact_duplicates", "row_count")} AS exact_pct,
    (SELECT count(*) - count(DISTINCT visits) FROM visits) AS suspicious_near_duplicates,
    row_count - exact_duplicates AS rows_after_dedup
FROM raw
"""

_NUMERIC_STATS = f"""
WITH figures AS (
    SELECT '@' AS column_name, count(@) AS value_count, avg(@) AS mean, stddev_samp(@) AS std,
        min(@)::DOUBLE AS min_value, {quantile_sql("@", 0.25)} AS q1, {quantile_sql("@", 0.5)} AS median,
        {quantile_sql("@", 0.75)} AS q3, max(@)::DOUBLE AS max_value
    FROM raw
),
fenced AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * iqr AS lower_fence, q3 + 1.5 * iqr AS upper_fence FROM figures),
counted AS (SELECT *, (SELECT count(*) FROM raw WHERE @ < lower_fence OR @ > upper_fence) AS outlier_count FROM fenced)
SELECT *, 100 * outlier_count / nullif(value_count, 0) AS outlier_pct,
    (SELECT count(*) FROM raw WHERE @ < 0) AS negative_values
FROM counted"""

PROFILE_NUMERIC = f"WITH {RAW_CTE} {union_for_each(NUMERIC_FIELDS, _NUMERIC_STATS)}"

_FREQUENCIES = """
SELECT '@' AS column_name, (row_number() OVER (ORDER BY count(*) DESC, min(source_row)))::INT AS position,
    @ AS value, count(*) AS value_count
FROM raw WHERE @ IS NOT NULL GROUP BY @"""

PROFILE_CATEGORIES = f"""
WITH {RAW_CTE}
SELECT column_name, value, value_count, {ratio_half_even_sql("100 * value_count", _ROW_COUNT)} AS pct, position
FROM ({union_for_each(CATEGORY_FIELDS, _FREQUENCIES)})
"""

TOP_VALUES = f"""
WITH {RAW_CTE}
SELECT * FROM ({union_for_each(["medical_condition", *NAME_FIELDS], _FREQUENCIES)}) WHERE position <= 15
"""

PROFILE_DATES = f"""
WITH {RAW_CTE},
stays AS (SELECT date_of_admission AS admission, discharge_date AS discharge, discharge - admission AS stay FROM raw)
SELECT {render_for_each(
        ["admission", "discharge"],
        "count(*) - count(@) AS @_nulls, min(@) AS @_min, max(@) AS @_max, count(DISTINCT @) AS @_days",
    )},
    count(*) FILTER (stay < 0) AS reversed_stays, count(*) FILTER (stay = 0) AS zero_day_stays,
    min(stay)::INT AS stay_min, max(stay)::INT AS stay_max, {ratio_half_even_sql("sum(stay)", "count(stay)")} AS stay_mean
FROM stays
"""

_WORDS = f"regexp_split_to_array({strip('@')}, '{WHITESPACE_PATTERN}+')"
_TEXT_QUALITY_STATS = f"""
SELECT '@' AS column_name, count(@) AS total,
    count(*) FILTER (regexp_matches(@, '^{WHITESPACE_PATTERN}|{WHITESPACE_PATTERN}$')) AS leading_trailing_spaces,
    count(*) FILTER (regexp_matches(@, '{WHITESPACE_PATTERN}{WHITESPACE_PATTERN}')) AS multiple_spaces,
    count(*) FILTER (@ <> {title("@")}) AS not_title_case,
    coalesce({ratio_half_even_sql("100 * not_title_case", "total")}, 0) AS not_title_case_pct,
    if('@' <> 'hospital', count(*) FILTER ({_WORDS}[1] IN ('Mr.', 'Mrs.', 'Ms.', 'Dr.', 'Miss')), NULL) AS with_prefix,
    if('@' = 'doctor', count(*) FILTER ({_WORDS}[-1] IN ('MD', 'DVM', 'PhD', 'Jr.', 'Sr.')), NULL) AS with_suffix,
    if('@' = 'hospital', count(*) FILTER (@ LIKE '%,%'), NULL) AS contains_comma,
    if('@' = 'hospital', count(*) FILTER (@ LIKE 'and %'), NULL) AS starts_with_and,
    if('@' = 'hospital', count(*) FILTER (@ LIKE '% and'), NULL) AS ends_with_and,
    if('@' = 'hospital', count(*) FILTER (@ LIKE '%,'), NULL) AS ends_with_comma
FROM raw"""

PROFILE_TEXT_QUALITY = (
    f"WITH {RAW_CTE} {union_for_each(NAME_FIELDS, _TEXT_QUALITY_STATS)}"
)

_DISTINCT_AND_NULL_COUNTS = "'@' AS column_name, count(DISTINCT @) AS unique_values, count(*) - count(@) AS null_count"
_SAMPLE_VALUES = "SELECT @ AS value, min(source_row) AS seen FROM raw WHERE @ IS NOT NULL GROUP BY @ ORDER BY seen LIMIT 5"
_TEXT_ENTRY = f"""
SELECT {_DISTINCT_AND_NULL_COUNTS}, 'string' AS data_type,
    (SELECT string_agg(value, ', ' ORDER BY seen) FROM ({_SAMPLE_VALUES})) AS sample_values,
    NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value
FROM raw"""
_DATE_ENTRY = f"SELECT {_DISTINCT_AND_NULL_COUNTS}, 'date', min(@) || ' to ' || max(@), NULL, NULL FROM raw"
_NUMBER_ENTRY = f"SELECT {_DISTINCT_AND_NULL_COUNTS}, if('@' = 'billing_amount', 'double', 'int'), NULL, min(@), max(@) FROM raw"

DATA_DICTIONARY = f"""
WITH {RAW_CTE}
SELECT column_name, data_type, unique_values, {ratio_half_even_sql("100 * unique_values", _ROW_COUNT)} AS unique_pct, null_count,
    CASE WHEN data_type = 'date' THEN 'Temporal dimension' WHEN unique_values <= 20 THEN 'Dimension'
        WHEN data_type = 'string' THEN 'High-cardinality attribute' ELSE 'Metric' END AS role,
    sample_values, min_value, max_value
FROM ({union_for_each(TEXT_FIELDS, _TEXT_ENTRY)} UNION ALL {union_for_each(DATE_FIELDS, _DATE_ENTRY)}
    UNION ALL {union_for_each(NUMERIC_FIELDS, _NUMBER_ENTRY)})
"""

_KNOWN_VALUE_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{field}' AS column_name, count(*) FILTER ({field} = '{value}') AS n FROM admissions_raw"
    for field, values in KNOWN_VALUES.items()
    for value in values
)

CATEGORY_UNIFORMITY = f"""
SELECT column_name, count(*)::INT AS category_count, sum(n)::BIGINT AS value_count,
    sum((n - even) * (n - even) / nullif(even, 0)) AS chi_square,
    100 * min(n) / nullif(sum(n), 0) AS min_share_pct, 100 * max(n) / nullif(sum(n), 0) AS max_share_pct
FROM (SELECT *, avg(n) OVER (PARTITION BY column_name) AS even FROM ({_KNOWN_VALUE_COUNTS}))
GROUP BY column_name
"""

BILLING_HISTOGRAM = f"""
WITH {RAW_CTE},
amounts AS (SELECT billing_amount AS x FROM raw WHERE x IS NOT NULL),
extent AS (
    SELECT if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS low, (max(x) + margin - low) / 50 AS width,
        avg(x) AS mean, median(x) AS median
    FROM amounts HAVING count(*) > 0
),
bins AS (
    SELECT bin, low + bin * width AS lower_edge, low + (bin + 1) * width AS upper_edge, mean, median
    FROM (SELECT *, unnest(range(50))::INT AS bin FROM extent)
)
SELECT bin, lower_edge, upper_edge,
    (SELECT count(*) FROM amounts WHERE x >= lower_edge AND (x < upper_edge OR bin = 49)) AS value_count, mean, median
FROM bins
"""

MONTHLY_SERIES_FILLED = f"""
WITH {RAW_CTE},
admitted AS (SELECT date_trunc('month', date_of_admission) AS month FROM raw),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month_start FROM admitted)
SELECT month_start, count(month) AS admissions
FROM months LEFT JOIN admitted ON month = month_start GROUP BY month_start
"""

ISSUES = f"""
{RAW_CTE},
figures AS (
    SELECT count(*) AS row_count, count(*) - count(DISTINCT ({ALL_FIELDS})) AS repeats,
        15 * count(*) - ({render_for_each(FIELDS, "count(@)", " + ")}) AS gaps,
        count(*) FILTER (name <> {title("name")}) AS miscased, count(*) FILTER (billing_amount < 0) AS refunds,
        count(*) FILTER (hospital LIKE '%,%') AS commas,
        count(*) FILTER (discharge_date < date_of_admission) AS reversed
    FROM raw
),
issues AS (
    SELECT * FROM (
        SELECT 1 AS priority, 'HIGH' AS severity, 'Exact duplicate rows' AS issue, repeats AS affected FROM figures
        UNION ALL SELECT 2, 'HIGH', 'No natural primary key', NULL
        UNION ALL SELECT 3, if(gaps * 20 > row_count, 'HIGH', 'MEDIUM'), 'Missing values', gaps FROM figures
        UNION ALL SELECT 4, 'MEDIUM', 'Erratic capitalization in patient names', miscased FROM figures
        UNION ALL SELECT 5, 'MEDIUM', 'Negative billing amounts', refunds FROM figures
        UNION ALL SELECT 6, 'MEDIUM', 'Malformed hospital names', commas FROM figures
        UNION ALL SELECT 7, 'LOW', 'Excessive decimal precision in Billing Amount', NULL
        UNION ALL SELECT 8, 'HIGH', 'Discharge date before admission date', reversed FROM figures
        UNION ALL SELECT 9, 'OBSERVATION', 'Perfectly uniform distributions in all categorical columns', NULL
    ) WHERE affected IS DISTINCT FROM 0
    UNION ALL SELECT 3, 'OBSERVATION', 'Zero nulls in all columns', 0 FROM figures WHERE gaps = 0
)"""

DIAGNOSIS_JSON = f"""
WITH {ISSUES}
SELECT row_count, 15 AS column_count, repeats AS exact_duplicates,
    (SELECT count(*) - count(date_of_admission) FROM raw) AS bad_admission_dates,
    (SELECT min(date_of_admission) FROM raw) AS first_admission,
    (SELECT max(date_of_admission) FROM raw) AS last_admission,
    reversed AS discharge_before_admission, commas AS hospitals_with_comma,
    (SELECT count(*)::INT FROM issues WHERE severity = 'HIGH') AS high_issues,
    (SELECT count(*)::INT FROM issues WHERE severity = 'MEDIUM') AS medium_issues,
    (SELECT count(*)::INT FROM issues WHERE severity NOT IN ('HIGH', 'MEDIUM')) AS other_issues
FROM figures
"""

ISSUES_BY_SEVERITY = f"""
WITH {ISSUES}
SELECT severity, count(issue) AS issue_count
FROM (SELECT unnest(['HIGH', 'MEDIUM', 'LOW', 'OBSERVATION']) AS severity) LEFT JOIN issues USING (severity)
GROUP BY severity
"""
