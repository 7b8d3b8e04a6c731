"""DuckDB reference queries that compute the expected result of each load step."""

from wardhouse.analytics.expected_sql import WIDE_FACTS_CTE
from wardhouse.functions.expected_sql import STAGED_CTE, ratio_half_away_sql
from wardhouse.schema import DIMENSIONS, FACT_SCHEMA, FIELDS, BOOLEAN, WAREHOUSE_SCHEMAS

_UNION_ALL = "\nUNION ALL\n"
_ROUNDED_AMOUNT = (
    "round(try_cast(staged.billing_amount::VARCHAR AS DECIMAL(38, 18)), 2)"
)

_VIOLATION_CONDITIONS = {
    **{
        f"not_null_{name}": f"{name} IS NULL"
        for name in (*FIELDS, "stay_duration_days", "age_group", "billing_range")
    },
    "chk_gender": "gender NOT IN ('Female', 'Male')",
    "chk_blood_type": "NOT regexp_full_match(blood_type, '(A|B|AB|O)[+-]')",
    "chk_age_group": "age_group NOT IN ('13-17', '18-30', '31-45', '46-60', '61-75', '76-89')",
    "chk_billing_range": "billing_range NOT IN ('Low', 'Medium', 'High', 'Very High')",
    "chk_age": "age < 0 OR age > 120",
    "chk_stay_positive": "stay_duration_days < 1",
    "chk_discharge_after_admission": "discharge_date < date_of_admission",
    **{
        f"length_{name}": f"length({name}) > 100"
        for name in ("name", "doctor", "hospital")
    },
    **{
        f"length_{name}": f"length({name}) > 10"
        for name in ("name_prefix", "name_suffix", "doctor_title")
    },
    "range_billing_amount": f"abs(billing_amount) >= 1e10 OR abs({_ROUNDED_AMOUNT}) >= 10000000000",
}

_EXTENDED_DIMENSION_CTES = ",".join(f"""
grown_{dimension.table} AS (
    SELECT {dimension.key}, {dimension.label} AS {dimension.field}, false AS is_new FROM {dimension.table}
    UNION ALL
    SELECT (SELECT coalesce(max({dimension.key}), 0) FROM {dimension.table}) + row_number() OVER (ORDER BY value),
        value, true
    FROM (SELECT {dimension.field} AS value FROM staged EXCEPT SELECT {dimension.label} FROM {dimension.table})
    WHERE value IS NOT NULL
)""" for dimension in DIMENSIONS)

_FACT_COLUMN_EXPRS = {
    "admission_date_id": "strftime(date_of_admission, '%Y%m%d')::BIGINT",
    "discharge_date_id": "strftime(discharge_date, '%Y%m%d')::BIGINT",
    "patient_name": "name",
    "doctor_name": "doctor",
    "hospital_name": "hospital",
    "billing_amount": f"{_ROUNDED_AMOUNT}::DECIMAL(12, 2)",
    **{
        column.name: f"coalesce({column.name}, false)"
        for column in FACT_SCHEMA
        if column.dataType == BOOLEAN
    },
}

# CTEs that model the warehouse state after loading a table named "staged".
LOAD_CTES = f"""
checked AS (
    SELECT *, list_filter([{", ".join(f"if({condition}, '{name}', NULL)" for name, condition in _VIOLATION_CONDITIONS.items())}],
        lambda breach: breach IS NOT NULL) AS breaches
    FROM staged
),
loadable AS (SELECT * FROM checked WHERE len(breaches) = 0),
span AS (
    SELECT strftime(day, '%Y%m%d')::BIGINT AS date_id, day::DATE AS day
    FROM (
        SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day
        FROM (SELECT unnest([date_of_admission, discharge_date]) AS day FROM staged)
    )
),
{_EXTENDED_DIMENSION_CTES},
new_facts AS (
    SELECT {", ".join(f"{_FACT_COLUMN_EXPRS.get(name, name)} AS {name}" for name in FACT_SCHEMA.names)}
    FROM loadable AS staged
    {" ".join(f"JOIN grown_{dimension.table} USING ({dimension.field})" for dimension in DIMENSIONS)}
    WHERE admission_id NOT IN (SELECT admission_id FROM fact_admissions)
    QUALIFY source_row = min(source_row) OVER (PARTITION BY admission_id)
),
grown_fact AS (SELECT *, false AS is_new FROM fact_admissions UNION ALL SELECT *, true FROM new_facts)"""

_POST_LOAD_WITH_CLAUSE = f"WITH {STAGED_CTE}, {LOAD_CTES}"

EXTEND_DATE_DIMENSION = f"""
{_POST_LOAD_WITH_CLAUSE}
SELECT *, false AS is_new FROM dim_date
UNION ALL
SELECT date_id, day, year(day)::INT, quarter(day)::INT, month(day)::INT, monthname(day), day(day)::INT,
    (isodow(day) - 1)::INT, dayname(day), dayname(day) IN ('Saturday', 'Sunday'), true
FROM span ANTI JOIN dim_date USING (date_id)
"""

EXTEND_CATEGORY_DIMENSIONS = _POST_LOAD_WITH_CLAUSE + _UNION_ALL.join(f"""
SELECT '{dimension.table}' AS table_name, {dimension.key} AS member_id, {dimension.field} AS member_name, is_new
FROM grown_{dimension.table}""" for dimension in DIMENSIONS)

RESOLVE_FACT_KEYS = f"""
SELECT source_row, admission_id, {_FACT_COLUMN_EXPRS["admission_date_id"]} AS admission_date_id,
    {_FACT_COLUMN_EXPRS["discharge_date_id"]} AS discharge_date_id, {", ".join(dimension.key for dimension in DIMENSIONS)},
    CASE WHEN {" OR ".join(f"{dimension.key} IS NULL" for dimension in DIMENSIONS)} THEN 'Unmapped foreign key'
        WHEN date_of_admission IS NULL OR discharge_date IS NULL THEN 'Missing date' END AS reject_reason
FROM admissions_staged
{" ".join(f"LEFT JOIN {dimension.table} ON {dimension.label} = {dimension.field}" for dimension in DIMENSIONS)}
"""

CONSTRAINT_VIOLATIONS = f"""
{_POST_LOAD_WITH_CLAUSE}
SELECT source_row, unnest(breaches) AS constraint_name, admission_id FROM checked
UNION ALL
SELECT source_row, 'pk_admission_id', admission_id FROM staged
QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY source_row) > 1
"""

INSERT_NEW_FACTS = f"{_POST_LOAD_WITH_CLAUSE} SELECT * REPLACE (billing_amount::DOUBLE AS billing_amount) FROM grown_fact"

RECONCILE_STAGED_WITH_FACT = f"""
WITH {STAGED_CTE}
SELECT source_row, admission_id,
    CASE WHEN (name = patient_name AND doctor = doctor_name AND hospital = hospital_name
            AND {_FACT_COLUMN_EXPRS["admission_date_id"]} = admission_date_id) IS NOT TRUE THEN 'other_admission'
        WHEN (staged.age = fact.age AND staged.room_number = fact.room_number AND {_ROUNDED_AMOUNT} = fact.billing_amount
            AND staged.stay_duration_days = fact.stay_duration_days) IS NOT TRUE THEN 'amended'
        ELSE 'same' END AS outcome,
    coalesce({_ROUNDED_AMOUNT}::DOUBLE, staged.billing_amount) AS staged_billing,
    fact.billing_amount::DOUBLE AS stored_billing
FROM staged JOIN fact_admissions AS fact USING (admission_id)
"""

POST_LOAD_CHECKS = f"""
WITH {WIDE_FACTS_CTE},
named AS (SELECT * FROM wide WHERE condition_name IS NOT NULL),
insured AS (SELECT * FROM named WHERE provider_name IS NOT NULL),
checks (check_name, observed, passed) AS (
    SELECT 'V1_FACT_COUNT', count(*)::DOUBLE AS n, n >= 54000 FROM wide
    UNION ALL SELECT 'V2_DIM_DATE', count(*) AS n, n >= 1800 FROM dim_date
    UNION ALL SELECT 'V2_DIM_MEDICAL_CONDITION', count(*) AS n, n >= 6 FROM dim_medical_condition
    UNION ALL SELECT 'V2_DIM_ADMISSION_TYPE', count(*) AS n, n >= 3 FROM dim_admission_type
    UNION ALL SELECT 'V2_DIM_INSURANCE', count(*) AS n, n >= 5 FROM dim_insurance
    UNION ALL SELECT 'V2_DIM_MEDICATION', count(*) AS n, n >= 5 FROM dim_medication
    UNION ALL SELECT 'V2_DIM_TEST_RESULT', count(*) AS n, n >= 3 FROM dim_test_result
    UNION ALL SELECT 'V3_FK_INTEGRITY', count(*) - count(condition_name) AS n, n = 0 FROM wide
    UNION ALL SELECT 'V4_DATE_RANGE', max(admission_date) - min(admission_date) AS n, n >= 0 FROM wide
    UNION ALL SELECT 'V5_NO_DUP_PK', count(*) - count(DISTINCT admission_id) AS n, n = 0 FROM wide
    UNION ALL SELECT 'V6_VW_MONTHLY_ADMISSIONS', count(DISTINCT year_month) AS n, n > 0 FROM wide
    UNION ALL SELECT 'V6_VW_TOP_HOSPITALS', count(DISTINCT hospital_name) AS n,
        n > 0 FROM named WHERE charge IS NOT NULL
    UNION ALL SELECT 'V6_VW_AVG_LOS_BY_CONDITION', count(DISTINCT condition_name) AS n, n > 0 FROM named
    UNION ALL SELECT 'V6_VW_ABNORMAL_RATE', count(DISTINCT (condition_name, provider_name)) AS n, n > 0 FROM insured
    UNION ALL SELECT 'V6_VW_BILLING_DISTRIBUTION', count(DISTINCT (condition_name, provider_name, billing_range)) AS n,
        n > 0 FROM insured WHERE charge IS NOT NULL
    UNION ALL SELECT 'V7_BILLING_SANITY', {ratio_half_away_sql("sum(charge)", "count(charge)", 2)} AS n, n > 10000 FROM wide
)
SELECT check_name, observed, if(passed, 'PASS', 'FAIL') AS status FROM checks
"""

ORPHAN_FOREIGN_KEYS = _UNION_ALL.join(
    f"""
SELECT '{foreign_key}' AS key_column, '{table}' AS table_name, count(*) AS orphan_rows, count(DISTINCT {foreign_key}) AS orphan_ids,
    min(admission_id) AS first_admission_id, if(count(*) = 0, 'PASS', 'FAIL') AS status
FROM fact_admissions WHERE {foreign_key} NOT IN (SELECT {primary_key} FROM {table})"""
    for foreign_key, table, primary_key in [
        ("admission_date_id", "dim_date", "date_id"),
        ("discharge_date_id", "dim_date", "date_id"),
        *((dimension.key, dimension.table, dimension.key) for dimension in DIMENSIONS),
    ]
)

AUDIT_RERUN_DETECTION = """
SELECT source_file, count(*) AS load_count, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
    last(load_id ORDER BY loaded_at, load_id) AS last_load_id,
    last(rows_loaded ORDER BY loaded_at, load_id) AS last_rows_loaded,
    count(*) > 1 AS is_rerun, count(DISTINCT rows_loaded) > 1 AS size_changed
FROM load_audit WHERE table_name = 'fact_admissions' GROUP BY source_file
"""

PARTITION_FACT_BY_MONTH = f"""
WITH {WIDE_FACTS_CTE}
SELECT coalesce(year_month, 'unknown') AS year_month, count(*) AS admission_count,
    min(admission_id) AS min_admission_id,
    max(admission_id) AS max_admission_id, count(DISTINCT hospital_name) AS hospital_count,
    sum(billing_amount)::DOUBLE AS total_billing
FROM wide GROUP BY ALL
"""

REFRESH_MONTHLY_SUMMARY = f"""
{_POST_LOAD_WITH_CLAUSE}
SELECT printf('%04d-%02d', admission_date_id // 10000, admission_date_id // 100 % 100) AS year_month,
    count(*) AS admission_count, count(*) FILTER (is_new) AS added_count,
    count(*) FILTER (abnormal_test_flag) AS abnormal_count,
    sum(if(is_billing_negative, 0, billing_amount))::DOUBLE AS total_billing,
    sum(stay_duration_days)::BIGINT AS stay_days
FROM grown_fact WHERE is_new OR admission_date_id IN (SELECT date_id FROM dim_date) GROUP BY ALL
"""

_COLUMNS_BY_MAX_LENGTH = {
    10: ["month_name", "day_name", "name_prefix", "name_suffix", "doctor_title"],
    20: ["admission_type_name", "result_name", "status"],
    50: ["condition_name", "provider_name", "medication_name"],
    100: ["patient_name", "doctor_name", "hospital_name", "table_name"],
    500: ["source_file"],
}


def _violation_counts_sql(table: str, column_names: list[str]) -> str:
    unique_columns = {"full_date", *(dimension.label for dimension in DIMENSIONS)}
    nullable_columns = {"name_prefix", "name_suffix", "doctor_title", "detail"}
    conditions = _VIOLATION_CONDITIONS | {
        "chk_discharge_after_admission": "discharge_date_id < admission_date_id"
    }
    count_exprs = [
        f"count(*) - count(DISTINCT {column_names[0]}) AS pk_{column_names[0]}",
        *(
            f"count(*) - count(DISTINCT {name}) AS unique_{name}"
            for name in column_names
            if name in unique_columns
        ),
        *(
            f"count(*) - count({name}) AS not_null_{name}"
            for name in column_names
            if name not in nullable_columns
        ),
        *(
            f"count(*) FILTER (length({name}) > {max_length}) AS length_{name}"
            for max_length, constrained_columns in _COLUMNS_BY_MAX_LENGTH.items()
            for name in constrained_columns
            if name in column_names
        ),
    ]
    if table == "fact_admissions":
        count_exprs += [
            f"count(*) FILTER ({condition}) AS {name}"
            for name, condition in conditions.items()
            if name.startswith("chk_")
        ]
    return f"""
SELECT '{table}' AS table_name, *, if(violations = 0, 'PASS', 'FAIL') AS status
FROM (UNPIVOT (SELECT {", ".join(count_exprs)} FROM {table}) ON COLUMNS(*) INTO NAME constraint_name VALUE violations)"""


STORED_CONSTRAINT_CHECKS = _UNION_ALL.join(
    _violation_counts_sql(table, schema.names)
    for table, schema in WAREHOUSE_SCHEMAS.items()
)
