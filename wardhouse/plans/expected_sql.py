"""DuckDB reference queries for the expected results of the end-to-end jobs."""

from wardhouse.analytics import expected_sql as cards
from wardhouse.cleaning.expected_sql import CLEANED_CTES, export_checks_sql
from wardhouse.functions.expected_sql import (
    ALL_FIELDS,
    RAW_CTE,
    STAGED_CTE,
    render_for_each,
    union_for_each,
)
from wardhouse.profiling.expected_sql import ISSUES
from wardhouse.schema import CLEAN_SCHEMA, DIMENSIONS, EXPORT_SCHEMA, STAR_SCHEMAS
from wardhouse.sources.expected_sql import INGEST_CSV_EXTRACTS
from wardhouse.warehouse.expected_sql import EXTEND_DATE_DIMENSION, LOAD_CTES

QUALITY_ISSUES = f"WITH {ISSUES} SELECT * FROM issues"

CLEAN_EXTRACT = (
    f"WITH {CLEANED_CTES} SELECT {', '.join(CLEAN_SCHEMA.names)} FROM banded"
)

PHASES_WHEN_CLEANING_FAILS = f"""
WITH {CLEANED_CTES}
SELECT 1 AS position, 'explore' AS phase, 'success' AS status, count(*) AS row_count, 0 AS failed_checks FROM raw
UNION ALL
SELECT 2, 'clean', 'error', (SELECT count(*) FROM banded), count(*)::INT
FROM ({export_checks_sql("banded")}) WHERE observed > 0
UNION ALL
SELECT 3, 'load', 'skipped', NULL, NULL
"""

BUILD_WAREHOUSE_FROM_EXTRACT = f"""
WITH {CLEANED_CTES},
staged AS (SELECT {", ".join(EXPORT_SCHEMA.names)} FROM banded),
{render_for_each(STAR_SCHEMAS, "@ AS (SELECT * FROM @ LIMIT 0)")},
{LOAD_CTES}
SELECT * REPLACE (billing_amount::DOUBLE AS billing_amount) FROM new_facts
"""

_DIMENSION_COUNTS = "\nUNION ALL".join(
    f"""
    SELECT {position}, '{dimension.table}', (SELECT count(DISTINCT {dimension.field}) FROM staged), 0,
        count(*) FILTER (is_new), count(*)
    FROM grown_{dimension.table}"""
    for position, dimension in enumerate(DIMENSIONS, start=2)
)
_LOAD_COUNTS = f"""
{STAGED_CTE}, {LOAD_CTES},
tallies (position, table_name, rows_attempted, rows_rejected, rows_inserted, rows_after) AS (
    SELECT 1, 'dim_date', (SELECT count(*) FROM span), 0, count(*), count(*) + (SELECT count(*) FROM dim_date)
    FROM span ANTI JOIN dim_date USING (date_id)
    UNION ALL {_DIMENSION_COUNTS}
    UNION ALL
    SELECT 7, 'fact_admissions', (SELECT count(*) FROM loadable),
        (SELECT count(*) FROM checked WHERE len(breaches) > 0),
        count(*) FILTER (is_new), count(*)
    FROM grown_fact
)"""

LOAD_WAREHOUSE = f"WITH {_LOAD_COUNTS} SELECT * EXCLUDE (position) FROM tallies"

RELOAD_SAME_FILE = f"""
WITH {_LOAD_COUNTS}
SELECT run_no, table_name, (SELECT coalesce(max(load_id), 0) FROM load_audit) + 7 * (run_no - 1) + position AS load_id,
    rows_attempted AS rows_loaded, if(run_no = 1, rows_inserted, 0) AS rows_inserted, 'OK' AS status
FROM (SELECT *, unnest([1, 2]) AS run_no FROM tallies)
"""

RESUME_STOPPED_LOAD = f"""
WITH {STAGED_CTE}, {LOAD_CTES}
SELECT admission_date_id, medical_condition AS condition_name, count(*) AS admission_count,
    count(DISTINCT admission_id) AS distinct_ids, sum(billing_amount)::DOUBLE AS total_billing
FROM grown_fact JOIN grown_dim_medical_condition USING (condition_id) GROUP BY ALL
"""

_HEADLINE_CARDS = union_for_each(
    ["total_admissions", "total_billing", "abnormal_rate_pct", "avg_los_days"],
    "SELECT '@' AS card, '' AS label, '' AS series, @::DOUBLE AS value FROM headline",
)
_STAY_CARD = union_for_each(
    ["avg_los", "median_los"],
    "SELECT 'stay_by_condition', condition_name, '@', @ FROM stays",
)
_PIVOT_CARD = "\nUNION ALL\n".join(
    f"SELECT 'abnormal_pivot', condition_name, '{insurer}', {insurer.replace(' ', '_')} AS rate"
    " FROM rates WHERE rate IS NOT NULL"
    for insurer in ("Aetna", "Blue Cross", "Cigna", "Medicare", "UnitedHealthcare")
)

REFRESH_DASHBOARD = f"""
WITH headline AS ({cards.CARD_KPIS}), stays AS ({cards.CARD_STAY_BY_CONDITION}), rates AS ({cards.CARD_ABNORMAL_PIVOT})
{_HEADLINE_CARDS} UNION ALL {_STAY_CARD} UNION ALL {_PIVOT_CARD}
UNION ALL SELECT 'monthly_volume', year_month, '', admission_count FROM ({cards.CARD_MONTHLY_VOLUME})
UNION ALL SELECT 'top_hospitals', hospital_name, '', total_billing FROM ({cards.CARD_TOP_HOSPITALS})
UNION ALL SELECT 'billing_by_insurer', provider_name, condition_name, avg_billing FROM ({cards.CARD_BILLING_BY_INSURER})
UNION ALL SELECT 'age_by_admission_type', age_group, admission_type_name, admission_count
    FROM ({cards.CARD_AGE_BY_ADMISSION_TYPE})
"""

_VIEW_METRICS = f"""
SELECT 'vw_monthly_admissions' AS view_name, concat_ws('|', year, quarter, month, month_name) AS label,
    admission_count, avg_billing AS value FROM ({cards.VIEW_MONTHLY_ADMISSIONS})
UNION ALL SELECT 'vw_top_hospitals', hospital_name, admission_count, total_billing FROM ({cards.VIEW_TOP_HOSPITALS})
UNION ALL SELECT 'vw_avg_los_by_condition', condition_name, admission_count, avg_los
    FROM ({cards.VIEW_STAY_BY_CONDITION})
UNION ALL SELECT 'vw_abnormal_rate', concat_ws('|', condition_name, provider_name), total_admissions, abnormal_pct
    FROM ({cards.VIEW_ABNORMAL_RATE})
UNION ALL SELECT 'vw_billing_distribution', concat_ws('|', provider_name, condition_name, billing_range),
    admission_count, total_billing FROM ({cards.VIEW_BILLING_DISTRIBUTION})
"""
_UPDATED_DIMENSIONS = ", ".join(
    f"{dimension.table} AS (SELECT {dimension.key}, {dimension.field} {dimension.label} FROM grown_{dimension.table})"
    for dimension in DIMENSIONS
)

SERVE_WAREHOUSE_VIEWS = f"""
WITH {STAGED_CTE}, {LOAD_CTES}, grown_calendar AS ({EXTEND_DATE_DIMENSION})
SELECT 'before' AS stage, * FROM ({_VIEW_METRICS})
UNION ALL
SELECT 'after', * FROM (
    WITH fact_admissions AS (FROM grown_fact), dim_date AS (FROM grown_calendar), {_UPDATED_DIMENSIONS} {_VIEW_METRICS}
)
"""

OUTCOME_OF_EACH_LINE = f"""
WITH {CLEANED_CTES.replace(RAW_CTE, f"raw AS ({INGEST_CSV_EXTRACTS})")},
staged AS (SELECT {", ".join(EXPORT_SCHEMA.names)} FROM banded),
{render_for_each(STAR_SCHEMAS, "@ AS (SELECT * FROM @ LIMIT 0)")},
{LOAD_CTES},
origins AS (SELECT source_row, min(source_row) OVER (PARTITION BY {ALL_FIELDS}) AS first_copy FROM raw),
traced AS (
    SELECT line.source_row, file_name, line_no, admission_id,
        CASE WHEN line_no = 1 THEN 'header' WHEN line_text = '' THEN 'empty' WHEN first_copy IS NULL THEN 'malformed'
            WHEN first_copy < line.source_row THEN 'duplicate' WHEN len(breaches) > 0 THEN 'rejected' ELSE 'loaded'
        END AS outcome
    FROM extract_lines AS line LEFT JOIN origins USING (source_row) LEFT JOIN checked ON checked.source_row = first_copy
)
SELECT source_row, file_name, line_no, outcome, traced.admission_id, patient_name, hospital_name,
    billing_amount::DOUBLE AS billing_amount
FROM traced LEFT JOIN new_facts ON outcome = 'loaded' AND traced.admission_id = new_facts.admission_id
"""
