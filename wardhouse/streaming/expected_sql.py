"""DuckDB SQL for the expected final results of the streaming jobs, computed in batch over the whole feed."""

from wardhouse.cleaning.expected_sql import banded, row_rules_ctes
from wardhouse.functions.expected_sql import (
    ALL_FIELDS,
    FEED_CTE,
    render_for_each,
    ratio_half_away_sql,
)
from wardhouse.schema import DIMENSIONS, EXPORT_SCHEMA, FIELDS, VISIT_KEY_FIELDS
from wardhouse.warehouse.expected_sql import LOAD_CTES

_DISTINCT_RECORDS_CTES = (
    f"{FEED_CTE}, records AS (SELECT DISTINCT {ALL_FIELDS} FROM feed)"
)

STREAM_DEDUP_ADMISSIONS = f"WITH {_DISTINCT_RECORDS_CTES} SELECT * FROM records"

_UNMAPPED_FIELDS = ", ".join(
    f"if({dimension.field} IN (SELECT {dimension.label} FROM {dimension.table}), NULL, '{dimension.field}')"
    for dimension in DIMENSIONS
)

STREAM_REJECT_UNMAPPED = f"""
WITH {FEED_CTE}, {row_rules_ctes("feed")}
SELECT * FROM (
    SELECT source_row, batch_no, received_at, concat_ws(',', {_UNMAPPED_FIELDS}) AS unmapped_fields,
        'Unmapped foreign key' AS reject_reason
    FROM ruled
) WHERE unmapped_fields <> ''
"""

STREAMED_FACTS_WITHOUT_IDS = f"""
WITH {_DISTINCT_RECORDS_CTES}, {row_rules_ctes("records")}, {banded("ruled", "fact_admissions")},
staged AS (SELECT {", ".join(EXPORT_SCHEMA.names)} FROM (SELECT *, 0 AS source_row, 0 AS admission_id FROM banded)),
{LOAD_CTES}
SELECT date_of_admission AS admission_date, name AS patient_name, hospital AS hospital_name,
    medical_condition AS condition_name, insurance_provider AS provider_name, billing_amount, stay_duration_days,
    billing_range, is_long_stay
FROM loadable
"""

STREAM_MONTHLY_KPIS = f"""
WITH {_DISTINCT_RECORDS_CTES}, {row_rules_ctes("records")}
SELECT admission_month AS year_month, count(*) AS admission_count,
    count(*) FILTER (abnormal_test_flag) AS abnormal_count,
    sum(greatest(billing_amount, 0)::DECIMAL(38, 2))::DOUBLE AS total_billing,
    {ratio_half_away_sql("sum(stay_duration_days)", "count(stay_duration_days)", 1)} AS avg_los
FROM ruled WHERE admission_month IS NOT NULL GROUP BY ALL
"""

STREAM_QUALITY_MONITOR = f"""
WITH {FEED_CTE}
SELECT received_at::DATE AS received_date, count(*) AS row_count,
    15 * count(*) - ({render_for_each(FIELDS, "count(@)", " + ")}) AS null_cells,
    count(*) - count(discharge_date - date_of_admission) AS bad_dates,
    count(*) FILTER (discharge_date < date_of_admission) AS reversed_stays,
    count(*) FILTER (billing_amount < 0) AS negative_billing,
    count(*) FILTER (abs(billing_amount) < 100) AS low_billing,
    max(received_at::DATE - discharge_date)::INT AS max_delay_days,
    CASE WHEN null_cells * 20 > row_count THEN 'HIGH' WHEN null_cells = 0 THEN 'OBSERVATION' ELSE 'MEDIUM' END
        AS null_severity
FROM feed GROUP BY received_date
"""

STREAM_NEAR_DUPLICATE_WATCH = f"""
WITH {FEED_CTE}
SELECT min(source_row) AS first_source_row, max(source_row) AS latest_source_row,
    count(DISTINCT ({ALL_FIELDS})) AS version_count, count(*) AS message_count,
    first(billing_amount ORDER BY source_row) AS first_billing,
    last(billing_amount ORDER BY source_row) AS latest_billing,
    last(test_results ORDER BY source_row) AS latest_test_results
FROM feed WHERE {render_for_each(VISIT_KEY_FIELDS, "@ IS NOT NULL", " AND ")}
GROUP BY {", ".join(VISIT_KEY_FIELDS)} HAVING version_count > 1
"""
