"""DuckDB SQL that computes the expected results of the views, dashboard cards and analyses."""

from itertools import combinations

from wardhouse.functions.expected_sql import ratio_half_away_sql

# The fact table left-joined to its dimensions. Attributes are null where the dimension row is missing.
WIDE_FACTS_CTE = """
wide AS (
    SELECT fact_admissions.*, condition_name, admission_type_name, provider_name, medication_name, result_name,
        arrival.full_date AS admission_date, departure.full_date AS discharge_date,
        arrival.year, arrival.quarter, arrival.month, arrival.month_name,
        printf('%04d-%02d', arrival.year, arrival.month) AS year_month,
        if(is_billing_negative, NULL, billing_amount) AS charge, stay_duration_days AS stay
    FROM fact_admissions
    LEFT JOIN dim_date AS arrival ON arrival.date_id = admission_date_id
    LEFT JOIN dim_date AS departure ON departure.date_id = discharge_date_id
    LEFT JOIN dim_medical_condition USING (condition_id) LEFT JOIN dim_admission_type USING (admission_type_id)
    LEFT JOIN dim_insurance USING (insurance_id) LEFT JOIN dim_medication USING (medication_id)
    LEFT JOIN dim_test_result USING (test_result_id)
)"""

_ABNORMAL_COUNT_SQL = "count(*) FILTER (abnormal_test_flag)"
_REVENUE_SQL = "sum(charge)::DOUBLE"
_MEAN_CHARGE_SQL = ratio_half_away_sql("sum(charge)", "count(charge)", 2)
_HAS_CONDITION_AND_PROVIDER = "condition_name IS NOT NULL AND provider_name IS NOT NULL"


def _mean_stay_sql(decimals: int) -> str:
    return ratio_half_away_sql("sum(stay)", "count(*)", decimals)


def _abnormal_pct_sql(decimals: int) -> str:
    return ratio_half_away_sql(f"100 * {_ABNORMAL_COUNT_SQL}", "count(*)", decimals)


VIEW_MONTHLY_ADMISSIONS = f"""
WITH {WIDE_FACTS_CTE}
SELECT year, quarter, month, month_name, year_month, count(*) AS admission_count, {_ABNORMAL_COUNT_SQL} AS abnormal_count,
    {_abnormal_pct_sql(2)} AS abnormal_pct, {ratio_half_away_sql("sum(billing_amount)", "count(*)", 2)} AS avg_billing,
    {_REVENUE_SQL} AS total_billing, {_mean_stay_sql(1)} AS avg_los, count(*) FILTER (is_pediatric) AS pediatric_count
FROM wide WHERE year IS NOT NULL GROUP BY ALL
"""

VIEW_TOP_HOSPITALS = f"""
WITH {WIDE_FACTS_CTE}
SELECT hospital_name, count(*) AS admission_count, {_REVENUE_SQL} AS total_billing, {_MEAN_CHARGE_SQL} AS avg_billing,
    {_mean_stay_sql(1)} AS avg_los, {_ABNORMAL_COUNT_SQL} AS abnormal_count, count(DISTINCT condition_name) AS conditions_treated
FROM wide WHERE charge IS NOT NULL AND condition_name IS NOT NULL GROUP BY ALL
"""

VIEW_STAY_BY_CONDITION = f"""
WITH {WIDE_FACTS_CTE}
SELECT condition_name, count(*) AS admission_count, {_mean_stay_sql(2)} AS avg_los, min(stay) AS min_los,
    max(stay) AS max_los, median(stay::DOUBLE) AS median_los, count(*) FILTER (is_long_stay) AS long_stay_count,
    {ratio_half_away_sql("100 * long_stay_count", "count(*)", 2)} AS long_stay_pct
FROM wide WHERE condition_name IS NOT NULL GROUP BY condition_name
"""

VIEW_ABNORMAL_RATE = f"""
WITH {WIDE_FACTS_CTE}
SELECT condition_name, provider_name, count(*) AS total_admissions, {_ABNORMAL_COUNT_SQL} AS abnormal_count,
    {_abnormal_pct_sql(2)} AS abnormal_pct
FROM wide WHERE {_HAS_CONDITION_AND_PROVIDER} GROUP BY ALL
"""

VIEW_BILLING_DISTRIBUTION = f"""
WITH {WIDE_FACTS_CTE}
SELECT provider_name, condition_name, billing_range, count(*) AS admission_count, {_REVENUE_SQL} AS total_billing,
    {_MEAN_CHARGE_SQL} AS avg_billing, min(charge)::DOUBLE AS min_billing, max(charge)::DOUBLE AS max_billing
FROM wide WHERE charge IS NOT NULL AND {_HAS_CONDITION_AND_PROVIDER} GROUP BY ALL
"""

VIEW_CONDITION_SUMMARY = f"""
WITH {WIDE_FACTS_CTE}
SELECT condition_name, count(*) AS admission_count, avg(charge) AS avg_billing, avg(stay) AS avg_los_days,
    100 * {_ABNORMAL_COUNT_SQL} / count(*) AS abnormal_rate_pct, count(*) FILTER (is_long_stay) AS long_stay_count
FROM wide WHERE condition_name IS NOT NULL GROUP BY ALL
"""

VIEW_INSURANCE_SUMMARY = f"""
WITH {WIDE_FACTS_CTE}
SELECT provider_name, count(*) AS admission_count, {_REVENUE_SQL} AS total_billing, avg(charge) AS avg_billing,
    100 * count(*) / (SELECT count(provider_name) FROM wide) AS market_share_pct
FROM wide WHERE provider_name IS NOT NULL GROUP BY provider_name
"""

VIEW_HOSPITAL_RANKING = f"""
WITH {WIDE_FACTS_CTE}
SELECT hospital_name, row_number() OVER richest_first AS billing_rank, count(*) AS admission_count,
    {_REVENUE_SQL} AS total_billing, avg(charge) AS avg_billing, avg(stay) AS avg_los_days,
    100 * (sum(sum(charge)) OVER richest_first) / nullif(sum(sum(charge)) OVER (), 0) AS cumulative_share_pct
FROM wide WHERE charge IS NOT NULL GROUP BY hospital_name
WINDOW richest_first AS (ORDER BY sum(charge) DESC, hospital_name)
"""

VIEW_AGE_DISTRIBUTION = f"""
WITH {WIDE_FACTS_CTE}
SELECT age_group, count(*) AS admission_count, 100 * count(*) / (SELECT count(*) FROM wide) AS pct_of_total,
    avg(charge) AS avg_billing, count(*) FILTER (is_pediatric) AS pediatric_count
FROM wide GROUP BY age_group
"""

_KPI_AGGREGATES_SQL = f"""count(*) AS total_admissions, {_REVENUE_SQL} AS total_billing, {_abnormal_pct_sql(1)} AS abnormal_rate_pct,
    {_mean_stay_sql(1)} AS avg_los_days"""

CARD_KPIS = f"WITH {WIDE_FACTS_CTE} SELECT {_KPI_AGGREGATES_SQL} FROM wide"

CROSS_FILTER_TOTALS = f"""
WITH {WIDE_FACTS_CTE}
SELECT year, gender, age_group, billing_range, {_KPI_AGGREGATES_SQL}
FROM wide WHERE year IS NOT NULL GROUP BY CUBE (year, gender, age_group, billing_range) HAVING count(*) > 0
"""

CARD_MONTHLY_VOLUME = f"""
WITH {WIDE_FACTS_CTE} SELECT year_month, count(*) AS admission_count FROM wide WHERE year IS NOT NULL GROUP BY ALL
"""

CARD_TOP_HOSPITALS = f"""
SELECT billing_rank::INT AS position, hospital_name, total_billing
FROM ({VIEW_HOSPITAL_RANKING}) WHERE billing_rank <= 10
"""

CARD_BILLING_BY_INSURER = f"""
WITH {WIDE_FACTS_CTE}
SELECT provider_name, condition_name, {_MEAN_CHARGE_SQL} AS avg_billing
FROM wide WHERE charge IS NOT NULL AND {_HAS_CONDITION_AND_PROVIDER} GROUP BY ALL
"""

CARD_STAY_BY_CONDITION = f"""
SELECT condition_name, (row_number() OVER (ORDER BY avg_los DESC, condition_name))::INT AS position, avg_los, median_los
FROM ({VIEW_STAY_BY_CONDITION})
"""

CARD_ABNORMAL_PIVOT = f"""
WITH {WIDE_FACTS_CTE},
rates AS (SELECT condition_name, provider_name, {_abnormal_pct_sql(1)} AS rate FROM wide WHERE {_HAS_CONDITION_AND_PROVIDER} GROUP BY ALL),
matrix AS (SELECT condition_name, map(list(provider_name), list(rate)) AS rates FROM rates GROUP BY ALL)
SELECT condition_name, rates['Aetna'] AS aetna, rates['Blue Cross'] AS blue_cross, rates['Cigna'] AS cigna,
    rates['UnitedHealthcare'] AS unitedhealthcare, rates['Medicare'] AS medicare
FROM matrix
"""

CARD_AGE_BY_ADMISSION_TYPE = f"""
WITH {WIDE_FACTS_CTE}
SELECT admission_type_name, age_group, count(*) AS admission_count,
    (row_number() OVER (
        ORDER BY age_group NOT IN ('13-17', '18-30', '31-45', '46-60', '61-75', '76-89'), age_group, admission_type_name
    ))::INT AS position
FROM wide WHERE admission_type_name IS NOT NULL GROUP BY admission_type_name, age_group
"""

TOP_HOSPITAL_DRILL_DOWN = f"""
WITH best AS ({CARD_TOP_HOSPITALS}), {WIDE_FACTS_CTE}
SELECT admission_id, position AS hospital_rank, hospital_name, admission_date, discharge_date, condition_name,
    admission_type_name, provider_name, medication_name, result_name, charge::DOUBLE AS billing_amount
FROM wide JOIN best USING (hospital_name) WHERE charge IS NOT NULL
"""

QUARTERLY_YEAR_OVER_YEAR = f"""
WITH {WIDE_FACTS_CTE},
quarters AS (
    SELECT condition_name, year, quarter, count(*) AS n, coalesce(sum(charge), 0) AS revenue
    FROM wide WHERE condition_name IS NOT NULL AND year IS NOT NULL GROUP BY ALL
)
SELECT condition_name, year, quarter, present.n AS admission_count, present.revenue::DOUBLE AS total_billing,
    past.n AS previous_count, past.revenue::DOUBLE AS previous_billing,
    100 * (present.n - past.n) / past.n AS count_change_pct,
    100 * (present.revenue - past.revenue) / nullif(past.revenue, 0) AS billing_change_pct
FROM quarters AS present
LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM quarters) AS past USING (condition_name, year, quarter)
"""

MONTHLY_VOLUME_TREND = f"""
WITH {WIDE_FACTS_CTE},
counts AS (
    SELECT hospital_name, year * 12 + month - 1 AS t, count(*) AS n FROM wide WHERE year IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT hospital_name, unnest((SELECT generate_series(min(t), max(t)) FROM counts)) AS t
    FROM (SELECT DISTINCT hospital_name FROM counts)
),
series AS (SELECT hospital_name, t, coalesce(n, 0) AS n FROM grid LEFT JOIN counts USING (hospital_name, t))
SELECT hospital_name, count(*)::INT AS month_count, (count(*) FILTER (n > 0))::INT AS active_months,
    avg(n) AS mean_admissions, stddev_samp(n) AS std_admissions,
    (count(*) * sum(t * n) - sum(t) * sum(n)) / nullif(count(*) * sum(t * t) - sum(t) * sum(t), 0) AS slope_per_month,
    first(printf('%04d-%02d', t // 12, t % 12 + 1) ORDER BY n DESC, t) AS peak_month
FROM series GROUP BY hospital_name
"""

REFUND_EXPOSURE = f"""
WITH {WIDE_FACTS_CTE}
SELECT provider_name, year, count(*) AS admission_count, count(*) FILTER (is_billing_negative) AS negative_count,
    count(*) FILTER (is_billing_low) AS low_count, count(*) FILTER (negative_outcome_flag) AS negative_outcome_count,
    coalesce({_REVENUE_SQL}, 0) AS gross_billing, sum(if(is_billing_negative, billing_amount, 0))::DOUBLE AS refund_total,
    sum(billing_amount)::DOUBLE AS net_billing
FROM wide WHERE provider_name IS NOT NULL AND year IS NOT NULL GROUP BY ALL
"""

INSURER_COST_DIFFERENCES = f"""
WITH {WIDE_FACTS_CTE},
centred AS (
    SELECT condition_name, provider_name, (charge * 100)::BIGINT AS x,
        avg(x) OVER (PARTITION BY condition_name) AS overall,
        avg(x) OVER (PARTITION BY condition_name, provider_name) AS own
    FROM wide WHERE charge IS NOT NULL AND {_HAS_CONDITION_AND_PROVIDER}
),
sums AS (
    SELECT condition_name, count(*) AS n, count(DISTINCT provider_name)::INT AS k, avg(x) / 100 AS mean,
        sum((own - overall) ** 2) AS b, sum((x - own) ** 2) AS w
    FROM centred GROUP BY ALL
)
SELECT condition_name, n AS admission_count, k AS insurer_count, mean AS avg_billing,
    if(k > 1 AND w > 0, (b / (k - 1)) / (w / (n - k)), NULL) AS f_statistic, b / nullif(b + w, 0) AS explained_share
FROM sums
"""

MEASURE_CORRELATIONS = "\nUNION ALL".join(
    f"""
SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS row_count,
    if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
FROM fact_admissions"""
    for a, b in combinations(
        ["age", "billing_amount", "room_number", "stay_duration_days"], 2
    )
)

TOP_DOCTORS_PER_HOSPITAL = f"""
WITH {WIDE_FACTS_CTE}
SELECT hospital_name,
    (row_number() OVER (PARTITION BY hospital_name ORDER BY count(*) DESC, doctor_name))::INT AS position,
    doctor_name, string_agg(DISTINCT doctor_title, ',' ORDER BY doctor_title) AS doctor_titles,
    count(*) AS admission_count, coalesce({_REVENUE_SQL}, 0) AS total_billing
FROM wide GROUP BY hospital_name, doctor_name QUALIFY position <= 10
"""

POSSIBLE_READMISSIONS = f"""
WITH {WIDE_FACTS_CTE},
stays AS (SELECT * FROM wide WHERE admission_date IS NOT NULL AND discharge_date IS NOT NULL)
SELECT later.admission_id, later.admission_date,
    last(earlier.admission_id ORDER BY earlier.admission_date, earlier.admission_id) AS previous_admission_id,
    count(*) AS earlier_admissions,
    (later.admission_date - last(earlier.discharge_date ORDER BY earlier.admission_date, earlier.admission_id))::INT
        AS days_since_discharge
FROM stays AS later JOIN stays AS earlier USING (patient_name, doctor_name, hospital_name)
WHERE earlier.admission_date < later.admission_date GROUP BY later.admission_id, later.admission_date
"""

DAILY_BED_CENSUS = f"""
WITH {WIDE_FACTS_CTE},
stays AS (
    SELECT * FROM wide WHERE admission_date IS NOT NULL AND discharge_date IS NOT NULL AND condition_name IS NOT NULL
),
days AS (
    SELECT condition_name, unnest((SELECT list(struct_pack(full_date, is_weekend)) FROM dim_date), recursive := true)
    FROM (SELECT DISTINCT condition_name FROM stays)
)
SELECT days.condition_name, full_date, is_weekend, count(*) FILTER (admission_date = full_date) AS admissions,
    count(*) FILTER (discharge_date = full_date) AS discharges,
    count(*) FILTER (admission_date <= full_date AND discharge_date > full_date) AS occupied_beds,
    count(*) FILTER (admission_date <= full_date AND discharge_date > full_date AND is_long_stay) AS long_stay_beds
FROM days LEFT JOIN stays ON stays.condition_name = days.condition_name
    AND full_date BETWEEN least(admission_date, discharge_date) AND greatest(admission_date, discharge_date)
GROUP BY ALL
"""
