"""DuckDB SQL that computes the expected results of the matching queries."""

from wardhouse.functions.expected_sql import ALL_FIELDS, RAW_CTE, render_for_each
from wardhouse.schema import FIELDS, VISIT_KEY_FIELDS

COPIES_OF_EACH_ROW = f"""
WITH {RAW_CTE}
SELECT source_row, min(source_row) OVER equals AS first_source_row, count(*) OVER equals AS copies
FROM raw WINDOW equals AS (PARTITION BY {ALL_FIELDS})
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH {RAW_CTE}
SELECT min(source_row) AS first_source_row, {", ".join(VISIT_KEY_FIELDS)}, count(*) AS row_count,
    count(DISTINCT ({ALL_FIELDS})) AS distinct_records,
    concat_ws(',', {render_for_each(FIELDS, "if(count(DISTINCT [@]) > 1, '@', NULL)")}) AS differing_fields
FROM raw WHERE {render_for_each(VISIT_KEY_FIELDS, "@ IS NOT NULL", " AND ")}
GROUP BY {", ".join(VISIT_KEY_FIELDS)} HAVING count(*) > 1
"""

# Connected components of the edge table "links" (a, b), each labelled with its lowest node.
_COMPONENTS = """
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach (node, other) AS (
    SELECT a, a FROM both_ways UNION SELECT b, other FROM reach JOIN both_ways ON a = node WHERE other < b
),
components AS (SELECT node, min(other) AS component FROM reach GROUP BY node)"""

NEAR_DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE {RAW_CTE},
placed AS (SELECT * FROM raw WHERE date_of_admission IS NOT NULL AND doctor IS NOT NULL AND hospital IS NOT NULL),
links (a, b) AS (
    SELECT source_row, min(source_row) OVER (PARTITION BY date_of_admission, doctor, hospital, name)
    FROM placed WHERE name IS NOT NULL
    UNION ALL
    SELECT source_row,
        min(source_row) OVER (PARTITION BY date_of_admission, doctor, hospital, room_number, billing_amount)
    FROM placed WHERE room_number IS NOT NULL AND billing_amount IS NOT NULL
),
{_COMPONENTS}
SELECT node AS source_row, component AS cluster_id, count(*) OVER (PARTITION BY component) AS cluster_size
FROM components QUALIFY cluster_size > 1
"""

HOSPITAL_MASTER_LIST = rf"""
WITH RECURSIVE spellings AS (
    SELECT hospital, count(*) AS row_count,
        list_filter(regexp_extract_all(lower(hospital), '[\pL\p{{Nd}}]+'), lambda word: word <> 'and') AS words
    FROM admissions_raw GROUP BY hospital HAVING len(words) > 0
),
forms AS (SELECT hospital, array_to_string(words, ' ') AS plain FROM spellings),
cuts AS (
    SELECT hospital, plain[:cut - 1] || plain[cut + 1:] AS plain
    FROM (SELECT *, unnest(generate_series(1, length(plain))) AS cut FROM forms)
),
links (a, b) AS (
    SELECT hospital, min(hospital) OVER (PARTITION BY list_sort(words)) FROM spellings
    UNION ALL
    SELECT cuts.hospital, forms.hospital FROM cuts JOIN forms USING (plain)
),
{_COMPONENTS}
SELECT hospital, row_count,
    first(hospital) OVER (PARTITION BY component ORDER BY row_count DESC, hospital) AS master_name,
    count(*) OVER (PARTITION BY component) AS spelling_count,
    (sum(row_count) OVER (PARTITION BY component))::BIGINT AS master_row_count
FROM spellings JOIN components ON node = hospital
"""
