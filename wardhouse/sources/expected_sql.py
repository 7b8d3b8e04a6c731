"""DuckDB reference SQL that computes the expected results of the CSV queries."""

from wardhouse.domain import MISSING_VALUE_TOKENS
from wardhouse.functions.expected_sql import (
    STAGED_CTE,
    render_for_each,
    to_sql_list,
    parse_date_sql,
)
from wardhouse.schema import CLEAN_TYPES, DATE_FIELDS, FIELDS, TEXT

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'
_INTEGER_PATTERN = "-?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_NULLIFY_MISSING = (
    f"CASE WHEN @ NOT IN ({to_sql_list(MISSING_VALUE_TOKENS)}) THEN @ END"
)

_PARSED_LINES_CTES = rf"""
split AS (
    SELECT *, line_no = 1 OR line_text = '' AS skipped,
        regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') AS closed,
        list_transform(regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1), lambda cell:
            CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END) AS cells
    FROM extract_lines
),
lines AS (
    SELECT *, NOT skipped AND closed AND len(cells) <= 15 AS is_row,
        CASE WHEN is_row THEN list_transform(cells, lambda cell: {render_for_each(["cell"], _NULLIFY_MISSING)}) END AS texts
    FROM split
),
fields AS (SELECT *, {", ".join(f"texts[{index}] AS {field}" for index, field in enumerate(FIELDS, 1))} FROM lines),
typed AS (
    SELECT * REPLACE (
        {render_for_each(["age", "room_number"], f"if(regexp_full_match(@, '{_INTEGER_PATTERN}'), try_cast(@ AS INT), NULL) AS @")},
        {render_for_each(DATE_FIELDS, parse_date_sql("@") + " AS @")},
        CASE WHEN regexp_full_match(billing_amount, '{_DECIMAL_PATTERN}') AND isfinite(try_cast(billing_amount AS DOUBLE))
            THEN try_cast(billing_amount AS DOUBLE) END AS billing_amount)
    FROM fields
)"""

INGEST_CSV_EXTRACTS = f"WITH {_PARSED_LINES_CTES} SELECT source_row, file_name, {', '.join(FIELDS)} FROM typed WHERE is_row"

CSV_FILE_MANIFEST = f"""
WITH {_PARSED_LINES_CTES}
SELECT file_name, count(*) AS line_count, count(*) FILTER (skipped) AS skipped_lines,
    count(*) FILTER (NOT skipped AND NOT is_row) AS malformed_lines, count(*) FILTER (is_row) AS row_count,
    count(*) FILTER (is_row AND len(cells) < 15) AS short_rows,
    count(*) FILTER (is_row AND date_of_admission IS NULL) AS bad_admission_dates,
    count(*) FILTER (is_row AND discharge_date IS NULL) AS bad_discharge_dates,
    min(date_of_admission) AS first_admission, max(date_of_admission) AS last_admission
FROM typed GROUP BY file_name
"""

INFER_CSV_COLUMN_TYPES = f"""
WITH {_PARSED_LINES_CTES},
cells AS (SELECT file_name, unnest([{to_sql_list(FIELDS)}]) AS column_name, unnest(texts) AS cell FROM lines),
counts AS (
    SELECT file_name, column_name, count(cell) AS value_count,
        count(*) FILTER (regexp_full_match(cell, '{_INTEGER_PATTERN}')) AS integers,
        count(*) FILTER (regexp_full_match(cell, '{_DECIMAL_PATTERN}')) AS numbers, count({parse_date_sql("cell")}) AS dates
    FROM cells GROUP BY file_name, column_name
)
SELECT file_name, column_name, value_count,
    CASE value_count WHEN 0 THEN 'empty' WHEN integers THEN 'integer' WHEN numbers THEN 'float'
        WHEN dates THEN 'date' ELSE 'text' END AS inferred_type,
    CASE WHEN column_name IN ('age', 'room_number') THEN 'integer' WHEN column_name = 'billing_amount' THEN 'float'
        WHEN column_name IN ({to_sql_list(DATE_FIELDS)}) THEN 'date' ELSE 'text' END AS expected_type,
    value_count - CASE expected_type WHEN 'integer' THEN integers WHEN 'float' THEN numbers WHEN 'date' THEN dates
        ELSE value_count END AS misfit_count
FROM counts
"""

CLEAN_CSV_ROUND_TRIP = f"""
WITH {STAGED_CTE}
SELECT * REPLACE ({render_for_each((name for name, data_type in CLEAN_TYPES.items() if data_type == TEXT), _NULLIFY_MISSING + " AS @")})
FROM staged
"""
