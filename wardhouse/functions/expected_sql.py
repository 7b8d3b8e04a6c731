"""Pieces of DuckDB SQL that the ``expected_sql`` modules share.

Those modules state each query's result a second time, in the plainest way and with no regard for scale, over
views named like the tables of a data folder. The tests compare the two.
"""

from collections.abc import Iterable

from wardhouse.schema import DATE_FIELDS, FIELDS

ALL_FIELDS = ", ".join(FIELDS)
WHITESPACE_PATTERN = r"[\s\v\x{85}\p{Z}]"


def to_sql_list(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


def render_for_each(names: Iterable[str], template: str, separator: str = ", ") -> str:
    """The template once per name, with the name in place of every ``@``."""
    return separator.join(template.replace("@", name) for name in names)


def union_for_each(names: Iterable[str], template: str) -> str:
    return render_for_each(names, f"({template})", "\nUNION ALL\n")


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_whitespace_sql(text: str) -> str:
    return f"regexp_replace({strip(text)}, '{WHITESPACE_PATTERN}{{2,}}', ' ', 'g')"


def title(text: str) -> str:
    runs = rf"regexp_extract_all(lower({text}), '\pL+|\PL+')"
    return f"array_to_string(list_transform({runs}, lambda run: upper(run[1]) || run[2:]), '')"


def parse_date_sql(text: str) -> str:
    well_formed = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"CASE WHEN {well_formed} THEN try_cast({text} AS DATE) END"


def round_cents_sql(amount: str) -> str:
    return f"round_even({amount} * 100, 0) / 100"


def ratio_half_even_sql(numerator: str, count: str) -> str:
    return f"round_even(100 * ({numerator}) / nullif({count}, 0), 0) / 100"


def ratio_half_away_sql(numerator: str, count: str, decimals: int) -> str:
    """An exact ratio in whole-number arithmetic. The numerator may have two decimals."""
    scaled = f"(abs({numerator}) * 100)::HUGEINT * {10**decimals}"
    return f"sign({numerator}) * ((2 * {scaled} + 100 * {count}) // nullif(200 * {count}, 0)) / {10**decimals}"


def quantile_sql(value: str, fraction: float) -> str:
    """Linear interpolation over the sorted values, so that equal neighbours give exactly their value."""
    ordered = f"list_sort(list(({value})::DOUBLE) FILTER (({value}) IS NOT NULL))"
    at = f"({fraction}::DOUBLE * (count({value}) - 1))"
    below, above = (
        f"{ordered}[{side}({at})::BIGINT + 1]" for side in ("floor", "ceil")
    )
    return f"({below} + ({above} - {below}) * ({at} - floor({at})))"


_FINITE_AMOUNT_SQL = (
    "CASE WHEN isfinite(billing_amount) THEN billing_amount END AS billing_amount"
)
_PARSED_COLUMNS_SQL = f"{render_for_each(DATE_FIELDS, parse_date_sql('@') + ' AS @')}, {_FINITE_AMOUNT_SQL}"

RAW_CTE = f"raw AS (SELECT * REPLACE ({_PARSED_COLUMNS_SQL}) FROM admissions_raw)"
FEED_CTE = (
    f"feed AS (SELECT DISTINCT * REPLACE ({_PARSED_COLUMNS_SQL}) FROM admission_feed)"
)
STAGED_CTE = (
    f"staged AS (SELECT * REPLACE ({_FINITE_AMOUNT_SQL}) FROM admissions_staged)"
)
