"""Date expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, dayofmonth, lit, lpad, substring_index, when

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-(?:0[1-9]|1[0-2])-[0-3]\d\z"


def parse_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null for other formats and invalid dates.

    A cast alone would also accept ``2024``, ``2024-1-5``, padded strings and timestamps.
    """
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def date_id(date: Column) -> Column:
    """Return the date dimension key: the date as a yyyymmdd integer."""
    return F.year(date).cast("long") * 10_000 + F.month(date) * 100 + dayofmonth(date)


def format_year_month(year: Column, month: Column) -> Column:
    """Format a year and month as yyyy-MM."""
    return concat(
        lpad(year.cast("string"), 4, "0"), lit("-"), lpad(month.cast("string"), 2, "0")
    )


def date_to_year_month(date: Column) -> Column:
    """Format a date as yyyy-MM. Unlike ``date_format``, this involves no time zone conversion."""
    return substring_index(date.cast("string"), "-", 2)
