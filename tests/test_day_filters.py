"""Tests for the date range filter that an incremental load uses to select stored records it might duplicate."""

from datetime import date, timedelta

import pytest

from wardhouse.operators.summaries import date_spans_filter
from wardhouse.schema import DATE, columns
from wardhouse.session import create_small_dataframe
from wardhouse.sources.storage import materialize

DAYS = [date(2010, 1, 1) + timedelta(n) for n in range(4000)]


def make_dates_df(spark, days):
    return create_small_dataframe(spark, zip(days), columns(day=DATE))


@pytest.fixture(scope="module")
def stored(spark):
    return materialize(make_dates_df(spark, [*DAYS, None]), "days")


@pytest.mark.parametrize(
    ("wanted", "max_spans", "read"),
    [
        ([], 16, []),
        ([None], 16, [None]),
        (
            [DAYS[3], *DAYS[3900:3950], date(9999, 12, 31), None],
            16,
            [DAYS[3], *DAYS[3900:3950], None],
        ),
        ([DAYS[0], DAYS[100], DAYS[3000]], 2, [*DAYS[:101], DAYS[3000]]),
    ],
    ids=["no rows", "no date", "stray days", "more gaps than spans"],
)
def test_filter_includes_all_input_dates_and_excludes_largest_gaps(
    spark, stored, wanted, max_spans, read
):
    filtered_df = stored.filter(
        date_spans_filter(make_dates_df(spark, wanted), "day", max_spans)
    )
    assert {row.day for row in filtered_df.collect()} == set(read)


def test_filter_is_pushed_down_to_scan(spark, stored, capsys):
    stored.filter(date_spans_filter(make_dates_df(spark, DAYS[::2000]), "day")).explain(
        "formatted"
    )
    assert (
        "PushedFilters: [Or(And(GreaterThanOrEqual(day,2010-01-01)"
        in capsys.readouterr().out
    )
