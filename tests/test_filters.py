"""Date filters of the three profiles at their boundaries."""

from __future__ import annotations

import datetime as dt

from eventmoves.functions.dates import release_year_bounds, years_before
from eventmoves.operators import filters

AS_OF = dt.date(2017, 3, 10)
DATES = ["2012-12-31", "2013-01-01", "2014-12-31", "2016-12-31", "2017-01-26", "2018-01-25"]


def _releases(spark):
    rows = [("AAA", dt.date.fromisoformat(d), 1) for d in DATES]
    return spark.createDataFrame(rows, "quote STRING, releaseDate DATE, qtr INT")


def _kept(df):
    return sorted(r["releaseDate"].isoformat() for r in df.collect())


def test_release_lookbacks(spark):
    r = _releases(spark)
    assert _kept(filters.releases_lookback_closed(r, AS_OF)) == ["2013-01-01", "2014-12-31", "2016-12-31"]
    assert _kept(filters.releases_lookback_open(r, AS_OF)) == ["2014-12-31"]
    quarter = filters.releases_drop_current_year(filters.releases_for_quarter(r, AS_OF, 1), AS_OF)
    assert _kept(quarter) == ["2013-01-01", "2014-12-31", "2016-12-31", "2018-01-25"]


def test_year_arithmetic():
    assert years_before(dt.date(2024, 2, 29), 1) == dt.date(2023, 2, 28)
    assert years_before(dt.date(2024, 2, 29), 4) == dt.date(2020, 2, 29)
    assert release_year_bounds(AS_OF) == (dt.date(2013, 1, 1), dt.date(2016, 12, 31))


def test_price_slices(spark):
    rows = [("AAA", dt.date(2020, 1, d), 1.0, 1.0) for d in (1, 2, 31)]
    p = spark.createDataFrame(rows, "quote STRING, date DATE, close DOUBLE, adjClose DOUBLE")
    closed = filters.prices_between_closed(p, "2020-01-01", "2020-01-31")
    opened = filters.prices_between_open(p, "2020-01-01", "2020-01-31")
    assert closed.count() == 3 and opened.count() == 1
    assert filters.prices_between_closed(p, "2020-02-01", "2020-01-01").count() == 0


def test_select_symbols_ignores_case_and_blanks(spark):
    p = spark.createDataFrame([("HX7", dt.date(2020, 1, 2), 1.0, 1.0), ("ABC", dt.date(2020, 1, 2), 1.0, 1.0)],
                              "quote STRING, date DATE, close DOUBLE, adjClose DOUBLE")
    w = spark.createDataFrame([(" hx7\t",), ("HX7",), ("NOPE",)], "quote STRING")
    got = filters.select_symbols(p, filters.watched_quotes(w))
    assert [r["quote"] for r in got.collect()] == ["HX7"]
    assert [r["quote"] for r in filters.select_symbols(p, [" abc "]).collect()] == ["ABC"]
