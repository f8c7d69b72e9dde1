"""Parsing landed price files, calendar pages and exported release rows.

All bodies, pages and rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from eventmoves.sources import price_files as pf
from eventmoves.sources import release_pages as rp
from eventmoves.sources import release_rows as rr

FILES_DDL = "fetch_id BIGINT, quote STRING, fetched_at TIMESTAMP, http_status INT, body STRING"
T1 = dt.datetime(2016, 2, 20, 12, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2016, 2, 21, 12, tzinfo=dt.timezone.utc)

BODY_A = (
    "Date,Open,High,Low,Close,Volume,Adj Close\n"
    "2016-02-19,10.0,11.5,9.5,11.0,1200,10.5\n"
    "2016-02-18,9.0,10.5,8.5,10.0,1000,9.5\n"
    "2016-02-17,null,null,null,null,null,null\n"
    "2016-02-16;9.0;10.5,8.5,10.0,1000,9.5\n"
    "2016-02-15,9.0,10.5,8.5,NaN,1000,9.5\n"
    "2016-02-30,9.0,10.5,8.5,10.0,1000,9.5\n"
    "\n"
    "2016-02-12,9.0,10.5,8.5,10.0,1000,9.5,extra\n"
    "2016-02-11,9.0,10.5,8.5,10.0,1000,9."
)
BODY_B = "Date,Open,High,Low,Close,Volume,Adj Close\r\n2016-02-19,10.0,11.5,9.5,12.0,1200,11.5\r\n"


def _files(spark):
    rows = [
        (1, " aaa", T1, 200, BODY_A),
        (2, "AAA", T2, 200, BODY_B),
        (3, "AAA", T2, 404, "<html>missing</html>"),
        (4, "BBB", T2, 200, ""),
        (5, "BBB", T2, 200, None),
    ]
    return spark.createDataFrame(rows, FILES_DDL)


def test_price_files_parse_and_newest_download_wins(spark):
    got = {(r["quote"], r["date"]): (r["close"], r["adjClose"]) for r in pf.prices_from_files(_files(spark)).collect()}
    assert got == {
        ("AAA", dt.date(2016, 2, 19)): (12.0, 11.5),
        ("AAA", dt.date(2016, 2, 18)): (10.0, 9.5),
        ("AAA", dt.date(2016, 2, 11)): (10.0, 9.0),
    }


def test_price_line_rejects(spark):
    got = sorted((r["fetchId"], r["lineNo"], r["reason"]) for r in pf.price_line_rejects(_files(spark)).collect())
    assert got == [
        (1, 4, "close"), (1, 5, "fields"), (1, 6, "close"), (1, 7, "date"), (1, 9, "fields"),
        (3, 0, "status"), (4, 0, "empty"), (5, 0, "empty"),
    ]
    lines = {r["lineNo"]: r["line"] for r in pf.price_line_rejects(_files(spark)).collect() if r["fetchId"] == 1}
    assert lines[4] == "2016-02-17,null,null,null,null,null,null"


PAGES_DDL = "page_id BIGINT, quote STRING, http_status INT, html STRING"
GOOD = (
    '<script>x = { "earnings_announcements_earnings_table" : [\n'
    ' ["2/18/2016","1/2016","$1.00"],\n'
    ' ["5/19/2016","4/2016","--"],["1/26/2017","12/2016","--"] ] , "other":[["z"]] };</script>'
)


def _pages(spark):
    rows = [
        (1, "aaa ", 200, GOOD),
        (2, "AAA", 200, '<script>x = {"other": 1, "earnings_announcements_earnings_table": [["2/18/2016","1/2016"]]}'),
        (3, "AAA", 200, '<script>x = {"earnings_announcements_earnings_table": []}</script>'),
        (4, "AAA", 200, '<script>x = {"earnings_announcements_earnings_table": [["2/18/2016","]]"],["x","y"]]}'),
        (5, "AAA", 200, '<script>x = {"earnings_announcements_earnings_table": [["2/18/2016"],["2/30/2016","1/2016"],'
                        '["TBA","13/2016"],["3/1/2016","13/2016"],["3/2/2016","2/2016"]]}'),
        (6, "AAA", 503, "unavailable"),
        (7, "AAA", 200, '{"earnings_announcements_earnings_table": [["2/18/2016", 1]]}'),
    ]
    return spark.createDataFrame(rows, PAGES_DDL)


def test_release_pages_extract(spark):
    got = sorted(tuple(r) for r in rp.releases_from_pages(_pages(spark)).collect())
    assert got == [
        ("AAA", dt.date(2016, 2, 18), 1),
        ("AAA", dt.date(2016, 3, 2), 1),
        ("AAA", dt.date(2016, 5, 19), 2),
        ("AAA", dt.date(2017, 1, 26), 4),
    ]


def test_release_page_rejects(spark):
    got = sorted((r["pageId"], r["rowNo"], r["reason"]) for r in rp.release_page_rejects(_pages(spark)).collect())
    assert got == [
        (2, 0, "no_table"), (3, 0, "no_table"), (4, 0, "bad_json"),
        (5, 1, "short_row"), (5, 2, "bad_date"), (5, 3, "bad_date"), (5, 4, "bad_period"),
        (6, 0, "status"), (7, 0, "bad_json"),
    ]


ROWS_DDL = "row_id BIGINT, quote STRING, release_text STRING, period_text STRING"


def _rows(spark):
    rows = [
        (1, "aaa", " 2/18/2016\t", "1/2016"),
        (1, "aaa", " 2/18/2016\t", "1/2016"),
        (2, "AAA", "02/05/2016", "12/2015"),
        (3, "AAA", "2-05-2016", "12/2015"),
        (4, "AAA", "13/45/2017", "1/2017"),
        (5, "AAA", "​2/18/2016", "1/2016"),
        (6, "AAA", "2/18/2016", "Q1 2016"),
        (7, "AAA", None, "1/2016"),
        (8, "AAA", "2/18/2016", "0/2016"),
        (9, "AAA", "2/１8/2016", "1/2016"),
    ]
    return spark.createDataFrame(rows, ROWS_DDL)


def test_normalize_release_rows(spark):
    got = sorted(tuple(r) for r in rr.normalize_releases(_rows(spark)).collect())
    assert got == [("AAA", dt.date(2016, 2, 5), 4), ("AAA", dt.date(2016, 2, 18), 1)]
    rejects = sorted((r["rowId"], r["reason"]) for r in rr.release_row_rejects(_rows(spark)).collect())
    assert rejects == [(3, "date"), (4, "date"), (5, "date"), (6, "period"), (7, "date"), (8, "period"), (9, "date")]


def test_validate_us_dates_checks_shape_only(spark):
    got = {r["rowId"]: (r["accepted"], r["month"], r["day"], r["year"]) for r in rr.validate_us_dates(_rows(spark)).collect()}
    assert got[2] == (True, "02", "05", "2016")
    assert got[3] == (True, "2", "05", "2016")
    assert got[4] == (True, "13", "45", "2017")
    assert got[1] == (False, None, None, None)
    assert got[7] == (False, None, None, None)
    assert len(got) == 9
