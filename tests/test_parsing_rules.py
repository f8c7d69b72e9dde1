"""Line and date rules on many generated values, against a plain-Python
statement of the same rules.  All values are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

from eventmoves.sources import price_files as pf
from eventmoves.sources import release_pages as rp
from eventmoves.sources import release_rows as rr

NUMBERS = ["10.5", "0", "-3", "+4.25", ".5", "5.", "1e5", "2.5E-3", "null", "NaN", "nan", "Infinity", "-Infinity",
           "", " 1.5", "1.5 ", "1,5", "1e999", "0x10", "1_000", "--1", "1.2.3", "١٢"]
DATES = ["2016-02-19", "2016-02-30", "2016-2-19", "16-02-19", "2016/02/19", "2016-02-19 ", "2015-02-29", "2016-02-29",
         "0000-01-01", "2016-13-01", "2016-00-10", "20160219", "29-Aug-24", ""]


def _decimal(text: str):
    if not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    x = float(text)
    return x if math.isfinite(x) else None


def _iso(text: str):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _reason(line: str):
    f = line.split(",")
    if len(f) != 7:
        return "fields"
    if _iso(f[0]) is None:
        return "date"
    if _decimal(f[4]) is None:
        return "close"
    if _decimal(f[6]) is None:
        return "adj_close"
    return None


def test_price_line_rules(spark):
    rnd = random.Random(5)
    lines = []
    for _ in range(400):
        fields = [rnd.choice(DATES), "1", "2", "0.5", rnd.choice(NUMBERS), "100", rnd.choice(NUMBERS)]
        if rnd.random() < 0.1:
            fields.append("x")
        if rnd.random() < 0.05:
            fields = fields[:3]
        lines.append(",".join(fields))
    body = "\n".join(lines)
    files = spark.createDataFrame([(1, "AAA", dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc), 200, body)],
                                  "fetch_id BIGINT, quote STRING, fetched_at TIMESTAMP, http_status INT, body STRING")
    got = {r["lineNo"]: (r["reason"], r["date"], r["close"]) for r in pf.price_file_lines(files).collect()}
    for i, line in enumerate(lines, start=1):
        if line == "":
            continue
        reason = _reason(line)
        assert got[i][0] == reason, line
        if reason is None:
            f = line.split(",")
            assert got[i][1] == _iso(f[0]) and got[i][2] == _decimal(f[4]), line


RELEASE_TEXTS = ["2/18/2016", "02/18/2016", "2/30/2016", "13/1/2016", "0/1/2016", "2/0/2016", "2/18/16", "2-18-2016",
                 "2/18/02016", "2/18/2016\n", "2/18/2016\r", " 2/18/2016", "2/18/2016\t", "\t 2/18/2016 ", "1/1/0000", "12/31/1999", None, "--", "TBA"]
PERIOD_TEXTS = ["1/2016", "01/2016", "12/2016", "13/2016", "0/2016", "1/16", "Q1 2016", None, " 3/2016 ", "3-2016", "3/2016\n", "3/2016\r"]


def _us_date(text):
    if text is None:
        return None
    text = text.strip(" \t")
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


def _quarter(text):
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2})/[0-9]{4}", text.strip(" \t"))
    if not m or not 1 <= int(m.group(1)) <= 12:
        return None
    return (int(m.group(1)) - 1) // 3 + 1


def test_release_row_rules(spark):
    rows = [(i, "aaa", r, p) for i, (r, p) in enumerate((r, p) for r in RELEASE_TEXTS for p in PERIOD_TEXTS)]
    df = spark.createDataFrame(rows, "row_id BIGINT, quote STRING, release_text STRING, period_text STRING")
    got = {r["rowId"]: (r["releaseDate"], r["qtr"], r["reason"]) for r in rr.typed_release_rows(df).collect()}
    for row_id, _, release, period in rows:
        d, q = _us_date(release), _quarter(period)
        reason = "date" if d is None else ("period" if q is None else None)
        assert got[row_id][2] == reason, (release, period)
        if reason is None:
            assert got[row_id][:2] == (d, q)


def test_line_ends_are_not_part_of_a_value(spark):
    """A carriage return that the split leaves behind, or a newline, refuses the field before it."""
    good = "2016-02-19,1,2,0.5,10.5,100,9.5"
    body = "\n".join([good, good + "\r", good + "\r\r", good.replace("10.5", "10.5\r"), good.replace("02-19", "02-19\r")]) + "\r"
    files = spark.createDataFrame([(1, "AAA", dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc), 200, body + "\n" + good + "\r")],
                                  "fetch_id BIGINT, quote STRING, fetched_at TIMESTAMP, http_status INT, body STRING")
    got = {r["lineNo"]: r["reason"] for r in pf.price_file_lines(files).collect()}
    assert got == {1: None, 2: None, 3: "adj_close", 4: "close", 5: "date", 6: "adj_close"}
    rows = spark.createDataFrame([(1, "2/15/2017"), (2, "2/15/2017\n"), (3, "2/15/2017\r")], "row_id BIGINT, release_text STRING")
    assert {r["rowId"]: r["accepted"] for r in rr.validate_us_dates(rows).collect()} == {1: True, 2: False, 3: False}


def test_page_tables_hold_only_strings(spark):
    row = '["2/18/2016", "1/2016"]'
    made = {f"[{row}]": (None, None), f"[{row}, null, {row}]": ("bad_json", None), '[["2/18/2016", null]]': ("bad_json", None), "[[ ]]": (None, "short_row"),
            f"[[ ], {row}]": (None, "short_row"), "[[1, 2]]": ("bad_json", None), "[[null]]": ("bad_json", None),
            '[["2/18/2016", "1/2016\\n"]]': (None, "bad_period"), '[["2/18/2016\\n", "1/2016"]]': (None, "bad_date")}
    html = '<script>x = {{"earnings_announcements_earnings_table": {}}}</script>'
    pages = spark.createDataFrame([(i, "a", 200, html.format(t)) for i, t in enumerate(made)], "page_id BIGINT, quote STRING, http_status INT, html STRING")
    parsed = rp.page_tables(pages)
    reasons = {r["pageId"]: r["reason"] for r in parsed.collect()}
    first = {r["pageId"]: r["reason"] for r in rp.table_rows(parsed).where("rowNo = 1").collect()}
    assert [(reasons[i], first.get(i)) for i in range(len(made))] == list(made.values())
