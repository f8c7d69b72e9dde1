"""Prices and releases of record on made-up raw rows with dirty symbols,
repeated fetches, null or NaN closes and repeated scrapes."""

from __future__ import annotations

import datetime as dt

from eventmoves.sources import records

FEED_DDL = "quote STRING, trade_date DATE, close DOUBLE, adj_close DOUBLE, fetched_at TIMESTAMP, fetch_id BIGINT"
T1 = dt.datetime(2020, 1, 3, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2020, 1, 4, tzinfo=dt.timezone.utc)
D = dt.date(2020, 1, 2)


def test_newest_fetch_wins_and_unusable_closes_drop(spark):
    rows = [
        (" aaa\t", D, 10.0, 9.0, T1, 1),
        ("AAA", D, 11.0, 10.0, T2, 2),        # newer fetch wins
        ("AAA", D, 11.0, 10.0, T2, 2),        # exact copy counts once
        ("aaa", D, float("nan"), 1.0, T2, 9),  # NaN close never wins
        ("AAA", D, None, 1.0, T2, 8),          # nor does a null close
        ("BBB", D, 5.0, None, T1, 3),
        ("BBB", D, 6.0, 6.0, T1, 3),           # same fetch time and id: larger close
    ]
    got = sorted(tuple(r) for r in records.price_of_record(spark.createDataFrame(rows, FEED_DDL)).collect())
    assert got == [("AAA", D, 11.0, 10.0), ("BBB", D, 6.0, 6.0)]
    rejects = sorted((r["fetchId"], r["reason"]) for r in records.price_rejects(spark.createDataFrame(rows, FEED_DDL)).collect())
    assert rejects == [(8, "null_close"), (9, "nan_close")]


def test_release_of_record_is_distinct_and_clean(spark):
    rows = [(" aaa", D, 1), ("AAA", D, 1), ("AAA", None, 1), ("AAA", D, None), ("AAA", D, 2)]
    df = spark.createDataFrame(rows, "quote STRING, release_date DATE, qtr INT")
    got = sorted(tuple(r) for r in records.release_of_record(df).collect())
    assert got == [("AAA", D, 1), ("AAA", D, 2)]
