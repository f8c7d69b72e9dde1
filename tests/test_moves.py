"""Move definitions on small hand-built series, and the span search checked
against listing every run."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from eventmoves.operators import moves
from eventmoves.plans.profiles import EXTREMA, SPAN, SPAN21
from eventmoves.plans.reports import event_moves

D0 = dt.date(2016, 1, 1)


def day(i: int) -> dt.date:
    return D0 + dt.timedelta(days=i - 1)


def series(spark, closes, quote="AAA"):
    rows = [(quote, day(i + 1), float(c)) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "quote STRING, date DATE, close DOUBLE")


HAND_CASES = [
    # closes, extrema move, span move (days counted from 1)
    ([10, 11, 13, 16], (1, 4, 6.0), (1, 4, -6.0)),
    ([16, 13, 11, 10], (1, 4, 6.0), (1, 4, 6.0)),
    ([10, 20, 5, 11, 12], (2, 3, 15.0), (2, 4, 9.0)),
    ([7, 7, 7, 7], (1, 1, 0.0), (1, 3, 0.0)),
    ([5, 5, 7, 9, 9], (1, 4, 4.0), (2, 4, -4.0)),
    ([10, 12, 14, 12, 10], (1, 3, 4.0), (1, 3, -4.0)),
    ([10, 14], (1, 2, 4.0), None),
    ([10], (1, 1, 0.0), None),
]


def _move(row):
    return None if row is None else (row["start"], row["end"], row["amount"])


@pytest.mark.parametrize("closes,extrema,span", HAND_CASES)
def test_hand_cases(spark, closes, extrema, span):
    df = series(spark, closes)
    lo, hi = moves.extrema_parts("close")
    from pyspark.sql import functions as F

    ext = df.groupBy("quote").agg(F.min(lo).alias("lo"), F.min(hi).alias("hi")).select(
        moves.extrema_move(F.col("lo"), F.col("hi")).alias("m")
    ).first()["m"]
    assert _move(ext) == (day(extrema[0]), day(extrema[1]), extrema[2])
    best = moves.span_best(df, ["quote"]).first()
    assert best["rows"] == len(closes)
    want = None if span is None else (day(span[0]), day(span[1]), span[2])
    assert _move(best["move"]) == want


def test_sliding_runs(spark):
    df = series(spark, [10, 11, 13, 16])
    got = sorted(tuple(r) for r in moves.sliding_moves(df, 3).collect())
    assert got == [("AAA", day(1), day(3), -3.0), ("AAA", day(2), day(4), -5.0)]
    got = [tuple(r) for r in moves.sliding_moves(df, 9).collect()]
    assert got == [("AAA", day(1), day(4), -6.0)]


def test_all_widths_lists_every_run(spark):
    df = series(spark, [10, 11, 13, 16, 12, 9])
    runs = moves.span_candidates(df, ["quote"]).collect()
    assert len(runs) == (6 - 1) * (6 - 2) // 2
    assert all(r["width"] >= 3 for r in runs)


def _brute_span(closes):
    best = None
    for s in range(len(closes)):
        for e in range(s + 2, len(closes)):
            amount = closes[s] - closes[e]
            key = (-abs(amount), e - s + 1, s)
            if best is None or key < best[0]:
                best = (key, (day(s + 1), day(e + 1), amount))
    return None if best is None else best[1]


def test_span_search_equals_listing_every_run(spark):
    rnd = random.Random(7)
    groups = []
    for g in range(60):
        n = rnd.randint(0, 14)
        # Few distinct values make ties of prices and of magnitudes common.
        groups.append([float(rnd.randint(1, 6)) for _ in range(n)])
    rows = [(f"Q{g}", day(i + 1), c) for g, closes in enumerate(groups) for i, c in enumerate(closes)]
    df = spark.createDataFrame(rows, "quote STRING, date DATE, close DOUBLE")
    got = {r["quote"]: _move(r["move"]) for r in moves.span_best(df, ["quote"]).collect()}
    for g, closes in enumerate(groups):
        if closes:
            assert got[f"Q{g}"] == _brute_span(closes), closes


BOUNDARY = {-29: 1, -28: 10, -27: 20, -21: 24, -20: 25, -10: 28, -1: 30, 0: 500, 1: 60, 10: 58, 20: 55, 21: 54,
            27: 50, 28: 40, 29: 2}


@pytest.mark.parametrize(
    "profile,before,after",
    [(EXTREMA, (-28, -1, 20.0), (1, 28, 20.0)), (SPAN, (-27, -1, -10.0), (1, 27, 10.0)),
     (SPAN21, (-20, -1, -5.0), (1, 20, 5.0))],
)
def test_window_bounds_of_each_profile(spark, profile, before, after):
    rel = dt.date(2016, 6, 15)
    prices = spark.createDataFrame(
        [("AAA", rel + dt.timedelta(days=k), float(v)) for k, v in BOUNDARY.items()], "quote STRING, date DATE, close DOUBLE"
    )
    events = spark.createDataFrame([("AAA", rel, 2)], "quote STRING, relDate DATE, qtr INT")
    row = event_moves(events, prices, profile).first()

    def shift(m):
        return (rel + dt.timedelta(days=m[0]), rel + dt.timedelta(days=m[1]), m[2])

    assert _move(row["maxMovePrior"]) == shift(before)
    assert _move(row["maxMoveAfter"]) == shift(after)


def test_empty_and_short_windows(spark):
    rel = dt.date(2016, 6, 15)
    prices = spark.createDataFrame(
        [("AAA", rel + dt.timedelta(days=k), float(k)) for k in (3, 4)], "quote STRING, date DATE, close DOUBLE"
    )
    events = spark.createDataFrame([("AAA", rel, 2), ("ZZZ", rel, 2)], "quote STRING, relDate DATE, qtr INT")
    got = {r["quote"]: r for r in event_moves(events, prices, SPAN).collect()}
    assert _move(got["AAA"]["maxMovePrior"]) == (rel - dt.timedelta(days=28), rel, 0.0)
    assert got["AAA"]["maxMoveAfter"] is None
    assert _move(got["ZZZ"]["maxMoveAfter"]) == (rel, rel + dt.timedelta(days=28), 0.0)
    got = {r["quote"]: r for r in event_moves(events, prices, EXTREMA).collect()}
    assert _move(got["ZZZ"]["maxMovePrior"]) == (dt.date(1970, 1, 1), dt.date(1970, 1, 2), 0.0)
    assert _move(got["AAA"]["maxMoveAfter"]) == (rel + dt.timedelta(days=3), rel + dt.timedelta(days=4), 1.0)
    got = {r["quote"]: r for r in event_moves(events, prices, SPAN21).collect()}
    assert got["ZZZ"]["maxMovePrior"] is None and got["AAA"]["maxMoveAfter"] is None


def test_symbols_do_not_affect_each_other(spark):
    a = series(spark, [10, 20, 5, 11, 12], "AAA")
    b = series(spark, [1, 2, 3, 100, 0], "BBB")
    alone = moves.span_best(a, ["quote"]).first()["move"]
    both = {r["quote"]: r["move"] for r in moves.span_best(a.unionByName(b), ["quote"]).collect()}
    assert both["AAA"] == alone


def test_release_day_price_has_no_effect(spark):
    rel = dt.date(2016, 6, 15)
    base = [("AAA", rel + dt.timedelta(days=k), float(v)) for k, v in BOUNDARY.items() if k != 0]
    with_day = base + [("AAA", rel, 1000.0)]
    events = spark.createDataFrame([("AAA", rel, 2)], "quote STRING, relDate DATE, qtr INT")
    for profile in (EXTREMA, SPAN, SPAN21):
        a = event_moves(events, spark.createDataFrame(base, "quote STRING, date DATE, close DOUBLE"), profile).first()
        b = event_moves(events, spark.createDataFrame(with_day, "quote STRING, date DATE, close DOUBLE"), profile).first()
        assert a == b


def test_span_never_exceeds_extrema(spark):
    rnd = random.Random(11)
    rows = [(f"Q{g}", day(i + 1), float(rnd.randint(1, 50))) for g in range(30) for i in range(rnd.randint(3, 12))]
    df = spark.createDataFrame(rows, "quote STRING, date DATE, close DOUBLE")
    from pyspark.sql import functions as F

    lo, hi = moves.extrema_parts("close")
    ext = {r["quote"]: r["m"]["amount"] for r in df.groupBy("quote").agg(F.min(lo).alias("lo"), F.min(hi).alias("hi"))
           .select("quote", moves.extrema_move(F.col("lo"), F.col("hi")).alias("m")).collect()}
    span = {r["quote"]: r["move"]["amount"] for r in moves.span_best(df, ["quote"]).collect()}
    two = {r["quote"]: r["move"]["amount"] for r in moves.span_best(df, ["quote"], min_rows=2).collect()}
    for q in ext:
        assert abs(span[q]) <= ext[q]
        # With runs of two rows allowed, the largest span is the full high-low range.
        assert abs(two[q]) == ext[q]


def test_input_order_does_not_matter(spark):
    rows = [("AAA", day(i + 1), float(c)) for i, c in enumerate([10, 20, 5, 11, 12, 12, 3, 9])]
    a = spark.createDataFrame(rows, "quote STRING, date DATE, close DOUBLE")
    b = spark.createDataFrame(list(reversed(rows)), "quote STRING, date DATE, close DOUBLE").repartition(3)
    assert moves.span_best(a, ["quote"]).collect() == moves.span_best(b, ["quote"]).collect()
    assert sorted(moves.sliding_moves(a, 3).collect()) == sorted(moves.sliding_moves(b, 3).collect())
