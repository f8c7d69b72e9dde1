"""Price histories and studies on made-up prices, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from eventmoves.operators.history import adjusted_history, compare_prices, price_gaps, price_versions
from eventmoves.operators.studies import event_study, relative_sizes, share_below, typical_before, window_sizes
from eventmoves.plans import studies, trend
from tests.conftest import rows_of

FEED = "quote string, trade_date date, close double, adj_close double, fetched_at timestamp, fetch_id long"
NEW_YEAR = dt.date(2024, 1, 1)  # a Monday


def day(n: int) -> dt.date:
    return NEW_YEAR + dt.timedelta(n)


def fetched(n: int) -> dt.datetime:
    return dt.datetime(2024, 6, 1) + dt.timedelta(hours=n)


def test_gaps_ignore_weekends_and_days_without_any_price(spark):
    days = {"A": [0, 1, 2, 3, 4, 7, 8, 10, 11], "B": [0, 2, 5, 8, 11], "C": [5, 7, 12], "D": [3]}
    prices = spark.createDataFrame([(q, day(n), 1.0) for q, ns in days.items() for n in ns], "quote string, date date, close double")
    # Day 9 has no price at all; B's row on Saturday (5) doesn't split the gap around it.
    assert rows_of(price_gaps(prices)) == [("B", day(10), day(10), 1), ("B", day(1), day(1), 1), ("B", day(3), day(7), 3), ("C", day(8), day(11), 3)]


def test_versions_give_the_price_known_at_any_time(spark):
    rng = random.Random(3)
    rows = [(f" a{rng.randrange(2)}", day(rng.randrange(3)), rng.choice([1.0, 2.0, None, float("nan")]), 1.0, fetched(rng.randrange(12)), rng.randrange(3)) for _ in range(150)]
    rows += rows[:20]
    versions = price_versions(spark.createDataFrame(rows, FEED)).collect()
    for now in map(fetched, range(-1, 13)):
        known = {}
        usable = [r for r in rows if r[2] in (1.0, 2.0)]
        for quote, date, close, _, seen, _ in sorted(usable, key=lambda r: (r[4], r[5], r[2])):
            if seen <= now:
                known[quote.strip().upper(), date] = close
        assert {(v.quote, v.date): v.close for v in versions if v.validFrom <= now and (v.validTo is None or v.validTo > now)} == known
    starts = sorted((v.quote, v.date, v.validFrom, v.close) for v in versions)
    assert all(a[3] != b[3] for a, b in zip(starts, starts[1:]) if a[:2] == b[:2])


def test_adjusted_history_follows_steps_inside_fetches(spark):
    """A stock that splits 2 for 1 on day 3; each fetch has a scale of its own."""
    closes = {0: 100.0, 1: 110.0, 2: 120.0, 3: 61.0, 4: 60.0, 7: 66.0}
    true = {n: c / (2 if n < 3 else 1) for n, c in closes.items()}
    fetches = [(1, 5, [0, 1, 2], 2.0), (2, 6, [1, 2, 3, 4], 0.7), (3, 7, [4], 3.0), (4, 8, [7], 1.0)]
    rows = [("x", day(n), closes[n], true[n] * scale, fetched(seen), fetch) for fetch, seen, ns, scale in fetches for n in ns]
    rows += rows[:3] + [("x", day(5), float("nan"), 1.0, fetched(1), 9), ("x", day(4), 60.0, None, fetched(9), 10), ("y", day(1), 5.0, float("inf"), fetched(1), 11)]
    got = {(r.quote, r.date): (r.close, r.adjClose, r.bridged) for r in adjusted_history(spark.createDataFrame(rows, FEED)).collect()}
    assert got.pop(("Y", day(1))) == (5.0, 5.0, False)
    assert {d: (c, b) for (_, d), (c, _, b) in got.items()} == {day(n): (c, n == 4) for n, c in closes.items()}
    for n, price in true.items():
        assert got["X", day(n)][1] == pytest.approx(price)


def test_compared_prices(spark):
    schema = "quote string, date date, close double"
    feed = spark.createDataFrame([("A", day(0), 1.0), ("A", day(1), 2.0), ("A", day(2), 3.0), ("B", day(0), 1.0)], schema)
    files = spark.createDataFrame([("A", day(1), 2.0), ("A", day(2), 3.5), ("A", day(3), 4.0), ("C", day(0), 1.0)], schema)
    assert rows_of(compare_prices(feed, files)) == [
        ("A", 1, 1, 2, 1, day(2), day(2), 0.5), ("B", 1, 0, 0, 0, None, None, None), ("C", 0, 1, 0, 0, None, None, None),
    ]


def test_shares_count_only_smaller_windows(spark):
    prices = spark.createDataFrame([("A", day(n), float(c)) for n, c in enumerate([1, 2, 4, 4, 4])], "quote string, date date, close double")
    sizes = window_sizes(prices, 2)  # 1, 2, 0, 0, 0
    rows = spark.createDataFrame([("A", 1, 1.0, 2.0), ("A", 2, 0.0, None), ("A", 3, 9.0, 1.0), ("B", 1, 1.0, 1.0)], "quote string, k int, x double, y double")
    assert rows_of(share_below(rows, sizes, ["x", "y"], ["quote", "k"])) == [
        ("A", 1, 5, 0.6, 0.8), ("A", 2, 5, 0.0, None), ("A", 3, 5, 1.0, 0.6), ("B", 1, 0, None, None),
    ]


def test_event_study_equals_plain_python(spark):
    rng = random.Random(8)
    market = [n for n in range(60) if day(n).weekday() < 5]
    prices = {(q, n): rng.uniform(5, 9) for q in "ABC" for n in [*market, 5] if rng.random() < 0.9}
    events = [(q, day(rng.randrange(-5, 70)), rng.randint(1, 2)) for q in "ABCD" for _ in range(6)]
    events = sorted(set(events))
    days = sorted({n for _, n in prices if day(n).weekday() < 5})
    returns = {(q, i): prices[q, days[i]] / prices[q, days[i - 1]] - 1 for q in "ABC" for i in range(1, len(days)) if (q, days[i]) in prices and (q, days[i - 1]) in prices}
    of_day = defaultdict(list)
    for (_, i), r in returns.items():
        of_day[i].append(r)
    found = defaultdict(list)
    for q, date, qtr in events:
        zero = next((i for i, n in enumerate(days) if day(n) >= date), None)
        for k in range(-3, 4) if zero is not None else ():
            if (q, zero + k) in returns:
                found[qtr, k].append(returns[q, zero + k] - sum(of_day[zero + k]) / len(of_day[zero + k]))
    table = spark.createDataFrame([(q, day(n), c) for (q, n), c in prices.items()], "quote string, date date, adjClose double")
    got = {(r.qtr, r.day): r for r in event_study(spark.createDataFrame(events, "quote string, relDate date, qtr int"), table, 3).collect()}
    assert got.keys() == found.keys()
    for (qtr, k), own in found.items():
        row = got[qtr, k]
        assert row.releases == len(own)
        assert row.avgExcess == pytest.approx(sum(own) / len(own))
        assert row.avgAbsExcess == pytest.approx(sum(map(abs, own)) / len(own))
        assert row.cumExcess == pytest.approx(sum(sum(v) / len(v) for (q, j), v in found.items() if q == qtr and j <= k))


def test_typical_sizes_average_only_windows_before_events(spark, capsys):
    rng = random.Random(4)
    closes = {(q, n): rng.uniform(5, 9) for q in ("A", "B", None) for n in range(60) if rng.random() < 0.7}
    events = [(q, rng.randint(1, 2), day(rng.randrange(-5, 80))) for q in ("A", "B", "C", None) for _ in range(8)]
    events += events[:2] + [("A", 1, None)]
    prices = spark.createDataFrame([(q, day(n), c) for (q, n), c in closes.items()], "quote string, date date, close double")
    sizes = spark.createDataFrame(relative_sizes(prices, 5).collect(), "quote string, date date, close double, end date, size double")
    typical = typical_before(spark.createDataFrame(events, "quote string, qtr int, relDate date"), sizes, 10)
    expected = []
    for quote, qtr, date in events[:-1]:
        past = []
        for q, n in closes:
            if q == quote and date - dt.timedelta(10) <= day(n + 4) < date:
                ahead = [closes[q, m] for m in range(n, n + 5) if (q, m) in closes]
                past.append(max(ahead) / min(ahead))
        expected.append((str(quote), qtr, date, round(math.prod(past) ** (1 / len(past)) - 1, 9) if past else None))
    got = [(str(r.quote), r.qtr, r.relDate, r.typical if r.typical is None else round(r.typical, 9)) for r in typical.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    # A frame over the history would be summed anew for each of its days.
    typical.explain()
    assert "Window" not in capsys.readouterr().out


def test_forecast_adjusts_the_price_history_once(spark, sf_small):
    files = studies.release_move_forecast(spark, sf_small).inputFiles()
    assert any("earnings_releases" in f for f in files) and not any("daily_prices" in f for f in files)


def test_forecast_beats_one_size_for_all(spark, data_root):
    rows = studies.release_move_forecast(spark, f"{data_root}/sf0.1").collect()
    assert all(r.predicted >= 0 for r in rows) and len({(r.quote, r.qtr, r.relDate) for r in rows}) == len(rows)
    known = [r for r in rows if r.actual is not None]
    middle = sorted(r.actual for r in known)[len(known) // 2]
    assert len(known) >= 200
    assert sum(abs(r.actual - r.predicted) for r in known) < 0.9 * sum(abs(r.actual - middle) for r in known)


def test_nested_span_moves(spark, sf_small):
    flat = {(r.quote, r.relDate, r.qtr): tuple(r)[3:] for r in trend.earnings_trend_span(spark, sf_small).collect()}
    nested = {tuple(r.earningsData): (*r.maxMovePrior, *r.maxMoveAfter) for r in trend.nest_span_moves(spark, sf_small).collect()}
    assert nested == flat
