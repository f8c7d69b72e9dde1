"""Grouped arrays, positions and approximate percentiles, checked against
plain Python over the same rows."""

from __future__ import annotations

import math
from collections import defaultdict

from eventmoves.operators import screens
from eventmoves.plans import records, trend


def test_releases_by_quarter(spark, sf_mid):
    releases = [tuple(r) for r in trend.typed_releases(spark, sf_mid).collect()]
    want = defaultdict(list)
    for quote, day, qtr in releases:
        want[(quote, qtr)].append(day)
    got = records.releases_by_quarter(spark, sf_mid).collect()
    assert len(got) == len(want)
    for row in got:
        days = [r["releaseDate"] for r in row["releases"]]
        assert days == sorted(want[(row["quote"], row["qtr"])])
        assert row["n"] == len(days)
        assert all(r["quote"] == row["quote"] and r["qtr"] == row["qtr"] for r in row["releases"])


def test_release_dates_keep_every_copy(spark, sf_mid):
    raw = spark.read.parquet(f"{sf_mid}/earnings_releases.parquet").collect()
    want = defaultdict(list)
    for r in raw:
        if r["release_date"] is not None and r["qtr"] is not None:
            want[(r["quote"].strip(" \t").upper(), r["qtr"])].append(r["release_date"])
    got = {(r["quote"], r["qtr"]): (r["dates"], r["n"]) for r in records.release_dates_by_symbol_quarter(spark, sf_mid).collect()}
    assert got == {k: (sorted(v), len(v)) for k, v in want.items()}


def _rank_ok(values, p, got, slack):
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    # Equal values share every rank they span.
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


def test_quantiles_within_rank_error(spark, sf_mid):
    report = trend.flagship(spark, sf_mid)
    rows = report.collect()
    by_q = defaultdict(list)
    for r in rows:
        by_q[r["qtr"]].append(r)
    for row in screens.approx_move_quantiles(report).collect():
        group = by_q[row["qtr"]]
        assert row["n"] == len(group)
        for side in ("bMove", "aMove"):
            values = [r[side] for r in group]
            for p, col in ((0.5, "P50"), (0.9, "P90"), (0.99, "P99")):
                assert _rank_ok(values, p, row[f"{side}{col}"], 0.01 * len(group))


def test_top_moves_ranked_with_ties(spark):
    rows = [("A", 1, "2020-01-02", 5.0), ("B", 1, "2020-01-03", 5.0), ("C", 1, "2020-02-01", 7.0),
            ("D", 1, "2020-02-02", 1.0), ("E", 2, "2020-04-01", 3.0)]
    df = spark.createDataFrame(rows, "quote STRING, qtr INT, relDate STRING, aMove DOUBLE").selectExpr(
        "quote", "qtr", "CAST(relDate AS DATE) AS relDate", "aMove")
    got = [(r["qtr"], r["rank"], r["quote"]) for r in screens.top_release_moves(df, 2).orderBy("qtr", "rank").collect()]
    assert got == [(1, 1, "C"), (1, 2, "A"), (2, 1, "E")]


def test_nested_records_round_trip(spark, sf_mid):
    nested = trend.nest_release_moves(spark, sf_mid)
    flat = nested.select(
        "earningsData.quote", "earningsData.qtr", nested["earningsData.releaseDate"].alias("relDate"),
        nested["maxMovePrior.start"].alias("bMoveStart"), nested["maxMovePrior.end"].alias("bMoveEnd"),
        nested["maxMovePrior.amount"].alias("bMove"), nested["maxMoveAfter.start"].alias("aMoveStart"),
        nested["maxMoveAfter.end"].alias("aMoveEnd"), nested["maxMoveAfter.amount"].alias("aMove"),
    )
    assert sorted(map(tuple, flat.collect())) == sorted(map(tuple, trend.flagship(spark, sf_mid).collect()))


def test_partition_row_counts_cover_every_price(spark, sf_mid):
    from eventmoves.plans import storage

    counts = {r["part"]: r["rows"] for r in storage.partition_row_counts(spark, sf_mid, parts=4).collect()}
    assert sorted(counts) == [0, 1, 2, 3]
    total = trend.typed_prices(spark, sf_mid).count()
    assert sum(counts.values()) == total
    # Range partitioning samples the dates, so parts are of similar size.
    assert max(counts.values()) < 2 * total / 4
