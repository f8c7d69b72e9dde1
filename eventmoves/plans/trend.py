"""Jobs of the move report and the summaries built on it.

Each job takes a session, the folder holding the tables and its parameters,
and returns a lazy DataFrame.  Jobs whose purpose includes writing the report
write it and return the rows read back from what was written.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmoves.functions.dates import DEFAULT_AS_OF, as_date, years_before
from eventmoves.functions.text import normalize_quote, usable_close
from eventmoves.operators import filters, screens
from eventmoves.operators.windows import AFTER, BEFORE, event_window_join, rows_near_events
from eventmoves.plans.inputs import (
    normalized_ticker,
    profile_prices,
    profile_releases,
    typed_prices,
    typed_releases,
)
from eventmoves.plans.profiles import EXTREMA, SPAN, SPAN21, Profile
from eventmoves.plans.reports import event_moves, flat_report, nest_report, unsigned_report
from eventmoves.session import scratch_path
from eventmoves.sources import tables
from eventmoves.sources.records import price_of_record
from eventmoves.sources.report_csv import read_report_csv, write_report_csv


def trend_report(
    prices: DataFrame,
    releases: DataFrame,
    as_of=DEFAULT_AS_OF,
    profile: Profile = EXTREMA,
    value: str = "close",
    quarter: int | None = None,
) -> DataFrame:
    """The flat move report of ``profile`` from typed prices and releases."""
    events = profile_releases(releases, as_of, profile, quarter)
    history = profile_prices(prices, as_of, profile)
    return flat_report(event_moves(events, history, profile, value=value))


def _written(spark: SparkSession, report: DataFrame, out: str | None, label: str) -> DataFrame:
    out = out or scratch_path(spark, label)
    write_report_csv(report, out)
    return read_report_csv(spark, out)


def earnings_trend_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """For each release of the last four full years, the largest high-to-low
    close move in the four weeks before and after it; written as one CSV per
    symbol under ``out`` and returned as read back."""
    report = trend_report(typed_prices(spark, data_dir, with_adj_close=False), typed_releases(spark, data_dir), as_of)
    return _written(spark, report, out, "earnings_trend_report")


def earnings_trend_span(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """For each release, the signed largest move over runs of three or more
    trading days strictly inside the four weeks before and after it."""
    return trend_report(typed_prices(spark, data_dir, with_adj_close=False), typed_releases(spark, data_dir), as_of, SPAN)


def moves_by_quarter(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, quarter: int = 1) -> DataFrame:
    """One reported quarter's releases across recent years with the signed
    largest span move in the 20 days before and after each."""
    return trend_report(
        typed_prices(spark, data_dir, with_adj_close=False), typed_releases(spark, data_dir), as_of, SPAN21, quarter=quarter
    )


def moves_by_all_quarters(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 20-day span moves of every quarter's releases across recent years,
    in one run: the rows of ``moves_by_quarter`` for quarters 1 to 4 together."""
    return trend_report(
        typed_prices(spark, data_dir, with_adj_close=False), typed_releases(spark, data_dir), as_of, SPAN21
    )


def symbol_trend_report(
    spark: SparkSession, data_dir: str, ticker: str = " hx7", as_of=DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """The flagship report of one ticker as a user types it, written as CSV."""
    q = normalized_ticker(ticker)
    prices = typed_prices(spark, data_dir, with_adj_close=False).where(F.col("quote") == q)
    releases = typed_releases(spark, data_dir).where(F.col("quote") == q)
    return _written(spark, trend_report(prices, releases, as_of), out, "symbol_trend_report")


def symbol_span_report(spark: SparkSession, data_dir: str, ticker: str = " hx7", as_of=DEFAULT_AS_OF) -> DataFrame:
    """The span-profile report of one ticker as a user types it."""
    q = normalized_ticker(ticker)
    prices = typed_prices(spark, data_dir, with_adj_close=False).where(F.col("quote") == q)
    releases = typed_releases(spark, data_dir).where(F.col("quote") == q)
    return trend_report(prices, releases, as_of, SPAN)


def symbol_moves_by_quarter(spark: SparkSession, data_dir: str, ticker: str = " hx7", q: int = 1, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One reported quarter's releases of one ticker as a user types it, with
    the signed largest span move in the 20 days before and after each."""
    quote = normalized_ticker(ticker)
    prices = typed_prices(spark, data_dir, with_adj_close=False).where(F.col("quote") == quote)
    releases = typed_releases(spark, data_dir).where(F.col("quote") == quote)
    return trend_report(prices, releases, as_of, SPAN21, quarter=q)


def watchlist_trend_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The flagship report for every watched symbol, in one run."""
    watched = filters.watched_quotes(tables.read_table(spark, data_dir, "watchlist", ["quote"]))
    prices = filters.select_symbols(typed_prices(spark, data_dir, with_adj_close=False), watched)
    releases = filters.select_symbols(typed_releases(spark, data_dir), watched)
    return trend_report(prices, releases, as_of)


def earnings_trend_adjusted(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The flagship report measured on adjusted closes; days without a usable
    adjusted close are left out of the windows."""
    prices = typed_prices(spark, data_dir).where(usable_close("adjClose"))
    return trend_report(prices, typed_releases(spark, data_dir), as_of, value="adjClose")


def report_backfill_by_year(spark: SparkSession, data_dir: str, as_of_dates=None) -> DataFrame:
    """The flagship report as of each given day, tagged ``asOf``.

    One plan for all days: each release is tagged, by an equi-join on the
    year, with every ``asOf`` whose look-back holds it, carrying that day's
    price range, and the prices are scanned once for all of them.  The list of
    days is a parameter, so the broadcast tag table is as small as the list.
    """
    days = sorted({as_date(d) for d in (as_of_dates or [f"{y}-03-10" for y in range(2016, 2027)])})
    spec = [(d, d.year, years_before(d, EXTREMA.history_years), d) for d in days]
    runs = spark.createDataFrame(spec, "asOf DATE, runYear INT, priceFrom DATE, priceTo DATE")
    # A release of year y is in the look-back of every day of years y+1 .. y+4.
    years = F.explode(F.sequence(F.year("releaseDate") + 1, F.year("releaseDate") + 4)).alias("runYear")
    releases = typed_releases(spark, data_dir).select("quote", "releaseDate", "qtr", years)
    events = releases.join(F.broadcast(runs), "runYear").select(
        "asOf", "quote", F.col("releaseDate").alias("relDate"), "qtr", "priceFrom", "priceTo"
    )
    lo, hi = min(s[2] for s in spec), max(s[3] for s in spec)
    prices = filters.prices_between_closed(typed_prices(spark, data_dir, with_adj_close=False), lo, hi)
    moves = event_moves(
        events, prices, EXTREMA, keys=["asOf", "quote", "relDate", "qtr"], price_from="priceFrom", price_to="priceTo"
    )
    return flat_report(moves, keys=["asOf", "quote", "relDate", "qtr"])


def report_as_known_by_year(spark: SparkSession, data_dir: str, as_of_dates=None) -> DataFrame:
    """The flagship report as it could have been computed on each given day:
    only price rows fetched and releases scraped by the end of that day count.

    Each raw price row is tagged with every run day whose price range holds
    its trade date and that comes after its fetch, then de-duplicated per run
    day; run days match years by an equi-join against the broadcast list of
    days, so each row meets at most five candidate days.  Output: ``asOf``
    and the report columns, one row per (asOf, quote, qtr, relDate).
    """
    days = sorted({as_date(d) for d in (as_of_dates or [f"{y}-03-10" for y in range(2016, 2027)])})
    cut = [_dt.datetime.combine(d + _dt.timedelta(days=1), _dt.time(0), tzinfo=_dt.timezone.utc) for d in days]
    spec = [(d, d.year, years_before(d, EXTREMA.history_years), c) for d, c in zip(days, cut)]
    runs = F.broadcast(spark.createDataFrame(spec, "asOf DATE, runYear INT, priceFrom DATE, knownBefore TIMESTAMP"))

    raw = tables.read_table(spark, data_dir, "daily_prices", ["quote", "trade_date", "close", "fetched_at", "fetch_id"])
    lo, hi = min(s[2] for s in spec), max(s[0] for s in spec)
    raw = raw.where(F.col("trade_date").between(F.lit(lo), F.lit(hi)) & usable_close("close"))
    # A trade date of year y lies in the price range of run days of years y .. y+4.
    tagged = raw.withColumn("runYear", F.explode(F.sequence(F.year("trade_date"), F.year("trade_date") + 4)))
    known = tagged.join(runs, "runYear").where(
        (F.col("fetched_at") < F.col("knownBefore"))
        & F.col("trade_date").between(F.col("priceFrom"), F.col("asOf"))
    )
    prices = known.groupBy("asOf", normalize_quote("quote").alias("quote"), F.col("trade_date").alias("date")).agg(
        F.max(F.struct("fetched_at", "fetch_id", "close")).alias("w")
    ).select("asOf", "quote", "date", F.col("w.close").alias("close"))

    scraped = tables.read_table(spark, data_dir, "earnings_releases", ["quote", "release_date", "qtr", "scraped_at"])
    years = F.explode(F.sequence(F.year("release_date") + 1, F.year("release_date") + 4)).alias("runYear")
    events = (
        scraped.where(F.col("release_date").isNotNull() & F.col("qtr").isNotNull())
        .select(normalize_quote("quote").alias("quote"), "release_date", F.col("qtr").cast("int").alias("qtr"),
                "scraped_at", years)
        .join(runs, "runYear")
        .where(F.col("scraped_at") < F.col("knownBefore"))
        .select("asOf", "quote", F.col("release_date").alias("relDate"), "qtr")
        .distinct()
    )
    keys = ["asOf", "quote", "relDate", "qtr"]
    moves = event_moves(events, prices, EXTREMA, keys=keys, match_cols=["asOf"])
    return flat_report(moves, keys=keys)


def nest_release_moves(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The flagship result as nested records: release, move before, move after."""
    return nest_report(trend_report(typed_prices(spark, data_dir, with_adj_close=False), typed_releases(spark, data_dir), as_of))


def nest_span_moves(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The span-profile result as nested records, with signed moves."""
    return nest_report(earnings_trend_span(spark, data_dir, as_of))


def flatten_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The span-profile report with the sign of both moves dropped."""
    return unsigned_report(earnings_trend_span(spark, data_dir, as_of))


def flagship(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The flagship report as a lazy plan, without writing it."""
    return trend_report(typed_prices(spark, data_dir, with_adj_close=False), typed_releases(spark, data_dir), as_of)


def moves_by_quarter_year(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The table behind per-quarter charts: each release's two moves by
    quarter and release year."""
    return screens.moves_by_quarter_year(flagship(spark, data_dir, as_of))


def quarter_move_stats(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per symbol and quarter: releases, mean and largest moves."""
    return screens.quarter_move_stats(flagship(spark, data_dir, as_of))


def top_release_moves(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The ``k`` releases with the largest after-move per release year and quarter."""
    return screens.top_release_moves(flagship(spark, data_dir, as_of), k)


def approx_move_quantiles(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per quarter, approximate percentiles of the moves across all symbols."""
    return screens.approx_move_quantiles(flagship(spark, data_dir, as_of))


def window_coverage(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How many prices fall in each window of each flagship release, under
    the flagship range and windows and under the span range and windows."""
    events = profile_releases(typed_releases(spark, data_dir), as_of, EXTREMA)
    prices = profile_prices(typed_prices(spark, data_dir, with_adj_close=False), as_of, SPAN)
    joined = event_window_join(events, prices, EXTREMA.days)
    flagship_from = F.lit(years_before(as_of, EXTREMA.history_years))
    gap = F.abs(F.datediff("date", "relDate"))
    in_flagship = F.col("date") >= flagship_from
    in_span = gap <= SPAN.days
    before, after = F.col("side") == BEFORE, F.col("side") == AFTER
    counts = joined.groupBy("quote", "relDate", "qtr").agg(
        F.count(F.when(before & in_flagship, 1)).alias("bRows"),
        F.count(F.when(after & in_flagship, 1)).alias("aRows"),
        F.count(F.when(before & in_span, 1)).alias("spanBRows"),
        F.count(F.when(after & in_span, 1)).alias("spanARows"),
    )
    out = events.join(counts, ["quote", "relDate", "qtr"], "left")
    return out.select(
        "quote", "qtr", "relDate",
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in ("bRows", "aRows", "spanBRows", "spanARows")],
    )


def late_price_affected_releases(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, cutoff="2026-06-01T00:00:00+00:00"
) -> DataFrame:
    """The flagship releases whose window holds a price fetched after
    ``cutoff``: the report rows a late delivery can change."""
    cut = cutoff if isinstance(cutoff, _dt.datetime) else _dt.datetime.fromisoformat(str(cutoff))
    if cut.tzinfo is None:
        cut = cut.replace(tzinfo=_dt.timezone.utc)
    raw = tables.daily_prices(spark, data_dir)
    late = (
        raw.where((F.col("fetched_at") > F.lit(cut)) & usable_close("close"))
        .where(F.col("trade_date").between(F.lit(years_before(as_of, 4)), F.lit(as_date(as_of))))
        .select(normalize_quote("quote").alias("quote"), F.col("trade_date").alias("date"))
        .distinct()
    )
    events = profile_releases(typed_releases(spark, data_dir), as_of, EXTREMA)
    hit = event_window_join(events, late, EXTREMA.days, value_cols=())
    return hit.select("quote", "qtr", "relDate").distinct()


def _targets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables.read_table(spark, data_dir, "move_targets", ["quote", "target_date"])
    return (
        t.where(F.col("target_date").isNotNull())
        .select(normalize_quote("quote").alias("quote"), F.col("target_date").alias("targetDate"))
        .distinct()
    )


def _target_report(moves: DataFrame) -> DataFrame:
    return moves.select(
        "quote",
        "targetDate",
        F.col("maxMovePrior.start").alias("bMoveStart"),
        F.col("maxMovePrior.end").alias("bMoveEnd"),
        F.col("maxMovePrior.amount").alias("bMove"),
        F.col("maxMoveAfter.start").alias("aMoveStart"),
        F.col("maxMoveAfter.end").alias("aMoveEnd"),
        F.col("maxMoveAfter.amount").alias("aMove"),
    )


def _prices_near_targets(spark: SparkSession, data_dir: str, targets: DataFrame, days: int) -> DataFrame:
    """Prices of record around the targets; the feed is reduced before it is de-duplicated."""
    feed = tables.daily_prices(spark, data_dir)
    near = rows_near_events(feed, normalize_quote("quote"), F.col("trade_date"), targets, days, "targetDate")
    return price_of_record(near, with_adj_close=False)


def moves_around_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed span moves in the four weeks before and after each target date
    users entered, over the symbol's whole price history."""
    targets = _targets(spark, data_dir)
    moves = event_moves(targets, _prices_near_targets(spark, data_dir, targets, SPAN.days), SPAN, keys=["quote", "targetDate"], event_col="targetDate")
    return _target_report(moves)


def extrema_moves_around_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-to-low moves in the four weeks before and after each target date."""
    targets = _targets(spark, data_dir)
    moves = event_moves(targets, _prices_near_targets(spark, data_dir, targets, EXTREMA.days), EXTREMA, keys=["quote", "targetDate"], event_col="targetDate")
    return _target_report(moves)
