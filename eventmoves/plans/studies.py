"""Jobs that put the moves around releases in context: how unusual they are, how long
they last, whether they follow surprises, and what to expect of the next release.

Each job takes a session, the folder holding the tables and its parameters,
and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmoves.functions.dates import DEFAULT_AS_OF, EPOCH, as_date
from eventmoves.functions.text import dollar_amount, normalize_quote, usable_close
from eventmoves.operators import studies
from eventmoves.operators.history import adjusted_history
from eventmoves.operators.windows import AFTER, event_window_join
from eventmoves.plans.inputs import profile_prices, profile_releases, typed_prices, typed_releases
from eventmoves.plans.profiles import EXTREMA, SPAN
from eventmoves.plans.reports import event_moves
from eventmoves.plans.trend import flagship, trend_report
from eventmoves.session import written
from eventmoves.sources import tables
from eventmoves.sources.release_pages import page_tables, table_rows


def _measured(side: str) -> Column:
    """The size of a flagship move, null for a window without prices."""
    return F.when(F.col(f"{side}MoveStart") != F.lit(EPOCH), F.col(f"{side}Move"))


def release_moves_vs_ordinary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether the moves around a release are unusual: the share of all
    four-week windows of the same stock whose high-to-low move is smaller."""
    prices = profile_prices(typed_prices(spark, data_dir, with_adj_close=False), as_of, EXTREMA)
    sizes = studies.window_sizes(prices, EXTREMA.days).where(F.date_add("date", EXTREMA.days - 1) <= F.lit(as_date(as_of)))
    report = flagship(spark, data_dir, as_of)
    ranked = studies.share_below(report.withColumns({"_b": _measured("b"), "_a": _measured("a")}), sizes, ["_b", "_a"], ["quote", "qtr", "relDate", "bMove", "aMove"])
    return ranked.select("quote", "qtr", "relDate", "bMove", "aMove", "windows", F.col("_b").alias("bShare"), F.col("_a").alias("aShare"))


def span_move_width_profile(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per symbol and quarter, how many trading days the largest span moves
    before and after releases last, to tell sharp jumps from slow drifts."""
    events = profile_releases(typed_releases(spark, data_dir), as_of, SPAN)
    moves = event_moves(events, profile_prices(typed_prices(spark, data_dir, with_adj_close=False), as_of, SPAN), SPAN)
    measures = []
    for side, width in (("b", F.col("maxMovePrior.width")), ("a", F.col("maxMoveAfter.width"))):
        measures += [
            F.count(width).alias(f"{side}Moves"), F.avg(width).alias(f"avg{side.upper()}Days"),
            F.min(width).alias(f"min{side.upper()}Days"), F.max(width).alias(f"max{side.upper()}Days"),
        ]
    return moves.groupBy("quote", "qtr").agg(F.count("*").alias("releases"), *measures)


def surprise_move_response(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each release's earnings surprise, from the estimate and the reported
    amount on calendar pages, beside the span moves before and after it."""
    pages = tables.read_table(spark, data_dir, "release_pages", ["page_id", "quote", "http_status", "fetched_at", "html"])
    rows = table_rows(page_tables(pages, ["fetched_at"]), ["fetched_at"]).where("reason is null")
    amounts = rows.select(
        normalize_quote("quote").alias("quote"), "releaseDate", "qtr", "fetched_at", "pageId", "rowNo",
        dollar_amount(F.get("cells", 2)).alias("epsEstimate"), dollar_amount(F.get("cells", 3)).alias("epsActual"),
    ).where("epsEstimate is not null and epsActual is not null")
    newest = F.max(F.struct("fetched_at", "pageId", "rowNo", "epsEstimate", "epsActual"))
    surprises = amounts.groupBy("quote", "releaseDate", "qtr").agg(newest.alias("_n")).select("quote", "releaseDate", "qtr", "_n.epsEstimate", "_n.epsActual")
    report = trend_report(typed_prices(spark, data_dir, with_adj_close=False), surprises, as_of, SPAN)
    outcome = F.when(F.col("epsActual") > F.col("epsEstimate"), "beat").when(F.col("epsActual") < F.col("epsEstimate"), "miss").otherwise("met")
    return report.join(surprises.withColumnRenamed("releaseDate", "relDate"), ["quote", "qtr", "relDate"]).select(
        "quote", "qtr", "relDate", "epsEstimate", "epsActual", outcome.alias("outcome"),
        "bMoveStart", "bMoveEnd", "bMove", "aMoveStart", "aMoveEnd", "aMove",
    )


def upcoming_release_outlook(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """For each symbol's next expected release, how far the stock moved around
    past releases of the same quarter, beside its latest price.

    Of a reported period only the date scraped last counts, so a release that moved doesn't
    stay in the calendar under its old date.
    """
    day = F.lit(as_date(as_of))
    scraped = tables.read_table(spark, data_dir, "earnings_releases", ["quote", "release_date", "qtr", "period", "scraped_at", "release_id"])
    current = scraped.where("release_date is not null and qtr is not null").groupBy(normalize_quote("quote").alias("quote"), "period").agg(
        F.max(F.struct("scraped_at", "release_id", "release_date", F.col("qtr").cast("int").alias("qtr"))).alias("_c")
    )
    coming = current.where(F.col("_c.release_date") > day).groupBy("quote").agg(F.min(F.struct("_c.release_date", "_c.qtr")).alias("_n"))
    coming = coming.select("quote", F.col("_n.release_date").alias("relDate"), "_n.qtr")
    b, a = _measured("b"), _measured("a")
    past = flagship(spark, data_dir, as_of).groupBy("quote", "qtr").agg(
        F.count(b).alias("bReleases"), F.avg(b).alias("avgBMove"), F.max(b).alias("maxBMove"),
        F.count(a).alias("aReleases"), F.avg(a).alias("avgAMove"), F.max(a).alias("maxAMove"),
    )
    # The latest day's price of record, without reducing all earlier days first.
    feed = tables.read_table(spark, data_dir, "daily_prices", ["quote", "trade_date", "fetched_at", "fetch_id", "close"])
    latest = feed.where(usable_close("close") & (F.col("trade_date") <= day)).groupBy(normalize_quote("quote").alias("quote")).agg(
        F.max(F.struct("trade_date", "fetched_at", "fetch_id", "close")).alias("_p")
    )
    return coming.join(past, ["quote", "qtr"], "left").join(latest, "quote", "left").select(
        "quote", "relDate", "qtr", F.coalesce("bReleases", F.lit(0)).alias("bReleases"), "avgBMove", "maxBMove",
        F.coalesce("aReleases", F.lit(0)).alias("aReleases"), "avgAMove", "maxAMove",
        F.col("_p.trade_date").alias("lastDate"), F.col("_p.close").alias("lastClose"),
    )


def release_event_study(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 20) -> DataFrame:
    """On which trading days around a release stocks really move: the average
    return beyond the market's, day by day, per fiscal quarter."""
    prices = adjusted_history(tables.daily_prices(spark, data_dir)).where(F.col("date") <= F.lit(as_date(as_of)))
    return studies.event_study(profile_releases(typed_releases(spark, data_dir), as_of, EXTREMA), prices, days)


def release_move_forecast(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, history_days: int = 730) -> DataFrame:
    """How far each stock will move in the four weeks after its releases since
    the start of last year, coming ones included, beside what it did where that is known.

    A size is the highest price over the lowest, less 1.  The forecast is the typical size of
    the stock's four-week windows that ended in the ``history_days`` before the release; a
    stock without any gets that of all stocks before last year.
    """
    day, start = as_date(as_of), as_date(as_of).replace(year=as_date(as_of).year - 1, month=1, day=1)
    prices = adjusted_history(tables.daily_prices(spark, data_dir)).where(F.col("date") <= F.lit(day)).select("quote", "date", F.col("adjClose").alias("close"))
    releases = typed_releases(spark, data_dir).where(F.col("releaseDate") >= F.lit(start)).select("quote", "qtr", F.col("releaseDate").alias("relDate"))
    # Written, so that the steps below don't each adjust the whole price history again.
    sized = written(studies.relative_sizes(prices, EXTREMA.days), "window_sizes")
    sizes = sized.where(F.col("end") <= F.lit(day))
    typical = studies.typical_before(releases, sizes.where(F.col("end") >= F.date_sub(F.lit(start), history_days)), history_days)
    others = sizes.where(F.col("end") < F.lit(start)).agg(F.exp(F.avg(F.log1p("size"))).alias("all")).first()["all"] or 1.0
    after = event_window_join(releases, sized.where(F.col("date") > F.lit(start)), EXTREMA.days).where(F.col("side") == AFTER).where(F.date_add("relDate", EXTREMA.days) <= F.lit(day))
    actual = after.groupBy("quote", "qtr", "relDate").agg((F.max("close") / F.min("close") - 1).alias("actual"))
    return typical.join(actual, ["quote", "qtr", "relDate"], "left").select(
        "quote", "qtr", "relDate", "actual", F.coalesce("typical", F.lit(others - 1)).alias("predicted")
    )
