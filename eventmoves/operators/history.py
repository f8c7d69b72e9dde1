"""Price histories: missing days, revisions, one scale for all downloads, and
the comparison of two sources.

Windows here are partitioned by symbol over rows that are unique per trading day, or by
(symbol, day) or (symbol, fetch), so that none holds more than a symbol's days or the
fetches of one day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmoves.functions.text import normalize_quote, usable_close
from eventmoves.sources.records import price_of_record


def market_calendar(days: DataFrame) -> DataFrame:
    """Each distinct ``date`` among the market days, which are those from Monday to Friday.

    Output: ``date, open`` (whether it is a market day), ``earlier`` (how many came
    before it), ``previous`` and ``next`` (the market days on either side).  The window
    runs over distinct days, a few hundred for each year.
    """
    open_day = F.dayofweek("date").between(2, 6)
    market = F.when(open_day, F.col("date"))
    before = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    return days.select("date").distinct().select(
        "date",
        open_day.alias("open"),
        F.count(market).over(before).cast("int").alias("earlier"),
        F.last(market, ignorenulls=True).over(before).alias("previous"),
        F.last(market, ignorenulls=True).over(after).alias("next"),
    )


def price_gaps(prices: DataFrame) -> DataFrame:
    """Runs of market days inside a symbol's history on which it has no price.

    A row on a weekend neither fills nor splits a gap; it only counts as the first or last
    day of a history.  Output: ``quote, gapStart, gapEnd, days``.
    """
    rows = prices.select("quote", "date").join(market_calendar(prices), "date")
    own, order = Window.partitionBy("quote"), Window.partitionBy("quote").orderBy("date")
    ends = rows.select("*", F.min("date").over(own).alias("_first"), F.max("date").over(own).alias("_last"))
    used = ends.where(F.col("open") | F.col("date").isin(F.col("_first"), F.col("_last")))
    steps = used.select(
        "quote",
        F.lag("next").over(order).alias("gapStart"),
        F.col("previous").alias("gapEnd"),
        (F.col("earlier") - F.lag(F.col("earlier") + F.col("open").cast("int")).over(order)).alias("days"),
    )
    return steps.where(F.col("days") > 0)


def price_versions(daily_prices: DataFrame) -> DataFrame:
    """Every close that a day was known by, and from when to when.

    At any moment the known close is the price of record of the rows fetched until then.
    Output: ``quote, date, validFrom, validTo, close``; ``validTo`` is null for the
    current version.
    """
    fetched = daily_prices.where(usable_close("close")).groupBy(
        normalize_quote("quote").alias("quote"), F.col("trade_date").alias("date"), "fetched_at"
    ).agg(F.max(F.struct("fetch_id", "close"))["close"].alias("close"))
    order = Window.partitionBy("quote", "date").orderBy("fetched_at")
    before = F.lag("close").over(order)
    changes = fetched.withColumn("_new", before.isNull() | (before != F.col("close"))).where("_new")
    return changes.select(
        "quote", "date", F.col("fetched_at").alias("validFrom"), F.lead("fetched_at").over(order).alias("validTo"), "close"
    )


def _positive(price: Column) -> Column:
    """Finite and above zero; Spark orders NaN above infinity."""
    return (price > 0) & (price < F.lit(float("inf")))


def adjusted_history(daily_prices: DataFrame) -> DataFrame:
    """Closes on the scale of each symbol's last day, free of splits and dividends.

    Every download adjusts its prices for what happened until then, so adjusted closes of
    different fetches don't compare.  The ratio between two neighbouring days of one fetch
    does, and the newest fetch that has both gives the step between them.  A price is the
    last close times all steps up to it.  Where no fetch has both days, the step is that of
    the closes and ``bridged`` is true.  Output: ``quote, date, close, adjClose, bridged``.
    """
    order = Window.partitionBy("quote").orderBy("date")
    days = price_of_record(daily_prices, with_adj_close=False).where(_positive(F.col("close")))
    days = days.select("*", F.lead("date").over(order).alias("_next"), F.lead("close").over(order).alias("_nextClose"))
    fetched = daily_prices.where(_positive(F.col("adj_close"))).select(
        normalize_quote("quote").alias("quote"), F.col("trade_date").alias("date"), "fetch_id", "fetched_at", "adj_close"
    )
    of_fetch = Window.partitionBy("quote", "fetch_id").orderBy("date")
    pairs = fetched.join(days.select("quote", "date", "_next"), ["quote", "date"]).select(
        "quote", "date", "fetch_id", (F.lead("date").over(of_fetch) == F.col("_next")).alias("_both"),
        F.lead("fetched_at").over(of_fetch).alias("_seen"), (F.col("adj_close") / F.lead("adj_close").over(of_fetch)).alias("_ratio"),
    )
    steps = pairs.where("_both").groupBy("quote", "date").agg(F.max(F.struct("_seen", "fetch_id", "_ratio"))["_ratio"].alias("_step"))
    back = Window.partitionBy("quote").orderBy(F.desc("date"))
    step = F.when(F.col("_next").isNull(), F.lit(1.0)).otherwise(F.coalesce("_step", F.col("close") / F.col("_nextClose")))
    return days.join(steps, ["quote", "date"], "left").select(
        "quote",
        "date",
        "close",
        (F.first("close").over(back) * F.product(step).over(back)).alias("adjClose"),
        (F.col("_next").isNotNull() & F.col("_step").isNull()).alias("bridged"),
    )


def compare_prices(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Per symbol, the days that only one of two price tables has, and those whose closes differ.

    Both tables are keyed by (symbol, day) already, so the outer join needs no further shuffle.
    """
    here, there = F.col("_feed"), F.col("_files")
    both = feed.select("quote", "date", F.col("close").alias("_feed")).join(
        files.select("quote", "date", F.col("close").alias("_files")), ["quote", "date"], "full"
    )
    differing = here != there
    return both.groupBy("quote").agg(
        F.count_if(there.isNull()).alias("feedOnlyDays"),
        F.count_if(here.isNull()).alias("fileOnlyDays"),
        F.count(here + there).alias("bothDays"),
        F.count_if(differing).alias("differingDays"),
        F.min(F.when(differing, F.col("date"))).alias("firstDiffering"),
        F.max(F.when(differing, F.col("date"))).alias("lastDiffering"),
        F.max(F.when(differing, F.abs(here - there))).alias("maxDifference"),
    )
