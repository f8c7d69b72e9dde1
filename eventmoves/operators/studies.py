"""Moves in context: the sizes of all windows of a stock, ranks among them, and returns
beyond the market around events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmoves.operators.history import market_calendar


def window_sizes(prices: DataFrame, days: int) -> DataFrame:
    """Highest minus lowest close of the ``days`` calendar days that start at each price.

    Output: ``quote, date, size``.
    """
    ahead = Window.partitionBy("quote").orderBy(F.unix_date("date")).rangeBetween(0, days - 1)
    return prices.select("quote", "date", (F.max("close").over(ahead) - F.min("close").over(ahead)).alias("size"))


def relative_sizes(prices: DataFrame, days: int) -> DataFrame:
    """Highest over lowest close, less 1, of the ``days`` calendar days that start at each price.

    Output: the prices with ``end, size``, ``end`` being the last of these days.
    """
    ahead = Window.partitionBy("quote").orderBy(F.unix_date("date")).rangeBetween(0, days - 1)
    return prices.select("*", F.date_add("date", days - 1).alias("end"), (F.max("close").over(ahead) / F.min("close").over(ahead) - 1).alias("size"))


def typical_before(events: DataFrame, sizes: DataFrame, days: int) -> DataFrame:
    """The events with the ``typical`` size of their stock's windows that ended in the ``days`` before.

    It is the geometric mean of 1 plus each size, less 1, which a few large windows move little.
    Each event is paired with the windows before it; a running mean over the whole history
    would add up as many windows again for every day, most of them without an event.
    """
    dated = events.where("relDate is not null")
    past = sizes.select(F.col("quote").alias("_quote"), "end", "size")
    before = F.col("end").between(F.date_sub("relDate", days), F.date_sub("relDate", 1))
    pairs = dated.select("quote", "relDate").distinct().join(past, F.col("quote").eqNullSafe(F.col("_quote")) & before)
    means = pairs.groupBy("_quote", F.col("relDate").alias("_day")).agg((F.exp(F.avg(F.log1p("size"))) - 1).alias("typical"))
    return dated.join(means, F.col("quote").eqNullSafe(F.col("_quote")) & (F.col("relDate") == F.col("_day")), "left").drop("_quote", "_day")


def share_below(rows: DataFrame, sizes: DataFrame, values: list[str], kept: list[str]) -> DataFrame:
    """For each of the ``values`` of a row, the share of its symbol's sizes that are smaller.

    Both go into one sorted pass per symbol, in which a running count of the sizes gives
    each value's rank.  ``kept`` columns, ``quote`` among them, must tell the rows apart.  Output: ``kept``,
    ``windows`` (how many sizes the symbol has), and a share under each value's name, null
    where the value is null or there are no sizes.
    """
    asked = rows.select(*kept, F.posexplode(F.array(*values)).alias("_which", "_value"))
    ranked = asked.unionByName(sizes.select("quote", F.col("size").alias("_value")), allowMissingColumns=True)
    # Values stand before equal sizes, so that only smaller ones are counted.
    order = Window.partitionBy("quote").orderBy("_value", F.col("_which").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    size = F.when(F.col("_which").isNull(), 1)
    counted = ranked.select("*", F.count(size).over(order).alias("_below"), F.count(size).over(Window.partitionBy("quote")).alias("windows"))
    share = F.when(F.col("_value").isNotNull() & (F.col("windows") > 0), F.col("_below") / F.nullif("windows", F.lit(0)))
    return counted.where("_which is not null").groupBy(*kept, "windows").agg(
        *[F.max(F.when(F.col("_which") == i, share)).alias(name) for i, name in enumerate(values)]
    )


def event_study(events: DataFrame, prices: DataFrame, days: int) -> DataFrame:
    """Returns beyond the mean of all stocks, on each market day around events.

    ``events`` has ``quote, relDate, qtr`` and ``prices`` has ``quote, date, adjClose``.
    Day 0 is the first market day from the event on.  Output: ``qtr, day, releases,
    avgExcess, avgAbsExcess, cumExcess``.
    """
    calendar = market_calendar(prices).where("open").select("date", F.col("earlier").alias("_no"))
    order = Window.partitionBy("quote").orderBy("_no")
    numbered = prices.join(calendar, "date").select("quote", "_no", "adjClose", F.lag("_no").over(order).alias("_p"), F.lag("adjClose").over(order).alias("_from"))
    returns = numbered.where(F.col("_p") == F.col("_no") - 1).select("quote", "_no", (F.col("adjClose") / F.col("_from") - 1).alias("_r"))
    market = returns.groupBy("_no").agg(F.avg("_r").alias("_m"))
    excess = returns.join(market, "_no").select("quote", "_no", (F.col("_r") - F.col("_m")).alias("_x"))
    # The first market day from each event's day on, over distinct days.
    dates = calendar.unionByName(events.select(F.col("relDate").alias("date")).distinct(), allowMissingColumns=True)
    back = Window.orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, 0)
    zero = dates.groupBy("date").agg(F.max("_no").alias("_no")).select(F.col("date").alias("relDate"), F.last("_no", ignorenulls=True).over(back).alias("_no"))
    around = events.join(zero.where("_no is not null"), "relDate").select("quote", "qtr", F.col("_no").alias("_zero"), F.explode(F.sequence(F.lit(-days), F.lit(days))).alias("day"))
    found = around.withColumn("_no", F.col("_zero") + F.col("day")).join(excess, ["quote", "_no"])
    means = found.groupBy("qtr", "day").agg(F.count("*").alias("releases"), F.avg("_x").alias("avgExcess"), F.avg(F.abs("_x")).alias("avgAbsExcess"))
    return means.withColumn("cumExcess", F.sum("avgExcess").over(Window.partitionBy("qtr").orderBy("day")))
