"""Health of the raw price feed, per symbol.

Every figure is exact.  The feed is first reduced to its distinct stored rows
with a count (a map-side combined aggregate, so repeated copies of a busy
symbol shrink before the shuffle); per-day and per-fetch figures are then
computed from that reduced table, and the two small per-symbol results are
joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmoves.functions.text import normalize_quote, usable_close

STORED_COLUMNS = [
    "quote", "trade_date", "open", "high", "low", "close", "volume", "adj_close", "fetched_at", "fetch_id",
]


def price_feed_quality(daily_prices: DataFrame) -> DataFrame:
    """Per normalized quote: rows, fetches, null and NaN closes, exact copies,
    revised days, weekend days and the first and last trade date.

    Copies compare all stored columns, with null equal to null and NaN equal
    to NaN (Spark groups NaN values together).  A revised day has two or more
    different usable closes.
    """
    distinct_rows = daily_prices.select(*STORED_COLUMNS).groupBy(*STORED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    rows = distinct_rows.withColumn("_q", normalize_quote("quote"))
    close = F.col("close")
    per_day = rows.groupBy("_q", "trade_date").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(close.isNull(), F.col("_n")).otherwise(0)).alias("nullCloseRows"),
        F.sum(F.when(F.isnan(close), F.col("_n")).otherwise(0)).alias("nanCloseRows"),
        F.sum(F.col("_n") - 1).alias("copyRows"),
        # Two or more different usable closes: the least differs from the greatest.
        F.min(F.when(usable_close(close), close)).alias("_low"),
        F.max(F.when(usable_close(close), close)).alias("_high"),
    )
    weekend = F.dayofweek("trade_date").isin(1, 7)
    per_quote = per_day.groupBy("_q").agg(
        F.sum("rows").alias("rows"),
        F.sum("nullCloseRows").alias("nullCloseRows"),
        F.sum("nanCloseRows").alias("nanCloseRows"),
        F.sum("copyRows").alias("copyRows"),
        F.count(F.when(F.col("_low") < F.col("_high"), F.lit(1))).alias("revisedDays"),
        F.count(F.when(weekend, F.lit(1))).alias("weekendDays"),
        F.min("trade_date").alias("firstDate"),
        F.max("trade_date").alias("lastDate"),
    )
    fetches = rows.select("_q", "fetch_id").distinct().groupBy("_q").agg(F.count(F.lit(1)).alias("fetches"))
    out = per_quote.join(fetches, "_q")
    return out.select(
        F.col("_q").alias("quote"),
        F.col("rows").cast("long").alias("rows"),
        F.col("fetches").cast("long").alias("fetches"),
        F.col("nullCloseRows").cast("long").alias("nullCloseRows"),
        F.col("nanCloseRows").cast("long").alias("nanCloseRows"),
        F.col("copyRows").cast("long").alias("copyRows"),
        F.col("revisedDays").cast("long").alias("revisedDays"),
        F.col("weekendDays").cast("long").alias("weekendDays"),
        "firstDate",
        "lastDate",
    )
