"""Grouping and ordering of typed prices and releases.

Groups are keyed by symbol and quarter, so each holds about one release per
year of history; arrays are sorted inside the group with ``sort_array``
instead of a global sort.  Explicit positions (``rn``) replace global ordering,
since a distributed result has no row order of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmoves.functions.text import normalize_quote


def sort_prices(prices: DataFrame) -> DataFrame:
    """Prices with ``rn``, the 1-based position in the quote's date order."""
    order = Window.partitionBy("quote").orderBy("date")
    return prices.withColumn("rn", F.row_number().over(order).cast("int"))


def sort_releases(releases: DataFrame) -> DataFrame:
    """Releases with ``rn``, the position by quarter, then date, per quote."""
    order = Window.partitionBy("quote").orderBy("qtr", "releaseDate")
    return releases.withColumn("rn", F.row_number().over(order).cast("int"))


def releases_by_quarter(releases: DataFrame) -> DataFrame:
    """One row per (quote, qtr) with its release records in date order.

    Output: ``quote, qtr, releases ARRAY<STRUCT<quote, releaseDate, qtr>>, n``.
    """
    rec = F.struct(F.col("releaseDate").alias("releaseDate"), F.col("quote").alias("quote"), F.col("qtr").alias("qtr"))
    g = releases.groupBy("quote", "qtr").agg(F.sort_array(F.collect_list(rec)).alias("_r"))
    ordered = F.transform(
        "_r",
        lambda r: F.struct(r["quote"].alias("quote"), r["releaseDate"].alias("releaseDate"), r["qtr"].alias("qtr")),
    )
    return g.select("quote", "qtr", ordered.alias("releases"), F.size("_r").cast("int").alias("n"))


def release_dates_by_symbol_quarter(earnings_releases: DataFrame) -> DataFrame:
    """Scraped release dates per (quote, qtr), every scraped copy kept, ascending.

    Reads the raw calendar: rows without a date or quarter are dropped and the
    quote is normalized.  Output: ``quote, qtr, dates ARRAY<DATE>, n``.
    """
    rows = earnings_releases.where(F.col("release_date").isNotNull() & F.col("qtr").isNotNull())
    g = rows.groupBy(normalize_quote("quote").alias("quote"), F.col("qtr").cast("int").alias("qtr")).agg(
        F.sort_array(F.collect_list("release_date")).alias("dates")
    )
    return g.select("quote", "qtr", "dates", F.size("dates").cast("int").alias("n"))
