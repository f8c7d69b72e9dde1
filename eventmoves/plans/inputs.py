"""Typed inputs of the jobs, read from a data folder.

``typed_prices`` and ``typed_releases`` are lazy plans over the raw tables;
date filters applied to them later are pushed through the de-duplicating
aggregate into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmoves.operators import filters
from eventmoves.plans.profiles import Profile
from eventmoves.sources import tables
from eventmoves.sources.records import price_of_record, release_of_record


def typed_prices(spark: SparkSession, data_dir: str, with_adj_close: bool = True) -> DataFrame:
    """Prices of record ``quote, date, close, adjClose`` of the raw feed
    (``adjClose`` left out, and not read, when ``with_adj_close`` is false)."""
    raw = tables.daily_prices(spark, data_dir)
    if not with_adj_close:
        raw = raw.drop("adj_close")
    return price_of_record(raw, with_adj_close)


def typed_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases of record ``quote, releaseDate, qtr`` of the scraped calendar."""
    return release_of_record(tables.earnings_releases(spark, data_dir))


def profile_releases(releases: DataFrame, as_of, profile: Profile, quarter: int | None = None) -> DataFrame:
    """The releases a profile reports on, as events ``quote, relDate, qtr``.

    For the 20-day profile, ``quarter`` picks one reported quarter; None
    keeps all four.
    """
    if profile.releases == "closed":
        r = filters.releases_lookback_closed(releases, as_of)
    elif profile.releases == "open":
        r = filters.releases_lookback_open(releases, as_of)
    else:
        r = filters.releases_drop_current_year(filters.releases_for_quarter(releases, as_of, quarter), as_of)
    return r.select("quote", F.col("releaseDate").alias("relDate"), "qtr")


def profile_prices(prices: DataFrame, as_of, profile: Profile) -> DataFrame:
    """The price history a profile loads: as_of minus its years to as_of."""
    return filters.price_history(prices, as_of, profile.history_years)


def normalized_ticker(ticker: str) -> str:
    """A ticker as a user types it, normalized like the tables."""
    return ticker.strip(" \t").upper()
