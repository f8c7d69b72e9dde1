"""Jobs over the typed records: cleaning, slicing, grouping and ordering.

Each job takes a session, the folder holding the tables and its parameters,
and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmoves.functions.dates import DEFAULT_AS_OF
from eventmoves.operators import filters, grouping
from eventmoves.operators.quality import price_feed_quality as _feed_quality
from eventmoves.operators.windows import event_window_bounds as _window_bounds
from eventmoves.plans.inputs import typed_prices, typed_releases
from eventmoves.sources import records, tables


def price_of_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed price of record per symbol and trading day."""
    return typed_prices(spark, data_dir)


def release_of_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed release calendar: distinct (quote, releaseDate, qtr)."""
    return typed_releases(spark, data_dir)


def price_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored price row without a usable close, with its reason."""
    raw = tables.read_table(spark, data_dir, "daily_prices", ["fetch_id", "quote", "trade_date", "close"])
    return records.price_rejects(raw)


def price_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol health of the raw price feed."""
    return _feed_quality(tables.read_table(spark, data_dir, "daily_prices"))


def select_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices of record of the symbols users watch."""
    watched = filters.watched_quotes(tables.read_table(spark, data_dir, "watchlist", ["quote"]))
    return filters.select_symbols(typed_prices(spark, data_dir), watched)


def price_history(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, years: int = 4) -> DataFrame:
    """Prices of record of the trailing ``years`` up to ``as_of``."""
    return filters.price_history(typed_prices(spark, data_dir), as_of, years)


def prices_between_closed(spark: SparkSession, data_dir: str, a="2020-01-01", b="2020-03-31") -> DataFrame:
    """Prices of record with ``a <= date <= b``."""
    return filters.prices_between_closed(typed_prices(spark, data_dir), a, b)


def prices_between_open(spark: SparkSession, data_dir: str, a="2020-01-01", b="2020-03-31") -> DataFrame:
    """Prices of record with ``a < date < b``."""
    return filters.prices_between_open(typed_prices(spark, data_dir), a, b)


def releases_lookback_closed(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Releases of the last four complete calendar years."""
    return filters.releases_lookback_closed(typed_releases(spark, data_dir), as_of)


def releases_lookback_open(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Releases of the last four calendar years less the first and last day."""
    return filters.releases_lookback_open(typed_releases(spark, data_dir), as_of)


def releases_drop_current_year(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Releases outside the year of ``as_of``."""
    return filters.releases_drop_current_year(typed_releases(spark, data_dir), as_of)


def releases_for_quarter(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, quarter: int = 1) -> DataFrame:
    """One reported quarter's releases from four years back onward."""
    return filters.releases_for_quarter(typed_releases(spark, data_dir), as_of, quarter)


def event_window_bounds(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Each release with the first and last day of its two windows."""
    return _window_bounds(typed_releases(spark, data_dir), days)


def sort_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices of record with their position in each symbol's date order."""
    return grouping.sort_prices(typed_prices(spark, data_dir))


def sort_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases with their position by quarter, then date, per symbol."""
    return grouping.sort_releases(typed_releases(spark, data_dir))


def releases_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's releases grouped by quarter."""
    return grouping.releases_by_quarter(typed_releases(spark, data_dir))


def release_dates_by_symbol_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped release dates per symbol and quarter, every copy kept."""
    raw = tables.read_table(spark, data_dir, "earnings_releases", ["quote", "release_date", "qtr"])
    return grouping.release_dates_by_symbol_quarter(raw)
