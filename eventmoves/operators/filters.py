"""Row filters on typed prices and releases.

Bounds are Python dates turned into typed literals, and every predicate is on
a bare column, so Catalyst pushes them through the price-of-record aggregate
down to the Parquet scan of the raw feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmoves.functions.dates import as_date, release_year_bounds, years_before
from eventmoves.functions.text import normalize_quote


def prices_between_closed(prices: DataFrame, a, b, date_col: str = "date") -> DataFrame:
    """Rows with ``a <= date <= b``."""
    return prices.where(F.col(date_col).between(F.lit(as_date(a)), F.lit(as_date(b))))


def prices_between_open(prices: DataFrame, a, b, date_col: str = "date") -> DataFrame:
    """Rows with ``a < date < b``."""
    d = F.col(date_col)
    return prices.where((d > F.lit(as_date(a))) & (d < F.lit(as_date(b))))


def price_history(prices: DataFrame, as_of, years: int = 4, date_col: str = "date") -> DataFrame:
    """The trailing ``years`` of prices up to ``as_of``, both ends included."""
    return prices_between_closed(prices, years_before(as_of, years), as_of, date_col)


def releases_lookback_closed(releases: DataFrame, as_of, years: int = 4) -> DataFrame:
    """Releases from Jan 1 ``years`` back to Dec 31 of the year before ``as_of``."""
    lo, hi = release_year_bounds(as_of, years)
    return releases.where(F.col("releaseDate").between(F.lit(lo), F.lit(hi)))


def releases_lookback_open(releases: DataFrame, as_of, years: int = 4) -> DataFrame:
    """As :func:`releases_lookback_closed` without the first and last day."""
    lo, hi = release_year_bounds(as_of, years)
    d = F.col("releaseDate")
    return releases.where((d > F.lit(lo)) & (d < F.lit(hi)))


def releases_drop_current_year(releases: DataFrame, as_of) -> DataFrame:
    """Drop the releases of the year of ``as_of``; earlier and later years pass."""
    return releases.where(F.year("releaseDate") != F.lit(as_date(as_of).year))


def releases_for_quarter(releases: DataFrame, as_of, quarter: int | None, years: int = 4) -> DataFrame:
    """One reported quarter's releases from ``years`` years back onward;
    every quarter's when ``quarter`` is None."""
    first_year = as_date(as_of).year - years
    kept = releases.where(F.year("releaseDate") >= F.lit(first_year))
    return kept if quarter is None else kept.where(F.col("qtr") == F.lit(int(quarter)))


def watched_quotes(watchlist: DataFrame) -> DataFrame:
    """Distinct normalized tickers of a watch list, one column ``quote``."""
    return watchlist.select(normalize_quote("quote").alias("quote")).distinct()


def select_symbols(df: DataFrame, quotes) -> DataFrame:
    """Keep the rows of the given symbols.

    ``quotes`` is either a DataFrame with a ``quote`` column (a watch list of
    any size: a left-semi join, which Spark broadcasts only when its measured
    size is under the broadcast threshold) or an iterable of ticker text,
    normalized like the tables.
    """
    if isinstance(quotes, DataFrame):
        return df.join(quotes.select("quote"), "quote", "left_semi")
    wanted = sorted({q.strip(" \t").upper() for q in quotes})
    return df.where(F.col("quote").isin(wanted))
