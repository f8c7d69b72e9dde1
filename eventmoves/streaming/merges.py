"""How rows that streams appended reduce to one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmoves.plans.reports import RELEASE_KEYS
from eventmoves.sources.appended import append_batch, read_batches

# Stored prices keep the fields that decide which row wins, so later batches
# can still be compared with them.
STORED_PRICES_DDL = "quote STRING, date DATE, close DOUBLE, adjClose DOUBLE, fetchedAt TIMESTAMP, fetchId BIGINT"
STORED_RELEASES_DDL = "quote STRING, releaseDate DATE, qtr INT"

# Prices lie in a folder for each year, so that a batch reads only the years it touches.
PRICE_PART = "year"

_PRICE_ROW = ("fetchedAt", "fetchId", "close", "adjClose")


def newest_prices(rows: DataFrame) -> DataFrame:
    """One row per (quote, date): the newest fetch wins, then the larger fetch
    id, then the larger close."""
    best = rows.groupBy("quote", "date").agg(F.max(F.struct(*_PRICE_ROW)).alias("w"))
    return best.select("quote", "date", "w.close", "w.adjClose", "w.fetchedAt", "w.fetchId")


def append_prices(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add one batch's prices, one row per (quote, date), to the stored table at ``path``."""
    append_batch(newest_prices(rows).withColumn(PRICE_PART, F.year("date")), path, batch_id, PRICE_PART)


def read_prices(spark: SparkSession, path: str) -> DataFrame:
    """All price rows added so far, with their ``batch`` and ``year``."""
    return read_batches(spark, path, f"{STORED_PRICES_DDL}, {PRICE_PART} INT")


def in_years_of(prices: DataFrame, *days: tuple[DataFrame, Column]) -> DataFrame:
    """Stored prices of the years in which some of the ``days`` lie.

    The years are collected, a few values whatever the size of the tables.
    """
    years = {r[0] for rows, day in days for r in rows.select(F.year(day)).distinct().collect()}
    return prices.where(F.col(PRICE_PART).isin(*years))


def changed_prices(prices: DataFrame, batch_id: int) -> DataFrame:
    """The (quote, date) keys whose close of record a batch added or changed.

    ``prices`` are the appended rows.  Only earlier batches count as the state
    before, so a replayed batch finds the same keys again.
    """
    keys = prices.where(F.col("batch") == batch_id).select("quote", "date").distinct()
    row = F.struct(*_PRICE_ROW)
    both = (
        prices.where(F.col("batch") <= batch_id)
        .join(keys, ["quote", "date"], "left_semi")
        .groupBy("quote", "date")
        .agg(F.max(F.when(F.col("batch") < batch_id, row)).alias("old"), F.max(row).alias("new"))
    )
    return both.where(F.col("old").isNull() | (F.col("old.close") != F.col("new.close"))).select("quote", "date")


def latest_report(rows: DataFrame) -> DataFrame:
    """One report row per release: that of the last batch that computed it."""
    moves = [c for c in rows.columns if c not in (*RELEASE_KEYS, "batch")]
    latest = rows.groupBy(*RELEASE_KEYS).agg(F.max_by(F.struct(*moves), "batch").alias("_row"))
    return latest.select(*RELEASE_KEYS, "_row.*").select([c for c in rows.columns if c != "batch"])
