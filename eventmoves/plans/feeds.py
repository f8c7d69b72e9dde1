"""Jobs that look after the feeds: what to download again, where sources disagree,
which price was known when, and one history and one calendar from all of them.

Each job takes a session, the folder holding the tables and its parameters,
and returns a lazy DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmoves.functions.text import normalize_quote, period_start, quarter_of_month, strip_blanks
from eventmoves.operators import history
from eventmoves.plans.inputs import typed_prices
from eventmoves.sources import tables
from eventmoves.sources.price_files import prices_from_files
from eventmoves.sources.release_pages import page_tables, table_rows
from eventmoves.sources.release_rows import typed_release_rows


def price_gap_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date ranges to download again: market days inside a symbol's
    history for which the feed holds no usable price."""
    return history.price_gaps(typed_prices(spark, data_dir, with_adj_close=False))


def price_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed price files against the feed: per symbol, the days that only
    one of them has, and the days whose closes differ."""
    files = tables.read_table(spark, data_dir, "price_files", ["fetch_id", "quote", "fetched_at", "http_status", "body"])
    return history.compare_prices(typed_prices(spark, data_dir, with_adj_close=False), prices_from_files(files))


def price_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which close was known when: every revision of a day's price with its
    period of validity, so that a past report can be computed again."""
    return history.price_versions(tables.daily_prices(spark, data_dir))


def adjusted_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's closes on one scale, free of splits and dividends."""
    return history.adjusted_history(tables.daily_prices(spark, data_dir))


def merged_release_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per symbol and reported period from calendar pages, exported
    rows and the stored calendar, with the date seen last.

    A release that moved keeps only its current date; ``firstDate`` and ``dates`` tell how
    it started and how many dates it had.
    """
    pages = tables.read_table(spark, data_dir, "release_pages", ["page_id", "quote", "http_status", "fetched_at", "html"])
    rows = tables.read_table(spark, data_dir, "release_rows", ["row_id", "quote", "release_text", "period_text", "scraped_at"])
    stored = tables.read_table(spark, data_dir, "earnings_releases", ["quote", "release_date", "period", "scraped_at"])
    sources = [
        table_rows(page_tables(pages, ["fetched_at"]), ["fetched_at"]).where("reason is null")
        .select("quote", "releaseDate", period_start(F.get("cells", 1)), "fetched_at"),
        typed_release_rows(rows, ["scraped_at"]).where("reason is null")
        .select("quote", "releaseDate", period_start(strip_blanks("periodText")), "scraped_at"),
        stored.select("quote", "release_date", period_start("period"), "scraped_at"),
    ]
    named = [s.toDF("quote", "date", "period", "seen").withColumn("source", F.lit(1 << i)) for i, s in enumerate(sources)]
    sightings = reduce(DataFrame.unionAll, named).where("date is not null and period is not null")
    sighting = F.struct("seen", "date")
    merged = sightings.groupBy(normalize_quote("quote").alias("quote"), "period").agg(
        F.max(sighting).alias("_last"), F.min(sighting).alias("_first"), F.size(F.collect_set("date")).alias("dates"),
        F.bit_count(F.bit_or("source")).alias("sources"),
    )
    return merged.select(
        "quote", "period", quarter_of_month(F.month("period")).alias("qtr"), F.col("_last.date").alias("releaseDate"),
        F.col("_first.date").alias("firstDate"), "dates", "sources", F.col("_last.seen").alias("lastSeen"),
    )
