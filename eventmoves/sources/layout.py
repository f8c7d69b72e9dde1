"""Stored layout of the prices of record, clustered by date.

``write_range_layout`` splits the calendar into ``n`` parts with similar numbers of
rows.  A part is a folder of as many files as its size asks for, and rows are
ordered by date, then quote, from one file to the next.  Parquet keeps per-file
min/max statistics, so a date-range read skips the files whose range does not
overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmoves.schemas import PRICES_DDL
from eventmoves.session import scratch_path


def with_date_part(prices: DataFrame, parts: int) -> DataFrame:
    """Add ``part``, from 0: each date belongs to one, and later dates to the same or a later one.

    The running count is over one row per calendar day, however many prices there are.
    """
    days = prices.groupBy(F.col("date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("day")) - F.col("n")
    total = F.sum("n").over(Window.partitionBy())
    numbered = days.select("day", F.floor(before * parts / total).cast("int").alias("part"))
    return prices.join(numbered, F.col("date").eqNullSafe(F.col("day"))).drop("day")


def write_range_layout(prices: DataFrame, path: str, parts: int) -> None:
    """Write ``prices`` as ``parts`` folders with non-overlapping date ranges.

    They are first written unsorted to the checkpoint folder, since counting days,
    placing the range bounds and sorting each read them.
    """
    unsorted = scratch_path(prices.sparkSession, "unsorted_prices")
    prices.write.parquet(unsorted)
    keys = ["part", "date", "quote"]
    (
        with_date_part(prices.sparkSession.read.schema(PRICES_DDL).parquet(unsorted), parts)
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .write.mode("errorifexists")
        .partitionBy("part")
        .parquet(path)
    )


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{PRICES_DDL}, part INT").parquet(path)


def read_layout(spark: SparkSession, path: str) -> DataFrame:
    return _stored(spark, path).drop("part")


def file_date_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Per stored file: its part, its first and last date and its row count."""
    return _stored(spark, path).groupBy("part", F.input_file_name().alias("file")).agg(
        F.min("date").alias("firstDate"), F.max("date").alias("lastDate"), F.count(F.lit(1)).alias("rows")
    )


def partition_row_counts(spark: SparkSession, path: str, parts: int) -> DataFrame:
    """Rows per part of a stored layout (``part, rows``), empty parts as 0, to
    check how evenly it spreads the data."""
    counts = _stored(spark, path).groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    every = spark.range(parts).select(F.col("id").cast("int").alias("part"))
    return every.join(counts, "part", "left").select("part", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
