"""Reading the tables of a data folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Readers select
only the columns a job needs, so the scan's ``ReadSchema`` stays narrow, and
filters written on bare columns later reach the scan as ``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Read table ``name`` of ``data_dir``, keeping only ``columns`` if given."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw price feed, with the columns the price of record needs."""
    return read_table(
        spark,
        data_dir,
        "daily_prices",
        ["quote", "trade_date", "close", "adj_close", "fetched_at", "fetch_id"],
    )


def earnings_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scraped release calendar, with the columns the typed calendar needs."""
    return read_table(spark, data_dir, "earnings_releases", ["quote", "release_date", "qtr"])
