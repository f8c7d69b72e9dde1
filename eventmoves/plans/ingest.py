"""Ingest jobs: landed price files, saved calendar pages and exported
release rows into typed tables, with their quarantines, and the whole job
from landed input to the written report.

Jobs that write take an ``out`` folder (a new one under the checkpoint folder
when not given) and return the typed table read back from what they wrote, so
later steps start from stored data instead of re-parsing the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmoves.functions.dates import DEFAULT_AS_OF
from eventmoves.plans.trend import trend_report
from eventmoves.schemas import PRICES_DDL, RELEASES_DDL
from eventmoves.session import scratch_path, written
from eventmoves.sources import price_files as pf
from eventmoves.sources import release_pages as rp
from eventmoves.sources import release_rows as rr
from eventmoves.sources import tables
from eventmoves.sources.report_csv import read_report_csv, write_report_csv


def _price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(
        spark, data_dir, "price_files", ["fetch_id", "quote", "fetched_at", "http_status", "body"]
    )


def _release_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "release_pages", ["page_id", "quote", "http_status", "html"])


def ingest_price_files(spark: SparkSession, price_files: DataFrame, out: str) -> DataFrame:
    """Write typed prices to ``out/prices`` and the quarantine to
    ``out/price_rejects``; return the typed prices as stored.

    Bodies are parsed once, and both tables are made from the written lines.
    """
    lines = written(pf.price_file_lines(price_files), "price_lines")
    pf.prices_from_lines(lines).write.mode("errorifexists").parquet(f"{out}/prices")
    pf.price_line_rejects(price_files, lines).write.mode("errorifexists").parquet(f"{out}/price_rejects")
    return spark.read.schema(PRICES_DDL).parquet(f"{out}/prices")


def extract_release_pages(spark: SparkSession, release_pages: DataFrame, out: str) -> DataFrame:
    """Write typed releases to ``out/releases`` and the quarantine to
    ``out/release_rejects``; return the typed releases as stored.  Pages are
    parsed once for both writes."""
    pages = written(rp.page_tables(release_pages), "release_tables")
    rows = rp.table_rows(pages)
    rp.releases_from_rows(rows).write.mode("errorifexists").parquet(f"{out}/releases")
    rp.rejects_of(pages, rows).write.mode("errorifexists").parquet(f"{out}/release_rejects")
    return spark.read.schema(RELEASES_DDL).parquet(f"{out}/releases")


def price_csv_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Parse landed price CSV files into the typed prices table, keeping the
    newest download per day; rejected lines and skipped files are quarantined."""
    out = out or scratch_path(spark, "price_csv_ingest")
    return ingest_price_files(spark, _price_files(spark, data_dir), out)


def price_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of the price-file parse, with reasons."""
    return pf.price_line_rejects(_price_files(spark, data_dir))


def earnings_html_extract(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Extract release dates and quarters from saved calendar pages into the
    typed releases table; unreadable pages and rows are quarantined."""
    out = out or scratch_path(spark, "earnings_html_extract")
    return extract_release_pages(spark, _release_pages(spark, data_dir), out)


def release_page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of the page extraction, with reasons."""
    return rp.release_page_rejects(_release_pages(spark, data_dir))


def _release_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "release_rows", ["row_id", "quote", "release_text", "period_text"])


def normalize_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed releases from exported rows of text."""
    return rr.normalize_releases(_release_rows(spark, data_dir))


def release_row_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported release rows that cannot be typed, with reasons."""
    return rr.release_row_rejects(_release_rows(spark, data_dir))


def validate_us_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, day and year parts of exported release text, shape-checked."""
    return rr.validate_us_dates(_release_rows(spark, data_dir))


def landed_earnings_trend(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """The whole job from landed price files and saved pages to the written
    per-symbol report.

    Writes ``out/prices``, ``out/price_rejects``, ``out/releases``,
    ``out/release_rejects`` and the CSV report ``out/report``; returns the
    report read back.
    """
    out = out or scratch_path(spark, "landed_earnings_trend")
    prices = ingest_price_files(spark, _price_files(spark, data_dir), out)
    releases = extract_release_pages(spark, _release_pages(spark, data_dir), out)
    write_report_csv(trend_report(prices, releases, as_of), f"{out}/report")
    return read_report_csv(spark, f"{out}/report")
