"""Jobs that store results: the date-range price layout, the CSV report sink
and reader, and the lasting report table merged run by run."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmoves.functions.dates import DEFAULT_AS_OF, as_date
from eventmoves.plans.inputs import typed_prices, typed_releases
from eventmoves.plans.reports import RELEASE_KEYS
from eventmoves.plans.trend import trend_report
from eventmoves.schemas import REPORT_DDL
from eventmoves.session import scratch_path
from eventmoves.sources import layout
from eventmoves.sources.appended import append_batch, read_batches
from eventmoves.sources.report_csv import read_report_csv, write_report_csv


def price_range_layout(spark: SparkSession, data_dir: str, parts: int = 4, out: str | None = None) -> DataFrame:
    """Store the prices of record in ``parts`` folders of non-overlapping date
    ranges, ordered by date then quote inside each; return them read back."""
    out = out or scratch_path(spark, "price_range_layout")
    layout.write_range_layout(typed_prices(spark, data_dir), out, parts)
    return layout.read_layout(spark, out)


def partition_row_counts(spark: SparkSession, data_dir: str, parts: int = 4) -> DataFrame:
    """Rows per part of the stored date-range layout of the prices of record."""
    out = scratch_path(spark, "price_range_layout")
    layout.write_range_layout(typed_prices(spark, data_dir), out, parts)
    return layout.partition_row_counts(spark, out, parts)


def report_csv_sink(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Write the flagship report as one CSV file per symbol under ``out``
    (which must not exist) and return the written rows read back."""
    out = out or scratch_path(spark, "report_csv_sink")
    report = trend_report(typed_prices(spark, data_dir, with_adj_close=False), typed_releases(spark, data_dir), as_of)
    write_report_csv(report, out)
    return read_report_csv(spark, out)


def report_csv_read(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, path: str | None = None) -> DataFrame:
    """Read a written report folder back with declared types.

    Without ``path``, the flagship report at ``as_of`` is written first to a
    new folder and that folder is read.
    """
    if path is None:
        path = scratch_path(spark, "report_csv")
        report = trend_report(typed_prices(spark, data_dir, with_adj_close=False), typed_releases(spark, data_dir), as_of)
        write_report_csv(report, path)
    return read_report_csv(spark, path)


STORED_REPORT_DDL = REPORT_DDL + ", runAsOf DATE"


def merge_report(report: DataFrame, root: str, as_of) -> None:
    """Add one run's report to the lasting table at ``root``; nothing stored is rewritten."""
    run = report.withColumn("runAsOf", F.lit(as_date(as_of)))
    append_batch(run, root, time.time_ns() // 1000)


def merged_report(spark: SparkSession, root: str) -> DataFrame:
    """The lasting report table: for each release, the row of the latest run that has it.

    Of runs with the same ``as_of`` the one written last counts, so a run can be repeated
    after it stopped half-way, and an earlier run repeated later changes nothing.
    """
    stored = read_batches(spark, root, STORED_REPORT_DDL)
    row = F.struct(*(c for c in stored.columns if c not in [*RELEASE_KEYS, "batch"]))
    latest = stored.groupBy(*RELEASE_KEYS).agg(F.max_by(row, F.struct("runAsOf", "batch")).alias("_row"))
    return latest.select(*RELEASE_KEYS, "_row.*").select(*(c for c in stored.columns if c != "batch"))


def report_upsert(spark: SparkSession, data_dir: str, runs=("2025-03-10", "2026-03-10"), root: str | None = None) -> DataFrame:
    """Run the flagship report at each ``as_of`` in order, merging each into a
    lasting report table under ``root``; return the table after the last run."""
    root = root or scratch_path(spark, "report_table")
    prices, releases = typed_prices(spark, data_dir, with_adj_close=False), typed_releases(spark, data_dir)
    for as_of in runs:
        merge_report(trend_report(prices, releases, as_of), root, as_of)
    return merged_report(spark, root)
