"""Streaming jobs: the raw tables read as file streams, added batch by batch
to stored tables that survive restarts.

A batch writes only its own rows; the stored tables are reduced to one row per
key when they are read, and :func:`compact_prices` does that once for all.

``source`` is a folder (or glob) where files of one table land; by default it
is the table's own Parquet data in the data folder.  ``root`` holds the stored
tables, the quarantines and the stream checkpoint; running a job again with
the same ``root`` resumes from its checkpoint.  ``trigger_once`` processes
what has landed and stops; otherwise the query keeps running and is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmoves.functions.dates import DEFAULT_AS_OF, as_date, release_year_bounds, years_before
from eventmoves.functions.text import normalize_quote, usable_close
from eventmoves.operators.windows import event_window_join, rows_near_events
from eventmoves.plans.profiles import EXTREMA
from eventmoves.plans.reports import RELEASE_KEYS, event_moves, flat_report
from eventmoves.schemas import REPORT_DDL
from eventmoves.session import scratch_path, written
from eventmoves.sources import price_files as pf
from eventmoves.sources import release_pages as rp
from eventmoves.sources.appended import append_batch, read_batches
from eventmoves.streaming.merges import (
    STORED_RELEASES_DDL,
    append_prices,
    changed_prices,
    in_years_of,
    latest_report,
    newest_prices,
    read_prices,
)

# Landed files that one batch reads at most; the rest wait for the next batch.
MAX_FILES = 1000

PRICE_FILES_DDL = (
    "fetch_id BIGINT, quote STRING, requested_from DATE, requested_to DATE, fetched_at TIMESTAMP, "
    "http_status INT, body STRING"
)
RELEASE_PAGES_DDL = "page_id BIGINT, quote STRING, url STRING, fetched_at TIMESTAMP, http_status INT, html STRING"
DAILY_PRICES_DDL = (
    "quote STRING, trade_date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, "
    "adj_close DOUBLE, fetched_at TIMESTAMP, fetch_id BIGINT"
)
EARNINGS_RELEASES_DDL = (
    "release_id BIGINT, quote STRING, release_date DATE, qtr INT, period STRING, eps_actual DOUBLE, "
    "scraped_at TIMESTAMP"
)


def table_files(data_dir: str, name: str) -> str:
    """A file-stream source matching the stored data of table ``name``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet*"


def _stream(spark: SparkSession, source: str, ddl: str, max_files: int) -> DataFrame:
    return spark.readStream.schema(ddl).option("maxFilesPerTrigger", max_files).parquet(source)


def _run(stream: DataFrame, handler, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def stored_prices(spark: SparkSession, root: str) -> DataFrame:
    """The prices of record of a stream's ``root``: ``quote, date, close, adjClose``."""
    rows = newest_prices(read_prices(spark, f"{root}/prices"))
    return rows.select("quote", "date", "close", "adjClose")


def stored_releases(spark: SparkSession, root: str) -> DataFrame:
    """The releases of a stream's ``root``: ``quote, releaseDate, qtr``."""
    return read_batches(spark, f"{root}/releases", STORED_RELEASES_DDL).drop("batch").distinct()


def stored_report(spark: SparkSession, root: str) -> DataFrame:
    """The report that :func:`keep_report_current` keeps under ``root``."""
    return latest_report(read_batches(spark, f"{root}/report", REPORT_DDL))


def compact_prices(spark: SparkSession, root: str, out: str) -> None:
    """Write the stored prices of ``root`` to the new folder ``out`` with one row per key.

    Run it while the stream is stopped, then put ``out`` in the place of
    ``root/prices``.  Nothing is deleted here.  The rows count as the last
    batch's, so a batch that is still to be replayed misses no change.
    """
    rows = read_prices(spark, f"{root}/prices")
    last = rows.agg(F.max("batch")).first()[0]
    if last is not None:
        append_prices(rows, out, last)


def ingest_price_files_stream(
    spark: SparkSession, source: str, root: str, trigger_once: bool = True, max_files: int = MAX_FILES
) -> StreamingQuery:
    """Parse landed price files as they arrive into ``root/prices``; rejected
    lines and skipped files go to ``root/price_rejects``, where a replayed
    batch can repeat rows."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = written(pf.price_file_lines(batch), "price_lines")
        append_batch(pf.price_line_rejects(batch, lines), f"{root}/price_rejects", batch_id)
        ok = lines.where(F.col("reason").isNull()).withColumn("quote", normalize_quote("quote"))
        append_prices(ok, f"{root}/prices", batch_id)

    stream = _stream(spark, source, PRICE_FILES_DDL, max_files)
    return _run(stream, handle, f"{root}/_checkpoint", trigger_once)


def extract_release_pages_stream(
    spark: SparkSession, source: str, root: str, trigger_once: bool = True, max_files: int = MAX_FILES
) -> StreamingQuery:
    """Extract release tables from pages as they are saved into
    ``root/releases``; rejected pages and rows go to ``root/release_rejects``,
    where a replayed batch can repeat rows."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages = written(rp.page_tables(batch), "release_tables")
        rows = rp.table_rows(pages)
        append_batch(rp.rejects_of(pages, rows), f"{root}/release_rejects", batch_id)
        append_batch(rp.releases_from_rows(rows), f"{root}/releases", batch_id)

    stream = _stream(spark, source, RELEASE_PAGES_DDL, max_files)
    return _run(stream, handle, f"{root}/_checkpoint", trigger_once)


def feed_candidates(raw: DataFrame) -> DataFrame:
    """Raw feed rows with a usable close, shaped for the stored prices."""
    return raw.where(usable_close("close")).select(
        normalize_quote("quote").alias("quote"),
        F.col("trade_date").alias("date"),
        "close",
        F.col("adj_close").alias("adjClose"),
        F.col("fetched_at").alias("fetchedAt"),
        F.col("fetch_id").alias("fetchId"),
    )


def upsert_price_feed_stream(
    spark: SparkSession, source: str, root: str, trigger_once: bool = True, max_files: int = MAX_FILES
) -> StreamingQuery:
    """Upsert the raw price feed as it streams in into ``root/prices``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_prices(feed_candidates(batch), f"{root}/prices", batch_id)

    stream = _stream(spark, source, DAILY_PRICES_DDL, max_files)
    return _run(stream, handle, f"{root}/_checkpoint", trigger_once)


def price_files_stream_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the landed price files into a stored prices table; return it."""
    root = root or scratch_path(spark, "price_files_stream")
    ingest_price_files_stream(spark, table_files(data_dir, "price_files"), root)
    return stored_prices(spark, root)


def release_pages_stream_extract(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream saved calendar pages into a stored releases table; return it."""
    root = root or scratch_path(spark, "release_pages_stream")
    extract_release_pages_stream(spark, table_files(data_dir, "release_pages"), root)
    return stored_releases(spark, root)


def price_stream_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the raw price feed into a stored table of prices of record."""
    root = root or scratch_path(spark, "price_stream_upsert")
    upsert_price_feed_stream(spark, table_files(data_dir, "daily_prices"), root)
    return stored_prices(spark, root)


# --- the report kept current ---------------------------------------------------

def _changed_events(releases: DataFrame, price_keys: DataFrame, days: int) -> DataFrame:
    """Releases whose window (release day excluded) holds one of the keys."""
    hit = event_window_join(releases, price_keys, days, value_cols=())
    return hit.select(*RELEASE_KEYS).distinct()


def keep_report_current(
    spark: SparkSession,
    prices_source: str,
    releases_source: str,
    root: str,
    as_of=DEFAULT_AS_OF,
    trigger_once: bool = True,
    max_files: int = MAX_FILES,
) -> StreamingQuery:
    """Keep the flagship report at ``as_of`` current in ``root/report`` while
    raw prices and releases stream in.

    Both feeds are read as one stream.  Each batch adds its prices and releases
    to the stored tables, finds the releases that it added or whose window
    holds a close that it changed, and recomputes only their report rows.
    """
    as_of_day = as_date(as_of)
    price_lo = years_before(as_of_day, EXTREMA.history_years)
    rel_lo, rel_hi = release_year_bounds(as_of_day)

    price_side = _stream(spark, prices_source, DAILY_PRICES_DDL, max_files).select(
        F.lit("p").alias("kind"),
        F.struct(*[F.col(c) for c in ("quote", "trade_date", "close", "adj_close", "fetched_at", "fetch_id")]).alias("p"),
        F.lit(None).cast("struct<quote:string,release_date:date,qtr:int>").alias("r"),
    )
    release_side = _stream(spark, releases_source, EARNINGS_RELEASES_DDL, max_files).select(
        F.lit("r").alias("kind"),
        F.lit(None).cast(
            "struct<quote:string,trade_date:date,close:double,adj_close:double,fetched_at:timestamp,fetch_id:bigint>"
        ).alias("p"),
        F.struct("quote", "release_date", "qtr").alias("r"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        raw_prices = batch.where(F.col("kind") == "p").select("p.*")
        raw_releases = batch.where(F.col("kind") == "r").select("r.*")
        append_prices(feed_candidates(raw_prices), f"{root}/prices", batch_id)
        typed = raw_releases.where(F.col("release_date").isNotNull() & F.col("qtr").isNotNull()).select(
            normalize_quote("quote").alias("quote"), F.col("release_date").alias("releaseDate"), F.col("qtr").cast("int").alias("qtr")
        )
        append_batch(typed.distinct(), f"{root}/releases", batch_id)

        prices = read_prices(spark, f"{root}/prices").where(
            F.col("date").between(F.lit(price_lo), F.lit(as_of_day))
        )
        releases = (
            read_batches(spark, f"{root}/releases", STORED_RELEASES_DDL)
            .where(F.col("releaseDate").between(F.lit(rel_lo), F.lit(rel_hi)))
            .groupBy("quote", F.col("releaseDate").alias("relDate"), "qtr")
            .agg(F.min("batch").alias("since"))
        )
        added = releases.where(F.col("since") == batch_id).select(*RELEASE_KEYS)
        new = prices.where(F.col("batch") == batch_id)
        changed = _changed_events(releases, changed_prices(in_years_of(prices, (new, F.col("date"))), batch_id), EXTREMA.days)
        touched = written(changed.unionByName(added).distinct(), "touched_releases")
        if touched.isEmpty():
            return
        windows = [(touched, F.date_add("relDate", n)) for n in (-EXTREMA.days, EXTREMA.days)]
        near = rows_near_events(in_years_of(prices, *windows), F.col("quote"), F.col("date"), touched, EXTREMA.days, "relDate")
        append_batch(flat_report(event_moves(touched, newest_prices(near), EXTREMA)), f"{root}/report", batch_id)

    stream = price_side.unionByName(release_side)
    return _run(stream, handle, f"{root}/_checkpoint", trigger_once)


def streaming_trend_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Keep the flagship report current from the streamed raw tables; return
    the stored report once everything landed has been read."""
    root = root or scratch_path(spark, "streaming_trend_report")
    keep_report_current(
        spark, table_files(data_dir, "daily_prices"), table_files(data_dir, "earnings_releases"), root, as_of
    )
    return stored_report(spark, root)
