"""Streams over files landing in batches, stopped and resumed from their
checkpoint, end equal to the batch jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from eventmoves.plans import ingest, trend
from eventmoves.sources import tables
from eventmoves.sources.appended import append_batch, read_batches
from eventmoves.streaming import jobs
from eventmoves.streaming.merges import STORED_PRICES_DDL, append_prices, newest_prices

from conftest import rows_of


def _rows_per_batch(spark, path, ddl=STORED_PRICES_DDL):
    return {r["batch"]: r["count"] for r in read_batches(spark, path, ddl).groupBy("batch").count().collect()}


def _land(spark, data_dir, name, folder, pieces, order_by):
    """Split a table into ``pieces`` files in a landing folder, in a shuffled order."""
    df = tables.read_table(spark, data_dir, name)
    df.repartitionByRange(pieces, order_by).write.parquet(folder)
    return folder


def test_price_files_stream_resumes(spark, sf_mid, scratch):
    files = tables.read_table(spark, sf_mid, "price_files")
    source = os.path.join(scratch, "land")
    root = os.path.join(scratch, "root")
    # The newer half of the downloads lands first, the older half later.
    cut = files.approxQuantile("fetch_id", [0.5], 0.0)[0]
    files.where(files.fetch_id > cut).repartition(2).write.parquet(source)
    jobs.ingest_price_files_stream(spark, source, root, max_files=1)
    first = len(_rows_per_batch(spark, f"{root}/prices"))
    files.where(files.fetch_id <= cut).repartition(2).write.mode("append").parquet(source)
    # Started again, the stream resumes from its checkpoint and reads only the new files.
    jobs.ingest_price_files_stream(spark, source, root, max_files=1)
    assert first == 2 and len(_rows_per_batch(spark, f"{root}/prices")) == 4
    assert rows_of(jobs.stored_prices(spark, root)) == rows_of(ingest.price_csv_ingest(spark, sf_mid, out=os.path.join(scratch, "batch")))


def test_price_feed_upsert_out_of_order(spark, sf_small, scratch):
    source = _land(spark, sf_small, "daily_prices", os.path.join(scratch, "land"), 5, "fetch_id")
    root = os.path.join(scratch, "root")
    jobs.upsert_price_feed_stream(spark, source, root, max_files=2)
    assert len(_rows_per_batch(spark, f"{root}/prices")) == 3
    assert rows_of(jobs.stored_prices(spark, root)) == rows_of(trend.typed_prices(spark, sf_small))


def test_replayed_batch_leaves_the_same_prices(spark, sf_small, scratch):
    candidates = newest_prices(jobs.feed_candidates(tables.read_table(spark, sf_small, "daily_prices")))
    append_prices(candidates, f"{scratch}/prices", 0)
    append_prices(candidates, f"{scratch}/prices", 0)
    assert rows_of(jobs.stored_prices(spark, scratch)) == rows_of(trend.typed_prices(spark, sf_small))


def test_a_batch_writes_only_its_own_rows(spark, sf_small, scratch):
    source, root = os.path.join(scratch, "land"), os.path.join(scratch, "root")
    feed = tables.read_table(spark, sf_small, "daily_prices").where("close > 0")
    feed.write.parquet(source)
    jobs.upsert_price_feed_stream(spark, source, root)
    feed.limit(1).coalesce(1).write.mode("append").parquet(source)
    jobs.upsert_price_feed_stream(spark, source, root)
    assert _rows_per_batch(spark, f"{root}/prices")[1] == 1


def test_compacted_prices_are_the_same_with_one_row_per_key(spark, sf_small, scratch):
    source = _land(spark, sf_small, "daily_prices", os.path.join(scratch, "land"), 3, "fetch_id")
    root, out = os.path.join(scratch, "root"), os.path.join(scratch, "compacted")
    jobs.upsert_price_feed_stream(spark, source, root, max_files=1)
    jobs.compact_prices(spark, root, f"{out}/prices")
    want = rows_of(jobs.stored_prices(spark, root))
    assert rows_of(jobs.stored_prices(spark, out)) == want
    assert _rows_per_batch(spark, f"{out}/prices") == {2: len(want)}


def test_prices_fetched_again_unchanged_recompute_nothing(spark, sf_small, scratch):
    prices, root = os.path.join(scratch, "p"), os.path.join(scratch, "root")
    feed = tables.read_table(spark, sf_small, "daily_prices")
    feed.write.parquet(prices)
    releases = _land(spark, sf_small, "earnings_releases", os.path.join(scratch, "r"), 1, "scraped_at")
    jobs.keep_report_current(spark, prices, releases, root)
    before = _rows_per_batch(spark, f"{root}/report", jobs.REPORT_DDL)
    # The closes of record come once more, from a later fetch.
    newest = newest_prices(jobs.feed_candidates(feed)).select("quote", F.col("date").alias("trade_date"), "close")
    later = newest.select(
        "quote", "trade_date", *[F.lit(None).cast("double").alias(c) for c in ("open", "high", "low")], "close",
        F.lit(None).cast("bigint").alias("volume"), F.col("close").alias("adj_close"),
        F.lit("2030-01-01").cast("timestamp").alias("fetched_at"), F.lit(10**9).cast("bigint").alias("fetch_id"),
    )
    later.write.mode("append").parquet(prices)
    jobs.keep_report_current(spark, prices, releases, root)
    assert max(_rows_per_batch(spark, f"{root}/prices")) > max(before)
    assert _rows_per_batch(spark, f"{root}/report", jobs.REPORT_DDL) == before


def test_streaming_report_equals_batch_report(spark, sf_small, scratch):
    prices = _land(spark, sf_small, "daily_prices", os.path.join(scratch, "p"), 3, "fetched_at")
    releases = _land(spark, sf_small, "earnings_releases", os.path.join(scratch, "r"), 2, "scraped_at")
    root = os.path.join(scratch, "root")
    jobs.keep_report_current(spark, prices, releases, root, max_files=1)
    assert rows_of(jobs.stored_report(spark, root)) == rows_of(trend.flagship(spark, sf_small))


def test_release_pages_stream(spark, sf_small, scratch):
    got = jobs.release_pages_stream_extract(spark, sf_small, root=os.path.join(scratch, "root"))
    assert rows_of(got) == rows_of(ingest.earnings_html_extract(spark, sf_small, out=os.path.join(scratch, "b")))


def test_report_stream_survives_a_failure_inside_a_batch(spark, sf_small, scratch, monkeypatch):
    prices = _land(spark, sf_small, "daily_prices", os.path.join(scratch, "p"), 2, "fetched_at")
    releases = _land(spark, sf_small, "earnings_releases", os.path.join(scratch, "r"), 1, "scraped_at")
    root = os.path.join(scratch, "root")

    def failing_append(rows, path, batch_id):
        if path.endswith("/report"):
            raise RuntimeError("stopped before the report was stored")
        append_batch(rows, path, batch_id)

    monkeypatch.setattr(jobs, "append_batch", failing_append)
    try:
        jobs.keep_report_current(spark, prices, releases, root)
        raise AssertionError("the stream should have stopped")
    except Exception as e:
        assert "stopped before the report was stored" in str(e)
    monkeypatch.setattr(jobs, "append_batch", append_batch)
    # Restarted from its checkpoint, the stream replays the failed batch.
    jobs.keep_report_current(spark, prices, releases, root)
    assert rows_of(jobs.stored_report(spark, root)) == rows_of(trend.flagship(spark, sf_small))
