"""The CSV report round trip, the date-range layout and the lasting report
table across reruns and interrupted runs."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from eventmoves.plans import storage, trend
from eventmoves.sources import layout
from eventmoves.sources.report_csv import read_report_csv, report_header, write_report_csv

from conftest import rows_of


def test_report_csv_round_trip(spark, sf_small, scratch):
    report = trend.flagship(spark, sf_small)
    out = os.path.join(scratch, "report")
    write_report_csv(report, out)
    assert rows_of(read_report_csv(spark, out)) == rows_of(report)
    folders = sorted(glob.glob(os.path.join(out, "quote=*")))
    assert len(folders) == report.select("quote").distinct().count()
    for folder in folders:
        files = glob.glob(os.path.join(folder, "*.csv"))
        assert len(files) == 1
        lines = open(files[0]).read().splitlines()
        assert lines[0] == report_header() == "qtr,relDate,bMoveStart,bMoveEnd,bMove,aMoveStart,aMoveEnd,aMove"
        keys = [(int(line.split(",")[0]), line.split(",")[1]) for line in lines[1:]]
        assert keys == sorted(keys)
    with pytest.raises(Exception):
        write_report_csv(report, out)


def test_numeric_looking_quote_stays_text(spark, scratch):
    rows = [("8000030", 1, dt.date(2016, 2, 1), dt.date(2016, 1, 5), dt.date(2016, 1, 6), 1.4000020000000006,
             dt.date(2016, 2, 2), dt.date(2016, 2, 3), 0.1)]
    df = spark.createDataFrame(rows, storage.REPORT_DDL)
    out = os.path.join(scratch, "r")
    write_report_csv(df, out)
    back = read_report_csv(spark, out).first()
    assert back["quote"] == "8000030" and back["bMove"] == 1.4000020000000006


def test_range_layout_parts_do_not_overlap(spark, sf_small, scratch):
    out = os.path.join(scratch, "layout")
    stored = storage.price_range_layout(spark, sf_small, parts=4, out=out)
    assert rows_of(stored) == rows_of(trend.typed_prices(spark, sf_small))
    files = layout.file_date_ranges(spark, out).collect()
    ranges = [[r for r in files if r["part"] == part] for part in range(4)]
    for earlier, later in zip(ranges, ranges[1:]):
        assert max(r["lastDate"] for r in earlier) < min(r["firstDate"] for r in later)
    counts = {r["part"]: r["rows"] for r in layout.partition_row_counts(spark, out, 4).collect()}
    assert counts == {part: sum(r["rows"] for r in found) for part, found in enumerate(ranges)}


def test_range_layout_is_in_order_over_more_files_than_parts(spark, sf_small, scratch):
    out = os.path.join(scratch, "files")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        storage.price_range_layout(spark, sf_small, parts=2, out=out)
    finally:
        spark.conf.set(setting, before)
    files = [sorted(glob.glob(os.path.join(out, f"part={part}", "*.parquet"))) for part in range(2)]
    assert sum(map(len, files)) > 2
    keys = [(r["date"], r["quote"]) for part in files for f in part for r in spark.read.parquet(f).collect()]
    assert keys == sorted(keys)


def test_report_upsert_survives_reruns_and_stops(spark, sf_small, scratch):
    clean = storage.report_upsert(spark, sf_small, root=os.path.join(scratch, "clean"))
    root = os.path.join(scratch, "interrupted")
    prices, releases = trend.typed_prices(spark, sf_small), trend.typed_releases(spark, sf_small)
    run = {as_of: trend.trend_report(prices, releases, as_of) for as_of in ("2025-03-10", "2026-03-10")}
    storage.merge_report(run["2025-03-10"], root, "2025-03-10")
    # A run that stopped after part of its rows, with made-up wrong moves, is repeated.
    storage.merge_report(run["2026-03-10"].where("qtr = 1").withColumn("bMove", F.lit(-1.0)), root, "2026-03-10")
    storage.merge_report(run["2026-03-10"], root, "2026-03-10")
    assert rows_of(storage.merged_report(spark, root)) == rows_of(clean)
    # An earlier run repeated later doesn't take its rows back.
    storage.merge_report(run["2025-03-10"], root, "2025-03-10")
    assert rows_of(storage.merged_report(spark, root)) == rows_of(clean)
    latest = trend.flagship(spark, sf_small, "2026-03-10").withColumn("runAsOf", F.lit(dt.date(2026, 3, 10)))
    keys = ["quote", "qtr", "relDate"]
    assert clean.join(latest, keys, "left_anti").where(F.col("runAsOf") == dt.date(2026, 3, 10)).count() == 0
    assert clean.count() == clean.select(*keys).distinct().count()
    assert latest.join(clean, list(latest.columns), "left_anti").count() == 0
