"""Summaries and screens over a flat move report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Salt buckets for the first stage of the two-stage top-k.
TOP_K_SALT = 64


def moves_by_quarter_year(report: DataFrame) -> DataFrame:
    """Two rows per release, ``side`` 'bMove' or 'aMove' with its ``move``,
    keyed by quarter and release year; nothing is aggregated."""
    base = report.select("quote", "qtr", F.year("relDate").alias("relYear"), "relDate", "bMove", "aMove")
    long = base.unpivot(["quote", "qtr", "relYear", "relDate"], ["bMove", "aMove"], "side", "move")
    return long.select("quote", "qtr", F.col("relYear").cast("int").alias("relYear"), "relDate", "side", "move")


def quarter_move_stats(report: DataFrame) -> DataFrame:
    """Per (quote, qtr): number of releases, mean and maximum of both moves."""
    return report.groupBy("quote", "qtr").agg(
        F.count(F.lit(1)).alias("releases"),
        F.avg("bMove").alias("avgBMove"),
        F.max("bMove").alias("maxBMove"),
        F.avg("aMove").alias("avgAMove"),
        F.max("aMove").alias("maxAMove"),
    )


def top_release_moves(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest after-moves per (release year, qtr).

    Equal moves are ordered by quote, then release date.  A (year, quarter)
    group holds a row for every symbol, so the ranking runs in two stages:
    first within salted sub-groups (by a hash of the quote), keeping ``k`` rows
    each, then over the at most ``k * salt`` survivors of each group.
    """
    base = report.select(F.year("relDate").cast("int").alias("relYear"), "qtr", "quote", "relDate", "aMove")
    order = [F.col("aMove").desc_nulls_last(), F.col("quote").asc(), F.col("relDate").asc()]
    salted = base.withColumn("_salt", F.pmod(F.xxhash64("quote"), F.lit(TOP_K_SALT)))
    stage1 = Window.partitionBy("relYear", "qtr", "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(stage1)).where(F.col("_r") <= k)
    stage2 = Window.partitionBy("relYear", "qtr").orderBy(*order)
    ranked = survivors.withColumn("rank", F.row_number().over(stage2).cast("int")).where(F.col("rank") <= k)
    return ranked.select("relYear", "qtr", "rank", "quote", "relDate", "aMove")


def approx_move_quantiles(report: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per qtr: exact row count and approximate 50th, 90th and 99th
    percentiles of both moves.

    ``percentile_approx`` keeps a mergeable sketch per partition; its rank
    error is at most ``n / accuracy``.
    """
    ps = [0.5, 0.9, 0.99]
    g = report.groupBy("qtr").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("bMove", ps, accuracy).alias("_b"),
        F.percentile_approx("aMove", ps, accuracy).alias("_a"),
    )
    return g.select(
        "qtr",
        F.col("n").cast("long").alias("n"),
        F.col("_b")[0].alias("bMoveP50"),
        F.col("_b")[1].alias("bMoveP90"),
        F.col("_b")[2].alias("bMoveP99"),
        F.col("_a")[0].alias("aMoveP50"),
        F.col("_a")[1].alias("aMoveP90"),
        F.col("_a")[2].alias("aMoveP99"),
    )
