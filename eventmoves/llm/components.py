"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmoves.session import scratch_path


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """One step: links each node's neighbours to the least node around it.

    A large step moves the greater neighbours, a small step the lesser ones and the
    node itself.  Neighbours are never gathered, so a node may have any number.
    """
    from_node, to_node = F.col("a"), F.col("b")
    if large:
        around = links.union(links.select("b", "a"))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("low"))
    joined = around.join(least, from_node == F.col("node"))
    if large:
        moved = joined.where(to_node > from_node).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("node", "low"))
    return moved.where("a != b").distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node that has a lesser one is linked to that one alone."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
    unfinished = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.count("*").alias("ends")).where("ups > 0 and ends > 1")
    return unfinished.agg(F.count("*")).first()[0] == 0


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node; a component is named by its least node.

    ``links`` has two columns of 64-bit integers and may repeat.  Alternating large and
    small steps turn each component into one star; their number grows with the logarithm
    of the graph's size.  The links and each round are written to the checkpoint folder.
    """
    spark = links.sparkSession
    links = links.select(F.greatest(*links.columns).alias("a"), F.least(*links.columns).alias("b")).where("a != b").distinct()
    while True:
        path = scratch_path(spark, "links")
        links.write.parquet(path)
        links = spark.read.parquet(path)
        if _are_stars(links):
            break
        links = _stars(_stars(links, large=True), large=False)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
