"""From raw documents to packed training sequences.

``STAGES`` are applied in order.  Each takes the documents that the one before it kept
and returns documents with the same columns; the last returns the pieces of the packed
sequences with their token ids.  ``run`` writes each stage's result to the checkpoint folder and reads it
again, so that a lost executor never repeats an earlier stage.

Documents are rejected by a hash of their id and text, so one without an id is judged like
others, and one that shares its id with another doesn't take it along.  Near-duplicates and
repeated passages go by ids alone: rows that share an id are one document there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmoves.llm import decontaminate, packing, quality, repeats, simhash
from eventmoves.session import scratch_path
from eventmoves.sources.tables import read_table


#: Sequences that are packed together.
GROUP = 500


def _by_content() -> F.Column:
    """A number that stands for a document's id and text."""
    return F.xxhash64("doc_id", "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents that aren't among the ``rejected``, given by the number of their content."""
    numbers = rejected.select(F.col("doc_id").alias("rejected")).distinct()
    return docs.join(numbers, _by_content() == numbers["rejected"], "left_anti").select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops short, repetitive and depleted documents."""
    return _without(docs, quality.quality_verdicts(docs.withColumn("doc_id", _by_content())).where("not kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with close fingerprints, keeps the one with the least id; those without an id come last."""
    numbered = F.coalesce("doc_id", F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("text"), 2))
    groups = simhash.near_duplicates(docs.withColumn("doc_id", numbered), shingle=simhash.SHINGLE, max_bits=simhash.MAX_BITS)
    others = groups.where("component_id < doc_id").select(F.col("doc_id").alias("other")).distinct()
    return docs.join(others, numbered == others["other"], "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages that an earlier document or place has; a document that was all repeats goes."""
    cut = repeats.without_repeats(docs).where(F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return _without(docs, decontaminate.find_items(docs.withColumn("doc_id", _by_content()), read_table(spark, data_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places each document's tokens in sequences of 4096.

    Groups are smaller than usual, since tasks hold the ids too.
    """
    return packing.pack(packing.tokenized_pieces(docs, packing.word_tokenizer(), with_ids=True), group=GROUP)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
