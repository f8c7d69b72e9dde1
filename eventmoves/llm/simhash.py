"""Near-duplicates by SimHash fingerprints.

A fingerprint is the bitwise majority of the hashes of a text's word shingles, so
similar texts differ in few bits.  Fingerprints are split into ``max_bits + 2``
blocks.  Two that differ in at most ``max_bits`` bits agree in at least two blocks, so
candidates are joined on each pair of blocks and then compared bit by bit.

Equal fingerprints are one node, however many documents have it.  Where very many
fingerprints share their blocks, as in a large group of near copies, pairs would grow
with the square of the group.  Such fingerprints are listed under all values
one bit away instead: two that are at most two bits apart meet under a value, and
linking each to the least one there gives the same components.

Null or blank text has fingerprint zero.  Rows that share an id are all returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmoves.llm.bytetext import releasing
from eventmoves.llm.components import components
from eventmoves.session import scratch_path
from eventmoves.sources.tables import read_table

SHINGLE = 3
MAX_BITS = 2
SEED = 42
#: Blocks with more fingerprints than this are compared through values one bit away.
CROWD = 32


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The majority of the XXH64 hashes of all word shingles, words in lower case (A to Z) and joined by a space."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[: max(0, len(words) - shingle)]]
    shingles = map(line.__getitem__, map(slice, starts, (e - 1 for e in ends[min(shingle, len(words)) - 1 :])))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(starts))
    ones = sum(np.unpackbits(hashes[a : a + 255, None].view(np.uint8), axis=1).sum(0, dtype=np.uint8).astype(np.int64) for a in range(0, len(hashes), 255))
    return int(np.packbits(2 * ones > len(hashes)).view(np.uint64)[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "print"])

    return run


def _block_keys(max_bits: int) -> F.Column:
    """The values of each pair of blocks, other bits cleared, with the pair's number."""
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    pairs = [(x | y) for x, y in combinations(masks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in pairs]
    return F.array(*(F.struct(F.lit(i).alias("pair"), F.col("print").bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(signed)))


def close_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints at most ``max_bits`` bits apart; they may repeat."""
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    keyed = prints.select("print", F.inline(_block_keys(max_bits)))
    sizes = keyed.groupBy("pair", "value").agg(F.count("*").alias("size")).where("size > 1")
    shared = keyed.join(sizes, ["pair", "value"])
    few = shared.where(F.col("size") <= CROWD).select("pair", "value", "print")
    pairs = (
        few.select("pair", "value", F.col("print").alias("a"))
        .join(few.select("pair", "value", F.col("print").alias("b")), ["pair", "value"])
        .where(F.col("a") < F.col("b"))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
        .select("a", "b")
    )
    crowded = shared.where(F.col("size") > CROWD).select("print").distinct()
    flips = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.col("print").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    # With max_bits = 1, one of the two must stand under its own value.
    near = crowded.select("print", F.explode(F.concat(F.array("print"), flips)).alias("value"))
    own = F.min(F.when(F.col("print") == F.col("value"), F.col("print"))) if max_bits == 1 else F.min("print")
    centres = near.groupBy("value").agg(own.alias("b"), F.count("*").alias("size")).where("size > 1 and b is not null")
    stars = near.join(centres.select("value", "b"), "value").select(F.col("print").alias("a"), "b").where("a != b")
    return pairs.union(stars.where(F.lit(max_bits > 0)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id``: the least id that close fingerprints lead to."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    path = scratch_path(spark, "fingerprints")
    texts.mapInArrow(releasing(_fingerprints(shingle)), "doc_id long, print long").write.parquet(path)
    prints = spark.read.parquet(path)
    firsts = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    found = components(close_prints(firsts.select("print"), max_bits)).select(F.col("node").alias("print"), "component")
    group = F.coalesce("component", "print")
    members = firsts.join(found, "print", "left").select("print", "first", group.alias("component"))
    least = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = members.join(least, "component").select("print", "component_id")
    return prints.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
