"""Quality rules over a corpus: short or repetitive documents, and documents that
consist of lines their host puts everywhere.

Menus, banners and notices recur on many pages of a host.  A line is compared after
lower-casing A to Z, replacing digits with 0 and trimming.  Its frequency is the
number of documents of the host that hold it, where copies of one document count
once: documents are copies if a digest of all their lines agrees.  The host's size is
counted alike.
Lines above the limit are removed, and a document that keeps too few of its words is
rejected.  Copies are left to the near-duplicate operators.

Null text has no words, and null hosts are one host.  Rows that share an id, or have none,
are all returned, each judged by its own lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmoves.llm.bytetext import BYTE_CODES, SPACE, STEP_CODES, column_bytes, document_runs, mix, releasing, span_hashes, word_spans
from eventmoves.session import scratch_path
from eventmoves.sources.tables import read_table

MIN_WORDS = 20
#: Percent of words that may stand in repeated windows of ``WINDOW`` words.
MAX_REPEATED = 30
WINDOW = 8
#: A line is removed if more documents of its host hold it than this number and this share of the host.
LINE_DOCS = 20
LINE_SHARE = 0.02
#: Parts into which the documents of a frequent line are split, since most of a host may hold it.
PARTS = 16
#: A document is rejected if less than this share of its words is left.
MIN_LEFT = 0.3

NORMAL = np.arange(256)
NORMAL[65:91] += 32
NORMAL[48:58] = 48
NORMAL_CODES = BYTE_CODES[NORMAL]
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

FACTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _again(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values equal an earlier one of their document, and which have any equal."""
    key = hashes ^ mix(doc.astype(np.uint64))
    order = np.argsort(key, kind="stable")
    same = np.zeros(len(key) + 1, bool)
    same[1:-1] = key[order[1:]] == key[order[:-1]]
    later, shared = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order] = same[:-1]
    shared[order] = same[:-1] | same[1:]
    return later, shared


def _measure(data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, tuple[np.ndarray, ...]]:
    """The facts of each document and the digest of its lines; its number of distinct lines; their hashes and words."""
    n = len(offsets) - 1
    starts, ends = word_spans(data, offsets)
    doc = np.searchsorted(offsets, starts, "right") - 1
    words = np.bincount(doc, minlength=n)
    count = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
    chars = count(((data & 0xC0) != 0x80) & ~SPACE[data])

    grams = span_hashes(BYTE_CODES[data], starts, ends)
    for step, width in enumerate((1, 2, 4)):
        size = max(0, len(grams) - width)
        grams = grams[:size] * STEP_CODES[step] + grams[width:]
    whole = doc[: len(grams)] == doc[WINDOW - 1 :] if len(grams) else np.zeros(0, bool)
    at = np.flatnonzero(whole)
    repeated = at[_again(mix(grams[at]), doc[at])[1]]
    cover = np.zeros(len(starts) + 1, np.int32)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + WINDOW, -1)
    repeat_words = np.bincount(doc[np.cumsum(cover[:-1]) > 0], minlength=n)

    cut = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    first = np.searchsorted(starts, cut[:-1])
    held = np.diff(np.append(first, len(starts)))
    full = held > 0
    line_start, line_end, first, held = cut[:-1][full], cut[1:][full], first[full], held[full]
    line_end = line_end - (data[line_end - 1] == 10)
    of = doc[first]
    later = _again(span_hashes(BYTE_CODES[data], line_start, line_end), of)[0]

    line = span_hashes(NORMAL_CODES[data], starts[first], ends[first + held - 1])
    last = np.cumsum(np.bincount(of, minlength=n))
    digest = span_hashes(line, np.append(0, last[:-1]), last).view(np.int64)
    facts = [words, chars, count(SYMBOLS[data]), np.bincount(of[later], minlength=n), repeat_words, digest]
    order = np.lexsort((line, of))
    line, of, held = line[order], of[order], held[order]
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (of[1:] != of[:-1])
    at = np.flatnonzero(new)
    held = np.add.reduceat(held, at) if len(at) else held
    line, of = line[at], of[at]
    return facts, np.bincount(of, minlength=n), (line.view(np.int64), held.astype(np.int64))


def _facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = column_bytes(batch.column(2))
        done = [_measure(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in document_runs(offsets)]
        if not done:
            continue
        facts = [np.concatenate(x).astype(np.int64) for x in zip(*(d[0] for d in done))]
        lists = np.concatenate([[0], np.cumsum(np.concatenate([d[1] for d in done]))]).astype(np.int32)
        items = [pa.array(np.concatenate(x)) for x in zip(*(d[2] for d in done))]
        lines = pa.ListArray.from_arrays(pa.array(lists), pa.StructArray.from_arrays(items, ["line", "words"]))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, facts), lines], names=["doc_id", "host", *FACTS, "digest", "lines"])


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """For each row its facts, the words left without its host's frequent lines, and the verdict."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"), F.col(text_col).cast("string").alias("text"))
    path = scratch_path(spark, "quality")
    columns = ", ".join(f"{c} long" for c in FACTS)
    texts.mapInArrow(releasing(_facts), f"doc_id long, host string, {columns}, digest long, lines array<struct<line long, words long>>").write.parquet(path)
    facts = spark.read.parquet(path)
    lines = facts.select("doc_id", "host", "digest", F.inline("lines"))
    hosts = facts.groupBy("host", "digest").agg(F.lit(1).alias("one")).groupBy("host").agg(F.count("*").alias("docs"))
    frequent = (
        lines.groupBy("host", "line", "digest").agg(F.lit(1).alias("one"))
        .groupBy("host", "line").agg(F.count("*").alias("held_by"))
        .where(F.col("held_by") > LINE_DOCS)
        .join(hosts, "host")
        .where(F.col("held_by") > LINE_SHARE * F.col("docs"))
        .select("host", "line", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    )
    parts = lines.withColumn("part", F.pmod(F.xxhash64("doc_id", "digest"), F.lit(PARTS)).cast("int"))
    held = parts.join(frequent, ["host", "line", "part"]).dropDuplicates(["doc_id", "host", "digest", "line"])
    removed = held.groupBy(F.col("doc_id").alias("of"), F.col("host").alias("at"), F.col("digest").alias("with"))
    removed = removed.agg(F.sum("words").alias("removed"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    left = F.greatest(F.col("n_words") - F.coalesce("removed", F.lit(0)), F.lit(0))
    return (
        facts.drop("lines")
        .join(removed, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("host") == F.col("at")) & (F.col("digest") == F.col("with")), "left")
        .select("doc_id", *FACTS, left.alias("n_left_words"), failed.alias("base_failed"))
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_left_words") >= MIN_LEFT * F.col("n_words")))
    )


def quality_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on every document."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))
