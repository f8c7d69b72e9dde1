"""Fill-in-the-middle examples: a document's middle moved behind its prefix and suffix.

A document is a piece table: pieces that name a range of a buffer, over two kinds of
buffers that never change, the text and the sentinels.  Cutting splits a piece, an
arrangement puts the pieces in another order with a sentinel before each, and the
inverse order restores the document.  Digests read the pieces one after another.

Where a document is cut and which form it gets follow from its id alone, so that reruns
agree.  A text that holds a sentinel stays plain, and so does an empty one.

Null text is empty, and a null id counts as an id of no digits.  Repeated rows are
arranged alike.  Bytes that aren't UTF-8 count as one character each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmoves.llm.bytetext import releasing
from eventmoves.sources.tables import read_table

#: The sentinels before the prefix, the middle and the suffix.
SENTINELS = (b"<P>", b"<M>", b"<S>")
#: The parts of each form in their order: 0 is the prefix, 1 the middle, 2 the suffix.
FORMS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
PLAIN = "plain"
#: Percentages of all documents that are arranged, and of those that start with the suffix.
ARRANGED = 90
SUFFIX_FIRST = 20
SEED = 1
#: Bytes of text that a task returns at once.
TOGETHER = 1 << 25


class Piece(NamedTuple):
    buffer: bytes
    start: int
    end: int


def whole(buffer: bytes) -> Piece:
    return Piece(buffer, 0, len(buffer))


def split(piece: Piece, places: list[int]) -> list[Piece]:
    """The piece cut at these places of its buffer."""
    edges = [piece.start, *places, piece.end]
    return [Piece(piece.buffer, a, b) for a, b in zip(edges, edges[1:])]


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """The pieces of an example: its parts in the form's order, each after its sentinel."""
    return [piece for i in FORMS[form] for piece in (whole(SENTINELS[i]), parts[i])]


def restore(example: bytes, form: str) -> list[Piece]:
    """The pieces of an example's text that give the document again."""
    if form == PLAIN:
        return [whole(example)]
    order = FORMS[form]
    starts = [0]
    for i in order[1:]:
        starts.append(example.index(SENTINELS[i], starts[-1] + 1))
    parts = [Piece(example, a + len(SENTINELS[i]), b) for i, a, b in zip(order, starts, [*starts[1:], len(example)])]
    return [parts[order.index(i)] for i in range(len(order))]


def joined(pieces: list[Piece]) -> bytes:
    return b"".join(memoryview(p.buffer)[p.start : p.end] for p in pieces)


def digest(pieces: list[Piece]) -> str:
    """The SHA-256 of the pieces' bytes, which are never put together."""
    sha = hashlib.sha256()
    for p in pieces:
        sha.update(memoryview(p.buffer)[p.start : p.end])
    return sha.hexdigest()


class Example(NamedTuple):
    n: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    pieces: list[Piece]


def example(doc_id: int | None, text: bytes, arranged: int = ARRANGED, suffix_first: int = SUFFIX_FIRST) -> Example:
    """Cuts and arranges a document as its id says."""
    characters = text.decode(errors="surrogateescape")
    n = len(characters)
    key = hashlib.sha256(f"{SEED}:{'' if doc_id is None else doc_id}".encode()).digest()
    a, b, how, which = (int.from_bytes(key[i : i + 4], "big") for i in range(0, 16, 4))
    if not text or how % 100 >= arranged or any(s in text for s in SENTINELS):
        return Example(n, PLAIN, None, None, [whole(text)])
    first, last = sorted((a % (n + 1), b % (n + 1)))
    prefix = len(characters[:first].encode(errors="surrogateescape"))
    middle = len(characters[first:last].encode(errors="surrogateescape"))
    form = "spm" if which % 100 < suffix_first else "psm"
    return Example(n, form, first, last - first, arrange(split(whole(text), [prefix, prefix + middle]), form))


FACTS = "doc_id long, n long, form string, prefix_chars long, middle_chars long"


def _rows(batch: pa.RecordBatch, arranged: int, suffix_first: int) -> Iterator[tuple[int | None, Example]]:
    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        yield doc_id, example(doc_id, text.as_buffer().to_pybytes() if text.is_valid else b"", arranged, suffix_first)


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


FACT_NAMES = ["doc_id", "n", "form", "prefix_chars", "middle_chars"]
FACT_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", arranged: int = ARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, text`` of each document's example.

    ``n`` counts the document's characters; the two lengths are null for plain examples.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for doc_id, made in _rows(batch, arranged, suffix_first):
                rows.append((doc_id, *made[:4], joined(made.pieces)))
                size += len(rows[-1][-1])
                if size > TOGETHER:
                    yield _batch(rows, [*FACT_NAMES, "text"], [*FACT_TYPES, pa.binary()])
                    rows, size = [], 0
            if rows:
                yield _batch(rows, [*FACT_NAMES, "text"], [*FACT_TYPES, pa.binary()])

    made = _texts(docs, id_col, text_col).mapInArrow(releasing(run), FACTS + ", text binary")
    return made.withColumn("text", F.col("text").cast("string"))


def restored_documents(examples: DataFrame) -> DataFrame:
    """``doc_id, text`` of the documents that examples were made of, from their text and form."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [joined(restore(t.as_buffer().to_pybytes(), f)) for t, f in zip(batch.column(1), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], names=["doc_id", "text"])

    rows = examples.select("doc_id", F.col("text").cast("binary").alias("text"), "form")
    return rows.mapInArrow(releasing(run), "doc_id long, text binary").withColumn("text", F.col("text").cast("string"))


def example_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", arranged: int = ARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """What ``fill_in_middle`` makes, with digests in place of texts.

    ``output_sha256`` is that of the example, and ``restored_sha256`` that of the document
    restored from it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *made[:4], digest(made.pieces), digest(restore(joined(made.pieces), made.form))) for i, made in _rows(batch, arranged, suffix_first)]
            if rows:
                yield _batch(rows, [*FACT_NAMES, "output_sha256", "restored_sha256"], [*FACT_TYPES, pa.string(), pa.string()])

    return _texts(docs, id_col, text_col).mapInArrow(releasing(run), FACTS + ", output_sha256 string, restored_sha256 string")


def infill_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, lengths and digests of every document's fill-in-the-middle example."""
    return example_digests(read_table(spark, data_dir, "documents"))
