"""Packing tokenized documents into training sequences.

A document is its token ids and an end token.  Only documents longer than a sequence
are cut, into full pieces and a rest.  Pieces are packed by vector best-fit: a
sequence has room for tokens, for documents and for attention cost (the sum of squared
lengths), and a piece goes to the open sequence that has room in every respect and
scores best.  The score is the least weighted norm of the room left over
(``norm``), or the greatest weighted dot product of the piece and the room (``dot``).

Pieces are dealt at random into groups that fill about ``GROUP`` sequences, and each
group is packed on its own.  A group wastes at most part of one sequence more than
packing everything at once, and no task sees more than a group.

Null text is empty and gives one piece, the end token.  Repeated rows are packed as
often as they occur.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventmoves.llm.bytetext import document_runs, releasing
from eventmoves.session import scratch_path
from eventmoves.sources.tables import read_table

SEQUENCE = 4096
END_TOKEN = 1
GROUP = 2000
#: Words whose ids a task remembers, and how many new ones are encoded at once.
REMEMBERED = 700_000
ENCODED = 5000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

IDS = ", ids binary"

_loaded: dict[str, tuple[Tokenizer, dict[bytes, bytes]]] = {}


def _word_ids(tokenizer: str) -> tuple[Tokenizer, dict[bytes, bytes]]:
    """The tokenizer and its remembered words, once for each worker."""
    if tokenizer not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _loaded[tokenizer] = Tokenizer.from_str(tokenizer), {}
    return _loaded[tokenizer]


def _stem(word: bytes) -> bytes:
    """The word in lower case (A to Z) without a comma or full stop after a letter, which is a token of its own."""
    if word.isalpha() and word.islower() or b"<|" in word:
        return word
    word = word.lower()
    return word[:-1] if word[-1:] in (b",", b".") and word[-4:-1].decode(errors="ignore").lower()[-1:].isalpha() else word


def _learn_words(words: set[bytes], encoder: Tokenizer, known: dict[bytes, bytes]) -> None:
    words = list(words)
    stems = list(map(_stem, words))
    new = list({*stems, b",", b"."}.difference(known))
    for a in range(0, len(new), ENCODED):
        part = new[a : a + ENCODED]
        encoded = encoder.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
        known.update(zip(part, (array("I", made.ids).tobytes() for made in encoded)))
    for word, stem in zip(words, stems):
        if len(word) != len(stem):
            known[word] = known[stem] + known[word[-1:]]
        elif word != stem:
            known[word] = known[stem]


def token_ids(texts: Iterable[bytes], tokenizer: str) -> Iterator[bytes]:
    """Each text's ids as little-endian 32-bit numbers.

    Holds for tokenizers that ignore case, drop white space and never join letters with
    what surrounds them: each run of other characters is encoded once, however often it occurs.
    """
    encoder, known = _word_ids(tokenizer)
    texts = iter(texts)
    while held := list(islice(texts, 200)):
        for part in (held[a:b] for a, b in document_runs(np.cumsum([0, *map(len, held)]), 1 << 21)):
            if len(known) > REMEMBERED:
                known.clear()
            documents = [t.split() for t in part]
            _learn_words(set().union(*documents).difference(known), encoder, known)
            for words in documents:
                yield b"".join(map(known.__getitem__, words))


def _pieces(tokenizer: str, sequence: int, with_ids: bool):
    end = np.array([END_TOKEN], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            texts = (t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column(1))
            for doc, ids in enumerate(token_ids(texts, tokenizer)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * sequence)):
                    part = ids[at : at + 4 * sequence]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part), part)[: 6 if with_ids else 5])
            if rows:
                doc, piece, *rest = zip(*rows)
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                columns = [batch.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), *map(pa.array, rest, kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])
        _word_ids(tokenizer)[1].clear()

    return releasing(run)


def best_fit(lengths: np.ndarray, room: tuple[float, float, float], weights: tuple[float, float, float] = (1, 1, 1), score: str = "norm") -> np.ndarray:
    """The sequence number of each piece; ``lengths`` must be in descending order.

    ``room`` is a sequence's capacity in tokens, documents and attention cost.  A
    piece that exceeds it by itself gets a sequence of its own.
    """
    scale = np.sqrt(np.array(weights, float)) / np.array(room, float)
    needs = np.stack([lengths, np.ones(len(lengths)), np.square(lengths.astype(float))], axis=1) * scale
    full = np.sqrt(np.array(weights, float))
    chosen = np.empty(len(lengths), np.int64)
    left, names, opened, used = np.empty((1024, 3)), np.empty(1024, np.int64), 0, 0
    least = needs[-1] if len(needs) else None
    for i, need in enumerate(needs):
        rest = left[:used] - need
        fits = (rest >= -1e-12).all(axis=1)
        value = np.square(rest).sum(axis=1) if score == "norm" else -(left[:used] @ need)
        best = int(np.argmin(np.where(fits, value, np.inf))) if used else -1
        if best < 0 or not fits[best]:
            if used == len(left):
                left, names = np.concatenate([left, np.empty_like(left)]), np.concatenate([names, np.empty_like(names)])
            best, left[used], names[used] = used, full, opened
            opened, used = opened + 1, used + 1
        chosen[i] = names[best]
        left[best] -= need
        if (left[best] < least - 1e-12).any():  # no later piece fits
            used -= 1
            left[best], names[best] = left[used], names[used]
    return chosen


def pack(pieces: DataFrame, tokens: int = SEQUENCE, documents: int = SEQUENCE, attention: int = SEQUENCE**2, weights: tuple[float, float, float] = (1, 1, 1), score: str = "norm", group: int = GROUP) -> DataFrame:
    """Adds ``sequence_id`` and ``offset``, a piece's place in its sequence.

    A task holds the pieces of about ``group`` sequences, with their ids if they have them.
    """

    def run(dealt: pd.DataFrame) -> pd.DataFrame:
        dealt = dealt.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        number = best_fit(dealt["length"].to_numpy(), (tokens, documents, attention), weights, score)
        dealt["sequence_id"] = dealt.pop("part").astype("int64") * 2**32 + number
        dealt["offset"] = dealt.groupby("sequence_id")["length"].cumsum() - dealt["length"]
        return dealt

    total = pieces.agg(F.sum("length")).first()[0] or 0
    parts = total // (tokens * group) + 1
    dealt = pieces.withColumn("part", F.expr(f"pmod(xxhash64(doc_id, piece, ids_crc32), {parts})"))
    return dealt.groupBy("part").applyInPandas(run, PIECES + IDS * ("ids" in pieces.columns) + ", sequence_id long, offset long")


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", sequence: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Each document's pieces: ``doc_id, piece, start, length, ids_crc32``, and if asked ``ids``,
    the token ids as little-endian 32-bit numbers.

    They are written to the checkpoint folder, so that texts are tokenized once.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    path = scratch_path(spark, "pieces")
    texts.mapInArrow(_pieces(tokenizer, sequence, with_ids), PIECES + IDS * with_ids).write.parquet(path)
    return spark.read.parquet(path)


def word_tokenizer() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each piece of every document in the packed sequences."""
    return pack(tokenized_pieces(read_table(spark, data_dir, "documents"), word_tokenizer()))
