"""Finding benchmark items in documents, also where some words were changed.

Words are compared in lower case (A to Z) without punctuation.  An item of ``n`` words
is found where at most ``EDITS`` of them were replaced, added or left out.

* A passage within that distance shares at least one run of three words with the
  item, so item-sized windows are laid where such runs meet.  This loses nothing.
* The CGK random walk turns edit distance into Hamming distance: it copies a
  sequence word by word, and a random bit for each step and word says whether to
  advance, so two sequences fall back into step soon after an edit.
* Each table samples a few places of a walk.  A window that agrees with its item in
  any table is a candidate.  ``WALKS`` and ``TABLES`` are set for a recall of 0.99 at
  the largest distance, which the tests measure.
* Candidates are verified by their exact edit distance.

Items under ``MIN_WORDS`` words are too short for edits: they are found where all their
words stand in a row.  Items without words, or null, match nothing.  Null text has no words.

Benchmark items are taken in blocks of about ``BLOCK``.  Each block searches all documents
and writes what it finds before the next begins, so memory holds one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmoves.llm.bytetext import BYTE_CODES, ODD, STEP_CODES, column_bytes, document_runs, mix, ranges, releasing, span_hashes, word_spans
from eventmoves.session import scratch_path
from eventmoves.sources.tables import read_table

EDITS = 0.2
MIN_WORDS = 8
BLOCK = 5000
WALKS = 12
TABLES = 8
#: Places that a table samples.
SAMPLED = 3

LOWER = np.arange(256)
LOWER[65:91] += 32
LOWER_CODES = BYTE_CODES[LOWER]
BETWEEN = np.ones(256, bool)
BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

MATCHES = "doc_id long, item_id long, at_word long, item_words int, edits int"


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and the offsets of each document's words."""
    starts, ends = word_spans(data, offsets, BETWEEN)
    return span_hashes(LOWER_CODES[data], starts, ends), np.searchsorted(starts, offsets)


def _runs(words: np.ndarray, size: int = 3) -> np.ndarray:
    """A hash of each ``size`` words in a row."""
    n = max(0, len(words) - size + 1)
    total = words[size - 1 :]
    for k in range(size - 1):
        total = total + words[k : n + k] * STEP_CODES[k]
    return mix(total)


_random = np.random.default_rng(9)
#: Where each table samples its walk, as a share of the steps.
PLACES = _random.random((WALKS, TABLES, SAMPLED))
WALK_CODES = _random.integers(1, 2**63, WALKS, dtype=np.uint64)


def table_keys(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The key of each table for sequences (rows) whose first ``sizes`` words count."""
    m, width = words.shape
    padded = np.zeros((m, width + 1), np.uint64)
    padded[:, :width] = np.where(np.arange(width) < sizes[:, None], words, np.uint64(0))
    flat, first, end = padded.ravel(), np.arange(m) * (width + 1), np.arange(m) * (width + 1) + sizes
    steps = 3 * int(sizes.max(initial=0)) // 2  # later, many sequences have come to their end and would agree there
    keys = np.empty((m, WALKS * TABLES), np.uint64)
    copied = np.empty((steps, m), np.uint64)
    for walk in range(WALKS):
        at = first.copy()
        for step, code in enumerate(mix(WALK_CODES[walk] + np.arange(steps, dtype=np.uint64))):
            word = flat.take(at, out=copied[step])
            at += (((word ^ code) * ODD) >> np.uint64(63)).astype(np.int64)
            np.minimum(at, end, out=at)
        for t in range(TABLES):
            key = np.zeros(m, np.uint64)
            for share in PLACES[walk, t]:
                key = mix(key + copied[(share * (3 * sizes // 2)).astype(np.int64), np.arange(m)])
            keys[:, walk * TABLES + t] = key
    return keys


def edit_distance(item: np.ndarray, text: np.ndarray) -> int:
    """The fewest edits that turn the item into any part of the text."""
    places = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item, 1):
        new = np.minimum(row + 1, np.concatenate([[i], row[:-1] + (text != word)]))
        row = np.minimum.accumulate(new - places) + places
    return int(row.min())


class ItemIndex:
    """One block of benchmark items, ready to be searched for."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        words, at = words_of(*column_bytes(pa.array(texts, pa.string())))
        items = [(i, words[a:b]) for i, a, b in zip(ids, at, at[1:]) if b > a]
        self.ids = np.array([i for i, _ in items], np.int64)
        self.words = [w for _, w in items]
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        #: Hashes of the short items of each size, in order, and their numbers.
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in np.unique(self.sizes[self.sizes < MIN_WORDS]).tolist():
            own = np.flatnonzero(self.sizes == size)
            phrases = np.concatenate([_runs(self.words[k], size) for k in own])
            order = np.argsort(phrases, kind="stable")
            self.short[size] = phrases[order], own[order]
        runs = [_runs(w) if len(w) >= MIN_WORDS else w[:0] for w in self.words]
        run = np.concatenate([*runs, np.zeros(0, np.uint64)])
        order = np.argsort(run, kind="stable")
        self.runs = run[order]
        self.item = np.repeat(np.arange(len(items)), [len(r) for r in runs])[order]
        self.place = np.concatenate([np.arange(len(r)) for r in runs] + [np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.present = np.zeros(1 << 20, bool)
        self.present[(run >> np.uint64(44)).astype(np.int64)] = True
        self.width = int(self.sizes.max(initial=0))
        self.edits = (EDITS * self.sizes).astype(np.int64)
        self.around = int(self.edits.max(initial=0))
        padded = np.zeros((len(items), self.width), np.uint64)
        for row, own in zip(padded, self.words):
            row[: len(own)] = own
        self.keys = table_keys(padded, self.sizes)

    def phrases(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Document number, short item and the first place where all the item's words stand."""
        for size, (phrases, items) in self.short.items():
            runs = _runs(words, size)
            entry = np.minimum(np.searchsorted(phrases, runs), len(phrases) - 1)
            at = np.flatnonzero(phrases[entry] == runs)
            doc = np.searchsorted(offsets, at, "right") - 1
            inside = at + size <= offsets[doc + 1]
            at, doc = at[inside], doc[inside]
            # Items with equal words share the first entry, so each place counts once before they are listed.
            pairs, place = np.unique(doc * len(phrases) + entry[at], return_index=True)
            doc, first = np.divmod(pairs, len(phrases))
            equal = np.searchsorted(phrases, phrases[first], "right") - first
            start = at[place] - offsets[doc]
            yield from zip(np.repeat(doc, equal).tolist(), items[ranges(first, equal)].tolist(), np.repeat(start, equal).tolist())

    def windows(self, words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Document number, item, first word and words of each window; ``around`` words on either side come along."""
        runs = _runs(words)
        hit = np.flatnonzero(self.present[(runs >> np.uint64(44)).astype(np.int64)])
        low, high = np.searchsorted(self.runs, runs[hit], "left"), np.searchsorted(self.runs, runs[hit], "right")
        entry, at = ranges(low, high - low), np.repeat(hit, high - low)
        doc = np.searchsorted(offsets, at, "right") - 1
        inside = at + 2 < offsets[doc + 1]
        doc, item, start = np.unique(np.stack([doc[inside], self.item[entry][inside], (at - self.place[entry])[inside]]), axis=1)
        places = start[:, None] + np.arange(-self.around, self.width + self.around)
        outside = (places < offsets[doc][:, None]) | (places >= offsets[doc + 1][:, None])
        texts = words[np.clip(places, 0, max(0, len(words) - 1))] if len(doc) else np.zeros(places.shape, np.uint64)
        return doc, item, start - offsets[doc], np.where(outside, np.uint64(1), texts)

    def verified(self, doc: np.ndarray, item: np.ndarray, start: np.ndarray, texts: np.ndarray) -> dict[tuple[int, int], tuple[int, int]]:
        """Edits and first word of the best window for each document and item."""
        keys = table_keys(texts[:, self.around : self.around + self.width], self.sizes[item])
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for i in np.flatnonzero((keys == self.keys[item]).any(axis=1)).tolist():
            pair = int(doc[i]), int(item[i])
            if best.get(pair, (1,))[0] == 0:
                continue
            edits = self.edits[pair[1]]
            distance = edit_distance(self.words[pair[1]], texts[i, self.around - edits : self.around + self.sizes[pair[1]] + edits])
            if distance <= edits:
                found = distance, max(0, int(start[i]))
                best[pair] = min(best.get(pair, found), found)
        return best


def _search(index: ItemIndex):
    rows_at_once = max(1, (1 << 21) // (index.width + 2 * index.around + 1))

    def search(texts: pa.Array) -> dict[tuple[int, int], tuple[int, int]]:
        data, offsets = column_bytes(texts)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        waiting, held = [], 0

        def verify() -> None:
            for pair, found in index.verified(*map(np.concatenate, zip(*waiting))).items():
                best[pair] = min(best.get(pair, found), found)

        for a, b in document_runs(offsets):
            words, at = words_of(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            best.update({(doc + a, item): (0, start) for doc, item, start in index.phrases(words, at)})
            doc, *rest = index.windows(words, at)
            waiting.append((doc + a, *rest))
            held += len(doc)
            if held >= rows_at_once:
                verify()
                waiting, held = [], 0
        if held:
            verify()
        return best

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, int(index.ids[k]), at, int(index.sizes[k]), edits) for (doc, k), (edits, at) in search(batch.column(1)).items()]
            if rows:
                doc, *columns = zip(*rows)
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc)), *map(pa.array, columns, kinds)], names=["doc_id", "item_id", "at_word", "item_words", "edits"])

    return run


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The items found in each document: ``doc_id, item_id, at_word, item_words, edits``.

    Documents without any have no row.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    wanted = items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).cast("string").alias("text")).distinct()
    blocks = wanted.count() // BLOCK + 1
    path = scratch_path(docs.sparkSession, "items")
    for block in range(blocks):
        rows = wanted.where(F.expr(f"pmod(xxhash64(item_id, text), {blocks})") == block).collect()
        index = ItemIndex([r.item_id for r in rows], [r.text for r in rows])
        texts.mapInArrow(releasing(_search(index)), MATCHES).write.mode("append").parquet(path)
    return docs.sparkSession.read.schema(MATCHES).parquet(path)


def leaks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items found in each document."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
