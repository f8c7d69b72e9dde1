"""Whole columns of text as NumPy byte arrays.

The operators that look at every byte or word work on Arrow batches without
making a Python object for each text: the batch's UTF-8 bytes are one array, and
every step is a vector operation over a cache-sized run of documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

ODD = np.uint64(0x9E3779B97F4A7C15)
#: A fixed random 64-bit value for each byte, and an odd multiplier for each doubling step of a gram.
BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
STEP_CODES = np.random.default_rng(21).integers(1, 2**62, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


Batches = Iterator[pa.RecordBatch]


def releasing(run: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``run`` for ``mapInArrow``, giving back the memory that Arrow holds for reuse when a task ends.

    Spark keeps its Python workers between tasks, and what idle ones hold is missing for the next stage.
    """

    def released(batches: Batches) -> Batches:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return released


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all values and the ``len + 1`` offsets between them; null is empty."""
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    values = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return values[offsets[0] : offsets[-1]], offsets - offsets[0]


def document_runs(offsets: np.ndarray, size: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Consecutive documents in runs of about ``size`` bytes; a longer document is a run of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, n)
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads each value's bits, so that comparing hashes orders them at random."""
    h = (h ^ (h >> np.uint64(31))) * ODD
    h ^= h >> np.uint64(29)
    return h


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` bytes, a power of two, built by doubling."""
    h = BYTE_CODES[data]
    width = 1
    for step in range(size.bit_length() - 1):
        n = max(0, len(h) - width)
        longer = h[:n] * STEP_CODES[step]
        longer += h[width:]
        h, width = longer, width * 2
    return mix(h)


def sliding_min(h: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    if len(h) < width:
        return h[:0]
    done = 1
    while done * 2 <= width:
        h = np.minimum(h[: len(h) - done], h[done:])
        done *= 2
    rest = width - done
    return np.minimum(h[: len(h) - rest], h[rest:]) if rest else h


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All integers of the ranges ``start .. start + length - 1``, one range after another."""
    lengths = np.asarray(lengths, np.int64)
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) - np.repeat(ends - lengths, lengths) + np.repeat(np.asarray(starts, np.int64), lengths)


#: ASCII white space, which separates words.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BASE = int(ODD)
#: Powers that a worker keeps.
POWERS = 1 << 19
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n``, modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) <= n:
        known = np.full(max(n + 1, POWERS), base, np.uint64)
        known[0] = 1
        known = np.cumprod(known)
        if len(known) == POWERS:  # those for a very long text aren't kept
            _powers[base] = known
    return known[: n + 1]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``codes``, 64-bit values that stand for bytes."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power(BASE, len(codes))[:-1], out=sums[1:])
    back = _power(pow(BASE, -1, 1 << 64), len(codes))
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words: runs of bytes that aren't ``between`` words, within a document."""
    edge = np.ones(len(data) + 1, bool)
    solid = ~between[data]
    edge[1:-1] = solid[1:] != solid[:-1]
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    runs = solid[edges[:-1]] if len(data) else np.zeros(0, bool)
    return edges[:-1][runs], edges[1:][runs]
