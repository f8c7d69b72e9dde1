"""Burrows-Wheeler transforms of string collections, and merging them.

A collection is one array of symbols in which every string ends with 0.  Its
transform lists, for all suffixes in order, the symbol before each.  Two or more
transforms are merged without looking at the strings again: an interleave says
from which shard each row of the merged transform comes, and each pass over it
sorts the rows by one more symbol.  Rows that share their first ``depth`` symbols
stay in one block, so the blocks are the repeated intervals, and the pass in which
a border appears is the common prefix of the rows on both sides.
"""

from __future__ import annotations

import numpy as np


def shard_transform(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The transform of one shard and the position of each row's suffix.

    ``symbols`` are 16-bit codes.  Suffixes are ordered by at least ``depth``
    symbols, reading on from a string's end at its start.
    """
    n = len(symbols)
    ends = np.flatnonzero(symbols == 0)
    starts = np.concatenate([[0], ends[:-1] + 1])
    after = np.arange(1, n + 1)
    after[ends] = starts
    before = np.arange(-1, n - 1)
    before[starts] = ends
    two = after[after]
    wide = symbols.astype(np.uint64)
    pair = (wide << np.uint64(16)) | wide[after]
    key = (pair << np.uint64(32)) | pair[two]
    jump, known = two[two], 4
    while True:
        rows = np.argsort(key, kind="stable")
        if known >= depth:
            return symbols[before[rows]], rows
        border = np.ones(n, np.uint64)
        border[1:] = key[rows[1:]] != key[rows[:-1]]
        border[0] = 0
        rank = np.empty(n, np.uint64)
        rank[rows] = np.cumsum(border, dtype=np.uint64)
        key = (rank << np.uint64(32)) | rank[jump]
        jump, known = jump[jump], known * 2


def merge_transforms(shards: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleaves the rows of several transforms in the order of their first ``depth`` symbols.

    Returns the shard of each merged row, and the number of symbols that each
    row shares with the one before it (``depth`` stands for that many or more).
    The rows of a shard keep their order.
    """
    source = np.repeat(np.arange(len(shards), dtype=np.uint8), [len(s) for s in shards])
    n = len(source)
    together = np.concatenate([*shards, np.zeros(0, np.uint16)])
    block = np.zeros(n, np.int32)
    common = np.zeros(n, np.uint8)
    before = np.empty(n, np.uint16)
    same = np.zeros(n, bool)
    for _ in range(depth):
        before[np.argsort(source, kind="stable")] = together
        order = np.argsort(before, kind="stable")
        source, symbol, block = source.take(order), before.take(order), block.take(order)
        same[1:] = (symbol[1:] == symbol[:-1]) & (block[1:] == block[:-1])
        common += same
        block = np.cumsum(~same, dtype=np.int32)
    return source, common
