"""Pieces against a plain tokenizer run, and packing under every capacity."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventmoves.llm.packing import best_fit, pack, token_ids, tokenized_pieces, word_tokenizer


def odd_texts() -> list:
    """Made-up texts with white space of all kinds, marks to compose and strings of special tokens."""
    rng = random.Random(0)
    parts = ["The", "it's", "don't", " ", "  ", "\n", "\t", " ", " ", "\x1c", "\x85", "é", "́", "É", "12", "!?", "<|endoftext|>", "ΑΣ", "İ", "漢字", "🙂", "'s", ",", ".", "».", "é,", "<|ENDOFTEXT|>", "A"]
    return [None, "", " ", "x", *("".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(150)), "many words here " * 4000]


def test_ids_equal_whole_texts():
    with open(word_tokenizer(), encoding="utf-8") as file:
        text = file.read()
    plain = Tokenizer.from_str(text)
    texts = [t or "" for t in odd_texts()]
    for t, ids in zip(texts, token_ids([t.encode() for t in texts], text)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(t, add_special_tokens=False).ids, repr(t)


def test_sequences_are_gapless_and_full(spark):
    plain = Tokenizer.from_file(word_tokenizer())
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = pack(tokenized_pieces(docs, word_tokenizer())).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, t in enumerate(texts):
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [(r.piece, r.start) for r in own] == [(k, 4096 * k) for k in range(-(-len(ids) // 4096))]
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own)
        assert sum(r.length for r in own) == len(ids)
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 4096
    assert len(sequences) == -(-sum(r.length for r in rows) // 4096)


@pytest.mark.parametrize("score", ["norm", "dot"])
def test_every_capacity_holds(score):
    lengths = np.sort(np.random.default_rng(0).integers(1, 400, 3000))[::-1]
    number = best_fit(lengths, (1000, 12, 300_000), (1, 0.5, 2), score)
    for n in range(number.max() + 1):
        own = lengths[number == n]
        assert len(own) and own.sum() <= 1000 and len(own) <= 12 and (own**2).sum() <= 300_000
    assert number.max() + 1 <= 1.15 * max(lengths.sum() / 1000, 3000 / 12, (lengths.astype(float) ** 2).sum() / 300_000)


def test_empty_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert pack(tokenized_pieces(spark.createDataFrame([], schema), word_tokenizer())).count() == 0
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], schema)
    assert sorted(r.offset for r in pack(tokenized_pieces(docs, word_tokenizer())).collect()) == [0, 2, 4]
