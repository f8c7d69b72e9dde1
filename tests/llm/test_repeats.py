"""Repeat removal against a dictionary of all windows, and transforms against sorted suffixes."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from eventmoves.llm.bwt import merge_transforms, shard_transform
from eventmoves.llm.repeats import LENGTH, remove_repeats, without_repeats


def brute_force(texts: dict) -> dict:
    seen, out = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - LENGTH + 1):
            window = data[i : i + LENGTH]
            if window in seen:
                gone[i : i + LENGTH] = b"\1" * LENGTH
            seen.add(window)
        out[doc_id] = bytes(b for b, g in zip(data, gone) if not g)
    return out


def random_texts(seed: int) -> dict:
    """Made-up texts with shared passages, copies, periods and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(n) for n in (12, 20, 30, 60, 150)]
    texts = {i: " ".join(rng.choice([prose(rng.randint(1, 40)), rng.choice(shared)]) for _ in range(rng.randint(1, 8))) for i in range(80)}
    texts |= {100: None, 101: "", 102: "x" * 99, 103: "x" * 100, 104: "x" * 450, 105: "ab" * 300, 106: "ba" * 200, 107: texts[3], 108: texts[3]}
    texts |= {109: ("0123456789" * 8 + "z" * 9) * 6, 110: "q" + ("0123456789" * 8 + "z" * 9) * 4, 111: shared[4][:-1] + "!", 112: "?" + shared[4][1:]}
    lone = {"-": 101, "=": 120, "*": 136, "+-": 102, "no ": 110, "(1) ": 135, "abcdefghijklmnopqrstuvwxyz 12345678": 136}
    texts |= {200 + i: (run * n)[:n] for i, (run, n) in enumerate(lone.items())}
    texts |= {300: "." * 136, 301: "." * 136, 302: "_" * 173}
    return texts


def test_equals_brute_force(spark):
    for seed in (1, 2):
        texts = random_texts(seed)
        df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
        got = {r.doc_id: bytes(r.kept) for r in remove_repeats(df).collect()}
        assert got == brute_force(texts)
    cut = {r.doc_id: r.text for r in without_repeats(df).collect()}
    assert cut == {i: None if texts[i] is None else t.decode(errors="ignore") for i, t in got.items()}


def test_crowded_seeds_equal_brute_force(spark):
    """A passage in most documents, with other text on both sides, beside exact copies."""
    rng = random.Random(4)
    passage = " ".join("".join(rng.choice("abcdef") for _ in range(5)) for _ in range(40))
    side = lambda: "".join(rng.choice("xy ") for _ in range(rng.randint(0, 60)))
    texts = {i: side() + passage + side() for i in range(400)} | {1000 + i: passage[:150] * 3 for i in range(50)}
    texts |= {2000 + i: t for i, t in random_texts(5).items()}
    df, expected = spark.createDataFrame(list(texts.items()), "doc_id long, text string"), brute_force(texts)
    for parts in (6, 1):  # crowded over all batches only, and within one
        assert {r.doc_id: bytes(r.kept) for r in remove_repeats(df.repartition(parts)).collect()} == expected


def test_different_text_whose_hashes_agree_in_half_their_bits(spark):
    """Made-up notices that differ in one word, chosen so that the lower 32 bits of their contexts' hashes are equal."""
    notice = "All rights reserved. Please ask before you copy this page. No. ( {} wrote the lines above."
    texts = {i: notice.format(word) for i, word in enumerate(["mhjqbeensxwe", "wxlywdjtkmhu"])}
    got = {r.doc_id: bytes(r.kept).decode() for r in remove_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert got == texts


def test_short_documents_and_columns_of_the_same_names(spark):
    rows = [(i, "short text of sixty bytes that holds no window of a hundred "[:60], i, "x") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repeated_in int, repeated_windows string").coalesce(1)
    assert [r.spans for r in remove_repeats(docs).collect()] == [[]] * 5
    assert sorted(map(tuple, without_repeats(docs).collect())) == rows


def test_odd_tables(spark):
    schema = "doc_id long, text string, start int, seed string"
    assert remove_repeats(spark.createDataFrame([], schema)).count() == 0
    text = random_texts(3)[0] * 3
    rows = [(1, text, 1, "a"), (1, text, 1, "a"), (None, text, None, None)]
    got = remove_repeats(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 3
    assert {hashlib.md5(r.kept).digest() for r in got if r.doc_id == 1} == {hashlib.md5(brute_force({1: text})[1]).digest()}
    assert [bytes(r.kept).decode() for r in got if r.doc_id is None] == [text]


def test_merged_transforms_equal_sorted_suffixes():
    rng, depth = np.random.default_rng(0), 5
    for _ in range(30):
        shards = [np.concatenate([np.append(rng.integers(1, 3, rng.integers(0, 12)), 0) for _ in range(rng.integers(1, 6))]).astype(np.uint16) for _ in range(3)]
        made = [shard_transform(s, depth) for s in shards]
        source, common = merge_transforms([m[0] for m in made], depth)
        rows, prefixes = [iter(m[1]) for m in made], []
        for s in source:
            at, text = next(rows[s]), shards[s].tolist()
            first = max([-1, *(i for i in range(at) if text[i] == 0)]) + 1
            string = text[first : text.index(0, at) + 1]
            prefixes.append([string[(at - first + j) % len(string)] for j in range(depth)])
        assert prefixes == sorted(prefixes)
        for a, b, n in zip(prefixes, prefixes[1:], common[1:]):
            assert n == next((i for i in range(depth) if a[i] != b[i]), depth)
