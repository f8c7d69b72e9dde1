"""Leaks with known edits are found and verified; other texts are left alone."""

from __future__ import annotations

import random

import numpy as np

from eventmoves.llm import decontaminate
from eventmoves.llm.decontaminate import edit_distance, find_items, table_keys


def word(rng: random.Random) -> str:
    return "".join(rng.choice("abcdefghi") for _ in range(rng.randint(2, 7)))


def edited(words: list[str], edits: int, rng: random.Random) -> list[str]:
    words = list(words)
    for _ in range(edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[], [word(rng)], [words[i], word(rng)]])
    return words


def test_edit_distance_equals_plain_python():
    rng = random.Random(0)
    for _ in range(200):
        a, b = ([rng.randint(1, 4) for _ in range(rng.randint(1, 8))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert edit_distance(np.array(a, np.uint64), np.array(b, np.uint64)) == min(row)


def test_tables_reach_their_recall():
    """Windows at the largest distance agree with their item in some table, others hardly ever."""
    rng = np.random.default_rng(1)
    found = wrong = 0
    for _ in range(400):
        n = int(rng.integers(15, 60))
        item = rng.integers(1, 2**60, n, dtype=np.uint64)
        near = list(item)
        for _ in range(int(decontaminate.EDITS * n)):
            i = int(rng.integers(len(near)))
            near[i : i + 1] = [[], [rng.integers(1, 2**60)], [near[i], rng.integers(1, 2**60)]][int(rng.integers(3))]
        near = np.array([*near, *rng.integers(1, 2**60, n)][:n], np.uint64)
        keys = table_keys(np.stack([item, near, rng.integers(1, 2**60, n, dtype=np.uint64)]), np.full(3, n))
        found += (keys[0] == keys[1]).any()
        wrong += (keys[0] == keys[2]).any()
    assert found >= 0.99 * 400 and wrong <= 4


def test_finds_leaks_only(spark):
    rng = random.Random(2)
    items = [[word(rng) for _ in range(rng.randint(10, 50))] for _ in range(30)]
    prose = lambda n: [word(rng) for _ in range(n)]
    docs, leaks = [], set()
    for i in range(200):
        words = prose(rng.randint(0, 200))
        if i % 4 == 0:
            k = rng.randrange(len(items))
            edits = i // 4 % 3 * len(items[k]) // 20  # up to a tenth
            at = rng.randint(0, len(words))
            words[at:at] = edited(items[k], edits, rng)
            leaks.add((i, k))
        docs.append((i, " ".join(w.title() if rng.random() < 0.2 else w + rng.choice(["", ",", "\n"]) for w in words), 0))
    docs += [(900, None, 0), (901, "", 0), (902, "the " * 5000, 0), (None, " ".join(items[0]), 0)]
    wanted = [(k, " ".join(w), 1) for k, w in enumerate(items)] + [(50, None, 1), (51, "", 1), (52, "the the", 1), (53, "the the the the the the the x y", 1)]
    got = find_items(spark.createDataFrame(docs, "doc_id long, text string, item_id int"), spark.createDataFrame(wanted, "item_id long, text string, doc_id int")).collect()
    assert {(r.doc_id, r.item_id) for r in got if r.doc_id not in (None, 902)} == leaks
    assert {r.item_id for r in got if r.doc_id is None} == {0}


def test_blocks_of_items_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK", 3)
    rng = random.Random(3)
    items = [(k, " ".join(word(rng) for _ in range(12))) for k in range(10)]
    docs = spark.createDataFrame([(k, f"x {t} y") for k, t in items] * 2, "doc_id long, text string")
    wanted = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.at_word, r.edits) for r in find_items(docs, wanted).collect())
    assert got == sorted([(k, k, 1, 0) for k in range(10)] * 2)
    assert find_items(docs.limit(0), wanted).count() == find_items(docs, wanted.limit(0)).count() == 0


def least_edits(item: list[str], text: list[str]) -> int:
    """The fewest edits between the item and any part of the text, by the plain recurrence."""
    row = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        new = [i]
        for j, y in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return min(row)


def test_whole_result_against_every_pair(spark):
    """Leaks with up to the largest number of edits, where they may stand at either end of a document."""
    rng = random.Random(4)
    items = [[word(rng) for _ in range(rng.randint(8, 30))] for _ in range(12)]
    docs = [[word(rng) for _ in range(rng.randint(0, 30))] for _ in range(150)]
    for i, words in enumerate(docs):
        item = items[i % len(items)]
        at = rng.choice([0, len(words), len(words) // 2])
        words[at:at] = edited(item, rng.randint(0, len(item) // 5 + 2), rng)
    expected = {(i, k): n for i, words in enumerate(docs) for k, item in enumerate(items) if (n := least_edits(item, words)) <= int(decontaminate.EDITS * len(item))}
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], f"{name} long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in find_items(table(docs, "doc_id"), table(items, "item_id")).collect()}
    assert got.keys() <= expected.keys() and len(got) >= 0.95 * len(expected) > 90
    assert all(expected[pair] <= edits for pair, edits in got.items())


def test_short_items_match_word_for_word(spark):
    rng = random.Random(5)
    items = ["a", "b a", "B, a!", "a b a", "c a b b a c a", "a a a a a a a", "d", "", None]
    docs = [" ".join(rng.choice("abc") for _ in range(rng.randint(0, 12))) for _ in range(120)] + [None, "", "A-B-A", "ab a"]
    words = lambda text: "".join(c.lower() if c.isalnum() else " " for c in text or "").split()
    expected = set()
    for i, text in enumerate(map(words, docs)):
        for k, item in enumerate(map(words, items)):
            places = [at for at in range(len(text) - len(item) + 1) if text[at : at + len(item)] == item]
            if item and places:
                expected.add((i, k, places[0], len(item), 0))
    docs = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").repartition(3)
    got = [tuple(r) for r in find_items(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()]
    assert len(got) == len(expected) and set(got) == expected
