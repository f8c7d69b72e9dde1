"""Ranked search against scoring every pair."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from eventmoves.llm import search
from eventmoves.llm.search import best_documents, similar_together

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def every_pair(docs: list[tuple], items: list[tuple], top: int = 10) -> list[tuple]:
    """Scores all documents for all items, which are distinct rows."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    many, length = len(counts), sum(n for *_, n in counts)
    holding = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in set(items):
        scored = []
        for i, c, n in counts:
            m = 25 + 75 * n * many // length
            score = sum(math.floor(1000 * math.log((2 * many + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0:
                scored.append((-score, i is None, i or 0))
        out += [(item, rank, None if no_id else i, -s) for rank, (s, no_id, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=repr)


def made_up_tables(seed: int) -> tuple[list[tuple], list[tuple]]:
    """Made-up documents in two vocabularies, with copies, and items cut from them."""
    rng = random.Random(seed)
    words = [["".join(rng.choice(letters) for _ in range(rng.randint(1, 5))) for _ in range(150)] for letters in ("abcdE", "éñöxyZ0")]
    prose = lambda n: " ".join(rng.choices(rng.choice(words), range(150, 0, -1), k=n))
    docs = [(i, prose(rng.choice([1, 5, 30, 200]))) for i in range(700)]
    docs += [(1000 + i, docs[7][1]) for i in range(40)]
    items = [(i, " ".join(docs[rng.randrange(700)][1].split()[:20]) + "! " + prose(5)) for i in range(90)]
    return docs, items


def test_equals_every_pair(spark, monkeypatch):
    docs, items = made_up_tables(1)
    docs += [(2000, None), (2001, ""), (2002, "?! --"), (2003, "abc " * 50_000), (None, docs[7][1]), (3, docs[3][1]), (3, "an other text")]
    items += [(500, None), (501, ""), (502, "unknownword"), items[4], (4, "abc an other"), (None, docs[7][1]), (503, docs[7][1] * 3)]
    rows = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, item_id int, rank string").repartition(3)
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, score int")
    expected = every_pair(docs, items)
    assert sorted(map(tuple, best_documents(rows, asked).collect()), key=repr) == expected
    monkeypatch.setattr(search, "BLOCK", 2000)
    assert sorted(map(tuple, best_documents(rows, asked).collect()), key=repr) == expected


def test_batches_are_left_out():
    """Documents of another vocabulary than all items are never scored."""
    rng = np.random.default_rng(0)
    directions = rng.choice([-1.0, 1.0], (80, 16)).astype(np.float32)
    items = search.item_tree([(np.sort(rng.choice(40, 5, replace=False)), np.full(5, 9)) for _ in range(30)], directions)
    values = np.zeros((1024, 80), np.int32)
    values[:512, :40] = rng.integers(0, 2, (512, 40))
    values[512:, 40:] = rng.integers(0, 2, (512, 40))
    found = search.Search(items, 10)
    found.add(np.arange(1024), values, directions)
    assert found.scored <= 30 * 512
    assert all((ids < 512).all() and len(ids) == 10 for ids in found.ids)


def test_similar_points_share_runs():
    points = np.repeat([[0.0, 5.0], [9.0, 1.0], [2.0, 2.0]], 8, axis=0)[np.random.default_rng(1).permutation(24)]
    order = similar_together(points, [1, 8])
    assert sorted(order) == list(range(24))
    assert all(len(np.unique(points[order[a : a + 8]], axis=0)) == 1 for a in (0, 8, 16))


def test_empty_tables(spark):
    schema = "doc_id long, text string"
    docs, none = spark.createDataFrame([(1, "a b")], schema), spark.createDataFrame([], schema)
    for d, i in ((docs, none), (none, docs), (none, none), (docs, spark.createDataFrame([(1, "...")], schema))):
        assert best_documents(d, i, item_id_col="doc_id").count() == 0
