"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from eventmoves.llm import simhash


def plain_print(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict, bits: int) -> dict:
    group = {i: i for i in prints}
    for a in sorted(prints):
        for b in sorted(prints):
            if (prints[a] ^ prints[b]).bit_count() <= bits and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    base = [rng.choice(["Alpha", "beta", "É", "x1", "of", "the", "zeta"]) + str(rng.randint(0, 30)) for _ in range(300)]
    texts = [None, "", " \n", "one", "one two", "One  two", "a b c", "a b c d"]
    texts += [" ".join(w if rng.random() > 0.01 else "new" for w in base) for _ in range(80)]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, print int")).collect()}
    prints = {i: plain_print(t) for i, t in enumerate(texts)}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain_groups(prints, 2)


@pytest.mark.parametrize("bits", [0, 1, 2])
@pytest.mark.parametrize("crowd", [1, 32])
def test_crowded_blocks_give_the_same_links(spark, monkeypatch, bits, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(bits)
    values = {c ^ sum(1 << rng.randrange(63) for _ in range(rng.randint(0, 3))) for c in (0, 5 << 40, 7 << 20) for _ in range(40)}
    links = simhash.close_prints(spark.createDataFrame([(v,) for v in values], "print long"), bits)
    got = {v: v for v in values}
    for a, b in links.collect():
        low, high = sorted((got[a], got[b]))
        got = {i: low if g == high else g for i, g in got.items()}
    assert got == plain_groups({v: v for v in values}, bits)


def test_empty_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    assert simhash.near_duplicates(spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], schema)).count() == 3
