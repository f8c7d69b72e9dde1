"""Phrases against plain Python, and quoted licenses with changed words."""

from __future__ import annotations

import random
import re

from eventmoves.llm.licenses import PHRASES, TEMPLATES, TEXTS, WORD, find_licenses


def test_phrases_equal_plain_python(spark):
    rng = random.Random(0)
    parts = ["under", "the", "MIT", "license", "Apache", "version", "2", "CC", "by", "nc", "É", "under the MIT license", "cc-by-nc", "Apache License, Version 2.0"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "-", "\n", ". ", "\x00"]) for _ in range(rng.randint(0, 60))) for _ in range(200)]
    texts += [None, "", ".", "cc by", "cc by nc " * 2000]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string, label string")).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        places = sorted((k, label) for label, p in PHRASES for k in range(len(words)) if words[k : k + len(p.split())] == p.split())
        assert got[i].n_words == len(words)
        assert sorted((s["first"], s["label"]) for s in got[i].spans if s["phrase"]) == places, t


def test_quoted_licenses(spark):
    rng = random.Random(1)
    rows = []
    for i, (_, text) in enumerate(TEMPLATES):
        words = text.split()
        rows.append((i, "Intro. " + text.capitalize() + "."))
        at = len(words) // 2
        rows.append((100 + i, " ".join(["x", *words[:at], "really", *words[at:]])))
        rows.append((200 + i, " ".join(rng.sample(words, len(words)))))
    got = {r.doc_id: {s["label"] for s in r.spans} for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, (label, text) in enumerate(TEMPLATES):
        assert label in got[i]
        assert label in got[100 + i] or len(text.split()) < 12
        assert not got[200 + i]


def test_whole_texts_also_shortened_and_altered(spark):
    """Copies between other words, as they are, without their last fifth, and with words changed here and there."""
    rng = random.Random(2)
    copies = {}
    for i, (_, text) in enumerate(TEXTS):
        words = text.upper().split()
        altered = [w if rng.random() > 0.04 else rng.choice(["X", "", f"{w} X"]) for w in words]
        for kind, own in enumerate((words, words[: len(words) * 4 // 5], altered)):
            copies[10 * i + kind] = " ".join(["# copyright 2024 somebody #", *own, "# end"])
    got = {r.doc_id: r.spans for r in find_licenses(spark.createDataFrame(list(copies.items()), "doc_id long, text string")).collect()}
    whole = lambda spans: {s["label"] for s in spans if s["last"] - s["first"] > 60}
    for i, (label, text) in enumerate(TEXTS):
        for kind in range(3):
            assert whole(got[10 * i + kind]) == {label}, (label, kind)
        span, = (s for s in got[10 * i] if s["last"] - s["first"] > 60)
        assert (span["first"], span["last"]) == (3, 2 + len(re.findall(WORD, text))) and span["score"] == 1


def test_empty_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert find_licenses(spark.createDataFrame([], schema)).count() == 0
    got = find_licenses(spark.createDataFrame([(1, "CC BY NC")] * 3 + [(None, None)], schema)).collect()
    assert sorted((r.doc_id or 0, r.n_words, len(r.spans)) for r in got) == [(0, 0, 0), (1, 3, 1)]
