"""Fill-in-the-middle examples against plain string slicing, and round trips."""

from __future__ import annotations

import hashlib
import random

from eventmoves.llm.infill import SENTINELS, example_digests, fill_in_middle, restored_documents


def expected(doc_id, text):
    """Form, lengths and example, by slicing strings."""
    text, n = text or "", len(text or "")
    key = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(key[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = min(h1 % (n + 1), h2 % (n + 1)), max(h1 % (n + 1), h2 % (n + 1))
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def made_up_rows() -> list[tuple]:
    """Made-up texts of characters of all lengths and of halves of sentinels, with odd rows."""
    rng = random.Random(4)
    rows = [(i, "".join(rng.choice("aé€𝄞\n<>PSM") for _ in range(rng.randint(0, 30)))) for i in range(400)]
    rows += [(1000 + i, f"one {s.decode()} two") for i, s in enumerate(SENTINELS)]
    return rows + [(2000, None), (2001, ""), (2002, "long é " * 200_000), (None, "no id"), (5, rows[5][1]), (5, "same id"), (-3, "less than zero")]


def test_examples_and_round_trip(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, form string, n int").repartition(3)
    key = lambda r: repr(tuple(r))
    made = fill_in_middle(docs)
    assert sorted(map(tuple, made.collect()), key=key) == sorted(((i, *expected(i, t)) for i, t in rows), key=key)
    assert sorted(map(tuple, restored_documents(made).collect()), key=key) == sorted(((i, t or "") for i, t in rows), key=key)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    digests = sorted(((i, *expected(i, t)[:4], sha(expected(i, t)[4]), sha(t or "")) for i, t in rows), key=key)
    assert sorted(map(tuple, example_digests(docs).collect()), key=key) == digests
    assert {r.form for r in made.collect()} == {"plain", "psm", "spm"}


def test_empty_table_and_shares(spark):
    docs = spark.createDataFrame([(i, "some text") for i in range(50)], "doc_id long, text string")
    assert fill_in_middle(docs.limit(0)).count() == example_digests(docs.limit(0)).count() == 0
    assert {r.form for r in fill_in_middle(docs, arranged=0).collect()} == {"plain"}
    assert {r.form for r in fill_in_middle(docs, arranged=100, suffix_first=100).collect()} == {"spm"}
