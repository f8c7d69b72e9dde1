"""Quality facts against plain Python, and the removal of a host's frequent lines."""

from __future__ import annotations

import random
import re

from eventmoves.llm.quality import LINE_DOCS, LINE_SHARE, quality_verdicts

SCHEMA = "doc_id long, text string, source string, host string"


def expected(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = (text or "").split("\n")
    dup = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(covered)


def test_facts_equal_plain_python(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice(["a", "é", "b ", " ", "\n", "\t", "|", "<", "\x85", "c\n", "same line of eight words in the text\n"]) for _ in range(rng.randint(0, 90))) for _ in range(150)]
    texts += [None, "", "\n", " ", "x", "a " * 3000, "last\nlast", "last\n last", "1 2\r\n1 2\r\n1 2"]
    rows = [(i, t, f"h{i % 3}" if i % 7 else None, "clash") for i, t in enumerate(texts)]
    for r in quality_verdicts(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(texts[r.doc_id]), texts[r.doc_id]
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)


def test_frequent_lines_deplete_documents_but_copies_do_not(spark):
    rng = random.Random(5)
    line = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    menu = [line(12) for _ in range(3)]
    rows = [(i, "\n".join([*menu, line(4)]), "a", "") for i in range(60)]  # almost only the menu
    rows += [(100 + i, "\n".join([menu[0].upper(), line(40)]), "a", "") for i in range(60)]
    copy = "\n".join(line(15) for _ in range(4))
    rows += [(200 + i, copy, "a", "") for i in range(100)]
    rows += [(300 + i, "\n".join([*menu, line(4)]), "b", "") for i in range(5)]  # another host
    kept = {r.doc_id: r.kept for r in quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not any(kept[i] for i in range(60))
    assert all(v for k, v in kept.items() if k >= 100)


def test_documents_that_share_most_lines_count_each(spark):
    """Made-up pages: a long menu and a line of their own, beside many copies of one page."""
    rng = random.Random(6)
    line = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    menu = [line(4) for _ in range(30)]
    rows = [(i, "\n".join([*menu, line(4)]), "a", "") for i in range(40)]
    copy = line(30)
    rows += [(100 + i, copy, "a", "") for i in range(3000)]
    found = quality_verdicts(spark.createDataFrame(rows, SCHEMA)).where("doc_id < 100").collect()
    assert {(r.n_left_words, r.kept) for r in found} == {(4, False)}


def test_empty_and_repeated_rows(spark):
    assert quality_verdicts(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "a b", "x", None)] * 2 + [(None, None, None, None)]
    assert quality_verdicts(spark.createDataFrame(rows, SCHEMA)).count() == 3


def test_line_rule_against_plain_python(spark):
    """Every row's remaining words, with rows that share an id or have none."""
    rng = random.Random(7)
    pool = [" ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(rng.randint(1, 9))) for _ in range(60)]
    rows = []
    for i in range(600):
        lines = [x for k, x in enumerate(pool) if rng.random() < 0.6 / (k + 1)] + [f"{rng.choice(pool)} {'xyz'[i % 3] * (i + 1)}"]
        rows.append((None if i % 9 == 0 else i // 2, "\n".join(lines), "h" if i % 3 else "g", ""))
    rows += rows[:50]
    held, size = {}, {}
    for _, text, host, _ in set(rows):
        lines = text.split("\n")
        size.setdefault(host, set()).add(tuple(sorted(lines)))
        for line in lines:
            held.setdefault((host, line), set()).add(tuple(sorted(lines)))
    frequent = {key for key, docs in held.items() if len(docs) > max(LINE_DOCS, LINE_SHARE * len(size[key[0]]))}
    expected = []
    for i, text, host, _ in rows:
        left = sum(len(x.split()) for x in text.split("\n") if (host, x) not in frequent)
        expected.append((i or -1, len(text.split()), left))
    got = [(r.doc_id or -1, r.n_words, r.n_left_words) for r in quality_verdicts(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()]
    assert sorted(got) == sorted(expected)
    assert 0 < len(frequent) < len(held)
