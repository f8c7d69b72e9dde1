"""The lexicon's matches against plain comparison of words, and accuracy on documents that weren't learned from."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from eventmoves.llm.toxicity import TOXIC, Lexicon, entries_in, folded_words, held_out, learn_toxicity, score_toxicity, toxicity_table
from eventmoves.sources.tables import read_table

INSULTS = ["blorgface", "snarf", "grumwit"]


def made_up_tables(spark, rows: int = 1500):
    """Made-up documents; toxic ones hold invented insults, some disguised, and harmless ones name a "snarf fish"."""
    rng = random.Random(2)
    words = ["".join(rng.choice("acdehilmnoprstu") for _ in range(rng.randint(2, 9))) for _ in range(800)]
    docs, labels = [], []
    for i in range(rows):
        text, toxic = rng.choices(words, k=rng.choice([8, 60, 400])), int(i % 7 == 0)
        for _ in range(1 + len(text) // 50):
            if toxic:
                insult = rng.choice(INSULTS) + rng.choice(["", "s", "!"])
                text.insert(rng.randrange(len(text)), insult.translate(str.maketrans("oa", "0а")) if i % 3 == 0 else insult)
            elif i % 25 == 0:
                text[1:1] = ["snarf", "fish"]
        docs.append((i, " ".join(text), "en", 0.5))
        labels.append((i, 1, toxic))
    docs += [(10_000 + i, docs[0][1], "en", 0.5) for i in range(100)]
    labels += [(10_000 + i, 1, 1) for i in range(100)]
    return spark.createDataFrame(docs, "doc_id long, text string, toxic string, score double"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_learns_entries_and_exceptions(spark):
    docs, labels = made_up_tables(spark)
    lexicon = learn_toxicity(docs, labels)
    assert all(any(word.startswith(entry) for entry in lexicon.entries) for word in map("".join, map(folded_words, INSULTS)))
    assert "snarf fish" in lexicon.exceptions
    assert len(lexicon.entries) < 10  # the words of a document with many copies aren't entries
    scored = score_toxicity(docs, lexicon).join(labels.select("doc_id", F.col("toxic").alias("truth")), "doc_id").where("held_out").collect()
    assert len(scored) > 300
    assert all(r.predicted == r.truth == int(r.score >= TOXIC) and 0 <= r.score <= 1 for r in scored)


def test_held_out_documents(spark, sf_mid):
    labels = read_table(spark, sf_mid, "labels").select("doc_id", "toxic")
    counts = {(r.toxic, r.predicted): r["count"] for r in toxicity_table(spark, sf_mid).where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 2 * counts.get((1, 0), 0)
    assert counts.get((0, 1), 0) < 0.02 * counts[0, 0]


def test_matches_equal_plain_comparison():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("ab") for _ in range(rng.randint(1, 5)))
    for _ in range(200):
        entries = {word(): rng.choice([1.0, 2.0]) for _ in range(3)}
        exceptions = [f"{word()} {word()}" for _ in range(2)]
        words = [word() for _ in range(30)]
        expected = {}
        for i, w in enumerate(words):
            pairs = {" ".join(words[max(0, a) : a + 2]) for a in (i - 1, i)}
            weight = max(((v, e) for e, v in entries.items() if w.startswith(e)), default=None)
            if weight and not pairs & set(exceptions):
                expected[sum(len(x) + 1 for x in words[:i])] = weight
        assert entries_in(words, Lexicon(entries, exceptions).matcher()) == expected


def test_folding_and_odd_rows(spark):
    assert folded_words("YOU 1d10t, ＩＤＩＯＴ! іdіоt​ ²é") == ["you", "idiot", "idiot", "idiot", "2é"]
    lexicon = Lexicon({"idiot": 3.0}, ["no idiot"])
    rows = [(1, None), (2, ""), (3, "?!"), (4, "Idiots."), (5, "no idiot"), (6, "idiot " * 100_000), (None, "idiot"), (4, "fine"), (4, "fine")]
    got = score_toxicity(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, density string"), lexicon).collect()
    assert [(r.doc_id, r.predicted) for r in got] == [(1, 0), (2, 0), (3, 0), (4, 1), (5, 0), (6, 1), (None, 1), (4, 0), (4, 0)]
    docs, labels = made_up_tables(spark, 20)
    for d, l in ((docs.limit(0), labels), (docs, labels.limit(0)), (docs, labels.withColumn("toxic", F.lit(0))), (docs, labels.withColumn("toxic", F.lit(None).cast("int")))):
        assert {r.score for r in score_toxicity(docs, learn_toxicity(d, l)).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), lexicon).count() == 0
    assert docs.where(held_out("doc_id")).count() < 70
