"""Forward-backward against all labellings, and accuracy on documents that weren't learned from."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from eventmoves.llm.language import Lexicon, fit, forward_backward, label_texts, language_runs, languages_table, learn_languages, predict_languages
from eventmoves.sources.tables import read_table


def test_forward_backward_equals_all_labellings():
    rng = np.random.default_rng(0)
    scores, transitions, lengths = rng.normal(size=(4, 3, 3)), rng.normal(size=(3, 3)), np.array([4, 3, 1])
    found, pairs = forward_backward(np.exp(scores), transitions, lengths)
    expected = np.zeros((3, 3))
    for s, n in enumerate(lengths):
        single, double, total = np.zeros((n, 3)), np.zeros((3, 3)), 0
        for path in product(range(3), repeat=int(n)):
            weight = np.exp(sum(scores[t, s, k] for t, k in enumerate(path)) + sum(transitions[a, b] for a, b in zip(path, path[1:])))
            total += weight
            for t, k in enumerate(path):
                single[t, k] += weight
            for a, b in zip(path, path[1:]):
                double[a, b] += weight
        assert np.allclose(found[:n, s], single / total)
        expected += double / total
    assert np.allclose(pairs, expected)


def test_held_out_documents(spark, sf_mid):
    docs = read_table(spark, sf_mid, "documents").select("doc_id", "lang")
    got = languages_table(spark, sf_mid).join(docs, "doc_id").where("held_out and lang is not null and lang_pred != 'und'")
    right, total = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 100 and right > 0.95


def test_code_switched_words_are_told_apart(spark, sf_mid):
    docs = read_table(spark, sf_mid, "documents").where("lang in ('de', 'es') and length(text) > 500").select("text", "lang").orderBy("doc_id").limit(60).collect()
    model = fit([(r.text, r.lang) for r in docs[:40]])
    first = {r.lang: r.text.split()[:50] for r in docs[40:]}
    mixed, = label_texts([" ".join(first["de"] + first["es"][:25])], Lexicon(model))
    assert 0.6 < mixed[model.labels.index("de")] / mixed.sum() < 0.75
    text = "1) " + " ".join(first["de"]) + " / " + " ".join(first["es"])
    rows = spark.createDataFrame([(1, text), (2, None), (3, "½ ²"), (4, " ".join(first["es"]))], "doc_id long, text string").coalesce(1)
    runs = {r.doc_id: r.runs for r in language_runs(rows, model).collect()}
    assert runs[2] == runs[3] == [] and {r.lang for r in runs[4]} == {"es"}
    border = text.index("/")
    right = sum(r.words for r in runs[1] if (r.lang == "de") == (r.end < border + 20))
    assert right > 0.9 * sum(r.words for r in runs[1]) and runs[1][0].start == text.index(first["de"][0])
    assert {text[r.start : r.end].strip() == text[r.start : r.end] for r in runs[1]} == {True}


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, score int"
    rows = [(i, t, l, 0) for i, (t, l) in enumerate([("the cat", "en"), ("die Katze", "de")] * 20)]
    rows += [(100, None, "en", 0), (101, "12 ! ½ ² ①", None, 0), (None, "the the", None, None), (102, "the " * 20_000, "en", 0), (102, "the", "en", 0)]
    docs = spark.createDataFrame(rows, schema)
    got = [tuple(r) for r in predict_languages(docs, learn_languages(docs)).where("doc_id >= 100 or doc_id is null").collect()]
    assert [(r[0], r[2]) for r in got] == [(100, "und"), (101, "und"), (None, "en"), (102, "en"), (102, "en")]
    assert all(0 <= r[3] <= 1 for r in got)
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in predict_languages(unlabelled, learn_languages(unlabelled)).collect()} == {"und"}
    assert predict_languages(docs.limit(0), learn_languages(docs)).count() == 0
