"""The stages on made-up documents, with odd rows, and on empty input."""

from __future__ import annotations

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from eventmoves.llm.packing import word_tokenizer


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(0)
    word = lambda: "".join(rng.choice("abcdefghijkl") for _ in range(rng.randint(2, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    item, passage, text = prose(30), prose(60), prose(400)
    texts = {i: "\n".join(prose(15) for _ in range(5)) for i in range(30)}
    texts |= {100: None, 101: "", 102: "too short", 103: "again and again " * 50}
    texts |= {110: text, 111: text, 112: text + " more", 120: f"{prose(50)} {passage} {prose(50)}", 121: f"{prose(50)} {passage} {prose(50)}", 130: f"{prose(40)} {item} {prose(40)}"}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert [n for n, _ in corpus_pipeline.STAGES][0] == "quality rules"
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.schema.names == docs.schema.names
    left = {r.doc_id: r.text for r in kept.collect()}
    assert set(left) == {*range(30), 110, 120, 121}
    assert all(left[i] == texts[i] for i in [*range(30), 110, 120])
    assert passage[10:-10] not in left[121] and left[121].startswith(texts[121][:100])
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(left)


def test_rows_without_an_id_or_with_anothers(spark, tmp_path):
    """Made-up rows; rejected ones must go, and leave those alone that share their id."""
    rng = random.Random(1)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghijkl") for _ in range(rng.randint(2, 8))) for _ in range(n))
    item, copied, good = prose(30), prose(300), [prose(100) for _ in range(3)]
    rows = [(None, "too short"), (None, f"{prose(40)} {item} {prose(40)}"), (7, copied), (None, copied), (1, "too short"), (1, good[0]), (2, f"{item} {prose(40)}"), (2, good[1]), (None, good[2])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=repr) == sorted([(7, copied), (1, good[0]), (2, good[1]), (None, good[2])], key=repr)


def test_packed_pieces_carry_their_tokens(spark, tmp_path):
    texts = {1: "some words, and more " * 2000, 2: "short"}
    spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.pack_sequences(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(word_tokenizer())
    for i, text in texts.items():
        ids = b"".join(bytes(r.ids) for r in sorted(packed, key=lambda r: r.piece) if r.doc_id == i)
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in packed)


def test_empty_documents(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
