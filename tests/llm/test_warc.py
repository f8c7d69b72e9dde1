"""Records and payloads survive the archive, and each payload is stored once."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from eventmoves.llm import warc
from eventmoves.llm.warc import read_payloads, read_records, record_facts, write_archive

SCHEMA = "page_id long, url string, html string, digest string"


def test_round_trip(spark, tmp_path):
    rng = random.Random(0)
    texts = [None, "", "a", "é" * 1000, "x\r\n\r\ny", "<html>" * 50_000]
    pages = {i: rng.choice([*texts, f"page {i}"]) for i in rng.sample(range(-5, 10**6), 200)}
    spark.createDataFrame([(i, f"http://a/{i}", t, "x") for i, t in pages.items()], SCHEMA).repartition(4).createOrReplaceTempView("made_pages")
    write_archive(spark.table("made_pages"), f"{tmp_path}/a")
    data = {i: (t or "").encode() for i, t in pages.items()}
    first = {}
    for i in sorted(data):
        first.setdefault(data[i], i)
    for r in record_facts(spark, f"{tmp_path}/a").collect():
        payload = data.pop(r.page_id)
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if first[payload] == r.page_id else ("revisit", first[payload]))
    assert not data
    assert read_payloads(spark, f"{tmp_path}/a").count() == len(first)
    for r in read_records(spark, f"{tmp_path}/a").collect():
        header, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        fields = dict(x.split(": ", 1) for x in header.decode().split("\r\n")[1:])
        assert rest[:-4] == (bytes(r.payload) if fields["WARC-Type"] == "response" else b"")
        assert int(fields["Content-Length"]) == len(rest) - 4
        assert (pages[int(fields["WARC-Record-ID"][10:-1])] or "").encode() == bytes(r.payload)


def test_small_payloads_and_odd_rows(spark, tmp_path):
    rows = [(1, None, "ab", ""), (2, "u", "ab", ""), (3, "u", "long", ""), (4, "u", "long", ""), (4, "u", "long", ""), (None, None, None, None)]
    write_archive(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/b", min_bytes=3)
    got = sorted(((r.page_id or 0, r.record_type, r.refers_to) for r in record_facts(spark, f"{tmp_path}/b").collect()), key=str)
    assert got == [(0, "response", None), (1, "response", None), (2, "response", None), (3, "response", None), (4, "revisit", 3), (4, "revisit", 3)]
    write_archive(spark.createDataFrame([], SCHEMA), f"{tmp_path}/c")
    assert record_facts(spark, f"{tmp_path}/c").count() == 0


def test_broken_payload_is_noticed(spark, tmp_path):
    spark.createDataFrame([("00", b"x")], "digest string, payload binary").write.parquet(f"{tmp_path}/d/payloads")
    with pytest.raises(Exception, match="doesn't match its digest"):
        read_payloads(spark, f"{tmp_path}/d").collect()


def test_payload_shared_by_many_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "TOGETHER", 10)
    rows = [(i, f"http://a/{i}", "shared" if i % 3 else f"own {i}", "x") for i in range(300)]
    write_archive(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/e")
    assert read_payloads(spark, f"{tmp_path}/e").count() == 101
    got = {r.page_id: (r.payload_bytes, r.refers_to) for r in record_facts(spark, f"{tmp_path}/e").collect()}
    assert got == {i: (len(text), 1 if i % 3 and i > 1 else None) for i, _, text, _ in rows}
    assert read_records(spark, f"{tmp_path}/e").count() == 300


def test_record_of_wrong_length_is_noticed(spark, tmp_path):
    write_archive(spark.createDataFrame([(1, "u", "text", "x")], SCHEMA), f"{tmp_path}/f")
    headers = spark.read.parquet(f"{tmp_path}/f/headers")
    headers.withColumn("header", F.replace("header", F.lit("Content-Length: 4"), F.lit("Content-Length: 5"))).write.parquet(f"{tmp_path}/g/headers")
    spark.read.parquet(f"{tmp_path}/f/payloads").write.parquet(f"{tmp_path}/g/payloads")
    with pytest.raises(Exception, match="wrong length of record"):
        record_facts(spark, f"{tmp_path}/g").collect()
