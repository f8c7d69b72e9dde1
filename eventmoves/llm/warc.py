"""A content-addressed archive of web pages.

An archive is a folder with two tables.  ``payloads`` has the bytes of each distinct
payload once, under their SHA-256.  ``headers`` has the exact header block of every WARC
record.  Of records with equal payloads, that with the least id is the response and the
others are revisits that refer to it.  Records are put together again by joining the two,
and every payload that is read is first verified against its digest.

Each payload is compressed by itself before anything is shuffled, and stays so until its
record is put together.  A payload that very many records share is joined to them in
parts of about ``TOGETHER`` records.

Null payloads are empty, null URIs are left out of the header.  Rows that repeat an id
with the same payload are records of the same type.
"""

from __future__ import annotations

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmoves.session import scratch_path
from eventmoves.sources.tables import read_table

#: Payloads under this many bytes are stored as responses each time.
MIN_BYTES = 0
#: Records that are joined to one copy of their payload.
TOGETHER = 1000
RECORD_ID = "urn:page:"


def _compress(payloads: pd.Series) -> pd.Series:
    return payloads.map(zstandard.ZstdCompressor().compress)


def _decompress(payloads: pd.Series) -> pd.Series:
    """The payloads, null for bytes that can't be read."""
    reader = zstandard.ZstdDecompressor()

    def read(payload: bytes) -> bytes | None:
        try:
            return reader.decompress(payload)
        except zstandard.ZstdError:
            return None

    return payloads.map(read)


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 in upper-case base32: every 5 hexadecimal digits are 4 digits to base 32."""
    digest = F.sha1(payload)
    digits = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html", date: str = "1970-01-01T00:00:00Z", min_bytes: int = MIN_BYTES) -> None:
    """Writes a record for each page into a new archive; ``date`` is the time of the crawl."""
    pages = pages.select(F.col(id_col).alias("id"), F.col(uri_col).alias("uri"), F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    records = pages.select("id", "uri", F.sha2("payload", 256).alias("digest"), F.length("payload").alias("size"), base32_sha1(F.col("payload")).alias("sha1"))
    firsts = records.groupBy("digest").agg(F.min("id").alias("first"), F.ceil(F.count("*") / TOGETHER).cast("int").alias("parts"))
    # The response's row brings the payload; where its id is repeated, one of its rows.
    key = lambda name: F.concat_ws(" ", "digest", F.col(name).cast("string")).alias("key")
    compressed = F.pandas_udf(_compress, "binary")("payload").alias("payload")
    holders = pages.withColumn("digest", F.sha2("payload", 256)).select(key("id"), compressed).join(firsts.select(key("first"), "parts"), "key")
    one_each = holders.dropDuplicates(["key"]).select(F.substring_index("key", " ", 1).alias("digest"), "parts", "payload")
    one_each.write.parquet(f"{folder}/payloads")

    revisit = ~F.col("id").eqNullSafe(F.col("first")) & (F.col("size") >= min_bytes)
    urn = lambda name: F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col(name).cast("string"), F.lit("")), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    header = F.concat_ws(
        "",
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn("id")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace("uri", r"[\r\n]", " ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", urn("first")), F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"))),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("size")).cast("string")),
        F.lit("\r\n"),
    )
    part = F.pmod(F.xxhash64("id", "uri"), "parts").cast("int").alias("part")
    records.join(firsts, "digest").select(header.alias("header"), "digest", part).write.parquet(f"{folder}/headers")


def _verified(rows: DataFrame) -> DataFrame:
    """The rows with their payloads as they were, once these match their digests."""
    broken = F.raise_error(F.concat(F.lit("payload doesn't match its digest "), F.col("digest"))).cast("binary")
    plain = rows.withColumn("payload", F.pandas_udf(_decompress, "binary")("payload"))
    return plain.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(broken))


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """``digest, payload`` of each distinct payload; fails on bytes that don't match their digest."""
    return _verified(spark.read.parquet(f"{folder}/payloads").select("digest", "payload"))


def header_field(name: str) -> Column:
    """The value of a header line, null if it isn't there."""
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)


def _record_number(field: str) -> Column:
    return F.regexp_extract(header_field(field), rf"<{RECORD_ID}(-?\d+)>", 1).try_cast("long")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """``record, payload``: each record as it stands in a WARC file, and the whole payload, also for revisits."""
    headers = spark.read.parquet(f"{folder}/headers")
    stored = spark.read.parquet(f"{folder}/payloads")
    copies = stored.select("digest", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "payload")
    body = F.when(header_field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    record = F.concat(F.col("header").cast("binary"), body, F.lit(b"\r\n\r\n"))
    return _verified(headers.join(copies, ["digest", "part"])).select(record.alias("record"), "payload")


def record_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The fields of each record that is put together, with the length and digest of its payload.

    Fails on a record whose body isn't as long as its header says.
    """
    header = F.concat(F.substring_index(F.col("record").cast("string"), "\r\n\r\n", 1), F.lit("\r\n"))
    records = read_records(spark, folder).select(header.alias("header"), F.octet_length("record").alias("size"), "payload")
    # a blank line ends the header, and two line ends follow the body
    whole = F.octet_length("header") + 2 + header_field("Content-Length").cast("long") + 4 == F.col("size")
    broken = F.raise_error(F.concat(F.lit("wrong length of record "), header_field("WARC-Record-ID"))).cast("long")
    return records.select(
        _record_number("WARC-Record-ID").alias("page_id"),
        F.when(whole, F.octet_length("payload").cast("long")).otherwise(broken).alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        _record_number("WARC-Refers-To").alias("refers_to"),
    )


def archive_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives the web pages and reads the archive back."""
    folder = scratch_path(spark, "warc")
    write_archive(read_table(spark, data_dir, "pages"), folder)
    return record_facts(spark, folder)
