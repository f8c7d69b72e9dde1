"""Parsing landed price files (one downloaded CSV body per row) into typed
prices, with a quarantine of skipped files and rejected lines.

Bodies are split into lines inside the JVM (``split`` + ``posexplode``), each
line is checked with anchored patterns, and the accepted lines are reduced to
one price per (symbol, day) by the same newest-download-wins aggregate as the
raw feed.  Nothing is collected: the work is spread over the files and then
over (symbol, day) keys.

Line rules: a ``\\r`` before the ``\\n`` is dropped; the header line
``Date,Open,High,Low,Close,Volume,Adj Close`` and empty lines are skipped
wherever they stand; any other line needs exactly 7 comma-separated fields, a
real ``yyyy-MM-dd`` date in field 1 and finite decimal numbers in fields 5 and
7 (fields are not trimmed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmoves.functions.text import finite_decimal, iso_date, normalize_quote

# First line of a downloaded price file.
PRICE_HEADER = "Date,Open,High,Low,Close,Volume,Adj Close"


def price_file_lines(price_files: DataFrame) -> DataFrame:
    """Every line of every readable file, parsed and classified.

    Output: ``fetchId, quote (as stored), fetchedAt, lineNo (1-based),
    line, date, close, adjClose, reason`` where ``reason`` is null for an
    accepted line, or ``fields``, ``date``, ``close``, ``adj_close``.  Header
    and empty lines are left out.

    Each body is split once and every line is parsed inside one array
    expression, then the parsed lines are exploded.  Filters on the parsed
    values stay above the explode, so the body is never split again per line.
    """
    readable = price_files.where(
        (F.col("http_status") == 200) & F.col("body").isNotNull() & (F.col("body") != "")
    )
    # Splitting at "\r?\n" drops a carriage return only where a newline follows it.
    split_lines = F.transform(
        F.split("body", "\r?\n", -1),
        lambda text, i: F.struct(
            (i + 1).cast("int").alias("lineNo"), text.alias("line"), F.split(text, ",", -1).alias("f")
        ),
    )
    parsed = F.transform(
        split_lines,
        lambda e: F.struct(
            e["lineNo"].alias("lineNo"),
            e["line"].alias("line"),
            F.size(e["f"]).alias("fieldCount"),
            iso_date(F.get(e["f"], 0)).alias("date"),
            finite_decimal(F.get(e["f"], 4)).alias("close"),
            finite_decimal(F.get(e["f"], 6)).alias("adjClose"),
        ),
    )
    lines = readable.select(
        F.col("fetch_id").alias("fetchId"), "quote", F.col("fetched_at").alias("fetchedAt"), F.inline(parsed)
    ).where((F.col("line") != "") & (F.col("line") != PRICE_HEADER))
    reason = (
        F.when(F.col("fieldCount") != 7, F.lit("fields"))
        .when(F.col("date").isNull(), F.lit("date"))
        .when(F.col("close").isNull(), F.lit("close"))
        .when(F.col("adjClose").isNull(), F.lit("adj_close"))
    )
    return lines.withColumn("reason", reason).drop("fieldCount")


def skipped_price_files(price_files: DataFrame) -> DataFrame:
    """Files that are not read: ``fetchId, quote, lineNo = 0, line = null,
    reason`` with reason ``status`` (not HTTP 200) or ``empty`` (no body)."""
    reason = F.when(F.col("http_status") != 200, F.lit("status")).when(
        F.col("body").isNull() | (F.col("body") == ""), F.lit("empty")
    )
    return price_files.select(
        F.col("fetch_id").alias("fetchId"),
        "quote",
        F.lit(0).alias("lineNo"),
        F.lit(None).cast("string").alias("line"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def price_line_rejects(price_files: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """The quarantine of the parse: skipped files and rejected lines.

    ``lines`` may pass the already parsed lines of ``price_files`` so that
    bodies are not parsed again.  Output: ``fetchId, quote, lineNo, line,
    reason``.
    """
    parsed = lines if lines is not None else price_file_lines(price_files)
    bad_lines = parsed.where(F.col("reason").isNotNull())
    return skipped_price_files(price_files).unionByName(
        bad_lines.select("fetchId", "quote", "lineNo", "line", "reason")
    )


def prices_from_lines(lines: DataFrame) -> DataFrame:
    """Typed prices from parsed lines: per (quote, date) the accepted line of
    the newest download wins, then the larger fetch id, then the larger close."""
    ok = lines.where(F.col("reason").isNull())
    winners = ok.groupBy(normalize_quote("quote").alias("quote"), "date").agg(
        F.max(F.struct("fetchedAt", "fetchId", "close", "adjClose")).alias("w")
    )
    return winners.select("quote", "date", F.col("w.close").alias("close"), F.col("w.adjClose").alias("adjClose"))


def prices_from_files(price_files: DataFrame) -> DataFrame:
    """Typed prices ``quote, date, close, adjClose`` from landed price files."""
    return prices_from_lines(price_file_lines(price_files))
