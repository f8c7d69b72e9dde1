"""Extracting release calendars from saved web pages, with a quarantine.

A page's script sets an object whose first key,
``"earnings_announcements_earnings_table"``, holds an array of rows of text
cells.  The first match of :data:`TABLE_PATTERN` is taken and its group 1 must
be a JSON array of arrays of strings: the text is parsed as a VARIANT whose
inferred schema must be ``ARRAY<ARRAY<STRING>>``, so numbers, objects or nested
arrays in a cell reject the page.  The schema ignores nulls (and is
``ARRAY<ARRAY<VOID>>`` for rows without cells), so null rows and cells are looked
for in the parsed array.  Each inner array is a row: cell 1
is the release date ``M/d/yyyy``, cell 2 the period ``M/yyyy``, whose month
gives the quarter.  All of it runs as built-in expressions per page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmoves.functions.text import normalize_quote, period_month, quarter_of_month, us_date

# The release table: group 1 is the array of rows that follows the key.
TABLE_PATTERN = r'(?s)\{\s*"earnings_announcements_earnings_table"\s*:\s*(\[\s*\[.+?\]\s*\])'


def page_tables(release_pages: DataFrame, carried=()) -> DataFrame:
    """Every page with its parsed table, page-level reason and the ``carried`` columns.

    Output: ``pageId, quote (as stored), rows ARRAY<ARRAY<STRING>>, reason``
    with reason ``status``, ``no_table``, ``bad_json`` or null.
    """
    found = F.regexp_extract("html", TABLE_PATTERN, 1)
    pages = release_pages.select(
        F.col("page_id").alias("pageId"), "quote", "http_status", *carried, found.alias("_t")
    ).withColumn("_v", F.try_parse_json(F.when(F.col("_t") != "", F.col("_t"))))
    strings = F.schema_of_variant(F.col("_v")).isin("ARRAY<ARRAY<STRING>>", "ARRAY<ARRAY<VOID>>")
    parsed = F.from_json(F.col("_t"), "array<array<string>>")
    has_null = F.exists(parsed, lambda row: row.isNull() | F.exists(row, lambda cell: cell.isNull()))
    strict = strings & ~F.coalesce(has_null, F.lit(True))
    reason = (
        F.when(F.col("http_status") != 200, F.lit("status"))
        .when(F.col("_t") == "", F.lit("no_table"))
        .when(F.col("_v").isNull() | ~strict, F.lit("bad_json"))
    )
    rows = F.when(reason.isNull(), parsed)
    return pages.select("pageId", "quote", *carried, rows.alias("rows"), reason.alias("reason"))


def table_rows(tables: DataFrame, carried=()) -> DataFrame:
    """Rows of the readable tables, typed and classified, with the ``carried`` columns;
    ``cells`` holds a row's texts.

    Output: ``pageId, quote (as stored), rowNo (1-based), releaseDate, qtr,
    reason`` with reason ``short_row``, ``bad_date``, ``bad_period`` or null.
    """
    # Rejected pages carry no rows, so the explode needs no filter before it.
    rows = tables.select("pageId", "quote", *carried, F.posexplode("rows").alias("_pos", "cells"))
    cells = F.col("cells")
    release = us_date(F.get(cells, 0))
    month = period_month(F.get(cells, 1))
    typed = rows.select(
        "pageId",
        "quote",
        *carried,
        "cells",
        (F.col("_pos") + 1).cast("int").alias("rowNo"),
        F.size(cells).alias("_n"),
        release.alias("releaseDate"),
        quarter_of_month(month).alias("qtr"),
    )
    reason = (
        F.when(F.col("_n") < 2, F.lit("short_row"))
        .when(F.col("releaseDate").isNull(), F.lit("bad_date"))
        .when(F.col("qtr").isNull(), F.lit("bad_period"))
    )
    return typed.withColumn("reason", reason).drop("_n")


def releases_from_rows(rows: DataFrame) -> DataFrame:
    """Typed releases ``quote, releaseDate, qtr`` of classified table rows."""
    ok = rows.where(F.col("reason").isNull())
    return ok.select(normalize_quote("quote").alias("quote"), "releaseDate", "qtr").distinct()


def releases_from_pages(release_pages: DataFrame) -> DataFrame:
    """Typed releases ``quote, releaseDate, qtr``, distinct over all pages."""
    return releases_from_rows(table_rows(page_tables(release_pages)))


def rejects_of(tables: DataFrame, rows: DataFrame) -> DataFrame:
    """Rejected pages (rowNo 0) and rejected rows of readable pages, from
    already parsed tables and rows.  Output: ``pageId, quote, rowNo, reason``."""
    bad_pages = tables.where(F.col("reason").isNotNull()).select("pageId", "quote", F.lit(0).alias("rowNo"), "reason")
    bad_rows = rows.where(F.col("reason").isNotNull()).select("pageId", "quote", "rowNo", "reason")
    return bad_pages.unionByName(bad_rows)


def release_page_rejects(release_pages: DataFrame) -> DataFrame:
    """Rejected pages (rowNo 0) and rejected rows of readable pages.

    Output: ``pageId, quote (as stored), rowNo, reason``.
    """
    t = page_tables(release_pages)
    return rejects_of(t, table_rows(t))
