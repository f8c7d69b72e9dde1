"""Typing exported release rows of text, with a quarantine, and the shape
check of month-day-year text.

Release and period text lose leading and trailing spaces and tabs and nothing
else, so a zero-width space or a full-width digit makes a row fail.  Lines
exported twice share a ``row_id`` and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmoves.functions.text import normalize_quote, period_month, quarter_of_month, strip_blanks, us_date

# Month, day and four-digit year, separated by '/' or '-' in any mix.
US_DATE_SHAPE = r"^([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})\z"


def typed_release_rows(release_rows: DataFrame, carried=()) -> DataFrame:
    """One row per ``row_id`` with its typed values, reason and the ``carried`` columns.

    Output: ``rowId, quote (as stored), releaseText, periodText, releaseDate,
    qtr, reason`` with reason ``date``, ``period`` or null.
    """
    rows = release_rows.select(
        F.col("row_id").alias("rowId"),
        "quote",
        F.col("release_text").alias("releaseText"),
        F.col("period_text").alias("periodText"),
        *carried,
    ).dropDuplicates(["rowId"])
    release = us_date(strip_blanks("releaseText"))
    qtr = quarter_of_month(period_month(strip_blanks("periodText")))
    typed = rows.select("*", release.alias("releaseDate"), qtr.alias("qtr"))
    reason = F.when(F.col("releaseDate").isNull(), F.lit("date")).when(F.col("qtr").isNull(), F.lit("period"))
    return typed.withColumn("reason", reason)


def normalize_releases(release_rows: DataFrame) -> DataFrame:
    """Typed releases ``quote, releaseDate, qtr`` of the rows that parse."""
    ok = typed_release_rows(release_rows).where(F.col("reason").isNull())
    return ok.select(normalize_quote("quote").alias("quote"), "releaseDate", "qtr").distinct()


def release_row_rejects(release_rows: DataFrame) -> DataFrame:
    """Rows that cannot be typed: ``rowId, quote, releaseText, periodText, reason``."""
    bad = typed_release_rows(release_rows).where(F.col("reason").isNotNull())
    return bad.select("rowId", "quote", "releaseText", "periodText", "reason")


def validate_us_dates(release_rows: DataFrame) -> DataFrame:
    """Shape check of release text, as stored: month, day and year parts.

    Output: ``rowId, releaseText, accepted, month, day, year``; the parts keep
    leading zeros and are null unless the text is accepted.  Only the shape is
    checked, so ``13/45/2017`` is accepted.
    """
    rows = release_rows.select(F.col("row_id").alias("rowId"), F.col("release_text").alias("releaseText"))
    rows = rows.dropDuplicates(["rowId"])
    text = F.col("releaseText")
    ok = F.coalesce(text.rlike(US_DATE_SHAPE), F.lit(False))
    def part(i: int):
        return F.when(ok, F.regexp_extract(text, US_DATE_SHAPE, i))

    return rows.select("rowId", "releaseText", ok.alias("accepted"), part(1).alias("month"), part(2).alias("day"),
                       part(3).alias("year"))
