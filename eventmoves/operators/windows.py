"""Event windows: the calendar days before and after each event, and the
band join that pairs events with the prices inside their windows.

The join is an equi-join on ``(quote, bucket)`` plus a date-range condition.
Each price falls in one bucket of ``width`` days; each event is repeated for
the one or two buckets its window touches.  The symbol alone would make one
join key per symbol (all of a busy symbol's history in one task, and every
price compared with every event of its symbol); the bucket spreads a symbol
over many keys and leaves about one event per price to compare.  Spark picks
a broadcast of the event side only when its measured size is under the
broadcast threshold, and a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEFORE = "before"
AFTER = "after"


def event_window_bounds(events: DataFrame, days: int, event_col: str = "releaseDate") -> DataFrame:
    """Add the first and last day of the before and after windows.

    ``beforeStart = e - days``, ``beforeEnd = e - 1``, ``afterStart = e + 1``
    and ``afterEnd = e + days``; the event day is in neither window.
    """
    e = F.col(event_col)
    return events.select(
        "*",
        F.date_sub(e, days).alias("beforeStart"),
        F.date_sub(e, 1).alias("beforeEnd"),
        F.date_add(e, 1).alias("afterStart"),
        F.date_add(e, days).alias("afterEnd"),
    )


def _bucket(day: Column, width: int) -> Column:
    return F.floor(F.unix_date(day) / F.lit(width))


def _event_buckets(event_day: Column, days: int) -> Column:
    """The buckets that a window of ``days`` on either side of a day touches."""
    width = 2 * days + 1
    return F.explode(F.sequence(_bucket(F.date_sub(event_day, days), width), _bucket(F.date_add(event_day, days), width)))


def rows_near_events(rows: DataFrame, quote: Column, day: Column, events: DataFrame, days: int, event_col: str) -> DataFrame:
    """The raw rows in or near some event's window, to be reduced before costlier steps."""
    keys = events.select(F.col("quote").alias("_quote"), _event_buckets(F.col(event_col), days).alias("_bucket")).distinct()
    return rows.join(keys, (quote == F.col("_quote")) & (_bucket(day, 2 * days + 1) == F.col("_bucket")), "left_semi")


def event_window_join(
    events: DataFrame,
    prices: DataFrame,
    days: int,
    event_col: str = "relDate",
    value_cols=("close",),
    price_from: str | None = None,
    price_to: str | None = None,
    match_cols=(),
) -> DataFrame:
    """Pair each event with its symbol's prices from ``days`` before to
    ``days`` after it, the event day excluded, tagged ``side``.

    ``events`` has ``quote``, ``event_col`` and any other key columns, which
    are kept.  ``prices`` has ``quote``, ``date`` and ``value_cols``.  When
    ``price_from`` / ``price_to`` name event columns, a price must also lie in
    that range (used when each event carries its own history range).
    ``match_cols`` names further columns that events and prices share and
    must agree on (for example the run day of a backfill).  Events without
    prices give no rows.
    """
    width = 2 * days + 1
    e = F.col(event_col)
    ev = events.withColumn("_bucket", _event_buckets(e, days))
    pr = prices.select(*match_cols, "quote", "date", *value_cols).withColumn("_bucket", _bucket(F.col("date"), width))
    d = F.col("date")
    cond = d.between(F.date_sub(e, days), F.date_add(e, days)) & (d != e)
    if price_from:
        cond = cond & (d >= F.col(price_from))
    if price_to:
        cond = cond & (d <= F.col(price_to))
    joined = ev.join(pr, [*match_cols, "quote", "_bucket"]).where(cond).drop("_bucket")
    return joined.withColumn("side", F.when(d < e, F.lit(BEFORE)).otherwise(F.lit(AFTER)))
