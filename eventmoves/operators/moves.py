"""Price moves of a series of (date, value) rows.

Two definitions of the largest move are in use:

* the **extrema** move: highest value minus lowest value, with the two dates
  in time order, never negative.  Both extremes take the earliest row on ties;
  it is a plain grouped aggregate of ``min(struct(...))`` values, so Spark
  combines it map-side.
* the **span** move: over every run of at least ``min_rows`` consecutive rows,
  first value minus last value (a rise is negative); the largest absolute
  amount wins, ties to fewer rows, then the earlier start.  Listing every run
  is quadratic.  Instead, for each end row the best start is the highest or
  the lowest value among the rows at least ``min_rows - 1`` places earlier,
  the latest of equal values giving the shortest run.  Two running window
  aggregates find both in one sorted pass per group.

Groups are event windows or bounded date ranges of one symbol, so a group
holds at most one row per trading day of its range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmoves.functions.dates import EPOCH


# --- extrema -----------------------------------------------------------------

def extrema_parts(value: str = "close", when: Column | None = None) -> list[Column]:
    """Aggregate expressions ``_lo`` and ``_hi`` for :func:`extrema_move`.

    ``_lo`` is the lowest value with the earliest date on ties; ``_hi`` holds
    the negated highest value with the earliest date on ties.  ``when``
    restricts the rows that count (e.g. one side of an event window).
    """
    lo = F.struct(F.col(value).alias("v"), F.col("date").alias("d"))
    hi = F.struct((-F.col(value)).alias("v"), F.col("date").alias("d"))
    if when is not None:
        lo, hi = F.when(when, lo), F.when(when, hi)
    return [lo, hi]


def extrema_move(lo: Column, hi: Column) -> Column:
    """The extrema move ``STRUCT<start, end, amount>`` from aggregated parts.

    Null when the group had no rows; a single row gives ``(d, d, 0.0)``.
    """
    return F.when(
        lo.isNotNull(),
        F.struct(
            F.least(lo["d"], hi["d"]).alias("start"),
            F.greatest(lo["d"], hi["d"]).alias("end"),
            (-hi["v"] - lo["v"]).alias("amount"),
        ),
    )


def extrema_placeholder() -> Column:
    """The move reported for a window without prices."""
    return F.struct(
        F.lit(EPOCH).alias("start"),
        F.date_add(F.lit(EPOCH), 1).alias("end"),
        F.lit(0.0).alias("amount"),
    )


def price_extremes(rows: DataFrame, keys, value: str = "close") -> DataFrame:
    """Lowest and highest value of each group with their earliest dates.

    Output: ``keys, lowDate, lowClose, highDate, highClose``.
    """
    lo, hi = extrema_parts(value)
    g = rows.groupBy(*keys).agg(F.min(lo).alias("_lo"), F.min(hi).alias("_hi"))
    return g.select(
        *keys,
        F.col("_lo.d").alias("lowDate"),
        F.col("_lo.v").alias("lowClose"),
        F.col("_hi.d").alias("highDate"),
        (-F.col("_hi.v")).alias("highClose"),
    )


def endpoint_moves(rows: DataFrame, keys, value: str = "close") -> DataFrame:
    """First value minus last value of each group, with both dates.

    Output: ``keys, start, end, amount``; one row gives ``(d, d, 0.0)``.
    """
    first = F.min(F.struct(F.col("date").alias("d"), F.col(value).alias("v")))
    last = F.max(F.struct(F.col("date").alias("d"), F.col(value).alias("v")))
    g = rows.groupBy(*keys).agg(first.alias("_f"), last.alias("_l"))
    return g.select(
        *keys,
        F.col("_f.d").alias("start"),
        F.col("_l.d").alias("end"),
        (F.col("_f.v") - F.col("_l.v")).alias("amount"),
    )


# --- span --------------------------------------------------------------------

def _candidate(neg_abs: Column, width: Column, start: Column, end: Column, amount: Column) -> Column:
    return F.struct(
        neg_abs.alias("k"),
        width.alias("width"),
        start.alias("start"),
        end.alias("end"),
        amount.alias("amount"),
    )


def span_best(rows: DataFrame, group_keys, value: str = "close", min_rows: int = 3) -> DataFrame:
    """The span move of each group, with the group's row count.

    Output: ``group_keys, rows, move`` where ``move`` is
    ``STRUCT<start, end, amount>`` or null when the group has fewer than
    ``min_rows`` rows.  Groups without rows do not appear.
    """
    order = Window.partitionBy(*group_keys).orderBy("date")
    earlier = order.rowsBetween(Window.unboundedPreceding, -(min_rows - 1))
    v = F.col(value)
    i = F.col("_i")
    numbered = rows.select(*group_keys, "date", v.alias("_v")).withColumn("_i", F.row_number().over(order))
    # Highest earlier value, latest row on ties; lowest earlier value, latest row on ties.
    hi = F.max(F.struct(F.col("_v").alias("v"), i.alias("i"), F.col("date").alias("d"))).over(earlier)
    lo = F.min(F.struct(F.col("_v").alias("v"), (-i).alias("i"), F.col("date").alias("d"))).over(earlier)
    ranked = numbered.withColumn("_hi", hi).withColumn("_lo", lo)
    up = F.col("_hi.v") - F.col("_v")
    down = F.col("_lo.v") - F.col("_v")
    best_here = F.least(
        _candidate(-F.abs(up), i - F.col("_hi.i") + 1, F.col("_hi.d"), F.col("date"), up),
        _candidate(-F.abs(down), i + F.col("_lo.i") + 1, F.col("_lo.d"), F.col("date"), down),
    )
    per_row = ranked.select(*group_keys, F.when(F.col("_hi").isNotNull(), best_here).alias("_c"))
    g = per_row.groupBy(*group_keys).agg(F.count(F.lit(1)).alias("rows"), F.min("_c").alias("_c"))
    move = F.when(
        F.col("_c").isNotNull(),
        F.struct(F.col("_c.start").alias("start"), F.col("_c.end").alias("end"), F.col("_c.amount").alias("amount")),
    )
    return g.select(*group_keys, F.col("rows").cast("int").alias("rows"), move.alias("move"))


def span_best_by_side(
    rows: DataFrame, keys, sides=("before", "after"), value: str = "close", min_rows: int = 3
) -> DataFrame:
    """The span move of each side of each event, in one window per event.

    ``rows`` holds ``keys, side, date, value``; all rows of one side must come
    before all rows of the next in date order, as the two sides of an event
    window do.  Rows with another ``side`` (such as null) are carried but
    never count.  Partitioning the window by the event alone lets the closing
    aggregate reuse its partitioning, one shuffle fewer than a window per side.
    Output: ``keys`` and, per side ``s``, ``rows_s`` (its row count) and
    ``move_s`` (``STRUCT<start, end, amount, width>``, ``width`` being the rows of
    the run; null under ``min_rows`` rows).
    """
    order = Window.partitionBy(*keys).orderBy("date")
    earlier = order.rowsBetween(Window.unboundedPreceding, -(min_rows - 1))
    i = F.col("_i")
    numbered = rows.select(*keys, "side", "date", F.col(value).alias("_v")).withColumn(
        "_i", F.row_number().over(order)
    )
    picked = []
    aggs = []
    for n, side in enumerate(sides):
        mine = F.col("side") == side
        # Earlier rows of the same side only: the sides are contiguous in date
        # order, so positions counted over the event equal positions in the side.
        hi = F.max(F.when(mine, F.struct(F.col("_v").alias("v"), i.alias("i"), F.col("date").alias("d")))).over(earlier)
        lo = F.min(F.when(mine, F.struct(F.col("_v").alias("v"), (-i).alias("i"), F.col("date").alias("d")))).over(
            earlier
        )
        picked += [hi.alias(f"_hi{n}"), lo.alias(f"_lo{n}")]
    ranked = numbered.select("*", *picked)
    cands = []
    for n, side in enumerate(sides):
        hi, lo = F.col(f"_hi{n}"), F.col(f"_lo{n}")
        up, down = hi["v"] - F.col("_v"), lo["v"] - F.col("_v")
        best = F.least(
            _candidate(-F.abs(up), i - hi["i"] + 1, hi["d"], F.col("date"), up),
            _candidate(-F.abs(down), i + lo["i"] + 1, lo["d"], F.col("date"), down),
        )
        cands.append(F.when((F.col("side") == side) & hi.isNotNull(), best).alias(f"_c{n}"))
    per_row = ranked.select(*keys, "side", *cands)
    for n, side in enumerate(sides):
        c = F.min(f"_c{n}")
        aggs += [
            F.count(F.when(F.col("side") == side, F.lit(1))).cast("int").alias(f"rows_{side}"),
            F.when(c.isNotNull(), F.struct(c["start"].alias("start"), c["end"].alias("end"),
                                           c["amount"].alias("amount"), c["width"].alias("width"))).alias(f"move_{side}"),
        ]
    return per_row.groupBy(*keys).agg(*aggs)


def span_candidates(rows: DataFrame, group_keys, value: str = "close", min_rows: int = 3) -> DataFrame:
    """Every run of at least ``min_rows`` consecutive rows of each group.

    Output: ``group_keys, start, end, width, amount`` with ``amount`` the
    first value minus the last.  A group of n rows gives (n-1)(n-2)/2 rows
    for ``min_rows = 3``.  Each row gathers the rows after it, so the work is
    bounded by the size of a group (an event window), not by the data.
    """
    order = Window.partitionBy(*group_keys).orderBy("date")
    later = order.rowsBetween(min_rows - 1, Window.unboundedFollowing)
    ends = F.collect_list(F.struct(F.col("date").alias("d"), F.col(value).alias("v"))).over(later)
    starts = rows.select(*group_keys, "date", F.col(value).alias("_v"), ends.alias("_ends"))
    runs = starts.select(*group_keys, "date", "_v", F.posexplode("_ends").alias("_pos", "_e"))
    return runs.select(
        *group_keys,
        F.col("date").alias("start"),
        F.col("_e.d").alias("end"),
        (F.col("_pos") + F.lit(min_rows)).cast("int").alias("width"),
        (F.col("_v") - F.col("_e.v")).alias("amount"),
    )


# --- sliding runs --------------------------------------------------------------

def sliding_moves(prices: DataFrame, k: int, value: str = "close") -> DataFrame:
    """First-to-last move of every run of ``k`` consecutive rows per quote.

    Output: ``quote, start, end, amount``.  A quote with ``0 < n < k`` rows
    gives one row over its whole series.  The window is partitioned by quote
    and holds at most one row per trading day of that quote.
    """
    order = Window.partitionBy("quote").orderBy("date")
    whole = Window.partitionBy("quote")
    whole_ordered = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    x = prices.select(
        "quote",
        "date",
        F.col(value).alias("_v"),
        F.lead("date", k - 1).over(order).alias("_ed"),
        F.lead(value, k - 1).over(order).alias("_ev"),
        F.row_number().over(order).alias("_i"),
        F.count(F.lit(1)).over(whole).alias("_n"),
        # Whole-partition frames are computed once per quote; a frame from the
        # current row to the end would be recomputed for every row.
        F.last("date").over(whole_ordered).alias("_ld"),
        F.last(value).over(whole_ordered).alias("_lv"),
    )
    keep = F.col("_ed").isNotNull() | ((F.col("_n") < k) & (F.col("_i") == 1))
    return x.where(keep).select(
        "quote",
        F.col("date").alias("start"),
        F.coalesce("_ed", "_ld").alias("end"),
        (F.col("_v") - F.coalesce("_ev", "_lv")).alias("amount"),
    )
