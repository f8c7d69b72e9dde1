"""The move report: for each event, the largest move before and after it.

One plan for all symbols: events and prices are paired by the band join of
:mod:`eventmoves.operators.windows`, moves are aggregated per event, and the
events enter that aggregate once more without a price, so that events
without prices keep their row with no join back to the events.  The prices
are scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmoves.operators.moves import extrema_move, extrema_parts, extrema_placeholder, span_best_by_side
from eventmoves.operators.windows import AFTER, BEFORE, event_window_join
from eventmoves.plans.profiles import Profile

RELEASE_KEYS = ["quote", "relDate", "qtr"]


def _move_columns(prefix: str, move: Column) -> list[Column]:
    return [
        move["start"].alias(f"{prefix}MoveStart"),
        move["end"].alias(f"{prefix}MoveEnd"),
        move["amount"].alias(f"{prefix}Move"),
    ]


def _span_placeholder(event: Column, side: str, days: int) -> Column:
    """Span move of an empty window: its open bounds and 0.0, without a width."""
    if side == BEFORE:
        start, end = F.date_sub(event, days + 1), event
    else:
        start, end = event, F.date_add(event, days + 1)
    return F.struct(start.alias("start"), end.alias("end"), F.lit(0.0).alias("amount"), F.lit(None).cast("int").alias("width"))


def event_moves(
    events: DataFrame,
    prices: DataFrame,
    profile: Profile,
    keys=RELEASE_KEYS,
    event_col: str = "relDate",
    value: str = "close",
    price_from: str | None = None,
    price_to: str | None = None,
    match_cols=(),
) -> DataFrame:
    """``keys`` plus ``maxMovePrior`` and ``maxMoveAfter`` move structs; those of
    span moves also have the ``width`` of the run, in trading days.

    ``events`` must be distinct on ``keys`` and contain ``quote`` and
    ``event_col``; ``prices`` has ``quote, date`` and ``value`` (and the
    ``match_cols`` it shares with the events).  The result has one row per
    event.
    """
    keys = list(keys)
    events = events.select(*keys, *[c for c in (price_from, price_to) if c and c not in keys])
    joined = event_window_join(
        events, prices, profile.days, event_col=event_col, value_cols=(value,),
        price_from=price_from, price_to=price_to, match_cols=match_cols,
    )
    e = F.col(event_col)
    # Each event also enters the aggregate once with no price, so events
    # without prices keep their row without a join back to the events.
    no_side = F.lit(None).cast("string").alias("side")
    if profile.move == "extrema":
        marks = events.select(*keys, no_side, F.lit(None).cast("date").alias("date"),
                              F.lit(None).cast("double").alias(value))
        rows = joined.select(*keys, "side", "date", value).unionByName(marks)
        b_lo, b_hi = extrema_parts(value, F.col("side") == BEFORE)
        a_lo, a_hi = extrema_parts(value, F.col("side") == AFTER)
        per_event = rows.groupBy(*keys).agg(
            F.min(b_lo).alias("_blo"), F.min(b_hi).alias("_bhi"),
            F.min(a_lo).alias("_alo"), F.min(a_hi).alias("_ahi"),
        )
        out = per_event.select(
            *keys,
            extrema_move(F.col("_blo"), F.col("_bhi")).alias("_b"),
            extrema_move(F.col("_alo"), F.col("_ahi")).alias("_a"),
            F.col("_blo").isNotNull().alias("_bany"),
            F.col("_alo").isNotNull().alias("_aany"),
        )
    else:
        marks = events.select(*keys, no_side, F.lit(None).cast("date").alias("date"),
                              F.lit(None).cast("double").alias(value))
        rows = joined.select(*keys, "side", "date", value).unionByName(marks)
        sides = span_best_by_side(rows, keys, (BEFORE, AFTER), value=value, min_rows=profile.min_rows)
        out = sides.select(
            *keys,
            F.col(f"move_{BEFORE}").alias("_b"),
            F.col(f"move_{AFTER}").alias("_a"),
            (F.col(f"rows_{BEFORE}") > 0).alias("_bany"),
            (F.col(f"rows_{AFTER}") > 0).alias("_aany"),
        )
    if profile.empty == "placeholder":
        if profile.move == "extrema":
            b_empty, a_empty = extrema_placeholder(), extrema_placeholder()
        else:
            b_empty = _span_placeholder(e, BEFORE, profile.days)
            a_empty = _span_placeholder(e, AFTER, profile.days)
        b = F.when(F.col("_bany"), F.col("_b")).otherwise(b_empty)
        a = F.when(F.col("_aany"), F.col("_a")).otherwise(a_empty)
    else:
        b, a = F.col("_b"), F.col("_a")
    return out.select(*keys, b.alias("maxMovePrior"), a.alias("maxMoveAfter"))


def flat_report(moves: DataFrame, keys=RELEASE_KEYS) -> DataFrame:
    """Flatten move structs into the report columns.

    Output: ``quote, qtr, relDate, bMoveStart, bMoveEnd, bMove, aMoveStart,
    aMoveEnd, aMove`` plus any extra key columns first.
    """
    extra = [k for k in keys if k not in RELEASE_KEYS]
    return moves.select(
        *extra,
        "quote",
        "qtr",
        "relDate",
        *_move_columns("b", F.col("maxMovePrior")),
        *_move_columns("a", F.col("maxMoveAfter")),
    )


def nest_report(report: DataFrame) -> DataFrame:
    """A flat report as nested records: the release and its two moves."""
    return report.select(
        F.struct(
            F.col("quote").alias("quote"), F.col("relDate").alias("releaseDate"), F.col("qtr").alias("qtr")
        ).alias("earningsData"),
        F.struct(
            F.col("bMoveStart").alias("start"), F.col("bMoveEnd").alias("end"), F.col("bMove").alias("amount")
        ).alias("maxMovePrior"),
        F.struct(
            F.col("aMoveStart").alias("start"), F.col("aMoveEnd").alias("end"), F.col("aMove").alias("amount")
        ).alias("maxMoveAfter"),
    )


def unsigned_report(report: DataFrame) -> DataFrame:
    """A report with the sign of both moves dropped; nulls stay null."""
    return report.withColumn("bMove", F.abs("bMove")).withColumn("aMove", F.abs("aMove"))
