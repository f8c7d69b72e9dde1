"""Jobs exposing the building blocks of the move report on their own:
window pairs, endpoint and extreme prices, span moves and sliding runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmoves.functions.dates import DEFAULT_AS_OF, as_date
from eventmoves.operators import moves
from eventmoves.operators.windows import event_window_join
from eventmoves.plans.inputs import profile_prices, profile_releases, typed_prices, typed_releases
from eventmoves.plans.profiles import EXTREMA, SPAN, Profile

WINDOW_KEYS = ["quote", "relDate", "qtr", "side"]


def _window_rows(spark: SparkSession, data_dir: str, as_of, profile: Profile) -> DataFrame:
    events = profile_releases(typed_releases(spark, data_dir), as_of, profile)
    prices = profile_prices(typed_prices(spark, data_dir, with_adj_close=False), as_of, profile)
    joined = event_window_join(events, prices, profile.days)
    return joined.select("quote", "relDate", "qtr", "side", "date", "close")


def event_window_join_closed(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each flagship release paired with its symbol's prices 1 to 28 days away."""
    return _window_rows(spark, data_dir, as_of, EXTREMA)


def event_window_join_open(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each span-profile release paired with its symbol's prices 1 to 27 days away."""
    return _window_rows(spark, data_dir, as_of, SPAN)


def endpoint_move(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """First-to-last close move of each flagship event window."""
    return moves.endpoint_moves(_window_rows(spark, data_dir, as_of, EXTREMA), WINDOW_KEYS)


def price_extremes(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lowest and highest close of each flagship event window, earliest on ties."""
    return moves.price_extremes(_window_rows(spark, data_dir, as_of, EXTREMA), WINDOW_KEYS)


def extrema_move(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """High-to-low close move of each flagship event window: the lowest and
    highest closes (earliest on ties), their dates in time order, and the
    never-negative difference."""
    rows = _window_rows(spark, data_dir, as_of, EXTREMA)
    lo, hi = moves.extrema_parts("close")
    g = rows.groupBy(*WINDOW_KEYS).agg(F.min(lo).alias("_lo"), F.min(hi).alias("_hi"))
    m = moves.extrema_move(F.col("_lo"), F.col("_hi"))
    return g.select(*WINDOW_KEYS, m["start"].alias("start"), m["end"].alias("end"), m["amount"].alias("amount"))


def sliding_moves_all_widths(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every run of three or more trading days inside each span-profile window."""
    return moves.span_candidates(_window_rows(spark, data_dir, as_of, SPAN), WINDOW_KEYS).select(
        *WINDOW_KEYS, "start", "end", "width", "amount"
    )


def max_span_move(spark: SparkSession, data_dir: str, begin="2024-01-01", end="2024-02-01") -> DataFrame:
    """Per symbol, the signed span move of its prices strictly between
    ``begin`` and ``end``; (begin, end, 0.0) when it has none there and nulls
    when it has one or two."""
    begin, end = as_date(begin), as_date(end)
    prices = typed_prices(spark, data_dir, with_adj_close=False)
    inside = prices.where((F.col("date") > F.lit(begin)) & (F.col("date") < F.lit(end)))
    best = moves.span_best(inside, ["quote"])
    quotes = prices.select("quote").distinct()
    out = quotes.join(best, "quote", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0))
    empty = rows == 0
    return out.select(
        "quote",
        rows.cast("int").alias("rows"),
        F.when(empty, F.lit(begin)).otherwise(F.col("move.start")).alias("moveStart"),
        F.when(empty, F.lit(end)).otherwise(F.col("move.end")).alias("moveEnd"),
        F.when(empty, F.lit(0.0)).otherwise(F.col("move.amount")).alias("amount"),
    )


def sliding_moves(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """First-to-last move of every run of ``k`` trading days of each symbol."""
    return moves.sliding_moves(typed_prices(spark, data_dir, with_adj_close=False), k)
