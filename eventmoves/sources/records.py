"""Records of the raw feeds: one price per symbol and day, one release per
symbol, date and quarter, and the quarantine of unusable price rows.

The raw price feed repeats each (symbol, day) in every overlapping fetch, and
one very busy symbol may hold a large share of all rows.  The price of record
is therefore a ``max`` over a struct: a partial (map-side) aggregate that
collapses repeated polls before the shuffle, keyed by (symbol, day) so that no
single symbol lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmoves.functions.text import normalize_quote, usable_close


def price_of_record(daily_prices: DataFrame, with_adj_close: bool = True) -> DataFrame:
    """One typed price per (quote, date) from the raw feed.

    Rows with a null or NaN close are dropped.  The row with the latest
    ``fetched_at`` wins, then the larger ``fetch_id``, then the larger close;
    exact copies count once because they are equal on all of these.
    Output: ``quote, date, close, adjClose``, or without ``adjClose`` when
    ``with_adj_close`` is false, so that the scan does not read it (a field
    inside an aggregated struct cannot be pruned later).
    """
    usable = daily_prices.where(usable_close("close"))
    carried = ["fetched_at", "fetch_id", "close"] + (["adj_close"] if with_adj_close else [])
    winners = usable.groupBy(
        normalize_quote("quote").alias("quote"), F.col("trade_date").alias("date")
    ).agg(F.max(F.struct(*carried)).alias("w"))
    out = [F.col("w.close").alias("close")]
    if with_adj_close:
        out.append(F.col("w.adj_close").alias("adjClose"))
    return winners.select("quote", "date", *out)


def release_of_record(earnings_releases: DataFrame) -> DataFrame:
    """Distinct typed releases ``quote, releaseDate, qtr`` from rescraped rows.

    Rows without a release date or quarter are dropped; a release scraped
    several times counts once, and a moved projected date gives one row per
    date.
    """
    rows = earnings_releases.where(F.col("release_date").isNotNull() & F.col("qtr").isNotNull())
    return rows.select(
        normalize_quote("quote").alias("quote"),
        F.col("release_date").alias("releaseDate"),
        F.col("qtr").cast("int").alias("qtr"),
    ).distinct()


def price_rejects(daily_prices: DataFrame) -> DataFrame:
    """Every stored price row without a usable close, with its reason.

    Output: ``fetchId, quote, tradeDate, reason`` where reason is
    ``null_close`` or ``nan_close``; quote is kept as stored and exact copies
    give repeated rows.
    """
    reason = F.when(F.col("close").isNull(), F.lit("null_close")).when(
        F.isnan("close"), F.lit("nan_close")
    )
    return daily_prices.select(
        F.col("fetch_id").alias("fetchId"),
        F.col("quote"),
        F.col("trade_date").alias("tradeDate"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())
