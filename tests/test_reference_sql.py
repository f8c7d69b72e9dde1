"""Each query with reference SQL returns exactly what DuckDB computes from
the same raw tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from eventmoves.plans import feeds, ingest, records, storage, studies, trend, windows
from eventmoves.streaming import jobs as streaming_jobs
from eventmoves.plans.sql import reference_sql

JOBS = {
    "price_of_record": records.price_of_record,
    "release_of_record": records.release_of_record,
    "price_rejects": records.price_rejects,
    "price_feed_quality": records.price_feed_quality,
    "select_symbols": records.select_symbols,
    "sort_prices": records.sort_prices,
    "sort_releases": records.sort_releases,
    "price_history": records.price_history,
    "prices_between_closed": records.prices_between_closed,
    "prices_between_open": records.prices_between_open,
    "releases_lookback_closed": records.releases_lookback_closed,
    "releases_lookback_open": records.releases_lookback_open,
    "releases_drop_current_year": records.releases_drop_current_year,
    "releases_for_quarter": records.releases_for_quarter,
    "event_window_bounds": records.event_window_bounds,
    "event_window_join_closed": windows.event_window_join_closed,
    "event_window_join_open": windows.event_window_join_open,
    "endpoint_move": windows.endpoint_move,
    "price_extremes": windows.price_extremes,
    "extrema_move": windows.extrema_move,
    "sliding_moves_all_widths": windows.sliding_moves_all_widths,
    "max_span_move": windows.max_span_move,
    "sliding_moves": windows.sliding_moves,
    "earnings_trend_report": trend.flagship,
    "earnings_trend_span": trend.earnings_trend_span,
    "moves_by_quarter": trend.moves_by_quarter,
    "moves_by_all_quarters": trend.moves_by_all_quarters,
    "symbol_trend_report": trend.symbol_trend_report,
    "symbol_span_report": trend.symbol_span_report,
    "watchlist_trend_report": trend.watchlist_trend_report,
    "earnings_trend_adjusted": trend.earnings_trend_adjusted,
    "report_backfill_by_year": trend.report_backfill_by_year,
    "report_as_known_by_year": trend.report_as_known_by_year,
    "flatten_report": trend.flatten_report,
    "moves_by_quarter_year": trend.moves_by_quarter_year,
    "quarter_move_stats": trend.quarter_move_stats,
    "top_release_moves": trend.top_release_moves,
    "window_coverage": trend.window_coverage,
    "late_price_affected_releases": trend.late_price_affected_releases,
    "moves_around_date": trend.moves_around_date,
    "extrema_moves_around_targets": trend.extrema_moves_around_targets,
    "validate_us_dates": ingest.validate_us_dates,
    "price_csv_ingest": ingest.price_csv_ingest,
    "price_line_rejects": ingest.price_line_rejects,
    "earnings_html_extract": ingest.earnings_html_extract,
    "release_page_rejects": ingest.release_page_rejects,
    "release_dates_by_symbol_quarter": records.release_dates_by_symbol_quarter,
    "price_range_layout": storage.price_range_layout,
    "landed_earnings_trend": ingest.landed_earnings_trend,
    "report_csv_sink": storage.report_csv_sink,
    "report_csv_read": storage.report_csv_read,
    "report_upsert": storage.report_upsert,
    "price_files_stream_ingest": streaming_jobs.price_files_stream_ingest,
    "release_pages_stream_extract": streaming_jobs.release_pages_stream_extract,
    "price_stream_upsert": streaming_jobs.price_stream_upsert,
    "streaming_trend_report": streaming_jobs.streaming_trend_report,
    "normalize_releases": ingest.normalize_releases,
    "release_row_rejects": ingest.release_row_rejects,
    "symbol_moves_by_quarter": trend.symbol_moves_by_quarter,
    "release_moves_vs_ordinary": studies.release_moves_vs_ordinary,
    "span_move_width_profile": studies.span_move_width_profile,
    "surprise_move_response": studies.surprise_move_response,
    "upcoming_release_outlook": studies.upcoming_release_outlook,
    "price_gap_refetch_list": feeds.price_gap_refetch_list,
    "price_source_reconciliation": feeds.price_source_reconciliation,
    "price_version_history": feeds.price_version_history,
    "merged_release_calendar": feeds.merged_release_calendar,
}

TABLES = [
    "daily_prices", "price_files", "release_pages", "release_rows", "earnings_releases", "watchlist", "move_targets",
]


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)  # both sides are in UTC
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, float):
        return round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf_mid):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_mid}/{t}.parquet')")
    return con


def test_every_reference_has_a_job():
    assert set(reference_sql()) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_reference_sql(spark, sf_mid, duck, name):
    got = JOBS[name](spark, sf_mid)
    expected = duck.execute(reference_sql()[name]).fetchall()
    assert len(got.columns) == len(duck.description)
    assert _rows(got.collect()) == _rows(expected)


ODD_CHECKS = [
    "price_of_record", "release_of_record", "price_feed_quality", "earnings_trend_report", "earnings_trend_span",
    "moves_by_quarter", "price_csv_ingest", "price_line_rejects", "earnings_html_extract", "release_page_rejects",
    "normalize_releases", "release_row_rejects", "validate_us_dates", "moves_around_date",
    "release_moves_vs_ordinary", "span_move_width_profile", "surprise_move_response", "upcoming_release_outlook",
    "price_gap_refetch_list", "price_source_reconciliation", "price_version_history", "merged_release_calendar",
]


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    return con
