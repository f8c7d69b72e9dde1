"""Shape of the physical plans: filters reach the scans, only needed
columns are read, no nested-loop or Cartesian joins, no Python evaluation."""

from __future__ import annotations

import pytest

from eventmoves.plans import ingest, records, trend, windows

FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize(
    "job",
    [trend.flagship, trend.earnings_trend_span, trend.moves_by_quarter, trend.report_backfill_by_year,
     trend.report_as_known_by_year,
     trend.moves_around_date, trend.window_coverage, trend.top_release_moves, windows.sliding_moves,
     windows.max_span_move, records.price_feed_quality, ingest.price_line_rejects, ingest.release_page_rejects],
)
def test_no_slow_operators(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for name in FORBIDDEN:
        assert name not in plan, name


def test_flagship_filters_reach_the_scans(spark, sf_small):
    plan = _formatted(trend.flagship(spark, sf_small))
    pushed = [line for line in plan.split("\n") if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(trade_date,2022-03-10)" in p and "LessThanOrEqual(trade_date,2026-03-10)" in p
               for p in pushed)
    assert any("GreaterThanOrEqual(release_date,2022-01-01)" in p and "LessThanOrEqual(release_date,2025-12-31)" in p
               for p in pushed)


def test_price_scan_reads_only_needed_columns(spark, sf_small):
    plan = _formatted(trend.flagship(spark, sf_small))
    schemas = [line for line in plan.split("\n") if line.startswith("ReadSchema") and "trade_date" in line]
    assert schemas
    for line in schemas:
        assert line == ("ReadSchema: struct<quote:string,trade_date:date,close:double,"
                        "fetched_at:timestamp,fetch_id:bigint>")


def test_window_join_is_an_equi_join_on_symbol_and_bucket(spark, sf_small):
    plan = _plan(windows.event_window_join_closed(spark, sf_small))
    assert "HashJoin" in plan or "SortMergeJoin" in plan
    assert "_bucket" in plan


def test_feed_is_reduced_to_the_targets_before_it_is_deduplicated(spark, sf_small):
    plan = trend.moves_around_date(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    record = next(i for i, line in enumerate(lines) if "Aggregate" in line and "max(struct(fetched_at" in line)
    assert any("Join LeftSemi" in line for line in lines[record:])
