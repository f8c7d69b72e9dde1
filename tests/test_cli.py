"""The command-line runner finds every job and runs one."""

from __future__ import annotations

import datetime as dt
import os

from eventmoves import cli


def test_every_job_is_listed():
    jobs = cli.available_jobs()
    for name in ("earnings_trend_report", "price_csv_ingest", "streaming_trend_report", "report_upsert"):
        assert name in jobs
    assert len(jobs) >= 60


def test_run_saves_the_result(spark, sf_small, scratch):
    out = os.path.join(scratch, "span")
    cli.main(["run", "earnings_trend_span", "--data", sf_small, "--param", "as_of=2026-03-10", "--save", out])
    assert spark.read.parquet(out).count() == cli.available_jobs()["earnings_trend_span"](spark, sf_small).count()


def test_parameters_take_the_kind_of_the_job(spark, sf_small, scratch):
    jobs, today = cli.available_jobs(), dt.date(2026, 5, 1)
    assert cli.job_parameters(jobs["symbol_trend_report"], {"ticker": "8000030"}, today) == {"as_of": "2026-05-01", "ticker": "8000030"}
    assert cli.job_parameters(jobs["report_upsert"], {"runs": "2025-03-10,2026-03-10"}) == {"runs": ["2025-03-10", "2026-03-10"]}
    assert cli.job_parameters(jobs["report_backfill_by_year"], {"as_of_dates": "2025-03-10"}) == {"as_of_dates": ["2025-03-10"]}
    assert cli.job_parameters(jobs["moves_by_quarter"], {"quarter": "2", "as_of": "2025-01-01"}) == {"as_of": "2025-01-01", "quarter": 2}
    out = os.path.join(scratch, "symbol")
    cli.main(["run", "symbol_trend_report", "--data", sf_small, "--param", "ticker=8000030", "--save", out])
    assert "quote" in spark.read.parquet(out).columns
