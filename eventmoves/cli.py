"""Command-line runner for the jobs.

    python -m eventmoves list
    python -m eventmoves run earnings_trend_report --data /data/folder \\
        --param as_of=2026-03-10 --param out=/shared/reports/2026-03-10 --show 20
    python -m eventmoves run price_of_record --data /data/folder --save /shared/prices

``--param`` values are converted to the kind of the job's own default: integers
stay numbers, lists are separated by commas, and all else, tickers of digits
included, is text.  A job's ``as_of`` day is today unless it is given.  ``--save`` writes the result as Parquet;
``--show`` prints the first rows.  Spark settings come from ``spark-submit``
or ``--conf key=value``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from eventmoves.plans import feeds, ingest, records, storage, studies, trend, windows
from eventmoves.session import build_session
from eventmoves.streaming import jobs as streaming_jobs

_MODULES = (records, windows, trend, studies, feeds, ingest, storage, streaming_jobs)


def available_jobs() -> dict:
    """Every public job of the plan modules taking ``(spark, data_dir, ...)``."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def job_parameters(job, given: dict[str, str], today: dt.date | None = None) -> dict:
    """The given texts, each as the kind of value that the job's parameter takes."""
    known = inspect.signature(job).parameters
    values: dict = {"as_of": (today or dt.date.today()).isoformat()} if "as_of" in known else {}
    for name, text in given.items():
        default = known[name].default if name in known else None
        if isinstance(default, int) and not isinstance(default, bool):
            values[name] = int(text)
        elif isinstance(default, (list, tuple)) or name.endswith("_dates"):
            values[name] = [part.strip() for part in text.split(",")]
        else:
            values[name] = text
    return values


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="eventmoves", description="Price moves around dated events, on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the input tables")
    run.add_argument("--param", action="append", default=[], help="job parameter as key=value")
    run.add_argument("--conf", action="append", default=[], help="Spark setting as key=value")
    run.add_argument("--master", default=None)
    run.add_argument("--save", default=None, help="write the result as Parquet to this folder")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:36s} {doc}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark: SparkSession = build_session(args.master, **conf)
    params = job_parameters(jobs[args.job], dict(item.split("=", 1) for item in args.param))
    result = jobs[args.job](spark, args.data, **params)
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)
