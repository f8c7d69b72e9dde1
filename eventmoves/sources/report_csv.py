"""The per-symbol CSV report: writing it and reading it back.

Each symbol gets a folder ``quote=<QUOTE>`` holding one CSV file whose first
line is the header ``qtr,relDate,bMoveStart,bMoveEnd,bMove,aMoveStart,aMoveEnd,aMove``
and whose lines are ordered by quarter, then release date.  Rows are
hash-partitioned by symbol, so each symbol is written by exactly one task and
all symbols are written in parallel.  Dates are ``yyyy-MM-dd`` and doubles are
written in their shortest exact decimal form, so they read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmoves.schemas import REPORT_COLUMNS, REPORT_DDL


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write ``report`` under ``path``; fails if ``path`` already exists.

    The number of writing tasks is pinned to the shuffle partition setting:
    left to adaptive execution, a small report would be coalesced into one
    task that creates every symbol's file in turn.
    """
    writers = int(report.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        report.select("quote", *REPORT_COLUMNS)
        .repartition(writers, "quote")
        .sortWithinPartitions("quote", "qtr", "relDate")
        .write.mode("errorifexists")
        .partitionBy("quote")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a written report folder with declared types.

    The header is skipped, nothing is inferred, and ``quote`` is taken from
    the folder names as text (``quote=8000030`` stays ``'8000030'``).
    """
    df = (
        spark.read.schema(REPORT_DDL)
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return df.select("quote", *REPORT_COLUMNS)


def report_header() -> str:
    """The first line of every report file."""
    return ",".join(REPORT_COLUMNS)
