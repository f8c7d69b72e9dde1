"""Session helpers: building a session for command-line runs and finding a
shared folder for intermediate tables.

Jobs never write to a machine-local temporary folder on a cluster.  Tables
written to cut lineage, and default output locations, live under the folder
the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "eventmoves", **conf) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution re-plans joins and shuffle sizes at run time, the time
    zone is UTC so that fetch timestamps compare the same everywhere, and the
    web UI stays off for batch runs.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update({k: str(v) for k, v in conf.items()})
    for k, v in defaults.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a fresh folder of its own; a cluster
    session without one is an error, since executors would not share it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="eventmoves-")
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under the checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/eventmoves/{label}-{uuid.uuid4().hex}"


def written(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written to the checkpoint folder and read back, so that they are
    computed once, also when an executor is lost."""
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
