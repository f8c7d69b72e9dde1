"""Tables that grow batch by batch: each batch adds its own rows and rewrites nothing.

Every row carries the number of the batch that added it.  A batch that was
stopped half-way is replayed and may leave some of its rows twice, so readers
reduce the rows to one per key; they never count on a batch being there once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_batch(rows: DataFrame, path: str, batch_id: int, *parts: str) -> None:
    """Add the rows of one batch to the table at ``path``, in a folder for each value
    of the ``parts`` columns, so that readers can leave out the others."""
    if parts:
        rows = rows.hint("rebalance", *parts)  # few files a folder, and large folders still by many tasks
    rows.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy("batch", *parts).parquet(path)


def read_batches(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """All rows added so far with their ``batch``; none before the first batch."""
    schema = f"{ddl}, batch BIGINT"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
