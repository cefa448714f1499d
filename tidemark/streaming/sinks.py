"""Sinks and run helpers for Structured Streaming jobs.

Every sink writes with a checkpoint, so a stopped job restarts from its
last committed micro-batch.  Append-mode results go to a file sink (which
commits each batch exactly once); update-mode results go through
``foreachBatch`` into one folder per batch id, written with overwrite so a
replayed batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.reuse import checkpoint_dir


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    return checkpoint_dir(spark, required=True)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output and checkpoints."""
    return os.path.join(shared_dir(spark), "tidemark", f"{name}-{uuid.uuid4().hex[:12]}")


def start_append(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    available_now: bool = True,
    every: str = "1 second",
) -> StreamingQuery:
    """Append a stream to a parquet folder (exactly once per batch).

    ``available_now`` drains what is there and stops; otherwise the query
    runs a micro-batch ``every`` interval (e.g. "60 seconds" to judge
    lateness only once a minute)."""
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=every)
    return w.start()


def start_updates(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's changed rows (update mode) under
    ``batch_id=<n>``; rewriting a batch replaces its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    w = df.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()


def latest_updates(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The last emitted row per key of an update-mode sink."""
    df = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch_id")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, however long it takes."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
