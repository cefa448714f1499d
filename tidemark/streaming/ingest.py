"""Ingest jobs: clean/quarantine split, routed result sink, table replay.

All of them write with a checkpoint.  File sinks commit each micro-batch
once; the ``foreachBatch`` writers overwrite a folder per batch id, so a
batch replayed after a failure replaces its own output.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.timecols import epoch_ms
from tidemark.operators.alerts import threshold_split
from tidemark.sources.bus import alarm_messages
from tidemark.sources.tables import valid_reading
from tidemark.streaming.sinks import start_append


def quarantine_reason() -> Column:
    """Why a reading is unusable, or null when it is fine."""
    t = F.col("temperature")
    return (
        F.when(F.col("sensor_id").isNull(), "null sensor_id")
        .when(F.col("ts").isNull(), "null ts")
        .when(t.isNull(), "null temperature")
        .when(F.isnan(t), "NaN temperature")
    )


#: Outputs are laid out by batch and hour of arrival.
_LAYOUT = "seq long, batch_id long, arrival_hour long"


def _without_replays(batch: DataFrame, batch_id: int, paths: list[str]) -> DataFrame:
    """Rows of a micro-batch whose ``seq`` no earlier batch has written.

    Copies of a message share their arrival time, so only the hours of arrival
    that occur in the batch are read again, however late a copy comes.
    """
    batch = batch.dropDuplicates(["seq"]).withColumn("arrival_hour", F.floor(epoch_ms("arrival_ts") / 3_600_000))
    if batch_id == 0:
        return batch
    hours = [h for (h,) in batch.select("arrival_hour").distinct().collect()]
    for path in paths:
        written = batch.sparkSession.read.schema(_LAYOUT).parquet(path)
        written = written.where((F.col("batch_id") < batch_id) & F.col("arrival_hour").isin(hours))
        batch = batch.join(written.select("seq"), "seq", "left_anti")
    return batch


def _write_batch(rows: DataFrame, path: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    rows.write.mode("overwrite").partitionBy("arrival_hour", *by).parquet(os.path.join(path, f"batch_id={batch_id}"))


def _start(raw: DataFrame, write, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()


def ingest_readings(
    raw: DataFrame,
    clean_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Raw reading feed -> clean readings table plus a quarantine table.

    Exact replays share ``seq`` and are written once.  Invalid rows go to the
    quarantine with their reason and never reach the clean table.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = _without_replays(batch, batch_id, [clean_path, quarantine_path]).withColumn("reason", quarantine_reason())
        clean = batch.where(F.col("reason").isNull()).select(
            "seq", "sensor_id", epoch_ms("ts").alias("ts_ms"), "temperature", epoch_ms("arrival_ts").alias("arrival_ms"), "arrival_hour"
        )
        bad = batch.where(F.col("reason").isNotNull()).select(
            "seq", "sensor_id", "ts", "temperature", "arrival_ts", "reason", "arrival_hour"
        )
        _write_batch(clean, clean_path, batch_id)
        _write_batch(bad, quarantine_path, batch_id)

    return _start(raw, write, checkpoint, available_now)


def route_readings(raw: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Raw reading feed -> one dataset of the main output and the freezing
    alarms, partitioned by ``route``; replays are written once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = _without_replays(batch, batch_id, [path])
        _write_batch(routed_readings(batch, "arrival_hour"), path, batch_id, ("route",))

    return _start(raw, write, checkpoint, available_now)


def routed_readings(readings: DataFrame, *more: str) -> DataFrame:
    """Main output (every valid reading) and freezing alarms in one pass."""
    valid = readings.where(valid_reading()).select(
        "seq", "sensor_id", epoch_ms("ts").alias("ts_ms"), "temperature", *more
    )
    return threshold_split(valid, "temperature", 0.0)


def write_routed(df: DataFrame, path: str, checkpoint: str | None = None) -> StreamingQuery | None:
    """Write main and side outputs as one dataset partitioned by ``route``.

    A stream needs ``checkpoint``; a table is written in one job.
    """
    if df.isStreaming:
        if checkpoint is None:
            raise ValueError("a stream needs a checkpoint location")
        return start_append(df, path, checkpoint, partition_by=["route"])
    df.write.mode("errorifexists").partitionBy("route").parquet(path)
    return None


def relay_alarms(records: DataFrame, publish: Callable[[DataFrame, int], None], bad_path: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Reading records from the bus -> one alarm message per freezing reading.

    ``publish(messages, batch_id)`` sends ``key, value, topic`` on; bad records
    go to ``bad_path``.  Each distinct text is sent once per micro-batch.
    Delivery is at least once: the same value may come again from a later batch
    or after a restart, so readers keep one message per value.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        judged = alarm_messages(batch)
        judged.where("route = 'bad'").select(*batch.columns).write.mode("overwrite").parquet(
            os.path.join(bad_path, f"batch_id={batch_id}")
        )
        publish(judged.where("route = 'alarm'").select("alarm.*").dropDuplicates(["value"]), batch_id)

    return _start(records, write, checkpoint, available_now)
