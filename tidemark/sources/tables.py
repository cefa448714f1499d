"""Declared schemas and typed readers for the stored feeds.

Nothing is inferred: every feed is read with its declared schema, which is
also what the stream forms hand to ``readStream``.  Column selection and
filters are left to Catalyst, so scans read only the columns a job uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.timecols import epoch_ms

SENSOR_READINGS = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)
GATE_COMMANDS = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)
LOG_LINES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)
PAGE_ACTIONS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)
LOGIN_ATTEMPTS = T.StructType(
    [
        T.StructField("user_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)
ORDER_EVENTS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_type", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)
BUS_RECORDS = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

SCHEMAS = {
    "sensor_readings": SENSOR_READINGS,
    "gate_commands": GATE_COMMANDS,
    "log_lines": LOG_LINES,
    "page_actions": PAGE_ACTIONS,
    "login_attempts": LOGIN_ATTEMPTS,
    "order_events": ORDER_EVENTS,
    "bus_records": BUS_RECORDS,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a stored feed with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def valid_reading(df: DataFrame | None = None):
    """Predicate of a usable reading: id, time and a real temperature."""
    return (
        F.col("sensor_id").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("temperature").isNotNull()
        & ~F.isnan(F.col("temperature"))
    )


def clean_readings(df: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid readings with ``ts_ms`` and ``arrival_ms``; one row per seq.

    Rows that share a seq are replays of one message, so keeping one of them
    is exact.  Resent copies (same reading, new seq) are kept.
    """
    out = df.where(valid_reading()).withColumn("ts_ms", epoch_ms("ts")).withColumn(
        "arrival_ms", epoch_ms("arrival_ts")
    )
    return out.dropDuplicates(["seq"]) if dedupe else out


def readings(spark: SparkSession, base_dir: str, dedupe: bool = True) -> DataFrame:
    return clean_readings(read_feed(spark, base_dir, "sensor_readings"), dedupe=dedupe)
