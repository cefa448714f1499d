"""A stored table of tumbling windows that periodic loads keep up to date.

Every load writes the partial aggregates of its own rows to its own partition
``load_ms=<start>`` and touches nothing else.  The table's current rows are
the merged partials, so late rows correct windows of earlier loads, and a
repeated load replaces what it wrote before instead of counting twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import window_start


def write_load(rows: DataFrame, table: str, load_ms: int, key: str, ts_ms: str, value: str, size_ms: int) -> None:
    """Add or replace one load: ``rows`` are all rows that belong to it."""
    partials = rows.groupBy(key, window_start(ts_ms, size_ms).alias("window_start_ms")).agg(
        F.count(F.lit(1)).alias("n"), F.min(value).alias("low"), F.max(value).alias("high"), F.sum(value).alias("total")
    )
    partials.write.mode("overwrite").parquet(f"{table}/load_ms={load_ms}")


def last_load(spark: SparkSession, table: str) -> int | None:
    """The latest load in the table; repeat it on a restart, as it may be partial."""
    return spark.read.parquet(table).agg(F.max("load_ms")).first()[0]


def current_windows(spark: SparkSession, table: str, key: str) -> DataFrame:
    """``key, window_start_ms, n, low, high, mean, loads, first_load_ms, last_load_ms``."""
    load = F.col("load_ms").cast("long")
    return spark.read.parquet(table).groupBy(key, "window_start_ms").agg(
        F.sum("n").alias("n"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        (F.sum("total") / F.sum("n")).alias("mean"),
        F.count(F.lit(1)).alias("loads"),
        F.min(load).alias("first_load_ms"),
        F.max(load).alias("last_load_ms"),
    )
