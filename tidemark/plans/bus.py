"""Jobs between the sensor feed and the message bus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import epoch_ms
from tidemark.sources.bus import READINGS_TOPIC, decode_readings, encode_readings
from tidemark.sources.tables import SCHEMAS, read_feed, readings, valid_reading
from tidemark.streaming import board
from tidemark.streaming.jobs import replay_source
from tidemark.streaming.sinks import new_run_dir, run_to_end


def _reading_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed(spark, base_dir, "bus_records").where(F.col("topic") == READINGS_TOPIC)


def bus_record_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of the readings topic decoded and parsed; undecodable or
    unparseable records on route 'bad'.  Heartbeats are ignored."""
    out = decode_readings(_reading_records(spark, base_dir))
    return out.select("partition", "offset", "sensor_id", "ts_ms", "temperature", "route", "text")


def bus_record_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """The records that publishing the clean readings sends: one per valid
    seq, keyed by the seq, value ``sensor_id,ts_ms,temperature``."""
    return encode_readings(readings(spark, base_dir))


BUS_RECORD_PUBLISH_SQL = """
SELECT DISTINCT ON (seq) seq::VARCHAR AS key,
       sensor_id || ',' || floor(epoch_us(ts) / 1000)::BIGINT::VARCHAR || ',' || printf('%.2f', temperature) AS value,
       'sensor-readings' AS topic
  FROM sensor_readings
 WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
"""


def _merged(table: DataFrame, records: DataFrame) -> DataFrame:
    table = table.select(F.lit("table").alias("source"), "sensor_id", epoch_ms("ts").alias("ts_ms"), "temperature")
    bus = (
        decode_readings(records)
        .where(F.col("route") == "ok")
        .select(F.lit("bus").alias("source"), "sensor_id", "ts_ms", "temperature")
    )
    return table.unionByName(bus)


def merge_reading_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings from the table feed and from the bus in one feed, keeping
    duplicates of every kind."""
    return _merged(read_feed(spark, base_dir, "sensor_readings"), _reading_records(spark, base_dir))


def sensor_status_board(
    spark: SparkSession, base_dir: str, run_dir: str | None = None, files_per_batch: int = 1000
) -> DataFrame:
    """Keep a stored table of every sensor's latest temperature up to date
    from the table feed and the bus, both read as streams.

    With the ``run_dir`` of an earlier run only files that are new since then
    are read; without one the table is built in a new folder.
    """
    run_dir = run_dir or new_run_dir(spark, "status-board")

    def feed(name: str) -> DataFrame:
        # As a pattern the path may name one file as well as a folder of files.
        return replay_source(spark, f"{base_dir}/{{{name}.parquet}}", SCHEMAS[name], files_per_batch)

    rows = _merged(feed("sensor_readings").where(valid_reading()), feed("bus_records").where(F.col("topic") == READINGS_TOPIC))
    run_to_end(
        board.keep_latest(rows, "sensor_id", ["ts_ms", "temperature", "source"], f"{run_dir}/table", f"{run_dir}/checkpoint")
    )
    return board.current_rows(spark, f"{run_dir}/table")
