"""Message-bus (Kafka) source, sink and the text codec of sensor readings.

Records have the bus reader's own shape: ``key binary, value binary,
topic, partition, offset, timestamp, timestampType``.  Reading values are
UTF-8 text ``sensor_id,epoch_ms,temperature``.

The connector needs Spark's Kafka package on the classpath
(``org.apache.spark:spark-sql-kafka-0-10``); the decode and encode steps are
plain column expressions and work the same on a stored dump of the topic.
Spark's Kafka sink delivers at least once, so published records carry a
stable record id as the key and readers drop duplicates with
:func:`drop_retries`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.lines import DECIMAL_FIELD, DIGITS_FIELD, field, matches

READINGS_TOPIC = "sensor-readings"
ALARM_TOPIC = "low-temp-alarm"


def kafka_ingest(
    spark: SparkSession,
    servers: str,
    topic: str,
    group_id: str | None = None,
    starting_offsets: str = "latest",
) -> DataFrame:
    """Stream a topic's records from the bus, tracking offsets in the
    stream's checkpoint (a restart resumes after the last processed
    offset)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return reader.load()


def decode_readings(records: DataFrame) -> DataFrame:
    """Decode and parse reading records; adds ``text``, ``sensor_id``,
    ``ts_ms``, ``temperature`` and ``route`` ('ok' or 'bad').

    A null value or invalid UTF-8 is bad (``text`` null).  The text must
    have at least three comma-separated fields, field 2 ASCII digits that
    fit a bigint and field 3 a plain decimal; further fields are ignored.
    """
    raw = F.col("value").cast("string")
    text = F.when(F.col("value").isNotNull() & F.is_valid_utf8(raw), raw)
    parts = F.split(text, ",", -1)
    f2, f3 = field(parts, 2), field(parts, 3)
    ms = f2.try_cast("bigint")
    ok = text.isNotNull() & (F.size(parts) >= 3) & matches(f2, DIGITS_FIELD) & ms.isNotNull() & matches(f3, DECIMAL_FIELD)
    return records.select(
        "*",
        text.alias("text"),
        F.when(ok, field(parts, 1)).alias("sensor_id"),
        F.when(ok, ms).alias("ts_ms"),
        F.when(ok, f3.try_cast("double")).alias("temperature"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("bad")).alias("route"),
    )


def alarm_messages(records: DataFrame, topic: str = ALARM_TOPIC) -> DataFrame:
    """Judge reading records: adds ``route`` ('bad', 'alarm' below zero degrees,
    else 'ok') and ``alarm``, the message ``key, value, topic`` to send.

    The message repeats the record's text.  Signs are read from the digits, so
    no temperature is too small and no time too long to count.
    """
    raw = F.col("value").cast("string")
    text = F.when(F.is_valid_utf8(raw), raw)
    parts = F.split(text, ",", -1)
    good = (F.size(parts) >= 3) & matches(field(parts, 2), DIGITS_FIELD) & matches(field(parts, 3), DECIMAL_FIELD)
    freezing = field(parts, 3).rlike("^-.*[1-9]")
    route = F.when(~F.coalesce(good, F.lit(False)), "bad").when(freezing, "alarm").otherwise("ok")
    message = F.struct(field(parts, 1).alias("key"), text.alias("value"), F.lit(topic).alias("topic"))
    return records.select("*", route.alias("route"), message.alias("alarm"))


def encode_readings(readings: DataFrame, topic: str = READINGS_TOPIC) -> DataFrame:
    """Readings -> bus records: ``key`` = decimal seq (stable record id),
    ``value`` = ``sensor_id,ts_ms,temperature`` with two decimals."""
    value = F.concat_ws(
        ",",
        F.col("sensor_id"),
        F.col("ts_ms").cast("string"),
        F.format_string("%.2f", F.col("temperature")),
    )
    return readings.select(
        F.col("seq").cast("string").alias("key"), value.alias("value"), F.lit(topic).alias("topic")
    )


def kafka_publish(records: DataFrame, servers: str, checkpoint: str):
    """Write ``key, value, topic`` records to the bus with a checkpoint.

    Delivery is at least once: after a restart a record may be sent again
    with the same key and value; readers de-duplicate on the key.
    """
    if records.isStreaming:
        return (
            records.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("checkpointLocation", checkpoint)
            .start()
        )
    records.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
    return None


def drop_retries(records: DataFrame, delay: str = "1 minute", time_col: str = "timestamp") -> DataFrame:
    """Drop producer retries (byte-equal key and value) within a watermark.

    State is kept only while the watermark on ``time_col`` has not passed a
    record by ``delay``; copies further apart than that may both remain.
    """
    return (
        records.where(F.col("value").isNotNull())
        .withWatermark(time_col, delay)
        .dropDuplicatesWithinWatermark(["key", "value"])
    )
