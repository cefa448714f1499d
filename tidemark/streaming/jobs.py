"""Stream forms built from Spark's own stateful operators.

Each function takes a streaming DataFrame with the feed's declared schema
and returns a streaming DataFrame; the sink and its checkpoint are chosen by
the caller (see :mod:`tidemark.streaming.sinks`).  Watermarks bound every
piece of state: window aggregates evict closed windows, the interval join
evicts rows that can no longer match, de-duplication forgets old keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import tidemark._shipping as _shipping
from tidemark.functions.lines import split_fields
from tidemark.functions.timecols import epoch_ms
from tidemark.sources.tables import valid_reading


def replay_source(spark, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Read a folder of parquet files as a stream, ``files_per_batch`` files
    per micro-batch, with the declared schema (no inference)."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def line_ingest(spark, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Newline-delimited text files as a stream of ``line, arrival_ts``.

    Lines end at a line feed only.  The arrival time is stamped once, when the micro-batch reads the line.
    """
    lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).option("lineSep", "\n").text(folder)
    return lines.select(F.col("value").alias("line"), F.current_timestamp().alias("arrival_ts"))


def word_counts(lines: DataFrame, text: str = "line") -> DataFrame:
    """Running count per word (update mode: changed words each batch)."""
    words = lines.select(F.explode(split_fields(text)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def window_word_counts(lines: DataFrame, text: str = "line", time: str = "arrival_ts", size: str = "5 seconds",
                       delay: str = "1 second") -> DataFrame:
    """Word counts per arrival-time window, appended once each window closes."""
    words = lines.select(F.col(time), F.explode(split_fields(text)).alias("word"))
    out = words.withWatermark(time, delay).groupBy("word", F.window(time, size)).agg(F.count(F.lit(1)).alias("n"))
    return out.select(
        "word",
        epoch_ms("window.start").alias("window_start_ms"),
        epoch_ms("window.end").alias("window_end_ms"),
        "n",
    )


def sensor_minimum(readings: DataFrame) -> DataFrame:
    """Each sensor's lowest temperature so far and the event time of its
    first reading by seq (update mode)."""
    valid = readings.where(valid_reading())
    return valid.groupBy("sensor_id").agg(
        F.min(F.struct("seq", epoch_ms("ts").alias("ts_ms"))).alias("_first"),
        F.min("temperature").alias("min_temperature"),
    ).select("sensor_id", F.col("_first.ts_ms").alias("first_ts_ms"), "min_temperature")


def event_window_counts(events: DataFrame, key: str = "key", ts_ms: str = "ts_ms", size: str = "10 seconds",
                        delay: str = "5 seconds") -> DataFrame:
    """Counts per key and event-time window; a window is appended once after
    the watermark passes its end, and rows behind it are dropped."""
    ev = events.withColumn("_ts", F.timestamp_millis(F.col(ts_ms)))
    out = ev.withWatermark("_ts", delay).groupBy(key, F.window("_ts", size)).agg(F.count(F.lit(1)).alias("n"))
    return out.select(
        key,
        epoch_ms("window.start").alias("window_start_ms"),
        epoch_ms("window.end").alias("window_end_ms"),
        "n",
    )


def arrival_min_max(readings: DataFrame, size: str = "10 seconds", delay: str = "1 second") -> DataFrame:
    """Lowest and highest temperature per sensor and arrival window,
    appended once per window."""
    valid = readings.where(valid_reading())
    out = (
        valid.withWatermark("arrival_ts", delay)
        .groupBy("sensor_id", F.window("arrival_ts", size))
        .agg(F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"))
    )
    return out.select(
        "sensor_id",
        "min_temperature",
        "max_temperature",
        epoch_ms("window.start").alias("window_start_ms"),
        epoch_ms("window.end").alias("window_end_ms"),
    )


def click_browse_join(actions: DataFrame, delay: str = "10 minutes", within_ms: int = 600_000) -> DataFrame:
    """Stream-stream interval join of clicks to the browses of the same user
    in the preceding ``within_ms`` (inclusive).  Both sides carry a
    watermark, so each side's state is dropped once no row of the other
    side can match it any more."""
    base = actions.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    clicks = base.where(F.col("action") == "click").select(
        F.col("user_id").alias("c_user"), F.col("seq").alias("click_seq"), F.col("ts").alias("click_ts")
    ).withWatermark("click_ts", delay)
    browses = base.where(F.col("action") == "browse").select(
        F.col("user_id").alias("b_user"), F.col("seq").alias("browse_seq"), F.col("ts").alias("browse_ts")
    ).withWatermark("browse_ts", delay)
    # One millisecond of slack on each side: the exact bound below is on
    # times rounded down to milliseconds.
    cond = (
        (F.col("c_user") == F.col("b_user"))
        & (F.col("browse_ts") >= F.col("click_ts") - F.expr(f"INTERVAL {within_ms + 1} MILLISECONDS"))
        & (F.col("browse_ts") <= F.col("click_ts") + F.expr("INTERVAL 1 MILLISECONDS"))
    )
    pairs = clicks.join(browses, cond, "inner")
    click_ms, browse_ms = epoch_ms("click_ts"), epoch_ms("browse_ts")
    # The interval bound is applied again on milliseconds rounded down, as
    # the table form does; the timestamp condition above bounds the state.
    return pairs.where((browse_ms >= click_ms - F.lit(within_ms)) & (browse_ms <= click_ms)).select(
        F.col("c_user").alias("user_id"), "click_seq", click_ms.alias("click_ms"), "browse_seq",
        browse_ms.alias("browse_ms"),
    )


def stamp_lines(lines: DataFrame, recorded: str | None = None) -> DataFrame:
    """Stamp each line with its arrival once, at ingest: the recorded
    ``recorded`` column when the feed carries one, else the time the
    micro-batch reads it.  Lines pass unchanged (no trimming or case
    change); adds ``arrival_ms``."""
    arrival = F.col(recorded) if recorded else F.current_timestamp()
    return lines.withColumn("arrival_ms", epoch_ms(arrival))


def window_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                size: str = "10 seconds", delay: str = "10 seconds") -> DataFrame:
    """Stream-stream join of the rows of the same key in the same tumbling
    event-time window.  Both sides carry a watermark and join on the window
    itself, so a window's state is dropped once both watermarks pass it."""
    lw = left.withWatermark(left_ts, delay).withColumn("_lw", F.window(left_ts, size))
    rw = right.withWatermark(right_ts, delay).withColumn("_rw", F.window(right_ts, size))
    rk = f"_r_{key}"
    rw = rw.withColumnRenamed(key, rk)
    pairs = lw.join(rw, (F.col(key) == F.col(rk)) & (F.col("_lw") == F.col("_rw")), "inner")
    return pairs.withColumn("window_start_ms", epoch_ms("_lw.start")).drop("_lw", "_rw", rk)


def _followups(rows: DataFrame, key: str, at_ms: Column, after_ms: int) -> DataFrame:
    """A follow-up per key ``after_ms`` past each ``at_ms``; equal ones merge.
    Each waits in state and is emitted once, after the largest ``at_ms`` has
    passed its due time."""
    waiting = rows.select(key, F.timestamp_millis(at_ms + F.lit(after_ms)).alias("due"))
    waiting = waiting.withWatermark("due", f"{after_ms} milliseconds")
    return waiting.groupBy(key, "due").agg(F.count(F.lit(1)).alias("n")).select(key, epoch_ms("due").alias("due_ms"))


def arrival_followups(readings: DataFrame, key: str = "sensor_id", after_ms: int = 10_000) -> DataFrame:
    """A follow-up per key ``after_ms`` after each arrival."""
    return _followups(readings.where(valid_reading()), key, epoch_ms("arrival_ts"), after_ms)


def event_followups(marked: DataFrame, key: str = "sensor_id", after_ms: int = 10_000) -> DataFrame:
    """A follow-up per key ``after_ms`` past the watermark each row met, once the
    watermark has passed it; ``marked`` rows carry their ``watermark_ms``."""
    return _followups(marked.where("watermark_ms is not null"), key, F.col("watermark_ms"), after_ms)


def window_apply(rows: DataFrame, key: str, time: str, size: str, fn, schema, delay: str = "1 second",
                 fields: tuple[str, ...] = ()) -> DataFrame:
    """Caller logic over all rows of each key's tumbling window, on a stream.

    Each window's rows are gathered once the watermark closes it (append
    mode), then ``fn(key, window_start_ms, window_end_ms, rows)`` runs on
    Arrow batches of closed windows."""
    import pandas as pd

    packed = (
        rows.withWatermark(time, delay)
        .groupBy(key, F.window(time, size))
        .agg(F.collect_list(F.struct(*fields)).alias("_rows"))
        .select(
            key,
            epoch_ms("window.start").alias("window_start_ms"),
            epoch_ms("window.end").alias("window_end_ms"),
            "_rows",
        )
    )

    def run(batches):
        for pdf in batches:
            outs = [
                fn((k,), int(s), int(e), pd.DataFrame(list(r), columns=list(fields)))
                for k, s, e, r in zip(pdf[key], pdf["window_start_ms"], pdf["window_end_ms"], pdf["_rows"])
            ]
            if outs:
                yield pd.concat(outs, ignore_index=True)

    return packed.mapInPandas(run, schema)
