"""Jobs over the raw text-line feed.

``log_lines`` carries four feeds typed into one socket: ``ticks``
(``"key seconds"``), ``ticks_ms`` (``"key milliseconds"``), ``readings``
(``"sensor_id temperature"``) and ``words`` (free text).  Lines are split on
single spaces after removing trailing spaces (see
:mod:`tidemark.functions.lines`).  Bad lines never fail a job: they are
routed to a ``bad`` output or skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.lines import (
    DECIMAL_EXP_FIELD,
    INTEGER_FIELD,
    field,
    matches,
    split_fields,
)
from tidemark.functions.timecols import epoch_ms
from tidemark.operators import alerts, lateness, windows
from tidemark.operators.running import running_count
from tidemark.operators.transforms import tokenize
from tidemark.sources.tables import read_feed


def _feed(spark: SparkSession, base_dir: str, *feeds: str) -> DataFrame:
    df = read_feed(spark, base_dir, "log_lines")
    return df.where(F.col("feed").isin(*feeds)).withColumn("arrival_ms", epoch_ms("arrival_ts"))


def parse_ticks(df: DataFrame, line: str = "line", feed: str = "feed") -> DataFrame:
    """Add ``key``, ``ts_ms`` and ``route`` ('ok'/'bad') to tick lines.

    Field 2 must be an optional '-' and ASCII digits; it is seconds for the
    ``ticks`` feed and milliseconds for ``ticks_ms``.  The value must fit a
    bigint after conversion, otherwise the line is bad.
    """
    f = split_fields(line)
    raw = field(f, 2)
    n = raw.try_cast("bigint")
    ms = F.when(F.col(feed) == F.lit("ticks_ms"), n).otherwise(F.try_multiply(n, F.lit(1000).cast("bigint")))
    ok = (F.size(f) >= 2) & matches(raw, INTEGER_FIELD) & n.isNotNull() & ms.isNotNull()
    return df.select(
        "*",
        F.when(ok, field(f, 1)).alias("key"),
        F.when(ok, ms).alias("ts_ms"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("bad")).alias("route"),
    )


def parse_readings(df: DataFrame, line: str = "line", pattern: str = DECIMAL_EXP_FIELD) -> DataFrame:
    """Add ``sensor_id``, ``temperature`` and ``route`` to reading lines.

    Field 2 must be a plain decimal (``pattern``); NaN, Infinity, decimal
    commas and non-ASCII minus signs are bad.
    """
    f = split_fields(line)
    raw = field(f, 2)
    ok = (F.size(f) >= 2) & matches(raw, pattern)
    return df.select(
        "*",
        F.when(ok, field(f, 1)).alias("sensor_id"),
        F.when(ok, raw.try_cast("double")).alias("temperature"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("bad")).alias("route"),
    )


# --- ingest and parsing --------------------------------------------------------

def log_line_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line exactly as received with its arrival time in ms."""
    df = read_feed(spark, base_dir, "log_lines")
    return df.select("seq", "line", epoch_ms("arrival_ts").alias("arrival_ms"))


LOG_LINE_INGEST_SQL = "SELECT seq, line, floor(epoch_us(arrival_ts) / 1000)::BIGINT AS arrival_ms FROM log_lines"


def parse_tick_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tick lines parsed into keyed events; unparseable lines on 'bad'."""
    df = _feed(spark, base_dir, "ticks", "ticks_ms")
    return parse_ticks(df).select("seq", "feed", "key", "ts_ms", "route", "line")


def parse_reading_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading lines parsed with the fixed event time of 1000 ms."""
    df = _feed(spark, base_dir, "readings")
    out = parse_readings(df)
    return out.select(
        "seq",
        "sensor_id",
        "temperature",
        F.when(F.col("route") == "ok", F.lit(1000).cast("bigint")).alias("ts_ms"),
        "arrival_ms",
        "route",
    )


# --- words ---------------------------------------------------------------------------

def _tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return tokenize(_feed(spark, base_dir, "words"), "line", keep=("seq", "arrival_ms"))


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positioned tokens of the free-text lines."""
    return _tokens(spark, base_dir).select("seq", "pos", "word")


_TOKENS_SQL = """
  (SELECT seq, floor(epoch_us(arrival_ts) / 1000)::BIGINT AS arrival_ms, unnest(parts) AS word,
          generate_subscripts(parts, 1) - 1 AS pos
     FROM (SELECT seq, arrival_ts,
                  CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS parts
             FROM log_lines WHERE feed = 'words'))
"""

TOKENIZE_LINES_SQL = f"SELECT seq, pos::INTEGER AS pos, word FROM {_TOKENS_SQL}"


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per token, in (seq, pos) order: the word's count so far."""
    toks = _tokens(spark, base_dir).select("seq", "pos", "word")
    return running_count(toks, "word", "seq", ties=["pos"]).select("seq", "pos", "word", "n")


RUNNING_WORD_COUNT_SQL = f"""
SELECT seq, pos::INTEGER AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY seq, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM {_TOKENS_SQL}
"""


def window_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count per word and 5 s arrival window."""
    out = windows.window_count(_tokens(spark, base_dir), "word", "arrival_ms", 5_000)
    return out.select("word", "window_start_ms", "window_end_ms", "n")


WINDOW_WORD_COUNT_SQL = f"""
SELECT word, (arrival_ms // 5000) * 5000 AS window_start_ms, (arrival_ms // 5000) * 5000 + 5000 AS window_end_ms,
       count(*) AS n
  FROM {_TOKENS_SQL} GROUP BY ALL
"""


# --- event time over tick lines --------------------------------------------------

def _tick_events(spark: SparkSession, base_dir: str) -> DataFrame:
    df = parse_ticks(_feed(spark, base_dir, "ticks"))
    return df.where(F.col("route") == "ok").select("seq", "key", "ts_ms", "arrival_ms")


def event_window_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per key and 10 s event-time window; 5 s of disorder tolerated,
    rows behind the watermark dropped, every window flushed at the end."""
    return windows.event_window_count(_tick_events(spark, base_dir), "key", "ts_ms", 10_000, 5_000).select(
        "key", "window_start_ms", "window_end_ms", "n"
    )


_TICKS_SQL = """
  (SELECT seq, arrival_ts, parts[1] AS key, parts[2]::BIGINT * 1000 AS ts_ms
     FROM (SELECT seq, arrival_ts,
                  CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS parts
             FROM log_lines WHERE feed = 'ticks')
    WHERE len(parts) >= 2 AND regexp_full_match(parts[2], '-?[0-9]+')
      AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL)
"""

EVENT_WINDOW_COUNT_SQL = f"""
WITH m AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5001 AS w,
                  (ts_ms // 10000) * 10000 AS ws
             FROM {_TICKS_SQL})
SELECT key, ws AS window_start_ms, ws + 10000 AS window_end_ms, count(*) AS n
  FROM m WHERE w IS NULL OR w < ws + 10000 - 1 GROUP BY key, ws
"""


def periodic_window_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """As event_window_count, but lateness is judged once per arrival
    minute: a row only sees the watermark of earlier minutes."""
    ev = _tick_events(spark, base_dir).withColumn(
        "tick", F.floor(F.col("arrival_ms") / F.lit(60_000)).cast("long")
    )
    return lateness.periodic_window_count(ev, "key", "ts_ms", "tick", 10_000, 5_000).select(
        "key", "window_start_ms", "window_end_ms", "n"
    )


PERIODIC_WINDOW_COUNT_SQL = f"""
WITH e AS (SELECT *, floor(epoch_us(arrival_ts) / 1000)::BIGINT // 60000 AS tick, (ts_ms // 10000) * 10000 AS ws FROM {_TICKS_SQL}),
     t AS (SELECT tick, max(max(ts_ms)) OVER (ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5001 AS w
             FROM e GROUP BY tick)
SELECT key, ws AS window_start_ms, ws + 10000 AS window_end_ms, count(*) AS n
  FROM e JOIN t USING (tick) WHERE t.w IS NULL OR t.w < ws + 10000 - 1 GROUP BY key, ws
"""


def rising_alerts_from_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rising-temperature alerts straight from 'sensor_id temperature' lines
    (3 s of arrival time); unparseable lines are skipped."""
    df = parse_readings(_feed(spark, base_dir, "readings")).where(F.col("route") == "ok")
    df = df.select("seq", "sensor_id", "temperature", "arrival_ms")
    return alerts.rising_value_alerts(df, "sensor_id", "temperature", "arrival_ms", hold_ms=3_000).select(
        "sensor_id", "armed_seq", "armed_ms", "alert_ms"
    )
