"""Jobs over the sensor reading feed (and the gate commands).

Each job takes ``(spark, base_dir)``, reads the stored feeds under
``base_dir`` and returns a DataFrame.  Unless a job says otherwise, a
reading is usable when its id, time and temperature are present and the
temperature is not NaN; rows sharing a ``seq`` are replays of one message
and count once, while resent copies (new ``seq``) count again.  Times are
epoch milliseconds rounded down.

Reference SQL (DuckDB dialect, over views named after the feeds) sits next
to the jobs whose result it states; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.reuse import reuse
from tidemark.functions.scan import order_profile, running_scan
from tidemark.functions.timecols import epoch_ms, window_start
import tidemark._shipping as _shipping
from tidemark.operators import alerts, gate, lateness, refresh, windows
from tidemark.sources.tables import clean_readings, read_feed, readings
from tidemark.streaming.sinks import new_run_dir

HOT_SENSOR = "tmp-00000042"

# Shared DuckDB fragment: valid readings, one row per seq.
_VALID = """
  (SELECT DISTINCT ON (seq) sensor_id, ts, temperature, arrival_ts, seq,
          floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms, floor(epoch_us(arrival_ts) / 1000)::BIGINT AS arrival_ms
     FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL
      AND NOT isnan(temperature))
"""


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings(spark, base_dir)


def _valid_with_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid readings before de-duplication (for jobs that fold replays
    into their own shuffle)."""
    return clean_readings(read_feed(spark, base_dir, "sensor_readings"), dedupe=False)


# --- projections and filters -------------------------------------------------

def reading_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored reading projected to its sensor id (nulls included)."""
    return read_feed(spark, base_dir, "sensor_readings").select("sensor_id")


READING_IDS_SQL = "SELECT sensor_id FROM sensor_readings"


def hot_sensor_positive_filter(spark: SparkSession, base_dir: str, sensor: str = HOT_SENSOR) -> DataFrame:
    """Readings of one named sensor above zero; all stored copies kept."""
    df = read_feed(spark, base_dir, "sensor_readings")
    t = F.col("temperature")
    return df.where((F.col("sensor_id") == F.lit(sensor)) & (t > 0) & ~F.isnan(t))


HOT_SENSOR_POSITIVE_FILTER_SQL = f"""
SELECT * FROM sensor_readings
 WHERE sensor_id = '{HOT_SENSOR}' AND temperature > 0 AND NOT isnan(temperature)
"""


def freezing_alarm_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid reading on 'main', readings below 0 also on 'alarm'."""
    df = _valid(spark, base_dir)
    return alerts.threshold_split(df, "temperature", 0.0).select(
        "seq", "sensor_id", "ts_ms", "temperature", "route"
    )


FREEZING_ALARM_SPLIT_SQL = f"""
SELECT seq, sensor_id, ts_ms, temperature, 'main' AS route FROM {_VALID}
UNION ALL
SELECT seq, sensor_id, ts_ms, temperature, 'alarm' AS route FROM {_VALID} WHERE temperature < 0
"""


# --- running and windowed aggregates -------------------------------------------

def running_min_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading: its sensor's lowest temperature so far in seq order and
    the event time of the sensor's first reading."""
    from tidemark.operators.running import running_min

    df = _valid_with_copies(spark, base_dir)
    return running_min(df, "sensor_id", "temperature", "ts_ms", distinct_on=["seq"]).select(
        "seq", "sensor_id", "first_ts_ms", "min_temperature"
    )


RUNNING_MIN_TEMPERATURE_SQL = f"""
SELECT seq, sensor_id,
       first_value(ts_ms) OVER (PARTITION BY sensor_id ORDER BY seq) AS first_ts_ms,
       min(temperature) OVER (PARTITION BY sensor_id ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_temperature
  FROM {_VALID}
"""


def window_avg_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean temperature per sensor and 10 s arrival window."""
    out = windows.window_avg(_valid(spark, base_dir), "sensor_id", "arrival_ms", "temperature", 10_000)
    return out.select("sensor_id", "window_start_ms", "avg_temperature")


WINDOW_AVG_TEMPERATURE_SQL = f"""
SELECT sensor_id, (arrival_ms // 10000) * 10000 AS window_start_ms, avg(temperature) AS avg_temperature
  FROM {_VALID} GROUP BY ALL
"""


def window_avg_with_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean temperature per sensor and 20 s arrival window, with bounds."""
    out = windows.window_avg(_valid(spark, base_dir), "sensor_id", "arrival_ms", "temperature", 20_000)
    return out.select("sensor_id", "avg_temperature", "window_start_ms", "window_end_ms")


WINDOW_AVG_WITH_BOUNDS_SQL = f"""
SELECT sensor_id, avg(temperature) AS avg_temperature,
       (arrival_ms // 20000) * 20000 AS window_start_ms, (arrival_ms // 20000) * 20000 + 20000 AS window_end_ms
  FROM {_VALID} GROUP BY sensor_id, window_start_ms, window_end_ms
"""


def window_min_max_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest and highest temperature per sensor and 10 s arrival window.

    Replays cannot change a minimum or maximum, so no de-duplication
    shuffle is needed: the partial aggregate absorbs them."""
    df = _valid_with_copies(spark, base_dir)
    out = windows.window_min_max(df, "sensor_id", "arrival_ms", "temperature", 10_000)
    return out.select("sensor_id", "min_temperature", "max_temperature", "window_start_ms", "window_end_ms")


WINDOW_MIN_MAX_TEMPERATURE_SQL = f"""
SELECT sensor_id, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       (arrival_ms // 10000) * 10000 AS window_start_ms, (arrival_ms // 10000) * 10000 + 10000 AS window_end_ms
  FROM {_VALID} GROUP BY sensor_id, window_start_ms, window_end_ms
"""


def window_coldest_reading(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole coldest reading per sensor and 30 s arrival window; a tie
    goes to the smallest seq.  Replays are identical rows, so they need no
    de-duplication for an arg-min."""
    df = _valid_with_copies(spark, base_dir)
    return windows.window_min_row(
        df, "sensor_id", "arrival_ms", 30_000, "temperature", "seq", ["seq", "ts_ms", "temperature", "arrival_ms"]
    )


WINDOW_COLDEST_READING_SQL = f"""
SELECT sensor_id, window_start_ms, window_start_ms + 30000 AS window_end_ms,
       arg_min(seq, (temperature, seq)) AS seq, arg_min(ts_ms, (temperature, seq)) AS ts_ms,
       min(temperature) AS temperature, arg_min(arrival_ms, (temperature, seq)) AS arrival_ms
  FROM (SELECT *, (arrival_ms // 30000) * 30000 AS window_start_ms FROM {_VALID})
 GROUP BY sensor_id, window_start_ms
"""


def sensor_window_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, min, max and mean per sensor and 10 s event-time window."""
    out = windows.tumbling_aggregate(
        _valid(spark, base_dir),
        "sensor_id",
        "ts_ms",
        10_000,
        [
            F.count(F.lit(1)).alias("n"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.avg("temperature").alias("avg_temperature"),
        ],
    )
    return out.select(
        "sensor_id", "window_start_ms", "window_end_ms", "n", "min_temperature", "max_temperature", "avg_temperature"
    )


SENSOR_WINDOW_SUMMARY_SQL = f"""
SELECT sensor_id, (ts_ms // 10000) * 10000 AS window_start_ms, (ts_ms // 10000) * 10000 + 10000 AS window_end_ms,
       count(*) AS n, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS avg_temperature
  FROM {_VALID} GROUP BY sensor_id, window_start_ms, window_end_ms
"""


def dedupe_resent_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct reading (id, event time, temperature) with its
    first seq, that seq's arrival and the number of seqs carrying it."""
    # Replays (same seq) are identical rows: they cannot change the first
    # seq, and counting distinct seqs absorbs them, so the only shuffle is
    # the one on the reading itself.
    df = _valid_with_copies(spark, base_dir)
    first = F.min(F.struct("seq", "arrival_ms"))
    return df.groupBy("sensor_id", "ts_ms", "temperature").agg(
        first.alias("_first"), F.count_distinct("seq").alias("copies")
    ).select(
        "sensor_id",
        "ts_ms",
        "temperature",
        F.col("_first.seq").alias("first_seq"),
        F.col("_first.arrival_ms").alias("first_arrival_ms"),
        "copies",
    )


DEDUPE_RESENT_READINGS_SQL = f"""
SELECT sensor_id, ts_ms, temperature, min(seq) AS first_seq, arg_min(arrival_ms, seq) AS first_arrival_ms,
       count(*) AS copies
  FROM {_VALID} GROUP BY sensor_id, ts_ms, temperature
"""


# --- follow-ups, watermarks and late data ------------------------------------------

def arrival_time_followups(spark: SparkSession, base_dir: str) -> DataFrame:
    """A follow-up per sensor 10 s after each arrival, equal ones merged."""
    return lateness.arrival_time_followups(_valid_with_copies(spark, base_dir), "sensor_id", "arrival_ms", 10_000)


ARRIVAL_TIME_FOLLOWUPS_SQL = f"""
SELECT DISTINCT sensor_id, arrival_ms + 10000 AS due_ms FROM {_VALID}
"""

# W as each row met it, for the reference SQL of the watermark jobs.
_WM = f"""
  (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
     FROM {_VALID})
"""


def event_time_followups(spark: SparkSession, base_dir: str) -> DataFrame:
    """A follow-up per sensor 10 s past the watermark each reading met."""
    df = _valid_with_copies(spark, base_dir).select("sensor_id", "ts_ms", "seq")
    from tidemark.functions.scan import with_watermark_ms

    marked = with_watermark_ms(df, "ts_ms", 0, distinct_on=["seq"])
    return (
        marked.where(F.col("watermark_ms").isNotNull())
        .select("sensor_id", (F.col("watermark_ms") + F.lit(10_000)).alias("due_ms"))
        .distinct()
    )


EVENT_TIME_FOLLOWUPS_SQL = f"""
SELECT DISTINCT sensor_id, prev_max - 1 + 10000 AS due_ms FROM {_WM} WHERE prev_max IS NOT NULL
"""


def watermark_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading: the watermark (5 s disorder bound) it met and its lag."""
    df = _valid_with_copies(spark, base_dir).select("seq", "sensor_id", "ts_ms")
    from tidemark.functions.scan import with_watermark_ms

    marked = with_watermark_ms(df, "ts_ms", 5_000, distinct_on=["seq"])
    return marked.select(
        "seq", "sensor_id", "ts_ms", "watermark_ms", (F.col("watermark_ms") - F.col("ts_ms")).alias("lateness_ms")
    )


WATERMARK_AUDIT_SQL = f"""
SELECT seq, sensor_id, ts_ms, prev_max - 5001 AS watermark_ms, prev_max - 5001 - ts_ms AS lateness_ms FROM {_WM}
"""


def late_row_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings behind the feed watermark go to 'late', the rest to 'main'."""
    df = _valid_with_copies(spark, base_dir).select("seq", "sensor_id", "ts_ms")
    from tidemark.functions.scan import with_watermark_ms

    marked = with_watermark_ms(df, "ts_ms", 0, distinct_on=["seq"])
    late = F.col("watermark_ms").isNotNull() & (F.col("ts_ms") < F.col("watermark_ms"))
    return marked.select(
        "seq", "sensor_id", "ts_ms", "watermark_ms", F.when(late, "late").otherwise("main").alias("route")
    )


LATE_ROW_SPLIT_SQL = f"""
SELECT seq, sensor_id, ts_ms, prev_max - 1 AS watermark_ms,
       CASE WHEN prev_max IS NOT NULL AND ts_ms < prev_max - 1 THEN 'late' ELSE 'main' END AS route
  FROM {_WM}
"""


def late_window_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """On-time counts per sensor and 10 s event window, late readings aside."""
    df = _valid_with_copies(spark, base_dir).select("seq", "sensor_id", "ts_ms")
    return lateness.late_window_split(df, "sensor_id", "ts_ms", 10_000, 0, distinct_on=["seq"]).select(
        "route", "sensor_id", "window_start_ms", "window_end_ms", "n", "seq", "ts_ms"
    )


LATE_WINDOW_SPLIT_SQL = f"""
WITH m AS (SELECT *, (ts_ms // 10000) * 10000 AS ws, prev_max - 1 AS w FROM {_WM}),
     c AS (SELECT *, (w IS NOT NULL AND w >= ws + 10000 - 1) AS is_late FROM m)
SELECT 'count' AS route, sensor_id, ws AS window_start_ms, ws + 10000 AS window_end_ms, count(*) AS n,
       NULL::BIGINT AS seq, NULL::BIGINT AS ts_ms
  FROM c WHERE NOT is_late GROUP BY sensor_id, ws
UNION ALL
SELECT 'late', sensor_id, ws, ws + 10000, NULL, seq, ts_ms FROM c WHERE is_late
"""

_CLASSES_5S = f"""
  (SELECT *, (ts_ms // 5000) * 5000 AS ws,
          CASE WHEN prev_max IS NULL OR prev_max - 5001 < (ts_ms // 5000) * 5000 + 4999 THEN 'on_time'
               WHEN prev_max - 5001 >= (ts_ms // 5000) * 5000 + 4999 + 5000 THEN 'dropped'
               ELSE 'late_accepted' END AS cls
     FROM {_WM})
"""


def allowed_lateness_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """First count per sensor and 5 s window, then one correction per late
    reading within 5 s of allowed lateness (5 s disorder bound)."""
    df = _valid_with_copies(spark, base_dir).select("seq", "sensor_id", "ts_ms")
    return lateness.allowed_lateness_updates(
        df, "sensor_id", "ts_ms", 5_000, 5_000, 5_000, distinct_on=["seq"]
    ).select(
        "sensor_id", "window_start_ms", "window_end_ms", "n", "kind", "trigger_seq"
    )


ALLOWED_LATENESS_UPDATES_SQL = f"""
WITH c AS {_CLASSES_5S},
     ot AS (SELECT sensor_id, ws, count(*) AS n FROM c WHERE cls = 'on_time' GROUP BY ALL),
     la AS (SELECT sensor_id, ws, seq,
                   count(*) OVER (PARTITION BY sensor_id, ws ORDER BY seq) AS k FROM c WHERE cls = 'late_accepted')
SELECT sensor_id, ws AS window_start_ms, ws + 5000 AS window_end_ms, n, 'first' AS kind, NULL::BIGINT AS trigger_seq
  FROM ot
UNION ALL
SELECT la.sensor_id, la.ws, la.ws + 5000, coalesce(ot.n, 0) + la.k,
       CASE WHEN ot.n IS NULL AND la.k = 1 THEN 'first' ELSE 'update' END, la.seq
  FROM la LEFT JOIN ot USING (sensor_id, ws)
"""


def late_data_accounting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and 5 s window: on-time, late-accepted and dropped counts."""
    df = _valid_with_copies(spark, base_dir).select("seq", "sensor_id", "ts_ms")
    return lateness.late_data_accounting(df, "sensor_id", "ts_ms", 5_000, 5_000, 5_000, distinct_on=["seq"])


LATE_DATA_ACCOUNTING_SQL = f"""
SELECT sensor_id, ws AS window_start_ms,
       count(*) FILTER (WHERE cls = 'on_time') AS on_time,
       count(*) FILTER (WHERE cls = 'late_accepted') AS late_accepted,
       count(*) FILTER (WHERE cls = 'dropped') AS dropped
  FROM {_CLASSES_5S} GROUP BY sensor_id, ws
"""


def lateness_profile_by_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor: readings, readings behind the feed watermark, the worst
    lag behind it and the worst arrival delay."""
    df = _valid_with_copies(spark, base_dir).select("seq", "sensor_id", "ts_ms", "arrival_ms")
    return lateness.lateness_profile(df, "sensor_id", distinct_on=["seq"])


LATENESS_PROFILE_BY_SENSOR_SQL = f"""
SELECT sensor_id, count(*) AS readings,
       count(*) FILTER (WHERE prev_max IS NOT NULL AND ts_ms < prev_max - 1) AS late_readings,
       max(prev_max - 1 - ts_ms) FILTER (WHERE prev_max IS NOT NULL AND ts_ms < prev_max - 1) AS max_lag_ms,
       max(arrival_ms - ts_ms) AS max_arrival_delay_ms
  FROM {_WM} GROUP BY sensor_id
"""


def watermark_delay_sizing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantiles of how far readings trail the running maximum event time."""
    df = _valid_with_copies(spark, base_dir).select("seq", "ts_ms")
    return lateness.disorder_quantiles(df, "ts_ms", distinct_on=["seq"])


# --- alerts and the gate -------------------------------------------------------------

def rising_temperature_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert when a sensor's temperature rise holds for 3 s of arrival time."""
    df = _valid_with_copies(spark, base_dir).select("seq", "sensor_id", "temperature", "arrival_ms")
    return alerts.rising_value_alerts(
        df, "sensor_id", "temperature", "arrival_ms", hold_ms=3_000, distinct_on=["seq"]
    ).select(
        "sensor_id", "armed_seq", "armed_ms", "alert_ms"
    )


def sensor_alert_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Freezing alarms and rising-temperature alerts in one alert table."""
    df = _valid(spark, base_dir)
    freezing = df.where(F.col("temperature") < 0).select(
        F.lit("freezing").alias("kind"),
        "sensor_id",
        F.col("seq").alias("ref_seq"),
        F.col("ts_ms").alias("at_ms"),
        "temperature",
    )
    # The alerts go over these rows more than once; replays are dropped only once.
    arrivals = reuse(df.select("seq", "sensor_id", "temperature", "arrival_ms"))
    rising = alerts.rising_value_alerts(
        arrivals, "sensor_id", "temperature", "arrival_ms", hold_ms=3_000
    ).select(
        F.lit("rising").alias("kind"),
        "sensor_id",
        F.col("armed_seq").alias("ref_seq"),
        F.col("alert_ms").alias("at_ms"),
        F.col("armed_value").alias("temperature"),
    )
    return freezing.unionByName(rising)


def _commands(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed(spark, base_dir, "gate_commands").withColumn("arrival_ms", epoch_ms("arrival_ts"))


def control_gate_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings that arrive while a timed command holds their gate open."""
    data = _valid_with_copies(spark, base_dir).select("seq", "sensor_id", "ts_ms", "temperature", "arrival_ms")
    return gate.control_gate(
        data, _commands(spark, base_dir), "sensor_id", "arrival_ms", "arrival_ms", "duration_ms", dedupe_data=True
    )


def gated_window_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean temperature per sensor and 10 s arrival window over the readings
    that passed their sensor's gate."""
    passed = control_gate_readings(spark, base_dir)
    out = windows.tumbling_aggregate(
        passed,
        "sensor_id",
        "arrival_ms",
        10_000,
        [F.count(F.lit(1)).alias("n"), F.avg("temperature").alias("avg_temperature")],
    )
    return out.select("sensor_id", "window_start_ms", "n", "avg_temperature")


def co_map_readings_commands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings and gate commands mapped to one row type, never joined."""
    from tidemark.operators.transforms import co_map

    r = read_feed(spark, base_dir, "sensor_readings")
    c = read_feed(spark, base_dir, "gate_commands")
    return co_map(
        r,
        c,
        {
            "sensor_id": F.col("sensor_id"),
            "value": F.col("temperature"),
            "arrival_ms": epoch_ms("arrival_ts"),
            "seq": F.col("seq"),
        },
        {
            "sensor_id": F.col("sensor_id"),
            "value": F.col("duration_ms").cast("double"),
            "arrival_ms": epoch_ms("arrival_ts"),
            "seq": F.col("seq"),
        },
        sides=("reading", "command"),
    ).select("side", "sensor_id", "value", "arrival_ms", "seq")


CO_MAP_READINGS_COMMANDS_SQL = """
SELECT 'reading' AS side, sensor_id, temperature AS value, floor(epoch_us(arrival_ts) / 1000)::BIGINT AS arrival_ms, seq FROM sensor_readings
UNION ALL
SELECT 'command', sensor_id, duration_ms::DOUBLE, floor(epoch_us(arrival_ts) / 1000)::BIGINT, seq FROM gate_commands
"""


def early_firing_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running counts of each open 10 s event window whenever the watermark
    passes a whole second, then one final count per window."""
    from tidemark.operators.early import early_firing_counts as _early

    df = _valid_with_copies(spark, base_dir).select("sensor_id", "ts_ms", "seq")
    return _early(df, "sensor_id", size_ms=10_000, step_ms=1_000, distinct_on=["seq"]).select(
        "sensor_id", "window_start_ms", "window_end_ms", "n", "kind", "at_seq"
    )


# --- caller logic ------------------------------------------------------------------------

def _warm_hot_sensor(sensor_id, ts, temperature):
    """Example flat-map logic: yield the reading of the hot sensor when warm."""
    if sensor_id == HOT_SENSOR and temperature is not None and temperature > 0:
        yield sensor_id, ts, temperature


def flat_map_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Caller logic yielding zero or more rows per stored reading; here the
    example that yields warm readings of the hot sensor."""
    from tidemark.operators.custom import flat_map_rows

    df = read_feed(spark, base_dir, "sensor_readings").select("sensor_id", "ts", "temperature")
    return flat_map_rows(df, _warm_hot_sensor, "sensor_id string, ts timestamp, temperature double")


FLAT_MAP_READINGS_SQL = f"""
SELECT sensor_id, ts, temperature FROM sensor_readings
 WHERE sensor_id = '{HOT_SENSOR}' AND temperature > 0 AND NOT isnan(temperature)
"""


def _open_normalizer():
    """Per-task setup: stands for opening a connection; here it compiles the
    id pattern once per task."""
    import re

    return {"pattern": re.compile(r"^tmp-[0-9]{8}$"), "rows": 0}


def _close_normalizer(resource) -> None:
    resource["pattern"] = None


def _normalize_ids(pdf, resource):
    import pandas as pd

    norm = pdf["sensor_id"].astype("string").str.strip().str.lower()
    resource["rows"] += len(pdf)
    ok = norm.fillna("").map(lambda s: bool(resource["pattern"].match(s)))
    return pd.DataFrame(
        {
            "seq": pdf["seq"],
            "sensor_id": pdf["sensor_id"],
            "normalized_id": norm.where(ok, None),
            "changed": (norm != pdf["sensor_id"]).fillna(False) & ok,
        }
    )


def partition_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Caller logic over each task's rows with setup and teardown: sensor ids
    normalised (trimmed, lower-cased, checked against the id pattern)."""
    from tidemark.operators.custom import partition_transform as _pt

    df = read_feed(spark, base_dir, "sensor_readings").select("seq", "sensor_id")
    return _pt(
        df,
        _normalize_ids,
        "seq bigint, sensor_id string, normalized_id string, changed boolean",
        setup=_open_normalizer,
        teardown=_close_normalizer,
    )


def window_aggregate_custom(spark: SparkSession, base_dir: str) -> DataFrame:
    """Caller-defined mergeable accumulators per sensor and 10 s arrival
    window (sum, count, min, max) and a finisher that sees the bounds."""
    df = _valid(spark, base_dir)
    return windows.window_aggregate(
        df,
        "sensor_id",
        "arrival_ms",
        10_000,
        accumulators={
            "s": F.sum("temperature"),
            "c": F.count(F.lit(1)),
            "lo": F.min("temperature"),
            "hi": F.max("temperature"),
        },
        finish={
            "n": F.col("c"),
            "avg_temperature": F.col("s") / F.col("c"),
            "spread": F.col("hi") - F.col("lo"),
            "readings_per_second": F.col("c") * F.lit(1000.0) / (F.col("window_end_ms") - F.col("window_start_ms")),
        },
    )


def _window_profiles(rows):
    """The same profile for a batch of complete windows at once."""
    keys = ["sensor_id", "window_start_ms", "window_end_ms"]
    g = rows.groupby(keys, sort=False)
    out = g.agg(
        n=("seq", "size"), median_temperature=("temperature", "median"), first_seq=("seq", "min")
    ).reset_index()
    return out[[*keys, "n", "median_temperature", "first_seq"]]


def window_apply_custom(spark: SparkSession, base_dir: str) -> DataFrame:
    """Caller logic over all rows of each sensor's 20 s arrival window: the
    median temperature, which no mergeable accumulator gives exactly.  The
    logic runs vectorised over batches of complete windows."""
    from tidemark.operators.custom import window_apply

    df = _valid(spark, base_dir).select("sensor_id", "seq", "temperature", "arrival_ms")
    return window_apply(
        df,
        "sensor_id",
        "arrival_ms",
        20_000,
        _window_profiles,
        "sensor_id string, window_start_ms bigint, window_end_ms bigint, n bigint, "
        "median_temperature double, first_seq bigint",
        vectorized=True,
    )


WINDOW_APPLY_CUSTOM_SQL = f"""
SELECT sensor_id, (arrival_ms // 20000) * 20000 AS window_start_ms, (arrival_ms // 20000) * 20000 + 20000 AS window_end_ms,
       count(*) AS n, median(temperature) AS median_temperature, min(seq) AS first_seq
  FROM {_VALID} GROUP BY ALL
"""


# --- feed quality ----------------------------------------------------------------------------

# Bounds of a plausible reading; values outside come from broken probes.
PLAUSIBLE_MIN_C = -80.0
PLAUSIBLE_MAX_C = 80.0
# Event times before this instant (2000-01-01T00:00:00Z) come from a reset clock.
RESET_CLOCK_BEFORE_MS = 946_684_800_000
LATE_ARRIVAL_MS = 5_000


def sensor_feed_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored sensor id: stored rows, exact replays, invalid messages,
    resent copies, reset clocks, implausible values, late arrivals, and
    whether the id is a case/space variant of a canonical id.

    Counts after the first two are over distinct messages (one per seq).
    Ingest teams use it to size quarantine, de-duplication and watermark
    delays per source.
    """
    raw = read_feed(spark, base_dir, "sensor_readings")
    per_seq = raw.groupBy("sensor_id", "seq").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("ts").alias("ts"),
        F.first("temperature").alias("temperature"),
        F.first("arrival_ts").alias("arrival_ts"),
    )
    t = F.col("temperature")
    ts_ms, arr_ms = epoch_ms("ts"), epoch_ms("arrival_ts")
    ok = F.col("ts").isNotNull() & t.isNotNull() & ~F.isnan(t)
    reading = F.when(ok, F.struct(ts_ms.alias("t"), t.alias("v")))
    return per_seq.groupBy("sensor_id").agg(
        F.sum("_copies").alias("rows"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("replays"),
        F.count(F.when(~ok, 1)).alias("invalid"),
        (F.count(F.when(ok, 1)) - F.count_distinct(reading)).alias("resent"),
        F.count(F.when(ok & (ts_ms < F.lit(RESET_CLOCK_BEFORE_MS)), 1)).alias("reset_clock"),
        F.count(F.when(ok & ((t < PLAUSIBLE_MIN_C) | (t > PLAUSIBLE_MAX_C)), 1)).alias("implausible"),
        F.count(F.when(ok & (arr_ms - ts_ms > F.lit(LATE_ARRIVAL_MS)), 1)).alias("late_arrivals"),
    ).withColumn(
        "id_variant", F.coalesce(F.col("sensor_id") != F.lower(F.trim(F.col("sensor_id"))), F.lit(False))
    )


SENSOR_FEED_QUALITY_SQL = f"""
WITH s AS (SELECT sensor_id, seq, count(*) AS copies, any_value(ts) AS ts, any_value(temperature) AS temperature,
                  any_value(arrival_ts) AS arrival_ts
             FROM sensor_readings GROUP BY sensor_id, seq),
     m AS (SELECT *, ts IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature) AS ok,
                  floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms, floor(epoch_us(arrival_ts) / 1000)::BIGINT AS arr_ms
             FROM s)
SELECT sensor_id, sum(copies)::BIGINT AS rows, (sum(copies) - count(*))::BIGINT AS replays,
       count(*) FILTER (WHERE NOT ok) AS invalid,
       count(*) FILTER (WHERE ok) - count(DISTINCT CASE WHEN ok THEN (ts_ms, temperature) END) AS resent,
       count(*) FILTER (WHERE ok AND ts_ms < {RESET_CLOCK_BEFORE_MS}) AS reset_clock,
       count(*) FILTER (WHERE ok AND (temperature < {PLAUSIBLE_MIN_C} OR temperature > {PLAUSIBLE_MAX_C})) AS implausible,
       count(*) FILTER (WHERE ok AND arr_ms - ts_ms > {LATE_ARRIVAL_MS}) AS late_arrivals,
       coalesce(sensor_id <> lower(trim(sensor_id)), false) AS id_variant
  FROM m GROUP BY sensor_id
"""


def sensor_outage_report(spark: SparkSession, base_dir: str, silent_ms: int = 10_000) -> DataFrame:
    """Every silence of a sensor of more than 10 s of arrival time, with the
    reading that ended it; open silences count up to the feed's last arrival."""
    df = _valid_with_copies(spark, base_dir).select("sensor_id", "seq", "arrival_ms", "ts_ms")
    latest = df.agg(F.max("arrival_ms")).first()[0]
    nxt = running_scan(
        df, order="seq", keys=["sensor_id"], aggs=[("nxt", "min", F.struct("seq", "arrival_ms", "ts_ms"))],
        inclusive=False, descending=True, distinct_on=["seq"],
    )
    until = F.coalesce(F.col("nxt.arrival_ms"), F.lit(latest))
    return nxt.where(until - F.col("arrival_ms") > silent_ms).select(
        "sensor_id",
        F.col("seq").alias("last_seq"),
        F.col("arrival_ms").alias("silent_from_ms"),
        F.col("nxt.seq").alias("resumed_seq"),
        F.col("nxt.arrival_ms").alias("resumed_ms"),
        F.col("nxt.ts_ms").alias("resumed_ts_ms"),
    )


SENSOR_OUTAGE_REPORT_SQL = f"""
WITH r AS (SELECT *, lead(seq) OVER w AS nseq, lead(arrival_ms) OVER w AS nms, lead(ts_ms) OVER w AS nts,
                  max(arrival_ms) OVER () AS latest
             FROM {_VALID} WINDOW w AS (PARTITION BY sensor_id ORDER BY seq))
SELECT sensor_id, seq AS last_seq, arrival_ms AS silent_from_ms, nseq AS resumed_seq, nms AS resumed_ms, nts AS resumed_ts_ms
  FROM r WHERE coalesce(nms, latest) - arrival_ms > 10000
"""


def sensor_gate_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per gate command: the readings it let through and how long the gate it
    opened stayed open."""
    commands = read_feed(spark, base_dir, "gate_commands").withColumn("command_ms", epoch_ms("arrival_ts"))
    out = gate.gate_audit(
        _valid_with_copies(spark, base_dir), commands, "sensor_id", "arrival_ms", "command_ms", "duration_ms"
    )
    return out.select(
        F.col("seq").alias("command_seq"), "sensor_id", "command_ms", "duration_ms", F.col("n").alias("readings"), "open_ms"
    )


def hourly_window_refresh(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Load the readings hour by hour of arrival into a stored table of 10 s
    event-time windows; late readings correct windows stored before.

    With the ``table`` of an earlier run, its last load is repeated and the
    later ones follow; without one the table is built in a new folder.
    """
    rows = _valid_with_copies(spark, base_dir)
    hour = 3_600_000
    hours = [h for (h,) in rows.select(window_start("arrival_ms", hour).alias("h")).distinct().orderBy("h").collect()]
    done = refresh.last_load(spark, table) if table else None
    table = table or new_run_dir(spark, "temperature-windows")
    for h in hours:
        if done is None or h >= done:
            load = rows.where((F.col("arrival_ts") >= F.timestamp_millis(F.lit(h))) & (F.col("arrival_ts") < F.timestamp_millis(F.lit(h + hour))))
            refresh.write_load(load.dropDuplicates(["seq"]), table, h, "sensor_id", "ts_ms", "temperature", 10_000)
    return refresh.current_windows(spark, table, "sensor_id").select(
        "sensor_id", "window_start_ms", "n", F.col("low").alias("min_temperature"), F.col("high").alias("max_temperature"),
        F.col("mean").alias("avg_temperature"), "loads", "first_load_ms", "last_load_ms",
    )


HOURLY_WINDOW_REFRESH_SQL = f"""
SELECT sensor_id, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS window_start_ms, count(*) AS n,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(temperature) AS avg_temperature,
       count(DISTINCT arrival_ms // 3600000) AS loads, min(arrival_ms // 3600000) * 3600000 AS first_load_ms,
       max(arrival_ms // 3600000) * 3600000 AS last_load_ms
  FROM {_VALID} GROUP BY ALL
"""


#: Readings before 1970-01-02 come from a clock that was reset.
FIRST_REAL_MS = 86_400_000


def freezing_period_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every period a sensor spent below zero, in event time, from its first
    freezing reading to the reading that ended it.

    A period is named by the last reading before it that did not freeze.  A
    running scan tells that name to its readings and to the one that ends it,
    so a period of any length is only ever aggregated.
    """
    df = _valid_with_copies(spark, base_dir).where(F.col("ts_ms") >= FIRST_REAL_MS)
    freezing = F.col("temperature") < 0
    at = F.struct("ts_ms", "seq")
    named = running_scan(
        df.select("sensor_id", "ts_ms", "temperature", "seq"), order="ts_ms", ties=["seq"], keys=["sensor_id"],
        aggs=[("warm", "max", F.when(~freezing, at)), ("before", "prev", F.col("temperature"))], inclusive=False,
        distinct_on=["ts_ms", "temperature"], profile=order_profile(df, "ts_ms"), bucket="part",
    )
    # Most readings neither freeze nor end a period.
    periods = named.where(freezing | (F.col("before") < 0)).groupBy("sensor_id", "warm").agg(
        F.min(F.when(freezing, at)).alias("first"),
        F.max(F.when(freezing, F.col("ts_ms"))).alias("last_ms"),
        F.min(F.when(~freezing, F.col("ts_ms"))).alias("thawed_ms"),
        F.count(F.when(freezing, 1)).alias("readings"),
        F.min("temperature").alias("min_temperature"),
    )
    return periods.where("readings > 0").select(
        "sensor_id", F.col("first.seq").alias("first_seq"), F.col("first.ts_ms").alias("from_ms"),
        "last_ms", "thawed_ms", "readings", "min_temperature",
    )


FREEZING_PERIOD_REPORT_SQL = f"""
WITH r AS (SELECT sensor_id, ts_ms, temperature, min(seq) AS seq FROM {_VALID} WHERE ts_ms >= {FIRST_REAL_MS} GROUP BY ALL),
     o AS (SELECT *, lead(ts_ms) OVER w AS next_ms, count(*) FILTER (WHERE temperature >= 0) OVER (w ROWS UNBOUNDED PRECEDING) AS period
             FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_ms, seq))
SELECT sensor_id, arg_min(seq, (ts_ms, seq)) AS first_seq, min(ts_ms) AS from_ms, max(ts_ms) AS last_ms,
       arg_max(struct_pack(n := next_ms), (ts_ms, seq)).n AS thawed_ms, count(*) AS readings, min(temperature) AS min_temperature
  FROM o WHERE temperature < 0 GROUP BY sensor_id, period
"""
