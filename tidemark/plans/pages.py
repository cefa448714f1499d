"""Jobs over the page-action feed: click/browse joins and merged watermarks.

Clicks are rows with action exactly 'click', browses exactly 'browse'; rows
with a null user, action or time take no part.  Times are epoch
milliseconds rounded down, and nothing is dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import epoch_ms, window_start
from tidemark.operators import joins, lateness
from tidemark.sources.tables import read_feed

TEN_MINUTES_MS = 600_000


def _actions(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_feed(spark, base_dir, "page_actions")
    return df.where(
        F.col("user_id").isNotNull() & F.col("action").isNotNull() & F.col("ts").isNotNull()
    ).withColumn("ts_ms", epoch_ms("ts"))


def _clicks(spark, base_dir):
    return _actions(spark, base_dir).where(F.col("action") == "click").select(
        "user_id", F.col("seq").alias("click_seq"), F.col("ts_ms").alias("click_ms")
    )


def _browses(spark, base_dir):
    return _actions(spark, base_dir).where(F.col("action") == "browse").select(
        "user_id", F.col("seq").alias("browse_seq"), F.col("ts_ms").alias("browse_ms")
    )


_SIDES_SQL = """
  clicks AS (SELECT user_id, seq AS click_seq, floor(epoch_us(ts) / 1000)::BIGINT AS click_ms FROM page_actions
              WHERE action = 'click' AND user_id IS NOT NULL AND ts IS NOT NULL),
  browses AS (SELECT user_id, seq AS browse_seq, floor(epoch_us(ts) / 1000)::BIGINT AS browse_ms FROM page_actions
               WHERE action = 'browse' AND user_id IS NOT NULL AND ts IS NOT NULL)
"""


def click_browse_interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click with every browse of its user in the 10 minutes up to and
    including the click (both bounds inclusive)."""
    pairs = joins.interval_join(
        _clicks(spark, base_dir), _browses(spark, base_dir), "user_id", "click_ms", "browse_ms", -TEN_MINUTES_MS, 0
    )
    return pairs.select("user_id", "click_seq", "click_ms", "browse_seq", "browse_ms")


CLICK_BROWSE_INTERVAL_JOIN_SQL = f"""
WITH {_SIDES_SQL}
SELECT c.user_id, click_seq, click_ms, browse_seq, browse_ms
  FROM clicks c JOIN browses b ON c.user_id = b.user_id
   AND b.browse_ms BETWEEN c.click_ms - 600000 AND c.click_ms
"""


def click_browse_window_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click/browse pair of a user inside the same 10 s window."""
    pairs = joins.window_join(
        _clicks(spark, base_dir), _browses(spark, base_dir), "user_id", "click_ms", "browse_ms", 10_000
    )
    return pairs.select("user_id", "window_start_ms", "click_seq", "click_ms", "browse_seq", "browse_ms")


CLICK_BROWSE_WINDOW_JOIN_SQL = f"""
WITH {_SIDES_SQL}
SELECT c.user_id, (click_ms // 10000) * 10000 AS window_start_ms, click_seq, click_ms, browse_seq, browse_ms
  FROM clicks c JOIN browses b ON c.user_id = b.user_id AND click_ms // 10000 = browse_ms // 10000
"""


def click_to_browse_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per click hour: clicks, clicks preceded by a browse of the same user
    within 10 minutes, and their share."""
    clicks = _clicks(spark, base_dir).withColumn("hour_start_ms", window_start("click_ms", 3_600_000))
    matched = joins.interval_semi_join(
        clicks, _browses(spark, base_dir), "user_id", "click_ms", "browse_ms", -TEN_MINUTES_MS, 0, "click_seq"
    )
    # Both sides are reduced to one row per hour before they meet.
    per_hour = clicks.groupBy("hour_start_ms").agg(F.count(F.lit(1)).alias("clicks"))
    hits = matched.groupBy("hour_start_ms").agg(F.count(F.lit(1)).alias("matched_clicks"))
    return (
        per_hour.join(hits, "hour_start_ms", "left")
        .select(
            "hour_start_ms",
            "clicks",
            F.coalesce(F.col("matched_clicks"), F.lit(0)).alias("matched_clicks"),
        )
        .withColumn("match_rate", F.col("matched_clicks") / F.col("clicks"))
    )


CLICK_TO_BROWSE_CONVERSION_SQL = f"""
WITH {_SIDES_SQL},
  m AS (SELECT c.*, EXISTS (SELECT 1 FROM browses b WHERE b.user_id = c.user_id
                            AND b.browse_ms BETWEEN c.click_ms - 600000 AND c.click_ms) AS hit FROM clicks c)
SELECT (click_ms // 3600000) * 3600000 AS hour_start_ms, count(*) AS clicks,
       count(*) FILTER (WHERE hit) AS matched_clicks,
       count(*) FILTER (WHERE hit) / count(*) AS match_rate
  FROM m GROUP BY ALL
"""


def union_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click and browse feeds merged, with the merged watermark per row:
    the slower feed's watermark, null until both feeds have sent a row."""
    df = read_feed(spark, base_dir, "page_actions")
    df = df.where(F.col("action").isin("click", "browse") & F.col("ts").isNotNull()).withColumn(
        "ts_ms", epoch_ms("ts")
    )
    out = lateness.union_watermark(df.select("seq", "action", "user_id", "ts_ms"), "action", ["click", "browse"])
    return out.select("seq", "action", "user_id", "ts_ms", "watermark_ms")


UNION_WATERMARK_SQL = """
WITH r AS (SELECT seq, action, user_id, floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms FROM page_actions
            WHERE action IN ('click', 'browse') AND ts IS NOT NULL),
     m AS (SELECT *,
             max(CASE WHEN action = 'click' THEN ts_ms END)
               OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS c,
             max(CASE WHEN action = 'browse' THEN ts_ms END)
               OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS b
           FROM r)
SELECT seq, action, user_id, ts_ms,
       CASE WHEN c IS NOT NULL AND b IS NOT NULL THEN least(c, b) - 1 END AS watermark_ms
  FROM m
"""


def visit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's actions in visits, split by more than 10 minutes without one.

    Actions in the same 10 minutes of the clock can't be split, so they are
    added up first; only these sums are put in order per user.
    """
    df = read_feed(spark, base_dir, "page_actions").where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    df = df.select("user_id", "action", epoch_ms("ts").alias("ts_ms"))
    is_click = F.col("action") == "click"
    slots = df.groupBy("user_id", window_start("ts_ms", TEN_MINUTES_MS).alias("slot")).agg(
        F.min("ts_ms").alias("first_ms"),
        F.max("ts_ms").alias("last_ms"),
        F.count(F.lit(1)).alias("actions"),
        F.count(F.when(F.col("action") == "browse", 1)).alias("browses"),
        F.count(F.when(is_click, 1)).alias("clicks"),
        F.min(F.when(is_click, F.col("ts_ms"))).alias("click_ms"),
    )
    in_order = Window.partitionBy("user_id").orderBy("slot")
    before = F.lag("last_ms").over(in_order)
    starts = F.when(before.isNull() | (F.col("first_ms") - before > TEN_MINUTES_MS), F.col("first_ms"))
    visits = slots.withColumn("starts", starts).withColumn("visit_start_ms", F.max("starts").over(in_order))
    return visits.groupBy("user_id", "visit_start_ms").agg(
        F.max("last_ms").alias("visit_end_ms"),
        F.sum("actions").alias("actions"),
        F.sum("browses").alias("browses"),
        F.sum("clicks").alias("clicks"),
        F.min("click_ms").alias("first_click_ms"),
    )


VISIT_REPORT_SQL = """
WITH r AS (SELECT user_id, action, seq, floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms
             FROM page_actions WHERE user_id IS NOT NULL AND ts IS NOT NULL),
     p AS (SELECT *, coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, seq) > 600000, true) AS starts FROM r),
     v AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY user_id ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS visit FROM p)
SELECT user_id, min(ts_ms) AS visit_start_ms, max(ts_ms) AS visit_end_ms, count(*) AS actions,
       count(*) FILTER (WHERE action = 'browse') AS browses, count(*) FILTER (WHERE action = 'click') AS clicks,
       min(ts_ms) FILTER (WHERE action = 'click') AS first_click_ms
  FROM v GROUP BY user_id, visit
"""
