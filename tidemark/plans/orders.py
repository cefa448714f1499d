"""Jobs over the order-event feed: pay-or-timeout patterns and deadlines.

Rows with a null order id, type or time are ignored; rows sharing a seq
count once; ``order_type`` is compared ignoring case.  Times are epoch
milliseconds rounded down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.scan import running_scan, with_watermark_ms
from tidemark.functions.timecols import epoch_ms, window_start
from tidemark.operators.sequences import deadline_monitor, sequence_timeout
from tidemark.sources.tables import read_feed

PAY_WITHIN_MS = 5_000


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_feed(spark, base_dir, "order_events")
    df = df.where(F.col("order_id").isNotNull() & F.col("order_type").isNotNull() & F.col("ts").isNotNull())
    return df.select(
        "order_id", F.lower("order_type").alias("type"), epoch_ms("ts").alias("ts_ms"), "seq"
    )


def order_pay_timeout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per create: 'matched' when the order's next event is a pay within
    5 s, 'timeout' when nothing follows within 5 s, else no row."""
    df = _orders(spark, base_dir)
    out = sequence_timeout(
        df,
        "order_id",
        F.col("type") == "create",
        F.col("type") == "pay",
        PAY_WITHIN_MS,
        distinct_on=["seq"],
    )
    return out.select(
        "order_id", F.col("first_seq").alias("create_seq"), "start_ms", "route", "decided_ms"
    )


ORDER_PAY_TIMEOUT_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) order_id, lower(order_type) AS type, floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms, seq
             FROM order_events WHERE order_id IS NOT NULL AND order_type IS NOT NULL AND ts IS NOT NULL),
     o AS (SELECT *, lead(type) OVER w AS nt, lead(ts_ms) OVER w AS nts
             FROM r WINDOW w AS (PARTITION BY order_id ORDER BY ts_ms, seq))
SELECT order_id, seq AS create_seq, ts_ms AS start_ms,
       CASE WHEN nts IS NULL OR nts - ts_ms >= 5000 THEN 'timeout' ELSE 'matched' END AS route,
       CASE WHEN nts IS NULL OR nts - ts_ms >= 5000 THEN ts_ms + 5000 ELSE nts END AS decided_ms
  FROM o WHERE type = 'create' AND (nts IS NULL OR nts - ts_ms >= 5000 OR nt = 'pay')
"""


def order_outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creates per minute of their start by pattern outcome."""
    out = order_pay_timeout(spark, base_dir).withColumn("minute_start_ms", window_start("start_ms", 60_000))
    return out.groupBy("minute_start_ms").agg(
        F.count(F.when(F.col("route") == "matched", 1)).alias("matched"),
        F.count(F.when(F.col("route") == "timeout", 1)).alias("timeout"),
    )


ORDER_OUTCOME_COUNTS_SQL = f"""
SELECT (start_ms // 60000) * 60000 AS minute_start_ms,
       count(*) FILTER (WHERE route = 'matched') AS matched,
       count(*) FILTER (WHERE route = 'timeout') AS timeout
  FROM ({ORDER_PAY_TIMEOUT_SQL}) GROUP BY ALL
"""


def order_deadline_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payment, and every create still unpaid when its 5 s event-time
    deadline passes the feed watermark."""
    df = _orders(spark, base_dir)
    marked = with_watermark_ms(df, "ts_ms", 0, distinct_on=["seq"])
    out = deadline_monitor(marked, "order_id", F.col("type") == "create", PAY_WITHIN_MS)
    return out.select("order_id", "status", "at_ms", "seq")


def order_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order: how often it was created, paid, cancelled and refunded, how
    long payment took and whether a payment followed a cancellation."""
    steps = _orders(spark, base_dir).where(F.col("type").isin("create", "pay", "cancel", "refund"))
    # Copies of a seq agree on the order, so both columns together split a
    # hot order while they are removed.
    steps = steps.dropDuplicates(["order_id", "seq"])
    at = F.struct("ts_ms", "seq")

    def of(kind: str, value):
        return F.when(F.col("type") == kind, value)

    per_order = steps.groupBy("order_id").agg(
        F.count(of("create", 1)).alias("creates"),
        F.count(of("pay", 1)).alias("pays"),
        F.count(of("cancel", 1)).alias("cancels"),
        F.count(of("refund", 1)).alias("refunds"),
        F.min(of("create", F.col("ts_ms"))).alias("created_ms"),
        F.min(of("pay", F.col("ts_ms"))).alias("paid_ms"),
        (F.max(of("pay", at)) > F.min(of("cancel", at))).alias("paid_after_cancel"),
        F.max_by("type", at).alias("last_type"),
    )
    return per_order.select(
        "order_id", "creates", "pays", "cancels", "refunds", "created_ms", "paid_ms",
        (F.col("paid_ms") - F.col("created_ms")).alias("pay_delay_ms"),
        F.coalesce("paid_after_cancel", F.lit(False)).alias("paid_after_cancel"),
        "last_type",
    )


ORDER_RECONCILIATION_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) order_id, lower(order_type) AS type, floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms, seq
             FROM order_events
            WHERE order_id IS NOT NULL AND ts IS NOT NULL AND lower(order_type) IN ('create', 'pay', 'cancel', 'refund')),
     o AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts_ms, seq) AS i FROM r)
SELECT order_id,
       count(*) FILTER (WHERE type = 'create') AS creates, count(*) FILTER (WHERE type = 'pay') AS pays,
       count(*) FILTER (WHERE type = 'cancel') AS cancels, count(*) FILTER (WHERE type = 'refund') AS refunds,
       min(ts_ms) FILTER (WHERE type = 'create') AS created_ms, min(ts_ms) FILTER (WHERE type = 'pay') AS paid_ms,
       min(ts_ms) FILTER (WHERE type = 'pay') - min(ts_ms) FILTER (WHERE type = 'create') AS pay_delay_ms,
       coalesce(max(i) FILTER (WHERE type = 'pay') > min(i) FILTER (WHERE type = 'cancel'), false) AS paid_after_cancel,
       arg_max(type, i) AS last_type
  FROM o GROUP BY order_id
"""


def open_order_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per minute: orders opened by their first create, orders closed by the
    payment or cancellation after it, those still waiting at its end and how
    many of these are past the payment deadline."""
    minute = 60_000
    seen = running_scan(
        _orders(spark, base_dir), order="ts_ms", ties=["seq"], keys=["order_id"], distinct_on=["seq"],
        aggs=[("opened_ms", "min", F.when(F.col("type") == "create", F.col("ts_ms")))],
    )
    ends = F.col("type").isin("pay", "cancel")
    spans = seen.where(F.col("opened_ms").isNotNull()).groupBy("order_id").agg(
        F.min("opened_ms").alias("opened_ms"), F.min(F.when(ends, F.col("ts_ms"))).alias("closed_ms")
    )
    ends_at = window_start("opened_ms", minute) + minute
    # Opened so late in its minute that it is not overdue when the minute ends.
    fresh = (ends_at - F.col("opened_ms") < PAY_WITHIN_MS) & (F.col("closed_ms").isNull() | (F.col("closed_ms") >= ends_at))
    step = lambda at, opened, closed, fresh: F.struct(
        window_start(at, minute).alias("minute_start_ms"), F.lit(opened).alias("opened"), F.lit(closed).alias("closed"),
        fresh.cast("int").alias("fresh"),
    )
    steps = F.array(step("opened_ms", 1, 0, fresh), step("closed_ms", 0, 1, F.lit(0)))
    per_minute = spans.select(F.inline(steps)).where(F.col("minute_start_ms").isNotNull()).groupBy("minute_start_ms").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed"), F.sum("fresh").alias("fresh")
    )
    # One row per minute is left, so one task can add them up.
    so_far = Window.orderBy("minute_start_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    waiting = F.sum(F.col("opened") - F.col("closed")).over(so_far)
    return per_minute.select(
        "minute_start_ms", "opened", "closed", waiting.alias("waiting"), (waiting - F.col("fresh")).alias("overdue")
    )


OPEN_ORDER_BACKLOG_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) order_id, lower(order_type) AS type, floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms, seq
             FROM order_events WHERE order_id IS NOT NULL AND order_type IS NOT NULL AND ts IS NOT NULL),
     c AS (SELECT order_id, min((ts_ms, seq)) AS created FROM r WHERE type = 'create' GROUP BY order_id),
     s AS (SELECT order_id, any_value(created[1]) AS opened_ms,
                  min(ts_ms) FILTER (WHERE type IN ('pay', 'cancel') AND (ts_ms, seq) > created) AS closed_ms
             FROM c JOIN r USING (order_id) GROUP BY order_id),
     m AS (SELECT opened_ms // 60000 * 60000 AS m FROM s UNION SELECT closed_ms // 60000 * 60000 FROM s WHERE closed_ms IS NOT NULL)
SELECT m AS minute_start_ms,
       count(*) FILTER (WHERE opened_ms >= m AND opened_ms < m + 60000) AS opened,
       count(*) FILTER (WHERE closed_ms >= m AND closed_ms < m + 60000) AS closed,
       count(*) FILTER (WHERE opened_ms < m + 60000 AND coalesce(closed_ms >= m + 60000, true)) AS waiting,
       count(*) FILTER (WHERE opened_ms <= m + 55000 AND coalesce(closed_ms >= m + 60000, true)) AS overdue
  FROM m, s GROUP BY m
"""
