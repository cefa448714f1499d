"""Watermarks, late data and event-time follow-ups on tables.

A stream's watermark after a row is ``W = max(event time so far) - delay - 1``
over the whole feed, not per key.  On a stored feed the rows are replayed in
ingest order (``seq``) and every row gets the watermark it met on arrival
through :func:`tidemark.functions.scan.with_watermark_ms`, a distributed
prefix maximum.  Everything below is expressed on that column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.reuse import reuse
from tidemark.functions.scan import running_scan, with_watermark_ms
from tidemark.operators.windows import with_window

W = "watermark_ms"


def watermark_audit(
    df: DataFrame, ts_ms: str = "ts_ms", delay_ms: int = 0, order: str = "seq", distinct_on=None
) -> DataFrame:
    """Every row with the watermark it met and how far behind it was."""
    return with_watermark_ms(df, ts_ms, delay_ms, order=order, distinct_on=distinct_on).withColumn(
        "lateness_ms", F.col(W) - F.col(ts_ms)
    )


def late_row_split(
    df: DataFrame, ts_ms: str = "ts_ms", delay_ms: int = 0, order: str = "seq", distinct_on=None
) -> DataFrame:
    """Route rows whose own time is strictly behind the watermark to 'late'."""
    marked = with_watermark_ms(df, ts_ms, delay_ms, order=order, distinct_on=distinct_on)
    late = F.col(W).isNotNull() & (F.col(ts_ms) < F.col(W))
    return marked.withColumn("route", F.when(late, "late").otherwise("main"))


def classify_window_lateness(
    df: DataFrame,
    ts_ms: str,
    size_ms: int,
    delay_ms: int = 0,
    lateness_ms: int = 0,
    order: str = "seq",
    distinct_on=None,
) -> DataFrame:
    """Mark each row on-time, late-accepted or dropped for its window.

    A row is on time while its window is open (``W`` null or
    ``W < end - 1``), dropped once ``W >= end - 1 + lateness_ms`` and
    late-accepted in between.  Adds ``window_start_ms``, ``window_end_ms``,
    ``watermark_ms`` and ``lateness_class``.
    """
    marked = with_window(
        with_watermark_ms(df, ts_ms, delay_ms, order=order, distinct_on=distinct_on), ts_ms, size_ms
    )
    fire = F.col("window_end_ms") - F.lit(1)
    cls = (
        F.when(F.col(W).isNull() | (F.col(W) < fire), F.lit("on_time"))
        .when(F.col(W) >= fire + F.lit(lateness_ms), F.lit("dropped"))
        .otherwise(F.lit("late_accepted"))
    )
    return marked.withColumn("lateness_class", cls)


def late_window_split(
    df: DataFrame, key: str, ts_ms: str, size_ms: int, delay_ms: int = 0, order: str = "seq", distinct_on=None
) -> DataFrame:
    """Counts of on-time rows per key and window, plus one row per late row.

    Output rows carry ``route`` 'count' (with ``n``) or 'late' (with ``seq``
    and ``ts_ms``); one scan of the input feeds both outputs.
    """
    marked = classify_window_lateness(df, ts_ms, size_ms, delay_ms, 0, order, distinct_on)
    marked = reuse(
        marked.withColumn("route", F.when(F.col("lateness_class") == "on_time", "count").otherwise("late"))
    )
    counts = (
        marked.where(F.col("route") == "count")
        .groupBy(key, "window_start_ms", "window_end_ms")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.lit("count").alias("route"),
            key,
            "window_start_ms",
            "window_end_ms",
            "n",
            F.lit(None).cast("long").alias(order),
            F.lit(None).cast("long").alias(ts_ms),
        )
    )
    late = marked.where(F.col("route") == "late").select(
        "route",
        key,
        "window_start_ms",
        "window_end_ms",
        F.lit(None).cast("long").alias("n"),
        order,
        ts_ms,
    )
    return counts.unionByName(late)


def allowed_lateness_updates(
    df: DataFrame,
    key: str,
    ts_ms: str,
    size_ms: int,
    delay_ms: int,
    lateness_ms: int,
    order: str = "seq",
    distinct_on=None,
) -> DataFrame:
    """First count when a window fires, then a corrected count per late row.

    The on-time emission has ``trigger_seq`` null; each late-accepted row
    emits the on-time count plus the late-accepted rows so far.  A window's
    earliest emission is ``kind='first'``, the rest ``'update'``.
    """
    marked = reuse(classify_window_lateness(df, ts_ms, size_ms, delay_ms, lateness_ms, order, distinct_on))
    wk = [key, "window_start_ms", "window_end_ms"]
    on_time = (
        marked.where(F.col("lateness_class") == "on_time")
        .groupBy(*wk)
        .agg(F.count(F.lit(1)).alias("n_on_time"))
    )
    # Late-accepted rows of one window are bounded by the allowed lateness
    # times the key's rate, so a plain per-window running count suffices.
    late = marked.where(F.col("lateness_class") == "late_accepted").select(*wk, order)
    late = late.withColumn(
        "late_so_far",
        F.count(F.lit(1)).over(
            Window.partitionBy(*wk).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    updates = late.join(on_time, wk, "left").select(
        *wk,
        (F.coalesce(F.col("n_on_time"), F.lit(0)) + F.col("late_so_far")).alias("n"),
        F.when(F.col("n_on_time").isNull() & (F.col("late_so_far") == 1), "first")
        .otherwise("update")
        .alias("kind"),
        F.col(order).alias("trigger_seq"),
    )
    firsts = on_time.select(
        *wk,
        F.col("n_on_time").alias("n"),
        F.lit("first").alias("kind"),
        F.lit(None).cast("long").alias("trigger_seq"),
    )
    return firsts.unionByName(updates)


def late_data_accounting(
    df: DataFrame, key: str, ts_ms: str, size_ms: int, delay_ms: int, lateness_ms: int, order: str = "seq",
    distinct_on=None,
) -> DataFrame:
    """Per key and window: on-time, late-accepted and dropped row counts."""
    marked = classify_window_lateness(df, ts_ms, size_ms, delay_ms, lateness_ms, order, distinct_on)
    cls = F.col("lateness_class")
    return marked.groupBy(key, "window_start_ms").agg(
        F.count(F.when(cls == "on_time", 1)).alias("on_time"),
        F.count(F.when(cls == "late_accepted", 1)).alias("late_accepted"),
        F.count(F.when(cls == "dropped", 1)).alias("dropped"),
    )


def event_time_followups(
    df: DataFrame, key: str, ts_ms: str = "ts_ms", after_ms: int = 10_000, order: str = "seq"
) -> DataFrame:
    """A follow-up per key due ``after_ms`` past the watermark each row met.

    Rows that met no watermark yet schedule nothing; equal follow-ups merge.
    """
    marked = with_watermark_ms(df, ts_ms, 0, order=order)
    return (
        marked.where(F.col(W).isNotNull())
        .select(key, (F.col(W) + F.lit(after_ms)).alias("due_ms"))
        .distinct()
    )


def arrival_time_followups(df: DataFrame, key: str, arrival_ms: str = "arrival_ms", after_ms: int = 10_000) -> DataFrame:
    """A follow-up per key ``after_ms`` after each arrival; equal ones merge."""
    return df.select(key, (F.col(arrival_ms) + F.lit(after_ms)).alias("due_ms")).distinct()


def periodic_window_count(
    df: DataFrame,
    key: str,
    t_ms: str,
    tick: str,
    size_ms: int,
    delay_ms: int,
) -> DataFrame:
    """Window counts when lateness is judged only once per ``tick``.

    A row sees the watermark built from rows of *earlier* ticks only, so
    stragglers within the same tick still count.  The per-tick maxima form
    a small table (one row per tick) that is scanned and joined back.
    """
    per_tick = df.groupBy(tick).agg(F.max(t_ms).alias("_tick_max"))
    marks = running_scan(
        per_tick, order=tick, aggs=[("_prev_max", "max", F.col("_tick_max"))], inclusive=False
    ).select(tick, (F.col("_prev_max") - F.lit(delay_ms) - F.lit(1)).alias(W))
    marked = with_window(df.join(marks, tick, "left"), t_ms, size_ms)
    kept = marked.where(F.col(W).isNull() | (F.col(W) < F.col("window_end_ms") - F.lit(1)))
    return kept.groupBy(key, "window_start_ms", "window_end_ms").agg(F.count(F.lit(1)).alias("n"))


def union_watermark(
    df: DataFrame,
    feed: str,
    feeds: Sequence[str],
    ts_ms: str = "ts_ms",
    order: str = "seq",
) -> DataFrame:
    """Merged watermark of several feeds: the smallest feed watermark.

    Each feed's watermark at a row is the largest earlier time of that feed
    minus 1; the merge is null until every feed has sent a row.
    """
    aggs = [
        (f"_feed_max_{i}", "max", F.when(F.col(feed) == F.lit(name), F.col(ts_ms)))
        for i, name in enumerate(feeds)
    ]
    scanned = running_scan(df, order=order, aggs=aggs, inclusive=False)
    parts = [F.col(f"_feed_max_{i}") - F.lit(1) for i in range(len(feeds))]
    all_set = F.lit(True)
    for p in parts:
        all_set = all_set & p.isNotNull()
    merged = F.when(all_set, F.least(*parts))
    return scanned.withColumn(W, merged).drop(*[a[0] for a in aggs])


def lateness_profile(
    df: DataFrame, key: str, ts_ms: str = "ts_ms", arrival_ms: str = "arrival_ms", order: str = "seq",
    distinct_on=None,
) -> DataFrame:
    """Per key: rows, rows behind the feed watermark, worst lag, worst delay."""
    marked = with_watermark_ms(df, ts_ms, 0, order=order, distinct_on=distinct_on)
    late = F.col(W).isNotNull() & (F.col(ts_ms) < F.col(W))
    return marked.groupBy(key).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(late, 1)).alias("late_readings"),
        F.max(F.when(late, F.col(W) - F.col(ts_ms))).alias("max_lag_ms"),
        F.max(F.col(arrival_ms) - F.col(ts_ms)).alias("max_arrival_delay_ms"),
    )


def disorder_quantiles(
    df: DataFrame,
    ts_ms: str = "ts_ms",
    quantiles: Sequence[float] = (0.5, 0.9, 0.99, 0.999),
    order: str = "seq",
    distinct_on=None,
) -> DataFrame:
    """Quantiles of how far rows trail the running maximum event time.

    Rows are counted per disorder value, and the quantiles are read from the
    running total of those counts, so they are exact.
    """
    scanned = running_scan(
        df, order=order, aggs=[("_prev_max", "max", F.col(ts_ms))], inclusive=False, distinct_on=distinct_on
    )
    d = F.greatest(F.coalesce(F.col("_prev_max") - F.col(ts_ms), F.lit(0)), F.lit(0))
    counts = reuse(scanned.groupBy(d.alias("d")).agg(F.count(F.lit(1)).alias("n")))
    rows = counts.agg(F.sum("n")).first()[0] or 0
    upto = running_scan(counts, order="d", aggs=[("upto", "sum", F.col("n"))])
    values = upto.agg(*[F.min(F.when(F.col("upto") >= q * rows, F.col("d"))).alias(f"q{i}") for i, q in enumerate(quantiles)])
    pairs = F.array(*[F.struct(F.lit(float(q)).alias("q"), F.col(f"q{i}").alias("disorder_ms")) for i, q in enumerate(quantiles)])
    return values.select(F.inline(pairs))
