"""Early-firing window counts: running counts of open windows each time the
event-time watermark passes a whole step, then one final count.

Rows are taken in ``seq`` order; after row ``i`` the watermark is
``W_i = max(ts up to i) - 1``.  A row is dropped if the watermark before it
already closed its window.  Row ``i`` is a *firing point* when it is the
first row or ``floor(W_i / step)`` grows.  At a firing point every window
that has a kept row so far and no final yet emits 'final' (when
``W_i >= end - 1``) or 'early', with its kept rows so far.  At the end,
windows without a final emit one.

Closed form used here (no per-row loop, no hot-key task):

* firing points are the first row of each distinct ``floor(W / step)``;
  they are ranked 0, 1, 2, ... (a table bounded by the event-time span);
* a kept row ``i`` contributes to the emissions of ranks from
  ``r_lo(i)`` on (the first firing point at or after it);
* a window emits at ranks ``min r_lo`` .. ``r_hi``, where ``r_hi`` is the
  first firing point with ``W >= end - 1`` (computed once per distinct
  window end);
* its count at rank ``r`` is the number of its kept rows with
  ``r_lo <= r`` – a running sum over at most one row per emission.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.reuse import reuse
from tidemark.functions.scan import order_profile, running_scan


def early_firing_counts(
    df: DataFrame,
    key: str,
    ts_ms: str = "ts_ms",
    seq: str = "seq",
    size_ms: int = 10_000,
    step_ms: int = 1_000,
    distinct_on=None,
) -> DataFrame:
    """Returns ``key, window_start_ms, window_end_ms, n, kind, at_seq``.

    The scanned rows and the firing points are each read by several later
    steps, so both are materialised once (see :mod:`tidemark.functions.reuse`).
    """
    src = df.select(key, ts_ms, seq)
    profile = order_profile(src, seq)
    scanned = running_scan(
        src,
        order=seq,
        aggs=[("_mp", "max", F.col(ts_ms))],
        inclusive=False,
        distinct_on=distinct_on,
        profile=profile,
    )
    rows = with_firing_points(scanned.select(key, ts_ms, seq, "_mp"), ts_ms, size_ms, step_ms)
    fired, still_open, _ = firings(rows, key, seq, profile)
    flush = still_open.withColumns({"kind": F.lit("final"), "at_seq": F.lit(None).cast("long")})
    return fired.unionByName(flush)


def with_firing_points(rows: DataFrame, ts_ms: str, size_ms: int, step_ms: int) -> DataFrame:
    """Add each row's window, its watermarks and whether it is a firing point.

    ``_mp`` is the largest event time before the row.
    """
    w_prev = F.col("_mp") - F.lit(1)
    w_now = F.greatest(F.col("_mp"), F.col(ts_ms)) - F.lit(1)
    return rows.select(
        "*",
        w_prev.alias("_wp"),
        w_now.alias("_w"),
        F.floor(w_now / F.lit(step_ms)).cast("long").alias("_wsec"),
        (F.col("_mp").isNull() | (F.floor(w_now / F.lit(step_ms)) > F.floor(w_prev / F.lit(step_ms)))).alias("_fp"),
        (F.floor(F.col(ts_ms) / F.lit(size_ms)) * F.lit(size_ms)).cast("long").alias("window_start_ms"),
    ).withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))


def firings(
    rows: DataFrame, key: str, seq: str = "seq", profile=None, waiting: DataFrame | None = None, last_step: int | None = None
) -> tuple[DataFrame, DataFrame, int | None]:
    """What the windows emit at the firing points, the windows left open with
    their counts, and the last step that the watermark reached.

    A feed that comes in parts passes on the last two as ``waiting`` and
    ``last_step``.
    """
    rows = reuse(rows)

    # Firing points, ranked in seq order (one per distinct watermark step).
    fps = rows.where("_fp").select(F.col(seq).alias("_fseq"), F.col("_w").alias("_fw"), "_wsec")
    fps = running_scan(fps, order="_fseq", aggs=[("_rank1", "sum", F.lit(1))], profile=profile).select(
        "_fseq", "_fw", "_wsec", (F.col("_rank1") - F.lit(1)).alias("_rank")
    )
    fps = reuse(fps)
    n_fps, reached = fps.agg(F.count("_rank"), F.max("_wsec")).first()
    steps = fps.select("_wsec", "_rank")
    if last_step is not None:  # rows that leave the watermark in the step where the last part ended
        steps = steps.unionAll(fps.sparkSession.createDataFrame([(last_step, -1)], "_wsec long, _rank long"))

    kept = rows.where(F.col("_wp").isNull() | (F.col("_wp") < F.col("window_end_ms") - F.lit(1)))
    kept = kept.join(steps, "_wsec", "inner").withColumn(
        "_rlo", F.col("_rank") + F.when(F.col("_fp"), F.lit(0)).otherwise(F.lit(1))
    )
    wk = [key, "window_start_ms", "window_end_ms"]
    # One row per window and first rank, read by four later steps.
    contrib = kept.groupBy(*wk, "_rlo").agg(F.count(F.lit(1)).alias("_c"))
    if waiting is not None:
        contrib = contrib.unionByName(waiting.select(*wk, F.lit(0).cast("long").alias("_rlo"), F.col("n").alias("_c")))
    contrib = reuse(contrib)
    wins = contrib.groupBy(*wk).agg(F.min("_rlo").alias("_first"), F.sum("_c").alias("_total"))

    # r_hi per distinct window end: number of firing points with W < end - 1.
    ends = wins.select((F.col("window_end_ms") - F.lit(1)).alias("_v")).distinct()
    probe = ends.select("_v", F.lit(0).alias("_k"), F.lit(0).alias("_isfp")).unionByName(
        fps.select(F.col("_fw").alias("_v"), F.lit(1).alias("_k"), F.lit(1).alias("_isfp"))
    )
    hi = (
        running_scan(probe, order="_v", ties=["_k"], aggs=[("_before", "sum", F.col("_isfp"))], inclusive=False)
        .where(F.col("_k") == 0)
        .select((F.col("_v") + F.lit(1)).alias("window_end_ms"), F.col("_before").alias("_rhi"))
    )
    wins = wins.join(hi, "window_end_ms", "left")
    wins = reuse(wins.withColumn("_rhi", F.when(F.col("_rhi") < F.lit(n_fps), F.col("_rhi"))))
    last = F.coalesce(F.col("_rhi"), F.lit(n_fps - 1))
    ranks = F.when(F.col("_first") <= last, F.sequence(F.col("_first"), last)).otherwise(
        F.array().cast("array<bigint>")
    )
    emits = wins.select(*wk, "_rhi", F.explode(ranks).alias("_rlo"))
    # Running count: union emission points with the per-rank contributions.
    points = emits.select(*wk, "_rlo", "_rhi", F.lit(1).alias("_e"), F.lit(0).alias("_c")).unionByName(
        contrib.select(*wk, "_rlo", F.lit(None).cast("long").alias("_rhi"), F.lit(0).alias("_e"), "_c")
    )
    cw = Window.partitionBy(*wk).orderBy("_rlo", "_e").rowsBetween(Window.unboundedPreceding, 0)
    counted = points.withColumn("n", F.sum("_c").over(cw)).where(F.col("_e") == 1)
    fired = counted.join(fps.select(F.col("_rank").alias("_rlo"), "_fseq"), "_rlo", "inner").select(
        *wk,
        F.col("n").cast("long").alias("n"),
        F.when(F.col("_rlo") == F.col("_rhi"), "final").otherwise("early").alias("kind"),
        F.col("_fseq").alias("at_seq"),
    )
    still_open = wins.where(F.col("_rhi").isNull()).select(*wk, F.col("_total").cast("long").alias("n"))
    return fired, still_open, reached
