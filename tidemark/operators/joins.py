"""Keyed time joins: interval join, window join and the interval semi-join.

An interval join pairs each left row with the right rows of the same key
whose time lies in ``[left + lower, left + upper]``.  Joining on the key
alone would compare all pairs of a key – quadratic on a hot key.  Both sides
are therefore cut into time buckets as wide as the interval, and each left
row probes only the right buckets its interval overlaps (at most two), so
the equi-join runs on ``(key, bucket)`` and a hot key is spread over its
time buckets.  The semi-join ("is there any right row in the interval?")
needs no pairs at all: it is an as-of lookup of the latest right row,
computed with the bucketed running scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scan import running_scan
from tidemark.functions.timecols import window_start


def _bucketed_interval_pairs(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ms: str,
    right_ms: str,
    lower_ms: int,
    upper_ms: int,
) -> DataFrame:
    """``left`` and ``right`` rows of equal key with the right time in bounds.

    Columns of both sides must already be distinct; returns all of them.
    """
    width = max(1, upper_ms - lower_ms)
    # The left row's interval [t + lower, t + upper] overlaps right buckets
    # floor((t + lower)/width) .. floor((t + upper)/width): at most two.
    lo_b = F.floor((F.col(left_ms) + F.lit(lower_ms)) / F.lit(width)).cast("long")
    hi_b = F.floor((F.col(left_ms) + F.lit(upper_ms)) / F.lit(width)).cast("long")
    probes = left.withColumn("_jb", F.explode(F.sequence(lo_b, hi_b)))
    rb = right.withColumn("_rjb", F.floor(F.col(right_ms) / F.lit(width)).cast("long"))
    cond = (
        (probes[key] == rb[f"_r_{key}"])
        & (probes["_jb"] == rb["_rjb"])
        & (rb[right_ms] >= probes[left_ms] + F.lit(lower_ms))
        & (rb[right_ms] <= probes[left_ms] + F.lit(upper_ms))
    )
    return probes.join(rb, cond, "inner").drop("_jb", "_rjb")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ms: str,
    right_ms: str,
    lower_ms: int,
    upper_ms: int,
) -> DataFrame:
    """Inner interval join; both bounds inclusive.

    ``left`` and ``right`` must not share column names except ``key``; the
    result has ``key`` once, then the other columns of both sides.
    """
    r = right.withColumnRenamed(key, f"_r_{key}")
    pairs = _bucketed_interval_pairs(left, r, key, left_ms, right_ms, lower_ms, upper_ms)
    return pairs.drop(f"_r_{key}")


def interval_semi_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ms: str,
    right_ms: str,
    lower_ms: int,
    upper_ms: int,
    left_id: str,
) -> DataFrame:
    """Left rows with at least one right row of the key inside the interval.

    An as-of lookup instead of a join: a left row at ``t`` matches when the
    latest right row at or before ``t + upper`` is at or after
    ``t + lower``.  Both sides are merged into one time-ordered feed per key
    and that "latest right row" is a running maximum, so the work is linear
    in the rows (no pair comparisons, however many rows a key has) and a hot
    key is spread over many buckets.  ``left_id`` is kept for callers that
    need a unique left identifier.
    """
    # Shift right times by -upper so both bounds become "at or before t".
    lrows = left.select(
        "*",
        F.col(key).alias("_sj_key"),
        F.col(left_ms).alias("_sj_t"),
        F.lit(1).alias("_sj_kind"),
        F.lit(None).cast("long").alias("_sj_r"),
    )
    rrows = right.select(
        F.col(key).alias("_sj_key"),
        (F.col(right_ms) - F.lit(upper_ms)).alias("_sj_t"),
        F.lit(0).alias("_sj_kind"),
        (F.col(right_ms) - F.lit(upper_ms)).alias("_sj_r"),
    )
    events = lrows.unionByName(rrows, allowMissingColumns=True)
    # At equal times the right row comes first, so the bound is inclusive.
    scanned = running_scan(
        events,
        order="_sj_t",
        ties=["_sj_kind"],
        keys=["_sj_key"],
        aggs=[("_sj_last", "max", F.col("_sj_r"))],
    )
    hit = (F.col("_sj_kind") == 1) & (F.col("_sj_last") >= F.col("_sj_t") + F.lit(lower_ms - upper_ms))
    return scanned.where(hit).select(*left.columns)


def window_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ms: str,
    right_ms: str,
    size_ms: int,
) -> DataFrame:
    """Every left/right pair of the same key in the same tumbling window.

    The result is the per-(key, window) cross product by definition, so the
    join key is ``(key, window_start_ms)``: a hot key is spread over its
    windows and only a hot window is quadratic, as the semantics require.
    """
    lw = left.withColumn("window_start_ms", window_start(left_ms, size_ms))
    rw = right.withColumn("window_start_ms", window_start(right_ms, size_ms))
    return lw.join(rw, [key, "window_start_ms"], "inner")
