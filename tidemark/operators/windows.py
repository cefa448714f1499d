"""Keyed tumbling-window aggregates.

Windows are epoch-aligned ``[start, start + size)`` buckets of a millisecond
time column, computed as a plain grouping key.  Every aggregate here is a
declarative Spark aggregate, so Spark runs a partial aggregate before the
shuffle: a hot key or a hot window is reduced map-side and never gathered
into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scan import with_watermark_ms
from tidemark.functions.timecols import window_start


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def with_window(df: DataFrame, time_ms: str, size_ms: int) -> DataFrame:
    """Add ``window_start_ms`` and ``window_end_ms`` for ``time_ms``."""
    return df.withColumn("window_start_ms", window_start(time_ms, size_ms)).withColumn(
        "window_end_ms", F.col("window_start_ms") + F.lit(size_ms)
    )


def tumbling_aggregate(
    df: DataFrame,
    keys: str | Sequence[str],
    time_ms: str,
    size_ms: int,
    aggs: Sequence[Column],
) -> DataFrame:
    """``aggs`` per key and window; adds ``window_start_ms``/``window_end_ms``."""
    k = _keys(keys)
    return (
        with_window(df, time_ms, size_ms)
        .groupBy(*k, "window_start_ms", "window_end_ms")
        .agg(*aggs)
    )


def window_avg(df, keys, time_ms, value, size_ms, out="avg_temperature"):
    """Exact mean per key and window (see :mod:`tidemark.functions.numbers`)."""
    return tumbling_aggregate(df, keys, time_ms, size_ms, [F.avg(value).alias(out)])


def window_min_max(df, keys, time_ms, value, size_ms, prefix="temperature"):
    return tumbling_aggregate(
        df,
        keys,
        time_ms,
        size_ms,
        [F.min(value).alias(f"min_{prefix}"), F.max(value).alias(f"max_{prefix}")],
    )


def window_min_row(
    df: DataFrame,
    keys: str | Sequence[str],
    time_ms: str,
    size_ms: int,
    value: str,
    tie: str,
    fields: Sequence[str],
) -> DataFrame:
    """The whole row with the lowest ``value`` per key and window.

    A tie goes to the smallest ``tie``.  ``min`` of a struct led by
    ``(value, tie)`` is an ordinary aggregate, so it is combined map-side.
    """
    carried = [f for f in fields if f not in (value, tie)]
    best = F.min(F.struct(F.col(value), F.col(tie), *[F.col(f) for f in carried])).alias("_best")
    out = tumbling_aggregate(df, keys, time_ms, size_ms, [best])
    return out.select(
        *_keys(keys),
        "window_start_ms",
        "window_end_ms",
        *[F.col(f"_best.{f}").alias(f) for f in fields],
    )


def window_count(df, keys, time_ms, size_ms, out="n"):
    return tumbling_aggregate(df, keys, time_ms, size_ms, [F.count(F.lit(1)).alias(out)])


def event_window_count(
    df: DataFrame,
    keys: str | Sequence[str],
    ts_ms: str,
    size_ms: int,
    delay_ms: int,
    order: str = "seq",
) -> DataFrame:
    """Count per key and event-time window, dropping rows that come too late.

    Each row meets ``W = max(earlier ts) - delay - 1`` over the whole feed in
    ``order``; it is dropped when ``W >= window_end - 1`` (its window has
    already fired).  All remaining windows are emitted, as at end of input.
    """
    k = _keys(keys)
    marked = with_window(with_watermark_ms(df, ts_ms, delay_ms, order=order), ts_ms, size_ms)
    kept = marked.where(
        F.col("watermark_ms").isNull()
        | (F.col("watermark_ms") < F.col("window_end_ms") - F.lit(1))
    )
    return kept.groupBy(*k, "window_start_ms", "window_end_ms").agg(
        F.count(F.lit(1)).alias("n")
    )


def window_aggregate(
    df: DataFrame,
    keys: str | Sequence[str],
    time_ms: str,
    size_ms: int,
    accumulators: dict[str, Column],
    finish: dict[str, Column],
) -> DataFrame:
    """Caller-defined mergeable aggregate per key and tumbling window.

    ``accumulators`` maps names to aggregate Columns (``F.sum``, ``F.count``,
    ``F.max_by``, ...); Spark merges them partially before the shuffle, the
    way an incremental accumulator with a merge step would.  ``finish`` maps
    output names to Columns over the accumulator names plus
    ``window_start_ms`` and ``window_end_ms``, so the finisher sees the
    window bounds.
    """
    k = _keys(keys)
    acc = tumbling_aggregate(
        df, k, time_ms, size_ms, [c.alias(n) for n, c in accumulators.items()]
    )
    return acc.select(*k, "window_start_ms", "window_end_ms", *[c.alias(n) for n, c in finish.items()])
