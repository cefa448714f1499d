"""Distributed running scans (prefix max / min / sum) in a total order.

Stream semantics are sequential: a watermark is the largest event time among
*earlier* rows, a rolling aggregate is the fold of a key's rows so far, and
"the next row" of a key is the first one after it.  A plain
``Window.orderBy(seq)`` (or ``partitionBy(key)`` on a hot key) would move
every row through one task.  ``running_scan`` instead splits the order column
into contiguous buckets and runs a two-level scan:

1. rows are hash-partitioned by ``(keys, bucket)`` – one shuffle – and each
   bucket is scanned locally with a running window frame;
2. each bucket is reduced to one total (same partitioning, no extra shuffle);
3. an exclusive scan over the bucket totals, per key, gives every bucket the
   carry of all earlier buckets.  That table has one row per (key, bucket),
   at most ``rows / rows_per_bucket`` rows per key;
4. the carry is joined back on ``(keys, bucket)`` and combined.

Buckets come from one cheap aggregate over the order column: its row count
and approximate quantiles cut it into pieces of about equal row count, each
split into equal-width buckets, so every bucket holds about
``rows_per_bucket`` rows wherever the keys are skewed (a key holding a third
of the rows is spread over a third of the buckets) and wherever the order
values cluster.  The operators are
associative (max, min, sum; "last"/"next" are the max/min of a struct led by
the order columns), so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BUCKET = "_scan_bkt"
_ORDER = "_scan_ord"
_FIRST = "_scan_first"

_AGG = {"max": F.max, "min": F.min, "sum": F.sum}
_COMBINE = {
    "max": lambda a, b: F.greatest(a, b),
    "min": lambda a, b: F.least(a, b),
    "sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
}

MIN_ROWS_PER_BUCKET = 20_000
MAX_ROWS_PER_BUCKET = 2_000_000
#: Rows that one task sorts and scans at a time, on average.
ROWS_PER_TASK = 500_000


def default_rows_per_bucket(spark, rows: int) -> int:
    """Aim for a few buckets per core, but never more than 2M rows a bucket."""
    par = max(1, spark.sparkContext.defaultParallelism)
    want = rows // (2 * par) if rows else MIN_ROWS_PER_BUCKET
    return int(min(MAX_ROWS_PER_BUCKET, max(MIN_ROWS_PER_BUCKET, want)))


def deal_out(rows: DataFrame, by: Sequence[str], n: int) -> DataFrame:
    """``n`` rows hash-partitioned by ``by``.

    Spark merges small partitions up to a size in compressed bytes, which may be
    millions of rows, and a task holds them all while it sorts.  Long tables
    therefore get a fixed number of partitions, which grows with them.
    """
    spark = rows.sparkSession
    if n <= ROWS_PER_TASK * spark.sparkContext.defaultParallelism:
        return rows.repartition(*by)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(n / ROWS_PER_TASK))
    return rows.repartition(tasks, *by)


def running_scan(
    df: DataFrame,
    order: str,
    aggs: Sequence[tuple[str, str, Column]],
    keys: Sequence[str] = (),
    ties: Sequence[str] = (),
    inclusive: bool = True,
    descending: bool = False,
    distinct_on: Sequence[str] | None = None,
    rows_per_bucket: int | None = None,
    profile: tuple[int, int, int, list[int]] | None = None,
    bucket: str | None = None,
) -> DataFrame:
    """Add running aggregates in ``(order, *ties)`` order, per ``keys``.

    ``aggs`` holds ``(output_name, op, column)`` with ``op`` in max, min, sum, or
    ``prev``: the number that the row just before has.
    ``inclusive=False`` aggregates only strictly earlier rows (null, or 0 for
    sums, for the first row).  ``descending=True`` scans from the last row
    backwards, which turns a prefix scan into a suffix scan ("rows after").
    ``order``, ``ties`` and ``keys`` must not be null (filter or fill them
    first); ``order`` and ``ties`` must be numeric.  ``distinct_on``
    keeps one row per value of those columns (plus keys) before scanning;
    copies must agree on ``order`` and ``keys``.  If they differ in ``ties``, the
    one with the smallest stays.  ``profile``, from
    :func:`order_profile`, lets several scans over one order column share
    the sizing aggregate.  ``bucket`` names a column that keeps each row's
    bucket: the result is partitioned by ``(keys, bucket)`` and sorted by
    ``order`` and ``ties`` within, so a window over these moves and sorts nothing.
    """
    keys = list(keys)
    sign = -1 if descending else 1
    rows = df.withColumn(_ORDER, F.col(order).cast("long") * F.lit(sign))
    tie_names = []
    for i, t in enumerate(ties):
        name = f"_scan_tie{i}"
        rows = rows.withColumn(name, F.col(t).cast("long") * F.lit(sign))
        tie_names.append(name)

    _, _, n, cuts = profile or order_profile(df, order)
    if descending:
        cuts = [-c for c in reversed(cuts)]
    rpb = rows_per_bucket or default_rows_per_bucket(df.sparkSession, n)
    nb = max(1, math.ceil(n / rpb))
    rows = rows.withColumn(_BUCKET, _bucket_of(F.col(_ORDER), cuts, nb))
    part = [*keys, _BUCKET]
    parted = deal_out(rows, part, n)
    if distinct_on and set(ties) <= set(distinct_on):
        parted = parted.dropDuplicates([*part, *distinct_on])
    elif distinct_on:
        copies = Window.partitionBy(*part, *distinct_on).orderBy(*ties)
        parted = parted.withColumn(_FIRST, F.row_number().over(copies)).where(F.col(_FIRST) == 1).drop(_FIRST)

    frame_end = 0 if inclusive else -1
    sorted_by = [_ORDER, *tie_names]
    if bucket:
        sorted_by = [F.desc(c) if descending else F.asc(c) for c in [order, *ties]]
    ordered = Window.partitionBy(*part).orderBy(*sorted_by)
    w = ordered.rowsBetween(Window.unboundedPreceding, frame_end)
    scans = [
        (F.lag(expr).over(ordered) if op == "prev" else _AGG[op](expr).over(w)).alias(f"_scan_in_{name}")
        for name, op, expr in aggs
    ]
    if any(op == "prev" for _, op, _ in aggs):
        scans.append((F.row_number().over(ordered) == 1).alias(_FIRST))
    within = parted.select("*", *scans)

    if nb == 1:
        out = within
        for name, op, _ in aggs:
            v = F.col(f"_scan_in_{name}")
            if op == "sum":
                v = F.coalesce(v, F.lit(0))
            out = out.withColumn(name, v)
    else:
        # Bucket totals.  max/min of numbers ignore copies, so they are
        # aggregated straight from the input with a map-side partial
        # aggregate (only one row per task and bucket is shuffled).  Spark
        # can't hash-aggregate structs and would sort whole input splits, so
        # their totals, like sums over de-duplicated rows, are taken from the
        # dealt-out rows.
        idempotent = all(op != "sum" for _, op, _ in aggs)
        values = df.select(*[expr.alias(name) for name, _, expr in aggs]).schema
        hashed = all(isinstance(field.dataType, T.NumericType) for field in values)
        last_by, place = F.min_by if descending else F.max_by, F.col(order)
        if ties and any(op == "prev" for _, op, _ in aggs):
            hashed, place = False, F.struct(order, *ties)
        source = rows if hashed and (idempotent or not distinct_on) else parted
        totals = source.groupBy(*part).agg(
            *[
                (last_by(expr, place) if op == "prev" else _AGG[op](expr)).alias(f"_scan_tot_{name}")
                for name, op, expr in aggs
            ]
        )
        cw = (
            Window.partitionBy(*keys)
            .orderBy(_BUCKET)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry = totals.select(
            *[F.col(k).alias(f"_scan_k{i}") for i, k in enumerate(keys)],
            F.col(_BUCKET).alias("_scan_cb"),
            *[
                (F.last if op == "prev" else _AGG[op])(F.col(f"_scan_tot_{name}")).over(cw).alias(f"_scan_car_{name}")
                for name, op, _ in aggs
            ],
        )
        # Plain equality on (keys, bucket): the scanned side is already
        # hash-partitioned on exactly these columns, so it is not shuffled
        # again (and the carry table is broadcast when it is small).
        if bucket:
            # This join leaves the rows in order.  It holds at most as many
            # carries as a task has rows.
            carry = carry.hint("shuffle_hash")
        cond = [within[k] == F.col(f"_scan_k{i}") for i, k in enumerate(keys)]
        cond.append(within[_BUCKET] == F.col("_scan_cb"))
        out = within.join(carry, cond, "left")
        for name, op, _ in aggs:
            earlier, inside = F.col(f"_scan_car_{name}"), F.col(f"_scan_in_{name}")
            value = F.when(F.col(_FIRST), earlier).otherwise(inside) if op == "prev" else _COMBINE[op](earlier, inside)
            out = out.withColumn(name, value)
        out = out.drop("_scan_cb", *[f"_scan_k{i}" for i in range(len(keys))])
        out = out.drop(*[f"_scan_car_{name}" for name, _, _ in aggs])

    if bucket:
        out = out.withColumnRenamed(_BUCKET, bucket)
    return out.drop(_ORDER, _BUCKET, _FIRST, *tie_names, *[f"_scan_in_{name}" for name, _, _ in aggs])


# Coarse pieces cut at approximate quantiles of the order column; each piece
# holds about the same number of rows and is split into equal-width buckets.
MAX_PIECES = 1024


def order_profile(df: DataFrame, order: str = "seq") -> tuple[int, int, int, list[int]]:
    """``(min, max, count, cut points)`` of an order column, for sizing scans.

    The cut points are approximate quantiles, so a dense cluster far from
    the rest (reset clocks, a burst) gets buckets of its own instead of
    squeezing the other rows into a few wide ones.  Every task's sketch is
    merged within one of 1024 groups first, so the last step merges at most
    that many, whatever the number of tasks.
    """
    o = F.col(order).cast("long")
    size = F.lit(2 * MAX_PIECES)
    groups = df.groupBy(F.pmod(F.spark_partition_id(), F.lit(1024)).alias("_group")).agg(
        F.min(o).alias("lo"), F.max(o).alias("hi"), F.count(o).alias("n"), F.kll_sketch_agg_bigint(o, size).alias("sketch")
    )
    whole = groups.where("n > 0").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch", size).alias("sketch")
    )
    ranks = F.array(*[F.lit(i / MAX_PIECES) for i in range(1, MAX_PIECES)])
    lo, hi, n, inner = whole.select(
        "lo", "hi", "n", F.when(F.col("n") > 0, F.kll_sketch_get_quantile_bigint("sketch", ranks))
    ).first()
    if not n:
        return 0, 0, 0, [0, 0]
    return lo, hi, n, _cut_points([lo, hi, *inner])


def _cut_points(values: list[int]) -> list[int]:
    cuts = sorted(set(values))
    return cuts if len(cuts) > 1 else cuts * 2


def _bucket_of(o: Column, cuts: list[int], nb: int) -> Column:
    """Bucket id, non-decreasing in ``o``: the piece ``[cuts[j], cuts[j+1])``
    (found by a balanced comparison tree) times the buckets per piece, plus
    an equal-width bucket inside the piece."""
    if nb <= 1:
        return F.lit(0).cast("long")
    pieces = len(cuts) - 1
    if pieces > nb:
        # Never more pieces than buckets: keep every step-th cut point.
        step = math.ceil(pieces / nb)
        cuts = [*cuts[:-1:step], cuts[-1]]
        pieces = len(cuts) - 1
    per_piece = max(1, math.ceil(nb / pieces))

    def piece(lo_i: int, hi_i: int) -> Column:
        # index j in [lo_i, hi_i] with cuts[j] <= o < cuts[j+1]
        if lo_i == hi_i:
            start = cuts[lo_i]
            width = max(1, math.ceil((cuts[lo_i + 1] - start + 1) / per_piece))
            inner = F.least(
                F.floor((o - F.lit(start)) / F.lit(float(width))).cast("long"), F.lit(per_piece - 1)
            )
            return F.lit(lo_i * per_piece).cast("long") + F.greatest(inner, F.lit(0))
        mid = (lo_i + hi_i + 1) // 2
        return F.when(o < F.lit(cuts[mid]), piece(lo_i, mid - 1)).otherwise(piece(mid, hi_i))

    return piece(0, pieces - 1)


def with_watermark_ms(
    df: DataFrame,
    ts_ms: str,
    delay_ms: int = 0,
    order: str = "seq",
    out: str = "watermark_ms",
    keys: Sequence[str] = (),
    distinct_on: Sequence[str] | None = None,
    profile: tuple[int, int, int, list[int]] | None = None,
) -> DataFrame:
    """Per row, the watermark it met on arrival.

    ``W = (largest ts_ms among rows earlier in ``order``) - delay_ms - 1``,
    null for the first row (no watermark yet).  With ``keys`` the watermark
    is tracked per key; by default it spans the whole feed.
    """
    scanned = running_scan(
        df,
        order=order,
        aggs=[("_wm_prev_max", "max", F.col(ts_ms))],
        keys=keys,
        inclusive=False,
        distinct_on=distinct_on,
        profile=profile,
    )
    return scanned.withColumn(
        out, F.col("_wm_prev_max") - F.lit(delay_ms) - F.lit(1)
    ).drop("_wm_prev_max")
