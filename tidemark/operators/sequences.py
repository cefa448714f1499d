"""Event sequences per key: strict patterns, pattern timeouts, deadlines.

"Next" means adjacent among *all* of a key's events in ``(ts_ms, seq)``
order.  The next row is found with a descending running scan (the minimum of
``(ts_ms, seq, ...)`` over the rows after each row), which is spread over
time buckets instead of gathering a key in one task; longer patterns follow
the next-row pointer with equi-joins on the unique ``seq``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.chains import chain_members, split_by_group_size
from tidemark.functions.reuse import reuse
from tidemark.functions.scan import order_profile, running_scan


def with_next_row(
    df: DataFrame,
    key: str,
    ts_ms: str = "ts_ms",
    seq: str = "seq",
    fields: Sequence[str] = (),
    out: str = "nxt",
    distinct_on: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``out`` = struct(ts_ms, seq, *fields) of the key's next row (or null)."""
    nxt = F.struct(
        F.col(ts_ms).alias("ts_ms"), F.col(seq).alias("seq"), *[F.col(f).alias(f) for f in fields]
    )
    return running_scan(
        df,
        order=ts_ms,
        ties=[seq],
        keys=[key],
        aggs=[(out, "min", nxt)],
        inclusive=False,
        descending=True,
        distinct_on=distinct_on,
    )


def strict_sequence(
    df: DataFrame,
    key: str,
    is_step: Column,
    steps: int,
    within_ms: int,
    carry: Sequence[str],
    ts_ms: str = "ts_ms",
    seq: str = "seq",
    distinct_on: Sequence[str] | None = None,
) -> DataFrame:
    """``steps`` adjacent events of a key that all satisfy ``is_step``.

    The span ``last.ts_ms - first.ts_ms`` must be below ``within_ms``;
    matches may overlap.  Returns ``key``, then for every step ``i``
    (1-based) ``s{i}_seq``, ``s{i}_ts_ms`` and ``s{i}_<carry>``.
    """
    base = df.withColumn("_is_step", is_step)
    linked = with_next_row(base, key, ts_ms, seq, fields=[], distinct_on=distinct_on)
    # Each step of the pattern joins this table again; materialise it once.
    hits = reuse(
        linked.where(F.col("_is_step")).select(key, seq, ts_ms, *carry, F.col("nxt.seq").alias("_nxt_seq"))
    )

    def step(i: int) -> DataFrame:
        return hits.select(
            *([F.col(key)] if i == 1 else []),
            F.col(seq).alias(f"s{i}_seq"),
            F.col(ts_ms).alias(f"s{i}_ts_ms"),
            *[F.col(c).alias(f"s{i}_{c}") for c in carry],
            F.col("_nxt_seq").alias(f"_s{i}_nxt"),
        )

    out = step(1)
    for i in range(2, steps + 1):
        nxt = step(i)
        out = out.join(nxt, out[f"_s{i - 1}_nxt"] == nxt[f"s{i}_seq"], "inner")
    out = out.where(F.col(f"s{steps}_ts_ms") - F.col("s1_ts_ms") < F.lit(within_ms))
    return out.drop(*[f"_s{i}_nxt" for i in range(1, steps + 1)])


def sequence_timeout(
    df: DataFrame,
    key: str,
    is_first: Column,
    is_then: Column,
    within_ms: int,
    ts_ms: str = "ts_ms",
    seq: str = "seq",
    distinct_on: Sequence[str] | None = None,
) -> DataFrame:
    """For each ``first`` event: matched by a directly following ``then``
    within ``within_ms``, or timed out; anything else in time gives nothing.

    Returns ``key, first_seq, start_ms, route, decided_ms``.
    """
    base = df.withColumn("_is_then", is_then).withColumn("_is_first", is_first)
    linked = with_next_row(base, key, ts_ms, seq, fields=["_is_then"], distinct_on=distinct_on)
    firsts = linked.where(F.col("_is_first"))
    gap = F.col("nxt.ts_ms") - F.col(ts_ms)
    timed_out = F.col("nxt").isNull() | (gap >= F.lit(within_ms))
    route = F.when(timed_out, "timeout").when(F.col("nxt._is_then"), "matched")
    decided = F.when(timed_out, F.col(ts_ms) + F.lit(within_ms)).otherwise(F.col("nxt.ts_ms"))
    return (
        firsts.select(
            key,
            F.col(seq).alias("first_seq"),
            F.col(ts_ms).alias("start_ms"),
            route.alias("route"),
            decided.alias("decided_ms"),
        ).where(F.col("route").isNotNull())
    )


def deadline_monitor(
    df: DataFrame,
    key: str,
    is_create: Column,
    timeout_ms: int,
    ts_ms: str = "ts_ms",
    seq: str = "seq",
    watermark: str = "watermark_ms",
    fold_limit: int | None = None,
) -> DataFrame:
    """Every non-create reports 'paid'; a create left unpaid when its timer
    fires reports 'overdue'.

    Rows are taken in ``seq`` order with the feed ``watermark`` each met.
    A create is stored (timer at ``ts + timeout``) only when the key has no
    state; any other row turns a stored create into 'paid'.  Before a row,
    a timer with ``due <= watermark`` fires and clears the state; timers
    left at the end fire too.  Paid rows need no state at all.

    Keys with at most ``FOLD_LIMIT`` rows fold their state machine over
    their rows on the JVM (``F.aggregate``), one key per task.  Larger keys
    take a closed form that never gathers a key: because the watermark only
    grows, a create starts a timer exactly when the watermark it met reaches
    the due time of the previous started create, so the started creates form
    a chain (successors from two running scans, followed by pointer
    doubling), and a started create is overdue when the key's next non-create
    row is absent or met a watermark at or past its due time.

    Returns ``key, status, at_ms, seq``.
    """
    rows = reuse(
        df.select(key, seq, ts_ms, F.col(watermark).alias("_w"), is_create.alias("_is_create"))
    )
    paid = rows.where(~F.col("_is_create")).select(
        key, F.lit("paid").alias("status"), F.col(ts_ms).alias("at_ms"), F.col(seq).alias("seq")
    )
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    small, big = split_by_group_size(rows, [key], sizes, fold_limit)
    out = paid
    if small is not None:
        out = out.unionByName(_overdue_by_fold(small, key, timeout_ms, ts_ms, seq))
    if big is not None:
        out = out.unionByName(_overdue_by_chain(big, key, timeout_ms, ts_ms, seq))
    return out


_MON_OUT = "array<struct<at_ms:bigint,seq:bigint>>"


def _overdue_by_fold(rows: DataFrame, key: str, timeout_ms: int, ts_ms: str, seq: str) -> DataFrame:
    """Overdue creates of keys small enough to fold in one task."""
    ev = F.struct(
        F.col(seq).alias("seq"),
        F.col("_is_create").alias("c"),
        F.col(ts_ms).alias("t"),
        F.col("_w").alias("w"),
    )
    # Keys that never saw a create cannot emit 'overdue'.
    per_key = (
        rows.groupBy(key)
        .agg(F.array_sort(F.collect_list(ev)).alias("evs"), F.max(F.col("_is_create").cast("int")).alias("_any"))
        .where(F.col("_any") == 1)
    )
    init = F.struct(
        F.lit(0).alias("state"),
        F.lit(None).cast("bigint").alias("cseq"),
        F.lit(None).cast("bigint").alias("due"),
        F.array().cast(_MON_OUT).alias("out"),
    )

    def step(acc, x):
        fired = (acc["state"] != 0) & x["w"].isNotNull() & (x["w"] >= acc["due"])
        out1 = F.when(
            fired & (acc["state"] == 1),
            F.concat(acc["out"], F.array(F.struct(acc["due"].alias("at_ms"), acc["cseq"].alias("seq")))),
        ).otherwise(acc["out"])
        s1 = F.when(fired, F.lit(0)).otherwise(acc["state"])
        start = x["c"] & (s1 == 0)
        state = F.when(start, F.lit(1)).when(~x["c"] & (s1 == 1), F.lit(2)).otherwise(s1)
        cseq = F.when(start, x["seq"]).otherwise(acc["cseq"])
        due = F.when(start, x["t"] + F.lit(timeout_ms)).otherwise(acc["due"])
        return F.struct(state.alias("state"), cseq.alias("cseq"), due.alias("due"), out1.cast(_MON_OUT).alias("out"))

    def finish(acc):
        return F.when(
            acc["state"] == 1,
            F.concat(acc["out"], F.array(F.struct(acc["due"].alias("at_ms"), acc["cseq"].alias("seq")))),
        ).otherwise(acc["out"])

    folded = per_key.select(key, F.explode(F.aggregate("evs", init, step, finish)).alias("o"))
    return folded.select(
        key, F.lit("overdue").alias("status"), F.col("o.at_ms").alias("at_ms"), F.col("o.seq").alias("seq")
    )


def _overdue_by_chain(rows: DataFrame, key: str, timeout_ms: int, ts_ms: str, seq: str) -> DataFrame:
    """Overdue creates of keys of any size, without gathering a key."""
    creates = rows.where(F.col("_is_create")).select(
        key, seq, "_w", (F.col(ts_ms) + F.lit(timeout_ms)).alias("_due")
    )
    # Both seq-ordered scans below share one sizing of the seq column.
    profile = order_profile(rows, seq)
    # The create right after each create.
    nc = running_scan(
        creates, order=seq, keys=[key], aggs=[("_nc", "min", F.col(seq))], inclusive=False, descending=True,
        profile=profile,
    ).select(key, seq, "_due", "_nc")
    # The first create whose watermark reaches each create's due time: merge
    # creates (by watermark) and due times into one order per key; a due
    # time sorts before a watermark equal to it.
    probe = creates.where(F.col("_w").isNotNull()).select(
        key, F.col("_w").alias("_v"), F.lit(1).alias("_k"), F.col(seq).alias("_item"), F.lit(None).cast("long").alias("_q")
    ).unionByName(
        creates.select(
            key, F.col("_due").alias("_v"), F.lit(0).alias("_k"), F.lit(None).cast("long").alias("_item"), F.col(seq).alias("_q")
        )
    )
    fc = (
        running_scan(
            probe.withColumn("_tie", F.coalesce("_item", "_q")),
            order="_v",
            ties=["_k", "_tie"],
            keys=[key],
            aggs=[("_fc", "min", F.col("_item"))],
            descending=True,
        )
        .where(F.col("_k") == 0)
        .select(key, F.col("_q").alias(seq), "_fc")
    )
    linked = nc.join(fc, [key, seq], "left").withColumn(
        "_nxt", F.when(F.col("_nc").isNotNull() & F.col("_fc").isNotNull(), F.greatest("_nc", "_fc"))
    )
    started = chain_members(linked, key, seq, "_nxt")
    # The next non-create after every row, with the watermark it met.
    nn = running_scan(
        rows,
        order=seq,
        keys=[key],
        aggs=[("_nn", "min", F.when(~F.col("_is_create"), F.struct(F.col(seq).alias("s"), F.col("_w").alias("w"))))],
        inclusive=False,
        descending=True,
        profile=profile,
    ).where(F.col("_is_create")).select(key, seq, "_nn")
    due = creates.select(key, seq, "_due")
    return (
        started.join(due, [key, seq], "inner")
        .join(nn, [key, seq], "inner")
        .where(F.col("_nn").isNull() | (F.col("_nn.w") >= F.col("_due")))
        .select(key, F.lit("overdue").alias("status"), F.col("_due").alias("at_ms"), F.col(seq).alias("seq"))
    )
