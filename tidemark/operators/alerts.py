"""Threshold routing and timer-driven rising-value alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.chains import chain_members, split_by_group_size
from tidemark.functions.reuse import reuse
from tidemark.functions.scan import deal_out, order_profile, running_scan


def threshold_split(
    df: DataFrame, value: str, below: float = 0.0, main: str = "main", side: str = "alarm"
) -> DataFrame:
    """Every row once with ``route=main``; rows with ``value < below`` also
    once with ``route=side``.  One pass: each row explodes a one- or
    two-element route array, so both outputs come from a single scan."""
    routes = F.when(F.col(value) < F.lit(below), F.array(F.lit(main), F.lit(side))).otherwise(
        F.array(F.lit(main))
    )
    return df.withColumn("route", F.explode(routes))


_OUT = "array<struct<seq:bigint,t:bigint,v:double>>"


def rising_value_alerts(
    df: DataFrame,
    key: str,
    value: str,
    t_ms: str,
    seq: str = "seq",
    hold_ms: int = 3000,
    zero_is_unset: bool = True,
    distinct_on=None,
    monotone_time: bool = True,
    fold_limit: int | None = None,
) -> DataFrame:
    """Alert when a key's value keeps rising for ``hold_ms`` of ``t_ms``.

    Per key in ``seq`` order: a reading above its predecessor arms a timer
    (if none is pending) due ``hold_ms`` later; a reading not above it
    cancels the timer.  Before each reading a timer with ``due <= t`` fires
    and emits; a fired timer re-arms on the next rise.  A predecessor equal
    to 0.0 counts as "no predecessor" when ``zero_is_unset``.  Timers still
    pending at the end fire.

    The predecessor is a distributed running scan, and a run is named by the
    place of the reading that opened it, the last one that didn't rise.
    Re-arming depends on the previous firing.  Runs of consecutive rises with
    at most ``FOLD_LIMIT`` rows are folded on the JVM (``F.aggregate``), one
    run per task.  Longer runs, when ``t_ms`` never decreases in ``seq`` order
    (``monotone_time``, true of arrival times), take a closed form: their
    armed readings are a chain followed by pointer doubling, so no run is
    gathered anywhere.
    Returns ``key, armed_seq, armed_ms, alert_ms, armed_value``.
    """
    profile = order_profile(df, seq)
    prev = running_scan(
        df,
        order=seq,
        keys=[key],
        aggs=[("_prev", "prev", F.col(value)), ("_place", "sum", F.lit(1).cast("long"))],
        inclusive=False,
        profile=profile,
        distinct_on=distinct_on,
        bucket="_part",
    )
    p = F.col("_prev")
    absent = p.isNull()
    if zero_is_unset:
        absent = absent | (p == F.lit(0.0))
    rise = ~absent & (p < F.col(value))
    runs = _with_run_openings(prev.withColumn("_rise", rise).drop("_prev"), key, seq)
    n = profile[2]
    if not monotone_time:
        return _fire_runs_by_fold(runs, key, t_ms, value, seq, hold_ms, n)
    # A rise's place in its run is known, so no run has to be counted.
    sizes = runs.where(F.col("_rise")).select(key, "_grp", (F.col("_place") - F.col("_grp")).alias("_n"))
    small, big = split_by_group_size(runs, [key, "_grp"], sizes, fold_limit)
    parts = []
    if small is not None:
        parts.append(_fire_runs_by_fold(small, key, t_ms, value, seq, hold_ms, n))
    if big is not None:
        parts.append(_fire_runs_by_chain(big, key, t_ms, value, seq, hold_ms))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _with_run_openings(marked: DataFrame, key: str, seq: str) -> DataFrame:
    """Rises and the readings that end them, with ``_grp``, the place of the
    last reading before that didn't rise.

    It is nearly always in the same part of the scan, where ``marked`` already
    lies together.  Only the readings before the first opening of a part look
    it up among the earlier parts.
    """
    opening = F.when(~F.col("_rise"), F.col("_place"))
    earlier = Window.partitionBy(key, "_part").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    # Read for the openings of the parts and then for the rows.
    marked = reuse(marked.withColumn("_grp", F.max(opening).over(earlier)))
    parts = marked.groupBy(key, "_part").agg(F.max(opening).alias("_last"))
    earlier_parts = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(key, "_part", F.max("_last").over(earlier_parts).alias("_grp"))
    found = marked.where(F.col("_grp").isNotNull())
    looked_up = reuse(marked.where(F.col("_grp").isNull()).drop("_grp").join(carried, [key, "_part"]))
    # A reading right after an opening that doesn't rise either ends no run.
    return found.unionByName(looked_up).where(F.col("_rise") | (F.col("_place") > F.col("_grp") + 1)).drop("_part")


def _fire_runs_by_fold(runs: DataFrame, key: str, t_ms: str, value: str, seq: str, hold_ms: int, n: int) -> DataFrame:
    """Timers of runs small enough to fold in one task (``F.aggregate``).

    The ``n`` rows are dealt out first, as a task holds the lists of all its runs.
    """
    item = F.struct(F.col(seq).alias("seq"), F.col(t_ms).alias("t"), F.col(value).cast("double").alias("v"))
    tagged = runs.select(
        key,
        "_grp",
        F.when(F.col("_rise"), item).alias("_item"),
        F.when(~F.col("_rise"), F.col(t_ms)).alias("_term_t"),
    )
    grouped = (
        deal_out(tagged, [key, "_grp"], n)
        .groupBy(key, "_grp")
        .agg(F.array_sort(F.collect_list("_item")).alias("items"), F.max("_term_t").alias("term_t"))
        .where(F.size("items") > 0)
    )
    init = F.struct(F.col("items")[0].alias("armed"), F.array().cast(_OUT).alias("out"))

    def step(acc, x):
        fires = x["t"] >= acc["armed"]["t"] + F.lit(hold_ms)
        return F.struct(
            F.when(fires, x).otherwise(acc["armed"]).alias("armed"),
            F.when(fires, F.concat(acc["out"], F.array(acc["armed"]))).otherwise(acc["out"]).cast(_OUT).alias("out"),
        )

    def finish(acc):
        last_fires = F.col("term_t").isNull() | (F.col("term_t") >= acc["armed"]["t"] + F.lit(hold_ms))
        return F.when(last_fires, F.concat(acc["out"], F.array(acc["armed"]))).otherwise(acc["out"])

    fired = grouped.select(
        key,
        F.explode(
            F.aggregate(F.slice("items", 2, F.greatest(F.size("items") - 1, F.lit(0))), init, step, finish)
        ).alias("a"),
    )
    return fired.select(
        key,
        F.col("a.seq").alias("armed_seq"),
        F.col("a.t").alias("armed_ms"),
        (F.col("a.t") + F.lit(hold_ms)).alias("alert_ms"),
        F.col("a.v").alias("armed_value"),
    )


def _fire_runs_by_chain(runs: DataFrame, key: str, t_ms: str, value: str, seq: str, hold_ms: int) -> DataFrame:
    """Timers of each rising run without gathering the run.

    With ``t`` never decreasing in ``seq`` order, the reading that re-arms
    after an armed one is the later of "the next rise" and "the first rise
    at least ``hold_ms`` later" (two running scans); the armed readings are
    the chain from the run's first rise (pointer doubling).  An armed reading
    fires when a later one re-arms, or when the run's terminating non-rise
    comes at or after its due time, or when no row follows.
    """
    grp = F.struct(F.col(key).alias("k"), F.col("_grp").alias("r"))
    rises = runs.where(F.col("_rise")).select(
        key, grp.alias("_g"), seq, F.col(t_ms).alias("_t"), F.col(value).cast("double").alias("_v")
    )
    terms = runs.where(~F.col("_rise")).select(
        F.struct(F.col(key).alias("k"), F.col("_grp").alias("r")).alias("_g"), F.col(t_ms).alias("_term_t")
    )
    nxt_rise = running_scan(
        rises, order=seq, keys=["_g"], aggs=[("_nr", "min", F.col(seq))], inclusive=False, descending=True
    ).select("_g", seq, "_nr")
    probe = rises.select(
        "_g", F.col("_t").alias("_pv"), F.lit(1).alias("_pk"), F.col(seq).alias("_item"), F.lit(None).cast("long").alias("_q")
    ).unionByName(
        rises.select(
            "_g", (F.col("_t") + F.lit(hold_ms)).alias("_pv"), F.lit(0).alias("_pk"),
            F.lit(None).cast("long").alias("_item"), F.col(seq).alias("_q"),
        )
    )
    first_due = (
        running_scan(
            probe.withColumn("_tie", F.coalesce("_item", "_q")),
            order="_pv",
            ties=["_pk", "_tie"],
            keys=["_g"],
            aggs=[("_fd", "min", F.col("_item"))],
            descending=True,
        )
        .where(F.col("_pk") == 0)
        .select("_g", F.col("_q").alias(seq), "_fd")
    )
    linked = nxt_rise.join(first_due, ["_g", seq], "left").withColumn(
        "_nxt", F.when(F.col("_nr").isNotNull() & F.col("_fd").isNotNull(), F.greatest("_nr", "_fd"))
    )
    linked = reuse(linked)
    armed = chain_members(linked, "_g", seq, "_nxt")
    info = rises.select("_g", seq, "_t", "_v")
    fired = (
        armed.join(linked.select("_g", seq, "_nxt"), ["_g", seq], "inner")
        .join(info, ["_g", seq], "inner")
        .join(terms, "_g", "left")
        .where(
            F.col("_nxt").isNotNull()
            | F.col("_term_t").isNull()
            | (F.col("_term_t") >= F.col("_t") + F.lit(hold_ms))
        )
    )
    return fired.select(
        F.col("_g.k").alias(key),
        F.col(seq).alias("armed_seq"),
        F.col("_t").alias("armed_ms"),
        (F.col("_t") + F.lit(hold_ms)).alias("alert_ms"),
        F.col("_v").alias("armed_value"),
    )
