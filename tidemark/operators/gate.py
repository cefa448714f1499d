"""Control gate: pass a key's rows only while a timed command holds it open.

A command arriving at ``a`` with duration ``d`` opens its key's gate at
``a`` and schedules a close at ``a + d``.  Every scheduled close closes the
gate, so a second command never extends the first.  At equal times closes
apply first, then opens, then data rows.

This is an as-of semi-join: a data row passes when the latest gate event at
or before it is an open, i.e. when the latest open time is at least the
latest close time.  Both are running maxima over one ordered union of
events, computed with the bucketed running scan so a key with most of the
commands or data is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.reuse import reuse
from tidemark.functions.scan import running_scan

_CLOSE, _OPEN, _DATA = 0, 1, 2


def control_gate(
    data: DataFrame,
    commands: DataFrame,
    key: str,
    data_ms: str,
    command_ms: str,
    duration_ms: str,
    seq: str = "seq",
    dedupe_data: bool = False,
) -> DataFrame:
    """``data`` rows that arrive while their key's gate is open.

    Commands with a null or non-positive duration are ignored.  With
    ``dedupe_data`` data rows sharing a ``seq`` (replays) count once; the
    de-duplication rides on the scan's own shuffle.  Returns the columns of
    ``data`` unchanged.
    """
    cmds = commands.where(F.col(duration_ms) > 0).select(
        F.col(key).alias("_g_key"), F.col(command_ms).alias("_g_at"), F.col(duration_ms).alias("_g_d"), F.col(seq).alias("_g_seq")
    )
    opens = cmds.select(
        "_g_key",
        F.col("_g_at").alias("_g_t"),
        F.lit(_OPEN).alias("_g_kind"),
        F.col("_g_at").alias("_g_open"),
        F.lit(None).cast("long").alias("_g_close"),
        "_g_seq",
    )
    closes = cmds.select(
        "_g_key",
        (F.col("_g_at") + F.col("_g_d")).alias("_g_t"),
        F.lit(_CLOSE).alias("_g_kind"),
        F.lit(None).cast("long").alias("_g_open"),
        (F.col("_g_at") + F.col("_g_d")).alias("_g_close"),
        "_g_seq",
    )
    rows = data.select(
        "*",
        F.col(key).alias("_g_key"),
        F.col(data_ms).alias("_g_t"),
        F.lit(_DATA).alias("_g_kind"),
        F.lit(None).cast("long").alias("_g_open"),
        F.lit(None).cast("long").alias("_g_close"),
        F.col(seq).alias("_g_seq"),
    )
    events = rows.unionByName(opens, allowMissingColumns=True).unionByName(
        closes, allowMissingColumns=True
    )
    events = events.withColumn("_g_ord", F.col("_g_t") * F.lit(4) + F.col("_g_kind"))
    scanned = running_scan(
        events,
        order="_g_ord",
        ties=["_g_seq"],
        keys=["_g_key"],
        aggs=[("_g_last_open", "max", F.col("_g_open")), ("_g_last_close", "max", F.col("_g_close"))],
        distinct_on=["_g_seq", "_g_kind"] if dedupe_data else None,
    )
    is_open = F.col("_g_last_open").isNotNull() & (
        F.col("_g_last_close").isNull() | (F.col("_g_last_open") >= F.col("_g_last_close"))
    )
    return scanned.where((F.col("_g_kind") == _DATA) & is_open).select(*data.columns)


def gate_audit(
    data: DataFrame,
    commands: DataFrame,
    key: str,
    data_ms: str,
    command_ms: str,
    duration_ms: str,
    seq: str = "seq",
) -> DataFrame:
    """Per command: the data rows it let through and how long its gate stayed open.

    A command that finds the gate closed opens it until the next scheduled
    close of any command; one that finds it open lets nothing through.  The
    openings of a key never overlap, so every data row belongs to the latest
    opening at or before it, if that has not been closed yet.  Rows sharing a
    ``seq`` count once.  Returns ``seq, key, command_ms, duration_ms, n,
    open_ms``.
    """
    cmds = commands.where(F.col(duration_ms) > 0).dropDuplicates([seq]).select(
        F.col(key).alias("_key"), F.col(seq).alias("_seq"), F.col(command_ms).alias("_at"), F.col(duration_ms).alias("_for")
    )
    closes = cmds.select("_key", "_seq", (F.col("_at") + F.col("_for")).alias("_t"), F.lit(_CLOSE).alias("_kind"))
    events = cmds.withColumns({"_t": F.col("_at"), "_kind": F.lit(_OPEN)}).unionByName(closes, allowMissingColumns=True)
    events = events.withColumn("_ord", F.col("_t") * 4 + F.col("_kind"))
    order = dict(order="_ord", ties=["_seq"], keys=["_key"], inclusive=False)
    closed_at = F.when(F.col("_kind") == _CLOSE, F.col("_t"))
    events = running_scan(
        events, aggs=[("_opened", "max", F.when(F.col("_kind") == _OPEN, F.col("_t"))), ("_closed", "max", closed_at)], **order
    )
    events = running_scan(events, aggs=[("_until", "min", closed_at)], descending=True, **order)
    found_open = F.coalesce(F.col("_opened") >= F.coalesce("_closed", "_opened"), F.lit(False))
    audited = reuse(
        events.where(F.col("_kind") == _OPEN).select(
            "_key", "_seq", "_at", "_for", F.when(~found_open, F.col("_until")).alias("_until")
        )
    )

    openings = audited.where("_until is not null").select(
        "_key", "_seq", F.col("_at").alias("_t"), F.lit(_OPEN).alias("_kind"), F.struct("_at", "_seq", "_until").alias("_opening")
    )
    rows = data.select(F.col(key).alias("_key"), F.col(seq).alias("_seq"), F.col(data_ms).alias("_t"), F.lit(_DATA).alias("_kind"))
    rows = rows.unionByName(openings, allowMissingColumns=True).withColumn("_ord", F.col("_t") * 4 + F.col("_kind"))
    rows = running_scan(
        rows, order="_ord", ties=["_seq"], keys=["_key"], aggs=[("_by", "max", F.col("_opening"))], distinct_on=["_seq", "_kind"]
    )
    passed = rows.where((F.col("_kind") == _DATA) & (F.col("_t") < F.col("_by._until")))
    counts = passed.groupBy(F.col("_by._seq").alias("_seq")).agg(F.count(F.lit(1)).alias("n"))
    return audited.join(counts, "_seq", "left").select(
        F.col("_seq").alias(seq),
        F.col("_key").alias(key),
        F.col("_at").alias(command_ms),
        F.col("_for").alias(duration_ms),
        F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce(F.col("_until") - F.col("_at"), F.lit(0)).alias("open_ms"),
    )
