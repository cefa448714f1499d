"""Keyed rolling aggregates that emit once per input row.

A keyed rolling aggregate over a stream emits the key's updated value for
every row.  On a table that is a running aggregate per key in arrival
order; the bucketed running scan keeps a hot key (a popular word, a sensor
that reports all the time) from landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scan import running_scan


def running_min(
    df: DataFrame,
    key: str,
    value: str,
    first_field: str,
    seq: str = "seq",
    distinct_on: Sequence[str] | None = None,
) -> DataFrame:
    """Per row: the key's minimum ``value`` so far (``min_<value>``) and
    ``first_<field>`` from the key's first row, which a min over one field
    leaves unchanged.  Adds ``min_temperature``-style and ``first_*``
    columns named after ``value`` and ``first_field``."""
    first = F.struct(F.col(seq).alias("s"), F.col(first_field).alias("f"))
    out = running_scan(
        df,
        order=seq,
        keys=[key],
        aggs=[(f"min_{value}", "min", F.col(value)), ("_first", "min", first)],
        distinct_on=distinct_on,
    )
    return out.withColumn(f"first_{first_field}", F.col("_first.f")).drop("_first")


def running_count(
    df: DataFrame,
    key: str,
    order: str,
    ties: Sequence[str] = (),
    out: str = "n",
) -> DataFrame:
    """Per row: how many rows of its key came at or before it."""
    return running_scan(df, order=order, ties=ties, keys=[key], aggs=[(out, "sum", F.lit(1))])
