"""Caller logic: flat-map, per-task setup/teardown and whole-window apply.

These run user Python, so they use Arrow-batched pandas execution
(``mapInPandas`` / ``applyInPandas``); Spark still partitions and schedules
the work.  Prefer column expressions (and :func:`window_aggregate`) when the
logic can be written that way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

import tidemark._shipping as _shipping
from tidemark.operators.windows import with_window


def _schema(schema: T.StructType | str, spark) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return spark.createDataFrame([], schema).schema


def flat_map_rows(df: DataFrame, fn: Callable[..., Iterable[tuple]], schema: T.StructType | str) -> DataFrame:
    """Call ``fn(*values)`` with the column values of every row; it yields
    zero or more output tuples matching ``schema``.

    Rows travel in Arrow batches that are read and built column by column.
    Nulls arrive as None and stay apart from NaN.
    """
    out_schema = _schema(schema, df.sparkSession)
    arrow = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [out for row in zip(*(column.to_pylist() for column in batch.columns)) for out in fn(*row)]
            columns = zip(*found) if found else [()] * len(arrow)
            yield pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, out_schema)


def partition_transform(
    df: DataFrame,
    fn: Callable[[pd.DataFrame, Any], pd.DataFrame],
    schema: T.StructType | str,
    setup: Callable[[], Any] = lambda: None,
    teardown: Callable[[Any], None] = lambda resource: None,
) -> DataFrame:
    """Run ``fn(batch, resource)`` over each task's rows.

    ``setup()`` runs once per task before the first batch (e.g. opening a
    connection) and ``teardown(resource)`` once after the last, also when
    the task fails part-way.
    """
    out_schema = _schema(schema, df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        try:
            for pdf in batches:
                yield fn(pdf, resource)
        finally:
            teardown(resource)

    return df.mapInPandas(run, out_schema)


def window_apply(
    df: DataFrame,
    keys: str | Sequence[str],
    time_ms: str,
    size_ms: int,
    fn: Callable[..., pd.DataFrame],
    schema: T.StructType | str,
    vectorized: bool = False,
) -> DataFrame:
    """Call ``fn(key, window_start_ms, window_end_ms, rows)`` once per key and
    tumbling window with all of that window's rows.

    With ``vectorized=True`` ``fn(rows)`` is called instead with a pandas
    DataFrame of several complete windows (the key columns,
    ``window_start_ms`` and ``window_end_ms`` included), so per-window logic
    can run as one pandas group-by per batch; no window is ever split
    between calls.

    Rows are hash-partitioned by (key, window) and sorted within each task,
    so a window's rows arrive together; one Python pass per task walks the
    Arrow batches and hands each complete window to ``fn`` (a window that
    spans two batches is carried over).  This avoids a JVM/Python round trip
    per window.  The whole window is handed to one call, as the semantics
    require; its size is bounded by the window length times the key's rate.
    Use :func:`tidemark.operators.windows.window_aggregate` when the logic is
    a mergeable aggregate, which is combined before the shuffle instead.
    """
    k = [keys] if isinstance(keys, str) else list(keys)
    out_schema = _schema(schema, df.sparkSession)
    gcols = [*k, "window_start_ms", "window_end_ms"]
    # An explicit partition count: the Python calls are CPU-bound, and
    # adaptive execution would otherwise merge a small shuffle into a few
    # partitions and run them on a few cores.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = with_window(df, time_ms, size_ms).repartition(parts, *gcols).sortWithinPartitions(*gcols)
    nk = len(k)

    def call(key, rows: pd.DataFrame) -> pd.DataFrame:
        key = key if isinstance(key, tuple) else (key,)
        return fn(tuple(key[:nk]), int(key[nk]), int(key[nk + 1]), rows.reset_index(drop=True))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if not len(pdf):
                continue
            h = pd.util.hash_pandas_object(pdf[gcols], index=False).to_numpy()
            other = np.flatnonzero(h != h[-1])
            cut = int(other[-1]) + 1 if len(other) else 0
            done, carry = pdf.iloc[:cut], pdf.iloc[cut:]
            if vectorized:
                if len(done):
                    yield fn(done.reset_index(drop=True))
                continue
            outs = [call(key, g) for key, g in done.groupby(gcols, sort=False, dropna=False)]
            if outs:
                yield pd.concat(outs, ignore_index=True)
        if carry is not None and len(carry):
            if vectorized:
                yield fn(carry.reset_index(drop=True))
            else:
                key = tuple(carry.iloc[0][gcols])
                yield call(key, carry)

    return ordered.mapInPandas(run, out_schema)
