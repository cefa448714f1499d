"""Time columns as epoch milliseconds.

Every operator works on ``bigint`` epoch milliseconds, rounded down, so that
results do not depend on the session time zone or on microsecond noise in
the stored timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms(col: str | Column) -> Column:
    """Timestamp -> epoch milliseconds, rounded down (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_millis(c)


def window_start(ms: str | Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window ``[start, start + size)``."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return (F.floor(c / F.lit(size_ms)) * F.lit(size_ms)).cast("long")


def ms_to_ts(ms: str | Column) -> Column:
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_millis(c)
