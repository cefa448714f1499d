"""Parsing of space-separated text lines, entirely with JVM-side expressions.

Lines are split the way the original socket jobs split them: trailing
U+0020 spaces are removed, then the line is cut at every single U+0020, so a
double or leading space yields an empty field.  An empty line yields one
empty field; a line made only of spaces yields none.  Tabs, no-break spaces
and other blanks stay inside the fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field patterns (Java regex, ASCII digits only).
# signed integer: optional '-' then digits
INTEGER_FIELD = r"\A-?[0-9]+\z"
# unsigned digits only, e.g. epoch milliseconds
DIGITS_FIELD = r"\A[0-9]+\z"
# plain decimal: optional sign, digits with at most one '.', at least one digit
DECIMAL_FIELD = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
# plain decimal with an optional exponent
DECIMAL_EXP_FIELD = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rtrim_spaces(line: str | Column) -> Column:
    """Remove trailing U+0020 only (other blanks are kept)."""
    return F.rtrim(_col(line), F.lit(" "))


def split_fields(line: str | Column) -> Column:
    """``array<string>`` of fields; see the module docstring for the rules."""
    c = _col(line)
    trimmed = rtrim_spaces(c)
    return (
        F.when((c != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def field(fields: Column, i: int) -> Column:
    """1-based field access that yields null past the end."""
    return F.get(fields, i - 1)


def matches(c: Column, pattern: str) -> Column:
    """True when ``c`` is non-null and fully matches ``pattern``."""
    return c.isNotNull() & c.rlike(pattern)
