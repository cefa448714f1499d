"""Stateless transforms: projection, filtering, tokenising, unions, co-maps.

They are plain DataFrame expressions with one body for tables and streams.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.lines import split_fields


def project(df: DataFrame, *cols: str | Column) -> DataFrame:
    """One output row per input row."""
    return df.select(*cols)


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    return df.where(predicate)


def tokenize(df: DataFrame, text: str, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per space-separated token: ``*keep, pos, word``.

    See :mod:`tidemark.functions.lines` for the splitting rules; case,
    punctuation, tabs and Unicode stay as they are.
    """
    return df.select(*keep, F.posexplode(split_fields(text)).alias("pos", "word"))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Merge same-typed feeds, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def co_map(
    a: DataFrame,
    b: DataFrame,
    cols_a: Mapping[str, Column],
    cols_b: Mapping[str, Column],
    sides: tuple[str, str] = ("a", "b"),
) -> DataFrame:
    """Map two differently typed feeds to one row type, tagged by ``side``.

    Stateless and not a join: each side is projected on its own and the two
    are concatenated, so no shuffle happens.
    """
    pa = a.select(F.lit(sides[0]).alias("side"), *[c.alias(n) for n, c in cols_a.items()])
    pb = b.select(F.lit(sides[1]).alias("side"), *[c.alias(n) for n, c in cols_b.items()])
    return pa.unionByName(pb, allowMissingColumns=True)
