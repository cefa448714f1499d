"""Connected components of an undirected graph given as pairs of numbers or strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.reuse import reuse


def _nearest(edges: DataFrame) -> DataFrame:
    """Each edge with the smallest neighbour ``low`` of its ``u`` (or u itself)."""
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    return edges.join(low, "u").withColumn("low", F.least("u", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges(u, v)``; root is the smallest node.

    Alternates two steps until nothing changes: every larger neighbour of a
    node is linked to the smallest one around it, then so is every smaller
    neighbour.  Components shrink to stars in a logarithmic number of rounds,
    and no round holds a component in one place.  Loops and repeated edges
    are ignored; nodes without any other neighbour are not returned.
    """
    stars = reuse(
        edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .where("u <> v")
        .distinct(),
        required=True,
    )
    seen = None
    while True:
        now = tuple(stars.agg(F.count("u"), F.sum(F.xxhash64("u", "v") % 1_000_003)).first())
        if now == seen or not now[0]:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = now
        both = stars.unionAll(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        outer = _nearest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        inner = _nearest(outer.distinct())
        stars = reuse(
            inner.select("u", F.col("low").alias("v"))
            .unionAll(inner.select(F.col("v").alias("u"), F.col("low").alias("v")))
            .where("u <> v")
            .distinct(),
            required=True,
        )
