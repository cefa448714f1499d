"""Score the quality of texts with boosted trees over simple statistics.

A text becomes a row of statistics: what its characters are, how long and how
varied its words and lines are, how well it compresses.  Spark fits the trees
on all labelled rows; it gathers histograms of binned statistics on the
executors to choose the splits, so the labels may be as many as the texts.  The
fitted trees are flattened into a few arrays, and a batch of texts walks down all
trees at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import tidemark._shipping as _shipping
from tidemark.llm.hashing import word_bounds
from tidemark.llm.storage import stored

#: Character classes; all other bytes are class 0.
CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "space": b" ", "line": b"\n",
    "stop": b".", "comma": b",;:", "mark": b"!?", "symbol": b"#*$%&|<>", "quote": b"\"'()[]{}", "join": b"-_/\\=+@~^`", "beyond ASCII": bytes(range(128, 256)),
}
CLASS = np.zeros(256, np.uint8)
for _i, _members in enumerate(CLASSES.values(), 1):
    CLASS[list(_members)] = _i


def statistics(data: bytes) -> list[float]:
    """The statistics of one text in UTF-8; an empty text has zeros."""
    starts, ends = word_bounds(data)
    if not len(starts):
        return [0.0] * (len(CLASSES) + 11)
    shares = np.bincount(CLASS[np.frombuffer(data, np.uint8)], minlength=len(CLASSES) + 1)[1:] / len(data)
    lengths, words = ends - starts, data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return [
        *shares, np.log1p(len(data)), np.log1p(len(words)), lengths.mean(), lengths.std(), np.log1p(lengths.max()), (lengths > 10).mean(), (lengths < 4).mean(),
        len(set(words)) / len(words), len(set(lines)) / len(lines), np.log1p(len(data) / len(lines)), len(zstandard.compress(data, 1)) / len(data),
    ]


class Trees(NamedTuple):
    """All nodes of all trees; a leaf leads to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of statistics."""
        at = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            low = np.take_along_axis(rows, self.feature[at], 1) <= self.threshold[at]
            at = np.where(low, self.left[at], self.right[at])
        return 1 / (1 + np.exp(-2 * self.value[at].sum(1)))


def flattened(model) -> Trees:
    """The arrays of a fitted model, each tree's weight included in its values."""
    nodes, roots = [], []

    def add(node, weight: float) -> int:
        at = len(nodes)
        nodes.append((0, 0.0, at, at, weight * node.prediction()))
        if node.subtreeDepth():
            split = node.split()
            left, right = add(node.leftChild(), weight), add(node.rightChild(), weight)
            nodes[at] = (split.featureIndex(), split.threshold(), left, right, 0.0)
        return at

    for tree, weight in zip(model.trees, model.treeWeights):
        roots.append(add(tree._call_java("rootNode"), weight))
    columns = [np.array(c) for c in zip(*nodes)]
    return Trees(*columns, np.array(roots), max(tree.depth for tree in model.trees))


#: Without labels every text scores 0.5.
UNTRAINED = Trees(*(np.zeros(1, t) for t in (int, float, int, int, float, int)), 0)


def fitted(rows: DataFrame, trees: int = 30, depth: int = 4) -> Trees:
    """Trees for ``rows(statistics, label)``."""
    rows = rows.select(array_to_vector("statistics").alias("features"), F.col("label").cast("double").alias("label"))
    if rows.isEmpty():
        return UNTRAINED
    return flattened(GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=64, stepSize=0.2, minInstancesPerNode=5, seed=1).fit(rows))


def scored(
    docs: DataFrame, labels: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", label: str = "quality", least: float = 0.7
) -> DataFrame:
    """``key, held_out, score, predicted`` for every document.

    ``labels(key, label)`` says 1 for good texts and 0 for others; documents
    where ``held_out`` is true are not learnt from.  ``predicted`` is 1 from a
    score of ``least``.  Null texts count as empty; rows without a key are
    scored like others.  Null labels are ignored.
    """

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([np.array(statistics(t or b"")) for t in texts], dtype=object)

    rows = docs.select(
        F.col(key).alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"), measure(F.col(text).cast("binary")).alias("statistics")
    )
    rows = stored(rows)
    known = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).where("label in (0, 1)")
    model = fitted(rows.where("not held_out").join(known, "key"))

    @F.pandas_udf("double")
    def score(batch: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(batch)) if len(batch) else [], dtype=float)

    found = rows.select(F.col("key").alias(key), "held_out", score("statistics").alias("score"))
    return found.withColumn("predicted", (F.col("score") >= least).cast("int"))
