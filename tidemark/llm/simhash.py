"""Near-duplicate texts by SimHash fingerprints and vantage-point trees.

A text's 64-bit fingerprint is the bitwise majority over the hashes of its
word shingles, so texts that share most shingles differ in few bits.  All
fingerprints within ``max_bits`` of each other are found exactly:

1. The 64 bits are cut into three segments.  Two fingerprints that differ in
   at most ``max_bits`` bits differ in at most a third of that in one of them.
2. Every segment has a vantage-point tree.  A level halves the fingerprints by
   their Hamming distance to a vantage point; by the triangle inequality two
   close values can part only next to the cut, so only fingerprints near it
   visit the other side as well.
3. A leaf compares its visitors with its own fingerprints on all 64 bits and
   returns stars instead of pairs, so a large group of near copies gives as
   many links as it has members.

Equal fingerprints are merged first, so exact copies never meet in a leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import tidemark._shipping as _shipping
from tidemark.functions.components import connected_components
from tidemark.llm.storage import stored

SEGMENTS = (0, 21, 42, 64)
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def fingerprint(data: bytes, words: int = 4) -> int:
    """Unsigned 64-bit SimHash of one text.

    ASCII letters are lower-cased; a text of fewer than ``words`` words is one
    shingle, one without words has the fingerprint 0.
    """
    parts = data.lower().split()
    if not parts:
        return 0
    size = min(words, len(parts))
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(size))))
    n = len(parts) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    lanes = hashes.view(np.uint8).reshape(n, 8)
    ones = np.concatenate([np.bincount(lanes[:, i], minlength=256) @ _BITS_OF_BYTE for i in range(8)])
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def with_fingerprint(docs: DataFrame, text: str = "text", words: int = 4, out: str = "fingerprint") -> DataFrame:
    """Add the SimHash of ``text`` as a signed long; a null text counts as empty."""

    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = np.fromiter((fingerprint(t or b"", words) for t in batch), np.uint64, len(batch))
            yield pd.Series(found.view(np.int64))

    return docs.withColumn(out, simhash(F.col(text).cast("binary")))


def _segment(values: np.ndarray, k: int) -> np.ndarray:
    lo, hi = SEGMENTS[k], SEGMENTS[k + 1]
    return (values >> np.uint64(lo)) & np.uint64((1 << (hi - lo)) - 1)


def _fit_trees(sample: np.ndarray, levels: int) -> list[list[tuple[int, int]]]:
    """Per segment and level a vantage point and the median distance to it."""
    trees = []
    for k in range(3):
        part = _segment(sample, k)
        points = part[np.linspace(0, len(part) - 1, levels).astype(int)] if levels else []
        trees.append([(int(p), int(np.median(np.bitwise_count(part ^ p)))) for p in points])
    return trees


def _leaves(values: np.ndarray, trees: list, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Index, leaf and whether it is the own leaf, for each leaf a value visits."""
    for k, tree in enumerate(trees):
        part = _segment(values, k)
        index, leaf, own = np.arange(len(values)), np.full(len(values), k + 1, np.int64), np.ones(len(values), bool)
        for point, cut in tree:
            away = np.bitwise_count(part ^ np.uint64(point)).astype(np.int64)[index]
            far = away > cut
            near_cut = np.where(far, away - radius <= cut, away + radius > cut)
            crossing = np.flatnonzero(near_cut)
            index = np.concatenate([index, index[crossing]])
            leaf = np.concatenate([2 * leaf + far, 2 * leaf[crossing] + ~far[crossing]])
            own = np.concatenate([own, np.zeros(len(crossing), bool)])
        yield index, 4 * leaf + k, own


def _stars(visitors: np.ndarray, members: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect each visitor and all members within ``max_bits`` of it."""
    group = np.arange(len(members))
    joined, anchor = [], []
    step = max(1, 500_000 // max(1, len(members)))
    for at in range(0, len(visitors), step):
        block = visitors[at : at + step]
        row, column = np.nonzero(np.bitwise_count(block[:, None] ^ members[None, :]) <= max_bits)
        other = block[row] != members[column]
        for r in np.unique(row[other]):
            near = column[np.searchsorted(row, r) : np.searchsorted(row, r, "right")]
            groups = np.unique(group[near])
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
            joined.append(block[r])
            anchor.append(near[0])
    moved = np.flatnonzero(group != np.arange(len(members)))
    u = np.concatenate([np.array(joined, np.uint64), members[moved]])
    v = np.concatenate([members[group[np.array(anchor, int)]], members[group[moved]]])
    return u[u != v], v[u != v]


def fingerprint_links(prints: DataFrame, max_bits: int = 4, leaf: int = 1000, sample: int = 4096) -> DataFrame:
    """Links ``u, v`` that connect all distinct fingerprints within ``max_bits``.

    ``prints`` has one column ``fingerprint`` of distinct longs.  ``sample``
    bounds the values that place the trees' cuts; every value is indexed.
    """
    spark = prints.sparkSession
    n = prints.count()
    levels = max(0, int(np.ceil(np.log2(max(1, n) / leaf))))
    rows = prints.orderBy(F.xxhash64("fingerprint")).limit(sample).collect() if levels else []
    trees = _fit_trees(np.array([r[0] for r in rows], np.int64).view(np.uint64), levels)
    radius = max_bits // 3

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64)
            for index, cell, own in _leaves(values.view(np.uint64), trees, radius):
                yield pd.DataFrame({"leaf": cell, "fingerprint": values[index], "own": own})

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        values = group["fingerprint"].to_numpy(np.int64).view(np.uint64)
        members = np.sort(values[group["own"].to_numpy(bool)])
        u, v = _stars(np.sort(values), members, max_bits) if len(members) else (values[:0], values[:0])
        return pd.DataFrame({"u": u.view(np.int64), "v": v.view(np.int64)})

    visits = prints.mapInPandas(visit, "leaf long, fingerprint long, own boolean")
    return visits.groupBy("leaf").applyInPandas(compare, "u long, v long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, max_bits: int = 4) -> DataFrame:
    """``key, fingerprint, component_id``: one row per document.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest key that links lead to, the
    document's own included.  Null and empty texts have the fingerprint 0 and
    are linked like any other; a document without a key takes part but never
    names a component while another member has a key.
    """
    marked = stored(
        with_fingerprint(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", words).drop("text")
    )
    firsts = stored(marked.groupBy("fingerprint").agg(F.min("key").alias("first")))
    roots = connected_components(fingerprint_links(firsts.select("fingerprint"), max_bits))
    linked = firsts.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    names = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = stored(linked.join(names, "root").select("fingerprint", "component_id"))
    return marked.join(groups, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    The one whose key names the group stays; rows without a key always do.
    """
    groups = near_duplicates(docs, key, text, words, max_bits)
    dropped = stored(groups.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("_dropped")))
    return docs.join(dropped, docs[key] == dropped["_dropped"], "left_anti")
