"""Remove strings that occur more than once, by a depth-limited radix sort.

A suffix array sorts all suffixes of a corpus to their full depth.  To find
strings of ``size`` bytes that repeat, sorting by the first ``size`` bytes is
enough, and suffixes that are alone in their group after any digit can be
left out of the next.  The digits, from the most significant one:

1. The *anchor* of a string: the ``GRAM`` bytes inside it with the smallest
   hash.  Neighbouring strings mostly share one, so a run of them is one row,
   about one for 170 bytes of text.  Equal strings have equal anchors.
2. The whole stretch of text that a run covers.  All strings of a stretch that
   occurs twice are repeated, and one copy of it stands for the others.
3. Where an anchor has different stretches, the strings themselves, eight
   bytes a pass up to ``size``.  Groups that are left are exactly the strings
   that occur in several stretches.

A passage that very many documents share gets a different stretch from each of
them where it meets their own text.  Such a crowded anchor does not fit one
task, so its strings take all their digits at once: they are shuffled by a
128-bit hash of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

import tidemark._shipping as _shipping
from tidemark.llm.hashing import BYTE_VALUES, covered, mix, window_hashes
from tidemark.llm.storage import stored

GRAM = 48
#: Longest part of a text that is searched for anchors at once.
PART = 1 << 22
#: Different stretches of one anchor that one task compares, some 200 MB at work.
CROWD = 5000


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    step = 1
    while 2 * step <= size:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = size - step
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchored_runs(data: bytes, size: int) -> list[tuple[int, int, int, int]]:
    """``anchor hash, anchor, first, last``: all strings of ``size`` bytes by anchor.

    ``first`` and ``last`` are the starts of the run's first and last string.
    """
    runs = []
    for part in range(0, len(data) - size + 1, PART):
        raw = np.frombuffer(data, np.uint8, min(len(data) - part, PART + size - 1), part)
        grams = window_hashes(BYTE_VALUES[raw], GRAM)
        ranked = (grams >> np.uint64(23) << np.uint64(23)) | np.arange(len(grams), dtype=np.uint64)
        anchor = (_sliding_min(ranked, size - GRAM + 1) & np.uint64((1 << 23) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], len(anchor)) - 1
        at = anchor[first]
        runs += zip(grams[at].view(np.int64).tolist(), (at + part).tolist(), (first + part).tolist(), (last + part).tolist())
    return runs


def _changes(*keys: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before them; the first one does."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


def _several(rows: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of groups with more than one row, and their groups."""
    group = np.cumsum(new)
    several = np.bincount(group)[group] > 1
    return rows[several], group[several]


def repeated_strings(texts: list[bytes], firsts: np.ndarray, size: int) -> list[np.ndarray]:
    """For each text, which of its strings of ``size`` bytes occur in another.

    ``firsts`` are numbers that two texts must share, counted from their first
    string, for strings at that distance to be compared at all: group and
    anchor position, as rows of (group, position).
    """
    raw = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    digits = np.ndarray(len(raw) - 7, ">u8", raw, strides=(1,))
    counts = np.array([len(t) - size + 1 for t in texts])
    text = np.repeat(np.arange(len(texts)), counts)
    within = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    lengths = np.array([len(t) for t in texts])
    start = (np.cumsum(lengths) - lengths)[text] + within
    keys = (firsts[text, 1] - within, firsts[text, 0])
    left = np.lexsort(keys)
    left, group = _several(left, _changes(*(k[left] for k in keys)))
    for depth in range(0, size, 8):
        if not len(left):
            break
        # The last digit overlaps the one before it if size is no multiple of 8.
        digit = digits[start[left] + min(depth, size - 8)].astype(np.uint64)
        # Most groups agree in a digit; only the others are sorted by it.
        new = _changes(group)
        heads = np.flatnonzero(new)
        differ = np.logical_or.reduceat(_changes(digit) & ~new, heads)
        mixed = np.repeat(differ, np.diff(heads, append=len(left)))
        if not mixed.any():
            continue
        order = np.lexsort((digit[mixed], group[mixed]))
        left[mixed], digit[mixed] = left[mixed][order], digit[mixed][order]
        left, group = _several(left, _changes(group, digit))
    again = np.zeros(len(text), bool)
    again[left] = True
    return np.split(again, np.cumsum(counts)[:-1])


def spread_repeats(stretches: DataFrame, size: int) -> DataFrame:
    """``key, start, stop``: strings of ``size`` bytes that several stretches hold.

    ``stretches`` has ``key``, ``first`` (where its bytes start in the text)
    and ``bytes``, and holds no string twice in a row.  Tasks send each string
    once for every 2000 stretches, so one that all of them share stays small.
    """

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 2000):
                part = batch.iloc[i : i + 2000]
                raw = BYTE_VALUES[np.frombuffer(b"".join(part["bytes"]), np.uint8)]
                lengths = part["bytes"].str.len().to_numpy()
                counts = lengths - size + 1
                within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                at = np.repeat(np.cumsum(lengths) - lengths, counts) + within
                found = pd.DataFrame(
                    {
                        "h1": window_hashes(raw, size)[at].view(np.int64),
                        "h2": window_hashes(mix(raw, 99), size)[at].view(np.int64),
                        "key": np.repeat(part["key"].to_numpy(), counts),
                        "start": np.repeat(part["first"].to_numpy(), counts) + within,
                    }
                )
                again = found.duplicated(["h1", "h2"], keep=False)
                yield found[~found.duplicated(["h1", "h2"])].assign(known=False)
                # Known to be repeated: grouped by place, just to spread them.
                known = found[again]
                yield known.assign(h1=known["key"], h2=known["start"], known=True)

    rows = stretches.select("key", "first", "bytes").mapInPandas(strings, "h1 long, h2 long, key long, start int, known boolean")
    copies = F.count(F.lit(1)).over(Window.partitionBy("h1", "h2", "known"))
    return rows.withColumn("copies", copies).where("known or copies > 1").select("key", "start", (F.col("start") + size).alias("stop"))


def _ranges(first: int, again: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(again.astype(np.int8), prepend=0, append=0))
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        yield first + a, first + b - 1 + size


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 400) -> DataFrame:
    """``key, n_bytes, n_removed, n_spans, kept`` for every document.

    Every byte inside a string of ``size`` bytes that also starts anywhere
    else, in the same or another document, is removed; ``kept`` holds the
    other bytes and ``n_spans`` is the number of gaps.  Null texts count as
    empty.  Keys should be unique: rows that share one count as different
    texts and lose what either repeats.  Rows without a key are kept whole.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    texts = rows.where("key is not null")

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["anchor", "at", "first", "last", "key", "c1", "c2"]
        for batch in batches:
            found = []
            for k, data in zip(batch["key"], batch["text"]):
                for anchor, at, first, last in anchored_runs(data, size):
                    stretch = xxhash.xxh3_128_digest(data[first : last + size])
                    found.append((anchor, at, first, last, k, int.from_bytes(stretch[:8], signed=True), int.from_bytes(stretch[8:], signed=True)))
                if len(found) > 100_000:
                    yield pd.DataFrame(found, columns=names)
                    found = []
            yield pd.DataFrame(found, columns=names)

    runs = stored(texts.mapInPandas(anchors, "anchor long, at int, first int, last int, key long, c1 long, c2 long"))
    stretch = ["anchor", "c1", "c2"]
    kinds = runs.groupBy(*stretch).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "first", "last", "at")).alias("copy"))
    mixed = runs.groupBy("anchor").agg(F.min("c1").alias("low"), F.max("c1").alias("high"), F.count(F.lit(1)).alias("all")).where("all > 1")
    kinds = stored(kinds.join(mixed, "anchor").select(*stretch, "n", "copy", (F.col("low") != F.col("high")).alias("mixed")))
    whole = runs.join(kinds.where("n > 1").select(*stretch), stretch).select("key", F.col("first").alias("start"), (F.col("last") + size).alias("stop"))

    # One copy of each stretch whose anchor has others too, with its bytes.
    copies = kinds.where("mixed").select("anchor", "n", "copy.*")
    stretches = copies.groupBy("anchor").agg(F.count(F.lit(1)).alias("different"))
    total, most = stretches.agg(F.sum("different"), F.max("different")).first()
    buckets = 1 + (total or 0) // 2000

    def with_bytes(copies: DataFrame) -> DataFrame:
        lists = copies.groupBy("key").agg(F.collect_list(F.struct("anchor", "n", "first", "last", "at")).alias("runs"))
        return texts.join(lists, "key").select("key", "text", F.explode("runs").alias("run")).select(
            "key", "run.*", F.expr(f"substring(text, run.first + 1, run.last - run.first + {size})").alias("bytes")
        )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        firsts = np.stack([group["anchor"].to_numpy(), (group["at"] - group["first"]).to_numpy()], axis=1)
        found = repeated_strings(group["bytes"].tolist(), firsts, size)
        once = zip(group["key"], group["first"], group["n"], found)
        out = [(k, a, b) for k, first, n, again in once if n == 1 for a, b in _ranges(first, again, size)]
        return pd.DataFrame(out, columns=["key", "start", "stop"])

    found = whole
    if (most or 0) > CROWD:
        crowded = stretches.where(F.col("different") > CROWD)
        found = found.unionAll(spread_repeats(with_bytes(copies.join(crowded, "anchor", "left_semi")), size))
        copies = copies.join(crowded, "anchor", "left_anti")
    bucket = F.pmod(F.xxhash64("anchor"), F.lit(buckets))
    found = found.unionAll(with_bytes(copies).groupBy(bucket).applyInPandas(compare, "key long, start int, stop int"))
    gone = found.groupBy("key").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for k, data, starts, stops in zip(batch["key"], batch["text"], batch["starts"], batch["stops"]):
                removed = np.zeros(len(data), bool) if starts is None else covered(starts, stops, len(data))
                spans = np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1)
                out.append((k, len(data), int(removed.sum()), spans, np.frombuffer(data, np.uint8)[~removed].tobytes()))
            yield pd.DataFrame(out, columns=["key", "n_bytes", "n_removed", "n_spans", "kept"])

    done = texts.join(gone, "key", "left").mapInPandas(cut, "key long, n_bytes long, n_removed long, n_spans long, kept binary")
    size_of = F.octet_length("text").cast("long")
    nameless = rows.where("key is null").select("key", size_of, F.lit(0).cast("long"), F.lit(0).cast("long"), "text")
    return done.unionAll(nameless).withColumnRenamed("key", key)
