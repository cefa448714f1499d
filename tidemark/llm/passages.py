"""Remove word passages that repeat an earlier text.

A window is ``size`` consecutive words of one document.  A word goes if any
window that covers it has the same words as a window that starts earlier: in a
document with a smaller key, or further up in the same one.

Most windows of a corpus are unique, so they are sifted before any is
shuffled.  Every task counts its windows in a sparse count-min sketch, the
sketches are merged by slice, and the merged one, whose counts are never too
low, is handed to all tasks.  A second pass shuffles only windows that may be
repeated and groups them exactly by a 96-bit hash of their words.  A sketch
that is too small for its corpus lets more windows through and loses none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

import tidemark._shipping as _shipping
from tidemark.llm.hashing import covered, mix, window_hashes, word_bounds, word_hashes

#: Rows of counters; a window counts as repeated only if all its counters do.
DEPTH = 2
SLICES = 64
#: Windows that a task gathers before it passes them on, some 100 MB at work.
HELD = 1_000_000
#: Bounds of the sketch, in counters; the upper one takes 128 MB as bits.
MIN_COUNTERS, MAX_COUNTERS = 1 << 20, 1 << 30


def _words(data: bytes | None) -> np.ndarray:
    return word_hashes(data or b"", *word_bounds(data or b""))


def _counters(windows: np.ndarray, row: int, counters: int) -> np.ndarray:
    """The counter of each window in one row of the sketch."""
    width = counters // DEPTH
    return (mix(windows, 1 + row) & np.uint64(width - 1)).astype(np.int64) + row * width


def repeated_sketch(texts: DataFrame, size: int, counters: int) -> np.ndarray:
    """Packed bits: which counters hold two windows or more.

    ``texts`` has one binary column ``text``.  Tasks send sorted counter
    numbers as compressed gaps, little over a byte per window and row.
    """
    width = counters // SLICES

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor(level=1).compress

        def packed(hashes: list[np.ndarray]) -> pd.DataFrame:
            windows = np.concatenate(hashes)
            at = np.sort(np.concatenate([_counters(windows, row, counters) for row in range(DEPTH)]))
            cuts = np.searchsorted(at, np.arange(SLICES + 1) * width)
            parts = [at[a:b] - k * width for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            # Low bytes first, then the higher ones, which are mostly zero.
            gaps = [pack(np.diff(p, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()) for p in parts]
            return pd.DataFrame({"slice": np.arange(SLICES), "gaps": gaps})

        held, n = [], 0
        for batch in batches:
            for text in batch["text"]:
                held.append(window_hashes(_words(text), size))
                n += len(held[-1])
                if n > HELD:
                    yield packed(held)
                    held, n = [], 0
        if n:
            yield packed(held)

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, gaps in zip(batch["slice"], batch["gaps"]):
                seen = counts.setdefault(part, np.zeros(width, np.uint8))
                planes = np.frombuffer(zstandard.decompress(gaps), np.uint8).reshape(4, -1)
                at = np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64))
                twice = at[1:][at[1:] == at[:-1]]
                seen[at[seen[at] == 1]] = 2
                seen[at[seen[at] == 0]] = 1
                seen[twice] = 2
        for part, seen in counts.items():
            yield pd.DataFrame({"slice": [part], "bits": [np.packbits(seen == 2, bitorder="little").tobytes()]})

    sketches = texts.mapInPandas(count, "slice long, gaps binary").repartition(SLICES, "slice")
    bits = np.zeros(counters // 8, np.uint8)
    for part, data in sketches.mapInPandas(merge, "slice long, bits binary").toLocalIterator():
        bits[part * width // 8 : (part + 1) * width // 8] = np.frombuffer(data, np.uint8)
    return bits


def _later_windows(docs: DataFrame, size: int, counters: int) -> DataFrame:
    """``key, start, stop``: runs of windows whose words also start earlier.

    Each task keeps the first of its windows with the same words and knows
    the others for repeats, so the shuffle gets a window once per task at
    most, however many documents hold it.
    """
    spark = docs.sparkSession
    # Few bits are set, so the sketch travels compressed.
    sketch = zstandard.compress(repeated_sketch(docs.select("text"), size, counters).tobytes(), 1)
    repeated = spark.sparkContext.broadcast(sketch)

    def sift(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.frombuffer(zstandard.decompress(repeated.value), np.uint8)

        def found(held: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]) -> pd.DataFrame:
            key = np.repeat([k for k, *_ in held], [len(at) for _, at, *_ in held])
            at, h1, h2 = (np.concatenate([x[i] for x in held]) for i in (1, 2, 3))
            order = np.lexsort((at, key, h2, h1))
            key, at, h1, h2 = key[order], at[order], h1[order], h2[order]
            new = np.ones(len(at), bool)
            new[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
            head = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
            later = (key != key[head]) | (at != at[head])
            key_l, at_l = key[later], at[later]
            order = np.lexsort((at_l, key_l))
            key_l, at_l = key_l[order], at_l[order]
            begins = np.ones(len(at_l), bool)
            begins[1:] = (key_l[1:] != key_l[:-1]) | (at_l[1:] - at_l[:-1] > 1)
            ends = np.roll(begins, -1)
            place = (h2[new].astype(np.int64) << 32) | at[new]
            firsts = pd.DataFrame({"h1": h1[new].view(np.int64), "place": place, "key": key[new], "known": 0})
            key_l, at_l, known = key_l[begins], at_l[begins], at_l[ends] + 1 - at_l[begins]
            runs = pd.DataFrame({"h1": key_l, "place": at_l, "key": key_l, "known": known})
            return pd.concat([firsts, runs])

        held, n = [], 0
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                words = _words(text)
                windows = window_hashes(words, size)
                for row in range(DEPTH):
                    at = _counters(windows, row, counters)
                    hit = (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
                    where = np.flatnonzero(hit) if not row else where[hit]
                    windows = windows[hit]
                if len(windows):
                    held.append((key, where, windows, (window_hashes(mix(words, 99), size)[where] >> np.uint64(32)).astype(np.int32)))
                    n += len(windows)
                if n > HELD:
                    yield found(held)
                    held, n = [], 0
        if n:
            yield found(held)

    # ``place`` holds the other 32 bits of the hash and the start: these rows
    # are most of what is shuffled.  ``known`` is the length of a run of known
    # repeats, zero for a window still to be compared.
    rows = docs.mapInPandas(sift, "h1 long, place long, key long, known int").repartition("h1")
    same = Window.partitionBy("h1", F.shiftright("place", 32), F.col("known") > 0)
    later = rows.withColumn("nth", F.rank().over(same.orderBy("key", "place"))).where("known > 0 or nth > 1")
    start = F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")
    return later.select("key", start.alias("start"), (start + F.greatest("known", F.lit(1))).alias("stop"))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 20) -> DataFrame:
    """``key, n_words, n_removed, kept``: every document without repeated passages.

    ``kept`` holds the words that stay, joined by single spaces.  Null texts
    count as empty.  Rows that share a key are copies of one document and do
    not repeat each other; rows without a key keep all words and take none
    from others.
    """
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
    counters = _size_of_sketch(texts)
    later = _later_windows(texts.where("key is not null"), size, counters)
    ranges = later.groupBy("key").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for k, data, starts, stops in zip(batch["key"], batch["text"], batch["starts"], batch["stops"]):
                words = (data or b"").split()
                n = len(words)
                if starts is not None:
                    gone = covered(starts, stops + (size - 1), n)
                    words = [words[i] for i in np.flatnonzero(~gone)]
                rows.append((k, n, n - len(words), b" ".join(words).decode()))
            yield pd.DataFrame(rows, columns=["key", "n_words", "n_removed", "kept"]).astype({"key": "Int64"})

    joined = texts.join(ranges, "key", "left")
    return joined.mapInPandas(cut, "key long, n_words long, n_removed long, kept string").withColumnRenamed("key", key)


def _size_of_sketch(texts: DataFrame) -> int:
    """Counters for a few bits per window, within the bounds."""
    letters = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(MAX_COUNTERS, max(MIN_COUNTERS, 1 << int(letters).bit_length()))
