"""Pack tokenised documents into sequences of fixed length.

A document is cut into full sequences and a rest, and a rest above half a
sequence once more at the half, as two long rests never fit together.  The
rests are packed as a cutting-stock problem over the histogram of their lengths: a linear program
chooses how often to use which pattern of lengths, and patterns enter it by
column generation, each the best answer of a knapsack under current prices.
The program sees a few hundred length classes however many documents there
are.  Its solution, rounded down and topped up, is a list of patterns with
repeat counts; ranking the pieces of each class tells every piece its place.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

import tidemark._shipping as _shipping
from tidemark.llm.storage import stored
from tidemark.llm.tokens import load_encoder


def token_pieces(docs: DataFrame, key: str, text: str, tokenizer: str, length: int, end_id: int, keep_ids: bool) -> DataFrame:
    """One row per piece: full sequences, half a sequence, and what is left."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = load_encoder(tokenizer)
        for batch in batches:
            rows = []
            for k, t in zip(batch["key"].astype(object), batch["text"]):
                ids = np.array([*encode(t or ""), end_id], "<u4")
                cuts = list(range(0, len(ids), length))
                if len(ids) - cuts[-1] > length // 2 and len(ids) % length:
                    cuts.append(cuts[-1] + length // 2)
                for start, stop in zip(cuts, [*cuts[1:], len(ids)]):
                    piece = ids[start:stop]
                    row = (None if pd.isna(k) else k, start, len(piece), zlib.crc32(piece.tobytes()), len(ids))
                    rows.append((*row, piece.astype(np.int32)) if keep_ids else row)
            names = ["key", "start", "length", "ids_crc32", "doc_tokens", "ids"]
            yield pd.DataFrame(rows, columns=names[: 5 + keep_ids])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * keep_ids
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(cut, schema)


def _knapsack(sizes: np.ndarray, prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The pattern of sizes within ``room`` that is worth most, and its worth."""
    worth, taken = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(1, room + 1):
        worth[r] = worth[r - 1]
        fits = np.searchsorted(sizes, r, "right")
        if fits:
            options = worth[r - sizes[:fits]] + prices[:fits]
            i = int(options.argmax())
            if options[i] > worth[r]:
                worth[r], taken[r] = options[i], i
    pattern, r = np.zeros(len(sizes), int), room
    while r > 0:
        if taken[r] < 0:
            r -= 1
        else:
            pattern[taken[r]] += 1
            r -= sizes[taken[r]]
    return float(worth[room]), pattern


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, room: int, rounds: int = 2000) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows of counts per size) and how often to use each.

    Together they hold exactly ``demand`` items of each size.  ``rounds``
    bounds the columns that are tried; fewer only leave more padding.
    """
    n = len(sizes)
    columns = np.diag(room // sizes)
    inverse = np.diag(1 / (room // sizes))
    use = demand / (room // sizes)
    for _ in range(rounds):
        worth, column = _knapsack(sizes, inverse.sum(0), room)
        if worth <= 1 + 1e-7:
            break
        step = inverse @ column
        ratio = np.where(step > 1e-9, use / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        use -= ratio[out] * step
        use[out] = ratio[out]
        inverse[out] /= step[out]
        others = np.arange(n) != out
        inverse[others] -= np.outer(step[others], inverse[out])
        columns[out] = column
    times = np.floor(np.maximum(use, 0) + 1e-6).astype(int)
    while (left := demand - times @ columns).min() < 0:  # a use that was rounded up
        times[np.flatnonzero(columns[:, left.argmin()] * times)[0]] -= 1
    bins: list[tuple[int, np.ndarray]] = []
    for i in np.arange(n)[::-1]:  # what rounding left over, longest first
        for _ in range(left[i]):
            for b, (free, pattern) in enumerate(bins):
                if free >= sizes[i]:
                    break
            else:
                b, free, pattern = len(bins), room, np.zeros(n, int)
                bins.append((free, pattern))
            pattern[i] += 1
            bins[b] = (free - sizes[i], pattern)
    more = np.array([p for _, p in bins]).reshape(-1, n)
    return np.concatenate([columns, more]), np.concatenate([times, np.ones(len(more), int)])


def packed(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    tokenizer: str | None = None,
    length: int = 2048,
    end_id: int = 1,
    grain: int = 8,
    keep_ids: bool = False,
) -> DataFrame:
    """One row per piece of a document with its sequence and offset there.

    ``key, start, length, ids_crc32, doc_tokens, sequence_id, offset`` and,
    with ``keep_ids``, the token ids.  Every document ends with ``end_id``, so
    a null or empty text is a piece of one token.  Lengths are classed in
    steps of ``grain`` tokens.  ``tokenizer`` defaults to the byte-level BPE
    ranks in the folder ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = token_pieces(docs, key, text, tokenizer, length, end_id, keep_ids)
    # Token ids are most of the data: they stay where they are until every piece has its place.
    whole = stored(found.withColumn("piece", F.monotonically_increasing_id()) if keep_ids else found)
    pieces = whole.drop("ids")
    pieces = pieces.withColumn("size", F.ceil(F.col("length") / grain).cast("int"))
    histogram = sorted(tuple(r) for r in pieces.groupBy("size").count().collect())
    sizes, demand = np.array(histogram, int).reshape(-1, 2).T
    patterns, times = cutting_patterns(sizes, demand, -(-length // grain)) if len(sizes) else (np.zeros((0, 0), int), np.zeros(0, int))
    first = np.cumsum(times) - times

    # Rank of each piece in its class: within a bucket, then over the buckets.
    buckets = 1 + int(demand.sum()) // 1_000_000
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("key", "start"), F.lit(buckets)))
    before = F.sum("n").over(Window.partitionBy("size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    counts = pieces.groupBy("size", "bucket").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select("size", "bucket", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("size", "bucket").orderBy("key", "start"))
    ranked = pieces.withColumn("within", within).join(counts, ["size", "bucket"]).withColumn("rank", F.col("before") + F.col("within") - 1)

    @F.pandas_udf("long")
    def sequence(size: pd.Series, rank: pd.Series) -> pd.Series:
        out = np.zeros(len(size), np.int64)
        for s in size.unique():
            here = (size == s).to_numpy()
            each = patterns[:, np.searchsorted(sizes, s)]
            ends = np.cumsum(each * times)
            r = rank.to_numpy()[here]
            p = np.searchsorted(ends, r, "right")
            out[here] = first[p] + (r - (ends - each * times)[p]) // each[p]
        return pd.Series(out)

    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "key", "start").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranked.withColumn("sequence_id", sequence("size", "rank")).withColumn("offset", F.coalesce(F.sum("length").over(order), F.lit(0)))
    if keep_ids:
        placed = whole.join(placed.select("piece", "sequence_id", "offset").hint("shuffle_hash"), "piece")
    columns = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * keep_ids
    return placed.select(F.col("key").alias(key), *columns)
