"""Align the tokens of one text under two tokenizers.

Both tokenizers cut the same bytes, so wherever a token of each ends at the
same byte the text falls into two halves that can be aligned on their own.
The search starts in the middle of a stretch, finds by bisection whether the
other tokenizer also cuts there, and goes on in both halves until one side has
no cut left; what lies between two shared cuts is one group.  All stretches of
a level are searched at once.

Neither vocabulary has a token that goes on over a space after a letter or
sign.  Texts therefore fall into words first, and each different word of a
batch is aligned once; the words together form one long stretch.

Tokens of one group are linked.  How many texts hold a pair of linked tokens
tells which tokens stand for each other, for example to carry embeddings or
output distributions over from one vocabulary to the other.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import tidemark._shipping as _shipping
from tidemark.llm.storage import stored
from tidemark.llm.tokens import byte_tokens, load_encoder, load_pieces

#: Words that are aligned at once.
HELD = 250_000
#: Spaces that both tokenizers cut before, but for one at the end.
SPACES = re.compile(r"(?<=\S) (?!\Z)")
#: More than there are pairs of ids; inside a task a pair is ``a * size of b's vocabulary + b``.
PAIR = 1 << 36


def shared_cuts(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of the values that both have.

    Both hold ascending token ends and have the last one in common.
    """
    in_a, in_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    a_from, a_to, b_from, b_to = (np.array([x]) for x in (0, len(a), 0, len(b)))
    while len(a_from):
        i = (a_from + a_to) >> 1
        j = np.searchsorted(b, a[i])
        shared = b[j] == a[i]
        in_a[i[shared]] = in_b[j[shared]] = True
        left = (a_from < i) & (b_from < j)
        right = (i + 1 < a_to) & (j + shared < b_to)
        a_from, a_to = np.concatenate([a_from[left], i[right] + 1]), np.concatenate([i[left], a_to[right]])
        b_from, b_to = np.concatenate([b_from[left], (j + shared)[right]]), np.concatenate([j[left], b_to[right]])
    return np.flatnonzero(in_a), np.flatnonzero(in_b)


def _times(owner: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every distinct ``owner, id``, in order, with its number of occurrences."""
    both, n = np.unique(owner * PAIR + ids, return_counts=True)
    return both // PAIR, both % PAIR, n


def _totals(owner: np.ndarray, link: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every distinct ``owner, link``, in order, with the sum of its ``n``."""
    both = owner * PAIR + link
    order = np.argsort(both)
    both = both[order]
    new = np.flatnonzero(np.r_[True, both[1:] != both[:-1]][: len(both)])
    return both[new] // PAIR, both[new] % PAIR, np.add.reduceat(n[order], new) if len(n) else n


def _pairs(left: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions that pair each item of ``left`` with the ``count`` rows from ``first`` on of its group."""
    width = count[left]
    at = np.repeat(np.arange(len(left)), width)
    return at, np.arange(len(at)) - np.repeat(np.cumsum(width) - width - first[left], width)


def links(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, word: np.ndarray, size_b: int) -> tuple[np.ndarray, ...]:
    """Every distinct ``word, link`` with how many token pairs make it; ``word`` is that of each group.

    Only distinct ids of a group are paired, so a long group of few different
    tokens costs no more than a short one.
    """
    group, a, n_a = _times(a_group, a)
    b_group, b, n_b = _times(b_group, b)
    partners = np.bincount(b_group, minlength=len(word))
    i, j = _pairs(group, np.cumsum(partners) - partners, partners)
    return _totals(word[group[i]], a[i] * size_b + b[j], n_a[i] * n_b[j])


def aligned(
    docs: DataFrame, key: str = "doc_id", text: str = "text", byte_tokenizer: str | None = None, piece_model: str | None = None
) -> DataFrame:
    """``key, n_a, n_b, n_groups, n_links, groups, links, times`` for every row.

    ``groups`` lists the token ids as ``a1,a2|b1;a3|b2,b3``; ``links`` are the
    distinct pairs of linked ids, ``a << 32 | b``, and ``times`` their
    occurrences.  A byte-level BPE (a) reads the text after a space, which the
    sentencepiece model (b) adds itself; strings of special tokens are plain
    text.  Null and empty texts, and those that a tokenizer would alter, have
    no tokens: zeros and empty fields.  The files default to those in the
    folder ``TOKENIZER_DIR``.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    byte_tokenizer = byte_tokenizer or os.path.join(folder, "byte_bpe_50k.tiktoken")
    piece_model = piece_model or os.path.join(folder, "piece_bpe_32k.model")

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode_a, bytes_a = load_encoder(byte_tokenizer, special=False), byte_tokens(byte_tokenizer)
        encode_b, bytes_b = load_pieces(piece_model)
        size_a, size_b = (np.array([len(t) for t in tokens]) for tokens in (bytes_a, bytes_b))
        # Each id as text before a comma and before the end of its side of a group.
        written = [f"{i}{end}" for tokens, ends in ((bytes_a, ",|"), (bytes_b, ",;")) for end in ends for i in range(len(tokens))]
        apart = not any(b" " in token.lstrip(b" ") for token in bytes_b)

        def of_words(words: list[str]) -> tuple[np.ndarray, ...]:
            """Per word: tokens of both, groups, their text and whether the tokens spell it; then its links."""
            ids = encode_b(words)
            spelt = np.array([b"".join([bytes_b[i] for i in x]) == (" " + w).encode() for w, x in zip(words, ids)], bool)
            # Blanks at an end of a word would run into the next one.
            order = np.argsort([w != w.strip() for w in words], kind="stable")[: len(words)]
            order = order[spelt[order]]
            joined = [words[i] for i in order if words[i] == words[i].strip()]
            a = encode_a(" " + " ".join(joined)) if joined else []
            a = np.array(a + [i for w in order[len(joined) :] for i in encode_a(" " + words[w])], np.int64)
            b = np.array([i for w in order for i in ids[w]], np.int64)
            n_b = np.array([len(ids[w]) for w in order], np.int64)
            cut_a, cut_b = shared_cuts(np.cumsum(size_a[a]), np.cumsum(size_b[b])) if len(a) else (a, b)
            in_a, in_b = np.diff(cut_a, prepend=-1), np.diff(cut_b, prepend=-1)
            group = np.arange(len(cut_a))
            a_group, b_group = np.repeat(group, in_a), np.repeat(group, in_b)
            word = np.repeat(order, n_b)[cut_b]

            last_a, last_b = np.zeros(len(a), int), np.zeros(len(b), int)
            last_a[cut_a] = last_b[cut_b] = 1
            line = np.empty(len(a) + len(b), int)
            line[np.arange(len(a)) + (cut_b + 1 - in_b)[a_group]] = a + last_a * len(bytes_a)
            line[np.arange(len(b)) + (cut_a + 1)[b_group]] = b + last_b * len(bytes_b) + 2 * len(bytes_a)
            line = [written[i] for i in line.tolist()]
            n = [np.bincount(w, minlength=len(words)) for w in (word[a_group], word[b_group], word)]
            ends = np.cumsum((n[0] + n[1])[order])
            text = np.full(len(words), "", object)
            text[order] = ["".join(line[i:j]) for i, j in zip([0, *ends], ends)]
            return *n, text, spelt, *links(a, b, a_group, b_group, word, len(bytes_b))

        def of_texts(keys: list, texts: list[list[str]]) -> pd.DataFrame:
            n_words = np.array([len(words) for words in texts])
            at, words = pd.factorize(np.array([w for words in texts for w in words], object))
            n_a, n_b, n_groups, written, spelt, word, link, n = of_words(list(words))
            owner = np.repeat(np.arange(len(texts)), n_words)
            whole = np.bincount(owner[~spelt[at]], minlength=len(texts)) == 0
            at, owner = at[whole[owner]], owner[whole[owner]]
            ends = np.cumsum(n_words * whole)

            same, which, times = _times(owner, at)
            has = np.bincount(word, minlength=len(words))
            i, j = _pairs(which, np.cumsum(has) - has, has)
            of, link, n = _totals(same[i], link[j], times[i] * n[j])
            link = (link // len(bytes_b) << 32) + link % len(bytes_b)
            parts = np.searchsorted(of, np.arange(1, len(texts)))
            total = lambda x: np.bincount(owner, x[at], len(texts)).astype(np.int64)
            return pd.DataFrame(
                {
                    "key": pd.Series(keys, dtype=object),
                    "n_a": total(n_a),
                    "n_b": total(n_b),
                    "n_groups": total(n_groups),
                    "n_links": [int(x.sum()) for x in np.split(n, parts)],
                    "groups": ["".join(written[at[i:j]])[:-1] for i, j in zip([0, *ends], ends)],
                    "links": np.split(link, parts),
                    "times": np.split(n, parts),
                }
            )

        keys, texts, held = [], [], 0
        for batch in batches:
            for k, t in zip(batch["key"].astype(object), batch["text"]):
                keys.append(None if pd.isna(k) else k)
                texts.append((SPACES.split(t) if apart else [t]) if t else [])
                held += len(texts[-1]) + 1
                if held > HELD:
                    yield of_texts(keys, texts)
                    keys, texts, held = [], [], 0
        if keys:
            yield of_texts(keys, texts)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, times array<long>"
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(align, schema)
    return rows.withColumnRenamed("key", key)


def with_link_counts(rows: DataFrame) -> DataFrame:
    """Replace ``links`` and ``times`` of aligned rows by ``n_best`` and ``count_sum``.

    A link counts as often as there are rows that have it.  ``n_best`` is how
    many of a row's token pairs are the most frequent of their ``a`` token (or
    as frequent), ``count_sum`` the sum of the counts over its token pairs.
    """
    rows = stored(rows.withColumn("_row", F.monotonically_increasing_id()))
    pairs = rows.select("_row", F.inline(F.arrays_zip("links", "times")))
    counts = pairs.groupBy("links").agg(F.count(F.lit(1)).alias("n")).withColumn("a", F.shiftright("links", 32))
    counts = stored(counts)
    top = counts.groupBy("a").agg(F.max("n").alias("top"))
    counts = stored(counts.join(top, "a").select("links", "n", (F.col("n") == F.col("top")).cast("long").alias("best")))
    sums = pairs.join(counts, "links").groupBy("_row").agg(
        F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")
    )
    return rows.drop("links", "times").join(sums, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
