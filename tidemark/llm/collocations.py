"""Mine phrases whose words occur together far more often than apart.

Counting phrases needs a suffix tree over the words of the corpus, cut off at
the longest phrase.  The tree is too large to build at once, so it is divided
from the top: all suffixes that begin with the same word form one subtree, the
subtrees are dealt into groups that fit a memory budget, and a word whose own
subtree is too large for that is divided further, by whole phrases.  Every task
then builds the subtrees of one group from leaves alone: a leaf is a suffix of
three words with its total, and a phrase occurs as often as the leaves below it.

Tasks combine equal suffixes before they send them, so a phrase that fills the
corpus reaches its group once per batch.  Suffixes stop at words that are too
rare for any phrase; these words are told by a bitmap of fixed size that never
misses a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

import tidemark._shipping as _shipping
from tidemark.llm.storage import stored

#: Lower case for A-Z, and a full stop for all that ends a piece of text.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz.........")
#: Words that a task counts at once; codes of their distinct words take 21 bits.
HELD = 500_000
#: Suffixes of one group of subtrees.
BUDGET = 1_000_000
#: Bits of each set of words.
BITS = 1 << 26
#: First rounds of the ranking, which keep it from sorting a language in one task.
HEATS = 1000


def _batches(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.DictionaryArray]]:
    """``lang`` and the coded words of its texts, with a full stop between pieces and two at the end.

    The last two words of a batch only follow others; each word begins one suffix.
    """
    held: dict[str, list[str]] = {}
    size = 0

    def coded() -> Iterator[tuple[str, pa.DictionaryArray]]:
        for lang, texts in held.items():
            data = (" . " + ".".join(texts) + " . . ").encode().translate(PLAIN).replace(b".", b" . ").strip()
            words = pc.ascii_split_whitespace(pa.array([data]).cast(pa.string())).flatten()
            for at in range(0, len(words) - 2, HELD):
                yield lang, pa.concat_arrays([words[at : at + HELD + 2]]).dictionary_encode()

    for batch in rows:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            held.setdefault(lang, []).append(text)
            size += len(text)
            if size > 5 * HELD:
                yield from coded()
                held, size = {}, 0
    yield from coded()


def _in_set(lang: str, words: pa.Array, *bitmaps: bytes) -> list[np.ndarray]:
    """For each bitmap: which words may be in its set.  Full stops never are."""
    seed = xxhash.xxh64_intdigest(lang.encode(), 42)
    at = np.array([xxhash.xxh64_intdigest(w, seed) for w in words.cast(pa.binary()).to_pylist()], np.uint64) & np.uint64(BITS - 1)
    bit, word = np.uint8(1) << (at & np.uint64(7)).astype(np.uint8), pc.not_equal(words, ".").to_numpy(zero_copy_only=False)
    return [(np.frombuffer(bits, np.uint8)[at >> np.uint64(3)] & bit > 0) & word for bits in bitmaps]


def _bitmap(words: DataFrame) -> bytes:
    """Bits of the hashes of ``lang, word``, in at most ``BITS`` / 8 bytes."""
    at = F.pmod(F.xxhash64("lang", "word"), F.lit(BITS)) + 1
    parts = words.select(at.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("part"))
    bits = bytearray(BITS // 8)
    for row in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).collect():
        start = (row["part"] - 1) * len(row["bits"])
        bits[start : start + len(row["bits"])] = row["bits"]
    return bytes(bits)


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang, word, n`` for ``texts(lang, text)``."""

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _batches(rows):
            n = np.bincount(words.indices.to_numpy()[:-2], minlength=len(words.dictionary))
            table = pa.table({"lang": pa.repeat(lang, len(n)), "word": words.dictionary, "n": n.astype(np.int64)})
            yield from table.filter((pc.field("word") != ".") & (pc.field("n") > 0)).to_batches()

    return texts.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def suffixes(texts: DataFrame, frequent: bytes, divided: bytes) -> DataFrame:
    """``lang, pair, third, apart, n``: suffixes of frequent words, combined within batches.

    ``third`` is null where a suffix ends after two words.  Of words in the set
    ``divided`` the suffixes are ``apart``: those of three words stand for
    themselves only, and rows of two words hold the total of their pair.
    """
    sets = texts.sparkSession.sparkContext.broadcast((frequent, divided))

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _batches(rows):
            known, large = _in_set(lang, words.dictionary, *sets.value)
            code = words.indices.to_numpy().astype(np.int64)
            code = np.where(known[code], code + 1, 0)
            both = (code[:-2] > 0) & (code[1:-1] > 0)
            leaf = (code[:-2] << 42 | code[1:-1] << 21 | code[2:])[both]
            apart = large[code[:-2][both] - 1]
            whole = leaf[apart]
            parts = [(leaf[~apart], False), (whole[whole & 0x1FFFFF > 0], True), (whole & ~0x1FFFFF, True)]
            for found, alone in parts:
                found, n = np.unique(found, return_counts=True)
                nth = [found >> 42, found >> 21 & 0x1FFFFF, found & 0x1FFFFF]
                first, second, third = (words.dictionary.take(pa.array(c - 1, mask=c == 0)) for c in nth)
                pair = pc.binary_join_element_wise(first, second, " ")
                columns = [pa.repeat(lang, len(n)), pair, third, pa.repeat(alone, len(n)), pa.array(n.astype(np.int64))]
                yield from pa.table(columns, ["lang", "pair", "third", "apart", "n"]).to_batches(max_chunksize=10_000)

    return texts.mapInArrow(cut, "lang string, pair string, third string, apart boolean, n long")


def phrase_counts(leaves: DataFrame, groups: int, least: int) -> DataFrame:
    """``lang, first, second, third, n`` of every phrase of two or three words that occurs ``least`` times."""

    def subtrees(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(rows)
        if not batches:
            return
        tree = pa.Table.from_batches(batches)
        triples = tree.filter(pc.field("third").is_valid()).group_by(["lang", "pair", "third"], use_threads=False).aggregate([("n", "sum")])
        yield from triples.filter(pc.field("n_sum") >= least).rename_columns(["lang", "pair", "third", "n"]).to_batches()
        pairs = tree.filter(~pc.field("apart") | pc.field("third").is_null()).group_by(["lang", "pair"], use_threads=False).aggregate([("n", "sum")])
        pairs = pairs.filter(pc.field("n_sum") >= least)
        columns = [pairs["lang"], pairs["pair"], pa.nulls(len(pairs), pa.string()), pairs["n_sum"]]
        yield from pa.table(columns, ["lang", "pair", "third", "n"]).to_batches()

    word = F.substring_index("pair", " ", 1)
    subtree = F.when(F.col("apart"), F.xxhash64("lang", "pair", "third")).otherwise(F.xxhash64("lang", word))
    found = leaves.repartition(groups, subtree).mapInArrow(subtrees, "lang string, pair string, third string, n long")
    return found.select("lang", word.alias("first"), F.substring_index("pair", " ", -1).alias("second"), "third", "n")


def _score(a: Column, left: Column, right: Column) -> Column:
    """``1000000 a² / (left right)``, rounded down; exact for counts below 10**15."""
    a, left, right = (x.cast("decimal(15,0)") for x in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), left * right)


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 10, share: int = 50, top: int = 2000
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    A phrase has two or three words of one piece of text and occurs ``a``
    times, ``least`` or more.  It is scored at its weakest cut, whose parts
    occur ``l`` and ``r`` times; ``n`` is the number of words of the language.
    Pairs are left out if ``share`` percent of their occurrences lie within one
    phrase of three words.  Null texts count as empty, a null language as ``und``.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text")).where("text is not null")
    words = stored(word_counts(texts))
    total = words.agg(F.sum("n")).first()[0] or 0
    frequent, divided = _bitmap(words.where(F.col("n") >= least)), _bitmap(words.where(F.col("n") > BUDGET // 8))
    counts = stored(phrase_counts(suffixes(texts, frequent, divided), 1 + total // BUDGET, least))

    of = lambda name: words.where(F.col("n") >= least).select("lang", F.col("word").alias(name), F.col("n").alias(f"n_{name}"))
    pairs = stored(counts.where("third is null").drop("third").join(of("first"), ["lang", "first"]).join(of("second"), ["lang", "second"]))
    head = pairs.select("lang", "first", "second", F.col("n").alias("head"), "n_first")
    tail = pairs.select("lang", F.col("first").alias("second"), F.col("second").alias("third"), F.col("n").alias("tail"), F.col("n_second").alias("n_third"))
    triples = stored(counts.where("third is not null").join(head, ["lang", "first", "second"]).join(tail, ["lang", "second", "third"]))

    within = triples.select("lang", "first", "second", "n").unionAll(triples.select("lang", F.col("second").alias("first"), F.col("third").alias("second"), "n"))
    within = within.groupBy("lang", "first", "second").agg(F.max("n").alias("longer"))
    pairs = pairs.join(within, ["lang", "first", "second"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("n"), F.lit(True)))
    row = lambda phrase, left, right: [
        "lang", F.concat_ws(" ", *phrase).alias("phrase"), F.col("n").alias("a"), F.col(left).alias("l"), F.col(right).alias("r"),
        _score(F.col("n"), F.col(left), F.col(right)).alias("score"),
    ]
    early, late = _score(F.col("n"), F.col("n_first"), F.col("tail")), _score(F.col("n"), F.col("head"), F.col("n_third"))
    cut = F.when(late < early, F.struct(F.col("head").alias("l"), F.col("n_third").alias("r"))).otherwise(F.struct(F.col("n_first").alias("l"), F.col("tail").alias("r")))
    found = pairs.select(*row(["first", "second"], "n_first", "n_second")).unionAll(
        triples.withColumn("cut", cut).select(*row(["first", "second", "third"], "cut.l", "cut.r"))
    )
    best = [F.desc("score"), F.desc("a"), "phrase"]
    heat = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(HEATS))).orderBy(*best)
    found = found.withColumn("rank", F.row_number().over(heat)).where(F.col("rank") <= top)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return found.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
