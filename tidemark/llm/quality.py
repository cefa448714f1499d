"""Quality rules whose cutoffs carry a guarantee.

Simple measures of a text (symbols, repeated lines, repeated passages, odd
word lengths) tell junk from prose, but a cutoff that suits one kind of text
rejects good texts of another.  Here labelled texts choose the cutoffs: within
each stratum, cutoffs are added and tightened in a fixed order for as long as an
exact binomial test shows that all of them together reject at most a given share
of good texts.  As the order is fixed and the first failure ends it, each test
may use the stratum's whole part of ``error``, the probability that any stratum
loses more.
A stratum with too few labels to prove anything gets no cutoff and loses no
text to it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import tidemark._shipping as _shipping
from tidemark.llm.hashing import WHITE, covered, window_hashes, word_bounds, word_hashes
from tidemark.llm.storage import stored

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]

#: Measures that grow with junk.
RULES = {
    "symbol_share": "n_symbols / word_chars",
    "repeated_line_share": "n_dup_lines / n_lines",
    "repeated_word_share": "n_repeat_words / n_words",
    "word_length": "word_chars / n_words",
}
#: Cutoffs in the order they are tried, each replacing the one before of its rule: first what
#: prose of any language hardly ever reaches, last what songs, lists and long compounds may reach.
STEPS = [
    *[("symbol_share", c) for c in (0.3, 0.2, 0.1, 0.05, 0.02)],
    *[("word_length", c) for c in (16.0, 12.0, 10.0)],
    ("repeated_line_share", 0.5), ("repeated_word_share", 0.25),
    ("repeated_line_share", 0.3), ("repeated_word_share", 0.2),
    ("repeated_line_share", 0.2), ("repeated_word_share", 0.15),
    ("repeated_line_share", 0.1), ("repeated_word_share", 0.1),
    ("word_length", 8.0), ("repeated_word_share", 0.05),
]


def counts(data: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    raw = np.frombuffer(data, np.uint8)
    starts, ends = word_bounds(data)
    n = len(starts)
    chars = int(np.count_nonzero(((raw & 0xC0) != 0x80) & ~WHITE[raw]))
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = window_hashes(word_hashes(data, starts, ends), 8)
    _, group, size = np.unique(windows, return_inverse=True, return_counts=True)
    again = np.flatnonzero(size[group] > 1)
    repeated = int(covered(again, again + 8, n).sum()) if len(again) else 0
    return n, chars, int(SYMBOLS[raw].sum()), len(lines) - len(set(lines)), repeated, len(lines)


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a struct ``counts`` with the fields of ``COUNTS``; null counts as empty."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def measure(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([counts(t or b"") for t in batch], columns=COUNTS)

    return docs.withColumn("counts", measure(F.col(text).cast("binary")))


def _chance(most: int, n: int, share: float) -> float:
    """Probability of at most ``most`` successes in n trials (exact binomial)."""
    terms = [
        math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(share) + (n - k) * math.log1p(-share)
        for k in range(most + 1)
    ]
    top = max(terms)
    return min(1.0, math.exp(top) * math.fsum(math.exp(t - top) for t in terms))


def certified_cutoffs(good: DataFrame, stratum: str, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """``stratum, rule, cutoff``: the strictest set of cutoffs proven for each.

    ``good`` holds labelled good texts with the columns of ``RULES``.  A set is
    proven if so few of a stratum's good texts exceed any of its cutoffs that a
    true share above ``risk`` is ruled out; ``error`` is divided among strata.
    """
    sets = [dict(STEPS[: i + 1]) for i in range(len(STEPS))]
    exceeds = lambda limits: F.greatest(*[F.coalesce(F.col(rule) > limits.get(rule, math.inf), F.lit(False)) for rule in RULES])
    strata = good.groupBy(stratum).agg(F.count(F.lit(1)).alias("n"), *[F.count_if(exceeds(x)).alias(f"over{i}") for i, x in enumerate(sets)])
    level = error / max(1, strata.count())

    def prove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.to_dict("records"):
                proven: dict[str, float] = {}
                for i, limits in enumerate(sets):
                    if row[f"over{i}"] > risk * row["n"] or _chance(row[f"over{i}"], row["n"], risk) > level:
                        break
                    proven = limits
                rows += [(row[stratum], rule, cutoff) for rule, cutoff in proven.items()]
            yield pd.DataFrame(rows, columns=["stratum", "rule", "cutoff"])

    return strata.mapInPandas(prove, "stratum string, rule string, cutoff double")


def judged(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    stratum: str = "lang",
    good: Column | None = None,
    risk: float = 0.02,
    error: float = 0.05,
) -> DataFrame:
    """``key``, the counts, ``failed_rules`` and ``kept`` for every document.

    ``labels`` holds ``key`` and what ``good`` tests (by default quality = 1).
    Documents of an unknown stratum form one of their own.  A text without
    words has no measures and fails no rule.
    """
    rows = stored(
        measured(docs.select(F.col(key).alias("key"), F.coalesce(F.col(stratum), F.lit("")).alias("stratum"), F.col(text).alias("text")))
        .select("key", "stratum", "counts.*")
        .withColumns({rule: F.expr(f"try_divide({e.replace(' / ', ', ')})") for rule, e in RULES.items()})
    )
    wanted = labels.where(F.col("quality") == 1 if good is None else good).select(F.col(key).alias("key")).distinct()
    cutoffs = certified_cutoffs(rows.join(wanted, "key"), "stratum", risk, error)
    limits = cutoffs.groupBy("stratum").pivot("rule", list(RULES)).agg(F.min("cutoff"))
    limits = stored(limits.select("stratum", *[F.col(r).alias(f"{r}_limit") for r in RULES]))
    failed = F.filter(F.array(*[F.when(F.col(r) > F.col(f"{r}_limit"), F.lit(r)) for r in RULES]), lambda x: x.isNotNull())
    return (
        rows.join(limits, "stratum", "left")
        .withColumn("failed_rules", failed)
        .select(F.col("key").alias(key), *COUNTS, "failed_rules", (F.size("failed_rules") == 0).alias("kept"))
    )
