"""Language identification by Bayesian evidence fusion.

Four kinds of evidence are added up as log probabilities per language:

* the text itself: byte trigrams, counted for each language in a bounded
  sample of rows whose declared language is taken at its word;
* the declared markup language, weighed by how often each declaration goes
  with each language over all rows;
* the suffix of the address, weighed in the same way;
* a prior for the host, from the languages of all its texts, smoothed towards
  its domain and that towards the whole corpus, so a host with few texts
  borrows from its surroundings.

One more class stands for noise, in which every trigram is equally likely.  A
text is accepted if some language beats noise and all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import tidemark._shipping as _shipping
from tidemark.llm.storage import stored

BUCKETS = 1 << 16
#: Byte after lower-casing; whatever is neither letter nor part of one is a space.
FOLDED = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalpha() else 32 for b in range(128)] + list(range(128, 256)), np.uint32)
#: Neighbouring trigrams share two of three bytes and so repeat most of their evidence.
TRIGRAM_WEIGHT = 1 / 3


def trigrams(data: bytes) -> np.ndarray:
    """Bucket of every byte trigram that is not all blank; the text's ends count as blanks."""
    b = FOLDED[np.frombuffer(b" " + data + b" ", np.uint8)]
    code = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:] if len(b) > 2 else np.zeros(0, np.uint32)
    return (code[code != 0x202020] * np.uint32(2654435761)) >> np.uint32(16)


def _tag(declared: Column) -> Column:
    """Primary language subtag in lower case; null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(declared, r"^\s*([A-Za-z]{2,3})(?![A-Za-z])", 1)), F.lit(""))


def trigram_model(docs: DataFrame, sample: int = 1000) -> tuple[list[str], np.ndarray]:
    """Languages and their log trigram probabilities, noise last.

    ``docs(text, declared)``.  About ``sample`` rows of each declared language
    are counted, all rows of a rarer one.
    """
    sizes = docs.where("declared is not null and text is not null").groupBy("declared").count()
    shares = sizes.select("declared", (F.lit(sample) / F.col("count")).alias("share"))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(BUCKETS, np.int64)
        for text in rows["text"]:
            total += np.bincount(trigrams(text), minlength=BUCKETS)
        return pd.DataFrame({"declared": rows["declared"].iloc[:1], "counts": [total.astype("<u4").tobytes()]})

    picked = docs.where("text is not null").join(F.broadcast(shares), "declared").where(F.rand(1) < F.col("share"))
    found = picked.select("declared", "text").groupBy("declared").applyInPandas(count, "declared string, counts binary").collect()
    found = sorted((r["declared"], np.frombuffer(r["counts"], "<u4") + 0.5) for r in found)
    table = [np.log(c / c.sum()) for _, c in found] + [np.full(BUCKETS, -np.log(BUCKETS))]
    return [name for name, _ in found], np.array(table, np.float32).T.copy()


def with_language(
    docs: DataFrame,
    text: str = "text",
    declared: Column | None = None,
    suffix: Column | None = None,
    host: Column | None = None,
    out: str = "identified",
    strength: float = 5.0,
) -> DataFrame:
    """Add a struct ``out`` with ``language``, ``confidence`` and ``accepted``.

    ``strength`` is the number of texts that a smoothing prior counts for.
    Missing declarations, suffixes and hosts count as a value of their own.
    A null text or one without letters has no language and is not accepted.
    If no row declares a language there is nothing to compare with: all other
    texts are accepted, without a language.
    """
    none = F.lit(None).cast("string")
    rows = docs.withColumns(
        {
            "_text": F.col(text).cast("binary"),
            "_declared": _tag(none if declared is None else declared),
            "_suffix": F.coalesce(none if suffix is None else F.lower(suffix), F.lit("")),
            "_host": F.coalesce(none if host is None else F.lower(host), F.lit("")),
        }
    )
    languages, table = trigram_model(rows.select(F.col("_text").alias("text"), F.col("_declared").alias("declared")))
    if not languages:
        letters = F.coalesce(F.col(text).cast("string").rlike(r"[A-Za-z\x{80}-\x{10FFFF}]"), F.lit(False))
        nothing = F.struct(none.alias("language"), F.lit(0.0).alias("confidence"), letters.alias("accepted"))
        return docs.withColumn(out, nothing)
    model = docs.sparkSession.sparkContext.broadcast(table)
    classes = range(len(languages) + 1)

    @F.pandas_udf("array<double>")
    def likelihood(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = model.value
        for batch in texts:
            rows = []
            for data in batch:
                found = trigrams(data or b"")
                score = sum((known[found[i : i + 65536]].sum(0, dtype=float) for i in range(0, len(found), 65536)), np.zeros(known.shape[1]))
                rows.append(TRIGRAM_WEIGHT * (score - score.max()) if len(found) else None)
            yield pd.Series(rows, dtype=object)

    rows = rows.withColumns({"_declared": F.coalesce("_declared", F.lit("")), "_likelihood": likelihood("_text")})
    where = ["_declared", "_suffix", "_host"]
    total = F.aggregate("_likelihood", F.lit(0.0), lambda a, x: a + F.exp(x))
    shares = rows.where("_likelihood is not null").select(*where, F.transform("_likelihood", lambda x: F.exp(x) / total).alias("p"))
    seen = stored(shares.groupBy(*where).agg(*[F.sum(F.col("p")[i]).alias(f"p{i}") for i in classes]))
    sums = lambda *by: seen.groupBy(*by).agg(F.array(*[F.sum(f"p{i}") for i in classes]).alias("sums"))
    corpus = sums().select(F.transform("sums", lambda x: F.coalesce(x, F.lit(0.0)) + 0.01).alias("sums")).first()[0]
    everyone = F.array(*[F.lit(x) for x in corpus])
    size = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
    toward = lambda a, prior: F.zip_with(a, prior, lambda x, p: (x + strength * p) / (size(a) + strength))

    def weight(name: str) -> DataFrame:
        """log P(value | language), smoothed towards the value's overall share."""
        share = size(F.col("sums")) / F.lit(sum(corpus))
        logs = F.zip_with("sums", everyone, lambda x, n: F.log((x + strength * share) / (n + strength)))
        return stored(sums(name).select(name, logs.alias(f"{name}_log")))

    domain = F.coalesce(F.nullif(F.regexp_extract("_host", r"[^.]+\.[^.]+$", 0), F.lit("")), F.col("_host"))
    overall = F.transform(everyone, lambda x: x / F.lit(sum(corpus)))
    domains = sums(domain.alias("_domain")).select("_domain", toward(F.col("sums"), overall).alias("prior"))
    hosts = sums("_host").withColumn("_domain", domain).join(domains, "_domain")
    priors = stored(hosts.select("_host", F.transform(toward(F.col("sums"), F.col("prior")), lambda x: F.log(x)).alias("_host_log")))

    joined = rows.join(weight("_declared"), "_declared", "left").join(weight("_suffix"), "_suffix", "left").join(priors, "_host", "left")
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    fused = add(add(F.col("_likelihood"), F.col("_declared_log")), add(F.col("_suffix_log"), F.col("_host_log")))
    best = F.array_max("_fused")
    name = F.array(*[F.lit(x) for x in languages], none)[(F.array_position("_fused", best) - 1).cast("int")]
    sure = 1 / F.aggregate("_fused", F.lit(0.0), lambda a, x: a + F.exp(x - best))
    answer = F.struct(name.alias("language"), F.coalesce(sure, F.lit(0.0)).alias("confidence"), name.isNotNull().alias("accepted"))
    kept = [F.col(c) for c in docs.columns if c != out]
    return joined.withColumn("_fused", fused).select(*kept, answer.alias(out))
