"""Personal data in texts: found by pattern, judged by boosted trees, redacted.

Strict patterns with checks (digit counts, ranges, checksums) find well-formed
addresses and numbers; those always count.  Looser patterns then propose what
people write instead, such as ``name (at) host (dot) org`` or a number without
a country code, and long words that may be passwords or keys, and with them much that is harmless.  Gradient-boosted trees
score these candidates by their format and the words before them, and each
kind has a threshold calibrated on examples held out from training.

Everything runs as Spark SQL expressions inside one projection: the fitted
trees become nested conditions, so no row leaves the JVM or its partition.
Positions are code points, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone", "secret"]
#: Repeats are possessive where nothing after them could need a shorter one,
#: so that long runs of digits or letters cost linear time and no stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[(\[{] ?at ?[)\]}] ?[A-Za-z0-9-]{1,64}+(?: ?(?:[(\[{] ?dot ?[)\]}]|\.) ?[A-Za-z0-9-]{2,64}+){1,4}",
    "number": r"(?<![0-9A-Za-z.+/-])\(?[0-9][0-9() ./-]{5,30}[0-9](?![0-9A-Za-z])",
    # Long words of both letters and digits.
    "secret": r"(?<![0-9A-Za-z_/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[0-9A-Za-z_/+-]{16,}+(?![@.][0-9A-Za-z])",
}
CONTACT = r"(?i)\b(?:call|phone|tel|mobile|cell|fax|dial|ring|text|contact|reach|mail|e-mail|write|card|visa|charge|pay)\b"
REFERENCE = r"(?i)\b(?:version|release|build|order|invoice|ticket|isbn|issn|id|no|number|page|section|date|on|since|until|total|sum|token|hash|part|serial)\b"
CREDENTIAL = r"(?i)(?:token|secret|password|passwd|pwd|key|credentials?|bearer|auth)[^0-9A-Za-z]{0,6}(?:is|was)?[^0-9A-Za-z]{0,3}$"
CONTEXT = 30

#: What stands for any digit, hexadecimal digit, and letter or digit in the examples.
ANY = {"#": "0123456789", "~": "0123456789abcdef", "^": "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"}
#: Examples by rule, all made up: label, words before, candidate.
EXAMPLES = [
    (1, "please call me at ", "(###) ###-####"), (1, "my phone is ", "###-###-####"), (1, "tel. ", "### ### ####"),
    (1, "mobile ", "0### ######"), (1, "fax: ", "###.###.####"), (1, "you can reach us: ", "(0##) #### ####"),
    (1, "she lives nearby, ", "(###) ###-####"), (1, "charge it to my card ", "####.####.####.####"), (1, "visa ", "####/####/####/####"),
    (1, "write to ", "jo.doe## (at) mail.example (dot) org"), (1, "contact ", "ann# [at] example [dot] com"), (1, "it was sent by ", "sam## (at) example.net"),
    (0, "released on ", "20##-##-##"), (0, "on the date ", "##/##/20##"), (0, "version ", "#.##.###.####"), (0, "order no ", "##########"),
    (0, "isbn ", "978-#-##-######-#"), (0, "a total of ", "### ### ###"), (0, "invoice ", "####-#####"), (0, "it grew to ", "## ### ###"),
    (0, "section ", "##.##.##.##.#"), (0, "and then the ", "########"), (0, "see page ", "###-### ###"), (0, "serial number ", "####.####.####.####"),
    (0, "the build ", "############"), (0, "part ", "###/###/###"), (0, "between them ", "#### - ####"), (0, "we meet ", "there (at) noon. then"),
    (1, 'token = "', "~" * 40), (1, "TOKEN: ", "~" * 32), (1, "api_key=", "^" * 32), (1, "the secret is ", "^" * 40), (1, "password: ", "^" * 16),
    (1, "Authorization: Bearer ", "^" * 36), (1, "access key ", "KEY#" + "^" * 16), (0, "commit ", "~" * 40), (0, "sha1 ", "~" * 40), (0, "md5 checksum ", "~" * 32),
    (0, "the file ", "img_20######_######"), (0, "request id ", "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~"), (0, "digest: ", "~" * 64), (0, "see ", "part-##-of-the-report"),
    (0, "the model ", "^^^^-####-^^^^-####"), (0, "revision ", "~" * 40),
]


def _sizes(items: Column) -> Column:
    return F.transform(items, lambda x: F.char_length(x))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, fold: Callable[[Column, Column], Column], block: int = 256) -> Column:
    """For every element the fold of all before it, from 0; two-level, so long arrays stay cheap."""
    over = lambda part: F.aggregate(part, F.lit(0), fold)
    number = lambda i: F.floor(i / block).cast("int")

    def folded(values: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), number(F.size(values) - 1)), lambda b: over(F.slice(values, b * block + 1, F.lit(block))))
        before = lambda blocks: F.transform(blocks, lambda _, b: over(F.slice(blocks, F.lit(1), b)))
        within = lambda i: over(F.slice(values, number(i) * block + 1, i % block))
        return _once(_once(blocks, before), lambda whole: F.transform(values, lambda _, i: fold(F.get(whole, number(i)), within(i))))

    return _once(values, folded)


def _found(text: str, pattern: str) -> Column:
    """Every match, leftmost first, none overlapping: start, stop, text and the words before it."""

    def places(hits: Column, gaps: Column, steps: Column, done: Column) -> Column:
        # Cut from the gaps, as a search through the whole text for each match would be slow.
        before = lambda i: F.right(F.concat_ws("", F.get(gaps, i - 1), F.get(hits, i - 1), F.get(gaps, i)), F.lit(CONTEXT))
        return F.transform(
            hits,
            lambda hit, i: F.struct(
                (F.get(done, i) + F.char_length(F.get(gaps, i))).alias("start"), (F.get(done, i) + F.get(steps, i)).alias("stop"),
                hit.alias("hit"), before(i).alias("before"),
            ),
        )

    def located(hits: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))
        steps = lambda gaps: F.zip_with(gaps, hits, lambda a, b: F.char_length(a) + F.char_length(b))
        done = lambda steps: _running(steps, lambda a, b: a + b)
        found = _once(gaps, lambda g: _once(steps(g), lambda s: _once(done(s), lambda d: places(hits, g, s, d))))
        return F.when(F.size(hits) > 0, found).otherwise(F.array().cast("array<struct<start:int,stop:int,hit:string,before:string>>"))

    return _once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, r"[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """The checksum of payment cards: every second digit from the right doubled."""
    value = lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: value(c.cast("int"), i))
    return F.aggregate(each, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def _card(hit: Column) -> Column:
    return F.char_length(_digits(hit)).between(14, 19) & _luhn(_digits(hit))


CHECKS = {
    "email": lambda hit: F.lit(True),
    "ip": lambda hit: F.forall(F.split(hit, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(256)) <= 255),
    "card": _card,
    "phone": lambda hit: F.char_length(_digits(hit)).between(10, 15),
}


def _features(hit: Column, before: Column) -> Column:
    """Format of a candidate and what the words before it suggest."""
    count = lambda chars: F.char_length(hit) - F.char_length(F.translate(hit, chars, ""))
    groups = F.filter(F.split(hit, r"[^0-9]+"), lambda g: g != "")
    values = [
        F.char_length(_digits(hit)), F.size(groups), F.coalesce(F.array_max(_sizes(groups)), F.lit(0)), F.char_length(F.coalesce(F.get(groups, F.lit(0)), F.lit(""))),
        count("("), count("."), count("/"), count("-"), count(" "), hit.rlike(r"[(\[{] ?at"), hit.rlike(r"[(\[{] ?dot|\w\.\w"),
        before.rlike(CONTACT), before.rlike(REFERENCE), hit.rlike(r"^(?:19|20)[0-9]{2}\b"),
        before.rlike(CREDENTIAL), F.char_length(hit), count("_"),
    ]
    return F.array(*[v.cast("double") for v in values])


def _kind(hit: Column) -> Column:
    """Position in KINDS of what a candidate would be."""
    return F.when(hit.rlike(r"[(\[{] ?at"), 0).when(hit.rlike("[A-Za-z]"), 4).when(F.char_length(_digits(hit)) >= 14, 2).otherwise(3)


def fitted_trees(spark: SparkSession, examples: int = 4000, precision: float = 0.98) -> tuple[GBTClassificationModel, list[float]]:
    """The model and, per kind, the lowest score with that precision on held-out examples."""
    rules = F.array(*[F.struct(F.lit(float(y)).alias("label"), F.lit(b).alias("before"), F.lit(c).alias("form")) for y, b, c in EXAMPLES])
    rows = spark.range(0, examples, 1, 1).select("id", F.get(rules, (F.col("id") % len(EXAMPLES)).cast("int")).alias("rule")).select("id", "rule.*")
    one_of = lambda chars, i: F.substr(F.lit(chars), (F.pmod(F.xxhash64("id", i), F.lit(len(chars))) + 1).cast("int"), F.lit(1))
    filled = lambda c, i: F.coalesce(*[F.when(c == sign, one_of(chars, i)) for sign, chars in ANY.items()], c)
    rows = rows.withColumn("hit", F.array_join(F.transform(F.split("form", ""), filled), ""))
    plain = F.pmod(F.xxhash64("id"), F.lit(4)) == 0  # some without telling words before them
    rows = rows.withColumn("before", F.when(plain & (F.col("label") == 0), "and the ").otherwise(F.col("before")))
    rows = rows.select("label", _kind(F.col("hit")).alias("kind"), array_to_vector(_features(F.col("hit"), F.col("before"))).alias("features"), (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(3)) == 0).alias("held"))
    model = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=1).fit(rows.where("not held"))
    scored = model.transform(rows.where("held")).select("kind", "label", vector_to_array("rawPrediction")[1].alias("score")).collect()
    cutoffs = []
    for kind in range(len(KINDS)):
        held = sorted(((r["score"], r["label"]) for r in scored if r["kind"] == kind), reverse=True)
        right = np.cumsum([y for _, y in held]) / np.arange(1, len(held) + 1)
        ends = [i for i in range(len(held)) if i + 1 == len(held) or held[i + 1][0] < held[i][0]]
        cutoffs.append(min((held[i][0] for i in ends if right[i] >= precision), default=float("inf")))
    return model, cutoffs


def _score(model: GBTClassificationModel, features: Column) -> Column:
    """The fitted trees as nested conditions."""

    def branch(node) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(float(node.prediction()))
        split = node.split()
        return F.when(F.get(features, F.lit(split.featureIndex())) <= split.threshold(), branch(node.leftChild())).otherwise(branch(node.rightChild()))

    return sum((w * branch(t._call_java("rootNode")) for w, t in zip(model.treeWeights, model.trees)), F.lit(0.0))


def with_spans(docs: DataFrame, text: str = "text", out: str = "personal") -> DataFrame:
    """Add ``out``: an array of ``start, kind, stop, strict``, by start and then kind.

    ``kind`` is a position in KINDS; ``strict`` tells well-formed data from
    what the trees chose.  A null text counts as empty and has no spans.
    """
    model, cutoffs = fitted_trees(docs.sparkSession)
    names = [f"_{k}" for k in PATTERNS]
    df = docs.withColumn("_text", F.coalesce(text, F.lit("")))
    for kind, name in zip(PATTERNS, names):
        df = df.withColumn(name, _found("_text", PATTERNS[kind]))

    span = lambda x, kind, strict: F.struct(x["start"].alias("start"), kind.cast("int").alias("kind"), x["stop"].alias("stop"), F.lit(strict).alias("strict"))
    checked = lambda i, kind: F.transform(F.filter(names[i], lambda x: CHECKS[kind](x["hit"])), lambda x: span(x, F.lit(i), True))
    strict = [checked(i, kind) for i, kind in enumerate(PATTERNS)]
    cutoff = lambda kind: F.get(F.array(*[F.lit(c) for c in cutoffs]), kind)
    sized = lambda x: F.struct(x["start"].alias("start"), x["stop"].alias("stop"), _kind(x["hit"]).alias("kind"), _card(x["hit"]).alias("card"), _features(x["hit"], x["before"]).alias("features"))
    chosen = lambda x: (_score(model, x["features"]) >= cutoff(x["kind"])) & ((x["kind"] != 2) | x["card"])
    loose = F.transform(F.filter(F.transform(F.concat(*[_found("_text", pattern) for pattern in LOOSE.values()]), sized), chosen), lambda x: span(x, x["kind"], False))

    def kept(spans: Column) -> Column:
        # A loose span beside a strict one that it overlaps adds nothing.
        around = lambda i: F.slice(spans, F.greatest(i - 2, F.lit(1)), F.lit(7))
        beaten = lambda x, i: F.exists(around(i), lambda y: y["strict"] & (y["start"] < x["stop"]) & (y["stop"] > x["start"]))
        return F.filter(spans, lambda x, i: x["strict"] | ~beaten(x, i))

    return df.withColumn(out, _once(F.array_sort(F.concat(*strict, loose)), kept)).drop("_text", *names)


def listed(spans: Column) -> Column:
    """``kind:start:stop`` of all spans, comma-joined."""
    name = lambda x: F.get(F.array(*[F.lit(k) for k in KINDS]), x["kind"])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", name(x), x["start"], x["stop"])), ",")


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of ``text`` replaced by its kind, as in ``[email]``."""
    df = with_spans(docs, text, "_personal")
    name = lambda x: F.concat(F.lit("["), F.get(F.array(*[F.lit(k) for k in KINDS]), x["kind"]), F.lit("]"))

    def replaced(spans: Column, done: Column) -> Column:
        gap = lambda x, i: F.substring(F.col(text), F.get(done, i) + 1, F.greatest(x["start"] - F.get(done, i), F.lit(0)))
        parts = F.transform(spans, lambda x, i: F.concat(gap(x, i), F.when(x["stop"] > F.get(done, i), name(x)).otherwise("")))
        last = F.array_max(F.transform(spans, lambda x: x["stop"]))
        return F.concat(F.array_join(parts, ""), F.substring(F.col(text), last + 1, F.char_length(text)))

    done = lambda spans: _running(F.transform(spans, lambda x: x["stop"]), lambda a, b: F.greatest(a, b))
    new = _once(F.col("_personal"), lambda spans: _once(done(spans), lambda d: replaced(spans, d)))
    return df.withColumn(text, F.when(F.size("_personal") > 0, new).otherwise(F.col(text))).drop("_personal")
