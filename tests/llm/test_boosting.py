"""The quality classifier on invented prose and junk."""

import random

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from tidemark.llm import boosting

R = random.Random(11)


def text(good):
    words = ["".join(R.choice("aeioulnrst") for _ in range(R.randint(1, 8))) for _ in range(R.randint(30, 120))]
    if not good:
        words = [w + R.choice(["###", " |", "!!", "%%"]) for w in words]
    return " ".join(words) + "."


def test_held_out_texts_are_told_apart(spark):
    docs = spark.createDataFrame([(i, text(i % 3 > 0), 7) for i in range(900)], "doc_id long, text string, label int").repartition(4)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(1, None), (10**9, 1)], "doc_id long, quality int")
    rows = boosting.scored(docs, labels, F.col("doc_id") >= 600).collect()
    held = [r for r in rows if r["held_out"]]
    assert len(rows) == 900 and len(held) == 300
    assert sum(r["predicted"] == (r["doc_id"] % 3 > 0) for r in held) >= 295
    assert all(r["predicted"] == (r["score"] >= 0.7) and 0 <= r["score"] <= 1 for r in rows)


def test_arrays_equal_the_fitted_model(spark):
    r = np.random.default_rng(2)
    points = r.normal(size=(400, 3))
    rows = [(float(x[0] * x[1] > 0), x.tolist()) for x in points]
    rows = spark.createDataFrame(rows, "label double, x array<double>").withColumn("features", array_to_vector("x"))
    model = GBTClassifier(maxIter=5, maxDepth=3, seed=1).fit(rows)
    expected = model.transform(rows).select("x", vector_to_array("probability")[1]).collect()
    got = boosting.flattened(model).score(np.array([x for x, _ in expected]))
    assert np.allclose(got, [p for _, p in expected])


def test_odd_texts_and_missing_labels(spark):
    texts = [None, "", " \n", "a", "word " * 50_000, "é" * 9, "one two", "one two"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no key")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    alike = spark.createDataFrame([(i, 1) for i in range(8)], "doc_id long, quality int")
    assert {r["score"] for r in boosting.scored(docs, none, F.lit(False)).collect()} == {0.5}
    scores = [r["score"] for r in boosting.scored(docs, alike, F.lit(None).cast("boolean")).collect()]
    assert len(scores) == 9 and min(scores) > 0.5
    assert boosting.scored(docs.limit(0), alike, F.lit(False)).collect() == []
