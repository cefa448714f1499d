"""The distributed running scan against a plain sequential fold."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.functions.scan import running_scan, with_watermark_ms


def _fold(rows, keyf, orderf, valf, op, inclusive):
    out = {}
    acc = {}
    for r in sorted(rows, key=orderf):
        k = keyf(r)
        cur = acc.get(k)
        if not inclusive:
            out[r[0]] = cur
        v = valf(r)
        if v is not None:
            if cur is None:
                cur = v
            elif op == "max":
                cur = max(cur, v)
            elif op == "min":
                cur = min(cur, v)
            else:
                cur = cur + v
        acc[k] = cur
        if inclusive:
            out[r[0]] = cur
    return out


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot key holds about a third of the rows; a few values are null.
        key = "hot" if rnd.random() < 0.35 else f"k{rnd.randrange(40)}"
        val = None if rnd.random() < 0.02 else rnd.randrange(-500, 500)
        rows.append((i, key, rnd.randrange(0, 50) * 1000 + rnd.randrange(7), val))
    return rows


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("op", ["max", "min", "sum"])
def test_keyed_scan_matches_fold_with_many_buckets(spark, op, inclusive):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k string, o long, v long")
    out = running_scan(df, order="o", ties=["id"], keys=["k"], aggs=[("r", op, F.col("v"))],
                       inclusive=inclusive, rows_per_bucket=97)
    got = {r.id: r.r for r in out.collect()}
    want = _fold(rows, lambda r: r[1], lambda r: (r[2], r[0]), lambda r: r[3], op, inclusive)
    if op == "sum":
        want = {k: (v or 0) for k, v in want.items()}
    assert got == want


def test_descending_scan_finds_next_row(spark):
    rows = _rows(800, seed=3)
    df = spark.createDataFrame(rows, "id long, k string, o long, v long")
    out = running_scan(df, order="o", ties=["id"], keys=["k"], descending=True, inclusive=False,
                       aggs=[("nxt", "min", F.struct("o", "id"))], rows_per_bucket=50)
    got = {r.id: (None if r.nxt is None else r.nxt.id) for r in out.collect()}
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[2], r[0])):
        by_key.setdefault(r[1], []).append(r[0])
    want = {}
    for ids in by_key.values():
        for a, b in zip(ids, ids[1:] + [None]):
            want[a] = b
    assert got == want


def test_watermark_ignores_partitioning_and_bucket_size(spark):
    rows = [(i, (i * 7919) % 1000 * 10) for i in range(2000)]
    df = spark.createDataFrame(rows, "seq long, ts_ms long")
    a = {r.seq: r.watermark_ms for r in with_watermark_ms(df, "ts_ms", 5).collect()}
    b = {
        r.seq: r.watermark_ms
        for r in running_scan(df.repartition(13), order="seq", aggs=[("m", "max", F.col("ts_ms"))],
                              inclusive=False, rows_per_bucket=33)
        .select("seq", (F.col("m") - 6).alias("watermark_ms"))
        .collect()
    }
    assert a == b
    prev = None
    for s in sorted(a):
        w = a[s]
        if prev is not None:
            assert w >= prev
        prev = w if w is not None else prev


def test_distinct_on_keeps_one_copy_per_seq(spark):
    rows = [(1, "a", 10), (1, "a", 10), (2, "a", 30), (3, "a", 20), (3, "a", 20)]
    df = spark.createDataFrame(rows, "seq long, k string, ts_ms long")
    out = with_watermark_ms(df, "ts_ms", 0, distinct_on=["seq"])
    assert sorted((r.seq, r.watermark_ms) for r in out.collect()) == [(1, None), (2, 9), (3, 29)]


def test_distinct_on_keeps_the_copy_with_the_smallest_tie(spark):
    rows = [(i % 200, i // 200 % 2, 1000 - i) for i in range(1000)]
    df = spark.createDataFrame(rows, "t long, v long, id long").withColumn("k", F.lit("a"))
    out = running_scan(df, order="t", ties=["id"], keys=["k"], aggs=[("n", "sum", F.lit(1))],
                       distinct_on=["t", "v"], rows_per_bucket=97)
    first = {}
    for t, v, i in rows:
        first[t, v] = min(i, first.get((t, v), i))
    order = sorted((t, i) for (t, _), i in first.items())
    assert sorted((r.n, r.t, r.id) for r in out.collect()) == [(n, *at) for n, at in enumerate(order, 1)]


def test_buckets_stay_balanced_when_order_values_cluster(spark):
    from tidemark.functions.scan import _bucket_of, order_profile

    # Most rows sit in a narrow band far from a sparse tail and one outlier,
    # like readings of a day with a few reset clocks.
    rows = [(i,) for i in range(0, 2_000_000, 1000)]
    rows += [(1_772_438_400_000 + i,) for i in range(20_000)]
    rows += [(4_102_444_800_000,)]
    df = spark.createDataFrame(rows, "o long")
    lo, hi, n, cuts = order_profile(df, "o")
    nb = 20
    sizes = [r["count"] for r in df.select(_bucket_of(F.col("o"), cuts, nb).alias("b")).groupBy("b").count().collect()]
    assert sum(sizes) == n
    assert max(sizes) <= 3 * n / nb
    ordered = df.select("o", _bucket_of(F.col("o"), cuts, nb).alias("b")).orderBy("o").collect()
    assert all(a.b <= b.b for a, b in zip(ordered, ordered[1:]))


def test_long_tables_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr("tidemark.functions.scan.ROWS_PER_TASK", 100)
    rows = spark.range(20_000).selectExpr("id seq", "id % 500 k")
    out = running_scan(rows, order="seq", keys=["k"], aggs=[("top", "max", F.col("seq"))], rows_per_bucket=1000)
    tasks = out.groupBy(F.spark_partition_id()).agg(F.count("*"), F.sum((F.col("top") == F.col("seq")).cast("int"))).collect()
    assert sum(t[2] for t in tasks) == 20_000
    assert max(t[1] for t in tasks) < 2_000


def test_totals_of_structs_are_sorted_after_the_shuffle(spark):
    """Not per input split, which would be held whole in memory."""
    rows = spark.range(2_000).selectExpr("id seq", "id % 5 k")
    out = running_scan(rows, order="seq", keys=["k"], aggs=[("last", "max", F.struct("seq", "k"))], rows_per_bucket=100)
    lines = out._jdf.queryExecution().executedPlan().toString().split("\n")
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    sorts = [i for i, line in enumerate(lines) if "SortAggregate" in line]
    for i in sorts:
        below = itertools.takewhile(lambda line: depth(line) > depth(lines[i]), lines[i + 1 :])
        assert any("Exchange" in line for line in below)
    assert sorts


@pytest.mark.parametrize("descending", [True, False])
def test_prev_is_the_row_just_before_even_if_null(spark, descending):
    rows = [(i, k, v) for i, k, _, v in _rows()]
    df = spark.createDataFrame(rows, "id long, k string, v long")
    out = running_scan(df, order="id", keys=["k"], aggs=[("r", "prev", F.col("v"))], inclusive=False,
                       descending=descending, rows_per_bucket=97, bucket="part")
    want, last = {}, {}
    for i, k, v in reversed(rows) if descending else rows:
        want[i] = last.get(k)
        last[k] = v
    assert {r.id: r.r for r in out.collect()} == want


def test_window_over_scanned_buckets_moves_and_sorts_nothing(spark):
    rows = spark.range(2_000).selectExpr("id seq", "id % 5 k")
    out = running_scan(rows, order="seq", keys=["k"], aggs=[("n", "sum", F.lit(1))], rows_per_bucket=100, bucket="part")
    more = out.withColumn("top", F.max("n").over(Window.partitionBy("k", "part").orderBy("seq")))
    steps = lambda df, name: df._jdf.queryExecution().executedPlan().toString().count(f"{name} ")
    assert steps(out, "Sort") and steps(out, "Exchange")
    assert (steps(more, "Sort"), steps(more, "Exchange")) == (steps(out, "Sort"), steps(out, "Exchange"))
