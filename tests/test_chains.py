"""Pointer doubling over long chains, and the deadline monitor on one order
that holds most of the rows."""

import random

import pytest
from pyspark.sql import functions as F

from tests import brute
from tidemark.functions.chains import chain_members
from tidemark.functions.scan import with_watermark_ms
from tidemark.operators.sequences import deadline_monitor


def test_chain_members_follows_long_and_short_chains(spark):
    rows = []
    # Group "hot": 0 -> 2 -> 4 -> ... -> 598; odd nodes point into the chain
    # but are never reached from the head.
    for n in range(600):
        nxt = n + 2 if n + 2 < 600 else None
        rows.append(("hot", n, nxt))
    rows += [("a", 10, 30), ("a", 20, 30), ("a", 30, None), ("b", 5, None)]
    df = spark.createDataFrame(rows, "g string, n long, nxt long")
    got = {(r.g, r.n) for r in chain_members(df, "g", "n", "nxt").collect()}
    want = {("hot", n) for n in range(0, 600, 2)} | {("a", 10), ("a", 30), ("b", 5)}
    assert got == want


def test_deadline_monitor_on_one_hot_order(spark):
    rnd = random.Random(3)
    rows, t = [], 0
    for i in range(800):
        # One order holds most rows: creates, pays and cancels a few seconds
        # apart, with a little disorder; a few other orders in between.
        t += rnd.choice([500, 1500, 2500, 4000, 7000])
        order = "hot" if rnd.random() < 0.8 else f"o{rnd.randrange(20)}"
        typ = rnd.choice(["create", "create", "pay", "cancel"])
        rows.append((order, typ, t - rnd.choice([0, 0, 3000]), i))
    df = spark.createDataFrame(rows, "order_id string, type string, ts_ms long, seq long")
    want = brute.deadline_monitor([dict(order_id=o, type=ty, ts_ms=ts, seq=s) for o, ty, ts, s in rows])
    marked = with_watermark_ms(df, "ts_ms", 0)
    # fold_limit=50 sends the hot order through pointer doubling and folds
    # the others; the default folds all of them.
    for limit in (50, None):
        got = {
            tuple(r)
            for r in deadline_monitor(marked, "order_id", F.col("type") == "create", 5_000, fold_limit=limit).collect()
        }
        assert got == want
    assert any(r[1] == "overdue" and r[0] == "hot" for r in want)


def test_rising_alerts_chain_and_fold_agree_with_reference(spark):
    from tidemark.operators.alerts import rising_value_alerts

    rnd = random.Random(9)
    rows, t, temp = [], 0, {"hot": 0.0, "b": 5.0}
    for i in range(1500):
        # A mostly rising hot sensor makes long runs; zeros and ties included.
        k = "hot" if rnd.random() < 0.7 else "b"
        temp[k] = round(temp[k] + rnd.choice([0.1, 0.2, 0.3, 0.0, -0.2]), 1)
        t += rnd.choice([0, 200, 700, 1500])
        rows.append(dict(seq=i, sensor_id=k, temperature=temp[k], t=t))
    want = brute.rising_alerts(rows, "sensor_id", "temperature", "t")
    df = spark.createDataFrame([(r["seq"], r["sensor_id"], r["temperature"], r["t"]) for r in rows],
                               "seq long, sensor_id string, temperature double, t long")
    for monotone, limit in ((True, 3), (True, None), (False, None)):
        out = rising_value_alerts(df, "sensor_id", "temperature", "t", monotone_time=monotone, fold_limit=limit)
        got = {tuple(r) for r in out.select("sensor_id", "armed_seq", "armed_ms", "alert_ms").collect()}
        assert got == want and want


def test_short_rising_runs_of_a_long_table_are_spread_over_tasks(spark, monkeypatch):
    from tidemark.operators.alerts import rising_value_alerts

    monkeypatch.setattr("tidemark.functions.scan.ROWS_PER_TASK", 100)
    rows = spark.range(20_000).selectExpr("id seq", "id % 500 k", "1D + id div 500 % 2 v", "id * 10 t")
    alerts = rising_value_alerts(rows, "k", "v", "t")
    tasks = alerts.groupBy(F.spark_partition_id()).agg(F.count("*")).collect()
    assert sum(t[1] for t in tasks) == 10_000
    assert max(t[1] for t in tasks) < 500


@pytest.mark.parametrize("limit", [None, 5])
def test_runs_that_go_on_over_several_scan_buckets(spark, monkeypatch, limit):
    """Also on a sensor that rises throughout whole buckets."""
    from tidemark.operators.alerts import rising_value_alerts

    monkeypatch.setattr("tidemark.functions.scan.default_rows_per_bucket", lambda *_: 40)
    rnd = random.Random(3)
    rows = [
        dict(sensor_id=k, seq=i, t=i * 400, temperature=float(i % 300 if k == "slow" else rnd.randrange(-3, 4)))
        for i in range(900)
        for k in [rnd.choice(["slow", "a", "b"])]
    ]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], "sensor_id string, seq long, t long, temperature double")
    out = rising_value_alerts(df, "sensor_id", "temperature", "t", fold_limit=limit)
    got = [(r.sensor_id, r.armed_seq, r.armed_ms, r.alert_ms) for r in out.collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute.rising_alerts(rows, "sensor_id", "temperature", "t")
