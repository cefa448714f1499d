"""Stream forms on small file feeds built here: one file per micro-batch.

Times are shifted to 2024 because a stream's first watermark is 0.
"""

import datetime
import uuid

import pytest
from pyspark.sql import functions as F

from tidemark.operators import alerts
from tidemark.sources.bus import drop_retries
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming import ingest, jobs, sinks, stateful

BASE_MS = 1_704_067_200_000  # 2024-01-01T00:00:00Z
FAR_MS = BASE_MS + 10 * 365 * 86_400_000


def _ts(ms):
    return datetime.datetime.fromtimestamp(ms / 1000, tz=datetime.timezone.utc)


@pytest.fixture
def run_dir(spark):
    return sinks.new_run_dir(spark, f"test-{uuid.uuid4().hex[:6]}")


def _write_batches(spark, batches, schema, folder):
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _reading(sid, ts_ms, temp, arrival_ms, seq):
    return (sid, _ts(ts_ms), temp, _ts(arrival_ms), seq)


def test_event_window_counts_append_each_window_once(spark, run_dir):
    secs = [1, 2, 3, 4, 5, 10, 13, 15, 20, 26, 36]
    batches = [[(i, "ticks", f"a {BASE_MS // 1000 + s}", _ts(BASE_MS + i))] for i, s in enumerate(secs)]
    far = FAR_MS // 1000
    batches += [[(100, "ticks", f"zz {far}", _ts(FAR_MS))], [(101, "ticks", f"zz {far + 86_400}", _ts(FAR_MS))]]
    _write_batches(spark, batches, SCHEMAS["log_lines"], f"{run_dir}/in")
    from tidemark.plans.logs import parse_ticks

    src = jobs.replay_source(spark, f"{run_dir}/in", SCHEMAS["log_lines"])
    out = jobs.event_window_counts(parse_ticks(src).where("route = 'ok'"))
    sinks.run_to_end(sinks.start_append(out, f"{run_dir}/out", f"{run_dir}/ckpt"))
    got = sorted(
        (r.window_start_ms - BASE_MS, r.n) for r in spark.read.parquet(f"{run_dir}/out").where("key = 'a'").collect()
    )
    assert got == [(0, 5), (10000, 3), (20000, 2), (30000, 1)]


def test_min_max_restart_from_checkpoint_loses_and_repeats_nothing(spark, run_dir):
    rows = [
        _reading(f"s{i % 3}", BASE_MS + i * 700, float((i * 37) % 19 - 9), BASE_MS + i * 700 + 50, i)
        for i in range(120)
    ]
    schema = SCHEMAS["sensor_readings"]
    _write_batches(spark, [rows[:40], rows[40:70]], schema, f"{run_dir}/in")
    q = sinks.start_append(jobs.arrival_min_max(jobs.replay_source(spark, f"{run_dir}/in", schema)), f"{run_dir}/out", f"{run_dir}/ckpt")
    sinks.run_to_end(q)
    _write_batches(spark, [rows[70:], [_reading("zz", FAR_MS, 0.0, FAR_MS, 999)], [_reading("zz", FAR_MS, 0.0, FAR_MS + 86_400_000, 1000)]], schema, f"{run_dir}/in")
    q = sinks.start_append(jobs.arrival_min_max(jobs.replay_source(spark, f"{run_dir}/in", schema)), f"{run_dir}/out", f"{run_dir}/ckpt")
    sinks.run_to_end(q)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{run_dir}/out").where("sensor_id != 'zz'").collect())
    table = spark.createDataFrame(rows, schema).withColumn("arrival_ms", F.unix_millis("arrival_ts"))
    from tidemark.operators.windows import window_min_max

    want = sorted(
        tuple(r)
        for r in window_min_max(table, "sensor_id", "arrival_ms", "temperature", 10_000)
        .select("sensor_id", "min_temperature", "max_temperature", "window_start_ms", "window_end_ms")
        .collect()
    )
    assert got == want


def test_ingest_quarantines_and_survives_restart(spark, run_dir):
    schema = SCHEMAS["sensor_readings"]
    good = [_reading("s1", BASE_MS + i * 1000, 1.5 + i, BASE_MS + i * 1000 + 10, i) for i in range(10)]
    bad = [
        (None, _ts(BASE_MS), 1.0, _ts(BASE_MS + 5), 100),
        ("s2", None, 1.0, _ts(BASE_MS + 6), 101),
        ("s2", _ts(BASE_MS), float("nan"), _ts(BASE_MS + 7), 102),
    ]
    replay = [good[3]]  # the same message stored twice
    _write_batches(spark, [good[:5] + bad[:1], replay + good[5:7]], schema, f"{run_dir}/in")
    sinks.run_to_end(ingest.ingest_readings(jobs.replay_source(spark, f"{run_dir}/in", schema), f"{run_dir}/clean", f"{run_dir}/bad", f"{run_dir}/ckpt"))
    _write_batches(spark, [good[7:] + bad[1:]], schema, f"{run_dir}/in")
    sinks.run_to_end(ingest.ingest_readings(jobs.replay_source(spark, f"{run_dir}/in", schema), f"{run_dir}/clean", f"{run_dir}/bad", f"{run_dir}/ckpt"))
    clean = sorted(r.seq for r in spark.read.parquet(f"{run_dir}/clean").collect())
    quarantined = {r.seq: r.reason for r in spark.read.parquet(f"{run_dir}/bad").collect()}
    assert clean == list(range(10))
    assert quarantined == {100: "null sensor_id", 101: "null ts", 102: "NaN temperature"}


def _sensor_feed(spark, folder, n=300, seed=5, files=4):
    import random

    rnd = random.Random(seed)
    rows, temp = [], {"a": 0.5, "b": 3.0, "c": -1.0}
    for i in range(n):
        sid = rnd.choice("aab c")
        sid = "c" if sid == " " else sid
        temp[sid] = round(temp[sid] + rnd.choice([-0.3, 0.2, 0.4, 0.0]), 2)
        t = BASE_MS + i * 400
        rows.append(_reading(sid, t - rnd.randrange(0, 3000), temp[sid], t, i))
    size = n // files
    batches = [rows[i * size:(i + 1) * size] for i in range(files)]
    batches += [[_reading("zz", FAR_MS, 0.0, FAR_MS, 10_000)], [_reading("zz", FAR_MS + 86_400_000, 0.0, FAR_MS + 86_400_000, 10_001)]]
    _write_batches(spark, batches, SCHEMAS["sensor_readings"], folder)
    return rows


def test_rising_alerts_stream_equals_table_form(spark, run_dir):
    rows = _sensor_feed(spark, f"{run_dir}/in")
    src = jobs.replay_source(spark, f"{run_dir}/in", SCHEMAS["sensor_readings"])
    sinks.run_to_end(sinks.start_append(stateful.rising_alerts(src), f"{run_dir}/out", f"{run_dir}/ckpt"))
    got = {tuple(r) for r in spark.read.parquet(f"{run_dir}/out").where("sensor_id != 'zz'").collect()}
    table = spark.createDataFrame(rows, SCHEMAS["sensor_readings"]).withColumn("t", F.unix_millis("arrival_ts"))
    want = {
        tuple(r)
        for r in alerts.rising_value_alerts(table, "sensor_id", "temperature", "t")
        .select("sensor_id", "armed_seq", "armed_ms", "alert_ms").collect()
    }
    assert got == want and want


def test_lateness_updates_stream_counts_every_accepted_row_once(spark, run_dir):
    rows = _sensor_feed(spark, f"{run_dir}/in")
    src = jobs.replay_source(spark, f"{run_dir}/in", SCHEMAS["sensor_readings"])
    sinks.run_to_end(sinks.start_append(stateful.lateness_updates(src), f"{run_dir}/out", f"{run_dir}/ckpt"))
    out = spark.read.parquet(f"{run_dir}/out").where("sensor_id != 'zz'")
    firsts = out.where("kind = 'first'").groupBy("sensor_id", "window_start_ms").count()
    assert firsts.where("count > 1").count() == 0
    assert out.agg(F.max("n")).first()[0] is not None


def test_login_bursts_stream_equals_table_form(spark, run_dir):
    import random

    rnd = random.Random(11)
    rows = []
    for i in range(200):
        user = rnd.choice(["u1", "u2", "svc"])
        status = rnd.choice(["FAIL", "fail", "Fail", "success"])
        t = BASE_MS + i * 1500
        rows.append((user, status, f"10.0.0.{i % 7}", _ts(t), _ts(t + 100), i))
    schema = SCHEMAS["login_attempts"]
    batches = [rows[i * 50:(i + 1) * 50] for i in range(4)]
    batches += [[("zz", "success", None, _ts(FAR_MS), _ts(FAR_MS), 500)], [("zz", "success", None, _ts(FAR_MS + 86_400_000), _ts(FAR_MS), 501)]]
    _write_batches(spark, batches, schema, f"{run_dir}/in")
    src = jobs.replay_source(spark, f"{run_dir}/in", schema)
    sinks.run_to_end(sinks.start_append(stateful.login_bursts(src), f"{run_dir}/out", f"{run_dir}/ckpt"))
    got = {(r.user_name, r.first_seq) for r in spark.read.parquet(f"{run_dir}/out").where("user_name != 'zz' and route = 'burst'").collect()}
    from tidemark.operators.sequences import strict_sequence

    table = spark.createDataFrame(rows, schema).withColumn("ts_ms", F.unix_millis("ts"))
    m = strict_sequence(table, "user_name", F.lower("status") == "fail", 3, 10_000, carry=["ip"])
    want = {(r.user_name, r.s1_seq) for r in m.collect()}
    assert got == want and want


def test_drop_retries_keeps_one_copy_within_the_watermark(spark, run_dir):
    schema = SCHEMAS["bus_records"]
    rec = lambda off, key, val, ms: (key, val, "sensor-readings", 0, off, _ts(BASE_MS + ms), 0)
    batches = [
        [rec(0, b"s1", b"s1,1,2.00", 0), rec(1, None, b"x,2,3.00", 10)],
        [rec(2, b"s1", b"s1,1,2.00", 5_000), rec(3, None, b"x,2,3.00", 6_000), rec(4, b"s2", None, 7_000)],
    ]
    _write_batches(spark, batches, schema, f"{run_dir}/in")
    src = jobs.replay_source(spark, f"{run_dir}/in", schema)
    sinks.run_to_end(sinks.start_append(drop_retries(src).select("offset"), f"{run_dir}/out", f"{run_dir}/ckpt"))
    assert sorted(r.offset for r in spark.read.parquet(f"{run_dir}/out").collect()) == [0, 1]


def test_word_counts_update_mode_final_state(spark, run_dir):
    lines = [[(i, "words", text, _ts(BASE_MS + i))] for i, text in enumerate(["a b", "b  c", "   ", ""])]
    _write_batches(spark, lines, SCHEMAS["log_lines"], f"{run_dir}/in")
    src = jobs.replay_source(spark, f"{run_dir}/in", SCHEMAS["log_lines"])
    sinks.run_to_end(sinks.start_updates(jobs.word_counts(src), f"{run_dir}/out", f"{run_dir}/ckpt"))
    got = {r.word: r.n for r in sinks.latest_updates(spark, f"{run_dir}/out", ["word"]).collect()}
    assert got == {"a": 1, "b": 2, "c": 1, "": 2}


def test_window_join_stream_pairs_within_windows(spark, run_dir):
    schema = "user_id string, seq long, ts timestamp"
    left = [("a", 1, _ts(BASE_MS + 1000)), ("a", 2, _ts(BASE_MS + 2000)), ("b", 3, _ts(BASE_MS + 3000)),
            ("b", 4, _ts(BASE_MS + 4000)), ("b", 5, _ts(BASE_MS + 14000)), ("z", 9, _ts(FAR_MS))]
    right = [("a", 11, _ts(BASE_MS + 3000)), ("a", 12, _ts(BASE_MS + 4000)), ("b", 13, _ts(BASE_MS + 8000)),
             ("b", 14, _ts(BASE_MS + 9000)), ("a", 15, _ts(BASE_MS + 14000)), ("b", 16, _ts(BASE_MS + 18000)),
             ("b", 17, _ts(BASE_MS + 29000)), ("z", 19, _ts(FAR_MS))]
    _write_batches(spark, [left[:3], left[3:]], schema, f"{run_dir}/l")
    _write_batches(spark, [right[:4], right[4:]], schema, f"{run_dir}/r")
    ls = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{run_dir}/l")
    rs = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{run_dir}/r")
    ls = ls.withColumnRenamed("seq", "lseq").withColumnRenamed("ts", "lts")
    rs = rs.withColumnRenamed("seq", "rseq").withColumnRenamed("ts", "rts")
    out = jobs.window_join(ls, rs, "user_id", "lts", "rts").select("user_id", "lseq", "rseq")
    sinks.run_to_end(sinks.start_append(out, f"{run_dir}/out", f"{run_dir}/ckpt"))
    got = spark.read.parquet(f"{run_dir}/out").where("user_id != 'z'").count()
    assert got == 9


def test_arrival_followups_stream_merges_equal_ones(spark, run_dir):
    rows = [_reading("s", BASE_MS, 1.0, BASE_MS + 500, 0), _reading("s", BASE_MS, 1.0, BASE_MS + 500, 1),
            _reading("s", BASE_MS, 2.0, BASE_MS + 900, 2), _reading("t", BASE_MS, 2.0, BASE_MS + 500, 3),
            # Moves the clock past the others' due times; its own stays pending.
            _reading("z", BASE_MS, 2.0, BASE_MS + 60_000, 4)]
    _write_batches(spark, [rows[:2], rows[2:4], rows[4:]], SCHEMAS["sensor_readings"], f"{run_dir}/in")
    src = jobs.replay_source(spark, f"{run_dir}/in", SCHEMAS["sensor_readings"])
    sinks.run_to_end(sinks.start_append(jobs.arrival_followups(src), f"{run_dir}/out", f"{run_dir}/ckpt"))
    got = sorted((r.sensor_id, r.due_ms - BASE_MS) for r in spark.read.parquet(f"{run_dir}/out").collect())
    assert got == [("s", 10_500), ("s", 10_900), ("t", 10_500)]


def test_window_apply_stream_sees_whole_windows(spark, run_dir):
    import pandas as pd

    rows = _sensor_feed(spark, f"{run_dir}/in")
    src = jobs.replay_source(spark, f"{run_dir}/in", SCHEMAS["sensor_readings"]).where("sensor_id != 'zz'")

    def count_rows(key, start, end, pdf):
        return pd.DataFrame({"sensor_id": [key[0]], "window_start_ms": [start], "n": [len(pdf)]})

    out = jobs.window_apply(src, "sensor_id", "arrival_ts", "10 seconds", count_rows,
                            "sensor_id string, window_start_ms long, n long", fields=("seq", "temperature"))
    sinks.run_to_end(sinks.start_append(out, f"{run_dir}/out", f"{run_dir}/ckpt"))
    # The last windows close only when the watermark passes them; the
    # sentinels are filtered out above, so compare the closed windows.
    got = {(r.sensor_id, r.window_start_ms): r.n for r in spark.read.parquet(f"{run_dir}/out").collect()}
    table = spark.createDataFrame(rows, SCHEMAS["sensor_readings"]).withColumn("a", F.unix_millis("arrival_ts"))
    want = {
        (r.sensor_id, r.w): r["count"]
        for r in table.selectExpr("sensor_id", "floor(a / 10000) * 10000 AS w").groupBy("sensor_id", "w").count().collect()
    }
    assert got and all(want[k] == n for k, n in got.items())


def test_line_ingest_keeps_lines_and_stamps_arrival(spark, run_dir):
    import os

    local = run_dir[len("file:"):] if run_dir.startswith("file:") else run_dir
    os.makedirs(f"{local}/text", exist_ok=True)
    lines = ["a b", "", "   ", " x\ty  ", "ünï kana カナ"]
    with open(f"{local}/text/part-0.txt", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    src = jobs.line_ingest(spark, f"{run_dir}/text")
    out = jobs.stamp_lines(src.drop("arrival_ts").withColumn("arrival_ts", F.current_timestamp()), recorded="arrival_ts")
    sinks.run_to_end(sinks.start_append(out.select("line", "arrival_ms"), f"{run_dir}/out", f"{run_dir}/ckpt"))
    got = spark.read.parquet(f"{run_dir}/out").collect()
    assert sorted(r.line for r in got) == sorted(lines)
    assert all(r.arrival_ms is not None and r.arrival_ms > BASE_MS for r in got)


def test_ingest_keeps_late_arrivals_and_drops_late_copies(spark, run_dir):
    hour = 3_600_000
    rows = [_reading("s", BASE_MS, 1.0, BASE_MS, 1), _reading(None, BASE_MS, 1.0, BASE_MS, 2),
            _reading("s", BASE_MS, 2.0, BASE_MS + 2 * hour, 9),
            # Two hours behind: a new reading, and copies of both first rows.
            _reading("s", BASE_MS, 3.0, BASE_MS + 1, 3), _reading("s", BASE_MS, 1.0, BASE_MS, 1),
            _reading(None, BASE_MS, 1.0, BASE_MS, 2)]
    schema = SCHEMAS["sensor_readings"]
    _write_batches(spark, [rows[:2], rows[2:3], rows[3:]], schema, f"{run_dir}/in")
    src = jobs.replay_source(spark, f"{run_dir}/in", schema)
    sinks.run_to_end(ingest.ingest_readings(src, f"{run_dir}/clean", f"{run_dir}/bad", f"{run_dir}/ckpt"))
    assert sorted(r.seq for r in spark.read.parquet(f"{run_dir}/clean").collect()) == [1, 3, 9]
    assert [r.seq for r in spark.read.parquet(f"{run_dir}/bad").collect()] == [2]
    src = jobs.replay_source(spark, f"{run_dir}/in", schema)
    sinks.run_to_end(ingest.route_readings(src, f"{run_dir}/routed", f"{run_dir}/ckpt2"))
    assert sorted(r.seq for r in spark.read.parquet(f"{run_dir}/routed").collect()) == [1, 3, 9]


def test_late_window_split_routes_readings_of_any_age(spark, run_dir):
    rows = [_reading("s", BASE_MS + 3_600_000, 1.0, BASE_MS, 5),
            _reading("s", BASE_MS, 1.0, BASE_MS, 2), _reading("s", 0, 1.0, BASE_MS, 7)]
    schema = SCHEMAS["sensor_readings"]
    _write_batches(spark, [rows[:1], rows[1:], [_reading("z", BASE_MS + 7_200_000, 1.0, BASE_MS, 9)]], schema, f"{run_dir}/in")
    out = stateful.late_window_split(jobs.replay_source(spark, f"{run_dir}/in", schema))
    sinks.run_to_end(sinks.start_append(out, f"{run_dir}/out", f"{run_dir}/ckpt"))
    got = spark.read.parquet(f"{run_dir}/out").where("sensor_id = 's'").collect()
    assert sorted((r.route, r.n, r.seq) for r in got if r.route == "late") == [("late", None, 2), ("late", None, 7)]
    assert [r.n for r in got if r.route == "count"] == [1]


def test_attempts_that_come_too_late_are_used_or_reported(spark, run_dir):
    hour = 3_600_000
    at = lambda user, ms, seq: (user, "fail", "10.0.0.1", _ts(BASE_MS + ms), _ts(BASE_MS + hour), seq)
    late = hour - 1_200_000
    batches = [
        [at("a", hour - 10_000, 1), at("b", late - 4_000, 2), at("b", late - 3_000, 3), at("zz", hour, 4)],
        [at("zz", hour + 60_000, 5)], [at("zz", hour + 61_000, 10)],
        # Twenty minutes late: user a has gone on since, user b has not.
        [at("a", late, 6), at("b", late, 7), at("a", late, 6)],
        [at("zz", 2 * hour, 8)], [at("zz", 3 * hour, 9)],
    ]
    _write_batches(spark, batches, SCHEMAS["login_attempts"], f"{run_dir}/in")
    out = stateful.login_bursts(jobs.replay_source(spark, f"{run_dir}/in", SCHEMAS["login_attempts"]))
    sinks.run_to_end(sinks.start_append(out, f"{run_dir}/out", f"{run_dir}/ckpt"))
    got = sorted((r.user_name, r.route, r.first_seq) for r in spark.read.parquet(f"{run_dir}/out").where("user_name != 'zz'").collect())
    assert got == [("a", "late", 6), ("b", "burst", 2)]


def test_order_events_that_come_too_late_are_used_or_reported(spark, run_dir):
    hour = 3_600_000
    at = lambda order, kind, ms, seq: (order, kind, _ts(BASE_MS + ms), _ts(BASE_MS + hour), seq)
    late = hour - 1_200_000
    batches = [
        [at("a", "create", late, 1), at("zz", "pay", hour, 2)], [at("zz", "pay", hour + 60_000, 3)],
        # The create of a has timed out by now; that of b comes late itself, with its payment.
        [at("a", "pay", late + 1_000, 4), at("b", "create", late, 5), at("b", "pay", late + 1_000, 6)],
        [at("zz", "pay", 2 * hour, 7)], [at("zz", "pay", 3 * hour, 8)],
    ]
    _write_batches(spark, batches, SCHEMAS["order_events"], f"{run_dir}/in")
    out = stateful.pay_timeout(jobs.replay_source(spark, f"{run_dir}/in", SCHEMAS["order_events"]))
    sinks.run_to_end(sinks.start_append(out, f"{run_dir}/out", f"{run_dir}/ckpt"))
    got = sorted((r.order_id, r.create_seq, r.route) for r in spark.read.parquet(f"{run_dir}/out").where("order_id != 'zz'").collect())
    assert got == [("a", 1, "timeout"), ("a", 4, "late"), ("b", 5, "matched")]


def test_many_keys_share_the_calls_of_a_state_machine(spark, run_dir):
    orders = 3 * stateful.GROUPS
    ids = spark.range(orders).select(F.format_string("order-%d", "id").alias("order_id"), "id")
    at = lambda kind, ms, seq: ids.select(
        "order_id", F.lit(kind).alias("order_type"), F.timestamp_millis(F.lit(BASE_MS + ms)).alias("ts"),
        F.timestamp_millis(F.lit(BASE_MS + ms)).alias("arrival_ts"), seq.alias("seq"),
    )
    events = at("create", 0, F.col("id")).unionByName(at("pay", 1_000, F.col("id") + orders).where(F.col("id") % 2 == 0))
    events.coalesce(1).write.parquet(f"{run_dir}/in")
    _write_batches(spark, [[("zz", "pay", _ts(FAR_MS), _ts(FAR_MS), 3 * orders)]], SCHEMAS["order_events"], f"{run_dir}/in")
    out = stateful.pay_timeout(jobs.replay_source(spark, f"{run_dir}/in", SCHEMAS["order_events"]))
    query = sinks.start_append(out, f"{run_dir}/out", f"{run_dir}/ckpt")
    sinks.run_to_end(query)
    assert max(p.stateOperators[0].numRowsTotal for p in query.recentProgress if p.stateOperators) <= stateful.GROUPS
    got = spark.read.parquet(f"{run_dir}/out").groupBy("route").count().collect()
    assert {r["route"]: r["count"] for r in got} == {"matched": orders // 2, "timeout": orders // 2}
