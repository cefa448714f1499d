"""Worked examples and boundary cases of each operator on tiny inputs.

Times are given in seconds (or milliseconds where noted) from the epoch;
``seq`` is the arrival position.
"""

from pyspark.sql import functions as F

from tidemark.operators import alerts, joins, lateness, sequences, windows
from tidemark.operators.custom import flat_map_rows, partition_transform
from tidemark.operators.early import early_firing_counts
from tidemark.operators.gate import control_gate
from tidemark.operators.running import running_count, running_min
from tidemark.operators.transforms import co_map, tokenize
from tidemark.functions.scan import with_watermark_ms


def _ticks(spark, secs, key="a", unit=1000):
    return spark.createDataFrame([(i, key, int(s * unit)) for i, s in enumerate(secs)], "seq long, key string, ts_ms long")


def test_running_word_count_emits_once_per_token(spark):
    lines = spark.createDataFrame(
        [(1, "hello world"), (2, "hello world"), (3, "hello test is a word")], "seq long, line string"
    )
    toks = tokenize(lines, "line")
    out = running_count(toks, "word", "seq", ties=["pos"]).orderBy("seq", "pos")
    assert [(r.word, r.n) for r in out.collect()] == [
        ("hello", 1), ("world", 1), ("hello", 2), ("world", 2), ("hello", 3),
        ("test", 1), ("is", 1), ("a", 1), ("word", 1),
    ]


def test_tokenize_keeps_empty_tokens_but_not_blank_lines(spark):
    lines = spark.createDataFrame(
        [(1, "a  b  "), (2, ""), (3, "   "), (4, " x\ty z")], "seq long, line string"
    )
    out = tokenize(lines, "line").orderBy("seq", "pos").collect()
    assert [(r.seq, r.pos, r.word) for r in out] == [
        (1, 0, "a"), (1, 1, ""), (1, 2, "b"), (2, 0, ""), (4, 0, ""), (4, 1, "x\ty z"),
    ]


def test_event_window_count_worked_example(spark):
    df = _ticks(spark, [1, 2, 3, 4, 5, 10, 13, 15, 20, 26, 36])
    out = windows.event_window_count(df, "key", "ts_ms", 10_000, 5_000)
    assert sorted((r.window_start_ms, r.n) for r in out.collect()) == [(0, 5), (10000, 3), (20000, 2), (30000, 1)]


def test_periodic_window_count_one_tick_per_row_and_one_tick_in_all(spark):
    secs = [1, 2, 3, 4, 15, 5, 10, 13, 36, 20, 26]
    df = _ticks(spark, secs).withColumn("tick", F.col("seq"))
    out = lateness.periodic_window_count(df, "key", "ts_ms", "tick", 10_000, 5_000)
    assert sorted((r.window_start_ms, r.n) for r in out.collect()) == [(0, 4), (10000, 3), (30000, 1)]
    one = _ticks(spark, secs).withColumn("tick", F.lit(0))
    out = lateness.periodic_window_count(one, "key", "ts_ms", "tick", 10_000, 5_000)
    assert sorted((r.window_start_ms, r.n) for r in out.collect()) == [(0, 5), (10000, 3), (20000, 2), (30000, 1)]


def test_allowed_lateness_first_then_updates(spark):
    df = _ticks(spark, [1, 2, 3, 4, 10, 1, 2, 15, 1])
    out = lateness.allowed_lateness_updates(df, "key", "ts_ms", 5_000, 5_000, 5_000)
    got = sorted((r.window_start_ms, r.n, r.kind) for r in out.collect())
    assert got == [(0, 4, "first"), (0, 5, "update"), (0, 6, "update"), (10000, 1, "first"), (15000, 1, "first")]
    acc = lateness.late_data_accounting(df, "key", "ts_ms", 5_000, 5_000, 5_000)
    assert sorted((r.window_start_ms, r.on_time, r.late_accepted, r.dropped) for r in acc.collect()) == [
        (0, 4, 2, 1), (10000, 1, 0, 0), (15000, 1, 0, 0)
    ]


def test_allowed_lateness_late_row_without_on_time_rows_is_first(spark):
    df = _ticks(spark, [10, 1, 2])
    out = lateness.allowed_lateness_updates(df, "key", "ts_ms", 5_000, 5_000, 5_000)
    got = sorted((r.window_start_ms, r.n, r.kind) for r in out.collect())
    assert got == [(0, 1, "first"), (0, 2, "update"), (10000, 1, "first")]


def test_event_time_followups_follow_the_watermark(spark):
    df = _ticks(spark, [1, 12, 20, 23, 31, 34])
    out = lateness.event_time_followups(df, "key", "ts_ms", 10_000)
    assert sorted(r.due_ms for r in out.collect()) == [10999, 21999, 29999, 32999, 40999]


def test_early_firing_worked_example(spark):
    df = _ticks(spark, [800, 900, 1200, 3800, 12000], unit=1)
    out = early_firing_counts(df, "key", size_ms=10_000, step_ms=1_000)
    got = sorted((r.window_start_ms, r.kind, r.n, r.at_seq if r.at_seq is not None else 99) for r in out.collect())
    assert got == [
        (0, "early", 1, 0), (0, "early", 3, 2), (0, "early", 4, 3), (0, "final", 4, 4),
        (10000, "early", 1, 4), (10000, "final", 1, 99),
    ]


def test_late_window_and_late_row_meanings_differ(spark):
    df = _ticks(spark, [1, 8, 3, 10, 9])
    t4 = lateness.late_window_split(df, "key", "ts_ms", 10_000).collect()
    assert sorted(r.ts_ms for r in t4 if r.route == "late") == [9000]
    assert [r.n for r in t4 if r.route == "count" and r.window_start_ms == 0] == [3]
    t5 = lateness.late_row_split(df, "ts_ms").collect()
    assert sorted(r.ts_ms for r in t5 if r.route == "late") == [3000, 9000]
    ms = _ticks(spark, [5000, 4999, 4998], unit=1)
    assert [r.ts_ms for r in lateness.late_row_split(ms, "ts_ms").collect() if r.route == "late"] == [4998]


def test_union_watermark_waits_for_every_feed(spark):
    df = spark.createDataFrame(
        [(0, "A", 10_000), (1, "A", 20_000), (2, "B", 5_000), (3, "B", 30_000), (4, "A", 21_000)],
        "seq long, feed string, ts_ms long",
    )
    out = lateness.union_watermark(df, "feed", ["A", "B"]).orderBy("seq")
    assert [r.watermark_ms for r in out.collect()] == [None, None, None, 4999, 19999]


def test_interval_join_bounds_are_inclusive(spark):
    clicks = spark.createDataFrame(
        [("1", c, s * 1000) for c, s in enumerate([2500, 3000, 3300, 3600])], "user_id string, cseq long, cms long"
    )
    browses = spark.createDataFrame(
        [("1", 10 + b, s * 1000) for b, s in enumerate([1500, 2800, 3300, 3400])], "user_id string, bseq long, bms long"
    )
    out = joins.interval_join(clicks, browses, "user_id", "cms", "bms", -600_000, 0)
    got = sorted((r.cms // 1000, r.bms // 1000) for r in out.collect())
    assert got == [(3000, 2800), (3300, 2800), (3300, 3300), (3600, 3300), (3600, 3400)]
    c1 = spark.createDataFrame([("u", 0, 1_000_000)], "user_id string, cseq long, cms long")
    b1 = spark.createDataFrame(
        [("u", i, ms) for i, ms in enumerate([399_999, 400_000, 1_000_000, 1_000_001])], "user_id string, bseq long, bms long"
    )
    got = sorted(r.bms for r in joins.interval_join(c1, b1, "user_id", "cms", "bms", -600_000, 0).collect())
    assert got == [400_000, 1_000_000]
    semi = joins.interval_semi_join(c1, b1, "user_id", "cms", "bms", -600_000, 0, "cseq")
    assert semi.count() == 1


def test_window_join_is_the_per_window_cross_product(spark):
    left = spark.createDataFrame([(k, s * 1000) for k, s in [("a", 1), ("a", 2), ("b", 3), ("b", 4), ("b", 14)]], "k string, lms long")
    right = spark.createDataFrame(
        [(k, s * 1000) for k, s in [("a", 3), ("a", 4), ("b", 8), ("b", 9), ("a", 14), ("b", 18), ("b", 29)]], "k string, rms long"
    )
    out = joins.window_join(left, right, "k", "lms", "rms", 10_000)
    assert out.count() == 9


def test_strict_sequence_three_failures(spark):
    rows = [
        ("user1", "fail", "0.0.0.1", 1), ("user1", "fail", "0.0.0.2", 5), ("user1", "fail", "0.0.0.3", 8),
        ("user2", "success", "0.0.0.1", 9), ("user1", "success", "0.0.0.1", 10), ("user1", "fail", "0.0.0.4", 11),
    ]
    df = spark.createDataFrame([(u, s, ip, t * 1000, i) for i, (u, s, ip, t) in enumerate(rows)],
                               "user string, status string, ip string, ts_ms long, seq long")
    out = sequences.strict_sequence(df, "user", F.col("status") == "fail", 3, 10_000, carry=["ip"]).collect()
    assert [(r.user, r.s1_ip, r.s2_ip, r.s3_ip) for r in out] == [("user1", "0.0.0.1", "0.0.0.2", "0.0.0.3")]

    def fails(secs):
        return spark.createDataFrame([("u", "fail", "ip", s * 1000, i) for i, s in enumerate(secs)],
                                     "user string, status string, ip string, ts_ms long, seq long")

    assert sequences.strict_sequence(fails([1, 2, 3, 4]), "user", F.lit(True), 3, 10_000, carry=["ip"]).count() == 2
    assert sequences.strict_sequence(fails([1, 2, 11]), "user", F.lit(True), 3, 10_000, carry=["ip"]).count() == 0


def _orders(spark, rows):
    return spark.createDataFrame([(o, t, s * 1000, i) for i, (o, t, s) in enumerate(rows)],
                                 "order_id string, type string, ts_ms long, seq long")


def test_sequence_timeout_and_deadline_monitor_differ(spark):
    df = _orders(spark, [("order_1", "create", 1), ("order_2", "create", 2), ("order_2", "pay", 6), ("order_1", "pay", 8)])
    c2 = sequences.sequence_timeout(df, "order_id", F.col("type") == "create", F.col("type") == "pay", 5_000)
    assert sorted((r.order_id, r.route, r.decided_ms) for r in c2.collect()) == [
        ("order_1", "timeout", 6000), ("order_2", "matched", 6000)
    ]
    marked = with_watermark_ms(df, "ts_ms", 0)
    c3 = sequences.deadline_monitor(marked, "order_id", F.col("type") == "create", 5_000)
    assert sorted((r.order_id, r.status, r.at_ms) for r in c3.collect()) == [
        ("order_1", "paid", 8000), ("order_2", "paid", 6000)
    ]


def test_deadline_monitor_flushes_and_reports_lone_payments(spark):
    df = _orders(spark, [("order_1", "create", 1), ("order_2", "create", 2), ("order_2", "pay", 4), ("order_3", "pay", 5)])
    out = sequences.deadline_monitor(with_watermark_ms(df, "ts_ms", 0), "order_id", F.col("type") == "create", 5_000)
    assert sorted((r.order_id, r.status, r.at_ms) for r in out.collect()) == [
        ("order_1", "overdue", 6000), ("order_2", "paid", 4000), ("order_3", "paid", 5000)
    ]


def test_sequence_timeout_other_event_in_time_gives_nothing(spark):
    df = _orders(spark, [("o", "create", 1), ("o", "cancel", 2), ("o", "pay", 3)])
    out = sequences.sequence_timeout(df, "order_id", F.col("type") == "create", F.col("type") == "pay", 5_000)
    assert out.count() == 0
    df = _orders(spark, [("o", "create", 1), ("o", "pay", 6)])
    out = sequences.sequence_timeout(df, "order_id", F.col("type") == "create", F.col("type") == "pay", 5_000)
    assert [(r.route, r.decided_ms) for r in out.collect()] == [("timeout", 6000)]


def _readings(spark, pairs):
    return spark.createDataFrame([("s", t * 1000, float(v), i) for i, (t, v) in enumerate(pairs)],
                                 "sensor_id string, t long, temperature double, seq long")


def test_rising_alerts_rearm_after_firing(spark):
    df = _readings(spark, [(0, 1), (1, 2), (2, 3), (5, 4), (6, 4)])
    out = alerts.rising_value_alerts(df, "sensor_id", "temperature", "t", hold_ms=3_000)
    assert [r.alert_ms for r in out.collect()] == [4000]


def test_rising_alerts_zero_counts_as_no_predecessor(spark):
    df = _readings(spark, [(0, -1), (1, 0), (2, 1)])
    assert alerts.rising_value_alerts(df, "sensor_id", "temperature", "t", hold_ms=3_000).count() == 0
    out = alerts.rising_value_alerts(df, "sensor_id", "temperature", "t", hold_ms=3_000, zero_is_unset=False)
    assert [r.alert_ms for r in out.collect()] == [4000]


def test_control_gate_second_command_does_not_extend(spark):
    data = spark.createDataFrame([("s", t * 1000, 100 + i) for i, t in enumerate([1, 9, 10, 12])], "sensor_id string, t long, seq long")
    cmds = spark.createDataFrame([("s", 0, 10_000, 1), ("s", 5_000, 10_000, 2)], "sensor_id string, t long, d long, seq long")
    out = control_gate(data, cmds, "sensor_id", "t", "t", "d")
    assert sorted(r.t for r in out.collect()) == [1000, 9000]


def test_running_min_keeps_first_row_fields(spark):
    df = spark.createDataFrame([(0, "s", 1, 5.0), (1, "s", 2, 3.0), (2, "s", 3, 4.0)], "seq long, sensor_id string, ts_ms long, temperature double")
    out = running_min(df, "sensor_id", "temperature", "ts_ms").orderBy("seq").collect()
    assert [(r.first_ts_ms, r.min_temperature) for r in out] == [(1, 5.0), (1, 3.0), (1, 3.0)]


def test_window_min_row_tie_goes_to_first(spark):
    df = spark.createDataFrame([(0, "s", 1000, 3.0), (1, "s", 2000, 3.0)], "seq long, sensor_id string, t long, temperature double")
    out = windows.window_min_row(df, "sensor_id", "t", 30_000, "temperature", "seq", ["seq", "t", "temperature"]).collect()
    assert [(r.seq, r.t) for r in out] == [(0, 1000)]


def test_threshold_split_routes_in_one_pass(spark):
    df = spark.createDataFrame([(1, -1.0), (2, 0.0), (3, -0.0), (4, 2.0)], "seq long, temperature double")
    out = alerts.threshold_split(df, "temperature", 0.0).collect()
    assert sorted((r.seq, r.route) for r in out) == [(1, "alarm"), (1, "main"), (2, "main"), (3, "main"), (4, "main")]


def test_co_map_keeps_both_sides_unjoined(spark):
    a = spark.createDataFrame([("kiosk", 7), ("depot", 2_000)], "name string, stock int")
    b = spark.createDataFrame([("depot", "north"), ("depot", "north"), ("pier", None)], "name string, area string")
    out = co_map(a, b, {"name": F.col("name"), "v": F.col("stock").cast("string")},
                 {"name": F.col("name"), "v": F.col("area")}, sides=("stock", "area"))
    assert sorted(out.select("side", "name", "v").collect(), key=str) == [
        ("area", "depot", "north"), ("area", "depot", "north"), ("area", "pier", None), ("stock", "depot", "2000"), ("stock", "kiosk", "7")
    ]


def test_partition_transform_runs_setup_and_teardown(spark):
    df = spark.createDataFrame([(i, i) for i in range(1, 6)], "a int, b int")

    def keep_even(pdf, res):
        return pdf[pdf["a"] % 2 == 0]

    out = partition_transform(df, keep_even, "a int, b int", setup=lambda: {"open": True}, teardown=lambda r: r.clear())
    assert sorted(tuple(r) for r in out.collect()) == [(2, 2), (4, 4)]


def test_flat_map_rows_yields_zero_or_more(spark):
    df = spark.createDataFrame([(1, "x y"), (2, None), (2**60 + 1, "z")], "id long, text string")

    def words(number, text):
        for w in (text or "").split():
            yield number, w

    out = flat_map_rows(df, words, "id long, word string")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x"), (1, "y"), (2**60 + 1, "z")]
    assert flat_map_rows(df.limit(0), words, "id long, word string").collect() == []


def test_window_apply_sees_whole_windows_in_both_forms(spark):
    import pandas as pd

    from tidemark.operators.custom import window_apply

    rows = [("a" if i % 3 else "b", i * 400, float(i % 7), i) for i in range(30_000)]
    df = spark.createDataFrame(rows, "k string, t long, v double, seq long")
    schema = "k string, window_start_ms long, n long, top double"

    def per_window(key, start, end, pdf):
        assert end - start == 10_000
        return pd.DataFrame({"k": [key[0]], "window_start_ms": [start], "n": [len(pdf)], "top": [pdf["v"].max()]})

    def per_batch(pdf):
        g = pdf.groupby(["k", "window_start_ms"], sort=False)
        return g.agg(n=("v", "size"), top=("v", "max")).reset_index()[["k", "window_start_ms", "n", "top"]]

    want = {}
    for k, t, v, _ in rows:
        key = (k, t // 10_000 * 10_000)
        n, top = want.get(key, (0, float("-inf")))
        want[key] = (n + 1, max(top, v))
    for fn, vec in ((per_window, False), (per_batch, True)):
        got = window_apply(df, "k", "t", 10_000, fn, schema, vectorized=vec).collect()
        assert {(r.k, r.window_start_ms): (r.n, r.top) for r in got} == want
        assert len(got) == len(want)
