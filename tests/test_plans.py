"""Every job with reference SQL against DuckDB, and the state machines against
sequential references, on the stored feeds (including the odd copy with
nulls, replays and repeated keys)."""

import datetime
import math
import random

import pytest

from tests import brute
from tests.conftest import data_dir
from tests.oracle import assert_same
from tidemark.operators import refresh
from tidemark.plans import bus, logins, logs, orders, pages, sensors
from tidemark.sources.tables import SCHEMAS, clean_readings, read_feed

MODULES = [sensors, logs, pages, logins, orders, bus]
WITH_SQL = [
    (m, name[: -len("_SQL")].lower())
    for m in MODULES
    for name in dir(m)
    if name.endswith("_SQL") and not name.startswith("_")
]
SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("module,name", WITH_SQL, ids=[n for _, n in WITH_SQL])
def test_job_matches_reference_sql(spark, module, name, scale):
    base = data_dir(scale)
    df = getattr(module, name)(spark, base)
    n = assert_same(df, base, getattr(module, f"{name.upper()}_SQL"))
    assert n > 0


@pytest.mark.parametrize("scale", SCALES)
def test_rising_alerts_match_sequential_reference(spark, scale):
    base = data_dir(scale)
    rows = brute.valid_readings(base)
    want = brute.rising_alerts(rows, "sensor_id", "temperature", "arrival_ms")
    got = {tuple(r) for r in sensors.rising_temperature_alerts(spark, base).collect()}
    assert got == want and want


@pytest.mark.parametrize("scale", SCALES)
def test_rising_alerts_from_lines_match_sequential_reference(spark, scale):
    import re

    base = data_dir(scale)
    pat = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")
    rows = []
    for r in brute.load(base, "log_lines"):
        if r["feed"] != "readings":
            continue
        line = r["line"].rstrip(" ")
        parts = [] if (r["line"] != "" and line == "") else line.split(" ")
        if len(parts) >= 2 and pat.match(parts[1]):
            rows.append(dict(seq=r["seq"], sensor_id=parts[0], temperature=float(parts[1]), t=brute.ms(r["arrival_ts"])))
    rows.sort(key=lambda r: r["seq"])
    want = brute.rising_alerts(rows, "sensor_id", "temperature", "t")
    got = {tuple(r) for r in logs.rising_alerts_from_lines(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_control_gate_matches_sequential_reference(spark, scale):
    base = data_dir(scale)
    want = brute.control_gate(brute.valid_readings(base), brute.load(base, "gate_commands"))
    got = {r.seq for r in sensors.control_gate_readings(spark, base).collect()}
    assert got == want and want


@pytest.mark.parametrize("scale", SCALES)
def test_gate_audit_matches_sequential_reference(spark, scale):
    base = data_dir(scale)
    want = brute.gate_audit(brute.valid_readings(base), brute.load(base, "gate_commands"))
    rows = sensors.sensor_gate_audit(spark, base).collect()
    assert {(r.command_seq, r.readings, r.open_ms) for r in rows} == want and len(rows) == len(want)
    assert sum(r.readings for r in rows) == sensors.control_gate_readings(spark, base).count()


def test_window_refresh_resumes_and_repeats_loads(spark, tmp_path):
    base = data_dir("sf0.001")
    table = str(tmp_path / "windows")
    want = sorted(map(tuple, sensors.hourly_window_refresh(spark, base).collect()))
    rows = clean_readings(read_feed(spark, base, "sensor_readings"))
    first = rows.agg({"arrival_ms": "min"}).first()[0] // 3_600_000 * 3_600_000
    # An interrupted first load left only some of its rows.
    refresh.write_load(rows.where(f"arrival_ms < {first + 60_000}"), table, first, "sensor_id", "ts_ms", "temperature", 10_000)
    for _ in range(2):
        got = sorted(map(tuple, sensors.hourly_window_refresh(spark, base, table).collect()))
        assert [r[:5] + r[6:] for r in got] == [r[:5] + r[6:] for r in want]


def _orders(base):
    seen, rows = set(), []
    for r in brute.load(base, "order_events"):
        if r["order_id"] is None or r["order_type"] is None or r["ts"] is None or r["seq"] in seen:
            continue
        seen.add(r["seq"])
        rows.append(dict(order_id=r["order_id"], type=r["order_type"].lower(), ts_ms=brute.ms(r["ts"]), seq=r["seq"]))
    return sorted(rows, key=lambda r: r["seq"])


@pytest.mark.parametrize("scale", SCALES)
def test_deadline_monitor_matches_sequential_reference(spark, scale):
    base = data_dir(scale)
    want = brute.deadline_monitor(_orders(base))
    got = {tuple(r) for r in orders.order_deadline_monitor(spark, base).collect()}
    assert got == want and want


@pytest.mark.parametrize("scale", SCALES)
def test_early_firing_matches_sequential_reference(spark, scale):
    base = data_dir(scale)
    rows = [dict(sensor_id=r["sensor_id"], ts_ms=r["ts_ms"], seq=r["seq"]) for r in brute.valid_readings(base)]
    want = brute.early_firing(rows)
    got = {tuple(r) for r in sensors.early_firing_counts(spark, base).collect()}
    assert got == want and want


def test_sensor_alert_feed_counts_equal_its_sources(spark):
    base = data_dir("sf0.01")
    feed = sensors.sensor_alert_feed(spark, base)
    counts = {r.kind: r["count"] for r in feed.groupBy("kind").count().collect()}
    alarms = sensors.freezing_alarm_split(spark, base).where("route = 'alarm'").count()
    assert counts == {"freezing": alarms, "rising": sensors.rising_temperature_alerts(spark, base).count()}


def test_watermark_delay_sizing_quantiles_are_ranked_values(spark):
    base = data_dir("sf0.01")
    rows = brute.valid_readings(base)
    ds, mx = [], None
    for r in rows:
        ds.append(0 if mx is None else max(0, mx - r["ts_ms"]))
        mx = r["ts_ms"] if mx is None else max(mx, r["ts_ms"])
    ds.sort()
    n = len(ds)
    for r in sensors.watermark_delay_sizing(spark, base).collect():
        assert r.disorder_ms in ds
        lo = next(i for i, d in enumerate(ds) if d == r.disorder_ms)
        hi = max(i for i, d in enumerate(ds) if d == r.disorder_ms) + 1
        assert lo - 0.001 * n <= r.q * n <= hi + 0.001 * n


def test_parsers_route_bad_lines_instead_of_failing(spark):
    base = data_dir("odd")
    ticks = logs.parse_tick_lines(spark, base)
    routes = {r.route for r in ticks.select("route").distinct().collect()}
    assert routes == {"ok", "bad"}
    bad = ticks.where("route = 'bad'").where("key IS NOT NULL OR ts_ms IS NOT NULL").count()
    assert bad == 0
    readings = logs.parse_reading_lines(spark, base)
    assert {r.route for r in readings.select("route").distinct().collect()} == {"ok", "bad"}
    assert readings.where("route = 'ok' AND ts_ms != 1000").count() == 0


def test_bus_ingest_decodes_every_record(spark):
    base = data_dir("odd")
    out = bus.bus_record_ingest(spark, base)
    raw = spark.read.parquet(f"{base}/bus_records.parquet").where("topic = 'sensor-readings'")
    assert out.count() == raw.count()
    ok = out.where("route = 'ok'").collect()
    assert ok and all(r.sensor_id is not None and r.ts_ms is not None and not math.isnan(r.temperature) for r in ok)
    assert out.where("route = 'bad'").count() > 0


def test_flat_map_matches_filter(spark):
    base = data_dir("odd")
    assert sensors.flat_map_readings(spark, base).count() == sensors.hot_sensor_positive_filter(spark, base).count()


def test_freezing_periods_that_go_on_over_several_scan_buckets(spark, tmp_path, monkeypatch):
    """With resent copies and readings of the same moment; the readings are
    shuffled once, and their copies are dropped where they arrive."""
    monkeypatch.setattr("tidemark.functions.scan.default_rows_per_bucket", lambda *_: 40)
    rnd = random.Random(5)
    at = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
    rows, cold = [], {"a": False, "b": True, "c": False}
    for seq in range(1500):
        key = rnd.choice("abc")
        cold[key] ^= rnd.random() < 0.05
        ts = at + datetime.timedelta(seconds=seq // 5 + rnd.randrange(3))
        rows.append((key, ts, rnd.choice([0.5, 0.0, 2.0]) * (-1 if cold[key] else 1), ts, seq))
        if rnd.random() < 0.2:
            rows.append((*rnd.choice(rows[-50:])[:4], 5000 + seq))
    rows += [rows[7], (None, at, -1.0, at, 9000), ("a", None, -1.0, at, 9001), ("a", at, None, at, 9002)]
    spark.createDataFrame(rows, SCHEMAS["sensor_readings"]).toPandas().to_parquet(tmp_path / "sensor_readings.parquet", coerce_timestamps="us")
    df = sensors.freezing_period_report(spark, str(tmp_path))
    assert assert_same(df, str(tmp_path), sensors.FREEZING_PERIOD_REPORT_SQL) > 20
    plan = df._jdf.queryExecution().executedPlan().toString().split("\n")
    assert not [line for line in plan if "Exchange hashpartitioning" in line and "temperature" in line]
