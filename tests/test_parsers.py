"""Parsers, bus decoding and the remaining jobs without reference SQL,
against plain-Python versions of their definitions."""

import re
from collections import defaultdict

import pytest

from tests import brute
from tests.conftest import data_dir
from tidemark.plans import bus, logs, sensors

SCALES = ["sf0.01", "odd"]
INT = re.compile(r"^-?[0-9]+\Z")
DIGITS = re.compile(r"^[0-9]+\Z")
DEC = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\Z")
DEC_EXP = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\Z")
I64 = 2**63


def fields(line):
    trimmed = line.rstrip(" ")
    if line != "" and trimmed == "":
        return []
    return trimmed.split(" ")


@pytest.mark.parametrize("scale", SCALES)
def test_parse_tick_lines_matches_definition(spark, scale):
    base = data_dir(scale)
    want = {}
    for r in brute.load(base, "log_lines"):
        if r["feed"] not in ("ticks", "ticks_ms"):
            continue
        f = fields(r["line"])
        key = ms = None
        route = "bad"
        if len(f) >= 2 and INT.match(f[1]):
            v = int(f[1])
            ms = v if r["feed"] == "ticks_ms" else v * 1000
            if -I64 <= v < I64 and -I64 <= ms < I64:
                key, route = f[0], "ok"
            else:
                ms = None
        if route == "bad":
            ms = None
        want[r["seq"]] = (r["feed"], key, ms, route, r["line"])
    got = {r.seq: (r.feed, r.key, r.ts_ms, r.route, r.line) for r in logs.parse_tick_lines(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_parse_reading_lines_matches_definition(spark, scale):
    base = data_dir(scale)
    want = {}
    for r in brute.load(base, "log_lines"):
        if r["feed"] != "readings":
            continue
        f = fields(r["line"])
        if len(f) >= 2 and DEC_EXP.match(f[1]):
            want[r["seq"]] = (f[0], float(f[1]), 1000, "ok")
        else:
            want[r["seq"]] = (None, None, None, "bad")
    got = {
        r.seq: (r.sensor_id, r.temperature, r.ts_ms, r.route) for r in logs.parse_reading_lines(spark, base).collect()
    }
    assert got == want


def _decode(value):
    if value is None:
        return None, None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None, None
    parts = text.split(",")
    if len(parts) >= 3 and DIGITS.match(parts[1]) and int(parts[1]) < I64 and DEC.match(parts[2]):
        return text, (parts[0], int(parts[1]), float(parts[2]))
    return text, None


@pytest.mark.parametrize("scale", SCALES)
def test_bus_ingest_matches_definition(spark, scale):
    base = data_dir(scale)
    want = {}
    for r in brute.load(base, "bus_records"):
        if r["topic"] != "sensor-readings":
            continue
        text, parsed = _decode(r["value"])
        sid, ms, temp = parsed if parsed else (None, None, None)
        want[(r["partition"], r["offset"])] = (sid, ms, temp, "ok" if parsed else "bad", text)
    got = {
        (r.partition, r.offset): (r.sensor_id, r.ts_ms, r.temperature, r.route, r.text)
        for r in bus.bus_record_ingest(spark, base).collect()
    }
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_merge_reading_feeds_keeps_every_row(spark, scale):
    base = data_dir(scale)
    table = len(brute.load(base, "sensor_readings"))
    kept = sum(
        1 for r in brute.load(base, "bus_records") if r["topic"] == "sensor-readings" and _decode(r["value"])[1]
    )
    out = bus.merge_reading_feeds(spark, base)
    counts = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    assert counts == {"table": table, "bus": kept}


@pytest.mark.parametrize("scale", SCALES)
def test_gated_window_avg_matches_definition(spark, scale):
    base = data_dir(scale)
    rows = brute.valid_readings(base)
    passed = brute.control_gate(rows, brute.load(base, "gate_commands"))
    acc = defaultdict(list)
    for r in rows:
        if r["seq"] in passed:
            acc[(r["sensor_id"], r["arrival_ms"] // 10_000 * 10_000)].append(r["temperature"])
    want = {k: (len(v), round(sum(v) / len(v), 6)) for k, v in acc.items()}
    got = {
        (r.sensor_id, r.window_start_ms): (r.n, round(r.avg_temperature, 6))
        for r in sensors.gated_window_avg(spark, base).collect()
    }
    assert got == want and want


def test_window_aggregate_custom_agrees_with_plain_aggregates(spark):
    base = data_dir("sf0.01")
    got = {
        (r.sensor_id, r.window_start_ms): (r.n, round(r.avg_temperature, 6), round(r.spread, 6))
        for r in sensors.window_aggregate_custom(spark, base).collect()
    }
    acc = defaultdict(list)
    for r in brute.valid_readings(base):
        acc[(r["sensor_id"], r["arrival_ms"] // 10_000 * 10_000)].append(r["temperature"])
    want = {k: (len(v), round(sum(v) / len(v), 6), round(max(v) - min(v), 6)) for k, v in acc.items()}
    assert got == want


def test_partition_transform_example_normalises_every_row(spark):
    base = data_dir("odd")
    out = sensors.partition_transform(spark, base).collect()
    raw = brute.load(base, "sensor_readings")
    assert len(out) == len(raw)
    for r in out:
        if r.normalized_id is not None:
            assert r.normalized_id == r.sensor_id.strip().lower()
            assert r.changed == (r.normalized_id != r.sensor_id)
    assert any(r.changed for r in out)


def test_bus_codec_round_trip(spark):
    from pyspark.sql import functions as F

    from tidemark.sources.bus import decode_readings, encode_readings
    from tidemark.sources.tables import readings

    base = data_dir("odd")
    clean = readings(spark, base).select("seq", "sensor_id", "ts_ms", "temperature")
    records = encode_readings(clean).select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "topic"
    )
    back = decode_readings(records).select(
        F.col("key").cast("string").cast("long").alias("seq"), "sensor_id", "ts_ms", "temperature", "route"
    )
    got = {(r.seq, r.sensor_id, r.ts_ms, round(r.temperature, 2)) for r in back.collect() if r.route == "ok"}
    want = {(r.seq, r.sensor_id, r.ts_ms, round(r.temperature, 2)) for r in clean.collect()}
    assert back.where("route = 'bad'").count() == 0
    assert got == want


def test_fields_end_with_the_line(spark):
    """Odd line ends, made up for this test, are part of the last field."""
    rows = [("ticks", "k 12"), ("ticks", "k 12\r"), ("ticks", "k 12\n"), ("ticks", "k 12 \r"), ("ticks", "k 12  ")]
    got = logs.parse_ticks(spark.createDataFrame(rows, "feed string, line string")).collect()
    assert [r["ts_ms"] for r in got] == [12_000, None, None, 12_000, 12_000]
    rows = [("1.5\u2028",), ("1.5\r",), ("1.5",), ("-2e3",)]
    got = logs.parse_readings(spark.createDataFrame([(f"s {x}",) for (x,) in rows], "line string")).collect()
    assert [r["temperature"] for r in got] == [None, None, 1.5, -2000.0]
