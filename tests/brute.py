"""Sequential, single-process reference implementations for the stateful jobs.

They follow the row-at-a-time definitions literally (one loop over the rows
in arrival order, explicit state and timers) and are only meant for small
inputs in tests.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow.parquet as pq


def _ms(ts) -> int | None:
    if ts is None:
        return None
    return int(ts.timestamp() * 1_000_000) // 1000


def load(base_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{base_dir}/{name}.parquet").to_pylist()


def _us(v) -> int | None:
    """Epoch microseconds of a timezone-aware datetime, exactly."""
    if v is None:
        return None
    import datetime

    delta = v - datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ms(v) -> int | None:
    u = _us(v)
    return None if u is None else u // 1000


def valid_readings(base_dir: str) -> list[dict]:
    seen, out = set(), []
    for r in load(base_dir, "sensor_readings"):
        t = r["temperature"]
        if r["sensor_id"] is None or r["ts"] is None or t is None or math.isnan(t):
            continue
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        out.append(dict(r, ts_ms=ms(r["ts"]), arrival_ms=ms(r["arrival_ts"])))
    out.sort(key=lambda r: r["seq"])
    return out


def rising_alerts(rows: list[dict], key: str, value: str, t: str, hold: int = 3000) -> set[tuple]:
    """rows in seq order -> {(key, armed_seq, armed_ms, alert_ms)}"""
    state: dict = {}
    out = set()
    for r in rows:
        k = r[key]
        st = state.setdefault(k, {"prev": None, "timer": None})
        tm = st["timer"]
        if tm is not None and tm[1] + hold <= r[t]:
            out.add((k, tm[0], tm[1], tm[1] + hold))
            st["timer"] = None
        p = st["prev"]
        absent = p is None or p == 0.0
        if absent or p >= r[value]:
            st["timer"] = None
        elif st["timer"] is None:
            st["timer"] = (r["seq"], r[t])
        st["prev"] = r[value]
    for k, st in state.items():
        tm = st["timer"]
        if tm is not None:
            out.add((k, tm[0], tm[1], tm[1] + hold))
    return out


def control_gate(readings: list[dict], commands: list[dict]) -> set[int]:
    """-> seqs of readings that pass (times are arrival ms)."""
    events = []
    for c in commands:
        d = c["duration_ms"]
        if d is None or d <= 0:
            continue
        a = ms(c["arrival_ts"])
        events.append((a, 1, c["sensor_id"], None))
        events.append((a + d, 0, c["sensor_id"], None))
    for r in readings:
        events.append((r["arrival_ms"], 2, r["sensor_id"], r["seq"]))
    events.sort(key=lambda e: (e[0], e[1]))
    is_open = defaultdict(bool)
    out = set()
    for t, kind, k, s in events:
        if kind == 0:
            is_open[k] = False
        elif kind == 1:
            is_open[k] = True
        elif is_open[k]:
            out.add(s)
    return out


def gate_audit(readings: list[dict], commands: list[dict]) -> set[tuple]:
    """-> {(command seq, readings let through, open ms)}, command by command."""
    events = []
    for c in commands:
        d = c["duration_ms"]
        if d is not None and d > 0:
            a = ms(c["arrival_ts"])
            events.append((a, 1, c["seq"], c["sensor_id"]))
            events.append((a + d, 0, c["seq"], c["sensor_id"]))
    events += [(r["arrival_ms"], 2, r["seq"], r["sensor_id"]) for r in readings]
    owner: dict = {}
    out: dict = {}
    for t, kind, seq, k in sorted(events):
        if kind == 0 and k in owner:
            opener, since = owner.pop(k)
            out[opener][1] = t - since
        elif kind == 1:
            out[seq] = [0, 0]
            owner.setdefault(k, (seq, t))
        elif kind == 2 and k in owner:
            out[owner[k][0]][0] += 1
    return {(seq, n, open_ms) for seq, (n, open_ms) in out.items()}


def deadline_monitor(rows: list[dict], timeout: int = 5000) -> set[tuple]:
    """rows (order_id, type, ts_ms, seq) in seq order -> {(order_id, status, at_ms, seq)}"""
    out = set()
    state: dict = {}
    timers: list = []  # (due, order_id)
    max_ts = None
    for r in rows:
        w = None if max_ts is None else max_ts - 1
        if w is not None:
            keep = []
            for due, k in sorted(timers):
                if due <= w:
                    st = state.get(k)
                    if st is not None and st[0] == "create":
                        out.add((k, "overdue", due, st[1]))
                    state.pop(k, None)
                else:
                    keep.append((due, k))
            timers = keep
        k = r["order_id"]
        if r["type"] == "create":
            if k not in state:
                state[k] = ("create", r["seq"])
                timers.append((r["ts_ms"] + timeout, k))
        else:
            out.add((k, "paid", r["ts_ms"], r["seq"]))
            if k in state and state[k][0] == "create":
                state[k] = ("paid", r["seq"])
        max_ts = r["ts_ms"] if max_ts is None else max(max_ts, r["ts_ms"])
    for due, k in sorted(timers):
        st = state.get(k)
        if st is not None and st[0] == "create":
            out.add((k, "overdue", due, st[1]))
        state.pop(k, None)
    return out


def early_firing(rows: list[dict], size: int = 10_000, step: int = 1000) -> set[tuple]:
    """rows (sensor_id, ts_ms, seq) in seq order ->
    {(sensor_id, window_start_ms, window_end_ms, n, kind, at_seq)}"""
    out = set()
    kept: dict = {}
    order: list = []
    finals: set = set()
    w_prev = None
    max_ts = None
    for r in rows:
        s = (r["ts_ms"] // size) * size
        e = s + size
        wk = (r["sensor_id"], s)
        if not (w_prev is not None and w_prev >= e - 1):
            if wk not in kept:
                kept[wk] = 0
                order.append(wk)
            kept[wk] += 1
        max_ts = r["ts_ms"] if max_ts is None else max(max_ts, r["ts_ms"])
        w = max_ts - 1
        fire = w_prev is None or (w // step) > (w_prev // step)
        if fire:
            for k in order:
                if k in finals:
                    continue
                end = k[1] + size
                kind = "final" if w >= end - 1 else "early"
                out.add((k[0], k[1], end, kept[k], kind, r["seq"]))
                if kind == "final":
                    finals.add(k)
        w_prev = w
    for k in order:
        if k not in finals:
            out.add((k[0], k[1], k[1] + size, kept[k], "final", None))
    return out
