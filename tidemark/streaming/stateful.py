"""Stream forms of the keyed state machines (``applyInPandasWithState``).

A call of a Python function costs Spark some milliseconds, whatever it does, so
keys don't get calls of their own: :func:`_run_keys` hands a function all new
rows of one of ``GROUPS`` groups of keys and runs the state machine of each key
over them.  Timers go by the stream's watermark.  Every machine sees a key's
rows by ``seq`` (order within a micro-batch is arbitrary) without replays of
the last minute, and keeps a few scalars per key, or the rows still waiting for
the watermark.

Spark drops rows behind the watermark before a function with event-time
timeouts sees them.  These jobs must account for every row, so they run on a
clock that no row can fall behind (:func:`_on_open_clock`) and tell late rows
themselves.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

import tidemark._shipping as _shipping
from tidemark.functions.timecols import epoch_ms
from tidemark.sources.tables import valid_reading


def _rows(pdfs: Iterator[pd.DataFrame]) -> pd.DataFrame:
    parts = [p for p in pdfs if len(p)]
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame()


def _exact(rows: list[tuple], columns: list[str], optional: Sequence[str]) -> pd.DataFrame:
    """Rows whose ``optional`` integer columns hold nulls; pandas would round
    them by way of floats."""
    return pd.DataFrame(rows, columns=columns, dtype=object).astype(dict.fromkeys(optional, "Int64"))


#: Offset of the open clock: 2017-07-14, before any event time that moves it.
OPEN_MS = 1_500_000_000_000
REPLAY_MS = 60_000
#: Groups that share out the keys of a stream; a checkpoint is bound to their number.
GROUPS = 256
#: Rows that are turned into Python objects, or results into a table, at a time.
SLICE = 10_000


def _on_open_clock(rows: DataFrame, ms: str) -> DataFrame:
    """Watermark ``rows`` on the epoch milliseconds ``ms`` so that Spark drops none of them.

    The delay is as long as ``OPEN_MS``, and earlier times (reset clocks)
    count as ``OPEN_MS``, so the watermark stays behind every row until 2065.
    The largest time so far is the watermark plus ``OPEN_MS``.
    """
    clock = F.timestamp_millis(F.greatest(F.col(ms), F.lit(OPEN_MS)))
    return rows.withColumn("_clock", clock).withWatermark("_clock", f"{OPEN_MS} milliseconds")


def _latest_ms(state: GroupState) -> int | None:
    """The largest time of earlier micro-batches on the open clock."""
    wm = state.getCurrentWatermarkMs()
    return wm + OPEN_MS if wm > 0 else None


def _without_replays(rows: pd.DataFrame, seen: np.ndarray, ms: str, latest: int) -> tuple[pd.DataFrame, np.ndarray]:
    """The rows that are new, and the memory of recent ones: sender, ``seq`` and time.

    A row is a replay if its ``seq`` was seen while time moved on by at most
    ``REPLAY_MS``; one that comes after a higher ``seq`` still counts.
    """
    if len(rows):
        rows = rows.sort_values("seq", kind="stable")
        ids = rows[["_sender", "seq"]].to_numpy()
        new = ~pd.DataFrame(np.vstack([seen[:, :2], ids])).duplicated().to_numpy()[len(seen) :]
        # The clock as each row met it, so that a long micro-batch isn't remembered whole.
        clock = np.maximum.accumulate(np.maximum(rows[ms].to_numpy(), latest))
        rows, seen, latest = rows[new], np.vstack([seen, np.column_stack([ids, clock])[new]]), int(clock[-1])
    return rows, seen[seen[:, 2] >= latest - REPLAY_MS]


def _by_key(rows: pd.DataFrame, keys: list[str], order: Sequence[str], fields: list[str]) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Each key with its rows in ``order``, as tuples of ``fields``."""
    if not len(rows):
        return
    number = rows.groupby(keys, sort=False).ngroup().to_numpy()
    places = np.lexsort([*(rows[c].to_numpy() for c in reversed(order)), number])
    starts = np.flatnonzero(np.diff(number[places], prepend=-1))
    columns = [rows[c].to_numpy()[places] for c in fields]

    def between(start: int, end: int) -> Iterator[tuple]:
        for i in range(start, end, SLICE):
            yield from zip(*[c[i : min(i + SLICE, end)].tolist() for c in columns])

    names = zip(*[rows[c].to_numpy()[places[starts]].tolist() for c in keys])
    for key, start, end in zip(names, starts.tolist(), [*starts[1:].tolist(), len(rows)]):
        yield key, between(start, end)


#: Gets a key, its new rows (None if its time has come), its state (None at
#: first) and the largest time of earlier micro-batches.  Yields results and
#: returns the new state (None to forget the key) and the time after which to
#: wake it, if any.  States are stored as JSON.
Step = Callable[[tuple, Iterable[tuple] | None, object, int | None], Generator[tuple, None, tuple[object, int | None]]]


#: Gets the new rows of a group by ``seq``, what its keys keep as ``{key:
#: (state, wake)}`` and the largest time of earlier micro-batches.  Yields tables
#: of results and changes what is kept in place.  Runs on whole columns, for
#: machines in which rows don't depend on each other one by one.
Advance = Callable[[pd.DataFrame, dict[tuple, tuple], int | None], Iterator[pd.DataFrame]]


def _run_keys(
    rows: DataFrame, keys: list[str], ms: str, fields: list[str], step: Step, output: str,
    optional: Sequence[str] = (), order: Sequence[str] = ("seq",), feed: Sequence[str] = (),
) -> DataFrame:
    """Run the state machine ``step`` of every key over its new ``fields``.

    ``ms`` moves the clock on.  ``seq`` tells replays among the rows of a key,
    and of a ``feed`` if several are merged.  ``optional`` names the integer
    columns of ``output`` that may be null.
    """
    columns = [column.split()[0] for column in output.split(", ")]

    def advance(new: pd.DataFrame, kept: dict[tuple, tuple], latest: int | None) -> Iterator[pd.DataFrame]:
        def results() -> Iterator[tuple]:
            due = {key for key, (_, wake) in kept.items() if latest and wake is not None and wake < latest}
            for key, found in _by_key(new, keys, order, fields):
                due.discard(key)
                yield from advance_key(key, found)
            for key in sorted(due):
                yield from advance_key(key, None)

        def advance_key(key: tuple, found: Iterator[tuple] | None) -> Iterator[tuple]:
            value, wake = yield from step(key, found, kept.pop(key, (None, None))[0], latest)
            if value is not None:
                # Woken by a later micro-batch, never by this one again.
                kept[key] = value, None if wake is None else max(wake, (latest or 0) + 1)

        found = results()
        while part := list(islice(found, SLICE)):
            yield _exact(part, columns, optional)

    return _run_groups(rows, keys, ms, [*fields, *order], advance, output, feed)


def _run_groups(
    rows: DataFrame, keys: list[str], ms: str, fields: list[str], advance: Advance, output: str, feed: Sequence[str] = ()
) -> DataFrame:
    """Run ``advance`` over the new rows of every group of keys; see :func:`_run_keys`."""

    def run(_, pdfs, state: GroupState):
        latest = _latest_ms(state)
        stored, seen = state.get if state.exists else ("[]", b"")
        kept = {tuple(key): (value, wake) for key, value, wake in json.loads(stored)}
        new = pd.DataFrame(columns=needed) if state.hasTimedOut else _rows(pdfs)
        new, seen = _without_replays(new, np.frombuffer(bytes(seen), np.int64).reshape(-1, 3), ms, latest or 0)
        yield from advance(new, kept, latest)
        if not kept and not len(seen):
            state.remove()
            return
        state.update((json.dumps([(key, *value) for key, value in kept.items()]), seen.tobytes()))
        wake = min((wake for _, wake in kept.values() if wake is not None), default=None)
        if wake is not None:
            state.setTimeoutTimestamp(max(wake - OPEN_MS, state.getCurrentWatermarkMs() + 1))

    needed = list(dict.fromkeys([*keys, ms, "seq", *fields]))
    rows = rows.select(*needed, F.xxhash64(*keys, *feed).alias("_sender"), F.pmod(F.xxhash64(*keys), F.lit(GROUPS)).alias("_group"))
    return (
        _on_open_clock(rows, ms)
        .groupBy("_group")
        .applyInPandasWithState(run, output, "stored string, seen binary", "append", GroupStateTimeout.EventTimeTimeout)
    )


def _sizes(rows: pd.DataFrame, keys: list[str]) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """The different keys of ``rows``, their numbers of rows, and the place of each row's key."""
    if not len(rows):
        return [], np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = rows.groupby(keys, sort=False).ngroup().to_numpy()
    _, first, n = np.unique(place, return_index=True, return_counts=True)
    return list(zip(*[rows[c].to_numpy()[first].tolist() for c in keys])), n, place


# --- rising alerts -------------------------------------------------------------------------

def rising_alerts(readings: DataFrame, hold_ms: int = 3_000, zero_is_unset: bool = True) -> DataFrame:
    """Per sensor: arm a timer on a rise, cancel it on a non-rise, alert when
    it is still armed ``hold_ms`` of arrival time later.  The timer is an
    event-time timeout on the arrival-time watermark."""
    rows = readings.where(valid_reading()).select("seq", "sensor_id", "temperature", epoch_ms("arrival_ts").alias("t"))

    def step(key, found, state, latest):
        prev, armed_seq, armed_t = state or (None, None, None)
        if found is None:
            if armed_t is not None:
                yield key[0], armed_seq, armed_t, armed_t + hold_ms
            armed_seq = armed_t = None
        for seq, temp, t in found or ():
            if armed_t is not None and armed_t + hold_ms <= t:
                yield key[0], armed_seq, armed_t, armed_t + hold_ms
                armed_seq = armed_t = None
            absent = prev is None or (zero_is_unset and prev == 0.0)
            if absent or prev >= temp:
                armed_seq = armed_t = None
            elif armed_t is None:
                armed_seq, armed_t = seq, t
            prev = temp
        return (prev, armed_seq, armed_t), None if armed_t is None else armed_t + hold_ms - 1

    return _run_keys(
        rows, ["sensor_id"], "t", ["seq", "temperature", "t"], step, "sensor_id string, armed_seq long, armed_ms long, alert_ms long"
    )


# --- control gate ------------------------------------------------------------------------------

def control_gate(readings: DataFrame, commands: DataFrame) -> DataFrame:
    """Readings pass while their sensor's gate is open; commands open it and
    schedule a close ``duration_ms`` after their arrival.  Both feeds are one
    tagged union grouped by sensor; pending closes live in state."""
    r = readings.where(valid_reading()).select(
        "sensor_id", "seq", epoch_ms("arrival_ts").alias("t"), epoch_ms("ts").alias("ts_ms"),
        "temperature", F.lit(2).alias("kind"), F.lit(0).cast("long").alias("d"),
    )
    c = commands.where(F.col("duration_ms") > 0).select(
        "sensor_id", "seq", epoch_ms("arrival_ts").alias("t"), F.lit(0).cast("long").alias("ts_ms"),
        F.lit(0.0).alias("temperature"), F.lit(1).alias("kind"), F.col("duration_ms").alias("d"),
    )

    def advance(new, kept, latest):
        if not len(new):
            return
        who, names = pd.factorize(new["sensor_id"])
        t, kind = new["t"].to_numpy(), new["kind"].to_numpy()
        states = [kept.pop((name,), ((False, []), None))[0] for name in names]
        waiting = [(i, close) for i, (_, closes) in enumerate(states) for close in closes]
        pending = np.array(waiting, np.int64).reshape(-1, 2)
        opens = kind == 1
        # All that moves a gate among the rows: how it was left, then closes (0) and opens (1).
        left = np.array([is_open for is_open, _ in states], np.int64)
        sensors = np.concatenate([who, np.arange(len(names)), who[opens], pending[:, 0]])
        times = np.concatenate([t, np.full(len(names), np.iinfo(np.int64).min), (t + new["d"].to_numpy())[opens], pending[:, 1]])
        moves = np.concatenate([kind, left, np.zeros(opens.sum() + len(pending), np.int64)])
        places = np.lexsort([moves, times, sensors])
        last = np.maximum.accumulate(np.where(moves[places] < 2, np.arange(len(places)), 0))
        is_open = moves[places][last] == 1
        is_row = places < len(new)
        passed = new.iloc[np.sort(places[is_row & is_open & (moves[places] == 2)])]
        yield passed[["seq", "sensor_id", "ts_ms", "temperature", "t"]].set_axis(columns, axis=1)
        # A gate is left as its last row found it, with the closes after that.
        end = np.zeros(len(names), np.int64)
        np.maximum.at(end, sensors[places[is_row]], np.flatnonzero(is_row))
        closes = [[] for _ in names]
        later = places[np.arange(len(places)) > end[sensors[places]]]
        for i, close in zip(sensors[later].tolist(), times[later].tolist()):
            closes[i].append(close)
        for name, opened, ahead in zip(names, is_open[end].tolist(), closes):
            if opened or ahead:
                kept[(name,)] = (opened, ahead), None

    output = "seq long, sensor_id string, ts_ms long, temperature double, arrival_ms long"
    columns = [column.split()[0] for column in output.split(", ")]
    return _run_groups(r.unionByName(c), ["sensor_id"], "t", ["ts_ms", "temperature", "kind", "d"], advance, output, feed=("kind",))


# --- order deadlines -----------------------------------------------------------------------------

def deadline_monitor(orders: DataFrame, timeout_ms: int = 5_000) -> DataFrame:
    """Every payment at once; a create still unpaid when the watermark passes
    its deadline reports 'overdue'.

    ``orders`` carry the ``watermark_ms`` they met (see
    :mod:`tidemark.streaming.rowtime`), so the result doesn't depend on how the
    feed is cut into micro-batches.  An order that gets no further event is
    woken by an event-time timeout.
    """
    rows = orders.where(
        F.col("order_id").isNotNull() & F.col("order_type").isNotNull() & F.col("ts").isNotNull()
    ).select("order_id", F.lower("order_type").alias("type"), epoch_ms("ts").alias("ts_ms"), "seq", F.coalesce("watermark_ms", F.lit(0)).alias("w"))

    def step(key, found, state, latest):
        kind, cseq, due = state or (None, None, None)
        if found is None:
            if kind == "create":
                yield key[0], "overdue", due, cseq
            kind = None
        for typ, ts_ms, seq, w in found or ():
            if kind is not None and w >= due:
                if kind == "create":
                    yield key[0], "overdue", due, cseq
                kind = None
            if typ == "create":
                if kind is None:
                    kind, cseq, due = "create", seq, ts_ms + timeout_ms
            else:
                yield key[0], "paid", ts_ms, seq
                if kind == "create":
                    kind = "paid"
        return (None, None) if kind is None else ((kind, cseq, due), due)

    return _run_keys(
        rows, ["order_id"], "ts_ms", ["type", "ts_ms", "seq", "w"], step, "order_id string, status string, at_ms long, seq long"
    )


# --- allowed lateness ------------------------------------------------------------------------------

def lateness_updates(readings: DataFrame, size_ms: int = 5_000, delay_ms: int = 5_000, lateness_ms: int = 5_000) -> DataFrame:
    """A first count when a window closes, then a corrected count for each
    late reading within the allowed lateness; windows are purged afterwards.

    A window keeps how many readings it had on time and late, and whether it was reported.
    """
    rows = readings.where(valid_reading()).select("sensor_id", "seq", epoch_ms("ts").alias("ts_ms"))
    rows = rows.withColumn("window_start_ms", (F.floor(F.col("ts_ms") / size_ms) * size_ms).cast("long"))
    keys = ["sensor_id", "window_start_ms"]

    def advance(new, kept, latest):
        # The watermark stands still within a micro-batch, so it alone says which windows are closed.
        w = latest - delay_ms - 1 if latest else None
        behind = np.full(len(new), -1) if w is None else w - (new["window_start_ms"].to_numpy() + size_ms - 1)
        for key, n in zip(*_sizes(new[behind < 0], keys)[:2]):
            on_time, late, fired = kept.get(key, ((0, 0, False), None))[0]
            kept[key] = (on_time + int(n), late, fired), key[1] + size_ms + delay_ms - 1
        first = []
        for key, ((on_time, late, fired), _) in list(kept.items()):
            end = key[1] + size_ms
            if w is None or w < end - 1:
                continue
            if not fired and on_time:
                first.append((*key, end, on_time, "first", None))
            if w >= end - 1 + lateness_ms:
                del kept[key]
            else:
                kept[key] = (on_time, late, True), end + lateness_ms + delay_ms - 1
        if first:
            yield _exact(first, columns, ["trigger_seq"])
        accepted = new[(behind >= 0) & (behind < lateness_ms)]
        if not len(accepted):
            return
        found, sizes, place = _sizes(accepted, keys)
        before = [kept.get(key, ((0, 0, True), None))[0] for key in found]
        n = np.array([on_time + late for on_time, late, _ in before])[place] + accepted.groupby(place).cumcount().to_numpy() + 1
        start = accepted["window_start_ms"].to_numpy()
        kinds = np.where(n == 1, "first", "update")
        values = [accepted["sensor_id"].to_numpy(), start, start + size_ms, n, kinds, accepted["seq"].astype("Int64").array]
        yield pd.DataFrame(dict(zip(columns, values)))
        for key, (on_time, late, _), more in zip(found, before, sizes.tolist()):
            kept[key] = (on_time, late + more, True), key[1] + size_ms + lateness_ms + delay_ms - 1

    output = "sensor_id string, window_start_ms long, window_end_ms long, n long, kind string, trigger_seq long"
    columns = [column.split()[0] for column in output.split(", ")]
    return _run_groups(rows, keys[:1], "ts_ms", keys[1:], advance, output)


# --- failed-login bursts ----------------------------------------------------------------------------

def login_bursts(logins: DataFrame, within_ms: int = 10_000, delay_ms: int = 60_000) -> DataFrame:
    """Three adjacent failed logins of a user within ``within_ms``.

    A user's attempts wait in state for ``delay_ms`` of event time, so
    adjacency is judged in ``(ts, seq)`` order; the last two settled
    attempts are kept as context for matches that span micro-batches.  An
    attempt that comes after later ones of its user have settled can't change
    what was reported: it goes out on route 'late', all matches on 'burst'.
    """
    rows = logins.where(F.col("ts").isNotNull() & F.col("user_name").isNotNull()).select(
        "user_name", "ip", "seq", epoch_ms("ts").alias("ts_ms"),
        F.coalesce(F.lower("status") == "fail", F.lit(False)).alias("fail"),
    )

    def step(key, found, state, latest):
        pending, ctx = state or ([], [])
        wm = latest - delay_ms if latest else 0
        last = (ctx[-1][0], ctx[-1][1]) if ctx else None
        for ts_ms, seq, fail, ip in found or ():
            if last is not None and (ts_ms, seq) < last:
                yield key[0], seq, ip, None, None, ts_ms, None, "late"
            else:
                pending.append([ts_ms, seq, fail, ip])
        pending.sort(key=lambda p: (p[0], p[1]))
        settled = [p for p in pending if p[0] <= wm]
        pending = [p for p in pending if p[0] > wm]
        seqn = ctx + settled
        for i in range(max(2, len(ctx)), len(seqn)):
            a, b, c = seqn[i - 2], seqn[i - 1], seqn[i]
            if a[2] and b[2] and c[2] and c[0] - a[0] < within_ms:
                yield key[0], a[1], a[3], b[3], c[3], a[0], c[0], "burst"
        return (pending, seqn[-2:]), pending[0][0] + delay_ms - 1 if pending else None

    return _run_keys(
        rows, ["user_name"], "ts_ms", ["ts_ms", "seq", "fail", "ip"], step,
        "user_name string, first_seq long, first_ip string, second_ip string, third_ip string, "
        "first_ms long, third_ms long, route string", optional=["third_ms"],
    )


# --- pay-or-timeout pattern ----------------------------------------------------------------------

def pay_timeout(orders: DataFrame, within_ms: int = 5_000, delay_ms: int = 60_000) -> DataFrame:
    """For each create: 'matched' when the order's next event is a pay
    within ``within_ms``, 'timeout' when nothing follows in time.

    An order's events wait in state for ``delay_ms`` of event time, so
    "next" is judged in ``(ts, seq)`` order; a create whose successor has not
    settled yet is decided by an event-time timeout at ``create + within``.
    An event that comes after later ones of its order have settled, or after
    its order's create has timed out over it, goes out on route 'late' under
    its own ``seq`` and time.
    """
    rows = orders.where(
        F.col("order_id").isNotNull() & F.col("order_type").isNotNull() & F.col("ts").isNotNull()
    ).select("order_id", F.lower("order_type").alias("type"), epoch_ms("ts").alias("ts_ms"), "seq")

    def step(key, found, state, latest):
        # last: the latest settled event as [ts, seq, type, decided].
        pending, last = state or ([], None)
        wm = latest - delay_ms if latest else 0
        for typ, ts_ms, seq in found or ():
            timed_out = last is not None and last[2] == "create" and last[3] and ts_ms < last[0] + within_ms
            if last is not None and (timed_out or (ts_ms, seq) < (last[0], last[1])):
                yield key[0], seq, ts_ms, "late", None
            else:
                pending.append([ts_ms, seq, typ])
        pending.sort(key=lambda p: (p[0], p[1]))
        settled = [p + [False] for p in pending if p[0] <= wm]
        pending = [p for p in pending if p[0] > wm]

        def decide(create, nxt):
            if nxt is None or nxt[0] - create[0] >= within_ms:
                yield key[0], create[1], create[0], "timeout", create[0] + within_ms
            elif nxt[2] == "pay":
                yield key[0], create[1], create[0], "matched", nxt[0]
            create[3] = True

        for ev in settled:
            if last is not None and last[2] == "create" and not last[3]:
                yield from decide(last, ev)
            last = ev
        # Whatever comes next is at or after the watermark, so a create
        # whose window the watermark has passed times out now.
        if last is not None and last[2] == "create" and not last[3] and wm >= last[0] + within_ms:
            yield from decide(last, None)
        due = [pending[0][0]] if pending else []
        if last is not None and last[2] == "create" and not last[3]:
            due.append(last[0] + within_ms)
        return (pending, last), min(due) + delay_ms - 1 if due else None

    return _run_keys(
        rows, ["order_id"], "ts_ms", ["type", "ts_ms", "seq"], step,
        "order_id string, create_seq long, start_ms long, route string, decided_ms long", optional=["decided_ms"],
    )


# --- late window split -------------------------------------------------------------------------

def late_window_split(readings: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """Count on-time readings per sensor and window, emitting the count when
    the watermark closes the window; readings whose window has already
    closed go out at once on route 'late', however late they are."""
    rows = readings.where(valid_reading()).select(
        "sensor_id", "seq", epoch_ms("ts").alias("ts_ms")
    ).withColumn("window_start_ms", (F.floor(F.col("ts_ms") / size_ms) * size_ms).cast("long"))

    keys = ["sensor_id", "window_start_ms"]

    def advance(new, kept, latest):
        closed = [key for key in kept if latest is not None and latest >= key[1] + size_ms]
        if closed:
            n = [kept.pop(key)[0] for key in closed]
            sensors, starts = zip(*closed)
            yield table("count", sensors, np.array(starts), n=n)
        start = new["window_start_ms"].to_numpy()
        late = np.zeros(len(new), bool) if latest is None else start + size_ms <= latest
        for key, n in zip(*_sizes(new.loc[~late, keys], keys)[:2]):
            kept[key] = kept.get(key, (0, None))[0] + int(n), key[1] + size_ms - 1
        if late.any():
            seq, ts_ms = (new[c].to_numpy()[late] for c in ("seq", "ts_ms"))
            yield table("late", new["sensor_id"].to_numpy()[late], start[late], seq=seq, ts_ms=ts_ms)

    def table(route, sensors, start, **numbers):
        optional = [pd.array(numbers.get(c, [None] * len(start)), "Int64") for c in columns[4:]]
        return pd.DataFrame(dict(zip(columns, [route, sensors, start, start + size_ms, *optional])))

    output = "route string, sensor_id string, window_start_ms long, window_end_ms long, n long, seq long, ts_ms long"
    columns = [column.split()[0] for column in output.split(", ")]
    return _run_groups(rows, keys, "ts_ms", [], advance, output)
