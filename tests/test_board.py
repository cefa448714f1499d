"""The status board that two streams keep up to date, and connected components."""

from tests.conftest import data_dir
from tidemark.functions.components import connected_components
from tidemark.plans import bus


def _latest(spark, base):
    best = {}
    for r in bus.merge_reading_feeds(spark, base).where("ts_ms is not null and not isnan(temperature)").collect():
        if r.sensor_id is not None and r.temperature is not None:
            best[r.sensor_id] = max(best.get(r.sensor_id, (r.ts_ms, r.temperature, "")), (r.ts_ms, r.temperature, r.source))
    return {(k, *v) for k, v in best.items()}


def test_status_board_holds_the_latest_reading_of_every_sensor(spark):
    base = data_dir("odd")
    got = [tuple(r) for r in bus.sensor_status_board(spark, base).collect()]
    assert set(got) == _latest(spark, base) and len(set(r[0] for r in got)) == len(got)


def test_status_board_resumes_whatever_the_micro_batches(spark, tmp_path):
    base, run = data_dir("sf0.001"), str(tmp_path / "run")
    want = _latest(spark, base)
    feeds = {n: spark.read.parquet(f"{base}/{n}.parquet") for n in ("sensor_readings", "bus_records")}
    # The newest readings come first, so later batches must not replace them.
    for part in ("seq % 3 = 0", "seq % 3 > 0"):
        order = feeds["sensor_readings"].where(part).orderBy("ts", ascending=False)
        order.coalesce(2).write.mode("append").parquet(str(tmp_path / "sensor_readings.parquet"))
        records = feeds["bus_records"].where(part.replace("seq", "offset"))
        records.repartition(2).write.mode("append").parquet(str(tmp_path / "bus_records.parquet"))
        got = {tuple(r) for r in bus.sensor_status_board(spark, str(tmp_path), run, files_per_batch=1).collect()}
    assert got == want


def test_components_of_chains_loops_and_repeats(spark):
    names = [f"n{i:03}" for i in range(40)]
    edges = [*zip(names, names[1:]), ("x", "x"), ("z", "y"), ("y", "z"), ("z", "y")]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(edges, "u string, v string")).collect()}
    assert got == {(n, "n000") for n in names[1:]} | {("z", "y")}
