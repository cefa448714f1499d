"""Properties on generated feeds: results do not depend on partitioning or
bucket size, late-data classes add up, and watermarks never decrease."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.scan import running_scan, with_watermark_ms
from tidemark.operators import lateness

# Generated feeds: (key, event second) per row, in arrival order.
feeds = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot", "hot", "hot"]), st.integers(min_value=0, max_value=120)),
    min_size=1,
    max_size=60,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _df(spark, rows):
    return spark.createDataFrame(
        [(i, k, s * 1000 + i % 7) for i, (k, s) in enumerate(rows)], "seq long, key string, ts_ms long"
    )


@SETTINGS
@given(rows=feeds, parts=st.integers(min_value=1, max_value=9), bucket=st.integers(min_value=1, max_value=12))
def test_watermark_is_independent_of_partitioning(spark, rows, parts, bucket):
    df = _df(spark, rows)
    a = {r.seq: r.watermark_ms for r in with_watermark_ms(df, "ts_ms", 5_000).collect()}
    b = running_scan(df.repartition(parts), order="seq", aggs=[("m", "max", F.col("ts_ms"))],
                     inclusive=False, rows_per_bucket=bucket)
    b = {r.seq: (None if r.m is None else r.m - 5_001) for r in b.collect()}
    assert a == b
    seen = [a[s] for s in sorted(a) if a[s] is not None]
    assert seen == sorted(seen)


@SETTINGS
@given(rows=feeds)
def test_late_classes_add_up_to_the_input(spark, rows):
    df = _df(spark, rows)
    acc = lateness.late_data_accounting(df, "key", "ts_ms", 5_000, 5_000, 5_000).agg(
        F.sum("on_time"), F.sum("late_accepted"), F.sum("dropped")
    ).first()
    assert sum(acc) == len(rows)
    split = lateness.late_window_split(df, "key", "ts_ms", 10_000)
    counted = split.where("route = 'count'").agg(F.sum("n")).first()[0] or 0
    assert counted + split.where("route = 'late'").count() == len(rows)
