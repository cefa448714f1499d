"""Streams that judge time row by row equal their table forms, however the feed is cut.

All rows are made up here: disordered events with replays, in one file per micro-batch.
"""

import random

import pytest
from pyspark.sql import functions as F

from tidemark.functions.scan import with_watermark_ms
from tidemark.operators import early, lateness, sequences
from tidemark.streaming import jobs, rowtime, sinks, stateful

BASE_MS = 1_704_067_200_000
FAR_MS = BASE_MS + 10 * 365 * 86_400_000
SCHEMA = "seq long, key string, kind string, ts_ms long"


@pytest.fixture(scope="module")
def events():
    r = random.Random(8)
    rows = [(i, f"k{r.randrange(12)}", r.choice(["create", "pay", "create"]), BASE_MS + i * 300 - r.choice([0, 0, 700, 4_000, 15_000])) for i in range(240)]
    return rows + [rows[i] for i in (3, 50, 51, 120)]


def marked(spark, folder, events, files, **feeds):
    """The events as a stream of ``files`` micro-batches that has run through the row clock."""
    size = -(-240 // files)
    parts = [[e for e in events if e[0] // size == i] for i in range(files)]
    # A replay after its own batch, then two rows that move time past all others.
    parts[-1].append(events[3])
    parts += [[(1000 + i, "zz", kind, FAR_MS + i * 86_400_000)] for i, kind in enumerate(["create", "pay"])]
    for part in parts:
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    source = jobs.replay_source(spark, f"{folder}/in", spark.createDataFrame([], SCHEMA).schema)
    sinks.run_to_end(rowtime.start_marking(source, f"{folder}/marked", f"{folder}/clock", **feeds))
    return rowtime.marked_rows(spark, f"{folder}/marked", source.schema)


def written(spark, folder, stream):
    sinks.run_to_end(sinks.start_append(stream, f"{folder}/out", f"{folder}/ckpt"))
    return spark.read.parquet(f"{folder}/out").where("key <> 'zz'")


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


@pytest.mark.parametrize("files", [1, 3, 8])
def test_streams_equal_their_table_forms(spark, events, files):
    folder = sinks.new_run_dir(spark, "rowtime")
    stream = marked(spark, folder, events, files)
    table = spark.createDataFrame(events, SCHEMA)
    once = table.dropDuplicates(["seq"])

    got = written(spark, f"{folder}/marks", stream)
    assert rows(got, "seq", "watermark_ms") == rows(with_watermark_ms(once, "ts_ms"), "seq", "watermark_ms")

    orders = stream.select(F.col("key").alias("order_id"), F.col("kind").alias("order_type"), F.timestamp_millis("ts_ms").alias("ts"), "seq", "watermark_ms")
    got = written(spark, f"{folder}/orders", stateful.deadline_monitor(orders).withColumnRenamed("order_id", "key"))
    want = sequences.deadline_monitor(with_watermark_ms(once, "ts_ms"), "key", F.col("kind") == "create", 5_000)
    assert rows(got, "key", "status", "at_ms", "seq") == rows(want, "key", "status", "at_ms", "seq")

    got = written(spark, f"{folder}/followups", jobs.event_followups(stream, "key"))
    assert rows(got, "key", "due_ms") == rows(lateness.event_time_followups(once, "key"), "key", "due_ms")

    sinks.run_to_end(rowtime.start_early_firing(stream, f"{folder}/early", f"{folder}/early-clock", "key"))
    got = spark.read.parquet(f"{folder}/early/rows").where("key <> 'zz'").withColumn("at_seq", F.expr("if(at_seq < 1000, at_seq, null)"))
    columns = ["key", "window_start_ms", "n", "kind", "at_seq"]
    assert rows(got, *columns) == rows(early.early_firing_counts(once, "key"), *columns)


def test_the_slower_feed_sets_the_watermark(spark, events):
    folder = sinks.new_run_dir(spark, "rowtime")
    stream = marked(spark, folder, events, 4, feed="kind", feeds=("create", "pay"))
    want = lateness.union_watermark(spark.createDataFrame(events, SCHEMA).dropDuplicates(["seq"]), "kind", ["create", "pay"])
    assert rows(written(spark, folder, stream), "seq", "watermark_ms") == rows(want, "seq", "watermark_ms")


def test_a_repeated_batch_replaces_its_rows(spark, events):
    folder = sinks.new_run_dir(spark, "rowtime")
    stream = marked(spark, folder, events[:100], 1)
    before = rows(spark.read.schema(stream.schema).parquet(f"{folder}/marked/rows"), "seq", "watermark_ms")
    source = jobs.replay_source(spark, f"{folder}/in", spark.createDataFrame([], SCHEMA).schema)
    # Without the first run's checkpoint every batch comes again under its own id.
    sinks.run_to_end(rowtime.start_marking(source, f"{folder}/marked", f"{folder}/other-clock"))
    assert rows(spark.read.schema(stream.schema).parquet(f"{folder}/marked/rows"), "seq", "watermark_ms") == before
