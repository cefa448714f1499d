"""Streams that judge event time row by row, whatever the size of a micro-batch.

Spark moves a stream's watermark on once per micro-batch, so how late a row is
depends on how the feed was cut.  Here every micro-batch is scanned in ingest
order with the same distributed running maximum as a stored table, starting
from where the batch before it ended, and every row is written with the
watermark it met.  Jobs that read these marked rows give the results of their
table forms.

What a batch leaves for the next one is written beside its rows under its own
batch id.  A batch that is repeated after a failure starts from the same state
and replaces its own output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from tidemark.functions.scan import order_profile, running_scan
from tidemark.operators import early

W = "watermark_ms"


def _left_by(spark: SparkSession, path: str, batch_id: int) -> dict[str, int | None]:
    """The numbers that a batch left, none before the first one."""
    if batch_id < 0:
        return {}
    return spark.read.parquet(f"{path}/state/batch_id={batch_id}").first().asDict()


def _leave(spark: SparkSession, path: str, batch_id: int, **numbers: int | None) -> None:
    schema = ", ".join(f"{name} long" for name in numbers)
    spark.createDataFrame([tuple(numbers.values())], schema).write.mode("overwrite").parquet(f"{path}/state/batch_id={batch_id}")


def _start(stream: DataFrame, write, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")).start()


def start_marking(
    rows: DataFrame, path: str, checkpoint: str, ts_ms: str = "ts_ms", order: str = "seq",
    feed: str | None = None, feeds: Sequence[str] = (), available_now: bool = True,
) -> StreamingQuery:
    """Write each row once with the watermark it met, ``watermark_ms``.

    That is the largest ``ts_ms`` before it in ``order``, minus 1; null for the
    first row.  With ``feeds``, values of the column ``feed``, it is the one of
    the slowest feed, null until all have sent a row.  A row whose ``order``
    was written before is a replay and is left out.
    """
    of = [F.when(F.col(feed) == name, F.col(ts_ms)) for name in feeds] or [F.col(ts_ms)]
    tops = [f"top{i}" for i in range(len(of))]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _left_by(spark, path, batch_id - 1)
        low, high, n, _ = profile = order_profile(batch, order)
        last = before.get("last")
        if n and last is not None and low <= last:
            written = spark.read.parquet(f"{path}/rows").where((F.col("batch_id") < batch_id) & F.col(order).between(low, high))
            batch = batch.join(written.select(order), order, "left_anti").select(*batch.columns)
        marked = running_scan(batch, order, list(zip(tops, ["max"] * len(of), of)), inclusive=False, distinct_on=[order], profile=profile)
        met = [F.greatest(F.col(top), F.lit(before.get(top)).cast("long")) - 1 for top in tops]
        known = F.lit(True)
        for one in met:
            known = known & one.isNotNull()
        mark = F.when(known, F.least(*met) if len(met) > 1 else met[0])
        marked.withColumn(W, mark).select(*batch.columns, W).write.mode("overwrite").parquet(f"{path}/rows/batch_id={batch_id}")
        reached = spark.read.schema(batch.schema).parquet(f"{path}/rows/batch_id={batch_id}").agg(*[F.max(x).alias(t) for t, x in zip(tops, of)]).first()
        larger = lambda a, b: max((x for x in (a, b) if x is not None), default=None)
        _leave(spark, path, batch_id, last=larger(last, high if n else None), **{t: larger(before.get(t), reached[t]) for t in tops})

    return _start(rows, write, checkpoint, available_now)


def marked_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The marked rows of ``start_marking`` as a stream; ``schema`` is that of its input."""
    return spark.readStream.schema(StructType([*schema.fields]).add(W, LongType())).parquet(f"{path}/rows/batch_id=*")


def start_early_firing(
    marked: DataFrame, path: str, checkpoint: str, key: str = "sensor_id", size_ms: int = 10_000, step_ms: int = 1_000,
    available_now: bool = True,
) -> StreamingQuery:
    """Running counts of open windows each time the watermark passes a whole step, then a final count.

    Writes the columns of :func:`tidemark.operators.early.early_firing_counts`
    under ``rows``.  Windows that are still open wait with their counts for the
    next batch; a late row counts for as long as its window is open.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        step = _left_by(spark, path, batch_id - 1).get("step")
        waiting = spark.read.parquet(f"{path}/open/batch_id={batch_id - 1}") if batch_id else None
        rows = early.with_firing_points(batch.select(key, "ts_ms", "seq", (F.col(W) + 1).alias("_mp")), "ts_ms", size_ms, step_ms)
        fired, still_open, reached = early.firings(rows, key, waiting=waiting, last_step=step)
        fired.write.mode("overwrite").parquet(f"{path}/rows/batch_id={batch_id}")
        still_open.write.mode("overwrite").parquet(f"{path}/open/batch_id={batch_id}")
        _leave(spark, path, batch_id, step=step if reached is None else reached)

    return _start(marked, write, checkpoint, available_now)
