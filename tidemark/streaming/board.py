"""A stored table of each key's latest row that a stream keeps up to date.

Every micro-batch merges its own latest rows into the version that the batch
before it wrote, and stores the result as ``version=<batch id>``.  A repeated
batch starts from the same version and replaces only its own, so restarts
change nothing.  A version has one row per key, however long the feed; old
versions stay until their owner deletes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def keep_latest(rows: DataFrame, key: str, order: list[str], table: str, checkpoint: str) -> StreamingQuery:
    """Keep in ``table`` the row of every ``key`` that is largest by ``order``.

    ``order`` names all other columns to store, the most telling first, so
    rows that tie in all of them are equal.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id:
            before = batch.sparkSession.read.schema(batch.schema).parquet(f"{table}/version={batch_id - 1}")
            batch = batch.unionByName(before)
        latest = batch.groupBy(key).agg(F.max(F.struct(*order)).alias("latest"))
        latest.select(key, "latest.*").write.mode("overwrite").parquet(f"{table}/version={batch_id}")

    rows = rows.select(key, *order)
    return rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def current_rows(spark: SparkSession, table: str) -> DataFrame:
    """The table after the last micro-batch."""
    versions = spark.read.parquet(table)
    return versions.where(F.col("version") == versions.agg(F.max("version")).first()[0]).drop("version")
