"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tidemark.functions.reuse import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Later steps and retries after a lost executor then read files instead of
    repeating the plan, and Spark knows the table's true size when it decides
    whether a join may broadcast it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark, required=True)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
