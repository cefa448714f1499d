"""Materialise an intermediate result that several later steps read.

With ``spark.checkpoint.dir`` set (a folder shared by the cluster) the rows
are written there once and the lineage is cut, so later steps and retries
after a lost executor read the files instead of recomputing the plan.  A
local session without the setting gets a private temporary folder; on a
cluster without it the rows are persisted in memory and on disk instead.
"""

from __future__ import annotations

import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession, required: bool = False) -> str | None:
    """The session's checkpoint folder; local sessions get one if unset."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if d:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(d)
        return d
    if sc.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
        sc.setCheckpointDir(d)
        return d
    if required:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return None


def reuse(df: DataFrame, required: bool = False) -> DataFrame:
    """Checkpoint ``df`` (or persist it when no shared folder is known).

    ``required=True`` insists on a checkpoint, for iterations whose plans
    would otherwise grow with every round.
    """
    if checkpoint_dir(df.sparkSession, required):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
