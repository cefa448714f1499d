"""From raw documents to packed training sequences, stage by stage.

Every stage is a function ``(spark, docs, base_dir)`` that works on all
documents its predecessor kept.  Its result is written as Parquet and read
again, so a lost executor costs one stage at most.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import contamination, language, packing, personal, simhash
from tidemark.llm.jobs import short_batches, table
from tidemark.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    short_batches(spark)
    found = language.with_language(docs, declared=F.col("lang"), host=F.col("source"), out="_identified")
    return found.where("_identified.accepted").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    short_batches(spark)
    return simhash.without_near_duplicates(docs, words=4, max_bits=4)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    short_batches(spark)
    return docs.where(~contamination.holds_items(F.col("text"), table(spark, base_dir, "benchmark")))


def without_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data in every text."""
    return personal.redacted(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def packed_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place every token of every document in a training sequence; the tokens are in ``ids``."""
    short_batches(spark)
    return packing.packed(docs, length=2048, keep_ids=True)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("personal data redaction", without_personal_data),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir))
    return docs
