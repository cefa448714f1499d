"""The operators bound to the stored tables, one function per job.

Each takes ``(spark, base_dir)``; ``base_dir`` holds ``<table>.parquet``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.reuse import checkpoint_dir
from tidemark.llm import alignment, archives, boosting, collocations, contamination, language, packing, passages, personal, quality, simhash, suffixes, webtext
from tidemark.sources.tables import table_path


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def short_batches(spark: SparkSession) -> None:
    """Texts are long rows: hand them to Python 1000 at a time, not 10,000."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its SimHash and the group of near copies it is in."""
    groups = simhash.near_duplicates(table(spark, base_dir, "documents"), words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document after removal of 20-word passages that an earlier one has."""
    kept = passages.without_repeats(table(spark, base_dir, "documents"), size=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document.

    Texts under 20 words, or with over 30 % of their words in repeated
    passages, fail at once; the others by cutoffs proven for their language.
    """
    rows = quality.judged(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "failed_rules",
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; the source serves as host."""
    docs = language.with_language(table(spark, base_dir, "documents"), declared=F.col("lang"), host=F.col("source"))
    return docs.select("doc_id", F.col("lang").alias("declared"), "identified.language", "identified.confidence", F.col("identified.accepted").alias("kept"))


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every web page, from its text, markup, address and host."""
    short_batches(spark)
    pages = table(spark, base_dir, "pages").withColumns(
        {
            "host": F.regexp_extract("url", r"^[A-Za-z]+://([^/:?#]+)", 1),
            "declared": F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([A-Za-z-]+)", 1),
            "visible": F.regexp_replace("html", r"<[^>]*>", " "),
        }
    )
    found = language.with_language(pages, "visible", F.col("declared"), F.regexp_extract("host", r"[^.]*$", 0), F.col("host"))
    return found.select("page_id", "url", "identified.language", "identified.confidence", "identified.accepted")


def page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = webtext.with_main_text(table(spark, base_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its changes."""
    return contamination.leaked_items(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 2048 tokens."""
    return packing.packed(table(spark, base_dir, "documents"), length=2048)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all web pages to packaged web archives and read the records back."""
    folder = f"{checkpoint_dir(spark, required=True)}/packages-{uuid.uuid4().hex}"
    records = archives.read_packages(archives.write_packages(table(spark, base_dir, "pages"), folder))
    return records.select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind and all positions."""
    docs = personal.with_spans(table(spark, base_dir, "documents").select("doc_id", "text"))
    docs = docs.withColumn("strict", F.filter("personal", lambda x: x["strict"]))
    of = lambda kind: F.size(F.filter("strict", lambda x: x["kind"] == personal.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return docs.select(
        "doc_id", *[of(kind) for kind in personal.PATTERNS],
        F.sha2(personal.listed(F.col("strict")), 256).alias("base_sha256"), personal.listed(F.col("personal")).alias("spans"),
    )


def documents_without_repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document after removal of all 400-byte strings that occur twice."""
    kept = suffixes.without_repeats(table(spark, base_dir, "documents"), size=400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens under two vocabularies, aligned, with how usual their links are."""
    rows = alignment.aligned(table(spark, base_dir, "documents"))
    rows = rows.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
    return alignment.with_link_counts(rows).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def common_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 2000 phrases of two or three words of every language."""
    return collocations.collocations(table(spark, base_dir, "documents"))


def text_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out by checksum."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return boosting.scored(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"), held_out)
