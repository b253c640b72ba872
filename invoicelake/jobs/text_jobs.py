"""Document-text jobs that run before extraction: hashing, de-duplication, boilerplate
cuts, redaction, pseudonym buckets and previews.  All read the ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.functions import text as T
from invoicelake.functions.keys import hash_token, sha256_hex, stable_bucket
from invoicelake.functions.ordering import with_position
from invoicelake.sources.tables import read_table, spread


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "documents"), "doc_id")


def content_hashes(documents: DataFrame) -> DataFrame:
    """SHA-256 of each document's UTF-8 text."""
    return documents.select("doc_id", sha256_hex(F.col("text")).alias("content_hash"))


def content_hash_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document's bytes."""
    return content_hashes(_documents(spark, tables_dir))


def select_unprocessed(documents: DataFrame, cut: int) -> DataFrame:
    """Documents at or after ``cut`` whose content was not processed before.

    Documents below ``cut`` form the processed set.  Among new documents
    sharing a hash only the smallest id is kept (documents are handled in id
    order and see earlier output).  Both steps are aggregations with
    map-side combining, so a hash shared by a large share of rows never
    lands whole in one task.  A document without text has no hash; missing
    hashes compare equal to each other.
    """
    hashed = content_hashes(documents)
    processed = hashed.filter(F.col("doc_id") < cut).select("content_hash").distinct()
    fresh = (
        hashed.filter(F.col("doc_id") >= cut)
        .groupBy("content_hash")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    seen = processed.withColumnRenamed("content_hash", "_seen")
    return fresh.join(seen, fresh["content_hash"].eqNullSafe(seen["_seen"]), "left_anti").select(
        "doc_id", "content_hash"
    )


def skip_processed_job(spark: SparkSession, tables_dir: str, cut: int | None = None) -> DataFrame:
    """Unprocessed documents; by default the lower half of the id range counts as processed."""
    docs = _documents(spark, tables_dir)
    if cut is None:
        lo, hi = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
        cut = 0 if lo is None else (lo + hi) // 2 + 1
    return select_unprocessed(docs, cut)


def strip_boilerplate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction text of each document, terms-and-conditions pages cut."""
    return _documents(spark, tables_dir).select("doc_id", T.cut_boilerplate(F.col("text")).alias("clean_text"))


def redacted_documents(documents: DataFrame) -> DataFrame:
    """Redact each document; records are numbered by ascending ``doc_id``."""
    numbered = with_position(documents.select("doc_id", "text"), [F.col("doc_id")], "_n")
    return numbered.select("doc_id", T.redact(F.col("text"), F.col("_n")).alias("redacted"))


def redact_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mails, phones, long hashes and order ids redacted in every document."""
    return redacted_documents(_documents(spark, tables_dir))


def stable_bucket_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable pseudonym bucket of each document's source and a token of its text."""
    return _documents(spark, tables_dir).select(
        "doc_id",
        stable_bucket(F.col("source"), 1000).alias("bucket"),
        hash_token("demo_hash_", F.col("text")).alias("token"),
    )


def preview_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-line preview of each document."""
    return _documents(spark, tables_dir).select("doc_id", T.preview(F.col("text")).alias("preview"))


def extract_invoices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepare every document for extraction and write the requests (no model configured)."""
    from invoicelake.operators.extraction import plan_extraction, write_extraction_results
    from invoicelake.sources.tables import new_run_dir

    planned = plan_extraction(_documents(spark, tables_dir))
    write_extraction_results(planned, new_run_dir(spark, "extraction") + "/results")
    return planned.drop("clean_text")
