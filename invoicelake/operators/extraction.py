"""Extraction of invoice text into JSON documents, around a pluggable model call.

Spark does the data work: hash each document's bytes, skip hashes already
extracted (and later copies of a hash within the run, which would see the
first copy's output), cut terms-and-conditions pages, reject empty texts,
hand the remaining texts to the extractor in Arrow batches, strip code
fences from its answers and check that each is a JSON object.  The model
call itself is an external service; it is passed in as a function from a
pandas Series of texts to a Series of answers and runs inside the tasks,
with retries and linear back-off per batch.  Without an extractor the
texts are marked ``pending_extraction`` and written as extraction
requests.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from invoicelake.functions.keys import sha256_hex
from invoicelake.functions.text import cut_boilerplate, strip_code_fence

Extractor = Callable[[pd.Series], pd.Series]


def _with_retries(extractor: Extractor, attempts: int = 3, backoff_seconds: float = 5.0) -> Extractor:
    def call(texts: pd.Series) -> pd.Series:
        for attempt in range(1, attempts + 1):
            try:
                return extractor(texts)
            except Exception:
                if attempt == attempts:
                    raise
                time.sleep(backoff_seconds * attempt)
        raise RuntimeError("unreachable")

    return call


def plan_extraction(
    documents: DataFrame,
    processed_hashes: DataFrame | None = None,
    extractor: Extractor | None = None,
) -> DataFrame:
    """One row per document: hash, status, cleaned text size and (when extracted) the JSON."""
    docs = documents.select("doc_id", "text", sha256_hex(F.col("text")).alias("content_hash"))
    first = docs.groupBy("content_hash").agg(F.min("doc_id").alias("_first"))
    # Documents without text have no hash; each stands for itself.
    rows = docs.join(first.filter("content_hash is not null"), "content_hash", "left").withColumn(
        "_first", F.coalesce("_first", "doc_id")
    )
    if processed_hashes is not None:
        seen = processed_hashes.select(F.col("content_hash").alias("_seen")).distinct()
        rows = rows.join(seen, rows["content_hash"] == seen["_seen"], "left")
    else:
        rows = rows.withColumn("_seen", F.lit(None).cast("string"))
    clean = cut_boilerplate(F.col("text"))
    rows = rows.withColumn("clean_text", clean)
    status = (
        F.when(F.col("_seen").isNotNull() | F.coalesce(F.col("doc_id") != F.col("_first"), F.lit(False)), "skipped_processed")
        .when(F.coalesce(F.length("clean_text"), F.lit(0)) == 0, "failed_empty_text")
        .otherwise("pending_extraction")
    )
    rows = rows.withColumn("status", status).withColumn("extraction_json", F.lit(None).cast("string"))
    if extractor is not None:
        # Only pending texts reach the model: a Python UDF is evaluated for
        # every row it sees, whatever conditions surround it.
        call = F.pandas_udf(_with_retries(extractor), StringType())
        pending = rows.filter(F.col("status") == "pending_extraction").withColumn(
            "extraction_json", strip_code_fence(call(F.col("clean_text")))
        )
        ok = F.try_parse_json("extraction_json").isNotNull() & F.col("extraction_json").startswith("{")
        pending = pending.withColumn("status", F.when(ok, "extracted").otherwise("failed_invalid_json"))
        rows = rows.filter(F.col("status") != "pending_extraction").unionByName(pending)
    return rows.select(
        "doc_id", "content_hash", "status",
        F.length("clean_text").cast("bigint").alias("clean_chars"),
        "clean_text", "extraction_json",
    )


def write_extraction_results(planned: DataFrame, path: str) -> None:
    """Write extraction results (or requests) as JSON lines, one folder per status."""
    planned.write.mode("errorifexists").partitionBy("status").json(path)
