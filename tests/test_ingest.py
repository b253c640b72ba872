"""Ingestion against a sequential per-file simulation, and the re-run law."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from invoicelake.jobs import ingest_jobs
from invoicelake.operators import ingest
from invoicelake.sources.state import TableStore
from invoicelake.sources.tables import read_table

RUN_TS = dt.datetime(2026, 7, 15, 12, 0, 0)


def test_uncommitted_write_is_invisible(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write("t", spark.range(3))
    # A version folder written without a commit marker must not be read.
    spark.range(10).write.parquet(f"{scratch_dir}/t/v-orphan")
    assert store.read("t").count() == 3


def test_dead_letter_reasons(spark):
    # Made-up landing files for the test: broken, fenced, not an object, no hash, good.
    rows = [
        ("a/1.json", "1.json", '{"x": '),
        ("a/2.json", "2.json", '```json\n{"_pipeline_metadata": {"pdf_hash": "ab"}}\n```'),
        ("a/3.json", "3.json", '[1, 2]'),
        ("a/4.json", "4.json", '{"_pipeline_metadata": {"pdf_hash": ""}}'),
        ("a/5.json", "5.json", '{"_pipeline_metadata": {"pdf_hash": "ab"}}'),
        ("a/6.json", "6.json", ''),
    ]
    df = spark.createDataFrame(rows, "file_path string, file_name string, content string")
    got = {r.file_name: r.fail_reason for r in ingest.parse_files(df).collect()}
    assert got == {"1.json": "invalid_json", "2.json": "invalid_json", "3.json": "invalid_json",
                   "4.json": "missing_pdf_hash", "5.json": None, "6.json": "invalid_json"}


def test_large_files_reach_python_in_small_batches(spark):
    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    # Made-up files of 1 MB each.
    files = spark.range(0, 40, 1, 1).select(
        F.col("id").cast("string").alias("file_path"), F.lit("f").alias("file_name"),
        F.concat(F.lit('{"a": "'), F.repeat(F.lit("x"), 1_000_000), F.lit('"}')).alias("content"),
    )
    parsed = ingest.parse_files(files)
    assert parsed.filter("fail_reason = 'missing_pdf_hash'").count() == 40
    assert files.select(batch_bytes("content").alias("n")).agg(F.max("n")).first()[0] < 12_000_000


def test_a_filter_on_parsed_files_parses_them_once(spark, sf001):
    failed = ingest_jobs.ingest_dead_letter_job(spark, sf001)
    assert failed._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
