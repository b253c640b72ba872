"""Validation report, sketched latency percentiles and freshness thresholds."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from invoicelake.jobs import ingest_jobs
from invoicelake.operators import quality


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_validation_report_counts(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    plan, run_id, files = ingest_jobs.planned_run(spark, tables)
    report = ingest_jobs.ingest_validation_report_job(spark, tables).collect()[0]
    raw = plan.raw.collect()
    log = plan.log.collect()
    hashes = {}
    for r in raw:
        hashes[r.pdf_hash] = hashes.get(r.pdf_hash, 0) + 1
    assert report.source_file_count == files.count() == report.run_file_count == len(log)
    assert report.warehouse_total_raw_records == len(raw)
    assert report.missing_pdf_hash_count == sum(1 for r in raw if not r.pdf_hash)
    assert report.missing_json_hash_count == sum(1 for r in raw if not r.json_hash)
    assert report.duplicate_pdf_hash_count == sum(1 for n in hashes.values() if n > 1)
    assert report.failed_count == sum(1 for r in log if r.ingestion_status == "failed")
    counts = [report.missing_pdf_hash_count, report.missing_json_hash_count, report.duplicate_pdf_hash_count,
              report.failed_count]
    assert report.validation_status == ("warning" if any(c > 0 for c in counts) else "passed")


def _exact_at(values, pos):
    lo, hi = math.floor(pos), math.ceil(pos)
    return values[lo] + (pos - lo) * (values[hi] - values[lo])


def test_freshness_thresholds(spark):
    # Made-up load times for the test.
    raw = spark.createDataFrame([(dt.datetime(2024, 1, 1, 12, 0),)], "loaded_at timestamp_ntz")
    cases = [(dt.datetime(2024, 1, 31, 11, 59), 29, "pass"), (dt.datetime(2024, 1, 31, 12, 0), 30, "pass"),
             (dt.datetime(2024, 2, 1, 12, 0), 31, "warn"), (dt.datetime(2024, 3, 31, 12, 0), 90, "warn"),
             (dt.datetime(2024, 4, 1, 12, 0), 91, "error")]
    for now, age, status in cases:
        r = quality.source_freshness(raw, F.lit(now).cast("timestamp_ntz")).collect()[0]
        assert (r.age_days, r.status) == (age, status)
    empty = spark.createDataFrame([], "loaded_at timestamp_ntz")
    r = quality.source_freshness(empty, F.lit(dt.datetime(2024, 1, 1))).collect()[0]
    assert r.max_loaded_at is None and r.status == "error"
