"""The order fact kept up to date batch by batch."""

from __future__ import annotations

from pyspark.sql import functions as F

from invoicelake.plans.warehouse import Warehouse
from invoicelake.sources.tables import read_table
from invoicelake.streaming.orders_stream import DOCUMENT_LOG, apply_document_batch, read_order_fact
from tests.test_state import _rows


def test_document_log_holds_no_payloads_and_gives_the_full_build(spark, sf001, scratch_dir):
    raw, homes, careers = (read_table(spark, sf001, t) for t in ("raw_extractions", "residences", "career_stages"))
    early = F.xxhash64("document_id") % 2 == 0
    for batch in (raw.filter(early), raw.filter(~early)):
        apply_document_batch(spark, scratch_dir, batch, homes, careers, buckets=4)
    log = spark.read.parquet(f"{scratch_dir}/{DOCUMENT_LOG}")
    assert log.count() == raw.count()
    assert not {"raw_json", "_payload"} & set(log.columns)
    full = Warehouse.from_tables(spark, sf001).fct_orders
    assert _rows(read_order_fact(spark, scratch_dir).select(*full.columns)) == _rows(full)
