"""Full model build: raw table -> staging -> intermediate -> marts -> tests.

The build checks source freshness first, parses every payload once and
writes the parsed raw relation, writes the intermediate relations and
reads them back (cutting the lineage, so the marts scan compact Parquet
instead of re-parsing JSON), maintains the three facts incrementally after
the first run, rewrites the merchant dimension from the order fact, writes
the date spine once, and finally runs the declared and singular tests.
Every table is written as a new version and committed atomically.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoicelake.operators import incremental, quality
from invoicelake.operators.conform import document_orders
from invoicelake.operators.staging import PAYLOAD, staging_row_counts, with_payload
from invoicelake.plans.warehouse import Warehouse
from invoicelake.sources.state import TableStore
from invoicelake.sources.tables import spread

# Relations reported by a build, in model order.
RELATIONS = [
    "stage_documents", "stage_components", "stage_tax_breakdown", "stage_entities", "stage_detected_fields",
    "stage_dq_issues", "consolidate_orders", "classify_components", "build_fct_orders",
    "build_fct_order_lines", "build_fct_order_fees", "build_dim_merchants", "build_dim_date",
]


class StaleSourceError(RuntimeError):
    pass


@dataclass
class BuildResult:
    counts: DataFrame
    freshness: DataFrame
    tests: DataFrame


def build_warehouse(
    store: TableStore,
    residences: DataFrame,
    career_stages: DataFrame,
    now: Column,
    fail_on_stale: bool = False,
) -> BuildResult:
    """Build all relations from the store's ``raw_extractions``; returns row counts per relation."""
    from invoicelake.jobs.quality_jobs import quality_report

    spark = store.spark
    raw = spread(store.read("raw_extractions"), "document_id")
    freshness = quality.source_freshness(raw, now)
    status = freshness.first()["status"]
    if status == "error" and fail_on_stale:
        raise StaleSourceError("raw_extractions is older than the error threshold")

    parsed_name = "build_parsed_raw"
    store.write(parsed_name, with_payload(raw))
    wh = Warehouse(store.read(parsed_name), residences, career_stages)

    store.commit(replace={
        "consolidate_orders": wh.consolidated_orders,
        "classify_components": wh.classified_components,
        "document_orders": document_orders(wh.stage_documents),
    })
    wh.use("consolidated_orders", store.read("consolidate_orders"))
    wh.use("classified_components", store.read("classify_components"))

    # Facts: full build on the first run, delete+insert of the delta afterwards.
    facts = {
        "fct_orders": ("order_key", lambda: wh.fct_orders, lambda m: incremental.orders_delta(wh, m)),
        "fct_order_lines": ("order_line_key", lambda: wh.fct_order_lines,
                            lambda m: incremental.order_lines_delta(wh, m)),
        "fct_order_fees": ("order_fee_key", lambda: wh.fct_order_fees, lambda m: incremental.order_fees_delta(wh, m)),
    }
    for name, (key, full, delta) in facts.items():
        incremental.run_incremental(store, name, full, delta, key)
    wh.use("fct_orders", store.read("fct_orders"))
    wh.use("fct_order_lines", store.read("fct_order_lines"))
    wh.use("fct_order_fees", store.read("fct_order_fees"))
    store.write("dim_merchants", wh.dim_merchants)
    wh.use("dim_merchants", store.read("dim_merchants"))
    if not store.exists("dim_date"):
        store.write("dim_date", wh.dim_date())

    registry = store.read("file_registry") if store.exists("file_registry") else None
    tests = quality_report(wh, registry if registry is not None else spark.createDataFrame([], "pdf_hash string"))
    store.write("quality_report", tests)
    store.write("freshness_report", freshness)

    # Staging relations are views over the parsed payload: their row counts
    # come from one aggregation (array sizes); written tables count from
    # Parquet metadata.
    counts = staging_row_counts(wh.raw)
    written = {
        "consolidate_orders": "consolidate_orders",
        "classify_components": "classify_components",
        "build_fct_orders": "fct_orders",
        "build_fct_order_lines": "fct_order_lines",
        "build_fct_order_fees": "fct_order_fees",
        "build_dim_merchants": "dim_merchants",
        "build_dim_date": "dim_date",
    }
    counts.update({name: store.read(table).count() for name, table in written.items()})
    counts = [(name, counts[name]) for name in RELATIONS]
    return BuildResult(
        spark.createDataFrame(counts, "relation string, row_count bigint"),
        store.read("freshness_report"),
        store.read("quality_report"),
    )


__all__ = ["build_warehouse", "BuildResult", "RELATIONS", "StaleSourceError", "PAYLOAD"]
