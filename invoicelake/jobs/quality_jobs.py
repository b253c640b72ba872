"""Data-quality jobs over the warehouse relations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.jobs.ingest_jobs import ingest_log_job
from invoicelake.operators import ingest, quality
from invoicelake.operators.quality import Reference, RelationTests
from invoicelake.operators.staging import with_payload
from invoicelake.plans.warehouse import Warehouse
from invoicelake.sources.tables import read_table, work_root

COMPONENT_GROUPS = (
    "item", "modifier", "delivery_fee", "service_fee", "tip", "discount", "deposit", "refund", "tax",
    "other_fee", "unknown",
)

# Declared tests per relation.  The date spine declares date_day unique
# although it holds 24 hourly rows per day; that test fails by design and
# is reported, not hidden.
DECLARED_TESTS = [
    RelationTests("raw_extractions", not_null=("document_id", "pdf_hash", "json_hash", "raw_json", "loaded_at"),
                  unique=(("document_id",), ("pdf_hash",))),
    RelationTests("file_registry", not_null=("pdf_hash", "current_json_hash", "first_seen_at", "last_loaded_at"),
                  unique=(("pdf_hash",),)),
    RelationTests("stage_documents", not_null=("document_id", "pdf_hash", "json_hash", "document_type", "merge_key"),
                  unique=(("document_id",),)),
    RelationTests("stage_components", not_null=("document_id", "component_index", "component_type",
                                                "component_name", "gross_amount", "extraction_confidence")),
    RelationTests("stage_tax_breakdown", not_null=("document_id", "tax_index", "tax_type", "tax_rate", "tax_amount")),
    RelationTests("stage_entities", not_null=("document_id", "entity_index", "entity_name", "entity_type")),
    RelationTests("stage_detected_fields", not_null=("document_id", "detected_field_index", "field_label",
                                                     "field_value")),
    RelationTests("stage_dq_issues", not_null=("document_id", "issue_type", "issue_value")),
    RelationTests("consolidate_orders", not_null=("food_delivery_order_key", "source_document_count",
                                                  "items_total_amount", "fees_total_amount", "latest_loaded_at"),
                  unique=(("food_delivery_order_key",),), expressions=("source_document_count >= 1",)),
    RelationTests("classify_components", not_null=("food_delivery_order_key", "document_id", "component_index",
                                                   "component_name", "component_type",
                                                   "food_delivery_component_group"),
                  unique=(("food_delivery_order_key", "document_id", "component_index"),),
                  accepted={"food_delivery_component_group": COMPONENT_GROUPS}),
    RelationTests("build_fct_order_lines", not_null=("order_line_key", "order_key", "item_name"),
                  unique=(("order_line_key",),)),
    RelationTests("build_dim_date", not_null=("date_day",), unique=(("date_day",),)),
]

INGESTION_TESTS = RelationTests(
    "ingest_extraction_batch", not_null=("run_id", "ingestion_status"),
    accepted={"ingestion_status": (ingest.INSERTED, ingest.REPLACED, ingest.SKIPPED, ingest.FAILED)},
)

MART_REFERENCES = [
    Reference("build_fct_order_lines", "order_key", "build_fct_orders", "order_key"),
    Reference("build_fct_order_lines", "merchant_key", "build_dim_merchants", "merchant_key"),
]


def _relations(wh: Warehouse, registry: DataFrame) -> dict[str, DataFrame]:
    return {
        "raw_extractions": wh.raw,
        "file_registry": registry,
        "stage_documents": wh.stage_documents,
        "stage_components": wh.stage_components,
        "stage_tax_breakdown": wh.stage_tax_breakdown,
        "stage_entities": wh.stage_entities,
        "stage_detected_fields": wh.stage_detected_fields,
        "stage_dq_issues": wh.stage_dq_issues,
        "consolidate_orders": wh.consolidated_orders,
        "classify_components": wh.classified_components,
        "build_fct_orders": wh.fct_orders,
        "build_fct_order_lines": wh.fct_order_lines,
        "build_dim_merchants": wh.dim_merchants,
        "build_dim_date": wh.dim_date(),
    }


def quality_report(wh: Warehouse, registry: DataFrame) -> DataFrame:
    """All declared, relationship and singular tests of one warehouse state."""
    rel = mart_relationship_failures(wh)
    singular = {
        "relationships_fct_order_lines_order_key": rel.filter(F.col("check_name") == "fct_order_lines.order_key"),
        "relationships_fct_orders_merchant_key": rel.filter(F.col("check_name") == "fct_orders.merchant_key"),
        "assert_no_invalid_positive_discounts": quality.positive_discounts(wh.classified_components),
        "assert_components_have_matching_orders": quality.orphan_components(
            wh.classified_components, wh.consolidated_orders),
    }
    return quality.run_tests(_relations(wh, registry), DECLARED_TESTS, singular)


def mart_relationship_failures(wh: Warehouse) -> DataFrame:
    return quality.mart_relationships(wh.fct_order_lines, wh.fct_orders, wh.dim_merchants)


def run_quality_tests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared and singular test with its number of failing rows.

    The parsed payload is checkpointed (reliably, in the shared checkpoint
    folder) so the many test queries read it instead of re-parsing JSON.
    """
    wh = Warehouse.from_tables(spark, tables_dir)
    work_root(spark)
    parsed = with_payload(wh.raw).checkpoint(eager=True)
    wh = Warehouse(parsed, wh.residences, wh.career_stages)
    return quality_report(wh, read_table(spark, tables_dir, "file_registry"))


def dq_declared_tests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures of every declared column test, the log of one ingestion run included.

    Payloads are parsed once, and the order fact and classified components are
    written once for the tests that read them.
    """
    wh = Warehouse.from_tables(spark, tables_dir)
    work_root(spark)
    wh = Warehouse(with_payload(wh.raw).checkpoint(eager=True), wh.residences, wh.career_stages)
    wh.use("classified_components", wh.classified_components.checkpoint(eager=True))
    wh.use("consolidated_orders", wh.consolidated_orders.checkpoint(eager=True))
    wh.use("fct_orders", wh.fct_orders.checkpoint(eager=True))
    relations = _relations(wh, read_table(spark, tables_dir, "file_registry"))
    relations["ingest_extraction_batch"] = ingest_log_job(spark, tables_dir)
    return quality.column_tests(relations, [*DECLARED_TESTS, INGESTION_TESTS], MART_REFERENCES)


def dq_positive_discounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount components with a positive amount."""
    return quality.positive_discounts(Warehouse.from_tables(spark, tables_dir).classified_components)


def dq_orphan_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components whose order key has no consolidated order."""
    wh = Warehouse.from_tables(spark, tables_dir)
    return quality.orphan_components(wh.classified_components, wh.consolidated_orders)


def dq_mart_relationships_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines without orders and orders without merchants."""
    return mart_relationship_failures(Warehouse.from_tables(spark, tables_dir))


def source_freshness_job(spark: SparkSession, tables_dir: str, now: Column | None = None) -> DataFrame:
    """Staleness of the raw table against 30/90-day thresholds (default: now)."""
    raw = read_table(spark, tables_dir, "raw_extractions")
    return quality.source_freshness(raw, now if now is not None else F.localtimestamp())
