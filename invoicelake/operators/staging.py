"""Staging: flatten raw extraction JSON into typed document and array-element rows.

The raw table keeps one JSON text per document.  Every staging relation
parses that text once into a VARIANT (``with_payload``) and reads paths from
it with ``try_variant_get`` - missing sections, nulls and wrong shapes become
NULL instead of failing the job.  Typed values go through the tolerant casts
in :mod:`invoicelake.functions.casts`.

Array relations (components, tax lines, entities, detected fields, quality
issues) are ``posexplode`` over ``array<variant>``: a missing, null or
non-array value yields no rows, a JSON ``null`` element yields one row whose
fields are NULL, and the position is the 0-based array index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoicelake.functions.casts import typed_sql
from invoicelake.sources.tables import keep_last_of_repeated_keys

PAYLOAD = "_payload"


def with_payload(raw: DataFrame) -> DataFrame:
    """Add the parsed payload column (VARIANT; NULL when the text is not JSON).

    A raw relation that already carries the parsed payload (for example one
    materialised once per build) is used as is, so the text is parsed once.
    """
    if PAYLOAD in raw.columns:
        return raw
    keep_last_of_repeated_keys(raw.sparkSession)
    return raw.withColumn(PAYLOAD, F.try_parse_json("raw_json"))


def jtext(v: Column | str, path: str) -> Column:
    """JSON value at ``path`` as text: strings unquoted, other values as JSON."""
    col = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(col, path, "string")


RAW_COLUMNS = [
    "document_id",
    "run_id",
    "pdf_hash",
    "json_hash",
    "pdf_file_name",
    "pdf_path",
    "extraction_file_name",
    "extraction_file_path",
    "loaded_at",
]

# Document fields: (output column, JSON path, type).
DOCUMENT_FIELDS = [
    ("source_platform", "$.extraction_metadata.source_platform", "string"),
    ("document_type", "$.extraction_metadata.document_type", "string"),
    ("document_pattern", "$.extraction_metadata.document_pattern", "string"),
    ("document_type_confidence", "$.extraction_metadata.document_type_confidence", "double"),
    ("document_language", "$.extraction_metadata.document_language", "string"),
    ("country_or_market", "$.extraction_metadata.country_or_market", "string"),
    ("currency", "$.extraction_metadata.currency", "string"),
    ("document_number", "$.document_identity.document_number", "string"),
    ("document_label", "$.document_identity.document_label", "string"),
    ("document_date", "$.document_identity.document_date", "timestamp"),
    ("document_role", "$.document_identity.document_role", "string"),
    ("order_id", "$.transaction_identity.order_id", "string"),
    ("transaction_id", "$.transaction_identity.transaction_id", "string"),
    ("payment_id", "$.transaction_identity.payment_id", "string"),
    ("external_reference_id", "$.transaction_identity.external_reference_id", "string"),
    ("merge_key", "$.transaction_identity.merge_key", "string"),
    ("customer_name", "$.transaction_context.customer_name", "string"),
    ("order_type", "$.transaction_context.order_type", "string"),
    ("order_timestamp", "$.transaction_context.order_timestamp", "timestamp"),
    ("delivery_timestamp", "$.transaction_context.delivery_timestamp", "timestamp"),
    ("pickup_timestamp", "$.transaction_context.pickup_timestamp", "timestamp"),
    ("venue_name", "$.transaction_context.venue_name", "string"),
    ("merchant_legal_name", "$.transaction_context.merchant_legal_name", "string"),
    ("platform_legal_name", "$.transaction_context.platform_legal_name", "string"),
    ("seller_legal_name", "$.transaction_context.seller_legal_name", "string"),
    ("delivery_provider", "$.transaction_context.delivery_provider", "string"),
    ("payment_method", "$.transaction_context.payment_method", "string"),
    ("order_category", "$.order_classification.order_category", "string"),
    ("order_category_confidence", "$.order_classification.order_category_confidence", "double"),
    ("document_total_amount", "$.amount_summary.document_total_amount", "double"),
    ("items_total_amount", "$.amount_summary.items_total_amount", "double"),
    ("fees_total_amount", "$.amount_summary.fees_total_amount", "double"),
    ("delivery_total_amount", "$.amount_summary.delivery_total_amount", "double"),
    ("tip_total_amount", "$.amount_summary.tip_total_amount", "double"),
    ("discount_total_amount", "$.amount_summary.discount_total_amount", "double"),
    ("tax_total_amount", "$.amount_summary.tax_total_amount", "double"),
    ("deposit_total_amount", "$.amount_summary.deposit_total_amount", "double"),
    ("refund_total_amount", "$.amount_summary.refund_total_amount", "double"),
    ("amount_paid", "$.amount_summary.amount_paid", "double"),
    ("contains_alcohol", "$.order_classification.contains_alcohol", "bool"),
    ("contains_grocery", "$.order_classification.contains_grocery", "bool"),
    ("contains_restaurant_food", "$.order_classification.contains_restaurant_food", "bool"),
    ("contains_pharmacy", "$.order_classification.contains_pharmacy", "bool"),
    ("contains_convenience_items", "$.order_classification.contains_convenience_items", "bool"),
    ("contains_food_or_product_items", "$.document_content_flags.contains_food_or_product_items", "bool"),
    ("contains_platform_fees", "$.document_content_flags.contains_platform_fees", "bool"),
    ("contains_delivery_charges", "$.document_content_flags.contains_delivery_charges", "bool"),
    ("contains_tips", "$.document_content_flags.contains_tips", "bool"),
    ("contains_discounts", "$.document_content_flags.contains_discounts", "bool"),
    ("contains_taxes", "$.document_content_flags.contains_taxes", "bool"),
    ("contains_deposits", "$.document_content_flags.contains_deposits", "bool"),
    ("contains_refunds", "$.document_content_flags.contains_refunds", "bool"),
    ("contains_subscription_benefits", "$.document_content_flags.contains_subscription_benefits", "bool"),
    ("contains_payment_information", "$.document_content_flags.contains_payment_information", "bool"),
    ("requires_merge_with_other_documents", "$.data_quality.requires_merge_with_other_documents", "bool"),
    ("merge_reason", "$.data_quality.merge_reason", "string"),
]


def field_sql(kind: str, var: str, path: str) -> str:
    """SQL text of a typed JSON path read (the projection is built as SQL text so a
    wide relation costs one planning call instead of hundreds)."""
    return typed_sql(kind, f"try_variant_get({var}, '{path}', 'string')")


def stage_documents(raw: DataFrame) -> DataFrame:
    """One typed row per raw document (the document-level staging relation)."""
    p = with_payload(raw)
    return p.selectExpr(
        *RAW_COLUMNS,
        *[f"{field_sql(kind, PAYLOAD, path)} AS {name}" for name, path, kind in DOCUMENT_FIELDS],
    )


def _explode_array(raw: DataFrame, array_path: str, index_name: str, extra: list[Column]) -> DataFrame:
    p = with_payload(raw)
    return p.select(
        "document_id",
        "pdf_hash",
        "json_hash",
        jtext(PAYLOAD, "$.transaction_identity.order_id").alias("order_id"),
        jtext(PAYLOAD, "$.transaction_identity.merge_key").alias("merge_key"),
        *extra,
        F.posexplode(F.try_variant_get(F.col(PAYLOAD), array_path, "array<variant>")).alias(
            index_name, "_elem"
        ),
    )


def _element_fields(fields: list[tuple[str, str]]) -> list[str]:
    return [f"{field_sql(kind, '_elem', '$.' + name)} AS {name}" for name, kind in fields]


COMPONENT_FIELDS = [
    ("component_name", "string"),
    ("component_type", "string"),
    ("component_subtype", "string"),
    ("quantity", "double"),
    ("unit_price", "double"),
    ("gross_amount", "double"),
    ("net_amount", "double"),
    ("tax_rate", "double"),
    ("tax_amount", "double"),
    ("currency", "string"),
    ("is_discount", "bool"),
    ("is_refund", "bool"),
    ("parent_component", "string"),
    ("source_evidence", "string"),
    ("source_page", "int"),
    ("extraction_confidence", "double"),
]


def _gross_fallback() -> Column:
    """Cast gross amount, else unit price (0 if absent) times quantity (1 if absent)."""
    return F.coalesce(
        F.col("gross_amount"),
        F.coalesce(F.col("unit_price"), F.lit(0.0)) * F.coalesce(F.col("quantity"), F.lit(1.0)),
    )


def stage_components(raw: DataFrame) -> DataFrame:
    """One row per element of ``components``; gross amount never NULL."""
    e = _explode_array(
        raw,
        "$.components",
        "component_index",
        [jtext(PAYLOAD, "$.extraction_metadata.source_platform").alias("source_platform"), "loaded_at"],
    )
    typed = e.selectExpr(
        "document_id",
        "pdf_hash",
        "json_hash",
        "order_id",
        "merge_key",
        "source_platform",
        "component_index",
        *_element_fields(COMPONENT_FIELDS),
        "loaded_at",
    )
    return typed.withColumn("gross_amount", _gross_fallback())


TAX_FIELDS = [
    ("tax_type", "string"),
    ("tax_rate", "double"),
    ("taxable_net_amount", "double"),
    ("tax_amount", "double"),
    ("gross_amount", "double"),
    ("unit_price", "double"),
    ("quantity", "double"),
    ("source_evidence", "string"),
    ("source_page", "int"),
    ("extraction_confidence", "double"),
]


def stage_tax_breakdown(raw: DataFrame) -> DataFrame:
    """One row per element of ``tax_breakdown``.

    A missing tax amount is stored as 1 (the source model's default, kept for
    parity); a missing gross amount uses the component fallback, which is 0
    for tax lines since they carry no unit price.
    """
    e = _explode_array(raw, "$.tax_breakdown", "tax_index", [])
    typed = e.selectExpr(
        "document_id", "pdf_hash", "json_hash", "order_id", "merge_key", "tax_index",
        *_element_fields(TAX_FIELDS),
    )
    return typed.select(
        "document_id",
        "pdf_hash",
        "json_hash",
        "order_id",
        "merge_key",
        "tax_index",
        "tax_type",
        "tax_rate",
        "taxable_net_amount",
        F.coalesce(F.col("tax_amount"), F.lit(1.0)).alias("tax_amount"),
        _gross_fallback().alias("gross_amount"),
        "source_evidence",
        "source_page",
        "extraction_confidence",
    )


ENTITY_FIELDS = [
    ("entity_name", "string"),
    ("entity_type", "string"),
    ("legal_identifier", "string"),
    ("vat_id", "string"),
    ("business_id", "string"),
    ("address", "string"),
    ("source_evidence", "string"),
    ("source_page", "int"),
    ("extraction_confidence", "double"),
]


def stage_entities(raw: DataFrame) -> DataFrame:
    """One row per element of ``entities``."""
    e = _explode_array(raw, "$.entities", "entity_index", [])
    return e.selectExpr(
        "document_id", "pdf_hash", "json_hash", "order_id", "merge_key", "entity_index",
        *_element_fields(ENTITY_FIELDS),
    )


DETECTED_FIELDS = [
    ("field_label", "string"),
    ("field_value", "string"),
    ("field_category", "string"),
    ("normalized_candidate_name", "string"),
    ("source_evidence", "string"),
    ("source_page", "int"),
    ("extraction_confidence", "double"),
]


def stage_detected_fields(raw: DataFrame) -> DataFrame:
    """One row per element of ``raw_detected_fields``."""
    e = _explode_array(raw, "$.raw_detected_fields", "detected_field_index", [])
    return e.selectExpr(
        "document_id", "pdf_hash", "json_hash", "order_id", "merge_key", "detected_field_index",
        *_element_fields(DETECTED_FIELDS),
    )


# Self-reported issue lists of the payload and the issue type each one yields.
DQ_ISSUE_LISTS = [
    ("missing_critical_fields", "missing_critical_field"),
    ("ambiguous_fields", "ambiguous_field"),
    ("possible_parsing_issues", "possible_parsing_issue"),
]


def stage_dq_issues(raw: DataFrame) -> DataFrame:
    """One row per issue string the extraction reports about itself.

    The three lists are read in a single pass: an array of (type, list)
    structs is exploded twice, instead of scanning the raw table three times
    and unioning.  ``issue_value`` is the element as JSON text, so strings
    keep their quotes and a JSON null becomes the text ``null``.
    """
    p = with_payload(raw)
    lists = F.array(
        *[
            F.struct(
                F.lit(issue_type).alias("issue_type"),
                F.try_variant_get(F.col(PAYLOAD), f"$.data_quality.{key}", "array<variant>").alias("items"),
            )
            for key, issue_type in DQ_ISSUE_LISTS
        ]
    )
    per_list = p.select(
        "document_id",
        "pdf_hash",
        "json_hash",
        jtext(PAYLOAD, "$.transaction_identity.order_id").alias("order_id"),
        F.explode(lists).alias("_list"),
    )
    return per_list.select(
        "document_id",
        "pdf_hash",
        "json_hash",
        "order_id",
        F.col("_list.issue_type").alias("issue_type"),
        F.explode(F.col("_list.items")).alias("_item"),
    ).select(
        "document_id", "pdf_hash", "json_hash", "order_id", "issue_type",
        F.to_json(F.col("_item")).alias("issue_value"),
    )


def _array_size(path: str) -> Column:
    arr = F.try_variant_get(F.col(PAYLOAD), path, "array<variant>")
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def staging_row_counts(raw: DataFrame) -> dict[str, int]:
    """Row counts of every staging relation in one pass over the parsed payloads.

    Each array relation has one row per array element, so its count is the
    sum of the array sizes; the document relation has one row per raw row.
    """
    p = with_payload(raw)
    dq = sum((_array_size(f"$.data_quality.{key}") for key, _ in DQ_ISSUE_LISTS), F.lit(0))
    row = p.agg(
        F.count(F.lit(1)).alias("stage_documents"),
        F.sum(_array_size("$.components")).alias("stage_components"),
        F.sum(_array_size("$.tax_breakdown")).alias("stage_tax_breakdown"),
        F.sum(_array_size("$.entities")).alias("stage_entities"),
        F.sum(_array_size("$.raw_detected_fields")).alias("stage_detected_fields"),
        F.sum(dq).alias("stage_dq_issues"),
    ).first()
    return {k: int(row[k] or 0) for k in row.asDict()}
