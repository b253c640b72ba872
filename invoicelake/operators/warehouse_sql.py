"""Independent SQL (DuckDB dialect) for the warehouse relations.

These statements restate, relationally, what the Spark operators in
:mod:`invoicelake.operators.staging`, :mod:`~invoicelake.operators.conform`
and :mod:`~invoicelake.operators.marts` compute.  They run over views named
after the input tables (``raw_extractions``, ``residences``,
``career_stages``) and serve as independent checks of the Spark plans.
DuckDB's ``try_cast`` is the acceptance rule the Spark casts reproduce.
"""

from __future__ import annotations

_SK_NULL = "'_dbt_utils_surrogate_key_null_'"


def _sk(*cols: str) -> str:
    parts = ", ".join(f"coalesce(cast({c} as varchar), {_SK_NULL})" for c in cols)
    return f"md5(concat_ws('-', {parts}))"


def _d(path: str) -> str:
    return f"try_cast(raw_json->>'{path}' as double)"


def _b(path: str) -> str:
    return f"try_cast(raw_json->>'{path}' as boolean)"


_FLAGS = [
    ("contains_food_or_product_items", "$.document_content_flags.contains_food_or_product_items"),
    ("contains_platform_fees", "$.document_content_flags.contains_platform_fees"),
    ("contains_delivery_charges", "$.document_content_flags.contains_delivery_charges"),
    ("contains_tips", "$.document_content_flags.contains_tips"),
    ("contains_discounts", "$.document_content_flags.contains_discounts"),
    ("contains_taxes", "$.document_content_flags.contains_taxes"),
    ("contains_deposits", "$.document_content_flags.contains_deposits"),
    ("contains_refunds", "$.document_content_flags.contains_refunds"),
    ("contains_subscription_benefits", "$.document_content_flags.contains_subscription_benefits"),
    ("contains_payment_information", "$.document_content_flags.contains_payment_information"),
    ("contains_alcohol", "$.order_classification.contains_alcohol"),
    ("contains_grocery", "$.order_classification.contains_grocery"),
    ("contains_restaurant_food", "$.order_classification.contains_restaurant_food"),
    ("contains_pharmacy", "$.order_classification.contains_pharmacy"),
    ("contains_convenience_items", "$.order_classification.contains_convenience_items"),
]
_AMOUNTS = ["items", "fees", "delivery", "tip", "discount", "tax", "deposit", "refund"]
_TEXT = [
    ("order_id", "$.transaction_identity.order_id"),
    ("source_platform", "$.extraction_metadata.source_platform"),
    ("customer_name", "$.transaction_context.customer_name"),
    ("order_type", "$.transaction_context.order_type"),
    ("venue_name", "$.transaction_context.venue_name"),
    ("merchant_legal_name", "$.transaction_context.merchant_legal_name"),
    ("platform_legal_name", "$.transaction_context.platform_legal_name"),
    ("seller_legal_name", "$.transaction_context.seller_legal_name"),
    ("delivery_provider", "$.transaction_context.delivery_provider"),
    ("payment_method", "$.transaction_context.payment_method"),
    ("currency", "$.extraction_metadata.currency"),
    ("country_or_market", "$.extraction_metadata.country_or_market"),
    ("order_category", "$.order_classification.order_category"),
]

DOCUMENTS_CTE = (
    "docs AS (SELECT document_id, loaded_at, "
    + ", ".join(f"raw_json->>'{p}' AS {n}" for n, p in _TEXT)
    + ", raw_json->>'$.transaction_identity.merge_key' AS merge_key"
    + ", try_cast(raw_json->>'$.transaction_context.order_timestamp' as timestamp) AS order_timestamp"
    + ", try_cast(raw_json->>'$.transaction_context.delivery_timestamp' as timestamp) AS delivery_timestamp"
    + ", try_cast(raw_json->>'$.transaction_context.pickup_timestamp' as timestamp) AS pickup_timestamp"
    + f", {_d('$.order_classification.order_category_confidence')} AS order_category_confidence"
    + f", {_d('$.amount_summary.document_total_amount')} AS document_total_amount, "
    + ", ".join(f"{_d(f'$.amount_summary.{a}_total_amount')} AS {a}_total_amount" for a in _AMOUNTS)
    + ", "
    + ", ".join(f"{_b(p)} AS {n}" for n, p in _FLAGS)
    + " FROM raw_extractions)"
)

CONSOLIDATED_CTE = (
    "orders AS (SELECT coalesce(merge_key, order_id) AS food_delivery_order_key, "
    + ", ".join(f"max({n}) AS {n}" for n, _ in _TEXT)
    + ", min(order_timestamp) AS order_timestamp, max(delivery_timestamp) AS delivery_timestamp"
    + ", max(pickup_timestamp) AS pickup_timestamp, max(order_category_confidence) AS order_category_confidence, "
    + ", ".join(f"bool_or({n}) AS {n}" for n, _ in _FLAGS)
    + ", count(*) AS source_document_count, count(DISTINCT document_id) AS distinct_document_count"
    + ", max(document_total_amount) AS document_total_amount, "
    + ", ".join(f"sum(coalesce({a}_total_amount, 0)) AS {a}_total_amount" for a in _AMOUNTS)
    + ", max(loaded_at) AS latest_loaded_at FROM docs"
    + " WHERE coalesce(merge_key, order_id) IS NOT NULL GROUP BY 1)"
)

FCT_ORDERS_CTE = (
    "fct_orders AS (SELECT "
    + _sk("o.source_platform", "o.food_delivery_order_key") + " AS order_key, "
    + _sk("o.source_platform", "o.venue_name") + " AS merchant_key, "
    + "o.food_delivery_order_key AS natural_order_key, o.order_id, o.source_platform, o.order_timestamp, "
    + "o.delivery_timestamp, o.venue_name AS merchant_name, o.merchant_legal_name, o.payment_method, "
    + "o.currency, o.country_or_market, "
    + ", ".join(f"o.{a}_total_amount" for a in _AMOUNTS) + ", "
    + ", ".join(f"o.{n}" for n, _ in _FLAGS)
    + ", o.order_category, o.order_type, o.document_total_amount, "
    + " + ".join(f"coalesce(o.{a}_total_amount, 0)" for a in _AMOUNTS)
    + " AS calculated_order_total_amount, o.source_document_count, o.latest_loaded_at, "
    + "cast(o.order_timestamp as date) AS order_date, year(o.order_timestamp) AS year, "
    + "month(o.order_timestamp) AS month, weekofyear(o.order_timestamp) AS week_of_year, "
    + "dayofweek(o.order_timestamp) AS day_of_week, hour(o.order_timestamp) AS hour_of_day, "
    + "day(o.order_timestamp) AS day_of_month, cast(ceil(day(o.order_timestamp) / 7.0) as double) AS week_of_month, "
    + "r.address_id AS residence_address_id, r.city AS residence_city, r.postcode AS residence_postcode, "
    + "c.career_stage FROM orders o "
    + "LEFT JOIN residences r ON cast(o.order_timestamp as date) BETWEEN r.valid_from AND coalesce(r.valid_to, date '9999-12-31') "
    + "LEFT JOIN career_stages c ON cast(o.order_timestamp as date) BETWEEN c.valid_from AND coalesce(c.valid_to, date '9999-12-31'))"
)

_COMPONENT_VALUE = """
  c.value->>'component_name' AS component_name, c.value->>'component_type' AS component_type,
  c.value->>'component_subtype' AS component_subtype,
  try_cast(c.value->>'quantity' as double) AS quantity, try_cast(c.value->>'unit_price' as double) AS unit_price,
  coalesce(try_cast(c.value->>'gross_amount' as double),
           coalesce(try_cast(c.value->>'unit_price' as double), 0) * coalesce(try_cast(c.value->>'quantity' as double), 1)) AS gross_amount,
  try_cast(c.value->>'net_amount' as double) AS net_amount, try_cast(c.value->>'tax_rate' as double) AS tax_rate,
  try_cast(c.value->>'tax_amount' as double) AS tax_amount, c.value->>'currency' AS currency,
  try_cast(c.value->>'is_discount' as boolean) AS is_discount, try_cast(c.value->>'is_refund' as boolean) AS is_refund,
  c.value->>'parent_component' AS parent_component, c.value->>'source_evidence' AS source_evidence,
  try_cast(c.value->>'source_page' as integer) AS source_page,
  try_cast(c.value->>'extraction_confidence' as double) AS extraction_confidence
"""

COMPONENTS_CTE = f"""components AS (
SELECT s.document_id, s.pdf_hash, s.json_hash,
  s.raw_json->>'$.transaction_identity.order_id' AS order_id,
  s.raw_json->>'$.transaction_identity.merge_key' AS merge_key,
  s.raw_json->>'$.extraction_metadata.source_platform' AS source_platform,
  cast(c.key as integer) AS component_index, {_COMPONENT_VALUE}, s.loaded_at
FROM raw_extractions s, json_each(s.raw_json, '$.components') c
WHERE json_type(s.raw_json, '$.components') = 'ARRAY')"""

CLASSIFIED_CTE = """classified AS (
SELECT coalesce(merge_key, order_id) AS food_delivery_order_key, *,
  CASE
    WHEN component_type IN ('product_item','food_item','item') THEN 'item'
    WHEN component_type IN ('modifier','addon','add_on','customization') THEN 'modifier'
    WHEN component_type IN ('delivery_fee','delivery_charge') THEN 'delivery_fee'
    WHEN component_type IN ('service_fee','platform_fee','small_order_fee') THEN 'service_fee'
    WHEN component_type IN ('tip','courier_tip') THEN 'tip'
    WHEN component_type IN ('discount','promotion','voucher','coupon') OR is_discount THEN 'discount'
    WHEN component_type IN ('deposit','bottle_deposit','packaging_deposit') THEN 'deposit'
    WHEN component_type IN ('refund','refund_adjustment') OR is_refund THEN 'refund'
    WHEN component_type IN ('tax','vat','sales_tax') THEN 'tax'
    WHEN component_type IN ('fee','other_fee') THEN 'other_fee'
    ELSE 'unknown' END AS food_delivery_component_group,
  coalesce(component_type IN ('product_item','food_item','item','modifier','addon','add_on','customization'), false)
    AS is_order_line_component,
  coalesce(component_type IN ('delivery_fee','delivery_charge','service_fee','platform_fee','small_order_fee',
    'tip','courier_tip','fee','other_fee'), false) AS is_fee_component,
  loaded_at AS latest_loaded_at
FROM components)"""

FCT_ORDER_LINES_CTE = (
    "lines AS (SELECT "
    + _sk("food_delivery_order_key", "document_id", "component_index") + " AS order_line_key, "
    + _sk("source_platform", "food_delivery_order_key") + " AS order_key, "
    + "document_id, component_index AS order_line_index, component_name AS item_name, component_type, "
    + "component_subtype, food_delivery_component_group, coalesce(quantity, 1) AS quantity, unit_price, "
    + "gross_amount, net_amount, tax_rate, tax_amount, currency, parent_component, extraction_confidence, "
    + "latest_loaded_at FROM classified WHERE is_order_line_component), "
    + "fct_order_lines AS (SELECT l.order_line_key, l.order_key, o.merchant_key, l.document_id, "
    + "l.order_line_index, o.natural_order_key, o.order_id, o.source_platform, o.order_timestamp, "
    + "o.order_date, o.merchant_name, o.country_or_market, o.order_category, o.contains_alcohol, "
    + "o.contains_grocery, o.contains_restaurant_food, o.contains_pharmacy, o.contains_convenience_items, "
    + "o.residence_city, o.career_stage, l.item_name, l.component_type, l.component_subtype, "
    + "l.food_delivery_component_group, l.quantity, l.unit_price, l.gross_amount, l.net_amount, "
    + "l.tax_rate, l.tax_amount, l.currency, l.parent_component, l.extraction_confidence, l.latest_loaded_at "
    + "FROM lines l LEFT JOIN fct_orders o ON l.order_key = o.order_key)"
)

FCT_ORDER_FEES_CTE = (
    "fct_order_fees AS (SELECT "
    + _sk("source_platform", "food_delivery_order_key") + " AS order_key, "
    + _sk("food_delivery_order_key", "document_id", "component_index") + " AS order_fee_key, "
    + "document_id, component_index AS fee_index, component_name AS fee_name, component_type, "
    + "component_subtype, food_delivery_component_group, gross_amount, net_amount, tax_rate, tax_amount, "
    + "currency, is_discount, is_refund, extraction_confidence, latest_loaded_at FROM classified "
    + "WHERE is_fee_component OR food_delivery_component_group IN ('discount','deposit','refund','tax','other_fee'))"
)

DIM_MERCHANTS_CTE = """dim_merchants AS (
SELECT merchant_key, source_platform, merchant_name, merchant_legal_name,
  min(order_date) AS first_order_date, max(order_date) AS last_order_date,
  count(DISTINCT order_key) AS merchant_order_count,
  sum(calculated_order_total_amount) AS lifetime_spend,
  sum(items_total_amount) AS lifetime_items_total, sum(fees_total_amount) AS lifetime_fees_total,
  sum(delivery_total_amount) AS lifetime_delivery_total, sum(tip_total_amount) AS lifetime_tip_total,
  sum(discount_total_amount) AS lifetime_discount_total, sum(refund_total_amount) AS lifetime_refund_total,
  max(latest_loaded_at) AS latest_loaded_at
FROM fct_orders GROUP BY ALL)"""

_ORDER_CHAIN = f"WITH {DOCUMENTS_CTE}, {CONSOLIDATED_CTE}, {FCT_ORDERS_CTE}"
_COMPONENT_CHAIN = f"{COMPONENTS_CTE}, {CLASSIFIED_CTE}"

CONSOLIDATE_ORDERS_SQL = f"WITH {DOCUMENTS_CTE}, {CONSOLIDATED_CTE} SELECT * FROM orders"
FCT_ORDERS_SQL = f"{_ORDER_CHAIN} SELECT * FROM fct_orders"
STAGE_COMPONENTS_SQL = f"WITH {COMPONENTS_CTE} SELECT * FROM components"
CLASSIFY_COMPONENTS_SQL = (
    f"WITH {_COMPONENT_CHAIN} SELECT food_delivery_order_key, document_id, component_index, component_type, "
    "food_delivery_component_group, is_order_line_component, is_fee_component, latest_loaded_at FROM classified"
)
FCT_ORDER_LINES_SQL = f"{_ORDER_CHAIN}, {_COMPONENT_CHAIN}, {FCT_ORDER_LINES_CTE} SELECT * FROM fct_order_lines"
FCT_ORDER_FEES_SQL = f"WITH {_COMPONENT_CHAIN}, {FCT_ORDER_FEES_CTE} SELECT * FROM fct_order_fees"
DIM_MERCHANTS_SQL = f"{_ORDER_CHAIN}, {DIM_MERCHANTS_CTE} SELECT * FROM dim_merchants"
CITY_ALCOHOL_COUNTS_SQL = (
    f"{_ORDER_CHAIN} SELECT residence_city, contains_alcohol, count(*) AS order_rows "
    "FROM fct_orders GROUP BY ALL"
)

_ARRAY_STAGE = """WITH e AS (
SELECT s.document_id, s.pdf_hash, s.json_hash,
  s.raw_json->>'$.transaction_identity.order_id' AS order_id,
  s.raw_json->>'$.transaction_identity.merge_key' AS merge_key,
  cast(x.key as integer) AS {index}, x.value AS v
FROM raw_extractions s, json_each(s.raw_json, '$.{array}') x
WHERE json_type(s.raw_json, '$.{array}') = 'ARRAY')
SELECT document_id, pdf_hash, json_hash, order_id, merge_key, {index}, {fields} FROM e"""

STAGE_TAX_BREAKDOWN_SQL = _ARRAY_STAGE.format(
    array="tax_breakdown",
    index="tax_index",
    fields="v->>'tax_type' AS tax_type, try_cast(v->>'tax_rate' as double) AS tax_rate, "
    "try_cast(v->>'taxable_net_amount' as double) AS taxable_net_amount, "
    "coalesce(try_cast(v->>'tax_amount' as double), 1) AS tax_amount, "
    "coalesce(try_cast(v->>'gross_amount' as double), coalesce(try_cast(v->>'unit_price' as double), 0) "
    "* coalesce(try_cast(v->>'quantity' as double), 1)) AS gross_amount, "
    "v->>'source_evidence' AS source_evidence, try_cast(v->>'source_page' as integer) AS source_page, "
    "try_cast(v->>'extraction_confidence' as double) AS extraction_confidence",
)

STAGE_ENTITIES_SQL = _ARRAY_STAGE.format(
    array="entities",
    index="entity_index",
    fields="v->>'entity_name' AS entity_name, v->>'entity_type' AS entity_type, "
    "v->>'legal_identifier' AS legal_identifier, v->>'vat_id' AS vat_id, v->>'business_id' AS business_id, "
    "v->>'address' AS address, v->>'source_evidence' AS source_evidence, "
    "try_cast(v->>'source_page' as integer) AS source_page, "
    "try_cast(v->>'extraction_confidence' as double) AS extraction_confidence",
)

STAGE_DETECTED_FIELDS_SQL = _ARRAY_STAGE.format(
    array="raw_detected_fields",
    index="detected_field_index",
    fields="v->>'field_label' AS field_label, v->>'field_value' AS field_value, "
    "v->>'field_category' AS field_category, v->>'normalized_candidate_name' AS normalized_candidate_name, "
    "v->>'source_evidence' AS source_evidence, try_cast(v->>'source_page' as integer) AS source_page, "
    "try_cast(v->>'extraction_confidence' as double) AS extraction_confidence",
)

STAGE_DQ_ISSUES_SQL = " UNION ALL ".join(
    f"""SELECT s.document_id, s.pdf_hash, s.json_hash,
  s.raw_json->>'$.transaction_identity.order_id' AS order_id, '{issue}' AS issue_type,
  cast(x.value as varchar) AS issue_value
FROM raw_extractions s, json_each(s.raw_json, '$.data_quality.{key}') x
WHERE json_type(s.raw_json, '$.data_quality.{key}') = 'ARRAY'"""
    for key, issue in [
        ("missing_critical_fields", "missing_critical_field"),
        ("ambiguous_fields", "ambiguous_field"),
        ("possible_parsing_issues", "possible_parsing_issue"),
    ]
)


def _document_field_sql(name: str, path: str, kind: str) -> str:
    text = f"raw_json->>'{path}'"
    duck_type = {"double": "double", "int": "integer", "bool": "boolean", "timestamp": "timestamp"}.get(kind)
    return f"{text} AS {name}" if duck_type is None else f"try_cast({text} as {duck_type}) AS {name}"


def _stage_documents_sql() -> str:
    from invoicelake.operators.staging import DOCUMENT_FIELDS, RAW_COLUMNS

    fields = ", ".join(_document_field_sql(n, p, k) for n, p, k in DOCUMENT_FIELDS)
    return f"SELECT {', '.join(RAW_COLUMNS)}, {fields} FROM raw_extractions"


STAGE_DOCUMENTS_SQL = _stage_documents_sql()
