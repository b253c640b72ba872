"""Conform: consolidate documents into orders and classify components.

An order is delivered as one to three documents (item invoice, fee invoice,
credit note) that share a ``merge_key`` (or, failing that, an ``order_id``).
Consolidation is a single hash aggregation on that key: Spark runs it as a
partial (map-side) aggregate followed by one shuffle, so a hot key is
pre-combined on every mapper and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_KEY = "food_delivery_order_key"


def order_key_expr() -> Column:
    return F.coalesce(F.col("merge_key"), F.col("order_id"))


_MAX_TEXT = [
    "order_id",
    "source_platform",
    "customer_name",
    "order_type",
    "venue_name",
    "merchant_legal_name",
    "platform_legal_name",
    "seller_legal_name",
    "delivery_provider",
    "payment_method",
    "currency",
    "country_or_market",
    "order_category",
]

CONTENT_FLAGS = [
    "contains_food_or_product_items",
    "contains_platform_fees",
    "contains_delivery_charges",
    "contains_tips",
    "contains_discounts",
    "contains_taxes",
    "contains_deposits",
    "contains_refunds",
    "contains_subscription_benefits",
    "contains_payment_information",
    "contains_alcohol",
    "contains_grocery",
    "contains_restaurant_food",
    "contains_pharmacy",
    "contains_convenience_items",
]

SUMMED_AMOUNTS = [
    "items_total_amount",
    "fees_total_amount",
    "delivery_total_amount",
    "tip_total_amount",
    "discount_total_amount",
    "tax_total_amount",
    "deposit_total_amount",
    "refund_total_amount",
]


def document_orders(documents: DataFrame) -> DataFrame:
    """The order key of each document (NULL without one)."""
    return documents.select("document_id", order_key_expr().alias(ORDER_KEY))


def consolidate_orders(documents: DataFrame) -> DataFrame:
    """One row per order key from stage-document rows.

    Text, timestamps and numbers take the maximum over the documents (text
    by code point), except the order time, which takes the earliest;
    amounts other than the document total are sums with NULL as 0; flags are
    true if any document says true, false if some say false and none true,
    NULL if all are NULL.  Documents with neither key are dropped.
    """
    keyed = documents.withColumn(ORDER_KEY, order_key_expr())
    aggs = (
        [F.max(c).alias(c) for c in _MAX_TEXT]
        + [
            F.min("order_timestamp").alias("order_timestamp"),
            F.max("delivery_timestamp").alias("delivery_timestamp"),
            F.max("pickup_timestamp").alias("pickup_timestamp"),
            F.max("order_category_confidence").alias("order_category_confidence"),
        ]
        + [F.bool_or(c).alias(c) for c in CONTENT_FLAGS]
        + [
            F.count(F.lit(1)).alias("source_document_count"),
            F.count_distinct("document_id").alias("distinct_document_count"),
            F.max("document_total_amount").alias("document_total_amount"),
        ]
        + [F.sum(F.coalesce(F.col(c), F.lit(0.0))).alias(c) for c in SUMMED_AMOUNTS]
        + [F.max("loaded_at").alias("latest_loaded_at")]
        + [F.max(F.col(ORDER_KEY).isNotNull()).alias("_keyed")]
    )
    # Documents without a key are dropped after the aggregation, through an
    # aggregate flag: a filter on the key itself would be pushed below the
    # aggregation into the JSON projection and parse every payload twice.
    return keyed.groupBy(ORDER_KEY).agg(*aggs).filter(F.col("_keyed")).drop("_keyed")


# Component type lists per business group, in the order the groups are tested.
ITEM_TYPES = ["product_item", "food_item", "item"]
MODIFIER_TYPES = ["modifier", "addon", "add_on", "customization"]
DELIVERY_FEE_TYPES = ["delivery_fee", "delivery_charge"]
SERVICE_FEE_TYPES = ["service_fee", "platform_fee", "small_order_fee"]
TIP_TYPES = ["tip", "courier_tip"]
DISCOUNT_TYPES = ["discount", "promotion", "voucher", "coupon"]
DEPOSIT_TYPES = ["deposit", "bottle_deposit", "packaging_deposit"]
REFUND_TYPES = ["refund", "refund_adjustment"]
TAX_TYPES = ["tax", "vat", "sales_tax"]
OTHER_FEE_TYPES = ["fee", "other_fee"]


def component_group(type_col: Column, is_discount: Column, is_refund: Column) -> Column:
    """First matching business group of a component (case-sensitive types)."""
    return (
        F.when(type_col.isin(ITEM_TYPES), "item")
        .when(type_col.isin(MODIFIER_TYPES), "modifier")
        .when(type_col.isin(DELIVERY_FEE_TYPES), "delivery_fee")
        .when(type_col.isin(SERVICE_FEE_TYPES), "service_fee")
        .when(type_col.isin(TIP_TYPES), "tip")
        .when(type_col.isin(DISCOUNT_TYPES) | is_discount, "discount")
        .when(type_col.isin(DEPOSIT_TYPES), "deposit")
        .when(type_col.isin(REFUND_TYPES) | is_refund, "refund")
        .when(type_col.isin(TAX_TYPES), "tax")
        .when(type_col.isin(OTHER_FEE_TYPES), "other_fee")
        .otherwise("unknown")
    )


def classify_components(components: DataFrame) -> DataFrame:
    """Stage-component rows plus order key, business group and line/fee flags.

    Every stage-component column is kept so the facts can read from this
    relation directly.  ``latest_loaded_at`` is the document's load time: the
    raw table holds one row per document, so no self-join is needed.
    """
    t = F.col("component_type")
    return components.select(
        order_key_expr().alias(ORDER_KEY),
        *components.columns,
        component_group(t, F.col("is_discount"), F.col("is_refund")).alias("food_delivery_component_group"),
        F.coalesce(t.isin(ITEM_TYPES + MODIFIER_TYPES), F.lit(False)).alias("is_order_line_component"),
        F.coalesce(
            t.isin(DELIVERY_FEE_TYPES + SERVICE_FEE_TYPES + TIP_TYPES + OTHER_FEE_TYPES), F.lit(False)
        ).alias("is_fee_component"),
        F.col("loaded_at").alias("latest_loaded_at"),
    )


CLASSIFY_COLUMNS = [
    ORDER_KEY,
    "document_id",
    "component_index",
    "component_type",
    "food_delivery_component_group",
    "is_order_line_component",
    "is_fee_component",
    "latest_loaded_at",
]
