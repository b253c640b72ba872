"""Marts: order, order-line and fee facts, the merchant dimension and the hourly date spine.

Shuffle map of one full build (all other steps are narrow):

* consolidation: one shuffle on the order key (partial aggregation first);
* residence and career context: broadcast of the checked-small interval
  tables, no shuffle of the fact (see :mod:`invoicelake.operators.intervals`);
* lines and fees: no shuffle of their own; lines join orders on
  ``order_key`` (sort-merge; AQE splits skewed partitions);
* merchant dimension: one shuffle on the merchant columns.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.functions.keys import surrogate_key
from invoicelake.operators.conform import CONTENT_FLAGS, ORDER_KEY, SUMMED_AMOUNTS
from invoicelake.operators.intervals import interval_left_join

FCT_ORDERS_COLUMNS = [
    "order_key", "merchant_key", "natural_order_key", "order_id", "source_platform",
    "order_timestamp", "delivery_timestamp", "merchant_name", "merchant_legal_name",
    "payment_method", "currency", "country_or_market",
    *SUMMED_AMOUNTS,
    *CONTENT_FLAGS,
    "order_category", "order_type", "document_total_amount", "calculated_order_total_amount",
    "source_document_count", "latest_loaded_at", "order_date", "year", "month", "week_of_year",
    "day_of_week", "hour_of_day", "day_of_month", "week_of_month",
    "residence_address_id", "residence_city", "residence_postcode", "career_stage",
]


def _date_parts(ts: str) -> dict:
    t = F.col(ts)
    return {
        "order_date": F.to_date(t),
        "year": F.year(t).cast("bigint"),
        "month": F.month(t).cast("bigint"),
        "week_of_year": F.weekofyear(t).cast("bigint"),
        "day_of_week": (F.dayofweek(t) - 1).cast("bigint"),
        "hour_of_day": F.hour(t).cast("bigint"),
        "day_of_month": F.dayofmonth(t).cast("bigint"),
        "week_of_month": F.ceil(F.dayofmonth(t) / F.lit(7.0)).cast("double"),
    }


def build_fct_orders(orders: DataFrame, residences: DataFrame, career_stages: DataFrame) -> DataFrame:
    """Order fact from consolidated orders plus residence and career context.

    ``calculated_order_total_amount`` adds all eight component totals
    (discounts and refunds are negative amounts, so adding them subtracts).
    Each order repeats once per residence and career interval containing
    its order date.
    """
    base = orders.select(
        surrogate_key("source_platform", ORDER_KEY).alias("order_key"),
        surrogate_key("source_platform", "venue_name").alias("merchant_key"),
        F.col(ORDER_KEY).alias("natural_order_key"),
        "order_id",
        "source_platform",
        "order_timestamp",
        "delivery_timestamp",
        F.col("venue_name").alias("merchant_name"),
        "merchant_legal_name",
        "payment_method",
        "currency",
        "country_or_market",
        *SUMMED_AMOUNTS,
        *CONTENT_FLAGS,
        "order_category",
        "order_type",
        "document_total_amount",
        sum((F.coalesce(F.col(c), F.lit(0.0)) for c in SUMMED_AMOUNTS), F.lit(0.0)).alias(
            "calculated_order_total_amount"
        ),
        "source_document_count",
        "latest_loaded_at",
    ).withColumns(_date_parts("order_timestamp"))
    with_home = interval_left_join(
        base,
        "order_date",
        residences,
        {"address_id": "residence_address_id", "city": "residence_city", "postcode": "residence_postcode"},
        prefix="_res",
    )
    with_career = interval_left_join(
        with_home, "order_date", career_stages, {"career_stage": "career_stage"}, prefix="_car"
    )
    return with_career.select(*FCT_ORDERS_COLUMNS)


_LINE_ORDER_COLUMNS = [
    "merchant_key", "natural_order_key", "order_id", "source_platform", "order_timestamp",
    "order_date", "merchant_name", "country_or_market", "order_category", "contains_alcohol",
    "contains_grocery", "contains_restaurant_food", "contains_pharmacy",
    "contains_convenience_items", "residence_city", "career_stage",
]

FCT_ORDER_LINES_COLUMNS = [
    "order_line_key", "order_key", "merchant_key", "document_id", "order_line_index",
    "natural_order_key", "order_id", "source_platform", "order_timestamp", "order_date",
    "merchant_name", "country_or_market", "order_category", "contains_alcohol",
    "contains_grocery", "contains_restaurant_food", "contains_pharmacy",
    "contains_convenience_items", "residence_city", "career_stage", "item_name",
    "component_type", "component_subtype", "food_delivery_component_group", "quantity",
    "unit_price", "gross_amount", "net_amount", "tax_rate", "tax_amount", "currency",
    "parent_component", "extraction_confidence", "latest_loaded_at",
]


def order_lines_base(classified: DataFrame) -> DataFrame:
    """Item and modifier components with their line and order keys."""
    return classified.filter(F.col("is_order_line_component")).select(
        surrogate_key(ORDER_KEY, "document_id", "component_index").alias("order_line_key"),
        surrogate_key("source_platform", ORDER_KEY).alias("order_key"),
        "document_id",
        F.col("component_index").alias("order_line_index"),
        F.col("component_name").alias("item_name"),
        "component_type",
        "component_subtype",
        "food_delivery_component_group",
        F.coalesce(F.col("quantity"), F.lit(1.0)).alias("quantity"),
        "unit_price",
        "gross_amount",
        "net_amount",
        "tax_rate",
        "tax_amount",
        "currency",
        "parent_component",
        "extraction_confidence",
        "latest_loaded_at",
    )


def build_fct_order_lines(classified: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Item-level fact: each line left-joined to its order row(s) on ``order_key``.

    The order key of a line uses its own document's platform; when that
    differs from the order's, the line keeps NULL order columns.
    """
    lines = order_lines_base(classified)
    orders = fct_orders.select(F.col("order_key").alias("_ok"), *_LINE_ORDER_COLUMNS)
    joined = lines.join(orders, lines["order_key"] == orders["_ok"], "left")
    return joined.select(*FCT_ORDER_LINES_COLUMNS)


FEE_GROUPS = ["discount", "deposit", "refund", "tax", "other_fee"]

FCT_ORDER_FEES_COLUMNS = [
    "order_key", "order_fee_key", "document_id", "fee_index", "fee_name", "component_type",
    "component_subtype", "food_delivery_component_group", "gross_amount", "net_amount",
    "tax_rate", "tax_amount", "currency", "is_discount", "is_refund", "extraction_confidence",
    "latest_loaded_at",
]


def build_fct_order_fees(classified: DataFrame) -> DataFrame:
    """Fee fact: fees, tips, discounts, deposits, refunds and taxes (narrow, no shuffle)."""
    fees = classified.filter(
        F.col("is_fee_component") | F.col("food_delivery_component_group").isin(FEE_GROUPS)
    )
    return fees.select(
        surrogate_key("source_platform", ORDER_KEY).alias("order_key"),
        surrogate_key(ORDER_KEY, "document_id", "component_index").alias("order_fee_key"),
        "document_id",
        F.col("component_index").alias("fee_index"),
        F.col("component_name").alias("fee_name"),
        *FCT_ORDER_FEES_COLUMNS[5:],
    )


MERCHANT_COLUMNS = ["merchant_key", "source_platform", "merchant_name", "merchant_legal_name"]


def build_dim_merchants(fct_orders: DataFrame) -> DataFrame:
    """Merchants per platform with first/last order, order count and lifetime totals."""
    lifetime = [
        ("items_total_amount", "lifetime_items_total"),
        ("fees_total_amount", "lifetime_fees_total"),
        ("delivery_total_amount", "lifetime_delivery_total"),
        ("tip_total_amount", "lifetime_tip_total"),
        ("discount_total_amount", "lifetime_discount_total"),
        ("refund_total_amount", "lifetime_refund_total"),
    ]
    return fct_orders.groupBy(*MERCHANT_COLUMNS).agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_key").alias("merchant_order_count"),
        F.sum("calculated_order_total_amount").alias("lifetime_spend"),
        *[F.sum(src).alias(dst) for src, dst in lifetime],
        F.max("latest_loaded_at").alias("latest_loaded_at"),
    )


# Bounds of the hourly date spine (end exclusive).
DATE_SPINE_START = "2023-01-01 00:00:00"
DATE_SPINE_END = "2031-01-01 00:00:00"


def build_dim_date(spark: SparkSession, start: str = DATE_SPINE_START, end: str = DATE_SPINE_END) -> DataFrame:
    """One row per hour between ``start`` (inclusive) and ``end`` (exclusive).

    Generated with ``spark.range`` so the spine is split across tasks.
    """
    span = datetime.fromisoformat(end) - datetime.fromisoformat(start)
    hours = int(span.total_seconds() // 3600)
    ts = F.expr(f"timestamp_ntz'{start}' + make_dt_interval(0, cast(id as int), 0, 0)")
    base = spark.range(0, hours).select(ts.alias("_ts"))
    t = F.col("_ts")
    return base.select(
        F.to_date(t).alias("date_day"),
        F.hour(t).cast("bigint").alias("hour_of_day"),
        F.year(t).cast("bigint").alias("year"),
        F.month(t).cast("bigint").alias("month"),
        F.dayofmonth(t).cast("bigint").alias("day_of_month"),
        (F.dayofweek(t) - 1).cast("bigint").alias("day_of_week"),
        F.expr("extract(DAYOFWEEK_ISO from _ts)").cast("bigint").alias("day_of_week_iso"),
        F.date_format(t, "EEEE").alias("day_of_week_name"),
        F.weekofyear(t).cast("bigint").alias("week_of_year"),
        F.ceil(F.dayofmonth(t) / F.lit(7.0)).cast("double").alias("week_of_month"),
        F.date_trunc("month", t).cast("timestamp_ntz").alias("month_start_date"),
        F.date_trunc("year", t).cast("timestamp_ntz").alias("year_start_date"),
    )
