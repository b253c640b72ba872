"""Named metric reports built on the metric-query planner.

Each report is a :class:`MetricRequest` over the marts of one warehouse
state, renamed to report columns.  Positions/ranks are numbered after the
ordered limit, over at most ``limit`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invoicelake.functions.ordering import with_position
from invoicelake.plans.metric_query import Filter, MetricRequest, OrderBy, run_metric_query
from invoicelake.plans.warehouse import Warehouse


def _wh(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse.from_tables(spark, tables_dir)


def _numbered(df: DataFrame, name: str, order: list) -> DataFrame:
    """Number the rows of a small, already limited result in ``order``."""
    return df.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(name), *df.columns)


def metric_query(wh: Warehouse) -> DataFrame:
    """Flagship request: total spend by merchant, highest first, top ten."""
    req = MetricRequest(
        metrics=("total_spend",),
        group_by=("order__merchant_name",),
        order_by=(OrderBy("total_spend", "desc"),),
        limit=10,
    )
    return run_metric_query(wh, req)


def metric_query_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship request: total spend by merchant, highest first, top ten."""
    return metric_query(_wh(spark, tables_dir))


def metric_total_spend(wh: Warehouse) -> DataFrame:
    """Total spend over all order rows."""
    return run_metric_query(wh, MetricRequest(metrics=("total_spend",)))


def metric_total_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total spend over all order rows."""
    return metric_total_spend(_wh(spark, tables_dir))


def metric_order_count_top_merchants(wh: Warehouse) -> DataFrame:
    """Ten merchants with the most orders (ties by name, NULL name last)."""
    req = MetricRequest(
        metrics=("order_count",),
        group_by=("order__merchant_name",),
        order_by=(OrderBy("order_count", "desc"), OrderBy("order__merchant_name", "asc")),
        limit=10,
    )
    res = run_metric_query(wh, req).select(
        F.col("order__merchant_name").alias("merchant_name"), "order_count"
    )
    ranked = _numbered(res, "rank", [F.col("order_count").desc(), F.col("merchant_name").asc_nulls_last()])
    return ranked


def metric_order_count_top_merchants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten merchants with the most orders (ties by name, NULL name last)."""
    return metric_order_count_top_merchants(_wh(spark, tables_dir))


def metric_discount_ratio_by_city(wh: Warehouse) -> DataFrame:
    """Discount ratio per residence city."""
    req = MetricRequest(metrics=("discount_ratio",), group_by=("order__residence_city",))
    return run_metric_query(wh, req).withColumnRenamed("order__residence_city", "residence_city")


def metric_discount_ratio_by_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount ratio per residence city."""
    return metric_discount_ratio_by_city(_wh(spark, tables_dir))


def metric_total_spend_by_month(wh: Warehouse) -> DataFrame:
    """Total spend per calendar month of the order time."""
    req = MetricRequest(metrics=("total_spend",), group_by=("metric_time",), time_granularity="month")
    return run_metric_query(wh, req)


def metric_total_spend_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total spend per calendar month of the order time."""
    return metric_total_spend_by_month(_wh(spark, tables_dir))


def metric_order_count_filtered(wh: Warehouse) -> DataFrame:
    """Orders containing alcohol while living in Leipzig."""
    req = MetricRequest(
        metrics=("order_count",),
        filters=(
            Filter("order__residence_city", "=", "Leipzig"),
            Filter("order__contains_alcohol", "=", True),
        ),
    )
    return run_metric_query(wh, req)


def metric_order_count_filtered_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders containing alcohol while living in Leipzig."""
    return metric_order_count_filtered(_wh(spark, tables_dir))


def metric_item_spend_by_merchant(wh: Warehouse) -> DataFrame:
    """Item spend, count and quantity per merchant of the line's order."""
    req = MetricRequest(
        metrics=("item_total_spend", "item_count", "item_quantity"), group_by=("order__merchant_name",)
    )
    return run_metric_query(wh, req).withColumnRenamed("order__merchant_name", "merchant_name")


def metric_item_spend_by_merchant_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item spend, count and quantity per merchant of the line's order."""
    return metric_item_spend_by_merchant(_wh(spark, tables_dir))


def metric_spend_and_items_by_platform(wh: Warehouse) -> DataFrame:
    """An order metric and an item metric side by side per platform."""
    req = MetricRequest(metrics=("total_spend", "item_count"), group_by=("order__source_platform",))
    return run_metric_query(wh, req).withColumnRenamed(
        "order__source_platform", "source_platform"
    )


def metric_spend_and_items_by_platform_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An order metric and an item metric side by side per platform."""
    return metric_spend_and_items_by_platform(_wh(spark, tables_dir))


def metric_tip_by_career_compare(wh: Warehouse) -> DataFrame:
    """Tips as a student vs as an employee, in one pass over the order fact.

    Two filtered runs of ``tip_total`` are evaluated as conditional sums of a
    single aggregation instead of two scans.
    """
    f = wh.fct_orders
    stage = F.col("career_stage")
    return f.agg(
        F.sum(F.when(stage == "student ", F.col("tip_total_amount"))).alias("tip_student"),
        F.sum(F.when(stage == "Employee", F.col("tip_total_amount"))).alias("tip_employee"),
    )


def metric_tip_by_career_compare_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tips as a student vs as an employee, in one pass over the order fact.

    Two filtered runs of ``tip_total`` are evaluated as conditional sums of a
    single aggregation instead of two scans.
    """
    return metric_tip_by_career_compare(_wh(spark, tables_dir))


def metric_weekly_spend_berlin_by_platform(wh: Warehouse) -> DataFrame:
    """Weekly spend per platform while living in Berlin."""
    req = MetricRequest(
        metrics=("total_spend",),
        group_by=("metric_time", "order__source_platform"),
        time_granularity="week",
        filters=(Filter("order__residence_city", "=", "Berlin"),),
    )
    return run_metric_query(wh, req).withColumnRenamed(
        "order__source_platform", "source_platform"
    )


def metric_weekly_spend_berlin_by_platform_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly spend per platform while living in Berlin."""
    return metric_weekly_spend_berlin_by_platform(_wh(spark, tables_dir))


def metric_aov_by_platform(wh: Warehouse) -> DataFrame:
    """Average order value per platform, highest first."""
    req = MetricRequest(
        metrics=("average_order_value",),
        group_by=("order__source_platform",),
        order_by=(OrderBy("average_order_value", "desc"), OrderBy("order__source_platform", "asc")),
    )
    res = run_metric_query(wh, req).select(
        F.col("order__source_platform").alias("source_platform"), "average_order_value"
    )
    # The result has one row per platform, with no limit: number it without
    # moving all rows into one task.
    ordered = with_position(
        res, [F.col("average_order_value").desc_nulls_last(), F.col("source_platform").asc_nulls_last()], "position"
    )
    return ordered.select(F.col("position").cast("int"), "source_platform", "average_order_value")


def metric_aov_by_platform_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average order value per platform, highest first."""
    return metric_aov_by_platform(_wh(spark, tables_dir))


def metric_fees_by_quarter_excluding_platform(wh: Warehouse) -> DataFrame:
    """Fee totals per quarter without one platform."""
    req = MetricRequest(
        metrics=("fees_total",),
        group_by=("metric_time",),
        time_granularity="quarter",
        filters=(Filter("order__source_platform", "!=", "Lieferfix"),),
    )
    return run_metric_query(wh, req)


def metric_fees_by_quarter_excluding_platform_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fee totals per quarter without one platform."""
    return metric_fees_by_quarter_excluding_platform(_wh(spark, tables_dir))


def metric_merchant_summary_by_platform(wh: Warehouse) -> DataFrame:
    """Merchant count, lifetime spend, total orders and average per platform."""
    req = MetricRequest(
        metrics=(
            "merchant_count",
            "merchant_lifetime_spend",
            "merchant_total_orders",
            "merchant_average_order_value",
        ),
        group_by=("merchant__source_platform",),
    )
    return run_metric_query(wh, req).withColumnRenamed(
        "merchant__source_platform", "source_platform"
    )


def metric_merchant_summary_by_platform_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant count, lifetime spend, total orders and average per platform."""
    return metric_merchant_summary_by_platform(_wh(spark, tables_dir))
