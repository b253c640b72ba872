"""Runnable warehouse jobs: each takes a session and the folder holding the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.operators.conform import CLASSIFY_COLUMNS
from invoicelake.plans.warehouse import Warehouse


def stage_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed component rows of every raw document."""
    return Warehouse.from_tables(spark, tables_dir).stage_components


def stage_tax_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed tax-breakdown rows of every raw document."""
    return Warehouse.from_tables(spark, tables_dir).stage_tax_breakdown


def stage_entities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed entity rows of every raw document."""
    return Warehouse.from_tables(spark, tables_dir).stage_entities


def stage_detected_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed detected-field rows of every raw document."""
    return Warehouse.from_tables(spark, tables_dir).stage_detected_fields


def stage_dq_issues_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Self-reported data-quality issues, one row per issue string."""
    return Warehouse.from_tables(spark, tables_dir).stage_dq_issues


def stage_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed document rows (56 payload fields) of every raw document."""
    return Warehouse.from_tables(spark, tables_dir).stage_documents


def consolidate_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents merged into one row per order key."""
    return Warehouse.from_tables(spark, tables_dir).consolidated_orders


def classify_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business group and line/fee flags per component."""
    return Warehouse.from_tables(spark, tables_dir).classified_components.select(*CLASSIFY_COLUMNS)


def fct_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order fact with residence and career context."""
    return Warehouse.from_tables(spark, tables_dir).fct_orders


def fct_order_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item-level fact joined to its orders."""
    return Warehouse.from_tables(spark, tables_dir).fct_order_lines


def fct_order_fees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fee fact."""
    return Warehouse.from_tables(spark, tables_dir).fct_order_fees


def dim_merchants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merchant dimension rolled up from the order fact."""
    return Warehouse.from_tables(spark, tables_dir).dim_merchants


def dim_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly date spine."""
    return Warehouse.from_tables(spark, tables_dir).dim_date()


def city_alcohol_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-fact rows per residence city and alcohol flag (NULL is a value of each)."""
    f = Warehouse.from_tables(spark, tables_dir).fct_orders
    return f.groupBy("residence_city", "contains_alcohol").agg(F.count(F.lit(1)).alias("order_rows"))
