"""Jobs around written marts: standing reports served from them, and their refresh after a new drop."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.jobs import metric_jobs
from invoicelake.jobs.ingest_jobs import execute_ingestion, run_stamp, seed_store
from invoicelake.jobs.quality_jobs import quality_report
from invoicelake.operators import quality
from invoicelake.operators.logged_answers import answer_logged_plans
from invoicelake.operators.semantic_objects import metric_catalog
from invoicelake.plans.build import build_warehouse
from invoicelake.plans.refresh import MARTS, mart_rows, refresh_marts
from invoicelake.plans.warehouse import Warehouse
from invoicelake.sources.landing import read_landing_table
from invoicelake.sources.state import TableStore
from invoicelake.sources.tables import new_run_dir, read_table, work_root

STANDING_REPORTS: list[Callable[[Warehouse], DataFrame]] = [
    metric_jobs.metric_total_spend,
    metric_jobs.metric_order_count_top_merchants,
    metric_jobs.metric_discount_ratio_by_city,
    metric_jobs.metric_total_spend_by_month,
    metric_jobs.metric_order_count_filtered,
    metric_jobs.metric_item_spend_by_merchant,
    metric_jobs.metric_spend_and_items_by_platform,
    metric_jobs.metric_tip_by_career_compare,
    metric_jobs.metric_weekly_spend_berlin_by_platform,
    metric_jobs.metric_aov_by_platform,
    metric_jobs.metric_fees_by_quarter_excluding_platform,
    metric_jobs.metric_merchant_summary_by_platform,
]


def _measures(name: str, report: DataFrame) -> DataFrame:
    """A report as one row per result row and numeric column."""
    kinds = dict(report.dtypes)
    periods = [c for c, kind in kinds.items() if kind.startswith(("timestamp", "date"))]
    texts = [c for c, kind in kinds.items() if kind == "string"]
    numbers = [c for c in kinds if c not in periods and c not in texts]
    values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers])
    return report.select(
        F.lit(name).alias("report"),
        (F.col(periods[0]) if periods else F.lit(None)).cast("timestamp_ntz").alias("period"),
        (F.col(texts[0]) if texts else F.lit(None)).cast("string").alias("category"),
        F.explode(values).alias("m"),
    ).select("report", "period", "category", "m.*")


def served_reports(wh: Warehouse) -> DataFrame:
    """All standing reports in one table: report, period, category, measure, value."""
    return reduce(DataFrame.unionByName, [_measures(report.__name__, report(wh)) for report in STANDING_REPORTS])


def _built_store(spark: SparkSession, tables_dir: str, label: str) -> tuple[TableStore, DataFrame, DataFrame]:
    store = seed_store(spark, tables_dir, new_run_dir(spark, label))
    intervals = read_table(spark, tables_dir, "residences"), read_table(spark, tables_dir, "career_stages")
    build_warehouse(store, *intervals, F.localtimestamp())
    return store, *intervals


def metric_query_served_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the marts with the full build, then answer every standing report from the written tables."""
    return served_reports(Warehouse.from_store(*_built_store(spark, tables_dir, "served")))


def refresh_warehouse(store: TableStore, files: DataFrame, residences: DataFrame, career_stages: DataFrame) -> DataFrame:
    """Ingest a drop into a built store and update its marts; one row per mart with its rows before and after.

    The freshness and test reports are written to the store; tests of staging
    relations cover the documents that this run read.
    """
    before = mart_rows(store)
    run_id, stamp = run_stamp(files, store.read("raw_extractions"), store.read("file_registry"))
    execute_ingestion(store.spark, store, files, run_id, stamp)
    store.write("freshness_report", quality.source_freshness(store.read("raw_extractions"), F.localtimestamp()))
    updated = refresh_marts(store, residences, career_stages)
    if updated is not None:
        store.write("quality_report", quality_report(updated, store.read("file_registry")))
    after = mart_rows(store)
    loaded = {m: store.read(t).filter(F.col("latest_loaded_at") == F.lit(stamp)).count() for m, t in MARTS.items()}
    return store.spark.createDataFrame(
        [(m, before[m], after[m], loaded[m]) for m in MARTS],
        "mart string, rows_before bigint, rows_after bigint, rows_loaded bigint",
    )


def refresh_warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the marts over the present raw table, then load the landing drop and refresh them."""
    store, *intervals = _built_store(spark, tables_dir, "refresh")
    return refresh_warehouse(store, read_landing_table(spark, tables_dir), *intervals)


def answer_logged_plans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every valid logged metric-query plan from marts that are written once."""
    work_root(spark)
    wh = Warehouse.from_tables(spark, tables_dir)
    for relation in ("fct_orders", "fct_order_lines", "dim_merchants"):
        wh.use(relation, getattr(wh, relation).checkpoint())
    catalog = metric_catalog(read_table(spark, tables_dir, "semantic_objects"))
    return answer_logged_plans(read_table(spark, tables_dir, "agent_traces"), catalog, wh)
