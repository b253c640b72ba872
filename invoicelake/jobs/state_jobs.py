"""Stateful jobs: incremental facts after an ingestion run, and the residence snapshot.

Each registered job works in a fresh folder below the shared work area:
it seeds the state from the given tables, performs the stateful steps and
returns the committed result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from invoicelake.jobs.ingest_jobs import execute_ingestion, run_stamp, seed_store
from invoicelake.operators import incremental, marts
from invoicelake.operators.snapshot import update_snapshot
from invoicelake.operators.staging import stage_components, stage_documents
from invoicelake.plans.warehouse import Warehouse
from invoicelake.sources.landing import read_landing_table
from invoicelake.sources.state import TableStore
from invoicelake.sources.tables import new_run_dir, read_table

RESIDENCE_CHECKED = [
    "source_address_id_hash", "label_type", "is_verified", "city", "country", "postcode", "location_type",
    "address_version", "valid_from", "valid_to",
]

_FACTS = {
    "fct_orders": ("order_key", lambda wh: wh.fct_orders, incremental.orders_delta),
    "fct_order_lines": ("order_line_key", lambda wh: wh.fct_order_lines, incremental.order_lines_delta),
    "fct_order_fees": ("order_fee_key", lambda wh: wh.fct_order_fees, incremental.order_fees_delta),
}


def _warehouse(spark: SparkSession, tables_dir: str, store: TableStore) -> Warehouse:
    wh = Warehouse(
        store.read("raw_extractions"),
        read_table(spark, tables_dir, "residences"),
        read_table(spark, tables_dir, "career_stages"),
    )
    for relation, staged in (("stage_documents", stage_documents), ("stage_components", stage_components)):
        wh.use(relation, store.read("raw_extractions", staged))
    return wh


def update_fact(store: TableStore, wh: Warehouse, fact: str) -> bool:
    key, full, delta = _FACTS[fact]
    return incremental.run_incremental(store, fact, lambda: full(wh), lambda mark: delta(wh, mark), key)


def incremental_after_ingestion(spark: SparkSession, tables_dir: str, fact: str) -> DataFrame:
    """Build ``fact`` over the current raw table, ingest the landing drop, update incrementally."""
    store = seed_store(spark, tables_dir, new_run_dir(spark, f"incremental-{fact}"))
    update_fact(store, _warehouse(spark, tables_dir, store), fact)
    files = read_landing_table(spark, tables_dir)
    run_id, ts = run_stamp(files, store.read("raw_extractions"), store.read("file_registry"))
    execute_ingestion(spark, store, files, run_id, ts)
    update_fact(store, _warehouse(spark, tables_dir, store), fact)
    return store.read(fact)


def incremental_fct_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order fact after one ingestion run, updated by delete+insert of affected orders."""
    return incremental_after_ingestion(spark, tables_dir, "fct_orders").select(*marts.FCT_ORDERS_COLUMNS)


def incremental_fct_order_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item fact after one ingestion run, updated by delete+insert on the line key."""
    return incremental_after_ingestion(spark, tables_dir, "fct_order_lines").select(*marts.FCT_ORDER_LINES_COLUMNS)


def incremental_fct_order_fees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fee fact after one ingestion run, updated by delete+insert on the fee key."""
    return incremental_after_ingestion(spark, tables_dir, "fct_order_fees").select(*marts.FCT_ORDER_FEES_COLUMNS)


def snapshot_residences_scd2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of the residence list over all captures."""
    store = TableStore(spark, new_run_dir(spark, "snapshot"))
    captures = read_table(spark, tables_dir, "residence_captures")
    update_snapshot(store, "residences_snapshot", captures, "address_id", RESIDENCE_CHECKED)
    out = store.read("residences_snapshot")
    return out.select(
        "address_id", *RESIDENCE_CHECKED, "dbt_scd_id", "dbt_updated_at", "dbt_valid_from", "dbt_valid_to"
    )


def build_warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole model build over the raw table; one row count per relation."""
    from pyspark.sql import functions as F

    from invoicelake.plans.build import build_warehouse

    store = seed_store(spark, tables_dir, new_run_dir(spark, "build"))
    result = build_warehouse(
        store,
        read_table(spark, tables_dir, "residences"),
        read_table(spark, tables_dir, "career_stages"),
        F.localtimestamp(),
    )
    return result.counts
