"""Incremental facts (law: equal to a full build except vanished keys) and the SCD2 snapshot."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections import Counter

import pytest

from invoicelake.jobs import state_jobs
from invoicelake.operators.staging import RAW_COLUMNS
from invoicelake.sources.tables import read_table
from tests.oracle import _norm


def _rows(df):
    return Counter(tuple(_norm(v, 6) for v in r) for r in df.collect())


def _simulate_scd2(captures, checked):
    snap = {}
    out = []
    for ts in sorted({c["captured_at"] for c in captures}):
        seen = {}
        for c in captures:
            if c["captured_at"] == ts:
                seen[c["address_id"]] = tuple(c[k] for k in checked)
        for addr, vals in seen.items():
            cur = snap.get(addr)
            if cur is None or cur["vals"] != vals:
                if cur is not None:
                    cur["to"] = ts
                cur = {"addr": addr, "vals": vals, "from": ts, "to": None}
                snap[addr] = cur
                out.append(cur)
    return Counter((v["addr"], v["vals"], v["from"], v["to"]) for v in out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshot_matches_sequential_runs(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    captures = [r.asDict() for r in read_table(spark, tables, "residence_captures").collect()]
    want = _simulate_scd2(captures, state_jobs.RESIDENCE_CHECKED)
    got_df = state_jobs.snapshot_residences_scd2_job(spark, tables)
    got = Counter(
        (r.address_id, tuple(r[k] for k in state_jobs.RESIDENCE_CHECKED), r.dbt_valid_from, r.dbt_valid_to)
        for r in got_df.collect()
    )
    assert got == want
    assert got_df.select("dbt_scd_id").distinct().count() == got_df.count()


def test_snapshot_rerun_adds_nothing(spark, sf001, scratch_dir):
    from invoicelake.operators.snapshot import update_snapshot
    from invoicelake.sources.state import TableStore

    store = TableStore(spark, scratch_dir)
    caps = read_table(spark, sf001, "residence_captures")
    first = caps.filter(caps.captured_at <= caps.agg({"captured_at": "min"}).first()[0])
    assert update_snapshot(store, "s", first, "address_id", state_jobs.RESIDENCE_CHECKED)
    assert update_snapshot(store, "s", caps, "address_id", state_jobs.RESIDENCE_CHECKED)
    n = store.read("s").count()
    assert not update_snapshot(store, "s", caps, "address_id", state_jobs.RESIDENCE_CHECKED)
    assert store.read("s").count() == n
    # Two steps give the same history as one.
    one = TableStore(spark, scratch_dir + "/one")
    update_snapshot(one, "s", caps, "address_id", state_jobs.RESIDENCE_CHECKED)
    cols = ["address_id", "dbt_valid_from", "dbt_valid_to", "city", "is_verified"]
    assert sorted(map(tuple, one.read("s").select(cols).collect())) == sorted(
        map(tuple, store.read("s").select(cols).collect()))


def test_build_counts_match_relations(spark, sf001):
    from invoicelake.jobs import warehouse_jobs as W

    counts = {r.relation: r.row_count for r in state_jobs.build_warehouse_job(spark, sf001).collect()}
    jobs = {
        "stage_documents": W.stage_documents_job, "stage_components": W.stage_components_job,
        "stage_tax_breakdown": W.stage_tax_breakdown_job, "stage_entities": W.stage_entities_job,
        "stage_detected_fields": W.stage_detected_fields_job, "stage_dq_issues": W.stage_dq_issues_job,
        "consolidate_orders": W.consolidate_orders_job, "classify_components": W.classify_components_job,
        "build_fct_orders": W.fct_orders_job, "build_fct_order_lines": W.fct_order_lines_job,
        "build_fct_order_fees": W.fct_order_fees_job, "build_dim_merchants": W.dim_merchants_job,
        "build_dim_date": W.dim_date_job,
    }
    assert counts == {name: job(spark, sf001).count() for name, job in jobs.items()}


def test_upsert_replaces_all_rows_of_its_keys(spark, scratch_dir):
    from invoicelake.sources import state

    store = state.TableStore(spark, scratch_dir)
    schema = "v string, k int"
    store.write("t", spark.createDataFrame([("a", 1), ("b", 2), ("b", 2), ("n", None)], schema))
    store.commit(upsert={"t": (spark.createDataFrame([("c", 2), ("d", 2), ("e", 3), ("m", None)], schema), "k")})
    store.commit(upsert={"t": (spark.createDataFrame([("f", 3)], schema), "k")})
    rows = Counter({("a", 1): 1, ("c", 2): 1, ("d", 2): 1, ("f", 3): 1, ("n", None): 1, ("m", None): 1})
    assert Counter(map(tuple, store.read("t").collect())) == rows
    for i in range(state.MERGE_AFTER):
        store.commit(upsert={"t": (spark.createDataFrame([(f"g{i}", 1)], schema), "k")})
    rows[("a", 1)] = 0
    rows[(f"g{state.MERGE_AFTER - 1}", 1)] = 1
    assert Counter(map(tuple, store.read("t").collect())) == +rows
    assert len(store._versions("t")) < state.MERGE_AFTER


def test_staged_rows_are_merged_without_the_text_they_come_from(spark, scratch_dir):
    from pyspark.sql import functions as F

    from invoicelake.sources.state import TableStore

    store = TableStore(spark, scratch_dir)
    schema = "k string, words string"
    store.write("t", spark.createDataFrame([("a", "x y"), ("b", "z"), (None, "n"), ("c", "v"), ("c", "v")], schema))
    store.commit(upsert={"t": (spark.createDataFrame([("a", None), ("d", "u"), ("d", "u"), (None, "m")], schema), "k")})
    df = store.read("t", lambda t: t.select("k", F.explode(F.split("words", " ")).alias("word")))
    # The new row of a has no words, and its old ones are gone all the same.
    assert Counter(map(tuple, df.collect())) == Counter(
        [("b", "z"), (None, "n"), ("c", "v"), ("c", "v"), ("d", "u"), ("d", "u"), (None, "m")])
    warehouse = TableStore(spark, scratch_dir + "/raw")
    row = spark.createDataFrame([("p",)], "pdf_hash string").selectExpr(
        "pdf_hash", "timestamp_ntz'2024-01-01' as loaded_at", "'{}' as raw_json",
        *(f"'' as {c}" for c in RAW_COLUMNS if c not in ("pdf_hash", "loaded_at")))
    warehouse.write("raw_extractions", row)
    warehouse.commit(upsert={"raw_extractions": (row, "pdf_hash")})
    homes = spark.createDataFrame([], "address_id string, city string, postcode string, valid_from date, valid_to date")
    homes.write.parquet(scratch_dir + "/residences.parquet")
    homes.write.parquet(scratch_dir + "/career_stages.parquet")
    wh = state_jobs._warehouse(spark, scratch_dir, warehouse)
    for relation in (wh.stage_documents, wh.stage_components):
        plan = relation._jdf.queryExecution().optimizedPlan().toString()
        above = plan[:plan.index("Union")]
        assert "Join" in above and "parse" not in above.lower()
