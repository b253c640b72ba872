"""Raw fixtures: ordered export, exact round trip through rebuild, numbered demo ids."""

from __future__ import annotations

import glob
import hashlib
import json

import pytest

from invoicelake.jobs import fixture_jobs
from invoicelake.sources.state import TableStore
from invoicelake.sources.tables import read_table


def _iso(ts):
    return None if ts is None else ts.isoformat()


def _order(r):
    # NULL load times sort first, as in an ascending Spark sort.
    return (r["loaded_at"] is not None, r["loaded_at"] or 0, r["document_id"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_export_and_rebuild_round_trip(spark, data_root, folder, scratch_dir):
    tables = f"{data_root}/{folder}"
    raw = read_table(spark, tables, "raw_extractions")
    rows = sorted((r.asDict() for r in raw.collect()), key=_order)
    index = fixture_jobs.export_fixture(spark, raw, f"{scratch_dir}/fixture").collect()
    assert [(r.line_no, r.document_id, r.loaded_at) for r in sorted(index)] == [
        (i + 1, r["document_id"], _iso(r["loaded_at"])) for i, r in enumerate(rows)
    ]
    files = glob.glob(f"{scratch_dir}/fixture/part-*")
    assert len(files) == 1
    lines = [json.loads(x) for x in open(files[0], encoding="utf-8") if x.strip()]
    assert [x["document_id"] for x in lines] == [r["document_id"] for r in rows]

    store = TableStore(spark, f"{scratch_dir}/wh")
    fixture_jobs.rebuild_raw_tables(spark, f"{scratch_dir}/fixture", store)
    rebuilt = {r.document_id: r.asDict() for r in store.read("raw_extractions").collect()}
    assert len(rebuilt) == len(rows)
    for r in rows:
        got = rebuilt[r["document_id"]]
        for c in ["run_id", "pdf_hash", "json_hash", "pdf_file_name", "pdf_path", "extraction_file_name",
                  "extraction_file_path", "loaded_at"]:
            assert got[c] == r[c], c
        if r["raw_json"] is None:
            assert got["raw_json"] == "{}"
        else:
            try:
                want = json.loads(r["raw_json"])
            except ValueError:
                want = {"raw_text": r["raw_json"]}
            assert json.loads(got["raw_json"]) == want
    assert store.read("file_registry").count() == raw.select("pdf_hash").distinct().count()
    assert store.read("ingestion_log").count() == len(rows)


def test_anonymized_ids(spark, sf001):
    raw = sorted((r.asDict() for r in read_table(spark, sf001, "raw_extractions").collect()),
                 key=_order)
    got = {r.old_document_id: r for r in fixture_jobs.anonymize_record_ids_job(spark, sf001).collect()}
    for i, r in enumerate(raw):
        g = got[r["document_id"]]
        assert g.document_id == f"demo_document_{i + 1:04d}"
        assert g.pdf_hash == "demo_pdf_hash_" + hashlib.sha256(r["pdf_hash"].encode()).hexdigest()[:16]
        assert g.extraction_file_path == f"data/demo/extractions/demo_document_{i + 1:04d}.json"
