"""Fixture jobs: export the raw table, anonymise it, and rebuild raw tables from a fixture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.operators import fixtures
from invoicelake.sources.state import TableStore
from invoicelake.sources.tables import new_run_dir, read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_extractions")


def export_fixture(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Write the ordered JSON-lines fixture of ``raw`` to ``path``; return its line index."""
    lines = fixtures.export_lines(raw)
    fixtures.write_ordered_lines(lines, path)
    return lines.select("line_no", "document_id", "loaded_at")


def export_raw_fixture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the raw table as one ordered JSON-lines file; return (line_no, document_id, loaded_at)."""
    return export_fixture(spark, _raw(spark, tables_dir), new_run_dir(spark, "fixture") + "/raw_fixture")


def anonymize_record_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered demo identifiers for every raw record."""
    return fixtures.anonymized_ids(_raw(spark, tables_dir)).drop("record_number", "raw_json")


def anonymize_raw_fixture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anonymised raw records (ids, paths, hashes and payload values), written as a fixture."""
    records = fixtures.anonymized_records(_raw(spark, tables_dir))
    out = new_run_dir(spark, "anonymized") + "/demo_fixture"
    lines = records.select(
        F.col("record_number").alias("line_no"),
        F.to_json(F.struct(*[c for c in records.columns if c != "record_number"]),
                  {"ignoreNullFields": "false"}).alias("line"),
    )
    fixtures.write_ordered_lines(lines, out)
    return records


def rebuild_raw_tables(spark: SparkSession, fixture_path: str, store: TableStore) -> None:
    """Replace raw table, registry and log in ``store`` by the records of a fixture file."""
    raw = fixtures.raw_from_fixture(spark.read.text(fixture_path))
    store.commit(replace={
        "raw_extractions": raw,
        "file_registry": fixtures.registry_from_raw(raw),
        "ingestion_log": fixtures.log_from_raw(raw),
    })


def rebuild_demo_raw_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the raw table to a fixture and rebuild the raw tables from it."""
    root = new_run_dir(spark, "rebuild")
    export_fixture(spark, _raw(spark, tables_dir), f"{root}/fixture")
    store = TableStore(spark, f"{root}/warehouse")
    rebuild_raw_tables(spark, f"{root}/fixture", store)
    return store.read("raw_extractions")
