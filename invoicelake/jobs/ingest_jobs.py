"""Ingestion jobs: load a drop of extraction files into the raw table and registry.

The stateful run (:func:`execute_ingestion`) works on a :class:`TableStore`
holding ``raw_extractions``, ``file_registry`` and the append-only
``ingestion_log``; the other jobs expose the outputs of one planned run over
the given tables without writing.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.functions.canonical_json import parse_extraction
from invoicelake.functions.text import strip_code_fence
from invoicelake.operators import ingest
from invoicelake.sources.landing import read_landing_table
from invoicelake.sources.state import TableStore
from invoicelake.sources.tables import bound_arrow_batches, new_run_dir, read_table, spread


def run_stamp(files: DataFrame, raw: DataFrame, registry: DataFrame) -> tuple[str, datetime]:
    """Run id and time of a run over a drop: the newest file's time, kept after every earlier load."""
    rows = (
        files.agg(F.max("modified_at").alias("t")).withColumn("source", F.lit("files"))
        .unionByName(raw.agg(F.max("loaded_at").alias("t")).withColumn("source", F.lit("loads")))
        .unionByName(registry.agg(F.max("last_loaded_at").alias("t")).withColumn("source", F.lit("loads")))
        .collect()
    )
    newest_file = max((r["t"] for r in rows if r["source"] == "files" and r["t"] is not None), default=None)
    newest_load = max((r["t"] for r in rows if r["source"] == "loads" and r["t"] is not None), default=None)
    candidates = [t for t in (newest_file, newest_load and newest_load + timedelta(seconds=1)) if t]
    ts = max(candidates) if candidates else datetime(1970, 1, 1)
    return f"run_{ts:%Y%m%dT%H%M%S}", ts


def _inputs(spark: SparkSession, tables_dir: str):
    files = spread(read_landing_table(spark, tables_dir), "file_path")
    registry = read_table(spark, tables_dir, "file_registry")
    raw = read_table(spark, tables_dir, "raw_extractions")
    return files, registry, raw


def planned_run(spark: SparkSession, tables_dir: str) -> tuple[ingest.IngestionPlan, str, DataFrame]:
    """One planned run that leaves all tables as they are.  The parsed files are
    saved in the shared work area, so the parse helper runs once per file even
    though several branches of the plan read its result."""
    files, registry, raw = _inputs(spark, tables_dir)
    run_id, ts = run_stamp(files, raw, registry)
    parsed = ingest.save_parsed(files, new_run_dir(spark, "parsed-files"))
    classified = ingest.classify(parsed.drop("content"), registry)
    plan = ingest.plan_ingestion(parsed, registry, raw, run_id, F.lit(ts), classified=classified)
    return plan, run_id, files


def execute_ingestion(
    spark: SparkSession,
    store: TableStore,
    files: DataFrame,
    run_id: str,
    run_ts: datetime,
    order: tuple[str, ...] = ("file_path",),
) -> ingest.IngestionPlan:
    """Run one ingestion against the store and commit its results atomically.

    The parsed files and their classification are written once to the run's
    folder (cutting the lineage, so the parse is not repeated per output); raw
    table, registry and the run's log part are committed together.  Failed
    files are written to the dead-letter folder; summary and validation
    report to the reports folder as JSON.
    """
    registry = store.read("file_registry")
    raw = store.read("raw_extractions")
    history = store.read_appended("ingestion_log")
    loaded = None
    if history is not None:
        loaded = history.filter(F.col("ingestion_status") != ingest.FAILED).select(
            F.col("extraction_file_path").alias("file_path"), "json_hash"
        )
    scratch = f"{store.root}/_runs/{run_id}"
    parsed = ingest.save_parsed(files, f"{scratch}/parsed")
    ingest.classify(parsed.drop("content"), registry, loaded, order).write.mode("overwrite").parquet(f"{scratch}/classified")
    classified = spark.read.parquet(f"{scratch}/classified")
    plan = ingest.plan_ingestion(parsed, registry, raw, run_id, F.lit(run_ts), classified=classified, order=order)
    plan.dead_letter.write.mode("overwrite").parquet(f"{store.root}/dead_letter/{run_id}")
    store.commit(
        upsert={"raw_extractions": (plan.new_raw, "pdf_hash"), "file_registry": (plan.updated_registry, "pdf_hash")},
        append={"ingestion_log": plan.log},
    )
    committed_raw = store.read("raw_extractions")
    log = store.read_appended("ingestion_log").filter(F.col("run_id") == run_id)
    ingest.run_summary(log).coalesce(1).write.mode("overwrite").json(f"{store.root}/reports/{run_id}/summary")
    ingest.validation_report(run_id, files, log, committed_raw).coalesce(1).write.mode("overwrite").json(
        f"{store.root}/reports/{run_id}/validation"
    )
    return plan


def seed_store(spark: SparkSession, tables_dir: str, root: str) -> TableStore:
    """A store whose committed state is the given raw table and registry."""
    store = TableStore(spark, root)
    store.commit(replace={
        "raw_extractions": read_table(spark, tables_dir, "raw_extractions").select(*ingest.RAW_COLUMNS),
        "file_registry": read_table(spark, tables_dir, "file_registry").select(*ingest.REGISTRY_COLUMNS),
    })
    return store


def ingest_extraction_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run one ingestion of the landing drop against a copy of the current state; return its log."""
    files, registry, raw = _inputs(spark, tables_dir)
    run_id, ts = run_stamp(files, raw, registry)
    store = seed_store(spark, tables_dir, new_run_dir(spark, "ingest"))
    execute_ingestion(spark, store, files, run_id, ts)
    return store.read_appended("ingestion_log").filter(F.col("run_id") == run_id).select(*ingest.LOG_COLUMNS)


def ingest_raw_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table after one run over the landing drop."""
    return planned_run(spark, tables_dir)[0].raw


def ingest_registry_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file registry after one run over the landing drop."""
    return planned_run(spark, tables_dir)[0].registry


def ingest_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows of one planned run (no writes)."""
    return planned_run(spark, tables_dir)[0].log.select(*ingest.LOG_COLUMNS)


def ingest_run_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files per status of one run."""
    return ingest.run_summary(planned_run(spark, tables_dir)[0].log)


def ingest_validation_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation report of one run."""
    plan, run_id, files = planned_run(spark, tables_dir)
    return ingest.validation_report(run_id, files, plan.log, plan.raw)


def ingest_dead_letter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files that cannot be loaded, with the reason."""
    files = spread(read_landing_table(spark, tables_dir), "file_path")
    parsed = ingest.parse_files(files)
    return parsed.filter(F.col("fail_reason").isNotNull()).select(
        "file_path", "file_name", F.col("fail_reason").alias("reason"), "content"
    )


def canonical_json_hash_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout- and key-order-independent content hash of every landing file."""
    bound_arrow_batches(spark)
    files = spread(read_landing_table(spark, tables_dir), "file_path")
    return files.select("file_path", parse_extraction(F.col("content")).getField("json_hash").alias("json_hash"))


def strip_code_fences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing content with a wrapping code fence removed, and whether it is a JSON object."""
    files = read_landing_table(spark, tables_dir)
    clean = files.select("file_path", strip_code_fence(F.col("content")).alias("clean_text"))
    return clean.withColumn(
        "is_json", F.try_parse_json("clean_text").isNotNull() & F.col("clean_text").startswith("{")
    )
