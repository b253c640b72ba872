"""Idempotent ingestion of extraction files into the raw table and the file registry.

One run is one set-based plan instead of a per-file loop:

1. parse every landing file once (canonical hash + metadata, see
   :mod:`invoicelake.functions.canonical_json`); files that are not a JSON
   object or lack a non-empty ``_pipeline_metadata.pdf_hash`` fail and go
   to the dead-letter output, the rest of the run continues.  The result is
   saved, and the steps below work without the contents: only the files that
   end up in the raw table fetch theirs again;
2. classify each valid file against the hash current *before it*: that is
   the hash of the previous valid file of the same pdf hash in this run
   (files are taken in path order, so a second copy sees the first), else
   the registry's current hash.  The previous file is found with a
   range-partitioned lag, so a pdf hash with very many files is split over
   tasks;
3. the last inserting/replacing file per pdf hash (``max_by`` over the path,
   map-side combined) replaces the raw row and updates the registry; old
   rows of untouched hashes are kept (anti/outer joins on the pdf hash).

Statuses: ``inserted_new_document`` (hash unknown), ``skipped_unchanged``
(same hash), ``replaced_changed_extraction`` (different hash), ``failed``.
Re-running a run over its own output logs only skipped and failed files
and changes neither table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoicelake.functions.canonical_json import parse_extraction
from invoicelake.functions.ordering import lag_within_key
from invoicelake.sources.tables import bound_arrow_batches, new_run_dir

INSERTED = "inserted_new_document"
SKIPPED = "skipped_unchanged"
REPLACED = "replaced_changed_extraction"
FAILED = "failed"

RAW_COLUMNS = [
    "document_id", "run_id", "pdf_hash", "json_hash", "pdf_file_name", "pdf_path",
    "extraction_file_name", "extraction_file_path", "loaded_at", "raw_json",
]
REGISTRY_COLUMNS = [
    "pdf_hash", "current_json_hash", "pdf_file_name", "pdf_path", "extraction_file_name",
    "extraction_file_path", "model_name", "prompt_path", "first_seen_at", "last_loaded_at", "load_count",
]
LOG_COLUMNS = [
    "extraction_file_name", "run_id", "pdf_hash", "json_hash", "pdf_file_name", "ingestion_status",
    "error_message", "loaded_at",
]
# The stored log also keeps ``extraction_file_path``, which identifies a file
# across runs.


@dataclass
class IngestionPlan:
    """Lazy outputs of one ingestion run."""

    files: DataFrame  # parsed and classified files (internal columns)
    log: DataFrame
    raw: DataFrame
    registry: DataFrame
    dead_letter: DataFrame
    new_raw: DataFrame  # rows that replace those of their pdf hash in the raw table
    updated_registry: DataFrame  # likewise in the registry


def parse_files(files: DataFrame) -> DataFrame:
    """Landing files with their parse result and failure reason (NULL when loadable)."""
    bound_arrow_batches(files.sparkSession)
    carried = [c for c in ("modified_at",) if c in files.columns]
    parsed = files.select(
        "file_path", "file_name", *carried, "content", parse_extraction(F.col("content")).alias("p")
    )
    reason = (
        F.when(~F.col("is_object"), F.lit("invalid_json"))
        .when(F.col("pdf_hash").isNull() | (F.col("pdf_hash") == ""), F.lit("missing_pdf_hash"))
    )
    return parsed.select("file_path", "file_name", *carried, "content", "p.*").withColumn("fail_reason", reason)


def save_parsed(files: DataFrame, path: str) -> DataFrame:
    """:func:`parse_files`, written once to ``path``; ``file_row`` numbers the files."""
    parse_files(files).withColumn("file_row", F.monotonically_increasing_id()).write.mode("overwrite").parquet(path)
    return files.sparkSession.read.parquet(path)


def classify(
    parsed: DataFrame,
    registry: DataFrame,
    already_loaded: DataFrame | None = None,
    order: tuple[str, ...] = ("file_path",),
) -> DataFrame:
    """Add ``previous_hash`` (hash current before the file) and ``ingestion_status``.

    ``already_loaded`` holds (file_path, json_hash) pairs that committed runs
    have processed; such files are logged as skipped and take no part in the
    ordering, so re-running a finished run changes nothing.  ``order`` gives
    the order files are taken in (path order for a drop, arrival order for a
    stream).
    """
    valid = parsed.filter(F.col("fail_reason").isNull())
    failed = parsed.filter(F.col("fail_reason").isNotNull())
    repeated = None
    if already_loaded is not None:
        seen = already_loaded.select("file_path", "json_hash").distinct()
        repeated = valid.join(seen, ["file_path", "json_hash"], "left_semi").withColumns(
            {"previous_hash": F.col("json_hash"), "ingestion_status": F.lit(SKIPPED)}
        )
        valid = valid.join(seen, ["file_path", "json_hash"], "left_anti")
    lagged = lag_within_key(valid, ["pdf_hash"], list(order), "json_hash", "_run_previous")
    reg = registry.select("pdf_hash", F.col("current_json_hash").alias("_registry_hash"))
    with_reg = lagged.join(reg, "pdf_hash", "left")
    previous = F.coalesce(F.col("_run_previous"), F.col("_registry_hash"))
    status = (
        F.when(previous.isNull(), F.lit(INSERTED))
        .when(previous == F.col("json_hash"), F.lit(SKIPPED))
        .otherwise(F.lit(REPLACED))
    )
    classified = with_reg.withColumns({"previous_hash": previous, "ingestion_status": status}).drop(
        "_run_previous", "_registry_hash"
    )
    failed = failed.withColumns(
        {"previous_hash": F.lit(None).cast("string"), "ingestion_status": F.lit(FAILED)}
    )
    out = classified.unionByName(failed)
    return out if repeated is None else out.unionByName(repeated)


def _loaded(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("ingestion_status").isin(INSERTED, REPLACED))


def plan_ingestion(
    files: DataFrame,
    registry: DataFrame,
    raw: DataFrame,
    run_id: str,
    run_ts: Column,
    classified: DataFrame | None = None,
    order: tuple[str, ...] = ("file_path",),
) -> IngestionPlan:
    """Plan one run over a drop of landing files against the current state.

    ``classified`` may carry the :func:`classify` result of the files; ``files``
    is then what :func:`save_parsed` returned for them.
    """
    if classified is None:
        files = save_parsed(files, new_run_dir(files.sparkSession, "parsed-files"))
        classified = classify(files.drop("content"), registry, order=order)
    ok = F.col("ingestion_status") != FAILED
    log = classified.select(
        F.col("file_name").alias("extraction_file_name"),
        F.lit(run_id).alias("run_id"),
        F.when(ok, F.col("pdf_hash")).alias("pdf_hash"),
        F.when(ok, F.col("json_hash")).alias("json_hash"),
        F.when(ok, F.col("pdf_file_name")).alias("pdf_file_name"),
        "ingestion_status",
        F.when(
            ~ok,
            F.when(F.col("fail_reason") == "invalid_json", F.lit("content is not a JSON object"))
            .otherwise(F.lit("_pipeline_metadata.pdf_hash is missing or empty")),
        ).alias("error_message"),
        run_ts.cast("timestamp_ntz").alias("loaded_at"),
        F.col("file_path").alias("extraction_file_path"),
    )

    latest = (
        _loaded(classified)
        .groupBy("pdf_hash")
        .agg(
            F.max_by(
                F.struct("json_hash", "pdf_file_name", "pdf_path", "model_name", "prompt_path",
                         "file_name", "file_path", "file_row"),
                F.struct(*[F.col(c) for c in order]),
            ).alias("f"),
            F.count(F.lit(1)).alias("_loads"),
        )
    )
    ts = run_ts.cast("timestamp_ntz")
    contents = files.select("file_row", F.col("content").alias("raw_json"))
    new_raw = latest.withColumn("file_row", F.col("f.file_row")).join(contents, "file_row").select(
        F.substring("pdf_hash", 1, 16).alias("document_id"),
        F.lit(run_id).alias("run_id"),
        "pdf_hash",
        F.col("f.json_hash").alias("json_hash"),
        F.col("f.pdf_file_name").alias("pdf_file_name"),
        F.col("f.pdf_path").alias("pdf_path"),
        F.col("f.file_name").alias("extraction_file_name"),
        F.col("f.file_path").alias("extraction_file_path"),
        ts.alias("loaded_at"),
        "raw_json",
    )
    kept_raw = raw.select(*RAW_COLUMNS).join(latest.select("pdf_hash"), "pdf_hash", "left_anti")
    raw_state = kept_raw.select(*RAW_COLUMNS).unionByName(new_raw)

    old = registry.select(*REGISTRY_COLUMNS)
    touched = latest.join(old.select("pdf_hash", "first_seen_at", "load_count"), "pdf_hash", "left")
    updated = touched.select(
        "pdf_hash",
        F.col("f.json_hash").alias("current_json_hash"),
        F.col("f.pdf_file_name").alias("pdf_file_name"),
        F.col("f.pdf_path").alias("pdf_path"),
        F.col("f.file_name").alias("extraction_file_name"),
        F.col("f.file_path").alias("extraction_file_path"),
        F.col("f.model_name").alias("model_name"),
        F.col("f.prompt_path").alias("prompt_path"),
        F.coalesce(F.col("first_seen_at"), ts).alias("first_seen_at"),
        ts.alias("last_loaded_at"),
        (F.coalesce(F.col("load_count"), F.lit(0)) + F.col("_loads")).cast("int").alias("load_count"),
    )
    registry_state = old.join(latest.select("pdf_hash"), "pdf_hash", "left_anti").select(
        *REGISTRY_COLUMNS
    ).unionByName(updated)

    dead = files.filter(F.col("fail_reason").isNotNull()).select(
        "file_path", "file_name", F.col("fail_reason").alias("reason"), "content"
    )
    return IngestionPlan(classified, log, raw_state, registry_state, dead, new_raw, updated)


def run_summary(log: DataFrame) -> DataFrame:
    """Files per status for one run."""
    return log.groupBy("ingestion_status").agg(F.count(F.lit(1)).alias("file_count"))


def validation_report(run_id: str, files: DataFrame, log: DataFrame, raw_state: DataFrame) -> DataFrame:
    """One-row validation report after a run."""
    raw_stats = raw_state.agg(
        F.count(F.lit(1)).alias("warehouse_total_raw_records"),
        F.count_if(F.col("pdf_hash").isNull() | (F.col("pdf_hash") == "")).alias("missing_pdf_hash_count"),
        F.count_if(F.col("json_hash").isNull() | (F.col("json_hash") == "")).alias("missing_json_hash_count"),
    )
    dups = (
        raw_state.groupBy("pdf_hash").count().filter(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("duplicate_pdf_hash_count"))
    )
    log_stats = log.agg(
        F.count(F.lit(1)).alias("run_file_count"),
        F.count_if(F.col("ingestion_status") == FAILED).alias("failed_count"),
    )
    source = files.agg(F.count(F.lit(1)).alias("source_file_count"))
    row = source.crossJoin(log_stats).crossJoin(raw_stats).crossJoin(dups)
    warn = (
        (F.col("missing_pdf_hash_count") > 0)
        | (F.col("missing_json_hash_count") > 0)
        | (F.col("duplicate_pdf_hash_count") > 0)
        | (F.col("failed_count") > 0)
    )
    return row.select(
        F.lit(run_id).alias("run_id"),
        "source_file_count",
        "run_file_count",
        "warehouse_total_raw_records",
        "missing_pdf_hash_count",
        "missing_json_hash_count",
        "duplicate_pdf_hash_count",
        "failed_count",
        F.when(warn, "warning").otherwise("passed").alias("validation_status"),
    )
