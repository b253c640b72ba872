"""Readers for the warehouse's input tables and the session's shared work area."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a table folder.

    Projections and filters applied later reach the Parquet scan
    (column pruning and predicate pushdown), so callers never pre-select.
    """
    return spark.read.parquet(table_path(tables_dir, name))


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that materialise state (incremental facts, ingestion tables,
    checkpoints) write below it.  The setting belongs to the cluster; this
    library reads it.  Only a local-mode session (one machine, where a local
    folder is shared by every executor) without the setting gets a fresh
    scratch folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        root = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder below the shared work area for one run."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def keep_last_of_repeated_keys(spark: SparkSession) -> None:
    """Let Spark parse JSON objects that repeat a key, taking the last value as most parsers do.

    By default Spark takes such a text for invalid, and a whole document would come out empty.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def bound_arrow_batches(spark: SparkSession, size: str = "8m") -> None:
    """Hand rows with whole files or payloads to Python in batches of at most ``size``.

    Spark otherwise counts rows only, and a batch of ten thousand large
    texts fills the memory of every Python worker.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def spread(df: DataFrame, key: str, min_partitions: int | None = None) -> DataFrame:
    """Spread a narrow input over all cores before CPU-heavy per-row work (JSON parsing).

    A large table arrives in many splits and is returned unchanged; a table
    stored in a few row groups would otherwise be parsed by a few tasks, so
    it is hash-partitioned on ``key`` (deterministic, so a lost task
    recomputes the same rows).
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, key)
