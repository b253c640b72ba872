"""Continuous ingestion of extraction files as they land.

``readStream`` over the landing folder (explicit schema) feeds
``foreachBatch``; each micro-batch is one ingestion run against the table
store, with files taken in arrival order (``modified_at``, then path).
Exactly-once per file comes from two layers: the stream checkpoint records
which files were handed out, and each run skips files whose (path, content
hash) a committed run already logged, so a micro-batch replayed after a
crash changes nothing.  Raw table, registry and the run's log part commit
together.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from invoicelake.jobs.ingest_jobs import execute_ingestion
from invoicelake.sources.landing import LANDING_SCHEMA
from invoicelake.sources.state import TableStore

ARRIVAL_ORDER = ("modified_at", "file_path")


def start_ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    store: TableStore,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once the landed files are done."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.parquet(landing_dir)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        run_ts = datetime.now(timezone.utc).replace(tzinfo=None)
        execute_ingestion(spark, store, batch, f"stream_{batch_id:08d}", run_ts, order=ARRIVAL_ORDER)

    writer = files.writeStream.foreachBatch(ingest_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
