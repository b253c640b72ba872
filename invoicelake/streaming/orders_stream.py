"""Continuously maintained order fact over a stream of raw documents.

Raw documents arrive as files in load order.  Both the document log and the
fact table are laid out by a hash bucket of the order key, so a micro-batch
only touches the buckets of the orders it changes:

1. the batch's documents are parsed once and appended to the document log
   (partitioned by bucket) as staged rows, without their payloads: sorting
   and shuffling the log would otherwise hold whole payloads in memory;
2. the orders the batch touched are re-consolidated from every logged
   document of those orders (latest version per document id), reading only
   their buckets (partition pruning) and only their keys (semi-join);
3. each touched bucket of the fact is replaced by its rows minus the touched
   orders plus the recomputed rows (dynamic partition overwrite).

Re-running a batch recomputes the same rows from the same log, so a stop
and restart at any point converges to the full build over all documents
seen, whatever the batch boundaries.  Work per batch grows with the
touched buckets, not with the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from invoicelake.operators import conform, marts, staging
from invoicelake.operators.conform import ORDER_KEY
from invoicelake.sources.tables import work_root

DOCUMENT_LOG = "raw_document_log"
FACT = "fct_orders"
BUCKETS = 64


def bucket_of(key: str, buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


def read_order_fact(spark: SparkSession, root: str) -> DataFrame:
    """The stream-maintained order fact (without its bucket column)."""
    return spark.read.parquet(f"{root}/{FACT}").drop("bucket")


def apply_document_batch(
    spark: SparkSession,
    root: str,
    batch: DataFrame,
    residences: DataFrame,
    career_stages: DataFrame,
    buckets: int = BUCKETS,
) -> None:
    """Fold one batch of raw documents into the bucketed order fact under ``root``."""
    documents = staging.stage_documents(batch)
    columns = documents.columns
    keyed = documents.withColumn(ORDER_KEY, conform.order_key_expr()).withColumn("bucket", bucket_of(ORDER_KEY, buckets))
    work_root(spark)
    keyed = keyed.checkpoint(eager=True)
    keyed.write.mode("append").partitionBy("bucket").parquet(f"{root}/{DOCUMENT_LOG}")

    affected = keyed.filter(F.col(ORDER_KEY).isNotNull()).select(ORDER_KEY, "bucket").distinct()
    touched = sorted(r["bucket"] for r in affected.select("bucket").distinct().collect())
    if not touched:
        return
    log = spark.read.parquet(f"{root}/{DOCUMENT_LOG}").filter(F.col("bucket").isin(touched))
    docs = log.join(affected.select(ORDER_KEY), ORDER_KEY, "left_semi")
    latest = docs.groupBy("document_id").agg(F.max_by(F.struct(*columns), F.col("loaded_at")).alias("d"))
    orders = conform.consolidate_orders(latest.select("d.*"))
    recomputed = marts.build_fct_orders(orders, residences, career_stages).withColumn(
        "bucket", bucket_of("natural_order_key", buckets)
    )
    fact_path = f"{root}/{FACT}"
    if _exists(spark, fact_path):
        old = spark.read.parquet(fact_path).filter(F.col("bucket").isin(touched))
        kept = old.join(affected.select(F.col(ORDER_KEY).alias("natural_order_key")), "natural_order_key", "left_anti")
        new_buckets = kept.select(*recomputed.columns).unionByName(recomputed)
    else:
        new_buckets = recomputed
    # The replaced buckets are read above; materialise before overwriting them.
    staged = new_buckets.checkpoint(eager=True)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(
        fact_path
    )


def start_order_stream(
    spark: SparkSession,
    raw_dir: str,
    raw_schema: StructType,
    root: str,
    checkpoint_dir: str,
    residences: DataFrame,
    career_stages: DataFrame,
    max_files_per_trigger: int | None = None,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Start the order-fact stream over raw-document files (stops when caught up)."""
    reader = spark.readStream.schema(raw_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    docs = reader.parquet(raw_dir)

    def fold(batch: DataFrame, batch_id: int) -> None:
        apply_document_batch(spark, root, batch, residences, career_stages, buckets)

    return (
        docs.writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
