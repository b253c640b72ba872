"""From raw documents to packed training sequences, one written table per stage.

``STAGES`` lists the stages in order.  Each takes (spark, docs, tables_dir),
where ``docs`` is what the stage before has kept, and returns the documents
that go on, with the columns of ``docs``; the last one returns the sequences.
:func:`run` applies them to the ``documents`` table.

Stages take tables with NULLs, repeated rows and further columns of any name,
and keep such columns as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invoicelake.llm.language_id import UNKNOWN, identify_language
from invoicelake.llm.near_duplicates import near_duplicate_groups
from invoicelake.llm.quality_rules import judge_quality
from invoicelake.llm.sequence_packing import pack_sequences
from invoicelake.llm.source_mixing import last_places, mix_sources, queue_place, word_count
from invoicelake.llm.storage import saved, temporary_tables
from invoicelake.sources.tables import new_run_dir, read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    rows = docs.select("doc_id", "text", "lang", "source", F.struct("*").alias("document"))
    return judge_quality(rows, carry=("document",)).filter("kept").select("document.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language: those that have no letters."""
    others = F.struct(*(F.col(name) for name in docs.columns if name != "text")).alias("others")
    found = identify_language(docs.select("doc_id", "text", others), labelled=docs, carry=("others", "text"))
    columns = [F.col("text") if name == "text" else F.col("others").getField(name).alias(name) for name in docs.columns]
    return found.filter(F.col("lang_pred") != UNKNOWN).select(*columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates; of repeated rows with one doc_id, one stays."""
    removed = saved(near_duplicate_groups(docs).filter("not kept").select(F.col("doc_id").alias("removed")).distinct(), "removed")
    repeated = saved(
        docs.groupBy(F.col("doc_id").alias("repeated")).count().filter("count > 1 and repeated is not null").select("repeated"), "repeated"
    )
    rows = docs.select("doc_id", F.struct("*").alias("document")).join(removed, F.col("doc_id") == F.col("removed"), "left_anti")
    if repeated.isEmpty():
        return rows.select("document.*")
    # Only rows that share a doc_id have to meet, so the texts of all others stay where they are.
    is_repeated = F.col("doc_id") == F.col("repeated")
    first = Window.partitionBy("doc_id").orderBy(F.xxhash64("document"))
    one_each = rows.join(repeated, is_repeated, "left_semi").withColumn("copy", F.row_number().over(first)).filter("copy = 1")
    return rows.join(repeated, is_repeated, "left_anti").select("document.*").union(one_each.select("document.*"))


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take every document as often as the mix of sources asks for; those without a doc_id all equally often."""
    mix = saved(mix_sources(docs).select("doc_id", "size", "source", "repeats"), "repeats")
    without_id = mix.filter("doc_id is null").agg(F.coalesce(F.max("repeats"), F.lit(0))).first()[0]
    lasts = saved(last_places(mix).withColumnRenamed("source", "mixed"), "last-places")
    place = queue_place(F.col("document.doc_id").cast("long"), F.col("size"))
    repeats = (
        F.when(F.col("document.doc_id").isNull(), without_id)
        .when(F.col("size") == 0, 1)
        .otherwise(F.coalesce(F.size(F.filter("lasts", lambda last: place <= last)), F.lit(0)))
    )
    return (
        docs.select(F.struct("*").alias("document"), word_count(F.col("text")).alias("size"))
        .join(lasts, F.col("document.source").eqNullSafe(F.col("mixed")), "left")
        .select("document", repeats.alias("repeats"))
        .filter("repeats > 0")
        .select("document", F.explode(F.sequence(F.lit(1), "repeats")))
        .select("document.*")
    )


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay the documents out in training sequences."""
    return pack_sequences(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_by_source),
    ("sequence packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        with temporary_tables():
            stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
