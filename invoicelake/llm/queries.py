"""Training-data jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.llm.collocations import mine_collocations
from invoicelake.llm.language_id import identify_language
from invoicelake.llm.license_scan import scan_licenses
from invoicelake.llm.near_duplicates import near_duplicate_groups
from invoicelake.llm.quality_rules import judge_quality
from invoicelake.llm.secret_scan import secret_report
from invoicelake.llm.sequence_packing import pack_sequences
from invoicelake.llm.site_quality import classify_site_quality
from invoicelake.llm.source_mixing import mix_sources
from invoicelake.llm.token_alignment import alignment_report
from invoicelake.llm.token_shards import write_token_shards
from invoicelake.llm.toxicity import score_toxicity
from invoicelake.llm.vector_search import top_matches
from invoicelake.sources.tables import new_run_dir, read_table


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best partners of every hundredth vector among all vectors."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_matches(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix by source weights takes from every document."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "repeats")


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def site_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from its text and its source."""
    return classify_site_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's words in training sequences that hold no near duplicates."""
    docs = read_table(spark, tables_dir, "documents")
    return pack_sequences(docs, clusters=near_duplicate_groups(docs))


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index of the token shards written for all documents."""
    return write_token_shards(read_table(spark, tables_dir, "documents"), new_run_dir(spark, "token-shards"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(read_table(spark, tables_dir, "documents"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_language(read_table(spark, tables_dir, "documents"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language."""
    return mine_collocations(read_table(spark, tables_dir, "documents"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and other secrets in every document."""
    return secret_report(read_table(spark, tables_dir, "documents"))


def token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return alignment_report(read_table(spark, tables_dir, "documents"))
