"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, seed: int = 11) -> DataFrame:
    """(label, text) of at most ``per_label`` documents of each label.

    The documents with the smallest hashes are taken.  A frequent label is
    thinned out by hash before its rows are put in order, to about twice as many
    as needed, and only the chosen ids (a table bounded by ``per_label``) meet
    the texts.
    """
    usable = labels.filter("doc_id is not null and label is not null").withColumn(
        "draw", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    )
    sizes = usable.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("label").orderBy("draw", "doc_id")
    chosen = (
        usable.join(sizes, "label")
        .filter(F.col("draw") <= 2 * per_label / F.col("n"))
        .withColumn("place", F.row_number().over(order))
        .filter(F.col("place") <= per_label)
        .select(F.col("doc_id").alias("chosen_id"), "label")
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id"))
        .filter("text is not null")
        .select("doc_id", "label", "text")
    )
