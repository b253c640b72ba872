"""Document quality from text evidence and from the site it comes from.

A logistic classifier on surface features gives each text a probability of
being good.  Sites add what single texts can't show: the mean probability of a
host is shrunk toward the global mean, and that of a path toward its host's,
the more the fewer documents there are.  How strongly to shrink comes from the
spread between groups (empirical Bayes).  A document's final log-odds are those
of its text, moved by how much its path differs from the whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoicelake.llm.storage import saved
from invoicelake.llm.text_arrays import IS_SPACE, LOWER, runs, span_hashes, text_chunks
from invoicelake.llm.training_samples import labelled_sample

#: Most documents of each label that training reads.
PER_LABEL = 4000
FOLDS = 5
#: Bounds of the number of pseudo-documents that a group's parent contributes.
MIN_SHRINKAGE, MAX_SHRINKAGE = 20.0, 2000.0


def surface_features(column: pa.Array) -> np.ndarray:
    """Shares of symbols, capitals, digits, repeats and lengths of each text; all 0 without words."""
    found = np.zeros((len(column), 8))
    marks = np.zeros((3, 256))
    marks[0, list(b"#*$%&|<>!{}[]=_~^\\")] = 1
    marks[1, ord("A") : ord("Z") + 1] = 1
    marks[2, ord("0") : ord("9") + 1] = 1
    for first, end, data, offsets in text_chunks(column):
        starts, ends = runs(~IS_SPACE[data], offsets)
        if not len(starts):
            continue
        words = span_hashes(LOWER[data], starts, ends)
        bounds = np.searchsorted(starts, offsets)
        has = np.flatnonzero(np.diff(bounds))
        n = np.diff(bounds)[has]
        size = np.diff(offsets)[has]
        sums = np.concatenate([np.zeros((3, 1)), np.cumsum(marks[:, data], axis=1)], axis=1)
        repeats = np.zeros(len(words))
        repeats[1:] = words[1:] == words[:-1]
        doc_of = np.repeat(np.arange(end - first), np.diff(bounds))
        order = np.lexsort((words, doc_of))
        fresh = np.ones(len(words))
        fresh[1:] = (words[order][1:] != words[order][:-1]) | (doc_of[order][1:] != doc_of[order][:-1])
        distinct = np.bincount(doc_of[order], fresh, end - first)[has]
        features = [*((sums[:, offsets[1:]] - sums[:, offsets[:-1]])[:, has] / size)]
        features += [np.add.reduceat(repeats, bounds[has]) / n, distinct / n, np.log(n) / 10, np.minimum(n, 50) / 50]
        features += [np.minimum(np.add.reduceat(ends - starts, bounds[has]) / n, 30) / 10]
        found[first + has] = np.stack(features, axis=1)
    return found


def _inputs(features: np.ndarray) -> np.ndarray:
    return np.hstack([features, np.sqrt(np.abs(features)), np.ones((len(features), 1))])


def train_text_quality(texts: pa.Array, good: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression; without both labels all texts get 0.5."""
    x = _inputs(surface_features(texts)) if len(good) else np.zeros((0, 17))
    weights = np.zeros(x.shape[1])
    if len(good) and good.min() != good.max():
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
            weights -= np.linalg.solve(curve, x.T @ (p - good) + 0.1 * weights)
    return weights


def _logit(share: Column) -> Column:
    bounded = F.least(F.greatest(share, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(bounded / (1 - bounded))


def _shrinkage(groups: DataFrame, mean: float) -> float:
    """Pseudo-documents by the method of moments: small when groups truly differ."""
    rows = groups.agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - mean, 2)).alias("spread"), F.count(F.lit(1)).alias("groups")
    ).first()
    if not rows["n"]:
        return MIN_SHRINKAGE
    noise = mean * (1 - mean)
    between = max((rows["spread"] - noise * rows["groups"]) / rows["n"], 1e-9)
    return min(max(noise / between, MIN_SHRINKAGE), MAX_SHRINKAGE)


def classify_site_quality(
    docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", per_label: int = PER_LABEL
) -> DataFrame:
    """Quality of every document of ``docs(doc_id, text, <host>, <path>)``.

    Trains on at most ``per_label`` documents of each value of
    ``labels(doc_id, quality)``, leaving out the first of ``FOLDS`` folds.
    Returns doc_id, held_out, text_score, host_rate, path_rate, score and kept
    (score of 0.5 or more).

    A NULL or empty text has no evidence but its site's.  NULL hosts and paths
    are groups of their own.  Every input row gives one row.
    """
    outside = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    known = labels.filter(outside != 0).select("doc_id", F.col("quality").cast("int").alias("label")).distinct()
    sample = labelled_sample(docs, known, per_label).orderBy("doc_id", "label").toArrow()
    weights = train_text_quality(sample.column("text").combine_chunks(), np.asarray(sample.column("label"), np.int64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = 1 / (1 + np.exp(-np.clip(_inputs(surface_features(batch.column(3))) @ weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found)], ["doc_id", "host", "path", "text_score"])

    scored = saved(
        docs.select(F.col("doc_id").cast("long"), F.col(host).cast("string").alias("host"), F.col(path).cast("string").alias("path"), "text")
        .mapInArrow(score, "doc_id long, host string, path string, text_score double"),
        "quality-scores",
    )
    paths = saved(scored.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("text_score").alias("good")), "paths")
    hosts = saved(paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")), "hosts")
    whole = hosts.agg(F.coalesce(F.try_divide(F.sum("good"), F.sum("n")), F.lit(0.5)).alias("mean")).first()["mean"]
    host_extra, path_extra = _shrinkage(hosts, whole), _shrinkage(paths, whole)
    host_rates = hosts.select(
        F.col("host").alias("h_host"), ((F.col("good") + host_extra * whole) / (F.col("n") + host_extra)).alias("host_rate")
    )
    rates = paths.join(host_rates, F.col("host").eqNullSafe(F.col("h_host"))).select(
        F.col("host").alias("r_host"),
        F.col("path").alias("r_path"),
        "host_rate",
        ((F.col("good") + path_extra * F.col("host_rate")) / (F.col("n") + path_extra)).alias("path_rate"),
    )
    rates = saved(rates, "rates")
    judged = scored.join(rates, F.col("host").eqNullSafe(F.col("r_host")) & F.col("path").eqNullSafe(F.col("r_path")))
    odds = _logit(F.col("text_score")) + _logit(F.col("path_rate")) - _logit(F.lit(whole))
    return judged.withColumn("score", 1 / (1 + F.exp(-odds))).select(
        "doc_id",
        F.coalesce(outside == 0, F.lit(False)).alias("held_out"),
        "text_score",
        "host_rate",
        "path_rate",
        "score",
        (F.col("score") >= 0.5).alias("kept"),
    )
