"""Exact top-k search by integer inner product with segment-statistics bounds.

A vector is cut into equal segments.  The mean and deviation of a segment
bound from below what it adds to the distance of two vectors; few long
segments give a coarse bound, many short ones a finer bound.  Since
``2 * product = |q|^2 + |c|^2 - distance^2``, a lower bound on the distance
is an upper bound on the score.  Candidates that no bound rules out get their
exact score, so the result equals a full scan.

Vectors travel in blocks of a few thousand.  Every query block meets every
candidate block once, spread over all tasks, and passes on only its best k
rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from invoicelake.llm.storage import saved

BLOCK_VECTORS = 4096
#: Number of segments of each bound, coarse to fine.
LEVELS = (4, 16)
_PAIRS_AT_ONCE = 1 << 17


def _pack(scale: int):
    """Blocks of integer vectors: ids, values and width, all as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK_VECTORS):
                batch = whole.slice(at, BLOCK_VECTORS)
                lists = batch.column(1)
                widths = np.asarray(lists.value_lengths()).astype(np.int64)
                values = np.floor(scale * np.asarray(lists.flatten(), np.float64)).astype(np.int64)
                width = int(widths.max(initial=0))
                table = np.zeros((len(widths), width), np.int64)
                table[np.arange(width)[None, :] < widths[:, None]] = values
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([np.asarray(batch.column(0), np.int64).tobytes()], pa.binary()),
                        pa.array([table.tobytes()], pa.binary()),
                        pa.array([width], pa.int32()),
                    ],
                    ["ids", "vectors", "width"],
                )

    return pack


def _segments(vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, scaled so that squared differences bound the distance."""
    size = max(1, math.ceil(vectors.shape[1] / count))
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % size))).reshape(len(vectors), -1, size)
    return np.hstack([padded.mean(axis=2), padded.std(axis=2)]) * math.sqrt(size), np.square(vectors).sum(axis=1)


def best_matches(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, id, score) of each query's k best vectors of one block; ties go to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    q_real, v_real = queries.astype(np.float64), vectors.astype(np.float64)
    bounds = []
    for level in LEVELS:
        (q_stats, q_norm), (v_stats, v_norm) = _segments(q_real, level), _segments(v_real, level)
        bounds.append((q_stats, v_stats))
    norms = q_norm[:, None] + v_norm[None, :]
    slack = 1.0 + 1e-9 * norms
    q_stats, v_stats = bounds[0]
    stat_norms = np.square(q_stats).sum(axis=1)[:, None] + np.square(v_stats).sum(axis=1)[None, :]
    # (norms - lower bound of the squared distance) / 2
    upper = (norms - (stat_norms - 2 * q_stats @ v_stats.T)) / 2 + slack
    own = query_ids[:, None] == ids[None, :]
    upper[own] = -np.inf
    # The exact scores of the most promising candidates set the score that others must be able to reach.
    first = min(4 * k, len(ids))
    seeds = np.argpartition(-upper, first - 1, axis=1)[:, :first]
    seed_scores = np.einsum("qd,qsd->qs", queries, vectors[seeds]).astype(np.float64)
    seed_scores[np.take_along_axis(own, seeds, axis=1)] = -np.inf
    needed = np.sort(seed_scores, axis=1)[:, -k] if first >= k else np.full(len(queries), -np.inf)
    q_at, v_at = np.nonzero((upper >= needed[:, None]) & ~own)
    found = []
    for at in range(0, len(q_at), _PAIRS_AT_ONCE):
        q, v = q_at[at : at + _PAIRS_AT_ONCE], v_at[at : at + _PAIRS_AT_ONCE]
        for q_stats, v_stats in bounds[1:]:
            distance = np.square(q_stats[q] - v_stats[v]).sum(axis=1)
            alive = (norms[q, v] - distance) / 2 + slack[q, v] >= needed[q]
            q, v = q[alive], v[alive]
        scores = np.einsum("pd,pd->p", queries[q], vectors[v])
        alive = scores >= needed[q]
        found.append((q[alive], v[alive], scores[alive]))
    q, v, scores = (np.concatenate(part) for part in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
    order = np.lexsort((v, -scores, q))
    q, v, scores = q[order], v[order], scores[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return query_ids[q[rank < k]], ids[v[rank < k]], scores[rank < k]


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                width = max(row["width"], row["q_width"])
                sides = []
                for prefix in ("q_", ""):
                    ids = np.frombuffer(row[f"{prefix}ids"], np.int64)
                    table = np.frombuffer(row[f"{prefix}vectors"], np.int64).reshape(len(ids), row[f"{prefix}width"])
                    sides += [ids, np.pad(table, ((0, 0), (0, width - table.shape[1])))]
                queries, matches, scores = best_matches(*sides, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(queries), pa.array(matches), pa.array(scores)], ["query_id", "vec_id", "score"]
                )

    return search


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The k highest inner products of every query with all other vectors.

    Both tables have ``vec_id`` (integer) and ``embedding`` (array of
    numbers); other columns are ignored.  A component x counts as
    ``floor(scale * x)``.  Returns query_id, rank (from 1), vec_id and score;
    ties go to the smaller vec_id, and a query with fewer than k partners
    returns them all.

    Vectors that are NULL or hold a NULL, NaN or infinite component, and rows
    without vec_id, take no part.  A vector never matches rows of its own
    vec_id.  Repeated candidate rows count as one match each; of several
    query rows with one vec_id the smallest vector is used.  A shorter vector
    counts as filled up with zeros.
    """
    usable = "vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"

    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(usable)

    layout = "ids binary, vectors binary, width int"
    asked = saved(clean(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "queries")
    query_blocks = (
        asked.repartition(max(1, math.ceil(asked.count() / BLOCK_VECTORS)), "vec_id")
        .mapInArrow(_pack(scale), layout)
        .select(*(F.col(c).alias(f"q_{c}") for c in ("ids", "vectors", "width")))
    )
    blocks = saved(clean(vectors).mapInArrow(_pack(scale), layout).withColumn("at", F.monotonically_increasing_id()), "vectors")
    # One copy of the query blocks for each candidate block: an equi-join that spreads the comparisons.
    ats = blocks.select("at")
    cells = blocks.join(ats.join(query_blocks, F.lit(True)), "at")
    found = cells.select("q_ids", "q_vectors", "q_width", "ids", "vectors", "width").mapInArrow(
        _search(k), "query_id long, vec_id long, score long"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
