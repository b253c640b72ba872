"""Pack documents into training sequences of fixed length.

Best fit with conflicts: the open sequences are ordered by free room.  A
piece goes into the fullest sequence that still holds it and has no conflict;
the search goes on to the next one until one fits.  A sequence carries two
64-bit maps, of its sources and of its clusters of duplicates: documents of one
cluster never share a sequence, and a second document of a source is only
accepted when no sequence without that source has room.

Texts are counted where they are read; only ids, sizes and hashes go on.  Each
task packs the rows it gets, a bounded number at a time, so no group grows with
a source.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoicelake.llm.text_arrays import word_counts

CAPACITY = 2048
#: Documents packed together.
WINDOW_ROWS = 20_000


def best_fit(sizes: list[int], clusters: list[int], sources: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """(sequence, offset in it) of each piece, none larger than ``capacity``; longest pieces go first."""
    bins: list[tuple[int, int]] = []  # (free room, sequence), ordered
    cluster_maps: list[int] = []
    source_maps: list[int] = []
    placed, offsets = [0] * len(sizes), [0] * len(sizes)
    for piece in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        size, cluster, source = sizes[piece], 1 << (clusters[piece] & 63), 1 << (sources[piece] & 63)
        second = None
        chosen = None
        for at in range(bisect_left(bins, (size, -1)), len(bins)):
            held = bins[at][1]
            if cluster_maps[held] & cluster:
                continue
            if not source_maps[held] & source:
                chosen = at
                break
            second = at if second is None else second
        chosen = second if chosen is None else chosen
        if chosen is None:
            free, held = capacity, len(cluster_maps)
            cluster_maps.append(0)
            source_maps.append(0)
        else:
            free, held = bins.pop(chosen)
        placed[piece], offsets[piece] = held, capacity - free
        cluster_maps[held] |= cluster
        source_maps[held] |= source
        if free > size:
            insort(bins, (free - size, held))
    return placed, offsets


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pa.array(word_counts(batch.column(1)), pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), sizes, *batch.columns[2:]], ["id", "size", "copies", "source"])


def _pack(capacity: int):
    def emit(rows: list[pa.RecordBatch], part: int, base: int) -> tuple[pa.RecordBatch, int]:
        ids, sizes, clusters, sources = (np.concatenate([np.asarray(r.column(k)) for r in rows]) for k in range(4))
        pieces = (sizes + capacity - 1) // capacity
        owner = np.repeat(np.arange(len(ids)), pieces)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        length = np.minimum(sizes[owner] - number * capacity, capacity)
        placed, offsets = best_fit(length.tolist(), clusters[owner].tolist(), sources[owner].tolist(), capacity)
        sequence = np.array(placed, np.int64) + base
        columns = [
            np.full(len(owner), part, np.int64) << 33 | sequence,
            np.array(offsets, np.int64),
            ids[owner],
            number * capacity,
            length,
        ]
        names = ["sequence_id", "position", "doc_id", "start_word", "n_words"]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names), base + max(placed, default=-1) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, base, rows, held = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            rows.append(batch)
            held += batch.num_rows
            if held >= WINDOW_ROWS:
                out, base = emit(rows, part, base)
                rows, held = [], 0
                yield out
        if rows:
            yield emit(rows, part, base)[0]

    return pack


def pack_sequences(docs: DataFrame, capacity: int = CAPACITY, clusters: DataFrame | None = None) -> DataFrame:
    """Assign every word of every document to a place in a sequence of ``capacity`` words.

    Reads doc_id, text and source.  Texts longer than a sequence are cut into
    pieces; only the last piece may share its sequence.  Returns one row per
    piece: sequence_id, position (first word's place in the sequence), doc_id,
    start_word (first word's place in the document) and n_words.

    ``clusters`` has the cluster of duplicates of each document, as doc_id and
    component_id.  Documents without one, or all if it isn't given, form a
    cluster with those of equal text.  NULL texts and texts without words take
    no room and give no row; a NULL doc_id counts as -1, a NULL source as a
    source of its own.
    """
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"),
        "text",
        F.xxhash64("text").alias("copies"),
        F.xxhash64(F.col("source").isNull(), "source").alias("source_hash"),
    ).mapInArrow(_measure, "id long, size long, copies long, source long")
    if clusters is not None:
        # Repeated rows of a document have one cluster.
        known = clusters.filter("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(F.min("component_id").alias("component"))
        cluster = F.when(F.col("component").isNotNull(), F.xxhash64("component")).otherwise(F.col("copies"))
        rows = rows.join(known, "id", "left").select("id", "size", cluster.alias("copies"), "source")
    return rows.mapInArrow(_pack(capacity), "sequence_id long, position long, doc_id long, start_word long, n_words long")
