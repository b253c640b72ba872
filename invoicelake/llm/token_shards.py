"""Token ids in binary shards, in a reproducible random training order.

Documents become token ids with an end mark after each and are cut into
sequences of equal length.  A keyed Feistel network permutes the numbers of
the sequences: every sequence gets its own slot in the training order without
any sort or state, and the same key gives the same order again.  Numbers that
the network sends beyond the last slot are sent through again (cycle walking).

Shard s holds the slots from ``s * per_shard`` on, in order, with a fixed
number of bytes each.  A reader that stopped at slot k goes on at byte
``(k % per_shard) * stride`` of shard ``k // per_shard``.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from invoicelake.llm.storage import saved
from invoicelake.llm.text_arrays import mix

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts are split before merging bytes.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
END_OF_TEXT = 50256
SEQUENCE_TOKENS = 1024
#: Sequences per shard file: 8 MB.
PER_SHARD = 4096
#: Bytes after each sequence; Spark's text writer ends its records with it.
RECORD_END = "\n\n"
STRIDE = 2 * SEQUENCE_TOKENS + len(RECORD_END)
_ROUNDS = 4
#: Longer texts are encoded in parts that end at a blank or line break.
_PART_CHARS = 1 << 20


def load_encoding(path: str):
    """The tokenizer of a rank file."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def slots_of(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """A permutation of 0 .. total - 1 that depends on ``key``."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    slots = numbers.astype(np.uint64)
    walking = np.arange(len(slots))
    while len(walking):
        x = slots[walking]
        left, right = x >> half, x & low
        for turn in range(_ROUNDS):
            left, right = right, left ^ (mix(right + np.uint64((key * _ROUNDS + turn + 1) % 2**63) * np.uint64(0x9E3779B97F4A7C15)) & low)
        slots[walking] = left << half | right
        walking = walking[slots[walking] >= total]
    return slots.astype(np.int64)


def _sequences(vocabulary: str):
    """Cut a task's documents, one after the other, into sequences; the last one is filled with end marks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary)
        part, number = TaskContext.get().partitionId(), 0
        held = np.zeros(0, np.uint16)
        ids: list[tuple[int, int]] = []  # (first token's place in what is held, doc_id)

        def emit(full: int) -> pa.RecordBatch:
            nonlocal held, ids, number
            rows = held[: full * SEQUENCE_TOKENS].reshape(full, SEQUENCE_TOKENS)
            at = np.array([place for place, _ in ids] + [len(held)])
            docs = [[] for _ in range(full)]
            for k, (_, doc_id) in enumerate(ids):
                for row in range(at[k] // SEQUENCE_TOKENS, min(full, (at[k + 1] - 1) // SEQUENCE_TOKENS + 1)):
                    docs[row].append(doc_id)
            out = pa.RecordBatch.from_arrays(
                [
                    pa.array([part] * full, pa.int64()),
                    pa.array(range(number, number + full), pa.int64()),
                    pa.array(docs, pa.list_(pa.int64())),
                    pa.array([row.tobytes() for row in rows], pa.binary()),
                ],
                ["part", "number", "doc_ids", "tokens"],
            )
            number += full
            done = full * SEQUENCE_TOKENS
            held = held[done:]
            ids = [(max(place - done, 0), doc_id) for k, (place, doc_id) in enumerate(ids) if at[k + 1] > done]
            return out

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                parts, place = [held], len(held)
                for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), strict=True):
                    tokens = encode(encoding, text)
                    ids.append((place, doc_id))
                    parts.append(tokens)
                    place += len(tokens)
                held = np.concatenate(parts)
                if len(held) >= SEQUENCE_TOKENS:
                    yield emit(len(held) // SEQUENCE_TOKENS)
        if len(held):
            held = np.append(held, np.full(-len(held) % SEQUENCE_TOKENS, END_OF_TEXT, np.uint16))
            yield emit(len(held) // SEQUENCE_TOKENS)

    return cut


def encode(encoding, text: str) -> np.ndarray:
    """Token ids of a whole text, with the end mark."""
    found, at = [], 0
    while len(text) - at > _PART_CHARS:
        # A cut before a single blank between two letters never changes the tokens.
        end = at + _PART_CHARS
        while end < len(text) and not (text[end] == " " and text[end - 1].isalpha() and text[end + 1 : end + 2].isalpha()):
            end += 1
        found += encoding.encode_ordinary(text[at:end])
        at = end
    found += encoding.encode_ordinary(text[at:])
    found.append(END_OF_TEXT)
    return np.array(found, np.uint16)


def write_token_shards(docs: DataFrame, path: str, key: int = 1, vocabulary_dir: str | None = None) -> DataFrame:
    """Write all texts of ``docs(doc_id, text)`` as token shards below ``path``.

    The folder ``shard=<s>`` holds one file of records: ``SEQUENCE_TOKENS``
    little-endian 16-bit ids and ``RECORD_END``.  Returns the index, one row per
    sequence: slot, shard, byte_offset, n_docs and doc_ids (documents with
    tokens in it, in order).

    NULL texts are left out; an empty text is a single end mark.  The
    vocabulary lies in ``vocabulary_dir`` (by default the folder named by
    TOKENIZER_DIR).  Without documents nothing is written and the index is
    empty.
    """
    vocabulary = os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    sequences = saved(
        docs.filter("text is not null")
        .select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(_sequences(vocabulary), "part long, number long, doc_ids array<long>, tokens binary"),
        "sequences",
    )
    parts = sequences.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(parts.select("part", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")), "starts")
    total = starts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()["n"]

    @F.pandas_udf("long")
    def slot(numbers):
        return type(numbers)(slots_of(numbers.to_numpy(), total, key))

    placed = (
        sequences.join(starts, "part")
        .withColumn("slot", slot(F.col("start") + F.col("number")))
        .withColumn("shard", F.floor(F.col("slot") / PER_SHARD))
    )
    if total:
        (
            placed.select("shard", "slot", F.col("tokens").cast("string").alias("value"))
            .repartition(-(-total // PER_SHARD), "shard")
            .sortWithinPartitions("shard", "slot")
            .select("shard", "value")
            .write.partitionBy("shard")
            .option("lineSep", RECORD_END)
            .text(path)
        )
    return placed.select(
        "slot",
        "shard",
        (F.col("slot") % PER_SHARD * STRIDE).alias("byte_offset"),
        F.size("doc_ids").alias("n_docs"),
        "doc_ids",
    )
