"""Which tokens of two tokenizers stand for the same bytes of a text.

Both tokenizers split a text's bytes.  A matrix with a row per token and a
column per byte marks which token covers which byte.  The product of one
tokenizer's matrix with the transposed matrix of the other has a cell for each
two tokens that share bytes: these are the links.  Where tokens of both
end at the same byte, the text falls into groups; matrices of groups by tokens
tell which tokens share a group.

How many documents hold a link between the same two ids is counted over all
texts.  Tasks first count within blocks of documents, so an id pair meets the
shuffle once per block, however frequent it is.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from invoicelake.llm.storage import saved
from invoicelake.llm.text_arrays import text_chunks

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
#: An id pair is one number: the first id times 2 ** ID_BITS, plus the second.
ID_BITS = 32


class Rows(NamedTuple):
    """A sparse matrix of ones: row i has them in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def rows_of(lengths: np.ndarray) -> Rows:
    """Row i covers the ``lengths[i]`` columns after those of the rows before it."""
    starts = np.concatenate([[0], np.cumsum(lengths)])
    return Rows(starts, np.arange(starts[-1]))


def transposed(matrix: Rows, width: int) -> Rows:
    counts = np.bincount(matrix.columns, minlength=width)
    rows = np.repeat(np.arange(len(matrix.starts) - 1), np.diff(matrix.starts))
    return Rows(np.concatenate([[0], np.cumsum(counts)]), rows[np.argsort(matrix.columns, kind="stable")])


def product(left: Rows, right: Rows, width: int) -> Rows:
    """Where left · right isn't zero: each row merges the rows of ``right`` that the row of ``left`` names."""
    sizes = np.diff(right.starts)[left.columns]
    before = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(before[-1]) + np.repeat(right.starts[left.columns] - before[:-1], sizes)
    row = np.repeat(np.arange(len(left.starts) - 1), np.diff(before[left.starts]))
    cells = np.sort(row * width + right.columns[at], kind="stable")
    new = np.ones(len(cells), dtype=bool)
    new[1:] = cells[1:] != cells[:-1]
    cells = cells[new]
    return Rows(np.searchsorted(cells, np.arange(len(left.starts)) * width), cells % width)


class Vocabulary(NamedTuple):
    """A tokenizer: ``encode`` gives the ids of many texts, ``pieces`` the bytes of each id."""

    encode: object
    pieces: list[bytes]
    sizes: np.ndarray


def byte_vocabulary(path: str) -> Vocabulary:
    """A byte-level tokenizer file, for texts with a blank put before them."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # Byte-level files write printable bytes as themselves and the others, in order, from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}
    pieces = [bytes(byte_of[c] for c in tokenizer.id_to_token(k)) for k in range(tokenizer.get_vocab_size())]

    def encode(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]

    return Vocabulary(encode, pieces, np.array([len(p) for p in pieces]))


def piece_vocabulary(path: str) -> Vocabulary:
    """A piece tokenizer file; it puts a blank before texts by itself."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=path)
    pieces = [
        bytes([int(piece[3:5], 16)]) if processor.is_byte(k) else piece.replace("▁", " ").encode()
        for k, piece in enumerate(processor.id_to_piece(list(range(processor.vocab_size()))))
    ]
    return Vocabulary(lambda texts: processor.encode(texts, num_threads=1), pieces, np.array([len(p) for p in pieces]))


class Alignment(NamedTuple):
    """Some texts' tokens (``ids``, ``texts``: the text of each), one entry per tokenizer, and what connects them."""

    ids: tuple[np.ndarray, np.ndarray]
    texts: tuple[np.ndarray, np.ndarray]
    links: Rows
    group_texts: np.ndarray
    groups: tuple[Rows, Rows]


def align(texts: list[str | None], first: Vocabulary, second: Vocabulary) -> Alignment:
    """Align the tokens of ``texts``; a text that is empty or that a tokenizer changes has none."""
    ids, counts = ([], []), np.zeros((2, len(texts)), np.int64)
    present = [k for k, text in enumerate(texts) if text]
    chosen = [texts[k] for k in present]
    for k, text, *found in zip(present, chosen, first.encode(chosen), second.encode(chosen), strict=True):
        whole = b" " + text.encode()
        if all(b"".join(map(v.pieces.__getitem__, f)) == whole for v, f in zip((first, second), found, strict=True)):
            for side in (0, 1):
                ids[side].append(np.array(found[side], np.int64))
                counts[side, k] = len(found[side])
    ids = tuple(np.concatenate([np.zeros(0, np.int64), *parts]) for parts in ids)
    tokens = [rows_of(v.sizes[i]) for v, i in zip((first, second), ids, strict=True)]
    n_bytes = int(tokens[0].starts[-1])
    links = product(tokens[0], transposed(tokens[1], n_bytes), max(len(ids[1]), 1))

    text_of = tuple(np.repeat(np.arange(len(texts)), c) for c in counts)
    bounds = np.intersect1d(tokens[0].starts, tokens[1].starts, assume_unique=True)
    places = [np.searchsorted(t.starts, bounds) for t in tokens]
    groups = tuple(Rows(p, np.arange(len(i))) for p, i in zip(places, ids, strict=True))
    return Alignment(ids, text_of, links, text_of[0][places[0][:-1]], groups)


def id_names(n: int, ends: tuple[str, str, str]) -> np.ndarray:
    """Row m holds the ids 0 .. n - 1 as text, each with ``ends[m]`` after it."""
    return np.array([[f"{k}{end}" for k in range(n)] for end in ends], dtype=object)


def group_lists(found: Alignment, n_texts: int, names: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``: ids of the first tokenizer, then of the second."""
    parts, keys, texts = [], [], []
    for side in (0, 1):
        starts = found.groups[side].starts
        marks = np.zeros(len(found.ids[side]), np.int64)
        marks[starts[1:] - 1] = 1
        if len(found.group_texts):
            last = np.append(found.group_texts[1:] != found.group_texts[:-1], True)
            marks[starts[1:][last] - 1] = 2
        parts.append(names[side][marks, found.ids[side]])
        keys.append(np.repeat(np.arange(len(starts) - 1) * 2 + side, np.diff(starts)))
        texts.append(found.texts[side])
    order = np.argsort(np.concatenate(keys), kind="stable")
    bounds = np.searchsorted(np.concatenate(texts)[order], np.arange(n_texts + 1)).tolist()
    ordered = np.concatenate(parts)[order].tolist()
    return ["".join(ordered[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _aligned(paths: tuple[str, str]):
    """A function that aligns an Arrow text column: yields (first row, end row, alignment, group lists)."""
    first, second = byte_vocabulary(paths[0]), piece_vocabulary(paths[1])
    # What follows an id: another of its group, the other tokenizer's or the next group, or the text's end.
    names = id_names(len(first.pieces), (",", "|", "|")), id_names(len(second.pieces), (",", ";", ""))

    def chunks(column: pa.Array) -> Iterator[tuple[int, int, Alignment, list[str]]]:
        for start, end, _, _ in text_chunks(column):
            found = align(column.slice(start, end - start).to_pylist(), first, second)
            yield start, end, found, group_lists(found, end - start, names)

    return chunks


def _paths(vocabulary_dir: str | None) -> tuple[str, str]:
    folder = vocabulary_dir or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_VOCABULARY)


def token_groups(docs: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """The smallest groups of tokens that cover the same bytes: doc_id, groups (``a1,a2|b1;a3|b2,b3``).

    Odd rows are treated as in :func:`alignment_report`; texts without tokens have ''.
    """
    paths = _paths(vocabulary_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _aligned(paths)
        for batch in batches:
            for start, end, _, groups in chunks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), pa.array(groups, pa.string())], ["doc_id", "groups"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, groups string")


_BLOCKS = (
    "block long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>,"
    " n_group_links array<long>, groups_sha256 array<string>, pairs array<long>, holders array<long>, links binary"
)
_DOCUMENTS = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, n_group_links long"
)


#: Rows hold about a megabyte of text each, and Spark's reader unpacks many at once: small row groups bound that.
_SMALL_GROUPS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 4}


def place_type(n_pairs: int) -> np.dtype:
    """The smallest number type for places in a list of ``n_pairs`` id pairs."""
    return np.min_scalar_type(n_pairs)


def _blocks(paths: tuple[str, str]):
    """One row per block of documents: their figures, the id pairs linked in the block, and each link's place among those, in order within a document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _aligned(paths)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, end, found, groups in chunks(batch.column(1)):
                n = end - start
                per_token = np.diff(found.links.starts)
                pairs = np.repeat(found.ids[0] << ID_BITS, per_token) + found.ids[1][found.links.columns]
                docs = np.repeat(found.texts[0], per_token)
                distinct, place = np.unique(pairs, return_inverse=True)
                width = max(len(distinct), 1)
                # Only sums over a document's links are needed. In order, links of the same pair lie together and compress well.
                ordered = np.sort(docs * width + place)
                cells = ordered[np.diff(ordered, prepend=-1) > 0]
                sizes = [np.diff(g.starts) for g in found.groups]
                # Tokens that share a group: the row sizes give their number without listing them.
                shared = np.zeros(n, np.int64)
                np.add.at(shared, found.group_texts, sizes[0] * sizes[1])
                columns = [
                    batch.column(0).slice(start, n).to_pylist(),
                    *(np.bincount(t, minlength=n) for t in (*found.texts, found.group_texts, docs)),
                    shared,
                    [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups],
                    distinct,
                    np.bincount(cells % width, minlength=len(distinct)),
                ]
                types = [pa.int64()] * 6 + [pa.string()] + [pa.int64()] * 2
                links = (ordered % width).astype(place_type(len(distinct))).tobytes()
                lists = [pa.ListArray.from_arrays([0, len(c)], pa.array(c, t)) for c, t in zip(columns, types, strict=True)]
                names = [field.split()[0] for field in _BLOCKS.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *lists, pa.array([links], pa.binary())], names)
                number += 1

    return run


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up each document's links from the counts of its block's pairs."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k].values for name in batch.schema.names if name != "links"}
            links = np.frombuffer(batch.column("links")[k].as_buffer(), place_type(len(row["n"])))
            ends = np.cumsum(row["n_links"].to_numpy())
            sums = []
            for name in ("best", "n"):
                total = np.concatenate([[0], np.cumsum(row[name].to_numpy()[links])])[ends]
                sums.append(pa.array(np.diff(total, prepend=0)))
            figures = [row[c] for c in ("doc_ids", "n_a", "n_b", "n_groups", "n_links")]
            yield pa.RecordBatch.from_arrays(
                [*figures, *sums, row["groups_sha256"], row["n_group_links"]], [field.split()[0] for field in _DOCUMENTS.split(", ")]
            )


def pair_counts(blocks: DataFrame) -> DataFrame:
    """For each id pair the number ``n`` of documents that link it, and ``best``: 1 if its first id has no higher one."""
    # A first id has at most as many partners as the second vocabulary has ids.
    partners = Window.partitionBy(F.shiftright("pair", ID_BITS))
    return (
        blocks.select(F.explode(F.arrays_zip("pairs", "holders")).alias("entry"))
        .groupBy(F.col("entry.pairs").alias("pair"))
        .agg(F.sum("entry.holders").alias("n"))
        .withColumn("best", (F.col("n") == F.max("n").over(partners)).cast("long"))
    )


def alignment_report(docs: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer correspond in each text of ``docs(doc_id, text)``.

    Returns doc_id; n_a and n_b, the tokens of each; n_groups; n_links, the
    pairs of tokens that share bytes; n_best, the links whose id pair is the most
    frequent one of its first id; count_sum, the documents that hold the id pair, summed over the links;
    groups_sha256, a hash of the groups (see :func:`token_groups`); and
    n_group_links, the pairs of tokens that share a group.

    A NULL or empty text, and one that a tokenizer doesn't give back byte by byte, has
    no tokens: its figures are 0 and its hash is ''.  Repeated rows count as
    separate documents.  Other columns are ignored.  The vocabularies lie in
    ``vocabulary_dir`` (by default the folder named by TOKENIZER_DIR).
    """
    blocks = saved(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_blocks(_paths(vocabulary_dir)), _BLOCKS), "token-blocks", **_SMALL_GROUPS
    )
    of_block = (
        blocks.select("block", F.posexplode("pairs").alias("place", "pair"))
        .join(pair_counts(blocks), "pair")
        .groupBy("block")
        .agg(F.array_sort(F.collect_list(F.struct("place", "n", "best"))).alias("counts"))
    )
    none = F.array().cast("array<long>")
    return (
        blocks.drop("pairs", "holders")
        .join(of_block, "block", "left")
        .select(*(c for c in blocks.columns if c not in ("block", "pairs", "holders")), *(F.coalesce(f"counts.{c}", none).alias(c) for c in ("n", "best")))
        .mapInArrow(_documents, _DOCUMENTS)
    )
