"""Language identification by unigram pieces, summed over all segmentations.

The pieces come from a fixed public vocabulary.  Each language has its own
piece probabilities.  The probability of a word is the sum over every way to
cut it into pieces, which a forward pass over its bytes gives; a text scores
the sum of its words' log-probabilities.  Training repeats the forward pass
with its mirror image to count how often each piece is expected (EM).

Words recur, so a task scores each distinct word of a chunk once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoicelake.llm.text_arrays import LOWER, runs, span_hashes, text_chunks
from invoicelake.llm.training_samples import labelled_sample

VOCABULARY_FILE = "piece_bpe_32k.model"
#: A piece fits into one 64-bit number.
MAX_PIECE = 8
#: Longer runs of letters are scored in parts of this many bytes.
MAX_WORD = 48
#: Most documents of each language that training reads.
PER_LANGUAGE = 300
FOLDS = 3
UNKNOWN = "und"
#: Keeps products of piece probabilities within range: each byte is scaled by it.
_PER_BYTE = 16.0
_TABLE_BITS = 20

_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[ord("a") : ord("z") + 1] = True
_IS_LETTER[0x80:] = True


class LanguageModel(NamedTuple):
    """Sorted packed pieces and their probabilities, a column per language."""

    languages: list[str]
    pieces: np.ndarray
    chances: np.ndarray


def vocabulary_pieces(path: str) -> np.ndarray:
    """Lower-case letter pieces of a vocabulary file, packed; a leading blank marks a word start."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    packed = {byte for byte in range(1, 256)}
    for k in range(model.get_piece_size()):
        piece = model.id_to_piece(k).replace("▁", " ").lower().encode()
        if 0 < len(piece) <= MAX_PIECE and all(_IS_LETTER[b] or (b == 0x20 and not i) for i, b in enumerate(piece)):
            packed.add(int.from_bytes(piece, "big"))
    return np.array(sorted(packed), np.uint64)


class _Lookup:
    """Piece number of packed bytes, or the count of pieces for no piece."""

    def __init__(self, pieces: np.ndarray):
        self.pieces = np.append(pieces, np.uint64(0))
        self.none = len(pieces)
        # Most keys are found by one hashed read; the few that share a slot are searched.
        slots = self._slot(pieces)
        self.table = np.full(1 << _TABLE_BITS, self.none, np.int32)
        self.table[slots] = np.arange(len(pieces))
        self.shared = np.zeros(1 << _TABLE_BITS, dtype=bool)
        self.shared[np.flatnonzero(np.bincount(slots, minlength=1 << _TABLE_BITS) > 1)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slot(keys)
        found = self.table[slots]
        found = np.where(self.pieces[found] == keys, found, self.none)
        again = np.flatnonzero(self.shared[slots])
        if len(again):
            at = np.searchsorted(self.pieces[:-1], keys[again])
            at = np.minimum(at, self.none - 1)
            found[again] = np.where(self.pieces[at] == keys[again], at, self.none)
        return found


def _word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes and the spans of their words, at most ``MAX_WORD`` bytes each."""
    data = LOWER[data]
    # Latin capitals with accents: second byte after 0xC3.
    capital = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
    data[capital] += 0x20
    starts, ends = runs(_IS_LETTER[data], offsets)
    parts = (ends - starts + MAX_WORD - 1) // MAX_WORD
    if len(parts) and parts.max() > 1:
        inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        ends = np.minimum(np.repeat(starts, parts) + (inner + 1) * MAX_WORD, np.repeat(ends, parts))
        starts = np.repeat(starts, parts) + inner * MAX_WORD
    return data, starts, ends


def _lattice(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lookup: _Lookup) -> tuple[np.ndarray, dict]:
    """Lengths of the words, longest first, and the piece numbers of each (end, length)."""
    lengths = ends - starts + 1
    letters = np.zeros((len(starts), int(lengths.max())), np.uint8)
    letters[:, 0] = 0x20
    for i in range(1, letters.shape[1]):
        alive = lengths > i
        letters[alive, i] = data[starts[alive] + i - 1]
    pieces = {}
    for end in range(1, letters.shape[1] + 1):
        n = int(np.searchsorted(-lengths, -end, side="right"))
        key = np.zeros(n, np.uint64)
        for size in range(1, min(MAX_PIECE, end) + 1):
            key |= letters[:n, end - size].astype(np.uint64) << np.uint64(8 * (size - 1))
            pieces[end, size] = lookup(key)
    return lengths, pieces


def _forward(lengths: np.ndarray, pieces: dict, scaled: np.ndarray) -> np.ndarray:
    """Summed probability of all segmentations up to each byte."""
    reach = np.zeros((int(lengths.max()) + 1, len(lengths), scaled.shape[1]))
    reach[0] = 1.0
    for (end, size), found in pieces.items():
        reach[end, : len(found)] += reach[end - size, : len(found)] * scaled[found] * _PER_BYTE**size
    return reach


def _word_scores(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lookup: _Lookup, scaled: np.ndarray) -> np.ndarray:
    """Log-probability of each word in each language."""
    order = np.argsort(starts - ends, kind="stable")
    scores = np.empty((len(starts), scaled.shape[1]))
    for at in range(0, len(order), 1 << 14):
        part = order[at : at + (1 << 14)]
        lengths, pieces = _lattice(data, starts[part], ends[part], lookup)
        reach = _forward(lengths, pieces, scaled)
        total = reach[lengths, np.arange(len(part))]
        scores[part] = np.log(total) - lengths[:, None] * np.log(_PER_BYTE)
    return scores


def train_languages(texts: pa.Array, languages: np.ndarray, pieces: np.ndarray, rounds: int = 4) -> LanguageModel:
    """Piece probabilities of each language by EM over all segmentations."""
    names = sorted(set(languages.tolist()))
    lookup, chances = _Lookup(pieces), np.zeros((len(pieces) + 1, len(names)))
    for k, name in enumerate(names):
        words: dict[bytes, int] = {}
        for _, _, data, offsets in text_chunks(texts.filter(pa.array(languages == name))):
            data, starts, ends = _word_spans(data, offsets)
            _, at, count = np.unique(span_hashes(data, starts, ends), return_index=True, return_counts=True)
            raw = data.tobytes()
            for a, b, n in zip(starts[at].tolist(), ends[at].tolist(), count.tolist(), strict=True):
                words[raw[a:b]] = words.get(raw[a:b], 0) + n
        chance = np.append(np.full(len(pieces), 1 / len(pieces)), 0.0)
        ordered = sorted(words, key=lambda w: (-len(w), w))
        for _ in range(rounds if ordered else 0):
            expected = np.full(len(pieces) + 1, 0.01)
            for at in range(0, len(ordered), 1 << 14):
                part = ordered[at : at + (1 << 14)]
                data = np.frombuffer(b"".join(part), np.uint8)
                ends = np.cumsum([len(w) for w in part])
                starts = ends - np.array([len(w) for w in part])
                lengths, found = _lattice(data, starts, ends, lookup)
                scaled = chance[:, None]
                reach = _forward(lengths, found, scaled)[:, :, 0]
                rest = np.zeros_like(reach)
                rest[lengths, np.arange(len(part))] = 1.0
                weight = np.array([words[w] for w in part]) / reach[lengths, np.arange(len(part))]
                for (end, size), piece in reversed(found.items()):
                    n = len(piece)
                    passed = chance[piece] * _PER_BYTE**size * rest[end, :n]
                    expected += np.bincount(piece, reach[end - size, :n] * passed * weight[:n], len(expected))
                    rest[end - size, :n] += passed
            chance = expected / expected[:-1].sum()
            chance[-1] = 0.0
        chances[:, k] = chance
    return LanguageModel(names, pieces, chances)


def language_scores(column: pa.Array, model: LanguageModel, lookup: _Lookup) -> tuple[np.ndarray, np.ndarray]:
    """(language number or -1, probability among the languages) of each whole text."""
    best, score = np.full(len(column), -1), np.zeros(len(column))
    if not model.languages:
        return best, score
    for first, end, data, offsets in text_chunks(column):
        data, starts, ends = _word_spans(data, offsets)
        if not len(starts):
            continue
        _, at, inverse = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        words = _word_scores(data, starts[at], ends[at], lookup, model.chances)
        bounds = np.searchsorted(starts, offsets)
        has = np.flatnonzero(np.diff(bounds))
        total = np.add.reduceat(words[inverse], bounds[has], axis=0)
        share = np.exp(total - total.max(axis=1, keepdims=True))
        best[first + has] = total.argmax(axis=1)
        score[first + has] = (share / share.sum(axis=1, keepdims=True)).max(axis=1)
    return best, score


def identify_language(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    vocabulary_dir: str | None = None,
    per_language: int = PER_LANGUAGE,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Language of every text of ``docs(doc_id, text)``.

    Learns from ``labelled(doc_id, text, lang)`` (by default ``docs``), leaving
    out one of ``FOLDS`` folds, from at most ``per_language`` documents of each
    language.  The vocabulary lies in ``vocabulary_dir`` (by default the
    folder named by TOKENIZER_DIR).  Returns doc_id, the columns in ``carry``,
    held_out, lang_pred and score, the prediction's probability among the
    learned languages.

    Texts that are NULL or have no letter get ``und`` and score 0, as does every
    text when there is nothing to learn from.
    """
    labelled = docs if labelled is None else labelled
    in_sample = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS != 1
    known = labelled.filter(in_sample & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = labelled_sample(
        labelled, known.select("doc_id", F.col("lang").alias("label")).distinct(), per_language
    ).orderBy("doc_id", "label").toArrow()
    pieces = vocabulary_pieces(os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    model = train_languages(
        sample.column("text").combine_chunks(), np.array(sample.column("label").to_pylist(), object), pieces
    )
    names = pa.array([*model.languages, UNKNOWN], pa.string())

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _Lookup(model.pieces)
        for batch in batches:
            best, score = language_scores(batch.column("text"), model, lookup)
            lettered = np.array(pc.match_substring_regex(batch.column("text"), r"\p{L}").fill_null(False))
            best, score = np.where(lettered, best, -1), np.where(lettered, score, 0.0)
            found = names.take(pa.array(np.where(best < 0, len(names) - 1, best)))
            kept = [name for name in batch.schema.names if name != "text" or "text" in carry]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), found, pa.array(score)], [*kept, "lang_pred", "score"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), *carry, *(["text"] if "text" not in carry else []))
    layout = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "text" or "text" in carry]
    scored = rows.mapInArrow(identify, ", ".join([*layout, "lang_pred string", "score double"]))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 1, F.lit(False))
    return scored.select("doc_id", *carry, held_out.alias("held_out"), "lang_pred", "score")
