"""Collocations: phrases of two to four words that stand together more often than their parts explain.

Counting follows the stripes pattern.  A prefix of k words keys a stripe: a
counter of the words that follow it.  Tasks build stripes of their own texts;
stripes of one prefix are merged by adding their counters word by word.  A
merged stripe tells three things at once: how often each longer phrase occurs
(its counters), how often the prefix itself occurs (their sum, since a last
counter holds all places without a frequent next word), and the largest count
of a phrase that continues the prefix (their maximum).

The prefixes grow by one word per pass.  A phrase can only be frequent if both
phrases that are one word shorter are, so each pass skips all others by a bitmap of
fixed size that the pass before has filled.  Wrongly set bits cost work, never
results.  A prefix with more than a thousandth of all words has its stripe
cut into slots by the next word, so no task merges a hot stripe whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from invoicelake.llm.storage import saved
from invoicelake.llm.text_arrays import LOWER, mix, runs, span_hashes, span_texts, text_chunks

MAX_WORDS = 4
MIN_COUNT = 30
#: A phrase goes if a longer one has at least this share of its count, in percent.
SUBSUMED_PERCENT = 80
PER_LANGUAGE = 2000
UNKNOWN_LANGUAGE = "und"

#: Bits of the bitmap of frequent phrases: 16 MB.
BITMAP_BITS = 27
#: Bits per row while the bitmap is put together; Spark's bitmap functions fix it.
_ROW_BITS = 15
#: Prefixes with more than 1 / HOT_SHARE of all words are hot: at most HOT_SHARE of them exist.
HOT_SHARE = 1000
SLOTS = 64
_CHUNK_BYTES = 4 << 20

#: True for the characters that end a piece of text: no phrase crosses them.
_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN_WORDS = _ENDS_PIECE.copy()
_BETWEEN_WORDS[[0x20, 0x09]] = True

_WEIGHTS = mix(np.arange(1, MAX_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


class Frequent(NamedTuple):
    """What a pass needs to know of the phrases that may be its prefixes."""

    bits: np.ndarray
    hot: np.ndarray

    def holds(self, keys: np.ndarray) -> np.ndarray:
        at = keys >> np.uint64(64 - BITMAP_BITS)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _language_keys(languages: pa.Array) -> np.ndarray:
    coded = languages.dictionary_encode()
    keys = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in coded.dictionary.to_pylist()]
    return np.array(keys, np.uint64)[np.asarray(coded.indices)] if keys else np.zeros(0, np.uint64)


def _phrase_keys(words: np.ndarray, languages: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit key for the phrase of ``size`` words that begins at each word."""
    keys = languages[: max(len(words) - size + 1, 0)].copy()
    for k in range(size):
        keys += words[k : k + len(keys)] * _WEIGHTS[k]
    return mix(keys)


def _stripes(size: int, frequent: Frequent | None):
    """Stripes of all prefixes of ``size`` words, from (lang, text) rows."""

    def stripes_of(languages: pa.Array, keys: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch | None:
        data = LOWER[data]
        starts, ends = runs(~_BETWEEN_WORDS[data], offsets)
        if len(starts) < max(size, 1):
            return None
        words = span_hashes(data, starts, ends)
        row = np.searchsorted(offsets, starts, side="right") - 1
        piece = np.cumsum(_ENDS_PIECE[data])[starts] + row * np.int64(len(data) + 1)
        prefixes = _phrase_keys(words, keys[row], size)
        at = np.arange(len(prefixes))
        if size:
            known = (piece[: len(at)] == piece[size - 1 :]) & frequent.holds(prefixes)
            # A longer phrase can be frequent only if it also ends with a frequent one.
            follows = np.zeros(len(at), dtype=bool)
            follows[:-1] = (piece[: len(at) - 1] == piece[size:]) & known[1:]
            at = at[known]
            hot = np.isin(prefixes[at], frequent.hot)
        else:
            at = at[: len(words)]
            follows, hot = np.ones(len(at), dtype=bool), np.ones(len(at), dtype=bool)
        if not len(at):
            return None
        following = np.where(follows[at], words[np.minimum(at + size, len(words) - 1)], np.uint64(0))
        _, first, counts = np.unique(mix(prefixes[at] + following * _WEIGHTS[0]), return_index=True, return_counts=True)
        slots = np.where(hot, following % np.uint64(SLOTS), np.uint64(0))[first]
        order = np.lexsort((slots, prefixes[at[first]]))
        first, counts, slots = first[order], counts[order], slots[order]
        at, follows = at[first], follows[at[first]]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (prefixes[at[1:]] != prefixes[at[:-1]]) | (slots[1:] != slots[:-1])
        bounds = pa.array(np.append(np.flatnonzero(new), len(at)), pa.int32())
        distinct, place, number = np.unique(words, return_index=True, return_inverse=True)
        texts = span_texts(data, starts[place], ends[place])
        heads = at[new]
        parts = [texts.take(pa.array(number[heads + k])) for k in range(size)]
        prefix = pc.binary_join_element_wise(*parts, " ") if parts else pa.array([""] * len(heads))
        next_words = texts.take(pa.array(number[np.minimum(at + size, len(words) - 1)], mask=~follows))
        return pa.RecordBatch.from_arrays(
            [
                languages.take(pa.array(row[heads])),
                prefix,
                pa.array(slots[new].astype(np.int32)),
                pa.ListArray.from_arrays(bounds, next_words),
                pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int64())),
            ],
            ["lang", "prefix", "slot", "next_words", "counts"],
        )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column(0)
            keys = _language_keys(languages)
            for first, end, data, offsets in text_chunks(batch.column(1), _CHUNK_BYTES):
                found = stripes_of(languages.slice(first, end - first), keys[first:end], data, offsets)
                if found is not None:
                    yield found

    return build


def _merged(stripes: DataFrame, min_count: int) -> DataFrame:
    """Add up the stripes of each prefix: (lang, prefix, slot, next_word, n).

    Next words of phrases below ``min_count`` go into the counter without a word.
    All steps after the shuffle work on one slot of one prefix.
    """
    slot = ("lang", "prefix", "slot")
    return (
        stripes.repartition(*slot)
        .select(*slot, F.explode(F.arrays_zip("next_words", "counts")).alias("entry"))
        .groupBy(*slot, F.col("entry.next_words").alias("next_word"))
        .agg(F.sum("entry.counts").alias("n"))
        .groupBy(*slot, F.when(F.col("n") >= min_count, F.col("next_word")).alias("next_word"))
        .agg(F.sum("n").alias("n"))
    )


def _longer_phrases(merged: DataFrame) -> DataFrame:
    return merged.filter("next_word is not null").select(
        "lang", F.when(F.col("prefix") == "", F.col("next_word")).otherwise(F.concat_ws(" ", "prefix", "next_word")).alias("phrase"), "n"
    )


def _frequent(phrases: DataFrame, size: int, total: int) -> Frequent:
    """The bitmap and the hot ones of ``phrases(lang, phrase, n)`` of ``size`` words each."""

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = _language_keys(batch.column(0))
            for first, end, data, offsets in text_chunks(batch.column(1)):
                words = span_hashes(data, *runs(~_BETWEEN_WORDS[data], offsets))
                keys = _phrase_keys(words, np.repeat(languages[first:end], size), size)[::size]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column(2).slice(first, end - first)], ["key", "n"])

    keys = saved(phrases.mapInArrow(keys_of, "key long, n long"), "phrase-keys")
    place = F.shiftrightunsigned("key", 64 - BITMAP_BITS)
    rows = (
        keys.groupBy(F.shiftright(place, _ROW_BITS).alias("row"))
        .agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << _ROW_BITS) - 1))).alias("bits"))
        .collect()
    )
    bits = np.zeros((1 << (BITMAP_BITS - _ROW_BITS), 1 << (_ROW_BITS - 3)), np.uint8)
    for r in rows:
        bits[r["row"]] = np.frombuffer(r["bits"], np.uint8)
    hot = keys.filter(F.col("n") * HOT_SHARE > total).select("key").collect()
    return Frequent(bits.ravel(), np.array([r["key"] for r in hot], np.int64).view(np.uint64))


def mine_collocations(docs: DataFrame, min_count: int = MIN_COUNT, per_language: int = PER_LANGUAGE) -> DataFrame:
    """The strongest collocations of each language of ``docs(lang, text)``.

    Texts are lower-cased (A-Z), cut at ``. , ; : ! ?`` and line breaks, and
    split into words at blanks and tabs; no phrase crosses a cut.  A candidate has
    two to four words and occurs at least ``min_count`` times in its language.
    Cut after its first k words, its parts occur l and r times; its score is
    2,000,000 a / (l + r), rounded down, at the cut where that is lowest (of equal
    ones the first).  A candidate goes if a longer candidate that contains
    it occurs at least 80% as often.

    Returns lang, rank (from 1: by score, then a, both falling, then phrase), phrase,
    a, l, r, n (words of the language), score and cut (k).

    A NULL language counts as ``und``, a NULL text as empty.  Repeated rows count as
    often as they come.  Other columns are ignored.  Without a candidate the
    result is empty.
    """
    texts = docs.filter("text is not null").select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    schema = "lang string, prefix string, slot int, next_words array<string>, counts array<long>"
    levels: list[DataFrame] = []
    frequent, total = None, 0
    for size in range(MAX_WORDS):
        if size:
            phrases = _longer_phrases(levels[-1])
            total = total or levels[0].agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
            frequent = _frequent(phrases, size, total)
        levels.append(saved(_merged(texts.mapInArrow(_stripes(size, frequent), schema), min_count), "stripes"))

    words = levels[0].groupBy(F.col("lang").alias("word_lang")).agg(F.sum("n").alias("n"))
    stripes = levels[1]
    candidates = _longer_phrases(levels[1])
    for level in levels[2:]:
        stripes, candidates = stripes.union(level), candidates.union(_longer_phrases(level))
    prefixes = saved(
        stripes.groupBy("lang", "prefix").agg(
            F.sum("n").alias("total"), F.max(F.when(F.col("next_word").isNotNull(), F.col("n"))).alias("longer")
        ),
        "prefixes",
    )
    candidates = candidates.select("lang", "phrase", F.split("phrase", " ").alias("words"), F.col("n").alias("a"))

    # A longer phrase never occurs more often than one inside it, so phrases of one more word decide.
    begun_earlier = (
        candidates.filter(F.size("words") > 2)
        .groupBy("lang", F.expr("array_join(slice(words, 2, size(words) - 1), ' ')").alias("phrase"))
        .agg(F.max("a").alias("earlier"))
    )
    continued = prefixes.select("lang", F.col("prefix").alias("phrase"), "longer")
    kept = (
        candidates.join(continued, ["lang", "phrase"], "left")
        .join(begun_earlier, ["lang", "phrase"], "left")
        .filter(100 * F.coalesce(F.greatest("longer", "earlier"), F.lit(0)) < SUBSUMED_PERCENT * F.col("a"))
    )
    left = prefixes.select("lang", F.col("prefix").alias("left"), F.col("total").alias("l"))
    right = prefixes.select("lang", F.col("prefix").alias("right"), F.col("total").alias("r"))
    scored = (
        kept.select("lang", "phrase", "words", "a", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut"))
        .withColumn("left", F.expr("array_join(slice(words, 1, cut), ' ')"))
        .withColumn("right", F.expr("array_join(slice(words, cut + 1, size(words) - cut), ' ')"))
        .join(left, ["lang", "left"])
        .join(right, ["lang", "right"])
        # Decimals, as the product may pass 64 bits.
        .withColumn("score", F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
        .select("lang", "phrase", "a", "lowest.*")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= per_language)
        .join(words, F.col("lang") == F.col("word_lang"))
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score", "cut")
    )
