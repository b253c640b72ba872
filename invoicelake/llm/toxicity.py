"""Toxicity scores from subword-bag embeddings.

A word is the bag of its character n-grams (2 to 5 bytes, with marks at both
ends).  The embeddings of the bag are averaged and go into a linear softmax, so
a misspelt word scores like the word it shares its n-grams with.  A document is
as toxic as its most toxic words: their softmax outputs are pooled smoothly, so
that one insult counts in a text of any length.

Embeddings and softmax are trained together in numpy on a bounded sample.
For scoring, softmax weights and embeddings multiply to one number per n-gram;
every task then scores its texts with a few passes over their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoicelake.llm.text_arrays import LOWER, mix, runs, span_hashes, text_chunks
from invoicelake.llm.training_samples import labelled_sample

NGRAMS = (3, 4, 5)
BUCKET_BITS = 18
DIMENSIONS = 4
#: Most documents of each label that training reads.
PER_LABEL = 3000
FOLDS = 5

_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[ord("a") : ord("z") + 1] = True
_IS_LETTER[ord("0") : ord("9") + 1] = True
_IS_LETTER[0x80:] = True
_MARK = np.uint64(0x2545F4914F6CDD1D)


class Toxicity(NamedTuple):
    """One weight per n-gram bucket, and how pooled word scores become a probability."""

    weights: np.ndarray
    slope: float
    offset: float
    empty: float


def _ngrams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, word index) of all n-grams and of each whole word."""
    word_of = np.repeat(np.arange(len(starts)), ends - starts)
    inner = np.arange(len(word_of)) - np.repeat(np.cumsum(ends - starts) - (ends - starts), ends - starts)
    at = np.repeat(starts, ends - starts) + inner
    left = np.repeat(ends, ends - starts) - at
    buckets, owners = [span_hashes(data, starts, ends) ^ _MARK], [np.arange(len(starts))]
    code = np.zeros(len(at), np.uint64)
    padded = np.concatenate([data, np.zeros(max(NGRAMS), np.uint8)])
    for n in range(1, max(NGRAMS) + 1):
        code = (code << np.uint64(8)) | padded[at + n - 1]
        if n in NGRAMS:
            fits = left >= n
            first, last = (inner == 0)[fits], (left == n)[fits]
            # A prefix and a suffix have buckets of their own.
            edge = (first.astype(np.uint64) + np.uint64(2) * last.astype(np.uint64)) << np.uint64(56)
            buckets.append(code[fits] | edge | np.uint64(n) << np.uint64(48))
            owners.append(word_of[fits])
    hashed = mix(np.concatenate(buckets)) >> np.uint64(64 - BUCKET_BITS)
    return hashed.astype(np.int32), np.concatenate(owners)


def _words(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    for first, end, data, offsets in text_chunks(column):
        data = LOWER[data]
        starts, ends = runs(_IS_LETTER[data], offsets)
        yield first, end, data, starts, ends, np.searchsorted(starts, offsets)


def train_toxicity(texts: pa.Array, toxic: np.ndarray, epochs: int = 12, rate: float = 0.5) -> Toxicity:
    """Fit embeddings and softmax to whole documents.

    The n-gram embeddings start from how much more often an n-gram's words
    come in toxic documents, then gradient steps train them and the softmax
    weights together.  Every fourth document stays out of this: on those the
    word scores are turned into probabilities, which documents seen in training
    would make too sure.  Without documents of both labels every score is 0.5.
    """
    size = 1 << BUCKET_BITS
    if len(toxic) == 0 or toxic.min() == toxic.max():
        return Toxicity(np.zeros(size, np.float32), 0.0, 0.0, 0.5)
    # Distinct words of the sample and the documents that hold them.
    word_ids: dict[int, int] = {}
    word_grams: list[np.ndarray] = []
    doc_words: list[np.ndarray] = []
    for first, end, data, starts, ends, bounds in _words(texts):
        hashes = span_hashes(data, starts, ends)
        distinct, at, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        buckets, owners = _ngrams(data, starts[at], ends[at])
        order = np.argsort(owners, kind="stable")
        groups = np.split(buckets[order], np.cumsum(np.bincount(owners, minlength=len(at)))[:-1])
        ids = np.empty(len(distinct), np.int64)
        for k, (key, grams) in enumerate(zip(distinct.tolist(), groups, strict=True)):
            known = word_ids.setdefault(key, len(word_ids))
            ids[k] = known
            if known == len(word_grams):
                word_grams.append(grams)
        for row in range(end - first):
            doc_words.append(np.unique(ids[inverse[bounds[row] : bounds[row + 1]]]))
    lengths = np.array([len(g) for g in word_grams])
    grams, gram_word = np.concatenate(word_grams), np.repeat(np.arange(len(lengths)), lengths)
    doc_of = np.repeat(np.arange(len(doc_words)), [len(w) for w in doc_words])
    words = np.concatenate(doc_words)
    n_words, n_docs = len(lengths), len(doc_words)

    def spread(values: np.ndarray) -> np.ndarray:
        return np.bincount(gram_word, values[grams], n_words) / lengths

    fitted = np.arange(n_docs) % 4 != 0
    if len({*toxic[fitted]}) < 2 or len({*toxic[~fitted]}) < 2:
        fitted = np.ones(n_docs, dtype=bool)
    counts = [np.bincount(words[(toxic == y)[doc_of] & fitted[doc_of]], minlength=n_words) for y in (0, 1)]
    seen = [np.bincount(grams, np.repeat(c, lengths), size) for c in counts]
    docs_of = [((toxic == y) & fitted).sum() for y in (0, 1)]
    ratio = np.log((seen[1] + 1) / (docs_of[1] + 2)) - np.log((seen[0] + 1) / (docs_of[0] + 2))
    rng = np.random.default_rng(7)
    table = rng.normal(0, 0.01, (size, DIMENSIONS))
    table[:, 0] = ratio
    softmax = rng.normal(0, 0.01, DIMENSIONS)
    softmax[0] = 1.0
    offset, memory = -4.0, np.full(size, 1e-8)
    sharpness = 4.0
    for _ in range(epochs):
        word_score = spread(table @ softmax)
        # Smooth maximum over a document's words.
        top = np.full(n_docs, -np.inf)
        np.maximum.at(top, doc_of, word_score[words])
        raised = np.exp(sharpness * (word_score[words] - top[doc_of]))
        total = np.bincount(doc_of, raised, n_docs)
        pooled = np.where(total > 0, top + np.log(np.maximum(total, 1)) / sharpness, 0.0)
        pooled = np.where(np.isfinite(pooled), pooled, 0.0)
        error = 1 / (1 + np.exp(-np.clip(pooled + offset, -30, 30))) - toxic
        error *= fitted
        blame = np.bincount(words, error[doc_of] * raised / total[doc_of], n_words)
        gradient = np.bincount(grams, np.repeat(blame / lengths, lengths), size)
        memory += gradient**2
        step = rate * gradient / np.sqrt(memory)
        softmax_gradient = gradient @ table
        table -= step[:, None] * softmax[None, :]
        softmax -= 0.1 * softmax_gradient / (np.abs(softmax_gradient).max() + 1e-9)
        offset -= 0.5 * error.mean()
    weights = (table @ softmax).astype(np.float32)
    word_score = spread(weights)
    best = np.full(n_docs, np.nan)
    has = np.bincount(doc_of, minlength=n_docs) > 0
    best[has] = np.maximum.reduceat(word_score[words], np.searchsorted(doc_of, np.flatnonzero(has)))
    # Logistic fit of the document score, by Newton steps.
    judged = has & (~fitted if not fitted.all() else fitted)
    x = np.column_stack([best[judged], np.ones(judged.sum())])
    y, fit = toxic[judged].astype(float), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        fit -= np.linalg.solve(curve, x.T @ (p - y) + 1e-2 * fit)
    empty = toxic[~has].mean() if (~has).any() else 0.0
    return Toxicity(weights, float(fit[0]), float(fit[1]), float(min(empty, 0.49)))


def toxicity_scores(column: pa.Array, model: Toxicity) -> np.ndarray:
    """Probability that each whole text is toxic."""
    scores = np.full(len(column), model.empty)
    for first, end, data, starts, ends, bounds in _words(column):
        if not len(starts):
            continue
        buckets, owners = _ngrams(data, starts, ends)
        word_score = np.bincount(owners, model.weights[buckets], len(starts)) / np.bincount(owners, minlength=len(starts))
        has = np.flatnonzero(np.diff(bounds))
        best = np.maximum.reduceat(word_score, bounds[has])
        scores[first + has] = 1 / (1 + np.exp(-np.clip(model.slope * best + model.offset, -30, 30)))
    return scores


def score_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> DataFrame:
    """Toxicity of every document of ``docs(doc_id, text)``.

    Trains on at most ``per_label`` documents of each value of
    ``labels(doc_id, toxic)``, leaving out the first of ``FOLDS`` folds, and
    scores all texts whole.  Returns doc_id, held_out, score (0 to 1) and
    predicted (1 from a score of 0.5).  NULL and empty texts get the share of
    toxic ones among the sample's empty texts, always under 0.5.
    """
    known = labels.filter(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS != 0).select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    )
    counts = dict(known.filter("label is not null").groupBy("label").count().collect())
    sample = labelled_sample(docs, known.distinct(), per_label).orderBy("doc_id", "label").toArrow()
    model = train_toxicity(sample.column("text").combine_chunks(), np.asarray(sample.column("label"), np.int64))
    if model.slope:
        # The sample holds relatively more of the rarer label than all documents do.
        shares = [counts[label] / min(counts[label], per_label) for label in (0, 1)]
        model = model._replace(offset=model.offset + float(np.log(shares[1] / shares[0])))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(toxicity_scores(batch.column(1), model))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.select(
        "doc_id",
        F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
