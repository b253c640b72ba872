from __future__ import annotations

import numpy as np
import pyarrow as pa

from invoicelake.llm.language_id import _Lookup, _word_scores, identify_language, language_scores, train_languages


def test_forward_pass_sums_all_segmentations():
    pieces = {b" ": 0.1, b"a": 0.2, b"b": 0.1, b"ab": 0.3, b" a": 0.2, b"ba": 0.1}
    packed = {int.from_bytes(p, "big"): c for p, c in pieces.items()}
    keys = np.array(sorted(packed), np.uint64)
    chances = np.array([[packed[int(k)]] for k in keys] + [[0.0]])

    def total(word: bytes) -> float:
        return 1.0 if not word else sum(c * total(word[len(p) :]) for p, c in pieces.items() if word.startswith(p))

    data = np.frombuffer(b"abba", np.uint8)
    score = _word_scores(data, np.array([0, 1]), np.array([4, 4]), _Lookup(keys), chances)
    assert np.allclose(np.exp(score[:, 0]), [total(b" abba"), total(b" bba")])


def test_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = identify_language(docs).join(docs.select("doc_id", "lang"), "doc_id")
    rows = found.filter("held_out and lang is not null and lang_pred <> 'und'").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)


def test_words_of_any_length():
    texts, names = pa.array(["abc abd", "xyz xyw"]), np.array(["one", "two"], object)
    model = train_languages(texts, names, np.arange(1, 256, dtype=np.uint64))
    best, score = language_scores(pa.array(["b" * 100_000, "zz", "12", None, ""]), model, _Lookup(model.pieces))
    assert best.tolist() == [0, 1, -1, -1, -1] and score[0] > 0.99


def test_odd_rows(odd_docs, no_docs):
    found = identify_language(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert all(r.lang_pred == "und" and r.score == 0 for r in found if r.doc_id in (2, 3, 4, 8, 9))
    assert identify_language(no_docs).count() == 0
    assert {r.lang_pred for r in identify_language(odd_docs, no_docs).collect()} == {"und"}


def test_signs_are_no_letters(spark):
    rows = [(k, f"der Hund läuft {k}", "de") for k in range(30)] + [(100, "100 € – 200 €", None), (101, "Ä", None)]
    found = {r.doc_id: r for r in identify_language(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert (found[100].lang_pred, found[100].score) == ("und", 0.0) and found[101].lang_pred == "de"
