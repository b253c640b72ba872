from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq

from invoicelake.llm.quality_rules import judge_quality


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_plain_counting(spark, sf01):
    rows = {r["doc_id"]: r["text"] for r in pq.read_table(f"{sf01}/documents.parquet", columns=["doc_id", "text"]).to_pylist()}
    found = judge_quality(spark.read.parquet(f"{sf01}/documents.parquet")).collect()
    assert len(found) == len(rows)
    for r in found:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == measures(rows[r.doc_id]), r.doc_id
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_verdicts_agree_with_labels(spark, sf01):
    """Good documents stay; most documents labelled as bad go."""
    verdicts = judge_quality(spark.read.parquet(f"{sf01}/documents.parquet"))
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = verdicts.join(labels, "doc_id").filter("n_words >= 50").select("quality", "kept").collect()
    kept = {q: [r.kept for r in rows if r.quality == q] for q in (0, 1)}
    assert sum(kept[1]) > 0.97 * len(kept[1])
    assert sum(kept[0]) < 0.4 * len(kept[0])


def numbered_text(k, length=5):
    """A made-up text of 80 different words of one length."""
    return " ".join(f"{(k * 80 + i) * 7919 % 10**length:0{length}d}".translate(str.maketrans("0123456789", "abcdefghij")) for i in range(80))


def test_junk_in_a_source_does_not_raise_its_limit(spark):
    """Half and all of a source are made-up symbol junk; the other sources are clean."""
    rows = [(k, numbered_text(k), "en", f"clean{k % 4}") for k in range(2400)]
    for source, share in (("half", 2), ("whole", 1)):
        rows += [(len(rows) + k, numbered_text(k).replace("a", "#|") if k % share == 0 else numbered_text(k), "en", source) for k in range(400)]
    texts = {row[0]: row[1] for row in rows}
    for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect():
        assert r.kept == ("#" not in texts[r.doc_id]), r


def test_rare_languages_keep_their_long_words(spark):
    """Made-up texts with few blanks stay, however few there are and whether from one source or several."""
    rows = [(k, numbered_text(k), "en", f"s{k % 4}") for k in range(2400)]
    for lang, n, sources in (("th", 199, 1), ("ja", 200, 1), ("zh", 20, 3), ("lo", 3, 1)):
        rows += [(len(rows) + k, numbered_text(k, 24 + k % 12), lang, f"s{k % sources}") for k in range(n)]
    found = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert [r.doc_id for r in found if not r.kept] == []


def test_odd_rows(odd_docs, no_docs):
    found = judge_quality(odd_docs).collect()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert len(found) == odd_docs.count()
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(texts[r.doc_id])
    assert judge_quality(no_docs).count() == 0
