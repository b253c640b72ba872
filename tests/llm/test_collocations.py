from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from invoicelake.llm.collocations import mine_collocations


def brute_force(rows, min_count=30, top=2000):
    """Count every phrase of every piece in dictionaries, as the definition says."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            for size in range(1, 5):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        gone = set()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    if 100 * a >= 80 * f[p[i : i + size]]:
                        gone.add(p[i : i + size])
        ranked = []
        for p, a in candidates.items():
            if p not in gone:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]], k))
        for rank, (score, a, phrase, left, right, k) in enumerate(sorted(ranked)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, words[lang], -score, k))
    return out


def test_equals_counting_every_phrase(spark, sf01):
    rows = pq.read_table(f"{sf01}/documents.parquet", columns=["lang", "text"]).to_pylist()
    expected = brute_force([(r["lang"], r["text"]) for r in rows])
    found = mine_collocations(spark.read.parquet(f"{sf01}/documents.parquet")).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 100


def test_cuts_ties_and_subsumption(spark):
    rows = [
        ("en", "New York City. new york! New\tYork  city, the city; the york"),
        ("en", "the the the the the\nthe the"),
        ("de", "new york city : new york city"),
        (None, "ß Straße ß Straße ß\rstraße ß straße\x00 x"),
        ("en", None),
        ("en", ""),
        (None, " \t.\n"),
    ] * 2
    for least in (2, 4, 6):
        found = mine_collocations(spark.createDataFrame(rows, "lang string, text string"), least, 5).collect()
        assert {tuple(r) for r in found} == brute_force(rows, least, 5)


def test_odd_rows(odd_docs, no_docs):
    rows = [(r.lang, r.text) for r in odd_docs.collect()]
    assert {tuple(r) for r in mine_collocations(odd_docs).collect()} == brute_force(rows)
    assert mine_collocations(no_docs).count() == 0
