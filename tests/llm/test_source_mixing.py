from __future__ import annotations

from collections import defaultdict

import pytest

from invoicelake.llm.source_mixing import mix_sources


def expected_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, fixed = sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in fixed]
        level = (total - sum(fixed.values())) / max(1, sum(weights[s] for s in rest))
        above = {s: 3 * sizes[s] for s in rest if level * weights[s] > 3 * sizes[s]}
        if not above:
            return fixed | {s: level * weights[s] for s in rest}
        fixed |= above


def check(rows):
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
        assert 0 <= r.taken <= 3 * r.size and r.taken == r.repeats * r.size
    targets = expected_targets(sizes)
    for r in rows:
        assert r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source]
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= largest[s] + 1, s
    return sum(taken.values()), sum(sizes.values())


def test_sources_come_near_their_targets(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    rows = mix_sources(docs).collect()
    assert {r.doc_id: r.size for r in rows} == {r.doc_id: len((r.text or "").encode().split()) for r in docs.collect()}
    taken, budget = check(rows)
    assert 0.99 * budget < taken <= budget
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted((r.doc_id, r.taken) for r in rows) == sorted((r.doc_id, r.taken) for r in again)


def test_small_sources_repeat_and_pass_on_the_excess(spark):
    rows = [(i, "w " * 10, "big") for i in range(500)] + [(1000 + i, "w " * 10, name) for name in "abcd" for i in range(3)]
    check(mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect())


def test_odd_rows(odd_docs, no_docs):
    rows = mix_sources(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    check(rows)
    assert mix_sources(no_docs).count() == 0
