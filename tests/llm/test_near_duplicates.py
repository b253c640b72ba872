from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from invoicelake.llm.near_duplicates import _compare_blocks, estimated_similarity, near_duplicate_groups, registers_of
from invoicelake.llm.text_arrays import mix


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    holders = defaultdict(list)
    for i, s in sets.items():
        for g in s:
            holders[g].append(i)
    parent = {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    common = defaultdict(int)
    for ids in holders.values():
        for a in ids:
            for b in ids:
                if a < b:
                    common[a, b] += 1
    for (a, b), n in common.items():
        if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n):
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {(i, len(s), root(i), root(i) == i) for i, s in sets.items()}


def test_equals_comparing_all_pairs(spark, sf01):
    rows = pq.read_table(f"{sf01}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    found = near_duplicate_groups(spark.read.parquet(f"{sf01}/documents.parquet")).collect()
    assert {tuple(r) for r in found} == brute_force([(r["doc_id"], r["text"]) for r in rows])
    assert len(found) == len(rows)


def test_large_group_of_drifting_copies(spark):
    """Each copy changes one more word of the last, so only neighbours are similar."""
    words = [f"w{i}" for i in range(100)]
    rows = []
    for i in range(300):
        words[i % 100] = f"v{i}"
        rows.append((1000 - i, " ".join(words)))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == brute_force(rows)
    assert sum(r.kept for r in found) == 1


def test_block_comparison_returns_no_more_links_than_members():
    shingle_hashes = np.unique(np.random.default_rng(0).integers(0, 2**63, 200).astype(np.uint64))
    members = [{"id": k, "component": k, "hashes": np.delete(shingle_hashes, k).tobytes()} for k in range(100)]
    kind = pa.list_(pa.struct([("id", pa.int64()), ("component", pa.int64()), ("hashes", pa.binary())]))
    blocks = [members[:50], members[50:]]
    batch = pa.RecordBatch.from_arrays([pa.array(2 * blocks, kind), pa.array(blocks + blocks[::-1], kind)], ["left", "right"])
    links = [tuple(r.values()) for found in _compare_blocks(75)([batch]) for r in found.to_pylist()]
    assert len(links) == 99
    reached = {0}
    for _ in links:
        reached |= {x for link in links if reached & set(link) for x in link}
    assert reached == set(range(100))


def test_odd_rows(odd_docs, no_docs):
    found = near_duplicate_groups(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert sum(r.doc_id == 1 and r.component_id == 1 for r in found) == 2
    assert all(r.n_shingles == 0 and r.kept for r in found if r.doc_id in (2, 3, 4, 8))
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    assert near_duplicate_groups(no_docs).count() == 0


def test_likelihood_estimate_is_close():
    rng = np.random.default_rng(3)
    values = mix(rng.integers(0, 2**62, 1500).astype(np.uint64))
    left, right = values[:1000], values[200:1200]
    found = estimated_similarity(registers_of(left)[None], registers_of(right)[None], np.array([1000]), np.array([1000]))
    assert abs(found[0] - 800 / 1200) < 0.12
