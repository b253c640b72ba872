from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from invoicelake.llm.vector_search import top_matches


def brute_force(rows, k):
    usable = {i: np.floor(1024 * np.array(v, float)).astype(int) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for q in (i for i in usable if i % 100 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:k]
        out |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    return out


def test_equals_a_full_scan(spark, sf01):
    path = f"{sf01}/embeddings.parquet"
    table = pq.read_table(path, columns=["vec_id", "embedding"]).to_pylist()
    vectors = spark.read.parquet(path)
    found = top_matches(vectors, vectors.filter(F.col("vec_id") % 100 == 0)).collect()
    assert {tuple(r) for r in found} == brute_force([(r["vec_id"], r["embedding"]) for r in table], 10)
    assert len(found) == len({(r.query_id, r.vec_id) for r in found})


def test_ties_odd_vectors_and_few_partners(spark):
    rows = [(0, [1.0, -0.5]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [float("nan"), 1.0]), (5, [1.0, None]), (6, [-1.0, 0.25]), (100, [0.0, 0.0]), (7, [float("inf"), 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    found = top_matches(vectors, vectors.filter("vec_id % 100 = 0")).collect()
    assert {tuple(r) for r in found} == brute_force(rows, 10)


def test_empty_tables(spark):
    vectors = spark.createDataFrame([(0, [1.0])], "vec_id long, embedding array<double>")
    none = vectors.filter("vec_id < 0")
    assert top_matches(none, vectors).count() == 0
    assert top_matches(vectors, none).count() == 0
