"""Distributed ordering utilities with a hot key spanning many partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from invoicelake.functions.ordering import exact_percentiles, lag_within_key, rank_within_key, with_position


@pytest.fixture()
def skewed(spark):
    rnd = random.Random(11)
    # Made-up rows for the test: key "hot" holds most rows, a few small keys.
    rows = [("hot", i, rnd.random()) for i in range(3000)]
    rows += [(f"k{j}", i, rnd.random()) for j in range(20) for i in range(rnd.randint(1, 5))]
    rnd.shuffle(rows)
    return rows, spark.createDataFrame(rows, "key string, seq int, v double").repartition(7)


def test_with_position_matches_sorted_order(spark, skewed):
    rows, df = skewed
    got = {(r.key, r.seq): r.pos for r in with_position(df, [F.col("key"), F.col("seq")], "pos", 16).collect()}
    want = {(k, s): i + 1 for i, (k, s, _) in enumerate(sorted(rows, key=lambda r: (r[0], r[1])))}
    assert got == want


def test_lag_within_key_matches_window_semantics(spark, skewed):
    rows, df = skewed
    got = {(r.key, r.seq): r.prev for r in lag_within_key(df, ["key"], ["seq"], "v", "prev", 16).collect()}
    want = {}
    by_key = {}
    for k, s, v in sorted(rows, key=lambda r: (r[0], r[1])):
        want[(k, s)] = by_key.get(k)
        by_key[k] = v
    assert got == want


def test_rank_and_exact_percentiles(spark, skewed):
    rows, df = skewed
    ranks = {(r.key, r.seq): r.rk for r in rank_within_key(df, "key", "v", "rk", 16).collect()}
    by_key = {}
    for k, s, v in rows:
        by_key.setdefault(k, []).append((v, s))
    for k, vals in by_key.items():
        for i, (_, s) in enumerate(sorted(vals)):
            assert ranks[(k, s)] == i
    pct = {r.key: (r.p50, r.p95) for r in exact_percentiles(df, "key", "v", {"p50": 0.5, "p95": 0.95}).collect()}
    for k, vals in by_key.items():
        xs = sorted(v for v, _ in vals)
        for p, got in zip((0.5, 0.95), pct[k]):
            pos = p * (len(xs) - 1)
            lo, hi = int(pos), min(int(pos) + 1, len(xs) - 1)
            assert got == pytest.approx(xs[lo] + (pos - lo) * (xs[hi] - xs[lo]))


def test_concurrent_commit_is_rejected(spark, scratch_dir):
    from invoicelake.sources.state import TableStore

    store = TableStore(spark, scratch_dir)
    store.write("t", spark.range(3))
    stale = store._next_sequence()
    store.write("t", spark.range(5))
    store._next_sequence = lambda: stale  # a writer that picked its sequence before the other one committed
    with pytest.raises(Exception):
        store.write("t", spark.range(7))
    assert TableStore(spark, scratch_dir).read("t").count() == 5


def test_large_wide_tables_match_a_plain_window(spark):
    """Enough rows that Spark only samples them, and a wide column that no result needs."""
    from pyspark.sql import Window

    n = 200_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 50)).alias("key"),
        F.xxhash64("id").alias("seq"),
        F.repeat(F.sha2(F.col("id").cast("string"), 256), 4).alias("wide"),
    )
    plain = Window.partitionBy("key").orderBy("seq")
    checks = [
        (with_position(df, [F.col("key"), F.col("seq")], "found", 16), F.row_number().over(Window.orderBy("key", "seq"))),
        (lag_within_key(df, ["key"], ["seq"], "seq", "found", 16), F.lag("seq").over(plain)),
        (rank_within_key(df, "key", "seq", "found", 16), F.row_number().over(plain) - 1),
    ]
    for found, expected in checks:
        rows = found.select("key", "seq", "found").withColumn("expected", expected)
        assert rows.count() == n
        assert rows.filter(~F.col("found").eqNullSafe(F.col("expected"))).count() == 0
