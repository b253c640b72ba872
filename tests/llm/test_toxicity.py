from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa

from invoicelake.llm.toxicity import score_toxicity, toxicity_scores, train_toxicity


def test_held_out_documents_are_told_apart(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    found = score_toxicity(spark.read.parquet(f"{tables}/documents.parquet"), labels)
    rows = found.join(labels, "doc_id").filter("held_out").select("doc_id", "score", "toxic").toPandas()
    assert all(zlib.crc32(str(i).encode()) % 5 == 0 for i in rows.doc_id)
    toxic, clean = rows.score[rows.toxic == 1].to_numpy(), rows.score[rows.toxic == 0].to_numpy()
    assert (toxic[:, None] > clean[None, :]).mean() > 0.95
    assert (clean >= 0.5).mean() < 0.03


def test_unseen_misspellings_share_subwords():
    """The insults are made up for the test."""
    rng = np.random.default_rng(1)
    plain = ["river", "stone", "garden", "window", "letter", "summer", "bridge", "paper"]
    texts, toxic = [], []
    for i in range(400):
        words = list(rng.choice(plain, 30))
        if i % 2:
            words[rng.integers(30)] = ["grumblefink", "grumblefinks", "oldgrumblefink"][i % 3]
        texts.append(" ".join(words))
        toxic.append(i % 2)
    model = train_toxicity(pa.array(texts), np.array(toxic))
    scores = toxicity_scores(pa.array(["a river and a grumblefinck here", "a river and a bridge here", "", None]), model)
    assert scores[0] > 0.5 > scores[1]
    assert ((scores >= 0) & (scores <= 1)).all()


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (2, 0), (5, 0), (6, 0), (None, 1), (9, None)], "doc_id long, toxic int")
    found = score_toxicity(odd_docs, labels).collect()
    assert len(found) == odd_docs.count() and all(0 <= r.score <= 1 for r in found)
    assert score_toxicity(no_docs, labels).count() == 0
    assert {r.score for r in score_toxicity(odd_docs, labels.filter("doc_id < 0")).collect()} == {0.5}
