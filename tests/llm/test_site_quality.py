from __future__ import annotations

from pyspark.sql import functions as F

from invoicelake.llm.site_quality import classify_site_quality


def test_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    found = classify_site_quality(spark.read.parquet(f"{tables}/documents.parquet"), labels)
    rows = found.filter("held_out").join(labels, "doc_id").select("kept", "quality").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) > 0.97 * len(good) and sum(bad) < 0.3 * len(bad)


def test_sparse_sites_stay_near_the_whole(spark):
    """Texts are made up for the test: one host of junk, one good host, one host with a single junk page."""
    good = "plain words that follow each other in a calm and even order without any noise at all number {} "
    junk = "BUY!! *** NOW### $$$ BUY!! *** NOW### %%% {} "
    rows = [(i, good.format(i) * 5, "good", "x") for i in range(300)] + [(1000 + i, junk.format(i) * 5, "junk", "x") for i in range(300)]
    rows.append((5000, junk * 5, "new", "y"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = docs.select("doc_id", (F.col("source") == "good").cast("int").alias("quality"))
    rates = {r.host_rate for r in classify_site_quality(docs, labels).filter("doc_id = 5000").collect()}
    ends = {r.doc_id: r.host_rate for r in classify_site_quality(docs, labels).filter("doc_id in (0, 1000)").collect()}
    assert ends[1000] < 0.2 < min(rates) <= max(rates) < 0.8 < ends[0]


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (9, None)], "doc_id long, quality int")
    found = classify_site_quality(odd_docs, labels).collect()
    assert len(found) == odd_docs.count() and all(0 <= r.score <= 1 for r in found)
    assert classify_site_quality(no_docs, labels).count() == 0
