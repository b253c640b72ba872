from __future__ import annotations

import os

from corpus_pipeline import STAGES, run
from invoicelake.llm.storage import saved, temporary_tables


def test_stages_pass_on_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    counts = [docs.count()]
    for name, stage in STAGES[:-1]:
        found = stage(spark, docs, sf01)
        assert found.columns == docs.columns
        docs = found.checkpoint()
        counts.append(docs.count())
        assert all(texts[r.doc_id] == r.text for r in docs.collect()), name
    assert counts[0] > counts[1] >= counts[2] > counts[3] > 0.4 * counts[0]


def test_odd_rows_and_clashing_columns(spark, odd_docs, no_docs):
    """Stages keep columns that have the names of their own results."""
    for docs in (odd_docs, no_docs):
        for _, stage in STAGES[:-1]:
            found = stage(spark, docs, "")
            assert found.dtypes == docs.dtypes
            docs = found.checkpoint()
        STAGES[-1][1](spark, docs, "").count()
    once = STAGES[2][1](spark, odd_docs, "").collect()
    assert sum(r.doc_id == 1 for r in once) == 1 and sum(r.doc_id is None for r in once) == 1


def test_run(spark, sf001):
    assert run(spark, sf001).count() > 50


def test_mixing_leaves_texts_in_place(spark):
    """Documents are matched with their source's figures, so their texts don't move between tasks."""
    text = "some words that make a text of a document "
    rows = [(i, f"{text * 3}{i}", "en", f"s{i % 3}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = STAGES[3][1](spark, docs, "")
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert "doc_id" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan


def test_tables_of_a_finished_stage_are_removed(spark):
    with temporary_tables():
        table = saved(spark.range(5), "numbers")
        assert table.count() == 5
        folder = table.inputFiles()[0].removeprefix("file:").rsplit("/", 1)[0]
        assert os.path.isdir(folder)
    assert not os.path.exists(folder)
