"""Written marts: refresh after a drop, served reports, declared column tests and metadata objects."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from invoicelake.jobs import metric_jobs, serving_jobs
from invoicelake.operators import quality
from invoicelake.operators.metadata_objects import build_metadata_objects
from invoicelake.operators.quality import Reference, RelationTests
from invoicelake.operators.staging import stage_documents
from invoicelake.plans.warehouse import Warehouse


def _rows(df, columns):
    return sorted(repr(tuple(r)) for r in df.select(*columns).collect())


def test_served_reports_hold_the_values_of_each_report(spark, sf001):
    wh = Warehouse.from_tables(spark, sf001)
    wh.use("fct_orders", wh.fct_orders.checkpoint())
    served = serving_jobs.served_reports(wh).collect()
    assert len({r.report for r in served}) == len(serving_jobs.STANDING_REPORTS)
    months = {r.period: r.value for r in served if r.report == "metric_total_spend_by_month"}
    direct = metric_jobs.metric_total_spend_by_month(wh).collect()
    assert len(months) == len(direct)
    assert sorted(months.values()) == pytest.approx(sorted(r.total_spend for r in direct))
    ranks = [r for r in served if r.report == "metric_order_count_top_merchants" and r.measure == "rank"]
    assert sorted(r.value for r in ranks) == list(range(1, len(ranks) + 1))


def test_column_tests_count_failures(spark):
    child = spark.createDataFrame(
        [(1, "a", 1), (1, "b", 0), (2, "c", None), (None, "c", 5), (None, None, 2), (3, "d", 2), (3, "d", 2)],
        "id int, kind string, n int",
    )
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    declared = [RelationTests(
        "child", not_null=("id", "kind"), unique=(("id",), ("id", "kind")), accepted={"kind": ("a", "b")},
        expressions=("n >= 1",),
    )]
    found = quality.column_tests({"child": child, "parent": parent}, declared, [Reference("child", "id", "parent", "id")])
    assert {(r.column_name, r.test): r.failures for r in found.collect()} == {
        ("id", "not_null"): 2,
        ("kind", "not_null"): 1,
        ("n", "expression_is_true"): 2,
        ("id", "unique"): 2,
        ("id", "unique_combination_of_columns"): 1,
        ("kind", "accepted_values"): 2,
        ("id", "relationships"): 2,
    }


def test_metadata_objects(spark):
    # Made-up values and questions for the test.
    values = spark.createDataFrame(
        [("order__career_stage", "student "), ("merchant__merchant_name", "Bar: One")], "dimension string, value string"
    )
    cases = spark.createDataFrame(
        [("c1", "What did I spend?", (["total_spend", "order_count", "total_spend"],)), ("c2", "Hello?", None)],
        "case_id string, question string, expected struct<metrics: array<string>>",
    )
    objects = {r.object_id: r for r in build_metadata_objects(values, cases).collect()}
    assert objects["query_example:c1"].metrics == ["order_count", "total_spend"]
    assert objects["query_example:c2"].metrics == []
    stage = objects["dimension_value:order__career_stage:student "]
    assert "student " in stage.text and "merchant_count" not in stage.metrics and "item_count" in stage.metrics
    assert "merchant_count" in objects["dimension_value:merchant__merchant_name:Bar: One"].metrics
    assert "relationship:merchant_count::order__career_stage" not in objects
    assert "relationship:merchant_count::metric_time" in objects
    assert all(r.text and r.object_id == f"{r.object_type}:{r.name}" for r in objects.values())


def test_a_repeated_key_takes_its_last_value(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_extractions.parquet").limit(1)
    text = '{"transaction_identity": {"order_id": "first", "order_id": "last"}}'  # made up for the test
    assert stage_documents(raw.withColumn("raw_json", F.lit(text))).first()["order_id"] == "last"
