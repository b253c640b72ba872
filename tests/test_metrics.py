"""Metric reports and the metric-query planner."""

from __future__ import annotations

import pytest

from invoicelake.jobs import metric_jobs as jobs
from invoicelake.plans import metric_sql as sql
from invoicelake.plans.metric_query import (
    Filter,
    MetricQueryError,
    MetricRequest,
    OrderBy,
    request_from_plan,
    run_metric_query,
    validate,
)
from invoicelake.plans.warehouse import Warehouse
from tests.oracle import assert_matches_sql

CASES = [
    (jobs.metric_query_job, sql.METRIC_QUERY_SQL),
    (jobs.metric_total_spend_job, sql.METRIC_TOTAL_SPEND_SQL),
    (jobs.metric_order_count_top_merchants_job, sql.METRIC_ORDER_COUNT_TOP_MERCHANTS_SQL),
    (jobs.metric_discount_ratio_by_city_job, sql.METRIC_DISCOUNT_RATIO_BY_CITY_SQL),
    (jobs.metric_total_spend_by_month_job, sql.METRIC_TOTAL_SPEND_BY_MONTH_SQL),
    (jobs.metric_order_count_filtered_job, sql.METRIC_ORDER_COUNT_FILTERED_SQL),
    (jobs.metric_item_spend_by_merchant_job, sql.METRIC_ITEM_SPEND_BY_MERCHANT_SQL),
    (jobs.metric_spend_and_items_by_platform_job, sql.METRIC_SPEND_AND_ITEMS_BY_PLATFORM_SQL),
    (jobs.metric_tip_by_career_compare_job, sql.METRIC_TIP_BY_CAREER_COMPARE_SQL),
    (jobs.metric_weekly_spend_berlin_by_platform_job, sql.METRIC_WEEKLY_SPEND_BERLIN_BY_PLATFORM_SQL),
    (jobs.metric_aov_by_platform_job, sql.METRIC_AOV_BY_PLATFORM_SQL),
    (jobs.metric_fees_by_quarter_excluding_platform_job, sql.METRIC_FEES_BY_QUARTER_EXCLUDING_PLATFORM_SQL),
    (jobs.metric_merchant_summary_by_platform_job, sql.METRIC_MERCHANT_SUMMARY_BY_PLATFORM_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_metric_report_matches_independent_sql(spark, data_root, job, statement, folder):
    tables = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, tables), tables, statement)


def test_additive_metric_by_dimension_sums_to_total(spark, sf001):
    wh = Warehouse.from_tables(spark, sf001)
    total = run_metric_query(wh, MetricRequest(metrics=("total_spend",))).first()[0]
    by_city = run_metric_query(wh, MetricRequest(metrics=("total_spend",), group_by=("order__residence_city",)))
    assert sum(r[1] or 0 for r in by_city.collect()) == pytest.approx(total)


@pytest.mark.parametrize(
    "req,code",
    [
        (MetricRequest(metrics=()), "no_metrics"),
        (MetricRequest(metrics=("nope",)), "unknown_metric"),
        (MetricRequest(metrics=("total_spend",), group_by=("order_line__item_name",)), "invalid_group_by"),
        (MetricRequest(metrics=("total_spend",), time_granularity="hour"), "invalid_time_granularity"),
        (MetricRequest(metrics=("total_spend",), order_by=(OrderBy("order_count"),)), "invalid_order_by"),
        (MetricRequest(metrics=("total_spend",), limit=0), "invalid_limit"),
    ],
)
def test_invalid_requests_are_rejected_with_options(req, code):
    with pytest.raises(MetricQueryError) as err:
        validate(req)
    assert err.value.code == code


def test_plan_dict_round_trip():
    req = request_from_plan(
        {
            "metrics": ["order_count"],
            "group_by": ["order__merchant_name"],
            "filters": [{"dimension": "order__residence_city", "operator": "=", "value": "Berlin"}],
            "order_by": ["order_count"],
            "limit": 5,
        }
    )
    assert req.order_by == (OrderBy("order_count", "desc"),)
    assert req.filters == (Filter("order__residence_city", "=", "Berlin"),)
    assert validate(req) == ["order__merchant_name"]


def _warehouse(spark, tables):
    from invoicelake.plans.warehouse import Warehouse

    return Warehouse.from_tables(spark, tables)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_groups_add_up_to_the_total(spark, data_root, folder):
    """No dimension, of whatever entity, repeats or loses rows of an additive metric."""
    from invoicelake.plans.metric_query import MetricRequest, run_metric_query
    from invoicelake.plans.semantic import dimensions_for_metric

    wh = _warehouse(spark, f"{data_root}/{folder}")
    for metric in ("total_spend", "item_count"):
        total = run_metric_query(wh, MetricRequest((metric,))).first()[0]
        own = {"total_spend": "order__", "item_count": "order_line__"}[metric]
        others = [d for d in dimensions_for_metric(metric) if not d.startswith(own)]
        for dimension in [*others, "order__merchant__merchant_legal_name"]:
            rows = run_metric_query(wh, MetricRequest((metric,), (dimension,))).collect()
            assert sum(r[metric] or 0 for r in rows) == pytest.approx(total), (metric, dimension)


def test_filters_on_metric_time(spark, sf001):
    from invoicelake.plans.metric_query import Filter, MetricRequest, run_metric_query

    wh = _warehouse(spark, sf001)

    def count(*filters):
        return run_metric_query(wh, MetricRequest(("order_count",), filters=filters)).first()[0]

    orders = wh.fct_orders
    day = orders.selectExpr("cast(order_timestamp as date) d").filter("d is not null").orderBy("d").collect()[20]["d"]
    for op, sql in {"=": "=", "!=": "<>", "<": "<", "<=": "<=", ">": ">", ">=": ">="}.items():
        expected = orders.filter(f"cast(order_timestamp as date) {sql} date'{day}'").select("order_key").distinct().count()
        assert count(Filter("metric_time", op, str(day))) == expected, op
    inside = count(Filter("metric_time", "in", [str(day)]))
    assert inside == count(Filter("metric_time", "=", str(day))) > 0
    assert count(Filter("metric_time", "not in", [str(day)])) == count(Filter("metric_time", "!=", str(day)))
