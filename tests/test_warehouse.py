"""Warehouse relations against their independent SQL over the test tables."""

from __future__ import annotations

import pytest

from invoicelake.jobs import warehouse_jobs as jobs
from invoicelake.operators import warehouse_sql as sql
from tests.oracle import assert_matches_sql

CASES = [
    (jobs.stage_documents_job, sql.STAGE_DOCUMENTS_SQL),
    (jobs.stage_components_job, sql.STAGE_COMPONENTS_SQL),
    (jobs.stage_tax_breakdown_job, sql.STAGE_TAX_BREAKDOWN_SQL),
    (jobs.stage_entities_job, sql.STAGE_ENTITIES_SQL),
    (jobs.stage_detected_fields_job, sql.STAGE_DETECTED_FIELDS_SQL),
    (jobs.stage_dq_issues_job, sql.STAGE_DQ_ISSUES_SQL),
    (jobs.consolidate_orders_job, sql.CONSOLIDATE_ORDERS_SQL),
    (jobs.classify_components_job, sql.CLASSIFY_COMPONENTS_SQL),
    (jobs.fct_orders_job, sql.FCT_ORDERS_SQL),
    (jobs.fct_order_lines_job, sql.FCT_ORDER_LINES_SQL),
    (jobs.fct_order_fees_job, sql.FCT_ORDER_FEES_SQL),
    (jobs.dim_merchants_job, sql.DIM_MERCHANTS_SQL),
    (jobs.city_alcohol_counts_job, sql.CITY_ALCOHOL_COUNTS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_relation_matches_independent_sql(spark, data_root, job, statement, folder):
    tables = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, tables), tables, statement)
