"""Interval join: the broadcast path and the month-bucketed equi-join path agree."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from invoicelake.operators.intervals import interval_left_join


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_bucketed_path_equals_broadcast_path(spark, sf01):
    facts = spark.createDataFrame(
        [(i, dt.date(2023, 1, 1) + dt.timedelta(days=i * 7)) for i in range(200)] + [(999, None)],
        "id int, d date",
    )
    # Made-up validity intervals: overlapping, open-ended, inverted, missing start, single day.
    intervals = spark.createDataFrame(
        [
            ("a", dt.date(2023, 1, 1), dt.date(2023, 12, 31)),
            ("b", dt.date(2023, 6, 15), dt.date(2023, 7, 15)),
            ("c", dt.date(2024, 1, 1), None),
            ("d", dt.date(2025, 3, 3), dt.date(2025, 3, 1)),
            ("e", None, dt.date(2024, 1, 1)),
            ("f", dt.date(2024, 2, 29), dt.date(2024, 2, 29)),
            ("g", dt.date(2030, 1, 1), None),
        ],
        "name string, valid_from date, valid_to date",
    )
    small = interval_left_join(facts, "d", intervals, {"name": "name"})
    large = interval_left_join(facts, "d", intervals, {"name": "name"}, broadcast_limit=0)
    assert _rows(small) == _rows(large)
    assert _rows(small)[(999, None, None)] == 1


def test_real_residences_both_paths(spark, sf01):
    from invoicelake.plans.warehouse import Warehouse

    wh = Warehouse.from_tables(spark, sf01)
    orders = wh.consolidated_orders.selectExpr("food_delivery_order_key", "to_date(order_timestamp) as d")
    a = interval_left_join(orders, "d", wh.residences, {"city": "city", "address_id": "address_id"})
    b = interval_left_join(orders, "d", wh.residences, {"city": "city", "address_id": "address_id"},
                           broadcast_limit=0)
    assert _rows(a) == _rows(b)
