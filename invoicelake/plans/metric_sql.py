"""Independent SQL (DuckDB dialect) for the named metric reports, over the raw tables."""

from __future__ import annotations

from invoicelake.operators.warehouse_sql import (
    CLASSIFIED_CTE,
    COMPONENTS_CTE,
    CONSOLIDATED_CTE,
    DIM_MERCHANTS_CTE,
    DOCUMENTS_CTE,
    FCT_ORDER_LINES_CTE,
    FCT_ORDERS_CTE,
)

_ORDERS = f"WITH {DOCUMENTS_CTE}, {CONSOLIDATED_CTE}, {FCT_ORDERS_CTE}"
_LINES = f"{_ORDERS}, {COMPONENTS_CTE}, {CLASSIFIED_CTE}, {FCT_ORDER_LINES_CTE}"

METRIC_QUERY_SQL = f"""{_ORDERS}
SELECT merchant_name AS order__merchant_name, sum(document_total_amount) AS total_spend
FROM fct_orders GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 ASC NULLS LAST LIMIT 10"""

METRIC_TOTAL_SPEND_SQL = f"{_ORDERS} SELECT sum(document_total_amount) AS total_spend FROM fct_orders"

METRIC_ORDER_COUNT_TOP_MERCHANTS_SQL = f"""{_ORDERS}, g AS (
  SELECT merchant_name, count(DISTINCT order_key) AS order_count FROM fct_orders GROUP BY 1)
SELECT cast(row_number() OVER (ORDER BY order_count DESC, merchant_name ASC NULLS LAST) AS integer) AS rank,
  merchant_name, order_count
FROM g ORDER BY order_count DESC, merchant_name ASC NULLS LAST LIMIT 10"""

METRIC_DISCOUNT_RATIO_BY_CITY_SQL = f"""{_ORDERS}
SELECT residence_city,
  CASE WHEN sum(document_total_amount) = 0 THEN NULL
       ELSE sum(discount_total_amount) / sum(document_total_amount) END AS discount_ratio
FROM fct_orders GROUP BY 1"""

METRIC_TOTAL_SPEND_BY_MONTH_SQL = f"""{_ORDERS}
SELECT date_trunc('month', order_timestamp)::timestamp AS metric_time__month, sum(document_total_amount) AS total_spend
FROM fct_orders GROUP BY 1"""

METRIC_ORDER_COUNT_FILTERED_SQL = f"""{_ORDERS}
SELECT count(DISTINCT order_key) AS order_count FROM fct_orders
WHERE residence_city = 'Leipzig' AND contains_alcohol = true"""

_LINE_MERCHANT = """line_dims AS (
  SELECT l.*, d.merchant_name AS order_merchant_name, d.source_platform AS order_source_platform
  FROM fct_order_lines l
  LEFT JOIN (SELECT DISTINCT order_key, merchant_name, source_platform FROM fct_orders) d
    ON l.order_key = d.order_key)"""

METRIC_ITEM_SPEND_BY_MERCHANT_SQL = f"""{_LINES}, {_LINE_MERCHANT}
SELECT order_merchant_name AS merchant_name, sum(gross_amount) AS item_total_spend,
  count(order_line_key) AS item_count, sum(quantity) AS item_quantity
FROM line_dims GROUP BY 1"""

METRIC_SPEND_AND_ITEMS_BY_PLATFORM_SQL = f"""{_LINES}, {_LINE_MERCHANT},
spend AS (SELECT source_platform, sum(document_total_amount) AS total_spend FROM fct_orders GROUP BY 1),
items AS (SELECT order_source_platform AS source_platform, count(order_line_key) AS item_count
          FROM line_dims GROUP BY 1)
SELECT coalesce(s.source_platform, i.source_platform) AS source_platform, s.total_spend, i.item_count
FROM spend s FULL OUTER JOIN items i ON s.source_platform IS NOT DISTINCT FROM i.source_platform"""

METRIC_TIP_BY_CAREER_COMPARE_SQL = f"""{_ORDERS}
SELECT (SELECT sum(tip_total_amount) FROM fct_orders WHERE career_stage = 'student ') AS tip_student,
       (SELECT sum(tip_total_amount) FROM fct_orders WHERE career_stage = 'Employee') AS tip_employee"""

METRIC_WEEKLY_SPEND_BERLIN_BY_PLATFORM_SQL = f"""{_ORDERS}
SELECT date_trunc('week', order_timestamp)::timestamp AS metric_time__week, source_platform,
  sum(document_total_amount) AS total_spend
FROM fct_orders WHERE residence_city = 'Berlin' GROUP BY 1, 2"""

METRIC_AOV_BY_PLATFORM_SQL = f"""{_ORDERS}, g AS (
  SELECT source_platform,
    CASE WHEN count(DISTINCT order_key) = 0 THEN NULL
         ELSE sum(document_total_amount) / count(DISTINCT order_key) END AS average_order_value
  FROM fct_orders GROUP BY 1)
SELECT cast(row_number() OVER (ORDER BY average_order_value DESC NULLS LAST, source_platform ASC NULLS LAST)
  AS integer) AS position, source_platform, average_order_value FROM g"""

METRIC_FEES_BY_QUARTER_EXCLUDING_PLATFORM_SQL = f"""{_ORDERS}
SELECT date_trunc('quarter', order_timestamp)::timestamp AS metric_time__quarter, sum(fees_total_amount) AS fees_total
FROM fct_orders WHERE source_platform != 'Lieferfix' GROUP BY 1"""

METRIC_MERCHANT_SUMMARY_BY_PLATFORM_SQL = f"""{_ORDERS}, {DIM_MERCHANTS_CTE}
SELECT source_platform, count(DISTINCT merchant_key) AS merchant_count,
  sum(lifetime_spend) AS merchant_lifetime_spend, sum(merchant_order_count) AS merchant_total_orders,
  CASE WHEN sum(merchant_order_count) = 0 THEN NULL
       ELSE sum(lifetime_spend) / sum(merchant_order_count) END AS merchant_average_order_value
FROM dim_merchants GROUP BY 1"""
