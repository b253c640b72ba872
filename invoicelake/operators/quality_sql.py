"""Independent SQL (DuckDB dialect) for the singular quality checks."""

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

POSITIVE_DISCOUNTS_SQL = f"""WITH {COMPONENTS_CTE}, {CLASSIFIED_CTE}
SELECT document_id, component_index, component_type, gross_amount FROM classified
WHERE food_delivery_component_group = 'discount' AND gross_amount > 0"""

ORPHAN_COMPONENTS_SQL = f"""WITH {DOCUMENTS_CTE}, {CONSOLIDATED_CTE}, {COMPONENTS_CTE}, {CLASSIFIED_CTE}
SELECT c.document_id, c.component_index, c.food_delivery_order_key FROM classified c
LEFT JOIN orders o ON c.food_delivery_order_key = o.food_delivery_order_key
WHERE o.food_delivery_order_key IS NULL"""

MART_RELATIONSHIPS_SQL = f"""WITH {DOCUMENTS_CTE}, {CONSOLIDATED_CTE}, {FCT_ORDERS_CTE}, {COMPONENTS_CTE},
{CLASSIFIED_CTE}, {FCT_ORDER_LINES_CTE}, {DIM_MERCHANTS_CTE}
SELECT DISTINCT 'fct_order_lines.order_key' AS check_name, l.order_key AS missing_key FROM fct_order_lines l
WHERE l.order_key IS NOT NULL AND l.order_key NOT IN (SELECT order_key FROM fct_orders WHERE order_key IS NOT NULL)
UNION ALL
SELECT DISTINCT 'fct_orders.merchant_key', o.merchant_key FROM fct_orders o
WHERE o.merchant_key IS NOT NULL
  AND o.merchant_key NOT IN (SELECT merchant_key FROM dim_merchants WHERE merchant_key IS NOT NULL)"""
