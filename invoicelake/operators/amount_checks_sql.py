"""Independent SQL (DuckDB dialect) of the amount checks and the dimension-value catalogue."""

from __future__ import annotations

from invoicelake.operators.warehouse_sql import (
    CLASSIFIED_CTE,
    COMPONENTS_CTE,
    CONSOLIDATED_CTE,
    DIM_MERCHANTS_CTE,
    DOCUMENTS_CTE,
    FCT_ORDER_LINES_CTE,
    FCT_ORDERS_CTE,
    STAGE_DOCUMENTS_SQL,
)

_ORDERS = f"WITH {DOCUMENTS_CTE}, {CONSOLIDATED_CTE}, {FCT_ORDERS_CTE}"

RECONCILE_DOCUMENT_AMOUNTS_SQL = f"""WITH stated AS (
  SELECT document_id, measure, stated FROM ({STAGE_DOCUMENTS_SQL}) UNPIVOT INCLUDE NULLS (stated FOR measure IN (
    items_total_amount, fees_total_amount, delivery_total_amount, tip_total_amount, discount_total_amount,
    deposit_total_amount, refund_total_amount, document_total_amount))),
{COMPONENTS_CTE}, {CLASSIFIED_CTE},
parts AS (
  SELECT document_id, gross_amount, CASE food_delivery_component_group
    WHEN 'item' THEN 'items' WHEN 'modifier' THEN 'items' WHEN 'service_fee' THEN 'fees' WHEN 'other_fee' THEN 'fees'
    WHEN 'delivery_fee' THEN 'delivery' ELSE food_delivery_component_group END || '_total_amount' AS measure
  FROM classified
  UNION ALL SELECT document_id, gross_amount, 'document_total_amount' FROM classified),
sums AS (SELECT document_id, measure, sum(gross_amount) AS total FROM parts GROUP BY ALL),
compared AS (
  SELECT s.document_id, s.measure, s.stated, round(coalesce(c.total, 0), 2) AS computed,
    round(s.stated - round(coalesce(c.total, 0), 2), 2) AS difference
  FROM stated s LEFT JOIN sums c ON s.document_id IS NOT DISTINCT FROM c.document_id AND s.measure = c.measure)
SELECT *, CASE WHEN stated IS NULL THEN 'not_stated' WHEN abs(difference) <= 0.01 THEN 'match' ELSE 'mismatch' END AS status
FROM compared"""

UNUSUAL_ORDERS_SQL = f"""{_ORDERS}, amounts AS (
  SELECT DISTINCT order_key, measure, source_platform, amount FROM (
    UNPIVOT (SELECT order_key, source_platform, calculated_order_total_amount, fees_total_amount, delivery_total_amount
             FROM fct_orders)
    ON calculated_order_total_amount, fees_total_amount, delivery_total_amount INTO NAME measure VALUE amount)
  WHERE amount <> 0),
placed AS (SELECT *, median(amount) OVER (PARTITION BY measure, source_platform) AS median_amount FROM amounts),
spread AS (SELECT *, median(abs(amount - median_amount)) OVER (PARTITION BY measure, source_platform) AS spread FROM placed)
SELECT order_key, measure, source_platform, amount, median_amount, 0.6745 * (amount - median_amount) / spread AS score
FROM spread WHERE spread > 0 AND abs(0.6745 * (amount - median_amount) / spread) > 3.5"""

FORECAST_MONTHLY_SPEND_SQL = f"""{_ORDERS}, spend AS (
  SELECT source_platform, date_trunc('month', order_timestamp) AS month, sum(document_total_amount) AS spend
  FROM fct_orders WHERE order_timestamp IS NOT NULL GROUP BY ALL),
bounds AS (SELECT min(month) AS first, max(month) - interval 1 month AS last FROM spend),
series AS (
  SELECT p.source_platform, m.month, b.first, b.last, CASE WHEN m.month <= b.last THEN coalesce(s.spend, 0) END AS actual
  FROM (SELECT DISTINCT source_platform FROM fct_orders WHERE source_platform IS NOT NULL) p, bounds b,
    LATERAL (SELECT unnest(generate_series(b.first::timestamp, b.last::timestamp + interval 3 month, interval 1 month)) AS month) m
  LEFT JOIN spend s ON s.source_platform = p.source_platform AND s.month = m.month
  WHERE b.first <= b.last),
guessed AS (
  SELECT *, CASE WHEN month <= last
    THEN avg(actual) OVER (PARTITION BY source_platform ORDER BY month ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING)
    ELSE avg(actual) FILTER (month > last - interval 2 month) OVER (PARTITION BY source_platform) END AS guess
  FROM series)
SELECT source_platform, month, CASE WHEN month <= last THEN 'backtest' ELSE 'forecast' END AS kind, actual,
  greatest(coalesce(guess, 0), 0) AS forecast
FROM guessed
WHERE month > last OR (date_diff('month', first, last) + 1 >= 8 AND month > last - interval 6 month)"""


def _values(entity: str, relation: str, columns: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{entity}__{c}' AS dimension, "
        + (f"cast(cast({c} AS bigint) AS varchar)" if c in ("week_of_month", "day_of_week", "hour_of_day") else f"cast({c} AS varchar)")
        + f" AS value FROM {relation}"
        for c in columns.split()
    )


_CONTENTS = "contains_alcohol contains_grocery contains_restaurant_food contains_pharmacy contains_convenience_items "

CATALOG_DIMENSION_VALUES_SQL = (
    f"{_ORDERS}, {COMPONENTS_CTE}, {CLASSIFIED_CTE}, {FCT_ORDER_LINES_CTE}, {DIM_MERCHANTS_CTE}, stacked AS ("
    + _values("order", "fct_orders", "source_platform merchant_name currency country_or_market order_category " + _CONTENTS
              + "payment_method order_type week_of_month day_of_week hour_of_day residence_city career_stage")
    + " UNION ALL "
    + _values("order_line", "fct_order_lines", "item_name component_type component_subtype food_delivery_component_group "
              "parent_component currency source_platform merchant_name country_or_market order_category " + _CONTENTS
              + "residence_city career_stage")
    + " UNION ALL "
    + _values("merchant", "dim_merchants", "source_platform merchant_name merchant_legal_name")
    + ") SELECT dimension, value, count(*) AS row_count FROM stacked WHERE value IS NOT NULL GROUP BY ALL"
)
