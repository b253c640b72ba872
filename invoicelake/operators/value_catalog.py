"""Every value of every governed dimension with its frequency, for filter resolution and value search."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CONTENTS = [
    "contains_alcohol", "contains_grocery", "contains_restaurant_food", "contains_pharmacy", "contains_convenience_items",
]

#: Columns offered as dimensions, per entity; a dimension is named entity__column.
ENTITY_DIMENSIONS = {
    "order": [
        "source_platform", "merchant_name", "currency", "country_or_market", "order_category", *_CONTENTS,
        "payment_method", "order_type", "week_of_month", "day_of_week", "hour_of_day", "residence_city", "career_stage",
    ],
    "order_line": [
        "item_name", "component_type", "component_subtype", "food_delivery_component_group", "parent_component",
        "currency", "source_platform", "merchant_name", "country_or_market", "order_category", *_CONTENTS,
        "residence_city", "career_stage",
    ],
    "merchant": ["source_platform", "merchant_name", "merchant_legal_name"],
}


def _counted(entity: str, relation: DataFrame) -> DataFrame:
    """Counts per dimension and value; summed inside tasks first, so a frequent value costs one row a task."""
    numbers = {name for name, kind in relation.dtypes if kind in ("double", "float")}
    pairs = F.array(*[
        F.struct(
            F.lit(f"{entity}__{c}").alias("dimension"),
            (F.col(c).cast("bigint") if c in numbers else F.col(c)).cast("string").alias("value"),
        )
        for c in ENTITY_DIMENSIONS[entity]
    ])
    stacked = relation.select(F.explode(pairs).alias("p")).select("p.*").filter("value is not null")
    return stacked.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("row_count"))


def catalog_dimension_values(fct_orders: DataFrame, fct_order_lines: DataFrame, dim_merchants: DataFrame) -> DataFrame:
    """One row per dimension and non-NULL value (text unchanged) with the number of rows holding it."""
    relations = {"order": fct_orders, "order_line": fct_order_lines, "merchant": dim_merchants}
    return reduce(DataFrame.unionByName, [_counted(entity, df) for entity, df in relations.items()])
