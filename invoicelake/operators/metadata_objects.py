"""Searchable metadata objects: what the assistant can ask for, in words that an index can embed.

Metrics, dimensions and their relationships come from the semantic registry,
values from the value catalogue and examples from the evaluation questions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.operators.value_catalog import ENTITY_DIMENSIONS
from invoicelake.plans.semantic import METRICS, MODELS

OBJECT_SCHEMA = (
    "object_id string, object_type string, name string, metric string, dimension string, metrics array<string>, text string"
)

#: Entities whose dimensions the metrics of a mart can be grouped by.
_REACHABLE = {"order": ("order", "merchant"), "order_line": ("order_line", "order", "merchant"), "merchant": ("merchant",)}

BUSINESS_RULES = {
    "generic_spend_vs_item_spend":
        "A question about spending in general means what was paid for whole orders (total_spend). "
        "Use item_total_spend only when it names products or parts of an order.",
    "item_vs_category_grouping":
        "Group by item_name for single products and by food_delivery_component_group for kinds of charges.",
    "value_aware_filtering":
        "Look up how a value is stored before filtering on it; spelling, case and spaces may differ from the question.",
    "calendar_grain_rule":
        "For results per day, week, month, quarter or year, group by metric_time with that granularity.",
    "metric_dimension_compatibility":
        "Combine a metric only with dimensions its mart can reach; merchant metrics know nothing of single orders.",
}


def related_metrics() -> dict[str, list[str]]:
    """Each dimension with the sorted metrics that can be grouped by it."""
    found: dict[str, list[str]] = {"metric_time": sorted(METRICS)}
    for entity, columns in ENTITY_DIMENSIONS.items():
        metrics = sorted(
            name for name, metric in METRICS.items() if entity in _REACHABLE[MODELS[metric.model].primary_entity]
        )
        found |= {f"{entity}__{column}": metrics for column in columns}
    return found


def _words(name: str) -> str:
    return name.replace("_", " ")


def _registry_objects(spark: SparkSession) -> DataFrame:
    dimensions = related_metrics()
    rows = [("metric", m, m, None, [m], f"Metric {_words(m)}") for m in METRICS]
    rows += [("dimension", d, None, d, metrics, f"Dimension {_words(d)}") for d, metrics in dimensions.items()]
    rows += [
        ("relationship", f"{m}::{d}", m, d, [m], f"{_words(m)} can be grouped or filtered by {_words(d)}")
        for d, metrics in dimensions.items()
        for m in metrics
    ]
    rows += [("business_rule", name, None, None, [], text) for name, text in BUSINESS_RULES.items()]
    return spark.createDataFrame(
        rows, "object_type string, name string, metric string, dimension string, metrics array<string>, text string"
    )


def _object(kind: str, name: Column, dimension: Column, metrics: Column, text: Column) -> list[Column]:
    return [
        F.lit(kind).alias("object_type"), name.alias("name"), F.lit(None).cast("string").alias("metric"),
        dimension.alias("dimension"), metrics.alias("metrics"), text.alias("text"),
    ]


def build_metadata_objects(value_catalog: DataFrame, eval_cases: DataFrame) -> DataFrame:
    """One row per object; ``object_id`` is its type and name.

    ``value_catalog`` has the columns dimension and value, ``eval_cases``
    case_id, question and expected.metrics.
    """
    spark = value_catalog.sparkSession
    dimensions = spark.createDataFrame(list(related_metrics().items()), "dimension string, metrics array<string>")
    values = value_catalog.join(F.broadcast(dimensions), "dimension").select(*_object(
        "dimension_value", F.concat("dimension", F.lit(":"), "value"), F.col("dimension"), F.col("metrics"),
        F.concat(F.lit("Value "), "value", F.lit(" of "), F.translate("dimension", "_", " ")),
    ))
    expected = F.array_sort(F.array_distinct(F.array_compact(F.coalesce("expected.metrics", F.array().cast("array<string>")))))
    examples = eval_cases.select(*_object(
        "query_example", F.col("case_id"), F.lit(None).cast("string"), expected,
        F.concat(F.lit("Example question: "), "question"),
    ))
    objects = reduce(DataFrame.unionByName, [_registry_objects(spark), values, examples])
    return objects.select(F.concat_ws(":", "object_type", "name").alias("object_id"), "*")
