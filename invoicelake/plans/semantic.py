"""Semantic registry: models, entities, dimensions, measures and the 23 governed metrics.

A *model* sits on one mart relation and has a primary entity; its
dimensions are addressed as ``<entity>__<dimension>``.  Foreign entities make
the dimensions of the model whose primary entity they are reachable through
one join (``order_line -> order``, ``order -> merchant``...).

The registry is plain Python data: it is tiny, static configuration that
the planner in :mod:`invoicelake.plans.metric_query` turns into DataFrame
plans.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Measure:
    name: str
    agg: str  # sum | count | count_distinct
    expr: str  # column of the model relation


@dataclass(frozen=True)
class SemanticModel:
    name: str
    relation: str  # attribute of Warehouse holding the mart DataFrame
    primary_entity: str
    entity_keys: dict[str, str]  # entity -> key column (primary and foreign)
    dimensions: dict[str, str]  # dimension -> column
    time_dimension: str  # column used for metric_time
    measures: dict[str, Measure] = field(default_factory=dict)


@dataclass(frozen=True)
class Metric:
    name: str
    model: str
    kind: str  # simple | ratio
    measure: str | None = None
    numerator: str | None = None
    denominator: str | None = None


def _cat(*names: str) -> dict[str, str]:
    return {n: n for n in names}


ORDERS = SemanticModel(
    name="food_delivery_orders",
    relation="fct_orders",
    primary_entity="order",
    entity_keys={"order": "order_key", "merchant": "merchant_key"},
    dimensions={
        "order_date": "order_timestamp",
        **_cat(
            "source_platform", "merchant_name", "currency", "country_or_market", "order_category",
            "contains_alcohol", "contains_grocery", "contains_restaurant_food", "contains_pharmacy",
            "contains_convenience_items", "payment_method", "order_type", "week_of_month",
            "day_of_week", "hour_of_day", "residence_city", "career_stage",
        ),
    },
    time_dimension="order_timestamp",
    measures={
        m.name: m
        for m in [
            Measure("order_count", "count_distinct", "order_key"),
            Measure("total_spend_measure", "sum", "document_total_amount"),
            Measure("items_total_measure", "sum", "items_total_amount"),
            Measure("fees_total_measure", "sum", "fees_total_amount"),
            Measure("delivery_total_measure", "sum", "delivery_total_amount"),
            Measure("tip_total_measure", "sum", "tip_total_amount"),
            Measure("discount_total_measure", "sum", "discount_total_amount"),
            Measure("refund_total_measure", "sum", "refund_total_amount"),
        ]
    },
)

ORDER_LINES = SemanticModel(
    name="food_delivery_order_lines",
    relation="fct_order_lines",
    primary_entity="order_line",
    entity_keys={"order_line": "order_line_key", "order": "order_key", "merchant": "merchant_key"},
    dimensions={
        "order_line_date": "order_timestamp",
        **_cat(
            "item_name", "component_type", "component_subtype", "food_delivery_component_group",
            "parent_component", "currency", "source_platform", "merchant_name", "country_or_market",
            "order_category", "contains_alcohol", "contains_grocery", "contains_restaurant_food",
            "contains_pharmacy", "contains_convenience_items", "residence_city", "career_stage",
        ),
    },
    time_dimension="order_timestamp",
    measures={
        m.name: m
        for m in [
            Measure("item_count_measure", "count", "order_line_key"),
            Measure("item_quantity_measure", "sum", "quantity"),
            Measure("item_total_spend_measure", "sum", "gross_amount"),
            Measure("item_net_spend_measure", "sum", "net_amount"),
            Measure("item_tax_amount_measure", "sum", "tax_amount"),
        ]
    },
)

MERCHANTS = SemanticModel(
    name="merchants",
    relation="dim_merchants",
    primary_entity="merchant",
    entity_keys={"merchant": "merchant_key"},
    dimensions={
        **_cat("source_platform", "merchant_name", "merchant_legal_name", "first_order_date", "last_order_date"),
    },
    time_dimension="first_order_date",
    measures={
        m.name: m
        for m in [
            Measure("merchant_count_measure", "count_distinct", "merchant_key"),
            Measure("merchant_lifetime_spend_measure", "sum", "lifetime_spend"),
            Measure("merchant_order_count_measure", "sum", "merchant_order_count"),
        ]
    },
)

MODELS = {m.name: m for m in (ORDERS, ORDER_LINES, MERCHANTS)}
MODEL_BY_ENTITY = {m.primary_entity: m for m in MODELS.values()}


def _simple(name: str, model: SemanticModel, measure: str) -> Metric:
    return Metric(name, model.name, "simple", measure=measure)


def _ratio(name: str, model: SemanticModel, num: str, den: str) -> Metric:
    return Metric(name, model.name, "ratio", numerator=num, denominator=den)


METRICS = {
    m.name: m
    for m in [
        _simple("order_count", ORDERS, "order_count"),
        _simple("total_spend", ORDERS, "total_spend_measure"),
        _simple("items_total", ORDERS, "items_total_measure"),
        _simple("fees_total", ORDERS, "fees_total_measure"),
        _simple("delivery_total", ORDERS, "delivery_total_measure"),
        _simple("tip_total", ORDERS, "tip_total_measure"),
        _simple("discount_total", ORDERS, "discount_total_measure"),
        _simple("refund_total", ORDERS, "refund_total_measure"),
        _ratio("average_order_value", ORDERS, "total_spend", "order_count"),
        _ratio("delivery_fee_ratio", ORDERS, "delivery_total", "total_spend"),
        _ratio("tip_ratio", ORDERS, "tip_total", "total_spend"),
        _ratio("discount_ratio", ORDERS, "discount_total", "total_spend"),
        _ratio("refund_ratio", ORDERS, "refund_total", "total_spend"),
        _simple("item_count", ORDER_LINES, "item_count_measure"),
        _simple("item_quantity", ORDER_LINES, "item_quantity_measure"),
        _simple("item_total_spend", ORDER_LINES, "item_total_spend_measure"),
        _simple("item_net_spend", ORDER_LINES, "item_net_spend_measure"),
        _simple("item_tax_amount", ORDER_LINES, "item_tax_amount_measure"),
        _ratio("average_item_price", ORDER_LINES, "item_total_spend", "item_count"),
        _simple("merchant_count", MERCHANTS, "merchant_count_measure"),
        _simple("merchant_lifetime_spend", MERCHANTS, "merchant_lifetime_spend_measure"),
        _simple("merchant_total_orders", MERCHANTS, "merchant_order_count_measure"),
        _ratio("merchant_average_order_value", MERCHANTS, "merchant_lifetime_spend", "merchant_total_orders"),
    ]
}

TIME_GRAINS = ("day", "week", "month", "quarter", "year")


def dimensions_for_model(model: SemanticModel) -> list[str]:
    """Qualified dimension names a metric of ``model`` can be grouped or filtered by."""
    names = [f"{model.primary_entity}__{d}" for d in model.dimensions]
    for entity in model.entity_keys:
        if entity == model.primary_entity or entity not in MODEL_BY_ENTITY:
            continue
        target = MODEL_BY_ENTITY[entity]
        names += [f"{entity}__{d}" for d in target.dimensions]
    return names + ["metric_time"]


def dimensions_for_metric(metric: str) -> list[str]:
    return dimensions_for_model(MODELS[METRICS[metric].model])


def measures_of(metric: str) -> list[Measure]:
    """Base measures a metric needs (a ratio needs both sides' measures)."""
    m = METRICS[metric]
    if m.kind == "simple":
        return [MODELS[m.model].measures[m.measure]]
    return measures_of(m.numerator) + measures_of(m.denominator)
