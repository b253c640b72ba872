"""Answer all logged metric-query plans together, with one pass over each mart.

Plans differ in many ways but use few sets of dimensions.  Each mart is
therefore first summed up by every set of dimensions in use (its *cells*),
and the plans then filter and group cells instead of rows.  Dimensions,
filters, order and limit of a plan are columns of a table, so neither the query
nor the number of scans grows with the log.

A mart can hold one order or merchant in several rows (an order date may lie
in two address intervals).  Distinct keys are therefore counted by the *set* of cells
in which a key appears: a plan counts the set once for each of its groups that a
cell of the set falls into.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoicelake.functions.ordering import rank_within_key
from invoicelake.operators.discovery import resolve_filter_values
from invoicelake.operators.traces import metric_query_plans, plan_fields, validate_plans
from invoicelake.plans.semantic import METRICS, MODELS, TIME_GRAINS, SemanticModel
from invoicelake.plans.warehouse import Warehouse
from invoicelake.sources.tables import work_root

#: Dimension names in plans whose column has another name.
COLUMN_OF = {"component_name": "item_name", "component_group": "food_delivery_component_group"}
#: Filter operators by the comparison they stand for.
OPERATORS = {"=": "=", "==": "=", "in": "=", "!=": "!=", "<>": "!=", "not in": "!=", "<": "<", "<=": "<=", ">": ">", ">=": ">="}
#: Sets of dimensions up to which their table is sent to all executors.
BROADCAST_SETS = 10_000

STEP = ["trace_id", "step_number"]
_NUMBERS = ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")


def _literals(names) -> Column:
    return F.array(*map(F.lit, names)).cast("array<string>")


def _lookup(table: dict[str, str], key: Column) -> Column:
    return F.element_at(F.create_map(*[F.lit(part) for item in table.items() for part in item]), key)


def _field_name(name: Column) -> Column:
    """The mart column or ``metric_time`` form that a dimension name of a plan stands for."""
    last = F.element_at(F.split(name, "__"), -1)
    return F.when(name.startswith("metric_time"), name).otherwise(F.coalesce(_lookup(COLUMN_OF, last), last))


def _fields(mart: DataFrame, model: SemanticModel) -> dict[str, Column]:
    """Text form of everything that plans can group or filter a mart by; times count by day or period."""
    fields = {
        name: (F.to_date(name) if kind.startswith("timestamp") else F.col(name)).cast("string")
        for name, kind in mart.dtypes
    }
    time = F.col(model.time_dimension)
    periods = {f"metric_time__{grain}": F.to_date(F.date_trunc(grain, time)).cast("string") for grain in TIME_GRAINS}
    return fields | {"metric_time": F.to_date(time).cast("string")} | periods


def _kinds(marts: dict[str, DataFrame]) -> dict[str, str]:
    """How values of a field compare: as number, truth value, date or text."""
    found = {name: "date" for name in ("metric_time", *(f"metric_time__{grain}" for grain in TIME_GRAINS))}
    for mart in marts.values():
        for name, kind in mart.dtypes:
            if kind.startswith(_NUMBERS):
                found[name] = "number"
            elif kind.startswith(("timestamp", "date")):
                found[name] = "date"
            else:
                found[name] = "boolean" if kind == "boolean" else "text"
    return found


def _filters(plans: DataFrame, resolved: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """One row per step that has filters: field, comparison and comparable values of each."""
    one = plans.select(*STEP, F.posexplode("filter_items").alias("filter_index", "f"))
    value = F.try_variant_get("f", "$.value", "variant")
    given = F.coalesce(
        F.when(F.schema_of_variant(value).startswith("ARRAY"), F.try_variant_get(value, "$", "array<string>")),
        F.array(F.coalesce("resolved", F.try_variant_get(value, "$", "string"))),
    )
    operator = F.lower(F.trim(F.coalesce(F.try_variant_get("f", "$.operator", "string"), F.lit("="))))

    def comparable(text: Column) -> Column:
        kind = F.col("kind")
        return F.struct(
            F.when(kind == "number", text.try_cast("double")).alias("number"),
            F.when(kind == "boolean", text.try_cast("boolean").cast("string"))
            .when(kind == "date", text.try_cast("date").cast("string"))
            .when(kind == "text", text)
            .alias("text"),
        )

    return (
        one.join(resolved.select(*STEP, "filter_index", "resolved"), [*STEP, "filter_index"], "left")
        .select(
            *STEP,
            "filter_index",
            F.coalesce(_field_name(F.try_variant_get("f", "$.dimension", "string")), F.lit("")).alias("field"),
            F.coalesce(_lookup(OPERATORS, operator), F.lit("")).alias("comparison"),
            given.alias("given"),
        )
        .withColumn("kind", _lookup(kinds, F.col("field")))
        .withColumn("values", F.transform("given", comparable))
        .groupBy(*STEP)
        .agg(F.array_sort(F.collect_list(F.struct("filter_index", "field", "comparison", "values"))).alias("filters"))
        .withColumn("filters", F.transform("filters", lambda f: F.struct(f["field"], f["comparison"], f["values"])))
    )


def _requests(plans: DataFrame, resolved: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """Steps that can be answered, with what they ask for; equal requests share ``request``."""
    kinds = _kinds(marts)
    fields = {name: _literals(_fields(mart, MODELS[name])) for name, mart in marts.items()}
    nothing = _literals([])
    grain = F.when(F.col("time_granularity").isNotNull(), F.array(F.concat(F.lit("metric_time__"), "time_granularity")))
    named = F.concat(F.coalesce("group_by", nothing), F.coalesce(grain, nothing))
    filters = "array<struct<field: string, comparison: string, values: array<struct<number: double, text: string>>>>"
    order = F.transform(
        F.coalesce("order_items", F.array().cast("array<struct<field: string, direction: string>>")),
        lambda o: F.struct(
            F.array_position("metrics", o["field"]).alias("metric"),
            F.array_position("named", o["field"]).alias("group"),
            (_lookup(kinds, _field_name(o["field"])) == "number").alias("numeric"),
            (o["direction"] == "desc").alias("falling"),
        ),
    )
    asked = (
        plans.join(_filters(plans, resolved, kinds), STEP, "left")
        .withColumns({"metrics": F.array_distinct("metrics"), "named": named})
        .select(
            *STEP,
            "metrics",
            F.transform("named", _field_name).alias("groups"),
            F.coalesce("filters", F.array().cast(filters)).alias("filters"),
            order.alias("order"),
            "limit",
        )
        .withColumn("fields", F.array_sort(F.array_distinct(F.concat("groups", F.transform("filters", lambda f: f["field"])))))
        .withColumn(
            "marts", F.array_distinct(F.transform("metrics", lambda m: _lookup({k: v.model for k, v in METRICS.items()}, m)))
        )
    )
    lacking = [
        F.array_contains("marts", name) & (F.size(F.array_except("fields", known)) > 0) for name, known in fields.items()
    ]
    answerable = ~reduce(lambda a, b: a | b, lacking) & ~F.exists("filters", lambda f: f["comparison"] == "")
    content = F.struct("metrics", "groups", "filters", "order", "limit")
    return asked.filter(answerable).withColumn("request", F.sha2(F.to_json(content), 256))


def _passes(value: Column, f: Column) -> Column:
    """Whether a cell's value meets a filter; NULL meets none."""

    def compared(test, to: Column) -> Column:
        return F.coalesce(test(value.try_cast("double"), to["number"]), test(value, to["text"]))

    first = F.get(f["values"], F.lit(0))
    equal = F.exists(f["values"], lambda v: compared(lambda a, b: a == b, v))
    below, above = compared(lambda a, b: a < b, first), compared(lambda a, b: a > b, first)
    sign = f["comparison"]
    met = (
        F.when(sign == "=", equal).when(sign == "!=", ~equal)
        .when(sign == "<", below).when(sign == "<=", below | equal)
        .when(sign == ">", above).when(sign == ">=", above | equal)
    )
    return value.isNotNull() & F.coalesce(met, F.lit(False))


def _per_group(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Each set of cells with the requests on its fields, once per group that a passing cell falls into."""

    def at(cell: Column, field: Column) -> Column:
        return F.get(cell, (F.array_position("fields", field) - 1).cast("int"))

    passing = F.filter("cells", lambda c: F.forall("filters", lambda f: _passes(at(c, f["field"]), f)))
    groups = F.transform(passing, lambda c: F.transform("groups", lambda g: at(c, g)))
    return cells.join(requests.select("request", "fields", "groups", "filters"), "fields").withColumn(
        "group_values", F.explode(F.array_distinct(groups))
    )


def _mart_answers(mart: DataFrame, model: SemanticModel, requests: DataFrame) -> DataFrame:
    """The model's measures per request and group."""
    mine = requests.filter(F.array_contains("marts", model.name))
    sets = mine.select("fields").distinct()
    # At most as many names as the mart has columns and time grains.
    used = sorted(r[0] for r in mine.select(F.explode("fields")).distinct().collect())
    known = _fields(mart, model)
    row = F.array(*[known[name] for name in used]).cast("array<string>")
    sets = sets.withColumn("places", F.transform("fields", lambda n: F.array_position(_literals(used), n).cast("int")))
    if sets.count() <= BROADCAST_SETS:
        sets = F.broadcast(sets)

    def cell(values: Column) -> Column:
        return F.transform("places", lambda p: F.element_at(values, p))

    measures = model.measures.values()
    added = [m for m in measures if m.agg != "count_distinct"]
    sums = [(F.sum if m.agg == "sum" else F.count)(m.expr).alias(m.name) for m in added]
    cells = (
        mart.select(row.alias("row"), *{m.expr for m in added})
        .crossJoin(sets)
        .groupBy("fields", F.array(cell(F.col("row"))).alias("cells"))
        .agg(*sums)
    )
    parts = [_per_group(cells, mine).groupBy("request", "group_values").agg(*[F.sum(m.name).alias(m.name) for m in added])]
    for m in measures:
        if m.agg == "count_distinct":
            keys = mart.filter(F.col(m.expr).isNotNull()).groupBy(m.expr).agg(F.collect_set(row).alias("rows"))
            held = F.array_sort(F.array_distinct(F.transform("rows", cell)))
            counted = keys.crossJoin(sets).groupBy("fields", held.alias("cells")).agg(F.count(F.lit(1)).alias(m.name))
            parts.append(_per_group(counted, mine).groupBy("request", "group_values").agg(F.sum(m.name).alias(m.name)))
    # A total without groups has a row even if nothing passes its filters.
    counts = [F.lit(0).cast("bigint").alias(m.name) for m in measures if m.agg != "sum"]
    parts.append(mine.filter(F.size("groups") == 0).select("request", _literals([]).alias("group_values"), *counts))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _metric_values() -> Column:
    """Every metric's value by name, from the summed measures."""

    def value(name: str) -> Column:
        metric = METRICS[name]
        if metric.kind == "simple":
            return F.col(metric.measure).cast("double")
        return F.try_divide(value(metric.numerator), value(metric.denominator))

    return F.create_map(*[part for name in METRICS for part in (F.lit(name), value(name))])


def _place() -> Column:
    """Sort key of a result row: the request's order, then its group values, with NULL last."""

    def key(number: Column, text: Column) -> Column:
        missing = number.isNull() & text.isNull()
        return F.struct(missing.alias("missing"), number.alias("number"), text.alias("text"))

    def ordered(o: Column) -> Column:
        group = F.get("group_values", (o["group"] - 1).cast("int"))
        number = F.when(o["metric"] > 0, F.get("values", (o["metric"] - 1).cast("int"))).when(
            o["numeric"], group.try_cast("double")
        )
        text = F.when((o["metric"] == 0) & ~F.coalesce(o["numeric"], F.lit(False)), group)
        # Hexadecimal digits swapped end for end sort texts backwards; G, above all digits, puts a prefix last.
        backwards = F.concat(F.translate(F.hex(text), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))
        return key(F.when(o["falling"], -number).otherwise(number), F.when(o["falling"], backwards).otherwise(text))

    selected = F.filter("order", lambda o: (o["metric"] > 0) | (o["group"] > 0))
    nothing = F.lit(None).cast("double")
    return F.concat(F.transform(selected, ordered), F.transform("group_values", lambda g: key(nothing, g)))


def answer_logged_plans(traces: DataFrame, catalog: DataFrame, wh: Warehouse) -> DataFrame:
    """Result rows of every valid logged metric-query plan, one per step, result row and metric.

    Plans that name a dimension which the mart of one of their metrics lacks, or an unknown
    operator, have no answer.  Single filter values are first matched with stored values,
    so ``berlin`` finds ``Berlin``.  Filters apply before aggregation and NULL passes none.
    ``group_values`` holds the grouped values and then the start of the period
    asked for; metrics of several marts meet on it, and one without rows there is
    NULL.  An order on a field that the plan doesn't select is ignored.
    """
    work_root(traces.sparkSession)
    valid = validate_plans(traces, catalog).filter("valid").select(*STEP)
    plans = plan_fields(metric_query_plans(traces)).join(valid, STEP)
    marts = {name: getattr(wh, model.relation) for name, model in MODELS.items()}
    steps = _requests(plans, resolve_filter_values(traces, wh.fct_orders), marts).checkpoint()
    requests = steps.dropDuplicates(["request"]).drop(*STEP).checkpoint()

    found = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [_mart_answers(mart, MODELS[name], requests) for name, mart in marts.items()],
    )
    measures = [m.name for model in MODELS.values() for m in model.measures.values()]
    summed = found.groupBy("request", "group_values").agg(*[F.sum(m).alias(m) for m in measures])
    results = (
        summed.withColumn("by_name", _metric_values())
        .join(requests.select("request", "metrics", "order", "limit"), "request")
        .withColumn("values", F.transform("metrics", lambda m: F.element_at("by_name", m)))
        .select("request", "group_values", "metrics", "values", "limit", _place().alias("place"))
    )
    ranked = rank_within_key(results, "request", "place").withColumn("result_row", (F.col("_rank") + 1).cast("int"))
    return (
        ranked.filter(F.col("limit").isNull() | (F.col("result_row") <= F.col("limit")))
        .join(steps.select(*STEP, "request"), "request")
        .select(*STEP, "result_row", "group_values", F.explode(F.arrays_zip("metrics", "values")).alias("m"))
        .select(*STEP, "result_row", "group_values", F.col("m.metrics").alias("metric"), F.col("m.values").alias("value"))
    )
