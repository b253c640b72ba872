"""Governed metric queries: metrics x dimensions x filters x time grain x order/limit.

A :class:`MetricRequest` is validated against the semantic registry and
planned as DataFrame operations, per semantic model:

1. start from the model's mart relation;
2. a dimension of another entity is read from the mart itself where it has
   that column; otherwise the entity's relation is left-joined with one row
   per key, so a join never repeats a row and totals stay the same;
3. apply filters on rows, before aggregation;
4. ``groupBy(dimensions).agg(measures)`` - partial aggregation on the map
   side, one shuffle on the group keys; ratios are computed from the
   aggregated sides with ``try_divide`` (NULL on a zero or NULL divisor).

Metrics from different models are aligned with a full outer join on the
group keys, NULL matching NULL; without group keys the one-row results are
placed side by side.  Ordering and limit come last (``TakeOrderedAndProject``
when a limit is given).  Nothing is collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoicelake.plans.semantic import (
    METRICS,
    MODEL_BY_ENTITY,
    MODELS,
    TIME_GRAINS,
    SemanticModel,
    dimensions_for_metric,
    measures_of,
)


class MetricQueryError(ValueError):
    """A request the registry cannot answer; ``options`` lists what would be valid."""

    def __init__(self, code: str, message: str, options: list[str] | None = None):
        super().__init__(f"{code}: {message}")
        self.code = code
        self.options = options or []


@dataclass(frozen=True)
class Filter:
    dimension: str
    operator: str
    value: Any


@dataclass(frozen=True)
class OrderBy:
    field: str
    direction: str = "desc"


@dataclass(frozen=True)
class MetricRequest:
    metrics: tuple[str, ...]
    group_by: tuple[str, ...] = ()
    filters: tuple[Filter, ...] = ()
    time_granularity: str | None = None
    order_by: tuple[OrderBy, ...] = ()
    limit: int | None = None


_OPERATORS = {"=": "=", "==": "=", "!=": "!=", "<>": "!=", ">": ">", ">=": ">=", "<": "<", "<=": "<=",
              "in": "in", "not in": "not in"}


def _time_grain_of(name: str) -> str | None:
    if name.startswith("metric_time__"):
        return name.split("__", 1)[1]
    return None


def _canonical(name: str) -> str:
    """``order__merchant__merchant_name`` and the like, shortened to the last entity when each hop exists."""
    parts = name.split("__")
    hops = zip(parts[:-1], parts[1:-1], strict=False)
    if len(parts) > 2 and all(a in MODEL_BY_ENTITY and b in MODEL_BY_ENTITY[a].entity_keys for a, b in hops):
        return "__".join(parts[-2:])
    return name


def _effective_group_by(req: MetricRequest) -> list[str]:
    """Group-by names of the result; ``metric_time`` becomes ``metric_time__<grain>``."""
    out: list[str] = []
    for g in req.group_by:
        if g == "metric_time":
            g = f"metric_time__{req.time_granularity or 'day'}"
        if g not in out:
            out.append(g)
    if req.time_granularity and not any(_time_grain_of(g) for g in out):
        out.insert(0, f"metric_time__{req.time_granularity}")
    return out


def validate(req: MetricRequest) -> list[str]:
    """Check a request; return its effective group-by or raise :class:`MetricQueryError`."""
    if not req.metrics:
        raise MetricQueryError("no_metrics", "at least one metric is required", sorted(METRICS))
    unknown = [m for m in req.metrics if m not in METRICS]
    if unknown:
        raise MetricQueryError("unknown_metric", f"unknown metrics {unknown}", sorted(METRICS))
    if req.time_granularity is not None and req.time_granularity not in TIME_GRAINS:
        raise MetricQueryError("invalid_time_granularity", str(req.time_granularity), list(TIME_GRAINS))
    group_by = _effective_group_by(req)
    valid = reduce(lambda a, b: a & b, (set(dimensions_for_metric(m)) for m in req.metrics))
    for name in group_by + [f.dimension for f in req.filters]:
        grain = _time_grain_of(name)
        if grain is not None:
            if grain not in TIME_GRAINS:
                raise MetricQueryError("invalid_time_granularity", grain, list(TIME_GRAINS))
            continue
        hops = name.split("__")
        if _canonical(name) not in valid or (len(hops) > 2 and not any(v.startswith(f"{hops[0]}__") for v in valid)):
            raise MetricQueryError("invalid_group_by", f"{name} is not valid for {list(req.metrics)}", sorted(valid))
    for f in req.filters:
        if str(f.operator).strip().lower() not in _OPERATORS:
            raise MetricQueryError("invalid_filter", f"operator {f.operator!r}", list(_OPERATORS))
    selectable = set(req.metrics) | set(group_by)
    for o in req.order_by:
        if o.direction.lower() not in ("asc", "desc"):
            raise MetricQueryError("invalid_order_by", f"direction {o.direction!r}", ["asc", "desc"])
        if o.field not in selectable:
            raise MetricQueryError("invalid_order_by", f"{o.field} is not selected", sorted(selectable))
    if req.limit is not None and (not isinstance(req.limit, int) or isinstance(req.limit, bool) or req.limit <= 0):
        raise MetricQueryError("invalid_limit", f"limit must be a positive integer, got {req.limit!r}")
    return group_by


def _comparison(c: Column, op: str, value: Any) -> Column:
    op = _OPERATORS[str(op).strip().lower()]
    if op in ("in", "not in"):
        values = list(value) if isinstance(value, (list, tuple, set)) else [value]
        cond = c.isin(values)
        return cond if op == "in" else ~cond
    v = F.lit(value)
    return {"=": c == v, "!=": c != v, ">": c > v, ">=": c >= v, "<": c < v, "<=": c <= v}[op]


def _model_frame(wh, model: SemanticModel, metrics: list[str], group_by: list[str], filters) -> DataFrame:
    base = getattr(wh, model.relation)
    names = list(dict.fromkeys(group_by + [f.dimension for f in filters]))
    local: dict[str, Column] = {}
    joins: dict[str, dict[str, str]] = {}
    for name in names:
        grain = "day" if name == "metric_time" else _time_grain_of(name)
        if grain is not None:
            ts = F.col(model.time_dimension).cast("timestamp_ntz")
            local[name] = F.date_trunc(grain, ts).cast("timestamp_ntz")
            continue
        entity, dim = _canonical(name).split("__", 1)
        if entity == model.primary_entity or dim in model.dimensions:
            local[name] = F.col(model.dimensions[dim])
        else:
            target = MODEL_BY_ENTITY[entity]
            joins.setdefault(entity, {})[name] = target.dimensions[dim]
    measures = {m.name: m for metric in metrics for m in measures_of(metric)}
    measure_cols = sorted({m.expr for m in measures.values()})
    frame = base.select(
        *[F.col(model.entity_keys[e]).alias(f"_key_{e}") for e in joins],
        *[c.alias(n) for n, c in local.items()],
        *[F.col(c).alias(f"_src_{c}") for c in measure_cols],
    )
    for entity, cols in joins.items():
        target = MODEL_BY_ENTITY[entity]
        side = (
            getattr(wh, target.relation)
            .select(F.col(target.entity_keys[entity]).alias(f"_dkey_{entity}"),
                    F.struct(*[F.col(src).alias(n) for n, src in cols.items()]).alias("_values"))
            .groupBy(f"_dkey_{entity}")
            .agg(F.min("_values").alias("_values"))
            .select(f"_dkey_{entity}", "_values.*")
        )
        frame = frame.join(side, F.col(f"_key_{entity}") == F.col(f"_dkey_{entity}"), "left")
    for f in filters:
        frame = frame.filter(_comparison(F.col(f.dimension), f.operator, f.value))
    aggs = []
    for m in measures.values():
        src = F.col(f"_src_{m.expr}")
        if m.agg == "sum":
            aggs.append(F.sum(src).alias(f"_m_{m.name}"))
        elif m.agg == "count":
            aggs.append(F.count(src).alias(f"_m_{m.name}"))
        elif m.agg == "count_distinct":
            aggs.append(F.count_distinct(src).alias(f"_m_{m.name}"))
        else:
            raise ValueError(m.agg)
    grouped = frame.groupBy(*group_by).agg(*aggs) if group_by else frame.agg(*aggs)

    def metric_col(name: str) -> Column:
        m = METRICS[name]
        if m.kind == "simple":
            return F.col(f"_m_{m.measure}")
        return F.try_divide(metric_col(m.numerator).cast("double"), metric_col(m.denominator).cast("double"))

    return grouped.select(*group_by, *[metric_col(m).alias(m) for m in metrics])


def _combine(frames: list[DataFrame], group_by: list[str]) -> DataFrame:
    result = frames[0]
    for other in frames[1:]:
        if not group_by:
            result = result.crossJoin(other)
            continue
        renamed = other.select(*[F.col(k).alias(f"_r_{k}") for k in group_by],
                               *[c for c in other.columns if c not in group_by])
        cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in group_by])
        joined = result.join(renamed, cond, "full")
        keep = [c for c in joined.columns if c not in group_by and not c.startswith("_r_")]
        result = joined.select(*[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in group_by], *keep)
    return result


def run_metric_query(wh, req: MetricRequest) -> DataFrame:
    """Validate ``req`` and return its result as a DataFrame (lazy)."""
    group_by = validate(req)
    by_model: dict[str, list[str]] = {}
    for m in req.metrics:
        by_model.setdefault(METRICS[m].model, []).append(m)
    frames = [_model_frame(wh, MODELS[model], ms, group_by, req.filters) for model, ms in by_model.items()]
    result = _combine(frames, group_by).select(*group_by, *req.metrics)
    if req.order_by:
        keys = [
            F.col(o.field).desc_nulls_last() if o.direction.lower() == "desc" else F.col(o.field).asc_nulls_last()
            for o in req.order_by
        ]
        ordered_fields = {o.field for o in req.order_by}
        keys += [F.col(g).asc_nulls_last() for g in group_by if g not in ordered_fields]
        result = result.orderBy(*keys)
    if req.limit is not None:
        result = result.limit(req.limit)
    return result


def request_from_plan(plan: dict) -> MetricRequest:
    """Build a request from a plan object as logged by tools (JSON-like dict)."""
    order = []
    for item in plan.get("order_by") or []:
        if isinstance(item, str):
            order.append(OrderBy(item, "desc"))
        else:
            fld = item.get("field") or item.get("metric") or item.get("dimension")
            order.append(OrderBy(fld, (item.get("direction") or "desc").lower()))
    return MetricRequest(
        metrics=tuple(plan.get("metrics") or ()),
        group_by=tuple(plan.get("group_by") or ()),
        filters=tuple(Filter(f["dimension"], f.get("operator", "="), f.get("value")) for f in plan.get("filters") or ()),
        time_granularity=plan.get("time_granularity"),
        order_by=tuple(order),
        limit=plan.get("limit"),
    )
