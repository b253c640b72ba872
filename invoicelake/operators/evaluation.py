"""Evaluation of logged metric-query plans against expected plans of evaluation cases.

Plans and expectations are compared with higher-order array functions on
each (step, case) row; the case table is a small, fixed set of expected
plans and joins as a broadcast side once its size is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoicelake.operators.traces import distinct_traces, metric_query_plans, plan_fields, steps

CASE_BROADCAST_LIMIT = 100_000

# Operator spellings that mean the same comparison.
OPERATOR_ALIASES = {"==": "=", "eq": "=", "equals": "=", "is": "=", "neq": "!=", "not_equals": "!="}


def normalize_operator(c: Column) -> Column:
    t = F.lower(F.trim(c))
    expr = t
    for alias, canonical in OPERATOR_ALIASES.items():
        expr = F.when(t == alias, F.lit(canonical)).otherwise(expr)
    return expr


def normalize_value(c: Column) -> Column:
    """Trimmed text; true/false/null/none compared case-insensitively (none = null)."""
    t = F.trim(c)
    low = F.lower(t)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(low.isin("true", "false"), low)
        .when(low.isin("null", "none"), F.lit("null"))
        .otherwise(t)
    )


def _variant_text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def _cases(cases: DataFrame) -> DataFrame:
    small = cases.count() <= CASE_BROADCAST_LIMIT
    c = cases.select("case_id", F.col("expected").alias("e"))
    return F.broadcast(c) if small else c


def contract_reasons(p: DataFrame) -> Column:
    """Sorted list of mismatch reasons between a parsed plan and its expectation ``e``."""
    e = F.col("e")
    plan_metrics = F.coalesce(F.col("metrics"), F.array().cast("array<string>"))
    missing_metric = F.exists(F.coalesce(e["metrics"], F.array().cast("array<string>")),
                              lambda m: ~F.array_contains(plan_metrics, m))

    def as_set(a: Column) -> Column:
        return F.array_sort(F.array_distinct(F.coalesce(a, F.array().cast("array<string>"))))

    plan_gb = as_set(F.col("group_by"))
    gb_bad = (
        F.when(e["group_by_any_of"].isNotNull(),
               F.forall(e["group_by_any_of"], lambda opt: as_set(opt) != plan_gb))
        .when(e["group_by"].isNotNull(), as_set(e["group_by"]) != plan_gb)
        .otherwise(F.lit(False))
    )
    grain_bad = e["time_granularity"].isNotNull() & ~F.col("time_granularity").eqNullSafe(e["time_granularity"])
    limit_bad = e["limit"].isNotNull() & ~F.col("limit").eqNullSafe(e["limit"].cast("bigint"))
    exp_order = F.transform(
        F.coalesce(e["order_by"], F.array()),
        lambda o: F.struct(o["field"].alias("field"), F.lower(o["direction"]).alias("direction")),
    )
    plan_order = F.transform(
        F.coalesce(F.col("order_items"), F.array()),
        lambda o: F.struct(o["field"].alias("field"), o["direction"].alias("direction")),
    )
    order_bad = (F.size(exp_order) > 0) & (exp_order != plan_order)

    plan_filters = F.transform(
        F.coalesce(F.col("filter_items"), F.array()),
        lambda f: F.struct(
            F.try_variant_get(f, "$.dimension", "string").alias("dimension"),
            normalize_operator(F.try_variant_get(f, "$.operator", "string")).alias("op"),
            normalize_value(_variant_text(F.try_variant_get(f, "$.value", "variant"))).alias("value"),
        ),
    )

    def matches(a: Column, x: Column) -> Column:
        dim_ok = F.coalesce(a["dimension"] == x["dimension"], F.lit(False)) | F.coalesce(
            F.array_contains(x["dimension_any_of"], a["dimension"]), F.lit(False)
        )
        exp_op = normalize_operator(x["operator"])
        op_ok = exp_op.isNull() | F.coalesce(a["op"] == exp_op, F.lit(False))
        value_ok = (a["value"] == normalize_value(x["value"])) | F.coalesce(
            F.exists(x["value_any_of"], lambda v: normalize_value(v) == a["value"]), F.lit(False)
        )
        return dim_ok & op_ok & value_ok

    filters_bad = F.exists(
        F.coalesce(e["filters"], F.array()), lambda x: ~F.exists(plan_filters, lambda a: matches(a, x))
    )
    reasons = F.array(
        F.when(missing_metric, F.lit("metrics")),
        F.when(gb_bad, F.lit("group_by")),
        F.when(grain_bad, F.lit("time_granularity")),
        F.when(limit_bad, F.lit("limit")),
        F.when(order_bad, F.lit("order_by")),
        F.when(filters_bad, F.lit("filters")),
    )
    return F.array_sort(F.filter(reasons, lambda r: r.isNotNull()))


def plan_contract_check(traces: DataFrame, cases: DataFrame) -> DataFrame:
    """One row per logged metric-query plan of an evaluation run, with its mismatch reasons."""
    plans = plan_fields(metric_query_plans(traces)).filter(F.col("case_id").isNotNull())
    joined = plans.join(_cases(cases), "case_id")
    reasons = contract_reasons(joined)
    return joined.select(
        "trace_id", "step_number", "case_id", reasons.alias("reasons"),
    ).withColumn("passed", F.size("reasons") == 0)


def eval_pass_rate(checks: DataFrame) -> DataFrame:
    """Totals and pass rate (rounded to 4 places) over plan checks."""
    agg = checks.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("passed")).alias("passed"),
    )
    return agg.select(
        "total",
        "passed",
        (F.col("total") - F.col("passed")).alias("failed"),
        F.when(F.col("total") > 0, F.round(F.col("passed") / F.col("total"), 4)).alias("pass_rate"),
    )


def eval_run_checks(traces: DataFrame, cases: DataFrame) -> DataFrame:
    """Per evaluation run: intent, tools used, call counts, success, plan match and best mismatch.

    ``intent_ok`` requires a metric-query call when the expected intent is a
    metric query; ``calls_ok`` compares successful metric-query calls with the
    expected minimum; ``filters_any_call`` cases pass the filter check when
    any call satisfies it; ``best_reasons`` are those of the plan with the
    fewest mismatches.
    """
    runs = distinct_traces(traces).filter(F.col("case_id").isNotNull()).select("trace_id", "case_id", "status")
    st = steps(traces).filter(F.col("case_id").isNotNull())
    tools = st.groupBy("trace_id").agg(
        F.array_sort(F.collect_set("tool_name")).alias("tools_used"),
        F.count_if(F.col("tool_name") == "metric_query").alias("metric_query_calls"),
        F.count_if((F.col("tool_name") == "metric_query") & F.col("success")).alias("successful_metric_queries"),
    )
    checks = plan_contract_check(traces, cases)
    best = checks.groupBy("trace_id").agg(
        F.min_by("reasons", F.size("reasons")).alias("best_reasons"),
        F.bool_or("passed").alias("plan_matched"),
        F.bool_or(~F.array_contains("reasons", "filters")).alias("filters_in_any_call"),
    )
    e = F.col("e")
    out = runs.join(_cases(cases), "case_id").join(tools, "trace_id", "left").join(best, "trace_id", "left")
    calls = F.coalesce(F.col("successful_metric_queries"), F.lit(0))
    intent_ok = F.when(e["intent"] == "metric_query", F.coalesce(F.col("metric_query_calls"), F.lit(0)) > 0).otherwise(
        F.lit(True))
    calls_ok = calls >= F.coalesce(e["expected_calls_min"], F.lit(0))
    plan_ok = F.coalesce(F.col("plan_matched"), F.lit(False)) | (
        F.coalesce(e["filters_any_call"], F.lit(False))
        & F.coalesce(F.col("filters_in_any_call"), F.lit(False))
        & F.coalesce(F.forall(F.col("best_reasons"), lambda r: r == "filters"), F.lit(False))
    )
    return out.select(
        "case_id",
        "trace_id",
        F.col("status"),
        intent_ok.alias("intent_ok"),
        F.coalesce(F.col("tools_used"), F.array().cast("array<string>")).alias("tools_used"),
        F.coalesce(F.col("metric_query_calls"), F.lit(0)).alias("metric_query_calls"),
        calls_ok.alias("calls_ok"),
        (F.col("status") == "completed").alias("run_succeeded"),
        plan_ok.alias("plan_matched"),
        F.col("best_reasons"),
        (intent_ok & calls_ok & plan_ok & (F.col("status") == "completed")).alias("passed"),
    )


def eval_case_checks(traces: DataFrame, cases: DataFrame) -> DataFrame:
    """Per evaluation case, over its runs: how many runs pass each check, the
    tools used by any run, and the closest plan mismatch of any run."""
    runs = eval_run_checks(traces, cases)

    def n(c: str):
        return F.count_if(F.col(c)).alias(f"{c}_runs")

    return runs.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("passed")).alias("passed_runs"),
        n("intent_ok"), n("calls_ok"), n("run_succeeded"), n("plan_matched"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("tools_used")))).alias("tools_used"),
        F.min_by("best_reasons", F.coalesce(F.size("best_reasons"), F.lit(1 << 30))).alias("best_reasons"),
    ).withColumn("pass_rate", F.round(F.col("passed_runs") / F.col("runs"), 4))
