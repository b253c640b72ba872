"""Data-quality checks: declared column tests, relationships, singular tests, freshness.

Every check is a query whose rows are failures.  The declared tests of one
relation are evaluated together: all not-null, accepted-values and
expression tests of a relation share one aggregation pass
(``count_if`` per test), and each uniqueness test is one grouped count with
map-side combining.  Relationship tests are anti joins of the distinct
non-null child keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoicelake.operators.conform import ORDER_KEY


def positive_discounts(classified: DataFrame) -> DataFrame:
    """Discount components with a positive amount (discounts should be negative)."""
    return classified.filter(
        (F.col("food_delivery_component_group") == "discount") & (F.col("gross_amount") > 0)
    ).select("document_id", "component_index", "component_type", "gross_amount")


def orphan_components(classified: DataFrame, orders: DataFrame) -> DataFrame:
    """Components whose order key matches no consolidated order.

    NULL keys can never match, so they bypass the join: a NULL key shared by
    many rows would otherwise hash into one shuffle partition.
    """
    cols = ["document_id", "component_index", ORDER_KEY]
    comps = classified.select(*cols)
    keys = orders.select(ORDER_KEY)
    unmatched = comps.filter(F.col(ORDER_KEY).isNotNull()).join(keys, ORDER_KEY, "left_anti")
    return comps.filter(F.col(ORDER_KEY).isNull()).unionByName(unmatched.select(*cols))


def missing_references(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, name: str) -> DataFrame:
    """Distinct non-NULL child keys absent from the parent, labelled with the check name."""
    keys = child.select(F.col(child_col).alias("missing_key")).filter(F.col("missing_key").isNotNull()).distinct()
    parents = parent.select(F.col(parent_col).alias("missing_key"))
    return keys.join(parents, "missing_key", "left_anti").select(
        F.lit(name).alias("check_name"), "missing_key"
    )


def mart_relationships(lines: DataFrame, orders: DataFrame, merchants: DataFrame) -> DataFrame:
    """Lines pointing to missing orders and orders pointing to missing merchants."""
    return missing_references(lines, "order_key", orders, "order_key", "fct_order_lines.order_key").unionByName(
        missing_references(orders, "merchant_key", merchants, "merchant_key", "fct_orders.merchant_key")
    )


def source_freshness(raw: DataFrame, now: Column, warn_days: int = 30, error_days: int = 90) -> DataFrame:
    """Age in whole days of the newest load; 'error' past ``error_days``, 'warn' past ``warn_days``."""
    latest = raw.agg(F.max("loaded_at").alias("max_loaded_at"))
    age = F.floor(
        (F.unix_micros(now.cast("timestamp")) - F.unix_micros(F.col("max_loaded_at").cast("timestamp")))
        / F.lit(86_400_000_000)
    ).cast("bigint")
    return latest.select("max_loaded_at", age.alias("age_days")).withColumn(
        "status",
        F.when(F.col("max_loaded_at").isNull(), "error")
        .when(F.col("age_days") > error_days, "error")
        .when(F.col("age_days") > warn_days, "warn")
        .otherwise("pass"),
    )


@dataclass(frozen=True)
class RelationTests:
    """Declared tests of one relation."""

    relation: str
    not_null: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    accepted: dict[str, tuple[str, ...]] = field(default_factory=dict)
    expressions: tuple[str, ...] = ()


def _test_rows(relation: str, df: DataFrame, t: RelationTests) -> list[DataFrame]:
    checks: list[tuple[str, str, Column]] = []
    for c in t.not_null:
        checks.append((f"not_null_{relation}_{c}", "not_null", F.col(c).isNull()))
    for c, values in t.accepted.items():
        checks.append((f"accepted_values_{relation}_{c}", "accepted_values",
                       F.col(c).isNotNull() & ~F.col(c).isin(list(values))))
    for e in t.expressions:
        checks.append((f"expression_is_true_{relation}", "expression", ~F.coalesce(F.expr(e), F.lit(False))))
    frames = []
    if checks:
        counts = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
        stacked = counts.select(
            F.explode(
                F.array(*[
                    F.struct(F.lit(name).alias("test_name"), F.lit(kind).alias("test_type"),
                             F.col(f"c{i}").cast("bigint").alias("failures"))
                    for i, (name, kind, _) in enumerate(checks)
                ])
            ).alias("t")
        ).select("t.*")
        frames.append(stacked)
    for cols in t.unique:
        name = f"unique_{relation}_{'_'.join(cols)}"
        dup = df.filter(F.lit(len(cols) > 1) | F.col(cols[0]).isNotNull()).groupBy(*cols).count().filter("count > 1")
        frames.append(dup.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
            F.lit(name).alias("test_name"), F.lit("unique").alias("test_type"), "failures"))
    return [f.select(F.lit(relation).alias("relation"), "test_name", "test_type", "failures") for f in frames]


@dataclass(frozen=True)
class Reference:
    """A column whose values must occur in a column of another relation."""

    relation: str
    column: str
    parent: str
    parent_column: str


def _labelled(relation: str, column: str, test: str, failures: DataFrame) -> DataFrame:
    """A one-row count of failures as a row of the column-test report."""
    count = F.coalesce(F.col(failures.columns[0]), F.lit(0)).cast("bigint")
    return failures.select(
        F.lit(relation).alias("relation"), F.lit(column).alias("column_name"), F.lit(test).alias("test"), count.alias("failures")
    )


def _column_test_rows(df: DataFrame, t: RelationTests) -> list[DataFrame]:
    checks = [(c, "not_null", F.col(c).isNull()) for c in t.not_null]
    checks += [(e.split()[0], "expression_is_true", ~F.coalesce(F.expr(e), F.lit(False))) for e in t.expressions]
    counts = df.agg(*[F.count_if(failing).alias(f"c{i}") for i, (_, _, failing) in enumerate(checks)])
    stacked = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(test).alias("test"), F.col(f"c{i}").alias("failures"))
        for i, (c, test, _) in enumerate(checks)
    ])
    frames = [counts.select(F.explode(stacked).alias("t")).select(F.lit(t.relation).alias("relation"), "t.*")]
    for cols in t.unique:
        rows = df.filter(F.col(cols[0]).isNotNull()) if len(cols) == 1 else df
        repeated = rows.groupBy(*cols).count().filter("count > 1").agg(F.count(F.lit(1)))
        frames.append(_labelled(t.relation, cols[0], "unique" if len(cols) == 1 else "unique_combination_of_columns", repeated))
    for c, values in t.accepted.items():
        others = df.filter(F.col(c).isNotNull() & ~F.col(c).isin(list(values))).agg(F.count_distinct(c))
        frames.append(_labelled(t.relation, c, "accepted_values", others))
    return frames


def column_tests(relations: dict[str, DataFrame], declared: list[RelationTests], references: list[Reference]) -> DataFrame:
    """One row per declared test: relation, column_name, test and failures (0 if it passes).

    Failures are NULL rows (not_null), repeated values or combinations (unique),
    distinct values outside the list (accepted_values), rows whose expression is
    not true, and non-NULL rows without a parent (relationships).  An
    expression starts with the column it tests.
    """
    frames = [frame for t in declared for frame in _column_test_rows(relations[t.relation], t)]
    for r in references:
        # Counted per key first, so a key with very many rows joins as one.
        keys = relations[r.relation].filter(F.col(r.column).isNotNull()).groupBy(F.col(r.column).alias("key")).count()
        parents = relations[r.parent].select(F.col(r.parent_column).alias("key"))
        missing = keys.join(parents, "key", "left_anti").agg(F.sum("count"))
        frames.append(_labelled(r.relation, r.column, "relationships", missing))
    return reduce(DataFrame.unionByName, frames)


def run_tests(relations: dict[str, DataFrame], declared: list[RelationTests],
              singular: dict[str, DataFrame]) -> DataFrame:
    """One row per test: relation, test name, type, number of failing rows, status."""
    frames: list[DataFrame] = []
    for t in declared:
        frames += _test_rows(t.relation, relations[t.relation], t)
    for name, failing in singular.items():
        frames.append(failing.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
            F.lit("").alias("relation"), F.lit(name).alias("test_name"), F.lit("singular").alias("test_type"),
            "failures"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("status", F.when(F.col("failures") > 0, "fail").otherwise("pass"))
