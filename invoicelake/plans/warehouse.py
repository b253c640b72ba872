"""The model graph from the raw table to the marts, as lazily built DataFrames.

Each relation is a function of the ones before it, so Catalyst sees the
whole chain (raw scan -> JSON paths -> aggregation -> joins) and prunes
columns back to the Parquet scan.  Nothing is materialised here; callers
decide what to write (see :mod:`invoicelake.plans.build`).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from invoicelake.operators import conform, marts, staging
from invoicelake.sources.state import TableStore
from invoicelake.sources.tables import read_table, spread


class Warehouse:
    """Relations of one warehouse state (raw table + validity-interval tables)."""

    def __init__(self, raw: DataFrame, residences: DataFrame, career_stages: DataFrame):
        self.raw = raw
        self.residences = residences
        self.career_stages = career_stages

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "Warehouse":
        return cls(
            spread(read_table(spark, tables_dir, "raw_extractions"), "document_id"),
            read_table(spark, tables_dir, "residences"),
            read_table(spark, tables_dir, "career_stages"),
        )

    @classmethod
    def from_store(cls, store: TableStore, residences: DataFrame, career_stages: DataFrame) -> "Warehouse":
        """A warehouse whose intermediate and mart relations are the tables written in ``store``."""
        wh = cls(store.read("raw_extractions"), residences, career_stages)
        for relation, table in [
            ("consolidated_orders", "consolidate_orders"),
            ("classified_components", "classify_components"),
            ("fct_orders", "fct_orders"),
            ("fct_order_lines", "fct_order_lines"),
            ("fct_order_fees", "fct_order_fees"),
            ("dim_merchants", "dim_merchants"),
        ]:
            if store.exists(table):
                wh.use(relation, store.read(table))
        return wh

    @cached_property
    def stage_documents(self) -> DataFrame:
        return staging.stage_documents(self.raw)

    @cached_property
    def stage_components(self) -> DataFrame:
        return staging.stage_components(self.raw)

    @cached_property
    def stage_tax_breakdown(self) -> DataFrame:
        return staging.stage_tax_breakdown(self.raw)

    @cached_property
    def stage_entities(self) -> DataFrame:
        return staging.stage_entities(self.raw)

    @cached_property
    def stage_detected_fields(self) -> DataFrame:
        return staging.stage_detected_fields(self.raw)

    @cached_property
    def stage_dq_issues(self) -> DataFrame:
        return staging.stage_dq_issues(self.raw)

    @cached_property
    def consolidated_orders(self) -> DataFrame:
        return conform.consolidate_orders(self.stage_documents)

    @cached_property
    def classified_components(self) -> DataFrame:
        """Classification plus every stage-component field."""
        return conform.classify_components(self.stage_components)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return marts.build_fct_orders(self.consolidated_orders, self.residences, self.career_stages)

    @cached_property
    def fct_order_lines(self) -> DataFrame:
        return marts.build_fct_order_lines(self.classified_components, self.fct_orders)

    @cached_property
    def fct_order_fees(self) -> DataFrame:
        return marts.build_fct_order_fees(self.classified_components)

    @cached_property
    def dim_merchants(self) -> DataFrame:
        return marts.build_dim_merchants(self.fct_orders)

    def use(self, relation: str, df: DataFrame) -> None:
        """Serve ``relation`` from ``df`` (e.g. a table just written) instead of recomputing it."""
        self.__dict__[relation] = df

    def dim_date(self) -> DataFrame:
        return marts.build_dim_date(self.raw.sparkSession)
