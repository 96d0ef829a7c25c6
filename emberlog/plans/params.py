"""End-to-end plans over binary parameter tables and their field definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlog.operators import params as prm
from emberlog.plans.common import Game


def resolve_schema_name(spark: SparkSession, root: str) -> DataFrame:
    """Definition chosen for each binary parameter table by the name rules (null: the table is skipped)."""
    g = Game(spark, root)
    return prm.resolve_schema_name(g.table("param_records"), g.table("param_defs"))


def schema_at_version(spark: SparkSession, root: str) -> DataFrame:
    """Fields valid at each table file's version, in position order, with byte offsets."""
    g = Game(spark, root)
    return prm.schema_at_version(g.table("param_records"), g.table("param_defs")).select(
        "table_name", "version", "definition", "position", "name", "type", "width", "byte_offset"
    )


def decode_param_tables(spark: SparkSession, root: str) -> DataFrame:
    """Binary parameter records decoded into typed field values by their versioned definitions."""
    g = Game(spark, root)
    return prm.decode_params(g.table("param_records"), g.table("param_defs"))


def short_param_records(spark: SparkSession, root: str) -> DataFrame:
    """Parameter records shorter than their layout (not decoded)."""
    g = Game(spark, root)
    return prm.short_records(g.table("param_records"), g.table("param_defs"))


def skipped_param_tables(spark: SparkSession, root: str) -> DataFrame:
    """Parameter tables without a definition (not decoded)."""
    g = Game(spark, root)
    return prm.skipped_tables(g.table("param_records"), g.table("param_defs"))
