"""The warehouse as named tables: its full build, a description of every column, and audited releases.

``describe_tables`` reads each stored table once, whatever its number of columns. ``release_marts`` stores new
marts out of readers' sight, checks exactly those stored rows, and shows only the marts that pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.plans.quality import DECLARED_CHECKS, quality_report
from marketlake.sources.catalog import CatalogStore

RELEASED = "released"
_SKETCH_SIZE = 14  # 2**14 registers: estimated distinct values have a standard error of 0.8%


def _marked(name: str) -> Column:
    """The column's values as text that is never empty, because sketches leave out empty text."""
    return F.concat(F.lit("="), F.col(f"`{name}`").cast("string"))


def column_profile(table: DataFrame, schema_name: str, table_name: str) -> DataFrame:
    """One row per column: position, type, rows, NULL rows and estimated distinct values."""
    figures = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(kind).alias("data_type"),
            F.count(F.lit(1)).alias("row_count"),
            F.count(F.when(F.col(f"`{name}`").isNull(), 1)).alias("null_rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg(_marked(name), _SKETCH_SIZE)).alias("approx_distinct"),
        )
        for position, (name, kind) in enumerate(table.dtypes, start=1)
    ]
    row = table.agg(F.array(*figures).alias("columns")).select(F.inline("columns"))
    return row.select(F.lit(schema_name).alias("schema_name"), F.lit(table_name).alias("table_name"), "*")


def describe_tables(store: CatalogStore, tables: Iterable[tuple[str, str]]) -> DataFrame:
    """The columns of the named tables, given as layer and name, as they are stored now."""
    profiles = [column_profile(store.read(layer, name), store.schema(layer), name) for layer, name in tables]
    return reduce(DataFrame.unionByName, profiles)


def release_marts(marts: Mapping[str, DataFrame], regions: DataFrame, store: CatalogStore) -> DataFrame:
    """Store and check new marts, and release those that pass; one row per mart.

    A released mart replaces the table of its name in the schema ``released``. A mart with a failing check leaves
    that table as it was, or absent. ``failed_checks`` names them as ``column.check``. A mart without checks passes.
    """
    versions = store.stage_all(dict(marts), RELEASED)
    staged = {name: store.staged(version) for name, version in versions.items()}
    report = quality_report(staged, regions).filter(~F.col("passed")).collect()
    rows = []
    for name, version in versions.items():
        failed = sorted(f"{r['column_name']}.{r['check_name']}" for r in report if r["table_name"] == name)
        if not failed:
            store.publish(version)
        checks = sum(table == name for table, _, _ in DECLARED_CHECKS)
        rows.append((name, staged[name].count(), checks, ", ".join(failed), not failed))
    schema = "table_name string, row_count bigint, checks bigint, failed_checks string, released boolean"
    return store.spark.createDataFrame(rows, schema)
