"""Helpers that compare a Spark result with the same query written in plain SQL for DuckDB."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

SOURCE_TABLES = [
    "shop_orders",
    "customers",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "sellers",
    "geolocation",
    "category_translation",
    "state_regions",
]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with each source registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if hasattr(value, "to_pydatetime"):
        value = value.to_pydatetime()
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        value = value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalised_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def diff_rows(spark_rows, sql_rows, limit: int = 5) -> list[str]:
    """Differences between two bags of rows, as readable lines (empty when equal)."""
    left, right = normalised_rows(spark_rows), normalised_rows(sql_rows)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs sql {len(right)}")
    from collections import Counter

    lc, rc = Counter(left), Counter(right)
    only_left = list((lc - rc).elements())[:limit]
    only_right = list((rc - lc).elements())[:limit]
    for row in only_left:
        problems.append(f"only in spark: {row}")
    for row in only_right:
        problems.append(f"only in sql:   {row}")
    return problems
