"""Data checks as DataFrame functions: each returns the offending rows, so empty means pass.

A check is an ordinary lazy plan. It can be counted for a report, written out for triage or
shown, and it never stops the tables it inspects from being stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, all columns unchanged; an empty string is not NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` found in more than one row, with their row counts.

    Counting is combined on every map task before the shuffle, so a hot value costs one row per
    task.
    """
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.col("value").cast("string").alias("value"), "occurrences")
    )


def check_relationship(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Child rows whose non-NULL ``column`` equals no ``parent_column`` value exactly."""
    keys = parent.select(F.col(parent_column).alias("_parent_key")).distinct()
    return child.filter(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def check_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Rows whose ``column`` lies below ``low`` or above ``high``; NULL and the bounds pass."""
    value = F.col(column)
    return df.filter((value < low) | (value > high))


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is below 0; zero and NULL pass."""
    return df.filter(F.col(column) < 0)


def distinct_row_count(df: DataFrame) -> Column:
    """Exact number of distinct rows of ``df`` (NULL equal to NULL), as a scalar subquery.

    Rows are first counted per 64-bit hash of their full content, which ships only the hash
    through the shuffle. Only rows whose hash occurs more than once (true repeats, or rare hash
    collisions) are compared in full, so wide rows with long texts are shuffled only when they
    may be repeats.
    """
    columns = [F.col(c) for c in df.columns]
    hashed = df.withColumn("_row_hash", F.xxhash64(F.struct(*columns)))
    per_hash = hashed.groupBy("_row_hash").agg(F.count(F.lit(1)).alias("_rows"))
    single = per_hash.filter(F.col("_rows") == 1).agg(F.count(F.lit(1))).scalar()
    shared = per_hash.filter(F.col("_rows") > 1).select("_row_hash")
    repeated = hashed.join(shared, "_row_hash", "left_semi").distinct().agg(F.count(F.lit(1))).scalar()
    return single + repeated
