"""Reading the raw sources with their declared schemas.

A source is one Parquet file or folder per table. The reader first checks the file's own schema
(only its footer is read) so that a missing required column fails loudly instead of being filled
with NULL, then reads the declared columns with their declared types plus every extra column.
Reading stays lazy, so Catalyst still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlake.sources.schemas import SOURCE_SCHEMAS


class MissingColumnsError(ValueError):
    """A source lacks columns its declared schema requires."""


def require_columns(found: T.StructType, declared: T.StructType, name: str) -> None:
    missing = [f.name for f in declared.fields if f.name not in found.fieldNames()]
    if missing:
        raise MissingColumnsError(f"source {name!r} lacks required columns {missing}")


def read_declared(spark: SparkSession, path: str, declared: T.StructType, name: str) -> DataFrame:
    """Read Parquet at ``path`` with the declared columns first and extra columns after."""
    found = spark.read.parquet(path).schema
    require_columns(found, declared, name)
    extra = [f for f in found.fields if f.name not in declared.fieldNames()]
    return spark.read.schema(T.StructType(list(declared.fields) + extra)).parquet(path)


def read_lookup_csv(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read a UTF-8 CSV lookup with a header, every field as text exactly as written."""
    return (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .schema(declared)
        .csv(path)
    )


class SourceFolder:
    """The raw sources of one delivery: ``<folder>/<table>.parquet`` for each table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_declared(
                self.spark, self.path(name), SOURCE_SCHEMAS[name], name
            )
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
