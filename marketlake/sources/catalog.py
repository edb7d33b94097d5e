"""Tables that later jobs find by name in the session's catalog.

Every write of a table goes to a new folder under its schema's location. Only when all rows are stored does
the table's name point to the new folder, so readers see the old rows or the new ones, never a part. Earlier
folders stay until the storage's own retention removes them; the library never deletes a table's files.
A lasting catalog, such as a Hive metastore, keeps the names between sessions.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from marketlake.sources.readers import require_columns
from marketlake.sources.schemas import SOURCE_SCHEMAS
from marketlake.sources.store import write_table

RAW = "source"


class ForeignTableError(RuntimeError):
    """A name is taken by a table whose files the catalog manages itself."""


class Version(NamedTuple):
    """A stored table that no name points to yet."""

    schema: str
    name: str
    path: str


def _quoted(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _is_external(spark: SparkSession, table: str) -> bool:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Type'").collect()
    return bool(rows) and rows[0]["data_type"] == "EXTERNAL"


def point_to(spark: SparkSession, schema: str, name: str, path: str) -> None:
    """Let ``schema.name`` stand for the Parquet table at ``path``.

    With unchanged columns only the location changes, in one step. Raises ``ForeignTableError`` for a table
    that the catalog manages, because replacing it would delete its files.
    """
    table, location = f"`{schema}`.`{name}`", _quoted(path)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    if spark.catalog.tableExists(f"{schema}.{name}"):
        if not _is_external(spark, table):
            raise ForeignTableError(f"{schema}.{name} is a managed table; drop or rename it first")
        if spark.table(table).dtypes == spark.read.parquet(path).dtypes:
            spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION {location}")


class CatalogStore:
    """Named tables, one schema per layer; ``schemas`` renames layers, such as the lookup's."""

    def __init__(self, spark: SparkSession, schemas: dict[str, str] | None = None):
        self.spark = spark
        self._schemas = schemas or {}

    def schema(self, layer: str) -> str:
        return self._schemas.get(layer, layer)

    def stage(self, df: DataFrame, layer: str, name: str) -> Version:
        """Store the rows of ``df`` without showing them under the table's name."""
        schema = self.schema(layer)
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
        root = self.spark.catalog.getDatabase(schema).locationUri
        version = Version(schema, name, os.path.join(root, "versions", name, uuid.uuid4().hex))
        write_table(df, version.path)
        return version

    def staged(self, version: Version) -> DataFrame:
        return self.spark.read.parquet(version.path)

    def publish(self, version: Version) -> DataFrame:
        """Show a staged table under its name, in place of the one before."""
        point_to(self.spark, *version)
        return self.spark.table(f"`{version.schema}`.`{version.name}`")

    def stage_all(self, tables: dict[str, DataFrame], layer: str) -> dict[str, Version]:
        """Store several independent tables as concurrent Spark jobs."""
        with ThreadPoolExecutor(max_workers=8) as pool:
            futures = {name: pool.submit(self.stage, df, layer, name) for name, df in tables.items()}
            return {name: future.result() for name, future in futures.items()}

    def write_all(self, tables: dict[str, DataFrame], layer: str) -> dict[str, DataFrame]:
        """Replace several independent tables of one layer; none changes before all are stored."""
        return {name: self.publish(version) for name, version in self.stage_all(tables, layer).items()}

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(f"`{self.schema(layer)}`.`{name}`")


def register_sources(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Make the raw tables of a delivery readable by name, in place of an earlier delivery's."""
    for name in names:
        point_to(spark, RAW, name, os.path.join(folder, f"{name}.parquet"))


class SourceCatalog:
    """The raw sources as named tables of the schema ``source``."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def table(self, name: str) -> DataFrame:
        found = self.spark.table(f"`{RAW}`.`{name}`")
        require_columns(found.schema, SOURCE_SCHEMAS[name], name)
        return found
