"""Intermediate results on the storage that all executors share."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlake.sources.store import shared_folder


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once and read back: later steps neither repeat its work nor lose it."""
    spark = df.sparkSession
    path = os.path.join(shared_folder(spark), "steps", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python workers in batches of at most 4 MB, however long the texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
