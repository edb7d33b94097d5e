"""Where jobs store their tables, and how a table is replaced.

Stored tables live under a shared folder that every executor can reach. On a cluster that is the
folder the session names in ``spark.checkpoint.dir``; the same folder also receives checkpoints
that cut long lineages. A machine-local scratch folder is used only when Spark runs in local
mode and no folder was configured.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; configured once per session if it is unset."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="marketlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder, unique to this run."""
    return os.path.join(shared_folder(spark), "runs", f"{purpose}-{uuid.uuid4().hex}")


def lasting_folder(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder in which every run of a job over the folder ``source`` goes on where the last one stopped.

    It lies directly under ``spark.checkpoint.dir``, which outlives the session; Spark's own checkpoints get a new
    sub-folder there per session. Without that setting it lasts as long as the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_folder(spark)
    return os.path.join(root, purpose, hashlib.sha256(source.rstrip("/").encode("utf-8")).hexdigest()[:32])


def write_table(df: DataFrame, path: str, mode: str = "error") -> None:
    """Store ``df`` as Parquet, packed with Zstandard: most columns are hex ids, which it halves and Snappy cannot pack."""
    df.write.mode(mode).option("compression", "zstd").parquet(path)


class TableStore:
    """Parquet tables under ``root/<layer>/<name>``, each replaced in full on write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, layer: str, name: str) -> str:
        return os.path.join(self.root, layer, name)

    def write(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replace ``layer/name`` with the rows of ``df`` and return the stored table."""
        path = self.path(layer, name)
        write_table(df, path, "overwrite")
        return self.read(layer, name)

    def write_all(self, tables: dict[str, DataFrame], layer: str) -> dict[str, DataFrame]:
        """Replace several independent tables of one layer, as concurrent Spark jobs.

        Returns when every table is stored. Each write is its own job, so small tables share the
        cluster instead of queueing behind each other.
        """
        if len(tables) <= 1:
            return {name: self.write(df, layer, name) for name, df in tables.items()}
        with ThreadPoolExecutor(max_workers=min(len(tables), 8)) as pool:
            futures = {name: pool.submit(self.write, df, layer, name) for name, df in tables.items()}
            return {name: future.result() for name, future in futures.items()}

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))


def materialize_table(df: DataFrame, store: TableStore, layer: str, name: str) -> DataFrame:
    """Replace ``layer.name`` of the store in full with ``df`` and return the stored table."""
    return store.write(df, layer, name)


def use_utc(spark: SparkSession) -> None:
    """Interpret every timestamp in UTC: months, days and day spans are UTC calendar units."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
