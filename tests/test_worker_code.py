"""Python code in tasks must run on executors that do not have this package installed."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import marketlake

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
from marketlake import jobs
print("terms", jobs.review_comment_terms(spark, {folder!r}).count())
print("cities", jobs.city_name_standardization(spark, {folder!r}).count())
print("sellers", len(jobs.nearest_seller_distance(spark, {folder!r}).collect()))
print("tables", jobs.expired_customer_anonymization(spark, {folder!r}).count())
"""


def test_task_code_runs_where_workers_cannot_import_the_package(tiny):
    root = os.path.dirname(os.path.dirname(os.path.abspath(marketlake.__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    result = subprocess.run(
        [sys.executable, "-c", SCRIPT.format(root=root, folder=tiny)],
        cwd=tempfile.mkdtemp(prefix="worker-"),
        env=env,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert all(name in result.stdout for name in ("terms", "cities", "sellers", "tables"))
