"""Removing what identifies people who stopped buying long ago."""

from __future__ import annotations

import hashlib
import secrets

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from marketlake.sources.store import TableStore


def _new_ids():
    """A function from old to new ids under a key that exists only while this run lasts.

    The key travels inside the function, not as a literal of the plan, so no plan or event log shows it.
    """
    key = secrets.token_bytes(32)

    @F.arrow_udf("string")
    def renamed(ids: pa.Array) -> pa.Array:
        digest = lambda old: hashlib.blake2b(old.encode("utf-8"), key=key, digest_size=16).hexdigest()
        return pa.array([None if old is None else digest(old) for old in ids.to_pylist()], pa.string())

    return renamed


def _flagged(rows: DataFrame, column: str, expired: DataFrame) -> DataFrame:
    """``rows`` with ``_expired``: whether the value of ``column`` is in the one column of ``expired``."""
    ids = expired.toDF("_id").distinct()
    return rows.join(ids, F.col(column) == F.col("_id"), "left").withColumn("_expired", F.col("_id").isNotNull()).drop("_id")


def anonymize_expired_customers(
    customers: DataFrame, orders: DataFrame, reviews: DataFrame, store: TableStore, cutoff: str = "2022-01-01 00:00:00"
) -> DataFrame:
    """Writes new versions of the three tables without what identifies people whose last purchase is before ``cutoff``.

    Both ids of such people get new values, the same in customers and orders; their zip prefix and city and the texts of
    their reviews become NULL. States, times, scores and all other rows stay, so every mart keeps its figures. New ids are keyed
    digests and the key is kept nowhere, so nobody can work out or look up the old ones. The given tables are not changed.
    Returns per table its rows and how many of them differ.
    """
    bought = orders.select("customer_id", F.col("order_purchase_timestamp").alias("bought"))
    last = bought.join(customers.select("customer_id", "customer_unique_id"), "customer_id").groupBy("customer_unique_id").agg(F.max("bought").alias("last"))
    people = _flagged(customers, "customer_unique_id", last.filter(F.col("last") < F.to_timestamp(F.lit(cutoff))).select("customer_unique_id"))
    placed = _flagged(orders, "customer_id", people.filter("_expired").select("customer_id"))
    reviewed = _flagged(reviews, "order_id", placed.filter("_expired").select("order_id"))

    expired, renamed = F.col("_expired"), _new_ids()
    new_id = lambda column: F.when(expired, renamed(F.when(expired, F.col(column)))).otherwise(F.col(column))
    kept = lambda column: F.when(~expired, F.col(column))
    has_text = F.col("review_comment_title").isNotNull() | F.col("review_comment_message").isNotNull()
    changes: dict[str, tuple[DataFrame, Column, dict[str, Column]]] = {
        "customers": (
            people,
            expired,
            {c: new_id(c) for c in ("customer_id", "customer_unique_id")} | {c: kept(c) for c in ("customer_zip_code_prefix", "customer_city")},
        ),
        "shop_orders": (placed, expired, {"customer_id": new_id("customer_id")}),
        "order_reviews": (reviewed, expired & has_text, {c: kept(c) for c in ("review_comment_title", "review_comment_message")}),
    }
    counts = []
    for name, (rows, changed, columns) in changes.items():
        seen = Observation(f"anonymized {name}")
        counted = rows.observe(seen, F.count(F.lit(1)).alias("rows"), F.count(F.when(changed, 1)).alias("changed"))
        store.write(counted.withColumns(columns).drop("_expired"), "anonymized", name)
        counts.append((name, seen.get["rows"], seen.get["changed"]))
    return customers.sparkSession.createDataFrame(counts, "table_name string, row_count long, changed_rows long")
