"""Everything about an order in one nested row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ITEM = ["order_item_id", "product_id", "product_category_english", "seller_id", "price", "freight_value"]
PAYMENT = ["payment_sequential", "payment_type", "payment_installments", "payment_value"]
REVIEW = ["review_id", "review_score", "review_comment_title", "review_comment_message", "review_creation_date", "review_answer_timestamp"]


def _listed(columns: list[str], first: list[str]) -> Column:
    """The distinct rows of an order as a list of structs, sorted by the columns ``first``, then by the others."""
    by_key = first + [c for c in columns if c not in first]
    entries = F.array_sort(F.collect_set(F.struct(*by_key)))
    return F.transform(entries, lambda entry: F.struct(*[entry[c].alias(c) for c in columns]))


def order_documents(enriched: DataFrame, customers: DataFrame, details: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order with its customer and the lists of its items, payments and reviews.

    Items run by number, payments by sequence, reviews by creation date and id. Rows repeated exactly appear once,
    texts stay as they are, and a list without entries is empty. The parts are grouped by order before they are joined, so
    all joins share one partitioning by order id.
    """
    parts = [
        ("items", details, ITEM, ["order_item_id"]),
        ("payments", payments, PAYMENT, ["payment_sequential"]),
        ("reviews", reviews, REVIEW, ["review_creation_date", "review_id"]),
    ]
    people = customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    found = enriched.select("order_id", "customer_id", "order_status", "purchased_at", "delivered_at", "estimated_delivery_at")
    found = found.join(people, "customer_id", "left").drop("customer_id")
    for name, rows, columns, first in parts:
        listed = rows.groupBy("order_id").agg(_listed(columns, first).alias(name))
        found = found.join(listed, "order_id", "left").withColumn(name, F.coalesce(F.col(name), F.array()))
    return found
