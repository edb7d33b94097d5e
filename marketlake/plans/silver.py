"""Silver layer: cleaned, joined and enriched tables that every mart reads.

Four tables, each a pure function of bronze DataFrames:

* ``silver_orders_enriched``: one row per order with its payment total, installment flag, day
  spans and on-time flag.
* ``silver_order_items_details``: one row per order item with seller state and English category.
* ``silver_reviews_aggregated``: one row per reviewed order with its mean score.
* ``silver_customer_orders_sequenced``: one row per order of a known state, numbered per person.

Payments and reviews are aggregated to one row per order before they are joined (partial
aggregation on each map task, so repeated or hot orders never reach a shuffle row by row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.expressions import MONEY, day_span
from marketlake.functions.sql_text import with_silver
from marketlake.operators.lookups import has_few_rows, join_lookup
from marketlake.operators.ranking import frequent_values, sequence_small_groups

DELIVERED = "delivered"

ENRICHED_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "purchased_at",
    "delivered_at",
    "estimated_delivery_at",
    "total_order_value",
    "max_payment_installments",
    "is_installment_payment",
    "actual_delivery_days",
    "estimated_delivery_days",
    "delivery_delay_days",
    "is_delivered_on_time",
]

def payments_per_order(payments: DataFrame) -> DataFrame:
    """Per order id: exact payment total, highest installment count and payment rows.

    Repeated payment rows count each time, and orders unknown to the orders table are kept.
    """
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").cast(MONEY).alias("total_order_value"),
        F.max("payment_installments").alias("max_payment_installments"),
        F.count(F.lit(1)).alias("payment_rows"),
    )


def on_time_flag(status: F.Column, delay_days: F.Column, late_is_false: bool = False) -> F.Column:
    """Delivered on or before the estimated date.

    By default the flag is true or NULL, never false: late and undelivered orders both get NULL,
    so every on-time rate is 100 or NULL. ``late_is_false`` marks late delivered orders false.
    """
    delivered = status == F.lit(DELIVERED)
    flag = F.when(delivered & (delay_days <= 0), F.lit(True))
    if late_is_false:
        flag = flag.when(delivered & (delay_days > 0), F.lit(False))
    return flag


def order_installment_flag(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Every order with its payment totals and ``is_installment_payment``.

    The flag is true when the highest installment count is above 1, and false for orders
    without any payment.
    """
    return orders.join(totals, "order_id", "left").withColumn(
        "is_installment_payment",
        F.coalesce(F.col("max_payment_installments") > 1, F.lit(False)),
    )


def order_delivery_durations(orders: DataFrame) -> DataFrame:
    """Adds the three timestamps under their silver names and the three day spans.

    Spans count calendar-date boundaries: actual = delivered - purchased, estimated = estimate -
    purchased, delay = delivered - estimate (negative when early); NULL when a time is missing.
    """
    timed = orders.withColumns(
        {
            "purchased_at": F.col("order_purchase_timestamp").cast("timestamp"),
            "delivered_at": F.col("order_delivered_customer_date").cast("timestamp"),
            "estimated_delivery_at": F.col("order_estimated_delivery_date").cast("timestamp"),
        }
    )
    return timed.withColumns(
        {
            "actual_delivery_days": day_span(F.col("purchased_at"), F.col("delivered_at")),
            "estimated_delivery_days": day_span(
                F.col("purchased_at"), F.col("estimated_delivery_at")
            ),
            "delivery_delay_days": day_span(F.col("estimated_delivery_at"), F.col("delivered_at")),
        }
    )


def order_on_time_flag(durations: DataFrame, late_is_false: bool = False) -> DataFrame:
    """Adds ``is_delivered_on_time`` from the status and the delay (see ``on_time_flag``)."""
    return durations.withColumn(
        "is_delivered_on_time",
        on_time_flag(F.col("order_status"), F.col("delivery_delay_days"), late_is_false),
    )


def silver_orders_enriched(
    orders: DataFrame, payments: DataFrame, late_is_false: bool = False
) -> DataFrame:
    """One row per order: payment totals, installment flag, day spans and the on-time flag."""
    totals = payments_per_order(payments).drop("payment_rows")
    base = orders.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
    flagged = order_installment_flag(order_delivery_durations(base), totals)
    return order_on_time_flag(flagged, late_is_false).select(*ENRICHED_COLUMNS)


def product_category_translated(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Each products row with its English category, else its own category text, else NULL.

    The category text must equal a translation key exactly (case and spaces matter). The
    translation table is a small lookup; Spark broadcasts it through its own size check.
    """
    t = translation.select("product_category_name", "product_category_name_english").dropDuplicates(
        ["product_category_name"]
    )
    return products.select("product_id", "product_category_name").join(
        t, "product_category_name", "left"
    ).select(
        "product_id",
        F.coalesce("product_category_name_english", "product_category_name").alias(
            "product_category_english"
        ),
    )


def silver_order_items_details(
    items: DataFrame, products: DataFrame, translation: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Each order item with its seller's state and its English category.

    Items naming an unknown product or seller are kept with NULLs, and every item keeps exactly
    one row. Lookups are split by order, so the items of a seller or product with a large share of all
    items are spread over many tasks; sellers are sent to the items as long as they are few.
    """
    categories = product_category_translated(products, translation)
    described = join_lookup(items, categories, "product_id", "product_category_english", "order_id", pieces=8)
    located = join_lookup(described, sellers, "seller_id", "seller_state", "order_id", pieces=32, small=has_few_rows(sellers))
    return located.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        "shipping_limit_date",
        "seller_state",
        "product_category_english",
    )


def silver_reviews_aggregated(reviews: DataFrame) -> DataFrame:
    """Per reviewed order: unrounded mean score and the number of rows with a review id.

    Repeated rows count each time; orders unknown to the orders table are kept.
    """
    return reviews.groupBy("order_id").agg(
        F.avg("review_score").alias("avg_review_score"),
        F.count("review_id").alias("total_reviews"),
    )


def customer_order_regions(
    customers: DataFrame, orders: DataFrame, regions: DataFrame
) -> DataFrame:
    """Each order with its person, state name and region.

    Orders of unknown customers, and states that match no state code exactly (NULL, 'XX', lower
    case, padded), are dropped. The state lookup is broadcast by Spark's own size check.
    """
    lookup = regions.select(
        F.col("state_code").alias("customer_state"),
        F.col("state_name").alias("customer_state_name"),
        F.col("region").alias("customer_region"),
    )
    c = customers.select("customer_id", "customer_unique_id", "customer_state").join(
        lookup, "customer_state"
    )
    o = orders.select(
        "order_id",
        "customer_id",
        F.col("order_purchase_timestamp").cast("timestamp").alias("purchased_at"),
    )
    return o.join(c, "customer_id")


def bulk_buyers(customers: DataFrame, orders: DataFrame, least: int = 100_000) -> list:
    """People with about ``least`` customer ids or more, or with a customer id that so many orders share."""
    people = frequent_values(customers, "customer_unique_id", least)
    ids = frequent_values(orders, "customer_id", least)
    if ids:
        named = customers.filter(F.col("customer_id").isin(ids)).select("customer_unique_id").distinct()
        people += [row[0] for row in named.collect()]
    return people


def silver_customer_orders_sequenced(
    customers: DataFrame, orders: DataFrame, regions: DataFrame
) -> DataFrame:
    """Orders of known states numbered 1..n per person by purchase time, then order id.

    The numbering spans all statuses and all states of a person. Only the orders of bulk buyers are
    spread over many tasks by the range-partitioned numbering, which moves and stores rows more often.
    """
    located = customer_order_regions(customers, orders, regions)
    numbered = sequence_small_groups(
        located,
        "customer_unique_id",
        [F.col("purchased_at").asc_nulls_first(), F.col("order_id").asc_nulls_first()],
        "customer_order_sequence",
        bulk_buyers(customers, orders),
    )
    return numbered.select(
        "customer_unique_id",
        "customer_id",
        "customer_state",
        "customer_state_name",
        "customer_region",
        "order_id",
        "purchased_at",
        F.col("customer_order_sequence").cast("int").alias("customer_order_sequence"),
    )


# The silver tables in plain SQL.
SILVER_ORDERS_ENRICHED_SQL = with_silver(
    "\nSELECT " + ", ".join(ENRICHED_COLUMNS) + " FROM enriched"
)
SILVER_REVIEWS_AGGREGATED_SQL = with_silver(
    "\nSELECT order_id, avg_review_score, CAST(total_reviews AS BIGINT) AS total_reviews FROM ratings"
)
SILVER_CUSTOMER_ORDERS_SEQUENCED_SQL = with_silver("\nSELECT * FROM sequenced")

# Per order id in the payments source: total, highest installments and rows.
PAYMENTS_PER_ORDER_SQL = """
SELECT order_id, CAST(sum(payment_value) AS DECIMAL(18,2)) AS total_order_value,
       max(payment_installments) AS max_payment_installments,
       CAST(count(*) AS BIGINT) AS payment_rows
FROM order_payments GROUP BY order_id"""
