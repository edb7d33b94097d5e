"""Business overview mart: monthly delivered orders, revenue, growth, sellers and top seller.

Items are reduced to one row per order and seller before the join to orders, and both the
revenue branch and the seller branch are fed from that one join. The month-over-month window
runs over one row per calendar month, a table bounded by the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.expressions import (
    MONEY_SUM,
    money,
    month_label,
    month_start,
    percentage,
)
from marketlake.functions.sql_text import utc
from marketlake.operators.ranking import first_per_group
from marketlake.plans.silver import DELIVERED

OVERVIEW_COLUMNS = [
    "order_month",
    "total_orders",
    "monthly_revenue",
    "mom_revenue_change_percentage",
    "active_sellers_this_month",
    "top_seller_id_this_month",
    "top_seller_revenue_this_month",
]


def delivered_order_sellers(enriched: DataFrame, details: DataFrame) -> DataFrame:
    """Delivered orders that have items, one row per order and seller, with the purchase month.

    Carries the item count and price sum of the seller's items in the order, and the order's
    payment total.
    """
    per_seller = details.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("price_sum")
    )
    delivered = enriched.filter(F.col("order_status") == DELIVERED).select(
        "order_id", month_start(F.col("purchased_at")).alias("month"), "total_order_value"
    )
    return per_seller.join(delivered, "order_id")


def monthly_metrics(
    enriched: DataFrame,
    details: DataFrame,
    count_order_once: bool = False,
    base: DataFrame | None = None,
) -> DataFrame:
    """Per purchase month: distinct delivered orders with items and their revenue.

    By default an order's payment total is counted once per item row, so an order with n items
    counts n times. ``count_order_once`` counts each order once. ``base`` may pass an already
    built ``delivered_order_sellers``.
    """
    if base is None:
        base = delivered_order_sellers(enriched, details)
    per_order = base.groupBy("month", "order_id").agg(
        F.sum("items").alias("items"), F.max("total_order_value").alias("total_order_value")
    )
    weight = F.lit(1) if count_order_once else F.col("items")
    return per_order.groupBy("month").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(F.col("total_order_value") * weight).cast(MONEY_SUM).alias("revenue"),
    )


def monthly_revenue_change(monthly: DataFrame) -> DataFrame:
    """Adds the previous row's revenue and the percentage change to it.

    The previous row is the preceding month that has rows, not the preceding calendar month; the
    change is NULL when that revenue is NULL or 0.
    """
    w = Window.orderBy("month")
    prev = F.lag("revenue").over(w)
    return monthly.withColumn("previous_revenue", prev).withColumn(
        "mom_revenue_change_percentage",
        percentage(F.col("revenue") - F.col("previous_revenue"), F.col("previous_revenue"), scale=2),
    )


def seller_monthly_revenue(
    details: DataFrame, enriched: DataFrame, base: DataFrame | None = None
) -> DataFrame:
    """Item price summed per purchase month and seller over delivered orders; freight excluded."""
    if base is None:
        base = delivered_order_sellers(enriched, details)
    return base.groupBy("month", "seller_id").agg(
        F.sum("price_sum").cast(MONEY_SUM).alias("seller_monthly_revenue"),
        F.sum("items").alias("item_rows"),
    )


def top_seller_per_month(seller_months: DataFrame) -> DataFrame:
    """The highest-revenue seller of each month, ties to the smallest seller id."""
    return first_per_group(
        seller_months,
        ["month"],
        [-F.col("seller_monthly_revenue"), F.col("seller_id")],
        ["seller_id", "seller_monthly_revenue"],
    )


def gold_business_overview(
    enriched: DataFrame, details: DataFrame, count_order_once: bool = False
) -> DataFrame:
    """Monthly mart: orders, revenue, change, active sellers and the top seller, by month.

    One join of delivered orders to their items (reduced per order and seller) feeds both the
    revenue branch and the seller branch.
    """
    base = delivered_order_sellers(enriched, details)
    monthly = monthly_revenue_change(monthly_metrics(enriched, details, count_order_once, base))
    seller_months = seller_monthly_revenue(details, enriched, base)
    active = seller_months.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_sellers_this_month")
    )
    top = top_seller_per_month(seller_months)
    return (
        monthly.join(active, "month", "left")
        .join(top, "month", "left")
        .orderBy("month")
        .select(
            month_label(F.col("month")).alias("order_month"),
            "total_orders",
            money(F.col("revenue")).alias("monthly_revenue"),
            "mom_revenue_change_percentage",
            "active_sellers_this_month",
            F.col("seller_id").alias("top_seller_id_this_month"),
            money(F.col("seller_monthly_revenue")).alias("top_seller_revenue_this_month"),
        )
    )


def check_revenue_non_negative(overview: DataFrame) -> DataFrame:
    """Months whose revenue is below 0; zero and NULL pass."""
    return overview.filter(F.col("monthly_revenue") < 0).select("order_month", "monthly_revenue")


# Item revenue per purchase month and seller over delivered orders.
SELLER_MONTHLY_REVENUE_SQL = f"""
SELECT date_trunc('month', {utc('o.order_purchase_timestamp')}) AS order_month, i.seller_id,
       CAST(sum(i.price) AS DECIMAL(28,2)) AS seller_monthly_revenue,
       CAST(count(*) AS BIGINT) AS item_rows
FROM order_items i JOIN shop_orders o USING (order_id)
WHERE o.order_status = 'delivered'
GROUP BY 1, 2"""
