"""Seller performance mart: volume, revenue, rating, on-time rate and three risk flags per seller.

Items are first reduced to one row per seller and order (a seller holding a large share of the
items is split across tasks by that grouping and combined map-side), then joined to the order's
flag and rating. Quartiles are cut with the distributed ``ntile`` of ``operators.ranking``, not
with a window over all sellers on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.expressions import MONEY_SUM, money, percentage, round_double
from marketlake.operators.ranking import distributed_ntile
from marketlake.plans.silver import on_time_flag

SELLER_COLUMNS = [
    "seller_id",
    "seller_state",
    "total_orders_fulfilled",
    "total_seller_revenue",
    "seller_average_review_score",
    "seller_on_time_delivery_rate_percentage",
    "is_high_volume_seller",
    "is_unreliable_shipper",
    "is_high_revenue_low_rating_risk",
]


def seller_orders(
    details: DataFrame, enriched: DataFrame, ratings: DataFrame, late_is_false: bool = False
) -> DataFrame:
    """One row per seller and order of any status, with item count, price sum, flag and score."""
    per_order = details.groupBy("seller_id", "seller_state", "order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue")
    )
    flag = (
        on_time_flag(F.col("order_status"), F.col("delivery_delay_days"), True)
        if late_is_false
        else F.col("is_delivered_on_time")
    )
    orders = enriched.select("order_id", flag.alias("on_time"))
    scores = ratings.select("order_id", "avg_review_score")
    return per_order.join(orders, "order_id").join(scores, "order_id", "left")


def seller_metrics(
    details: DataFrame, enriched: DataFrame, ratings: DataFrame, late_is_false: bool = False
) -> DataFrame:
    """Per seller: distinct orders, revenue, item-weighted mean score and on-time percentage."""
    items = F.col("items")
    score = F.col("avg_review_score")
    on_time = F.col("on_time")
    return (
        seller_orders(details, enriched, ratings, late_is_false)
        .groupBy("seller_id", "seller_state")
        .agg(
            F.count(F.lit(1)).alias("total_orders_fulfilled"),
            F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
            F.sum(items * score).alias("score_sum"),
            F.sum(F.when(score.isNotNull(), items)).alias("scored_items"),
            F.sum(F.when(on_time, items)).alias("on_time_items"),
            F.sum(F.when(on_time.isNotNull(), items)).alias("flagged_items"),
        )
        .select(
            "seller_id",
            "seller_state",
            "total_orders_fulfilled",
            money(F.col("revenue")).alias("total_seller_revenue"),
            round_double(F.col("score_sum") / F.col("scored_items")).alias(
                "seller_average_review_score"
            ),
            percentage(F.coalesce(F.col("on_time_items"), F.lit(0)), F.col("flagged_items")).alias(
                "seller_on_time_delivery_rate_percentage"
            ),
        )
    )


def seller_quartiles(metrics: DataFrame, buckets: int = 4) -> DataFrame:
    """Revenue and review-score tiles of every seller, ascending, ties by seller id.

    Unscored sellers sort first and so fill the lowest review tile.
    """
    by_revenue = distributed_ntile(
        metrics,
        [F.col("total_seller_revenue").asc_nulls_first(), F.col("seller_id").asc_nulls_first()],
        buckets,
        "revenue_quartile",
    )
    return distributed_ntile(
        by_revenue,
        [
            F.col("seller_average_review_score").asc_nulls_first(),
            F.col("seller_id").asc_nulls_first(),
        ],
        buckets,
        "review_quartile",
    )


def gold_sellers_performance(
    details: DataFrame,
    enriched: DataFrame,
    ratings: DataFrame,
    orders_above: int = 100,
    rate_below: float = 80,
    late_is_false: bool = False,
    buckets: int = 4,
) -> DataFrame:
    """Seller mart with never-NULL flags, highest revenue first."""
    tiled = seller_quartiles(seller_metrics(details, enriched, ratings, late_is_false), buckets)
    rate = F.col("seller_on_time_delivery_rate_percentage")
    return tiled.orderBy(F.desc_nulls_last("total_seller_revenue"), "seller_id").select(
        "seller_id",
        "seller_state",
        "total_orders_fulfilled",
        "total_seller_revenue",
        "seller_average_review_score",
        "seller_on_time_delivery_rate_percentage",
        F.coalesce(F.col("total_orders_fulfilled") > orders_above, F.lit(False)).alias(
            "is_high_volume_seller"
        ),
        F.coalesce(rate < F.lit(rate_below), F.lit(False)).alias("is_unreliable_shipper"),
        F.coalesce(
            (F.col("revenue_quartile") == buckets) & (F.col("review_quartile") == 1), F.lit(False)
        ).alias("is_high_revenue_low_rating_risk"),
    )


def seller_risk_summary(sellers: DataFrame) -> DataFrame:
    """Seller count and revenue on each side of the high-revenue, low-rating risk flag."""
    per_flag = sellers.groupBy("is_high_revenue_low_rating_risk").agg(
        F.count(F.lit(1)).alias("sellers"),
        F.sum(F.col("total_seller_revenue").cast(MONEY_SUM)).alias("revenue"),
    )
    grand = F.sum("revenue").over(Window.partitionBy())
    return per_flag.withColumn("grand", grand).select(
        "is_high_revenue_low_rating_risk",
        "sellers",
        money(F.col("revenue")).alias("total_revenue"),
        percentage(F.col("revenue"), F.col("grand"), scale=2).alias("revenue_share_percentage"),
    )


def check_on_time_rate_range(sellers: DataFrame) -> DataFrame:
    """Sellers whose on-time rate is below 0 or above 100; NULL passes."""
    rate = F.col("seller_on_time_delivery_rate_percentage")
    return sellers.filter((rate < 0) | (rate > 100)).select(
        "seller_id", "seller_on_time_delivery_rate_percentage"
    )
