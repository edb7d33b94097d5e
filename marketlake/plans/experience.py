"""Customer experience mart: review scores and delivery delays per product category.

Items are reduced to one row per category and order, joined once to the order's rating and
delay, and every measure (including the 1-star and 5-star delays) is a conditional aggregate
over that one join. The platform's 1-star delay is a one-row scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.expressions import half_up_mean, month_label, percentage, round_double, star_bucket


def category_orders(details: DataFrame, ratings: DataFrame, enriched: DataFrame) -> DataFrame:
    """Reviewed orders per non-NULL category, with item count, mean score, bucket, purchase time and delay."""
    per_order = (
        details.filter(F.col("product_category_english").isNotNull())
        .groupBy("product_category_english", "order_id")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    return (
        per_order.join(ratings.select("order_id", "avg_review_score"), "order_id")
        .join(enriched.select("order_id", "purchased_at", "delivery_delay_days"), "order_id")
        .withColumn("bucket", star_bucket(F.col("avg_review_score")))
    )


def _weighted_delay(condition: F.Column | None = None):
    delay, items = F.col("delivery_delay_days"), F.col("items")
    keep = delay.isNotNull() if condition is None else delay.isNotNull() & condition
    return F.sum(F.when(keep, delay * items)), F.sum(F.when(keep, items))


def category_ratings(details: DataFrame, ratings: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per category: reviewed orders, item-weighted mean score and mean delay, and the delays of
    1-star and 5-star orders (0.0 when a bucket has no delay)."""
    score, items = F.col("avg_review_score"), F.col("items")
    delay_sum, delay_n = _weighted_delay()
    one_sum, one_n = _weighted_delay(F.col("bucket") == 1)
    five_sum, five_n = _weighted_delay(F.col("bucket") == 5)
    return (
        category_orders(details, ratings, enriched)
        .groupBy("product_category_english")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(items * score).alias("score_sum"),
            F.sum(F.when(score.isNotNull(), items)).alias("scored"),
            delay_sum.alias("delay_sum"),
            delay_n.alias("delay_n"),
            one_sum.alias("one_sum"),
            one_n.alias("one_n"),
            five_sum.alias("five_sum"),
            five_n.alias("five_n"),
        )
        .select(
            "product_category_english",
            F.col("orders").alias("total_category_reviews"),
            round_double(F.col("score_sum") / F.col("scored")).alias("avg_category_review_score"),
            half_up_mean(F.col("delay_sum"), F.col("delay_n")).alias(
                "avg_category_delivery_delay_days"
            ),
            F.coalesce(half_up_mean(F.col("one_sum"), F.col("one_n")), F.lit(0.0)).alias(
                "category_avg_delay_days_for_1_star_reviews"
            ),
            F.coalesce(half_up_mean(F.col("five_sum"), F.col("five_n")), F.lit(0.0)).alias(
                "category_avg_delay_days_for_5_star_reviews"
            ),
        )
    )


def delay_by_category_rating(
    details: DataFrame, ratings: DataFrame, enriched: DataFrame
) -> DataFrame:
    """Item-weighted mean delay per category and star bucket present."""
    delay_sum, delay_n = _weighted_delay()
    return (
        category_orders(details, ratings, enriched)
        .groupBy("product_category_english", "bucket")
        .agg(delay_sum.alias("delay_sum"), delay_n.alias("delay_n"))
        .select(
            "product_category_english",
            F.col("bucket").alias("rounded_review_score"),
            half_up_mean(F.col("delay_sum"), F.col("delay_n")).alias("avg_days_delayed"),
        )
    )


def category_review_sentiment_trend(details: DataFrame, ratings: DataFrame, enriched: DataFrame, low: float = 2) -> DataFrame:
    """Per category and purchase month: item-weighted mean score, and the share of items in orders scored ``low`` or less."""
    score, items = F.col("avg_review_score"), F.col("items")
    return (
        category_orders(details, ratings, enriched)
        .groupBy("product_category_english", month_label(F.col("purchased_at")).alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("reviewed_orders"),
            F.sum("items").alias("scored_items"),
            round_double(F.sum(items * score) / F.sum(F.when(score.isNotNull(), items))).alias("avg_review_score"),
            percentage(F.coalesce(F.sum(F.when(score <= low, items)), F.lit(0)), F.sum("items")).alias("low_score_percentage"),
        )
    )


def one_star_delay_benchmark(enriched: DataFrame, ratings: DataFrame, stars: int = 1) -> DataFrame:
    """One row: mean delay of the orders in the given star bucket, one per order."""
    bucketed = ratings.select("order_id", star_bucket(F.col("avg_review_score")).alias("bucket"))
    orders = bucketed.filter(F.col("bucket") == stars).join(
        enriched.select("order_id", "delivery_delay_days"), "order_id"
    )
    delay = F.col("delivery_delay_days")
    return orders.agg(
        half_up_mean(F.sum(delay), F.count(delay)).alias("platform_global_avg_delay_for_one_star")
    )


def gold_customer_experience(
    details: DataFrame, ratings: DataFrame, enriched: DataFrame
) -> DataFrame:
    """Category mart, best-rated category first."""
    platform = one_star_delay_benchmark(enriched, ratings).scalar()
    return (
        category_ratings(details, ratings, enriched)
        .withColumn("platform_global_avg_delay_for_one_star", platform)
        .orderBy(F.desc_nulls_last("avg_category_review_score"), "product_category_english")
    )
