"""Delivery operations mart: regional delivery performance, slow states and the slowest category.

Delivered orders are summed per state once; regions roll those sums up (never averaging the state
averages), and the slow-state test compares exact sums, so ``mean > 20`` has no rounding error.
The platform's slowest category is a one-row scalar subquery attached to every region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.sql_text import half_up_sql, with_silver
from marketlake.functions.expressions import count_true, half_up_mean, percentage
from marketlake.plans.silver import DELIVERED, on_time_flag

NO_DELAYS_LABEL = "No Critical Delays (>20d)"


def delivered_located(
    sequenced: DataFrame, enriched: DataFrame, late_is_false: bool = False
) -> DataFrame:
    """Delivered orders of known states with their region, day span and on-time flag."""
    delivered = enriched.filter(F.col("order_status") == DELIVERED)
    flag = (
        on_time_flag(F.col("order_status"), F.col("delivery_delay_days"), True)
        if late_is_false
        else F.col("is_delivered_on_time")
    )
    return sequenced.select("order_id", "customer_state", "customer_region").join(
        delivered.select("order_id", "actual_delivery_days", flag.alias("on_time")), "order_id"
    )


def state_delivery_stats(
    sequenced: DataFrame, enriched: DataFrame, late_is_false: bool = False
) -> DataFrame:
    """Per region and state: delivered orders, on-time counts and exact day sums."""
    return delivered_located(sequenced, enriched, late_is_false).groupBy(
        "customer_region", "customer_state"
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        count_true(F.col("on_time")).alias("on_time"),
        F.count("on_time").alias("flagged"),
        F.sum("actual_delivery_days").alias("days"),
        F.count("actual_delivery_days").alias("timed"),
    )


def region_delivery_performance(
    sequenced: DataFrame, enriched: DataFrame, late_is_false: bool = False
) -> DataFrame:
    """Per region: delivered orders, on-time percentage of flagged orders and mean days."""
    states = state_delivery_stats(sequenced, enriched, late_is_false)
    return (
        states.filter(F.col("customer_region").isNotNull())
        .groupBy("customer_region")
        .agg(*[F.sum(c).alias(c) for c in ["orders", "on_time", "flagged", "days", "timed"]])
        .select(
            "customer_region",
            F.col("orders").alias("total_orders_delivered"),
            percentage(F.col("on_time"), F.col("flagged")).alias(
                "region_on_time_delivery_rate_percentage"
            ),
            half_up_mean(F.col("days"), F.col("timed")).alias("region_avg_delivery_time_days"),
        )
    )


def slow_delivery_states(sequenced: DataFrame, enriched: DataFrame, days: float = 20) -> DataFrame:
    """States whose unrounded mean delivery days is strictly above ``days``."""
    states = state_delivery_stats(sequenced, enriched)
    slow = (F.col("timed") > 0) & (F.col("days") > F.col("timed") * F.lit(days))
    return states.filter(slow).select(
        "customer_state",
        "customer_region",
        half_up_mean(F.col("days"), F.col("timed")).alias("state_avg_delivery_days"),
    )


def category_delivery_days(details: DataFrame, enriched: DataFrame) -> DataFrame:
    """Mean delivery days per category over delivered items, an order counting once per item."""
    per_order = (
        details.filter(F.col("product_category_english").isNotNull())
        .groupBy("order_id", "product_category_english")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    delivered = enriched.filter(F.col("order_status") == DELIVERED).select(
        "order_id", "actual_delivery_days"
    )
    days = F.col("actual_delivery_days")
    return (
        per_order.join(delivered, "order_id")
        .groupBy("product_category_english")
        .agg(
            F.sum(days * F.col("items")).alias("days"),
            F.sum(F.when(days.isNotNull(), F.col("items"))).alias("timed"),
        )
        .select(
            "product_category_english",
            half_up_mean(F.col("days"), F.col("timed")).alias("avg_category_delivery_days"),
        )
    )


def slowest_category(category_days: DataFrame) -> DataFrame:
    """The one category with the highest rounded mean days, ties to the smallest name."""
    return category_days.orderBy(
        F.desc_nulls_last("avg_category_delivery_days"), F.asc("product_category_english")
    ).limit(1)


def slow_states_by_region(
    regions_performance: DataFrame, slow_states: DataFrame, empty_label: str = ""
) -> DataFrame:
    """Each region's slow state codes, ascending, joined by ', '; ``empty_label`` when none.

    A region holds a bounded number of states, so collecting its codes is bounded too.
    """
    listed = slow_states.groupBy("customer_region").agg(
        F.concat_ws(", ", F.sort_array(F.collect_list("customer_state"))).alias("slow_states")
    )
    return regions_performance.select("customer_region").join(
        listed, "customer_region", "left"
    ).select(
        "customer_region",
        F.coalesce(F.col("slow_states"), F.lit(empty_label)).alias("slow_states_in_this_region"),
    )


def gold_operations(
    sequenced: DataFrame,
    enriched: DataFrame,
    details: DataFrame,
    days: float = 20,
    empty_label: str = "",
) -> DataFrame:
    """Region mart, ordered by mean delivery days, slowest region first.

    Regional figures and the list of slow states come from one aggregation of the per-state
    sums; the slowest category is a one-row scalar subquery.
    """
    states = state_delivery_stats(sequenced, enriched)
    slow = (F.col("timed") > 0) & (F.col("days") > F.col("timed") * F.lit(days))
    regions = (
        states.filter(F.col("customer_region").isNotNull())
        .groupBy("customer_region")
        .agg(
            *[F.sum(c).alias(c) for c in ["orders", "on_time", "flagged", "days", "timed"]],
            F.sort_array(F.collect_list(F.when(slow, F.col("customer_state")))).alias("slow"),
        )
    )
    slowest = slowest_category(category_delivery_days(details, enriched)).select(
        F.struct("product_category_english", "avg_category_delivery_days").alias("slowest")
    )
    platform = slowest.scalar()
    slow_list = F.when(F.size("slow") > 0, F.concat_ws(", ", "slow")).otherwise(F.lit(empty_label))
    return regions.select(
        "customer_region",
        F.col("orders").alias("total_orders_delivered"),
        percentage(F.col("on_time"), F.col("flagged")).alias(
            "region_on_time_delivery_rate_percentage"
        ),
        half_up_mean(F.col("days"), F.col("timed")).alias("region_avg_delivery_time_days"),
        platform.getField("product_category_english").alias("platform_slowest_category_name"),
        platform.getField("avg_category_delivery_days").alias(
            "platform_slowest_category_avg_days"
        ),
        slow_list.alias("slow_states_in_this_region"),
    ).orderBy(F.desc_nulls_last("region_avg_delivery_time_days"), "customer_region")


def region_category_delivery_days(
    sequenced: DataFrame, enriched: DataFrame, details: DataFrame
) -> DataFrame:
    """Mean delivery days per customer region and category over delivered items."""
    per_order = (
        details.filter(F.col("product_category_english").isNotNull())
        .groupBy("order_id", "product_category_english")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    located = delivered_located(sequenced, enriched).select(
        "order_id", "customer_region", "actual_delivery_days"
    )
    days = F.col("actual_delivery_days")
    return (
        per_order.join(located, "order_id")
        .groupBy("customer_region", "product_category_english")
        .agg(
            F.sum(days * F.col("items")).alias("days"),
            F.sum(F.when(days.isNotNull(), F.col("items"))).alias("timed"),
            F.sum("items").alias("item_rows"),
            F.count(F.lit(1)).alias("orders"),
        )
        .select(
            "customer_region",
            "product_category_english",
            half_up_mean(F.col("days"), F.col("timed")).alias("avg_delivery_days"),
            "item_rows",
            "orders",
        )
    )


_DELIVERED_LOCATED_SQL = """,
dl AS (
    SELECT s.customer_state, s.customer_region, e.order_id, e.actual_delivery_days AS d,
           e.is_delivered_on_time AS f, e.on_time_late_is_false AS f2
    FROM sequenced s JOIN enriched e USING (order_id)
    WHERE e.order_status = 'delivered'
)"""


def _region_sql(flag: str) -> str:
    return f""",
reg AS (
    SELECT customer_region, count(DISTINCT order_id) AS n,
           count(CASE WHEN {flag} THEN 1 END) AS ot, count({flag}) AS fl,
           sum(d) AS ds, count(d) AS dc
    FROM dl WHERE customer_region IS NOT NULL GROUP BY customer_region
)"""


_SLOW_SQL = """,
slow AS (
    SELECT customer_region, customer_state, sum(d) AS ds, count(d) AS dc FROM dl
    GROUP BY customer_region, customer_state
    HAVING count(d) > 0 AND sum(d) > 20 * count(d)
),
slowlist AS (
    SELECT customer_region, string_agg(customer_state, ', ' ORDER BY customer_state) AS s
    FROM slow GROUP BY customer_region
)"""


# States whose delivered orders average more than 20 days.
SLOW_DELIVERY_STATES_SQL = with_silver(
    _DELIVERED_LOCATED_SQL
    + _SLOW_SQL
    + f"""
SELECT customer_state, customer_region, {half_up_sql('ds', 'dc')} AS state_avg_delivery_days
FROM slow"""
)

# Regional on-time rates with late deliveries counted as not on time.
REGION_ON_TIME_LATE_IS_FALSE_SQL = with_silver(
    _DELIVERED_LOCATED_SQL
    + _region_sql("f2")
    + f"""
SELECT customer_region, CAST(n AS BIGINT) AS total_orders_delivered,
       {half_up_sql('ot', 'fl', factor=100)} AS region_on_time_delivery_rate_percentage,
       {half_up_sql('ds', 'dc')} AS region_avg_delivery_time_days
FROM reg"""
)
