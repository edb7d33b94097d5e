"""Delivery promises learned from past orders and tested on later ones."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.expressions import count_true, half_up_mean, percentage
from marketlake.functions.sql_text import half_up_sql, with_silver
from marketlake.plans.silver import DELIVERED

CUTOFF = "2023-07-01 00:00:00"


def delivery_promise_backtest(located: DataFrame, enriched: DataFrame, kept_share: float = 0.9, cutoff: str = CUTOFF) -> DataFrame:
    """Per state the fewest days in which ``kept_share`` of past orders arrived, and how later orders kept to them.

    The promise comes from one histogram of delivery days per state: its counts add up over all tasks, and it has at
    most as many rows as there are different numbers of days. States without past orders are left out.
    """
    delivered = enriched.filter((F.col("order_status") == DELIVERED) & F.col("actual_delivery_days").isNotNull())
    delivered = delivered.select("order_id", "purchased_at", "actual_delivery_days", "estimated_delivery_days", "delivery_delay_days")
    base = located.select("order_id", "customer_state").join(delivered, "order_id")
    is_past = F.col("purchased_at") < F.to_timestamp(F.lit(cutoff))

    histogram = base.filter(is_past).groupBy("customer_state", F.col("actual_delivery_days").alias("days")).agg(F.count(F.lit(1)).alias("n"))
    state = Window.partitionBy("customer_state")
    upto = F.sum("n").over(state.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    share = Fraction(kept_share).limit_denominator(1000)
    counted = histogram.select("customer_state", "days", F.sum("n").over(state).alias("past_orders"), upto.alias("upto"))
    enough = F.col("upto") * share.denominator >= F.col("past_orders") * share.numerator
    promises = counted.filter(enough).groupBy("customer_state", "past_orders").agg(F.min("days").alias("promised_days"))

    # One row per state, number of days and delay class keeps the join below small.
    later = base.filter(~is_past).groupBy(F.col("customer_state").alias("of"), "actual_delivery_days").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("estimated_delivery_days").alias("estimated"),
        F.count("estimated_delivery_days").alias("with_estimate"),
        count_true(F.col("delivery_delay_days") <= 0).alias("in_time"),
    )
    joined = promises.join(later, F.col("customer_state") == F.col("of"), "left")
    kept = F.sum(F.when(F.col("actual_delivery_days") <= F.col("promised_days"), F.col("n")).otherwise(0))
    orders = F.coalesce(F.sum("n"), F.lit(0))
    return joined.groupBy("customer_state", "past_orders", "promised_days").agg(
        orders.alias("later_orders"),
        half_up_mean(F.sum("estimated"), F.sum("with_estimate")).alias("avg_estimated_days"),
        percentage(kept, orders).alias("promise_kept_percentage"),
        percentage(F.sum("in_time"), orders).alias("estimate_kept_percentage"),
    )


# The smallest number of days that 90% of a state's past orders kept, tested on later orders.
DELIVERY_PROMISE_BACKTEST_SQL = with_silver(f""",
base AS (
    SELECT s.customer_state, e.*, e.purchased_at < TIMESTAMP '{CUTOFF}' AS past
    FROM sequenced s JOIN enriched e USING (order_id)
    WHERE order_status = 'delivered' AND actual_delivery_days IS NOT NULL
), promises AS (
    SELECT customer_state, count(*) AS past_orders, quantile_disc(actual_delivery_days, 0.9) AS promised_days
    FROM base WHERE past GROUP BY customer_state
)
SELECT p.customer_state, past_orders, promised_days, count(order_id) AS later_orders,
       {half_up_sql('coalesce(sum(estimated_delivery_days), 0)', 'count(estimated_delivery_days)')} AS avg_estimated_days,
       {half_up_sql('count(CASE WHEN actual_delivery_days <= promised_days THEN 1 END)', 'count(order_id)', factor=100)} AS promise_kept_percentage,
       {half_up_sql('count(CASE WHEN delivery_delay_days <= 0 THEN 1 END)', 'count(order_id)', factor=100)} AS estimate_kept_percentage
FROM promises p LEFT JOIN base b ON b.customer_state = p.customer_state AND NOT past
GROUP BY p.customer_state, past_orders, promised_days""")
