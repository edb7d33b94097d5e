"""Who comes back: sellers by the month of their first sale, people by the delivery of their first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.expressions import day_span, percentage
from marketlake.functions.sql_text import half_up_sql, utc, with_silver
from marketlake.plans.silver import DELIVERED


def seller_cohort_activity(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month of first sale and months since: sellers of that cohort with a sale in that later month.

    A seller's sales shrink to the set of months with one before they are shuffled, so a seller with a large share of
    all items weighs no more than others.
    """
    bought = F.col("order_purchase_timestamp").cast("timestamp")
    delivered = orders.filter(F.col("order_status") == DELIVERED).select("order_id", (F.year(bought) * 12 + F.month(bought) - 1).alias("month"))
    months = items.select("order_id", "seller_id").join(delivered, "order_id").groupBy("seller_id").agg(F.collect_set("month").alias("months"))
    first = F.array_min("months")
    active = months.select(first.alias("first"), F.explode("months").alias("month")).groupBy("first", (F.col("month") - F.col("first")).alias("month_offset"))
    counted = active.agg(F.count(F.lit(1)).alias("active_sellers"))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_sellers"))).over(Window.partitionBy("first"))
    return counted.withColumn("cohort_size", size).select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort_month"),
        "month_offset",
        "cohort_size",
        "active_sellers",
        percentage(F.col("active_sellers"), F.col("cohort_size")).alias("retention_percentage"),
    )


def return_curve_by_first_delivery(located: DataFrame, enriched: DataFrame) -> DataFrame:
    """The share of people who bought again within so many days after their first order arrived, late or on time.

    People whose time to return is not over yet count as long as they were observed, up to the latest purchase
    (Kaplan-Meier estimate). A person's orders shrink to one row per day before they come together,
    so a bulk buyer takes no more room than there are days.
    """
    placed = ["purchased_at", "order_id"]
    outcome = enriched.select(*placed, "order_status", "delivered_at", "delivery_delay_days")
    orders = located.select("order_id", "customer_unique_id").join(outcome, "order_id")
    days = orders.groupBy("customer_unique_id", F.to_date("purchased_at").alias("day")).agg(
        F.min(F.struct(*placed, "order_status", "delivered_at", "delivery_delay_days")).alias("first"),
        F.max(F.struct(*placed)).alias("last"),
    )
    people = days.groupBy("customer_unique_id").agg(F.min("first").alias("first"), F.collect_list(F.struct("day", "last")).alias("days"))
    end = enriched.agg(F.max("purchased_at")).scalar()
    counted = people.filter((F.col("first.order_status") == DELIVERED) & (F.col("first.delivered_at") <= end))
    # The first order itself may be dated after its delivery; it is the last one of a day only if it is alone there.
    came_back = lambda d: (d["last"]["purchased_at"] > F.col("first.delivered_at")) & (d["last"]["order_id"] != F.col("first.order_id"))
    returned = F.array_min(F.transform(F.filter("days", came_back), lambda d: d["day"]))
    spans = counted.select(
        F.when(F.col("first.delivery_delay_days") > 0, "late").otherwise("on time").alias("first_delivery"),
        F.col("first.delivered_at").alias("delivered_at"),
        returned.alias("returned"),
    )
    span = day_span(F.col("delivered_at"), F.coalesce(F.col("returned"), F.to_date(end)))
    curve = spans.groupBy("first_delivery", span.alias("days")).agg(F.count(F.lit(1)).alias("people"), F.count("returned").alias("returned"))
    group = Window.partitionBy("first_delivery")
    at_risk = F.sum("people").over(group.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0))
    stayed = F.product(1 - F.col("returned") / F.col("at_risk")).over(group.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    return (
        curve.withColumn("at_risk", at_risk)
        .filter("returned > 0")
        .select("first_delivery", "days", "at_risk", "returned", (100 * (1 - stayed)).alias("returned_percentage"))
    )


# Sellers of each cohort with a sale so many months later.
SELLER_COHORT_ACTIVITY_SQL = f"""
WITH sales AS (
    SELECT DISTINCT seller_id, date_trunc('month', {utc('order_purchase_timestamp')}) AS month
    FROM order_items JOIN shop_orders USING (order_id) WHERE order_status = 'delivered'
), cohorts AS (SELECT *, min(month) OVER (PARTITION BY seller_id) AS first FROM sales),
sizes AS (SELECT first, count(DISTINCT seller_id) AS cohort_size FROM cohorts GROUP BY first)
SELECT strftime(first, '%Y-%m') AS cohort_month, CAST(date_diff('month', first, month) AS INTEGER) AS month_offset,
       cohort_size, count(*) AS active_sellers, {half_up_sql('count(*)', 'cohort_size', factor=100)} AS retention_percentage
FROM cohorts JOIN sizes USING (first) GROUP BY first, month, cohort_size"""

# Each first delivery joined to the person's later orders.
RETURN_CURVE_BY_FIRST_DELIVERY_SQL = with_silver("""
, base AS (
    SELECT customer_unique_id AS person, customer_order_sequence AS place, e.*
    FROM sequenced s JOIN enriched e USING (order_id)
), firsts AS (
    SELECT *, CASE WHEN delivery_delay_days > 0 THEN 'late' ELSE 'on time' END AS first_delivery,
           (SELECT max(purchased_at) FROM enriched) AS observed_until
    FROM base WHERE place = 1 AND order_status = 'delivered' AND delivered_at <= (SELECT max(purchased_at) FROM enriched)
), people AS (
    SELECT f.person, first_delivery, f.delivered_at, observed_until, min(b.purchased_at) AS back
    FROM firsts f LEFT JOIN base b ON b.person = f.person AND b.place > 1 AND b.purchased_at > f.delivered_at
    GROUP BY ALL
), curve AS (
    SELECT first_delivery, date_diff('day', CAST(delivered_at AS DATE), CAST(coalesce(back, observed_until) AS DATE)) AS days,
           count(*) AS n, count(back) AS returned
    FROM people GROUP BY 1, 2
), risks AS (SELECT *, sum(n) OVER (PARTITION BY first_delivery ORDER BY days DESC) AS at_risk FROM curve)
SELECT first_delivery, CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, returned,
       100 * (1 - product(1 - returned / at_risk) OVER (PARTITION BY first_delivery ORDER BY days)) AS returned_percentage
FROM risks WHERE returned > 0""")
