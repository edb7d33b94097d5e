"""How long orders take from stage to stage, and how many are under way on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.expressions import EXACT, month_label
from marketlake.functions.sql_text import month_sql, with_silver
from marketlake.operators.percentiles import lower_percentiles
from marketlake.plans.silver import DELIVERED

MICROS_PER_HOUR = 3_600_000_000

STAGES = {
    "approved": "order_approved_at",
    "carrier": "order_delivered_carrier_date",
    "delivered": "order_delivered_customer_date",
}


def order_funnel_timing(orders: DataFrame) -> DataFrame:
    """Per purchase month and stage: orders that reached it, and mean and percentiles of the hours since purchase.

    A percentile is the value at position ``ceil(p * n)``. Months are spread over many tasks, so one that holds most
    orders does not have to fit into one. A stage that no order of a month reached has 0 orders and NULL hours.
    """
    purchased = F.unix_micros(F.col("order_purchase_timestamp").cast("timestamp"))
    reached = [
        F.struct(F.lit(stage).alias("stage"), (F.unix_micros(F.col(column).cast("timestamp")) - purchased).alias("micros"))
        for stage, column in STAGES.items()
    ]
    month = month_label(F.col("order_purchase_timestamp")).alias("order_month")
    spans = orders.select(month, F.explode(F.array(*reached)).alias("reached")).select("order_month", "reached.*")
    keys = ["order_month", "stage"]
    totals = spans.groupBy(*keys).agg(F.count("micros").alias("reached_orders"), F.sum(F.col("micros").cast(EXACT)).alias("total"))
    picks = lower_percentiles(spans, keys, "micros", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    hours = lambda micros: micros.cast("double") / MICROS_PER_HOUR
    return totals.join(picks, keys, "left").select(
        *keys,
        "reached_orders",
        F.when(F.col("reached_orders") > 0, hours(F.col("total")) / F.col("reached_orders")).alias("avg_hours"),
        *[hours(F.col(p)).alias(f"{p}_hours") for p in ("p50", "p90", "p99")],
    )


def open_order_backlog(located: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per state and day: delivered orders that were still on their way, and those of them past their estimate.

    An order is open from its purchase date to the day before it arrived, and overdue on those of these days that are
    not before its estimated date. Orders add only to the days on which a count changes; running sums over these
    few rows per state give the days between, so an order that took long costs no more than a quick one.
    """
    delivered = enriched.filter((F.col("order_status") == DELIVERED) & F.col("delivered_at").isNotNull()).select(
        "order_id",
        F.to_date("purchased_at").alias("bought"),
        F.to_date("delivered_at").alias("arrived"),
        F.to_date("estimated_delivery_at").alias("due"),
    )
    state = ["customer_state", "customer_region"]
    travelled = located.select("order_id", *state).join(delivered, "order_id").filter("bought < arrived")
    late = F.coalesce(F.col("due") < F.col("arrived"), F.lit(False)).cast("int")
    change = lambda day, opened, overdue: F.struct(day.alias("day"), opened.alias("opened"), overdue.alias("overdue"))
    changes = F.array(
        change(F.col("bought"), F.lit(1), F.lit(0)),
        change(F.greatest("bought", "due"), F.lit(0), late),
        change(F.col("arrived"), F.lit(-1), -late),
    )
    daily = travelled.select(*state, F.explode(changes).alias("change")).groupBy(*state, F.col("change.day").alias("since")).agg(
        F.sum("change.opened").alias("opened"), F.sum("change.overdue").alias("overdue")
    )
    in_time = Window.partitionBy(*state).orderBy("since")
    upto = in_time.rowsBetween(Window.unboundedPreceding, 0)
    counts = daily.select(
        *state,
        "since",
        F.lead("since").over(in_time).alias("next"),
        F.sum("opened").over(upto).alias("open_orders"),
        F.sum("overdue").over(upto).alias("overdue_orders"),
    ).filter("open_orders > 0")
    days = F.explode(F.sequence("since", F.date_sub("next", 1))).alias("day")
    return counts.select(*state, days, "open_orders", "overdue_orders")


# Hours from purchase to each stage, by sorting every month's orders.
ORDER_FUNNEL_TIMING_SQL = f"""
WITH spans AS (
    SELECT {month_sql('order_purchase_timestamp')} AS order_month, unnest(['approved', 'carrier', 'delivered']) AS stage,
           epoch_us(unnest([order_approved_at, order_delivered_carrier_date, order_delivered_customer_date]))
               - epoch_us(order_purchase_timestamp) AS us
    FROM shop_orders
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY order_month, stage ORDER BY us NULLS LAST) AS place,
           count(us) OVER (PARTITION BY order_month, stage) AS n
    FROM spans
)
SELECT order_month, stage, count(us) AS reached_orders, avg(us) / 3600000000 AS avg_hours,
       max(us) FILTER (place = (n * 50 + 99) // 100) / 3600000000 AS p50_hours,
       max(us) FILTER (place = (n * 90 + 99) // 100) / 3600000000 AS p90_hours,
       max(us) FILTER (place = (n * 99 + 99) // 100) / 3600000000 AS p99_hours
FROM placed GROUP BY order_month, stage"""

# Every order listed on each of its days.
OPEN_ORDER_BACKLOG_SQL = with_silver("""
, days AS (
    SELECT customer_state, customer_region, CAST(estimated_delivery_at AS DATE) AS due,
           CAST(unnest(generate_series(CAST(e.purchased_at AS DATE), CAST(delivered_at AS DATE) - 1, INTERVAL 1 DAY)) AS DATE) AS day
    FROM sequenced JOIN enriched e USING (order_id) WHERE order_status = 'delivered' AND delivered_at IS NOT NULL
)
SELECT customer_state, customer_region, day, count(*) AS open_orders, count(*) FILTER (day >= due) AS overdue_orders
FROM days GROUP BY ALL""")
