"""What customers paid, shared out to the items they bought, and when installments fall due."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.expressions import EXACT, MONEY, MONEY_SUM
from marketlake.functions.sql_text import cents_sql, utc
from marketlake.plans.silver import payments_per_order


def item_paid_value(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Each item with its share of what was paid for its order; an order's shares add up to the payments.

    Shares are in proportion to price plus freight (below 0 counts as 0; equal parts if all are 0), by largest
    remainder: all are rounded down to the cent, and the cents left over go to the items that lost most, then to
    the lower item number. Items of orders without payments get NULL.
    """
    totals = payments_per_order(payments).select("order_id", F.col("total_order_value").alias("order_value"))
    order = Window.partitionBy("order_id")
    worth = F.greatest((F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))) * 100, F.lit(0)).cast(EXACT)
    weighed = items.select("order_id", "order_item_id", "product_id", "seller_id", worth.alias("worth"))
    weighed = weighed.join(totals, "order_id", "left").withColumn("cents", (F.col("order_value") * 100).cast(EXACT))
    weighed = weighed.withColumn("weight", F.when(F.sum("worth").over(order) > 0, F.col("worth")).otherwise(F.lit(1)).cast(EXACT))
    weighed = weighed.withColumn("weights", F.sum("weight").over(order).cast(EXACT))
    product = (F.col("cents") * F.col("weight")).cast(EXACT)
    rest = F.pmod(product, F.col("weights"))
    shared = weighed.withColumn("rest", rest).withColumn("share", ((product - rest) / F.col("weights")).cast(EXACT))
    left = F.col("cents") - F.sum("share").over(order)
    place = F.row_number().over(order.orderBy(F.desc("rest"), "order_item_id", "product_id", "seller_id"))
    cents = F.col("share") + F.when(place <= left, 1).otherwise(0)
    return shared.select(
        "order_id", "order_item_id", "product_id", "seller_id", "order_value", (cents.cast(EXACT) / 100).cast(MONEY).alias("item_paid_value")
    )


def installment_cash_schedule(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per month and payment type: installments that fall due, their value, and what is still outstanding after it.

    A payment in n installments falls due in n equal parts, cut to the cent, from the purchase month on; the first part takes
    the cents left over. Payments with the same month, type and n are added up before they are spread over the months, so
    the rows to spread do not grow with the payments.
    """
    bought = F.col("order_purchase_timestamp").cast("timestamp")
    months = orders.select("order_id", (F.year(bought) * 12 + F.month(bought) - 1).alias("bought"))
    n = F.greatest(F.coalesce("payment_installments", F.lit(1)), F.lit(1))
    paid = payments.select("order_id", "payment_type", n.alias("n"), (F.col("payment_value") * 100).cast(EXACT).alias("cents"))
    part = ((F.col("cents") - F.col("cents") % F.col("n")) / F.col("n")).cast(EXACT)
    plans = paid.withColumn("part", part).join(months, "order_id").groupBy("payment_type", "bought", "n").agg(
        F.count(F.lit(1)).alias("parts"), F.sum("cents").cast(EXACT).alias("cents"), F.sum("part").cast(EXACT).alias("part")
    )
    spread = plans.withColumn("later", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    first = F.col("later") == 0
    value = F.when(first, F.col("cents") - F.col("part") * (F.col("n") - 1)).otherwise(F.col("part"))
    due = spread.groupBy("payment_type", (F.col("bought") + F.col("later")).alias("month")).agg(
        F.sum("parts").alias("parts_due"), F.sum(value).cast(EXACT).alias("due"), F.sum(F.when(first, F.col("cents"))).cast(EXACT).alias("sold")
    )
    # Whatever was sold so far and has not fallen due yet is outstanding.
    so_far = Window.partitionBy("payment_type").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    outstanding = F.sum(F.coalesce("sold", F.lit(0)) - F.coalesce("due", F.lit(0))).over(so_far)
    return due.select(
        F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("due_month"),
        "payment_type",
        "parts_due",
        (F.col("due") / 100).cast(MONEY_SUM).alias("due_value"),
        (outstanding.cast(EXACT) / 100).cast(MONEY_SUM).alias("outstanding_value"),
    )


# Each item's share of its order's payments by largest remainder, in whole cents.
ITEM_PAID_VALUE_SQL = f"""
WITH paid AS (
    SELECT order_id, CAST(sum(payment_value) AS DECIMAL(18,2)) AS order_value FROM order_payments GROUP BY order_id
), weighed AS (
    SELECT i.*, order_value, {cents_sql('order_value')} AS cents,
           greatest({cents_sql('price + freight_value')}, 0) AS worth,
           sum(greatest({cents_sql('price + freight_value')}, 0)) OVER (PARTITION BY order_id) AS all_worth
    FROM order_items i LEFT JOIN paid USING (order_id)
), parts AS (
    SELECT *, cents * (CASE WHEN all_worth > 0 THEN worth ELSE 1 END) AS product,
           CAST(CASE WHEN all_worth > 0 THEN all_worth ELSE count(*) OVER (PARTITION BY order_id) END AS HUGEINT) AS weights
    FROM weighed
), lost AS (
    SELECT *, ((product % weights) + weights) % weights AS rest FROM parts
), shares AS (
    SELECT *, (product - rest) // weights AS share FROM lost
), placed AS (
    SELECT *, cents - sum(share) OVER (PARTITION BY order_id) AS spare,
           row_number() OVER (PARTITION BY order_id ORDER BY rest DESC, order_item_id, product_id, seller_id) AS place
    FROM shares
)
SELECT order_id, order_item_id, product_id, seller_id, order_value,
       CAST((share + CASE WHEN place <= spare THEN 1 ELSE 0 END) / 100 AS DECIMAL(18,2)) AS item_paid_value
FROM placed"""

# Every installment of every payment, and for each month those due later of orders placed by then.
INSTALLMENT_CASH_SCHEDULE_SQL = f"""
WITH paid AS (
    SELECT payment_type, date_trunc('month', {utc('order_purchase_timestamp')}) AS bought,
           greatest(payment_installments, 1) AS n, {cents_sql('payment_value')} AS cents
    FROM order_payments JOIN shop_orders USING (order_id)
), numbered AS (SELECT *, unnest(generate_series(0, n - 1)) AS later FROM paid),
parts AS (
    SELECT payment_type, bought, bought + to_months(CAST(later AS INTEGER)) AS due,
           CASE WHEN later = 0 THEN cents - (n - 1) * (cents // n) ELSE cents // n END AS part
    FROM numbered
), plans AS (SELECT payment_type, bought, due, count(*) AS parts, sum(part) AS part FROM parts GROUP BY ALL),
months AS (SELECT payment_type, due AS month, sum(parts) AS parts_due, sum(part) AS due_cents FROM plans GROUP BY ALL)
SELECT strftime(month, '%Y-%m') AS due_month, m.payment_type, CAST(parts_due AS BIGINT) AS parts_due,
       CAST(due_cents / 100 AS DECIMAL(28,2)) AS due_value,
       CAST(coalesce(sum(part) FILTER (bought <= month AND due > month), 0) / 100 AS DECIMAL(28,2)) AS outstanding_value
FROM months m JOIN plans p ON m.payment_type IS NOT DISTINCT FROM p.payment_type GROUP BY month, m.payment_type, parts_due, due_cents"""
