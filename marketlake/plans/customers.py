"""Customer behaviour mart: revenue share, repeat buyers and order value by payment mode per state.

The three per-state measures share one join of the sequenced orders to the enriched orders and
two aggregations: first per state and person (which also collapses a bulk buyer map-side), then
per state. The revenue share divides by a total taken over the per-state table, which has one row
per state of the lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.expressions import MONEY_SUM, half_up_mean, money, percentage
from marketlake.functions.sql_text import cents_sql, half_up_sql, with_silver


def _valued(flag: F.Column) -> F.Column:
    return flag & F.col("total_order_value").isNotNull()


def state_person_totals(sequenced: DataFrame, enriched: DataFrame) -> DataFrame:
    """One row per state and person: order values, repeat marker and values by payment mode."""
    base = sequenced.select("order_id", "customer_state", "customer_unique_id", "customer_order_sequence").join(
        enriched.select("order_id", "total_order_value", "is_installment_payment"), "order_id"
    )
    installments = F.col("is_installment_payment")
    return base.groupBy("customer_state", "customer_unique_id").agg(
        F.sum("total_order_value").alias("value"),
        F.count("total_order_value").alias("valued_orders"),
        F.max("customer_order_sequence").alias("max_sequence"),
        F.sum(F.when(_valued(installments), F.col("total_order_value"))).alias("inst_value"),
        F.count(F.when(_valued(installments), F.lit(1))).alias("inst_orders"),
        F.sum(F.when(_valued(~installments), F.col("total_order_value"))).alias("full_value"),
        F.count(F.when(_valued(~installments), F.lit(1))).alias("full_orders"),
    )


def state_totals(sequenced: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per state: revenue, people, repeat buyers and order values by payment mode."""
    return state_person_totals(sequenced, enriched).groupBy("customer_state").agg(
        F.sum("value").cast(MONEY_SUM).alias("revenue"),
        F.sum("valued_orders").alias("valued_orders"),
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("max_sequence") > 1, F.lit(1))).alias("repeat_customers"),
        F.sum("inst_value").alias("inst_value"),
        F.sum("inst_orders").alias("inst_orders"),
        F.sum("full_value").alias("full_value"),
        F.sum("full_orders").alias("full_orders"),
    )


def repeat_buyers_by_state(sequenced: DataFrame) -> DataFrame:
    """Per state: people, people with an order there numbered above 1, and their percentage.

    Numbering spans all of a person's states, so a person's only order in a state can make them
    a repeat buyer there.
    """
    per_person = sequenced.groupBy("customer_state", "customer_unique_id").agg(
        F.max("customer_order_sequence").alias("max_sequence")
    )
    return per_person.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count(F.when(F.col("max_sequence") > 1, F.lit(1))).alias("repeat_customers"),
    ).withColumn(
        "repeat_buyer_rate_percentage",
        percentage(F.col("repeat_customers"), F.col("total_customers")),
    )


def platform_repeat_rate(sequenced: DataFrame) -> DataFrame:
    """Share of people who placed more than one order, counted over persons platform-wide."""
    per_person = sequenced.groupBy("customer_unique_id").agg(
        F.max("customer_order_sequence").alias("max_sequence")
    )
    return per_person.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count(F.when(F.col("max_sequence") > 1, F.lit(1))).alias("repeat_customers"),
    ).withColumn(
        "repeat_buyer_rate_percentage",
        percentage(F.col("repeat_customers"), F.col("total_customers")),
    )


def _revenue_share_columns() -> list[F.Column]:
    grand = F.sum("revenue").over(Window.partitionBy())
    return [
        money(F.col("revenue")).alias("state_total_revenue"),
        percentage(F.col("revenue"), grand, scale=2).alias("state_revenue_share_percentage"),
    ]


def _aov_columns() -> list[F.Column]:
    return [
        half_up_mean(F.col("inst_value"), F.col("inst_orders"), scale=2).alias(
            "state_aov_installments"
        ),
        half_up_mean(F.col("full_value"), F.col("full_orders"), scale=2).alias(
            "state_aov_paid_in_full"
        ),
    ]


def revenue_share_by_state(states: DataFrame) -> DataFrame:
    """Per state with a paid order: revenue, and its percentage of all states' revenue.

    ``states`` is ``state_totals``; the total is taken over that per-state table, which has one
    row per state of the lookup. A zero total gives NULL instead of failing.
    """
    return states.filter(F.col("valued_orders") > 0).select(
        "customer_state", *_revenue_share_columns()
    )


def aov_by_payment_mode(states: DataFrame) -> DataFrame:
    """Per state: mean order value of installment orders and of paid-in-full orders (orders with
    a payment only); NULL when a mode has no order."""
    return states.select("customer_state", *_aov_columns())


def gold_customer_behaviour(sequenced: DataFrame, enriched: DataFrame) -> DataFrame:
    """State mart, highest revenue first; a state none of whose orders has a payment is left out.

    Revenue share, repeat buyers and order value by payment mode are all projected from one
    per-state aggregate, so the mart needs no join after the aggregation.
    """
    states = state_totals(sequenced, enriched).filter(F.col("valued_orders") > 0)
    return states.select(
        "customer_state",
        *_revenue_share_columns(),
        F.col("customers").alias("state_total_customers"),
        F.col("repeat_customers").alias("state_repeat_customers"),
        percentage(F.col("repeat_customers"), F.col("customers")).alias(
            "state_repeat_buyer_rate_percentage"
        ),
        *_aov_columns(),
    ).orderBy(F.desc("state_total_revenue"), "customer_state")


def _hu(n, d, factor=1):
    return half_up_sql(n, d, factor=factor)


# The state mart in plain SQL.
GOLD_CUSTOMER_BEHAVIOUR_SQL = with_silver(
    f""",
base AS (
    SELECT s.customer_state, s.customer_unique_id, s.customer_order_sequence,
           e.total_order_value AS v, e.is_installment_payment AS inst
    FROM sequenced s JOIN enriched e USING (order_id)
),
st AS (
    SELECT customer_state, sum(v) AS rev, count(v) AS nv,
           count(DISTINCT customer_unique_id) AS people,
           count(DISTINCT CASE WHEN customer_order_sequence > 1 THEN customer_unique_id END) AS rep,
           sum(CASE WHEN inst AND v IS NOT NULL THEN v END) AS iv,
           count(CASE WHEN inst AND v IS NOT NULL THEN 1 END) AS ic,
           sum(CASE WHEN NOT inst AND v IS NOT NULL THEN v END) AS fv,
           count(CASE WHEN NOT inst AND v IS NOT NULL THEN 1 END) AS fc
    FROM base GROUP BY customer_state
),
kept AS (SELECT *, sum(rev) OVER () AS grand FROM st WHERE nv > 0)
SELECT customer_state,
       CAST(round(rev, 2) AS DOUBLE) AS state_total_revenue,
       {_hu(cents_sql('rev'), cents_sql('grand'), 100)} AS state_revenue_share_percentage,
       CAST(people AS BIGINT) AS state_total_customers,
       CAST(rep AS BIGINT) AS state_repeat_customers,
       {_hu('rep', 'people', 100)} AS state_repeat_buyer_rate_percentage,
       {_hu(cents_sql('iv'), 'ic * 100')} AS state_aov_installments,
       {_hu(cents_sql('fv'), 'fc * 100')} AS state_aov_paid_in_full
FROM kept ORDER BY rev DESC"""
)

# People, repeat buyers and repeat rate per state.
REPEAT_BUYERS_BY_STATE_SQL = with_silver(
    f"""
SELECT customer_state, CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS total_customers,
       CAST(count(DISTINCT CASE WHEN customer_order_sequence > 1 THEN customer_unique_id END)
            AS BIGINT) AS repeat_customers,
       {_hu('count(DISTINCT CASE WHEN customer_order_sequence > 1 THEN customer_unique_id END)',
            'count(DISTINCT customer_unique_id)', 100)} AS repeat_buyer_rate_percentage
FROM sequenced GROUP BY customer_state"""
)

# Platform-wide repeat-buyer rate over persons.
PLATFORM_REPEAT_RATE_SQL = with_silver(
    f"""
SELECT CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS total_customers,
       CAST(count(DISTINCT CASE WHEN customer_order_sequence > 1 THEN customer_unique_id END)
            AS BIGINT) AS repeat_customers,
       {_hu('count(DISTINCT CASE WHEN customer_order_sequence > 1 THEN customer_unique_id END)',
            'count(DISTINCT customer_unique_id)', 100)} AS repeat_buyer_rate_percentage
FROM sequenced"""
)
