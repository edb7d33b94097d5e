"""Analyses over the silver tables and raw sources beyond the five marts.

Revenue roll-ups, seller and category rankings, payment mixes, customer journeys (gaps, cohorts,
RFM, lifetime value), shipping performance, review behaviour and geography. Each function is a
lazy DataFrame plan; large inputs are aggregated before they are joined, per-group rankings use
rank filters (a partial top-k on every map task), and windows only run over tables bounded by
the calendar or by the groups of an aggregated result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.expressions import (
    MONEY_SUM,
    count_true,
    day_span,
    half_up_mean,
    half_up_ratio,
    month_label,
    percentage,
    round_double,
)
from marketlake.functions.sql_text import cents_sql, days_sql, half_up_sql, with_silver
from marketlake.operators.geo import Box, great_circle_km, zip_centroids
from marketlake.operators.percentiles import lower_percentiles
from marketlake.operators.ranking import distributed_ntile, top_k_per_group
from marketlake.operators.text import folded_name, nfkc_lower, terms
from marketlake.plans.silver import DELIVERED

MICROS_PER_HOUR = 3_600_000_000

# Order statuses reported as their own columns, in this order.
ORDER_STATUSES = [
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
]


def _month_index(ts: Column) -> Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def _delivered(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("order_status") == DELIVERED)


# ---------------------------------------------------------------- revenue


def revenue_rollup_region_state_month(sequenced: DataFrame, enriched: DataFrame) -> DataFrame:
    """Paid order value per month by region and state, with region and month subtotals."""
    base = sequenced.select("order_id", "customer_region", "customer_state", "purchased_at").join(
        enriched.select("order_id", "total_order_value"), "order_id"
    )
    per_state = base.groupBy(
        month_label(F.col("purchased_at")).alias("order_month"), "customer_region", "customer_state"
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_order_value").alias("revenue"),
    )
    rolled = per_state.rollup("order_month", "customer_region", "customer_state").agg(
        F.sum("orders").alias("orders"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.grouping_id().alias("_level"),
    )
    level = (
        F.when(F.col("_level") == 0, "state")
        .when(F.col("_level") == 1, "region")
        .when(F.col("_level") == 3, "month")
    )
    return rolled.filter(F.col("_level").isin(0, 1, 3)).select(
        "order_month",
        level.alias("level"),
        "customer_region",
        "customer_state",
        F.col("orders").cast("long").alias("orders"),
        "revenue",
    )


def seller_month_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Item price per purchase month ('yyyy-MM') and seller over delivered orders."""
    delivered = _delivered(orders).select(
        "order_id", month_label(F.col("order_purchase_timestamp")).alias("order_month")
    )
    return (
        items.select("order_id", "seller_id", "price")
        .join(delivered, "order_id")
        .groupBy("order_month", "seller_id")
        .agg(F.sum("price").cast(MONEY_SUM).alias("revenue"))
    )


def top_sellers_per_month(items: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-revenue sellers of each month, ties by seller id."""
    ranked = top_k_per_group(
        seller_month_revenue(items, orders),
        ["order_month"],
        [F.desc("revenue"), F.asc("seller_id")],
        k,
    )
    return ranked.select("order_month", F.col("rank").cast("int"), "seller_id", "revenue")


def category_monthly_revenue(details: DataFrame, orders: DataFrame) -> DataFrame:
    """Item revenue and orders per month and category, with the category's share of the month."""
    delivered = _delivered(orders).select(
        "order_id", month_label(F.col("order_purchase_timestamp")).alias("order_month")
    )
    per_order = (
        details.select("order_id", "product_category_english", "price")
        .join(delivered, "order_id")
        .groupBy("order_month", "product_category_english", "order_id")
        .agg(F.sum("price").alias("revenue"))
    )
    per_category = per_order.groupBy("order_month", "product_category_english").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    month_total = F.sum("revenue").over(Window.partitionBy("order_month"))
    return per_category.select(
        "order_month",
        "product_category_english",
        "revenue",
        "orders",
        percentage(F.col("revenue"), month_total, scale=2).alias("share_percentage"),
    )


def payment_type_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month and payment type: payment rows, orders, value and share of the month's value."""
    months = orders.select(
        "order_id", month_label(F.col("order_purchase_timestamp")).alias("order_month")
    )
    per_order = (
        payments.join(months, "order_id")
        .groupBy("order_month", "payment_type", "order_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("payment_value").alias("value"),
            F.sum("payment_installments").alias("installments"),
            F.count("payment_installments").alias("with_installments"),
        )
    )
    per_type = per_order.groupBy("order_month", "payment_type").agg(
        F.sum("payments").alias("payments"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("value").cast(MONEY_SUM).alias("value"),
        F.sum("installments").alias("installments"),
        F.sum("with_installments").alias("with_installments"),
    )
    month_total = F.sum("value").over(Window.partitionBy("order_month"))
    return per_type.select(
        "order_month",
        "payment_type",
        "payments",
        "orders",
        "value",
        percentage(F.col("value"), month_total, scale=2).alias("value_share_percentage"),
        half_up_mean(F.col("installments"), F.col("with_installments")).alias("avg_installments"),
    )


def rolling_30d_revenue(enriched: DataFrame, days: int = 30) -> DataFrame:
    """Daily orders and paid value with a trailing revenue window, every calendar day present.

    The day table is bounded by the calendar span of the data, so its window is cheap.
    """
    daily = enriched.groupBy(F.to_date("purchased_at").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_order_value").alias("revenue")
    )
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    filled = calendar.join(daily, "day", "left").select(
        "day",
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )
    trailing = Window.orderBy("day").rowsBetween(-(days - 1), 0)
    return filled.withColumn(
        "trailing_30d_revenue", F.sum("revenue").over(trailing).cast(MONEY_SUM)
    )


# ---------------------------------------------------------------- customers


def customer_order_gaps(sequenced: DataFrame) -> DataFrame:
    """For each repeat order of a person, the days and whole hours since the previous order.

    The previous order is found by joining on (person, number - 1), which spreads a bulk buyer's
    orders over many tasks instead of one window partition.
    """
    current = sequenced.filter(F.col("customer_order_sequence") > 1).select(
        "customer_unique_id", "order_id", "customer_order_sequence", "purchased_at"
    )
    previous = sequenced.select(
        F.col("customer_unique_id").alias("_person"),
        (F.col("customer_order_sequence") + 1).alias("_next"),
        F.col("order_id").alias("previous_order_id"),
        F.col("purchased_at").alias("_previous_at"),
    )
    joined = current.join(
        previous,
        (current["customer_unique_id"] == previous["_person"])
        & (current["customer_order_sequence"] == previous["_next"]),
    )
    micros = F.unix_micros("purchased_at") - F.unix_micros("_previous_at")
    return joined.select(
        "customer_unique_id",
        "order_id",
        "customer_order_sequence",
        "previous_order_id",
        day_span(F.col("_previous_at"), F.col("purchased_at")).alias("days_since_previous"),
        F.when(micros >= 0, F.floor(micros / F.lit(MICROS_PER_HOUR)))
        .otherwise(F.ceil(micros / F.lit(MICROS_PER_HOUR)))
        .cast("long")
        .alias("hours_since_previous"),
    )


def purchase_cohort_retention(sequenced: DataFrame) -> DataFrame:
    """Monthly cohorts of first purchases and the members buying in each later month."""
    month = _month_index(F.col("purchased_at"))
    cohorts = sequenced.filter(F.col("customer_order_sequence") == 1).select(
        "customer_unique_id", month.alias("cohort")
    )
    active = sequenced.select("customer_unique_id", month.alias("active")).distinct()
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = (
        active.join(cohorts, "customer_unique_id")
        .groupBy("cohort", (F.col("active") - F.col("cohort")).alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    label = F.format_string(
        "%04d-%02d", F.floor(F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int")
    )
    return offsets.join(sizes, "cohort").select(
        label.alias("cohort_month"),
        F.col("month_offset").cast("int"),
        "cohort_size",
        "active_customers",
        percentage(F.col("active_customers"), F.col("cohort_size")).alias("retention_percentage"),
    )


def customer_rfm_scores(
    sequenced: DataFrame, enriched: DataFrame, as_of: Column, tiles: int = 5
) -> DataFrame:
    """Recency, frequency and money per person over delivered orders, each cut into tiles.

    Tiles are ranked across all persons with the distributed ntile; tile ``tiles`` is best
    (most recent, most frequent, highest value).
    """
    delivered = _delivered(enriched).select("order_id", "total_order_value")
    per_person = (
        sequenced.select("customer_unique_id", "order_id", "purchased_at")
        .join(delivered, "order_id")
        .groupBy("customer_unique_id")
        .agg(
            F.max("purchased_at").alias("last"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum("total_order_value"), F.lit(0)).cast(MONEY_SUM).alias("monetary"),
        )
        .select(
            "customer_unique_id",
            F.datediff(F.to_date(as_of), F.to_date("last")).alias("recency_days"),
            "frequency",
            "monetary",
        )
    )
    person = F.col("customer_unique_id").asc()
    scored = distributed_ntile(per_person, [F.desc("recency_days"), person], tiles, "r_score")
    scored = distributed_ntile(scored, [F.asc("frequency"), person], tiles, "f_score")
    scored = distributed_ntile(scored, [F.asc("monetary"), person], tiles, "m_score")
    return scored.select(
        "customer_unique_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"
    )


def customer_lifetime_value(sequenced: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per person: orders, first and last purchase, total and mean paid value, active days."""
    base = sequenced.select("customer_unique_id", "customer_state", "order_id", "purchased_at").join(
        enriched.select("order_id", "total_order_value"), "order_id"
    )
    per_state = base.groupBy("customer_unique_id", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("purchased_at").alias("first"),
        F.max("purchased_at").alias("last"),
        F.sum("total_order_value").alias("value"),
        F.count("total_order_value").alias("valued"),
    )
    per_person = per_state.groupBy("customer_unique_id").agg(
        F.sum("orders").alias("orders"),
        F.min("first").alias("first_purchase_at"),
        F.max("last").alias("last_purchase_at"),
        F.sum("value").cast(MONEY_SUM).alias("total_value"),
        F.sum("valued").alias("valued"),
        F.count(F.lit(1)).alias("states"),
    )
    return per_person.select(
        "customer_unique_id",
        "orders",
        "first_purchase_at",
        "last_purchase_at",
        "total_value",
        half_up_mean(F.col("total_value"), F.col("valued"), scale=2).alias("avg_order_value"),
        day_span(F.col("first_purchase_at"), F.col("last_purchase_at")).alias("active_days"),
        "states",
    )


# ---------------------------------------------------------------- sellers and shipping


def seller_shipping_sla(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: items handed to the carrier, how many after the limit and mean hours late."""
    carried = orders.filter(F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_id", "order_delivered_carrier_date"
    )
    late_micros = F.unix_micros("order_delivered_carrier_date") - F.unix_micros(
        "shipping_limit_date"
    )
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    per_seller = (
        items.select("order_id", "seller_id", "shipping_limit_date")
        .join(carried, "order_id")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("shipped_items"),
            count_true(late).alias("late_items"),
            F.sum(F.when(late, late_micros)).alias("late_micros"),
        )
    )
    return per_seller.select(
        "seller_id",
        "shipped_items",
        "late_items",
        percentage(F.col("late_items"), F.col("shipped_items")).alias("late_percentage"),
        half_up_ratio(
            F.col("late_micros"), F.col("late_items") * F.lit(MICROS_PER_HOUR)
        ).alias("avg_late_hours"),
    )


def shipping_lane_metrics(
    items: DataFrame, sellers: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Per seller state and customer state: items, mean freight, freight share, delivery days."""
    delivered = F.col("order_status") == DELIVERED
    days = day_span(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))
    o = orders.select(
        "order_id",
        "customer_id",
        F.when(delivered, days).alias("days"),
    ).join(customers.select("customer_id", "customer_state"), "customer_id")
    per_order = (
        items.select("order_id", "seller_id", "price", "freight_value")
        .join(sellers.select("seller_id", "seller_state"), "seller_id")
        .groupBy("order_id", "seller_state")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum("price").alias("price"),
            F.sum("freight_value").alias("freight"),
            F.count("freight_value").alias("with_freight"),
        )
    )
    lanes = (
        per_order.join(o, "order_id")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.sum("items").alias("items"),
            F.sum("price").alias("price"),
            F.sum("freight").alias("freight"),
            F.sum("with_freight").alias("with_freight"),
            F.sum(F.col("days") * F.col("items")).alias("days"),
            F.sum(F.when(F.col("days").isNotNull(), F.col("items"))).alias("timed"),
        )
    )
    return lanes.select(
        "seller_state",
        "customer_state",
        "items",
        half_up_mean(F.col("freight"), F.col("with_freight"), scale=2).alias("avg_freight"),
        percentage(F.col("freight"), F.col("price"), scale=2).alias("freight_ratio_percentage"),
        half_up_mean(F.col("days"), F.col("timed")).alias("avg_delivery_days"),
    )


def order_status_by_month(orders: DataFrame) -> DataFrame:
    """Orders per purchase month and status, one count column per known status."""
    status = F.col("order_status")
    known = status.isin(*ORDER_STATUSES)
    return orders.groupBy(month_label(F.col("order_purchase_timestamp")).alias("order_month")).agg(
        *[F.count(F.when(status == s, F.lit(1))).alias(s) for s in ORDER_STATUSES],
        F.count(F.when(~F.coalesce(known, F.lit(False)), F.lit(1))).alias("other"),
        F.count(F.lit(1)).alias("total"),
    )


def seller_rolling_review_score(
    items: DataFrame, orders: DataFrame, ratings: DataFrame, months: int = 3
) -> DataFrame:
    """Monthly and trailing ``months``-month item-weighted mean review score per seller.

    Items are reduced to one row per seller and month before the window, so a seller's window
    holds at most one row per calendar month.
    """
    purchased = orders.select("order_id", _month_index(F.col("order_purchase_timestamp")).alias("m"))
    scored = ratings.filter(F.col("avg_review_score").isNotNull()).select(
        "order_id", "avg_review_score"
    )
    per_month = (
        items.select("order_id", "seller_id")
        .join(purchased, "order_id")
        .join(scored, "order_id")
        .groupBy("seller_id", "m")
        .agg(
            F.count(F.lit(1)).alias("scored_items"),
            F.sum("avg_review_score").alias("score_sum"),
        )
    )
    trailing = Window.partitionBy("seller_id").orderBy("m").rangeBetween(-(months - 1), 0)
    label = F.format_string(
        "%04d-%02d", F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int")
    )
    return per_month.select(
        "seller_id",
        label.alias("order_month"),
        "scored_items",
        round_double(F.col("score_sum") / F.col("scored_items")).alias("month_score"),
        round_double(
            F.sum("score_sum").over(trailing) / F.sum("scored_items").over(trailing)
        ).alias("rolling_3m_score"),
    )


# ---------------------------------------------------------------- products and baskets


def top_products_per_category(details: DataFrame, k: int = 5) -> DataFrame:
    """The k products of each category with most item rows, then revenue, then id."""
    per_product = (
        details.filter(F.col("product_category_english").isNotNull())
        .groupBy("product_category_english", "product_id")
        .agg(
            F.count(F.lit(1)).alias("item_rows"),
            F.sum("price").cast(MONEY_SUM).alias("revenue"),
        )
    )
    ranked = top_k_per_group(
        per_product,
        ["product_category_english"],
        [F.desc("item_rows"), F.desc("revenue"), F.asc("product_id")],
        k,
    )
    return ranked.select(
        "product_category_english", F.col("rank").cast("int"), "product_id", "item_rows", "revenue"
    )


def category_pair_baskets(details: DataFrame) -> DataFrame:
    """How many orders contain each unordered pair of distinct categories.

    Orders are first grouped by their set of categories, and each distinct set emits its pairs
    once with the number of orders holding it, so no order expands into pairs by itself.
    """
    baskets = (
        details.filter(F.col("product_category_english").isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("product_category_english")).alias("basket"))
        .filter(F.size("basket") >= 2)
        .groupBy("basket")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    pairs = baskets.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.size("basket") - 1),
                    lambda i: F.transform(
                        F.slice("basket", i + 1, F.size("basket")),
                        lambda b: F.struct(
                            F.element_at("basket", i).alias("category_a"), b.alias("category_b")
                        ),
                    ),
                )
            )
        ).alias("pair"),
        "orders",
    )
    return pairs.groupBy("pair.category_a", "pair.category_b").agg(
        F.sum("orders").alias("orders")
    )


# ---------------------------------------------------------------- reviews


def review_answer_times(reviews: DataFrame) -> DataFrame:
    """Per review month: reviews, answered reviews, and the lower median and 90th percentile of
    hours to answer (positions ceil(n/2) and ceil(0.9 n))."""
    distinct = reviews.distinct()
    month = month_label(F.col("review_creation_date")).alias("review_month")
    answer_micros = F.unix_micros("review_answer_timestamp") - F.unix_micros("review_creation_date")
    counts = distinct.groupBy(month).agg(
        F.count(F.lit(1)).alias("reviews"), F.count("review_answer_timestamp").alias("answered")
    )
    waits = distinct.select(month, answer_micros.alias("micros"))
    picks = lower_percentiles(waits, ["review_month"], "micros", {"p50": 0.5, "p90": 0.9})
    return counts.join(picks, "review_month", "left").select(
        "review_month",
        "reviews",
        "answered",
        half_up_ratio(F.col("p50"), F.lit(MICROS_PER_HOUR)).alias("median_answer_hours"),
        half_up_ratio(F.col("p90"), F.lit(MICROS_PER_HOUR)).alias("p90_answer_hours"),
    )


def review_delay_after_delivery(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """For each delivered, reviewed order: days from delivery to its first review."""
    per_order = reviews.distinct().groupBy("order_id").agg(
        F.min("review_creation_date").alias("first_review_at"),
        F.count(F.lit(1)).alias("reviews"),
    )
    delivered = orders.filter(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id", F.col("order_delivered_customer_date").alias("delivered_at")
    )
    return delivered.join(per_order, "order_id").select(
        "order_id",
        "delivered_at",
        "first_review_at",
        day_span(F.col("delivered_at"), F.col("first_review_at")).alias("days_after_delivery"),
        "reviews",
    )


def review_comment_terms(reviews: DataFrame, top: int = 20, min_length: int = 2) -> DataFrame:
    """The most frequent terms of review messages per star score.

    Messages are NFKC-normalised and lower-cased, split at everything that is not a letter or
    digit; a term counts once per review row. Distinct rows are first reduced to one row per
    score and message with the number of rows carrying it, so each distinct text is normalised
    once. Counts are combined map-side and the top-k filter keeps at most ``top`` rows per score
    on each task before the final ranking.
    """
    messages = (
        reviews.distinct()
        .filter(F.col("review_comment_message").isNotNull())
        .groupBy("review_score", "review_comment_message")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("review_score", "rows", nfkc_lower(F.col("review_comment_message")).alias("text"))
    )
    counted = (
        messages.select(
            "review_score", "rows", F.explode(terms(F.col("text"), min_length)).alias("term")
        )
        .groupBy("review_score", "term")
        .agg(F.sum("rows").alias("reviews"))
    )
    ranked = top_k_per_group(counted, ["review_score"], [F.desc("reviews"), F.asc("term")], top)
    return ranked.select("review_score", F.col("rank").cast("int"), "term", "reviews")


# ---------------------------------------------------------------- geography


def distance_band_delivery(
    geolocation: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    band_km: int = 250,
    box: Box = Box(),
) -> DataFrame:
    """Delivery time and late share by seller-to-customer great-circle distance band."""
    centroids = zip_centroids(geolocation, box).select("zip_code_prefix", "lat", "lng")
    seller_at = sellers.join(
        centroids, sellers["seller_zip_code_prefix"] == centroids["zip_code_prefix"]
    ).select("seller_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    customer_at = customers.join(
        centroids, customers["customer_zip_code_prefix"] == centroids["zip_code_prefix"]
    ).select("customer_id", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    delivered = _delivered(orders).select(
        "order_id",
        "customer_id",
        day_span(
            F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
        ).alias("days"),
        day_span(
            F.col("order_estimated_delivery_date"), F.col("order_delivered_customer_date")
        ).alias("delay"),
    ).join(customer_at, "customer_id")
    distance = great_circle_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
    rows = (
        items.select("order_id", "seller_id")
        .join(seller_at, "seller_id")
        .join(delivered, "order_id")
        .withColumn("band_km", (F.floor(distance / band_km) * band_km).cast("int"))
    )
    per_band = rows.groupBy("band_km", "order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("days").alias("days"),
        F.count("days").alias("timed"),
        count_true(F.col("delay") > 0).alias("late"),
        F.count("delay").alias("with_delay"),
    ).groupBy("band_km").agg(
        F.sum("items").alias("items"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("days").alias("days"),
        F.sum("timed").alias("timed"),
        F.sum("late").alias("late"),
        F.sum("with_delay").alias("with_delay"),
    )
    return per_band.select(
        "band_km",
        "items",
        "orders",
        half_up_mean(F.col("days"), F.col("timed")).alias("avg_delivery_days"),
        percentage(F.col("late"), F.col("with_delay")).alias("late_percentage"),
    )


def city_name_standardization(
    customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """One canonical city name per zip prefix for every spelling seen in the three sources.

    Spellings are grouped by a folded key (accents removed, lower case, single spaces). Per
    prefix the key seen most often wins, ties to the smallest; its canonical name is that key's
    most frequent stored spelling, ties to the smallest. Returns one row per prefix and stored
    spelling, with how often it occurs and the canonical name it maps to.
    """
    spellings = (
        customers.select(
            F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
            F.col("customer_city").alias("city"),
        )
        .unionByName(
            sellers.select(
                F.col("seller_zip_code_prefix").alias("zip_code_prefix"),
                F.col("seller_city").alias("city"),
            )
        )
        .unionByName(
            geolocation.select(
                F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
                F.col("geolocation_city").alias("city"),
            )
        )
        .filter(F.col("zip_code_prefix").isNotNull() & F.col("city").isNotNull())
        .groupBy("zip_code_prefix", "city")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .withColumn("city_key", folded_name(F.col("city")))
    )
    keys = spellings.groupBy("zip_code_prefix", "city_key").agg(
        F.sum("occurrences").alias("key_occurrences"),
        F.min(F.struct(-F.col("occurrences"), F.col("city"))).getField("city").alias("key_name"),
    )
    best = keys.groupBy("zip_code_prefix").agg(
        F.min(F.struct(-F.col("key_occurrences"), F.col("city_key"), F.col("key_name")))
        .getField("key_name")
        .alias("canonical_city"),
        F.count(F.lit(1)).alias("spelling_groups"),
    )
    return spellings.join(best, "zip_code_prefix").select(
        "zip_code_prefix", "city", "city_key", "occurrences", "canonical_city", "spelling_groups"
    )


# ---------------------------------------------------------------- the same queries in plain SQL


def _month_of(column: str) -> str:
    return f"strftime(timezone('UTC', {column}), '%Y-%m')"


def _month_index_sql(column: str) -> str:
    return f"(year({column}) * 12 + month({column}) - 1)"


def _month_label_sql(index: str) -> str:
    return f"printf('%04d-%02d', {index} // 12, {index} % 12 + 1)"


# Paid order value per month by region and state, with subtotals.
REVENUE_ROLLUP_REGION_STATE_MONTH_SQL = with_silver(
    """,
base AS (
    SELECT strftime(s.purchased_at, '%Y-%m') AS m, s.customer_region AS r, s.customer_state AS st,
           s.order_id, e.total_order_value AS v
    FROM sequenced s JOIN enriched e USING (order_id)
)
SELECT m AS order_month, 'state' AS level, r AS customer_region, st AS customer_state,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(v) AS DECIMAL(28,2)) AS revenue
FROM base GROUP BY m, r, st
UNION ALL
SELECT m, 'region', r, NULL, CAST(count(DISTINCT order_id) AS BIGINT), CAST(sum(v) AS DECIMAL(28,2))
FROM base GROUP BY m, r
UNION ALL
SELECT m, 'month', NULL, NULL, CAST(count(DISTINCT order_id) AS BIGINT), CAST(sum(v) AS DECIMAL(28,2))
FROM base GROUP BY m"""
)

# The ten highest-revenue sellers of each month over delivered orders.
TOP_SELLERS_PER_MONTH_SQL = f"""
WITH sm AS (
    SELECT {_month_of('o.order_purchase_timestamp')} AS order_month, i.seller_id,
           CAST(sum(i.price) AS DECIMAL(28,2)) AS revenue
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'delivered' GROUP BY 1, 2
)
SELECT order_month, CAST(rank AS INTEGER) AS rank, seller_id, revenue FROM (
    SELECT *, row_number() OVER (PARTITION BY order_month ORDER BY revenue DESC, seller_id) AS rank
    FROM sm) WHERE rank <= 10"""


# Payments, orders, value and share per month and payment type.
PAYMENT_TYPE_MIX_SQL = f"""
WITH pm AS (
    SELECT {_month_of('o.order_purchase_timestamp')} AS order_month, p.payment_type,
           CAST(count(*) AS BIGINT) AS payments, CAST(count(DISTINCT p.order_id) AS BIGINT) AS orders,
           CAST(sum(p.payment_value) AS DECIMAL(28,2)) AS value,
           sum(p.payment_installments) AS inst, count(p.payment_installments) AS inst_n
    FROM order_payments p JOIN shop_orders o USING (order_id) GROUP BY 1, 2
)
SELECT order_month, payment_type, payments, orders, value,
       {half_up_sql(cents_sql('value'), cents_sql('sum(value) OVER (PARTITION BY order_month)'), factor=100)}
           AS value_share_percentage,
       {half_up_sql('inst', 'inst_n')} AS avg_installments
FROM pm"""

# Days and whole hours since each person's previous order.
CUSTOMER_ORDER_GAPS_SQL = with_silver(
    """
SELECT c.customer_unique_id, c.order_id, c.customer_order_sequence, p.order_id AS previous_order_id,
       CAST(date_diff('day', CAST(p.purchased_at AS DATE), CAST(c.purchased_at AS DATE)) AS INTEGER)
           AS days_since_previous,
       CAST((epoch_us(c.purchased_at) - epoch_us(p.purchased_at)) // 3600000000 AS BIGINT)
           AS hours_since_previous
FROM sequenced c JOIN sequenced p
  ON c.customer_unique_id = p.customer_unique_id
 AND c.customer_order_sequence = p.customer_order_sequence + 1"""
)

# First-purchase cohorts and their active members per later month.
PURCHASE_COHORT_RETENTION_SQL = with_silver(
    f""",
pm AS (SELECT DISTINCT customer_unique_id, {_month_index_sql('purchased_at')} AS mi FROM sequenced),
co AS (
    SELECT customer_unique_id, {_month_index_sql('purchased_at')} AS ci
    FROM sequenced WHERE customer_order_sequence = 1
),
sz AS (SELECT ci, count(*) AS n FROM co GROUP BY ci)
SELECT {_month_label_sql('co.ci')} AS cohort_month, CAST(pm.mi - co.ci AS INTEGER) AS month_offset,
       CAST(sz.n AS BIGINT) AS cohort_size, CAST(count(*) AS BIGINT) AS active_customers,
       {half_up_sql('count(*)', 'sz.n', factor=100)} AS retention_percentage
FROM pm JOIN co USING (customer_unique_id) JOIN sz USING (ci)
GROUP BY co.ci, pm.mi - co.ci, sz.n"""
)

# Recency, frequency and money tiles per person over delivered orders.
CUSTOMER_RFM_SCORES_SQL = with_silver(
    """,
check_time AS (SELECT max(timezone('UTC', order_purchase_timestamp)) AS t FROM shop_orders),
pp AS (
    SELECT s.customer_unique_id, max(s.purchased_at) AS last, count(*) AS f,
           CAST(coalesce(sum(e.total_order_value), 0) AS DECIMAL(28,2)) AS m
    FROM sequenced s JOIN enriched e USING (order_id)
    WHERE e.order_status = 'delivered' GROUP BY s.customer_unique_id
),
r AS (
    SELECT customer_unique_id,
           CAST(date_diff('day', CAST(last AS DATE), CAST((SELECT t FROM check_time) AS DATE)) AS INTEGER)
               AS recency_days,
           CAST(f AS BIGINT) AS frequency, m AS monetary
    FROM pp
)
SELECT customer_unique_id, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_unique_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customer_unique_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, customer_unique_id) AS INTEGER) AS m_score
FROM r"""
)

# Orders, purchase span and paid value per person.
CUSTOMER_LIFETIME_VALUE_SQL = with_silver(
    f"""
SELECT s.customer_unique_id, CAST(count(*) AS BIGINT) AS orders,
       min(s.purchased_at) AS first_purchase_at, max(s.purchased_at) AS last_purchase_at,
       CAST(sum(e.total_order_value) AS DECIMAL(28,2)) AS total_value,
       {half_up_sql(cents_sql('sum(e.total_order_value)'), 'count(e.total_order_value) * 100')}
           AS avg_order_value,
       CAST(date_diff('day', CAST(min(s.purchased_at) AS DATE), CAST(max(s.purchased_at) AS DATE))
            AS INTEGER) AS active_days,
       CAST(count(DISTINCT s.customer_state) AS BIGINT) AS states
FROM sequenced s JOIN enriched e USING (order_id)
GROUP BY s.customer_unique_id"""
)

_LATE_US = (
    "epoch_us(timezone('UTC', o.order_delivered_carrier_date)) - "
    "epoch_us(timezone('UTC', i.shipping_limit_date))"
)

# Items handed to the carrier after the shipping limit, per seller.
SELLER_SHIPPING_SLA_SQL = f"""
WITH x AS (
    SELECT i.seller_id, CAST(count(*) AS BIGINT) AS shipped_items,
           CAST(count(CASE WHEN o.order_delivered_carrier_date > i.shipping_limit_date THEN 1 END)
                AS BIGINT) AS late_items,
           sum(CASE WHEN o.order_delivered_carrier_date > i.shipping_limit_date THEN {_LATE_US} END)
               AS late_us
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_delivered_carrier_date IS NOT NULL GROUP BY i.seller_id
)
SELECT seller_id, shipped_items, late_items,
       {half_up_sql('late_items', 'shipped_items', factor=100)} AS late_percentage,
       {half_up_sql('late_us', 'late_items * 3600000000')} AS avg_late_hours
FROM x"""

_DAYS = days_sql("o.order_purchase_timestamp", "o.order_delivered_customer_date")

# Items, freight and delivery days per seller-state to customer-state lane.
SHIPPING_LANE_METRICS_SQL = f"""
SELECT s.seller_state, c.customer_state, CAST(count(*) AS BIGINT) AS items,
       {half_up_sql(cents_sql('sum(i.freight_value)'), 'count(i.freight_value) * 100')} AS avg_freight,
       {half_up_sql(cents_sql('sum(i.freight_value)'), cents_sql('sum(i.price)'), factor=100)}
           AS freight_ratio_percentage,
       {half_up_sql(f"sum(CASE WHEN o.order_status = 'delivered' THEN {_DAYS} END)",
                    f"count(CASE WHEN o.order_status = 'delivered' THEN {_DAYS} END)")}
           AS avg_delivery_days
FROM order_items i JOIN sellers s USING (seller_id) JOIN shop_orders o USING (order_id)
JOIN customers c ON o.customer_id = c.customer_id
GROUP BY s.seller_state, c.customer_state"""

# Orders per purchase month and status.
ORDER_STATUS_BY_MONTH_SQL = (
    f"SELECT {_month_of('order_purchase_timestamp')} AS order_month, "
    + ", ".join(
        f"CAST(count(CASE WHEN order_status = '{s}' THEN 1 END) AS BIGINT) AS {s}"
        for s in ORDER_STATUSES
    )
    + ", CAST(count(CASE WHEN order_status IS NULL OR order_status NOT IN ("
    + ", ".join(f"'{s}'" for s in ORDER_STATUSES)
    + ")THEN 1 END) AS BIGINT) AS other, CAST(count(*) AS BIGINT) AS total "
    + "FROM shop_orders GROUP BY 1"
)

# Daily orders and revenue with a trailing 30-day revenue, every day present.
ROLLING_30D_REVENUE_SQL = with_silver(
    """,
d AS (
    SELECT CAST(purchased_at AS DATE) AS day, count(*) AS orders, sum(total_order_value) AS revenue
    FROM enriched GROUP BY 1
),
cal AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d
),
filled AS (
    SELECT cal.day, CAST(coalesce(d.orders, 0) AS BIGINT) AS orders,
           CAST(coalesce(d.revenue, 0) AS DECIMAL(28,2)) AS revenue
    FROM cal LEFT JOIN d USING (day)
)
SELECT day, orders, revenue,
       CAST(sum(revenue) OVER (ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
            AS DECIMAL(28,2)) AS trailing_30d_revenue
FROM filled"""
)

# Reviews, answered reviews and answer-hour percentiles per review month.
REVIEW_ANSWER_TIMES_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM order_reviews),
x AS (
    SELECT {_month_of('review_creation_date')} AS review_month, review_answer_timestamp AS a,
           epoch_us(timezone('UTC', review_answer_timestamp))
               - epoch_us(timezone('UTC', review_creation_date)) AS us
    FROM r
),
y AS (
    SELECT review_month, us, row_number() OVER (PARTITION BY review_month ORDER BY us) AS rn,
           count(*) OVER (PARTITION BY review_month) AS n
    FROM x WHERE us IS NOT NULL
),
p AS (
    SELECT review_month,
           max(CASE WHEN rn = (n * 1 + 1) // 2 THEN us END) AS p50,
           max(CASE WHEN rn = (n * 9 + 9) // 10 THEN us END) AS p90
    FROM y GROUP BY review_month
),
c AS (
    SELECT review_month, CAST(count(*) AS BIGINT) AS reviews, CAST(count(a) AS BIGINT) AS answered
    FROM x GROUP BY review_month
)
SELECT c.review_month, c.reviews, c.answered,
       {half_up_sql('p.p50', '3600000000')} AS median_answer_hours,
       {half_up_sql('p.p90', '3600000000')} AS p90_answer_hours
FROM c LEFT JOIN p USING (review_month)"""

# Days from delivery to the first review of each delivered, reviewed order.
REVIEW_DELAY_AFTER_DELIVERY_SQL = f"""
WITH r AS (
    SELECT order_id, min(review_creation_date) AS f, count(*) AS n
    FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY order_id
)
SELECT o.order_id, timezone('UTC', o.order_delivered_customer_date) AS delivered_at,
       timezone('UTC', r.f) AS first_review_at,
       {days_sql('o.order_delivered_customer_date', 'r.f')} AS days_after_delivery,
       CAST(r.n AS BIGINT) AS reviews
FROM shop_orders o JOIN r USING (order_id)
WHERE o.order_delivered_customer_date IS NOT NULL"""


_IN_BOX = (
    "geolocation_lat BETWEEN -35 AND 6 AND geolocation_lng BETWEEN -75 AND -30"
)

# One representative point per zip prefix.
ZIP_CENTROIDS_SQL = f"""
WITH g AS (SELECT DISTINCT * FROM geolocation WHERE {_IN_BOX}),
pts AS (
    SELECT geolocation_zip_code_prefix AS z, count(*) AS points,
           avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
    FROM (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng FROM g)
    GROUP BY 1
),
ct AS (SELECT geolocation_zip_code_prefix AS z, count(DISTINCT geolocation_city) AS cities FROM g GROUP BY 1),
st AS (
    SELECT z, s FROM (
        SELECT geolocation_zip_code_prefix AS z, geolocation_state AS s,
               row_number() OVER (PARTITION BY geolocation_zip_code_prefix
                                  ORDER BY count(*) DESC, geolocation_state) AS rn
        FROM g GROUP BY 1, 2) WHERE rn = 1
)
SELECT z AS zip_code_prefix, CAST(points AS BIGINT) AS points, lat, lng,
       CAST(cities AS BIGINT) AS cities, s AS state
FROM pts JOIN ct USING (z) JOIN st USING (z)"""

SQL_STATEMENTS = {
    "revenue_rollup_region_state_month": REVENUE_ROLLUP_REGION_STATE_MONTH_SQL,
    "top_sellers_per_month": TOP_SELLERS_PER_MONTH_SQL,
    "payment_type_mix": PAYMENT_TYPE_MIX_SQL,
    "customer_order_gaps": CUSTOMER_ORDER_GAPS_SQL,
    "purchase_cohort_retention": PURCHASE_COHORT_RETENTION_SQL,
    "customer_rfm_scores": CUSTOMER_RFM_SCORES_SQL,
    "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE_SQL,
    "seller_shipping_sla": SELLER_SHIPPING_SLA_SQL,
    "shipping_lane_metrics": SHIPPING_LANE_METRICS_SQL,
    "order_status_by_month": ORDER_STATUS_BY_MONTH_SQL,
    "rolling_30d_revenue": ROLLING_30D_REVENUE_SQL,
    "review_answer_times": REVIEW_ANSWER_TIMES_SQL,
    "review_delay_after_delivery": REVIEW_DELAY_AFTER_DELIVERY_SQL,
    "zip_centroids": ZIP_CENTROIDS_SQL,
}

# A canonical city name per zip prefix for every stored spelling.
CITY_NAME_STANDARDIZATION_SQL = """
WITH raw AS (
    SELECT customer_zip_code_prefix AS z, customer_city AS city FROM customers
    UNION ALL SELECT seller_zip_code_prefix, seller_city FROM sellers
    UNION ALL SELECT geolocation_zip_code_prefix, geolocation_city FROM geolocation
),
spellings AS (
    SELECT z, city, count(*) AS occurrences,
           regexp_replace(trim(strip_accents(lower(city))), '\\s+', ' ', 'g') AS city_key
    FROM raw WHERE z IS NOT NULL AND city IS NOT NULL GROUP BY z, city
),
keys AS (
    SELECT z, city_key, sum(occurrences) AS key_occurrences
    FROM spellings GROUP BY z, city_key
),
key_names AS (
    SELECT z, city_key, city AS key_name FROM (
        SELECT z, city_key, city,
               row_number() OVER (PARTITION BY z, city_key ORDER BY occurrences DESC, city) AS rn
        FROM spellings) WHERE rn = 1
),
best AS (
    SELECT z, canonical_city, spelling_groups FROM (
        SELECT k.z, n.key_name AS canonical_city, count(*) OVER (PARTITION BY k.z) AS spelling_groups,
               row_number() OVER (PARTITION BY k.z ORDER BY k.key_occurrences DESC, k.city_key) AS rn
        FROM keys k JOIN key_names n USING (z, city_key)) WHERE rn = 1
)
SELECT s.z AS zip_code_prefix, s.city, s.city_key, CAST(s.occurrences AS BIGINT) AS occurrences,
       b.canonical_city, CAST(b.spelling_groups AS BIGINT) AS spelling_groups
FROM spellings s JOIN best b USING (z)"""
SQL_STATEMENTS["city_name_standardization"] = CITY_NAME_STANDARDIZATION_SQL
