"""Runnable jobs: each takes a Spark session and the folder of raw sources and returns a DataFrame.

These are the entry points a scheduler calls. A job reads the sources it needs, builds its plan
from the library's DataFrame functions and, where the job stores a table, writes it under a fresh
folder of the shared workspace and returns the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.learning import complaints, models
from marketlake.operators import checks, geo
from marketlake.plans import (
    addresses,
    analytics,
    business,
    customers,
    documents,
    estimates,
    experience,
    forecasts,
    fulfilment,
    operations,
    payments,
    privacy,
    promises,
    quality,
    recommendations,
    refresh,
    retention,
    sellers,
    silver,
    supply,
    warehouse,
)
from marketlake.plans.layers import Layers
from marketlake.sources import bronze as bronze_layer
from marketlake.sources.catalog import CatalogStore, SourceCatalog, register_sources
from marketlake.sources.schemas import BRONZE_TABLES
from marketlake.sources.store import lasting_folder
from marketlake.streaming import jobs as streams


def _sorted_gold(stored: DataFrame, columns: list[str], *order) -> DataFrame:
    return stored.orderBy(*order).select(*columns)


# ---------------------------------------------------------------- seed and bronze


def seed_state_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the state lookup, all text, and replace the stored lookup table."""
    layers = Layers(spark, source_dir)
    return bronze_layer.store_seed(spark, layers.sources.path("state_regions"), layers.store("seed"))


def _bronze(spark: SparkSession, source_dir: str, source: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return bronze_layer.store_bronze(layers.sources, layers.store("bronze"), source)


def bronze_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders copied unchanged into bronze."""
    return _bronze(spark, source_dir, "shop_orders")


def bronze_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customers copied unchanged into bronze."""
    return _bronze(spark, source_dir, "customers")


def bronze_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order items copied unchanged into bronze."""
    return _bronze(spark, source_dir, "order_items")


def bronze_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw payments copied unchanged into bronze, repeated rows included."""
    return _bronze(spark, source_dir, "order_payments")


def bronze_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw reviews copied unchanged into bronze, texts byte for byte."""
    return _bronze(spark, source_dir, "order_reviews")


def bronze_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw products copied unchanged into bronze."""
    return _bronze(spark, source_dir, "products")


def bronze_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sellers copied unchanged into bronze."""
    return _bronze(spark, source_dir, "sellers")


def bronze_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw geolocation points copied unchanged into bronze, repeats included."""
    return _bronze(spark, source_dir, "geolocation")


def bronze_category_translation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category translations copied unchanged into bronze."""
    return _bronze(spark, source_dir, "category_translation")


# ---------------------------------------------------------------- silver


def payments_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order id in the payments source: total paid, highest installments, payment rows."""
    layers = Layers(spark, source_dir)
    return silver.payments_per_order(layers.sources.order_payments)


def silver_orders_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the enriched orders table."""
    layers = Layers(spark, source_dir)
    return layers.store("silver").write(layers.enriched, "silver", "silver_orders_enriched")


def silver_order_items_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the order items with seller state and English category."""
    layers = Layers(spark, source_dir)
    return layers.store("silver").write(layers.details, "silver", "silver_order_items_details")


def silver_reviews_aggregated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the per-order review scores."""
    layers = Layers(spark, source_dir)
    return layers.store("silver").write(layers.ratings, "silver", "silver_reviews_aggregated")


def silver_customer_orders_sequenced(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the orders numbered per person."""
    layers = Layers(spark, source_dir)
    return layers.store("silver").write(
        layers.sequenced, "silver", "silver_customer_orders_sequenced"
    )


# ---------------------------------------------------------------- gold marts


def gold_business_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the monthly business overview, by month."""
    layers = Layers(spark, source_dir)
    stored = layers.store("gold").write(layers.gold_business_overview(), "gold", "gold_business_overview")
    return _sorted_gold(stored, business.OVERVIEW_COLUMNS, "order_month")


def gold_customer_behaviour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the state mart, highest revenue first."""
    layers = Layers(spark, source_dir)
    mart = layers.gold_customer_behaviour()
    stored = layers.store("gold").write(mart, "gold", "gold_customer_behaviour")
    return _sorted_gold(
        stored, mart.columns, F.desc_nulls_last("state_total_revenue"), "customer_state"
    )


def gold_operations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the region mart, slowest region first."""
    layers = Layers(spark, source_dir)
    mart = layers.gold_operations()
    stored = layers.store("gold").write(mart, "gold", "gold_operations")
    return _sorted_gold(
        stored, mart.columns, F.desc_nulls_last("region_avg_delivery_time_days"), "customer_region"
    )


def gold_sellers_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the seller mart, highest revenue first."""
    layers = Layers(spark, source_dir)
    stored = layers.store("gold").write(
        layers.gold_sellers_performance(), "gold", "gold_sellers_performance"
    )
    return _sorted_gold(
        stored, sellers.SELLER_COLUMNS, F.desc_nulls_last("total_seller_revenue"), "seller_id"
    )


def gold_customer_experience(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the category mart, best-rated category first."""
    layers = Layers(spark, source_dir)
    mart = layers.gold_customer_experience()
    stored = layers.store("gold").write(mart, "gold", "gold_customer_experience")
    return _sorted_gold(
        stored,
        mart.columns,
        F.desc_nulls_last("avg_category_review_score"),
        "product_category_english",
    )


# ---------------------------------------------------------------- parts of the marts


def business_overview_count_order_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly overview with each order's value counted once."""
    return Layers(spark, source_dir).gold_business_overview(count_order_once=True)


def seller_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item revenue per purchase month and seller over delivered orders."""
    layers = Layers(spark, source_dir)
    return business.seller_monthly_revenue(layers.details, layers.enriched).select(
        F.col("month").alias("order_month"), "seller_id", "seller_monthly_revenue", "item_rows"
    )


def repeat_buyers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """People, repeat buyers and repeat rate per state."""
    return customers.repeat_buyers_by_state(Layers(spark, source_dir).sequenced)


def platform_repeat_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Platform-wide share of people with more than one order."""
    return customers.platform_repeat_rate(Layers(spark, source_dir).sequenced)


def slow_delivery_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """States whose delivered orders average more than 20 days."""
    layers = Layers(spark, source_dir)
    return operations.slow_delivery_states(layers.located, layers.enriched)


def category_delivery_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item-weighted mean delivery days per category."""
    layers = Layers(spark, source_dir)
    return operations.category_delivery_days(layers.details, layers.enriched)


def region_category_delivery_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean delivery days per region and category: the data behind the regional heatmap."""
    layers = Layers(spark, source_dir)
    return operations.region_category_delivery_days(
        layers.located, layers.enriched, layers.details
    )


def region_on_time_late_is_false(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regional on-time rates with late deliveries counted as not on time."""
    layers = Layers(spark, source_dir)
    return operations.region_delivery_performance(
        layers.located, layers.enriched, late_is_false=True
    )


def slow_states_with_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Slow states per region, with a fixed label where a region has none."""
    layers = Layers(spark, source_dir)
    regions = operations.region_delivery_performance(layers.located, layers.enriched)
    slow = operations.slow_delivery_states(layers.located, layers.enriched)
    return operations.slow_states_by_region(regions, slow, operations.NO_DELAYS_LABEL)


def seller_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and review-score quartile of every seller."""
    layers = Layers(spark, source_dir)
    metrics = sellers.seller_metrics(layers.details, layers.enriched, layers.ratings)
    return sellers.seller_quartiles(metrics).select(
        "seller_id",
        "total_seller_revenue",
        "seller_average_review_score",
        "revenue_quartile",
        "review_quartile",
    )


def seller_risk_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller count and revenue on each side of the risk flag."""
    return sellers.seller_risk_summary(Layers(spark, source_dir).gold_sellers_performance())


def seller_on_time_late_is_false(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller on-time rates and unreliable flags with late deliveries counted as not on time."""
    layers = Layers(spark, source_dir)
    metrics = sellers.seller_metrics(
        layers.details, layers.enriched, layers.ratings, late_is_false=True
    )
    rate = F.col("seller_on_time_delivery_rate_percentage")
    return metrics.select(
        "seller_id",
        "seller_state",
        "seller_on_time_delivery_rate_percentage",
        F.coalesce(rate < 80, F.lit(False)).alias("is_unreliable_shipper"),
    )


def delay_by_category_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item-weighted mean delay per category and star bucket."""
    layers = Layers(spark, source_dir)
    return experience.delay_by_category_rating(layers.details, layers.ratings, layers.enriched)


def check_revenue_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months of the business overview with negative revenue."""
    return business.check_revenue_non_negative(Layers(spark, source_dir).gold_business_overview())


def check_on_time_rate_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers whose on-time rate lies outside 0 to 100."""
    return sellers.check_on_time_rate_range(Layers(spark, source_dir).gold_sellers_performance())



# ---------------------------------------------------------------- checks and audits


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers whose state is NULL."""
    return checks.check_not_null(Layers(spark, source_dir).sources.sellers, "seller_state")


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review ids found in more than one review row."""
    return checks.check_unique(Layers(spark, source_dir).sources.order_reviews, "review_id")


def check_relationship(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers whose state is not a state code of the lookup."""
    layers = Layers(spark, source_dir)
    return checks.check_relationship(
        layers.sources.sellers, "seller_state", layers.regions, "state_code"
    )


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the four checked marts, then run the thirteen declared checks on the stored marts."""
    layers = Layers(spark, source_dir)
    store = layers.store("quality")
    marts = {
        "gold_business_overview": layers.gold_business_overview(),
        "gold_operations": layers.gold_operations(),
        "gold_sellers_performance": layers.gold_sellers_performance(),
        "gold_customer_experience": layers.gold_customer_experience(),
    }
    return quality.quality_report(store.write_all(marts, "gold"), layers.regions)


def source_referential_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan rows and values of every link between raw sources."""
    return quality.source_referential_integrity(Layers(spark, source_dir).sources)


def source_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total, distinct and exactly repeated rows of every raw source."""
    return quality.source_duplicate_rows(Layers(spark, source_dir).sources)


def order_status_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per status whose timestamps contradict it."""
    return quality.order_status_consistency(Layers(spark, source_dir).sources.shop_orders)


def order_value_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose payments differ from their items' price plus freight."""
    s = Layers(spark, source_dir).sources
    return quality.order_value_reconciliation(s.shop_orders, s.order_items, s.order_payments)


def raw_orders_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split raw orders into a validated table and a quarantine table with reasons.

    Both come from one scan and one write, partitioned by outcome; returns the quarantined rows.
    """
    layers = Layers(spark, source_dir)
    s = layers.sources
    _, quarantined = quality.split_validated_orders(
        s.shop_orders, s.customers, layers.store("validation")
    )
    return quarantined.select("order_id", "order_status", "reasons")


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest timestamp per timed source, fresh within 24 hours of the latest purchase."""
    s = Layers(spark, source_dir).sources
    as_of = s.shop_orders.agg(F.max("order_purchase_timestamp")).scalar()
    return quality.source_freshness(s, as_of, 24)


def payments_deduplicated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments with exact repeated rows removed."""
    return quality.payments_deduplicated(Layers(spark, source_dir).sources.order_payments)


def category_translation_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category names used by products that have no English translation."""
    s = Layers(spark, source_dir).sources
    return quality.category_translation_coverage(s.products, s.category_translation, s.order_items)


def shared_review_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review ids attached to more than one order."""
    return quality.shared_review_ids(Layers(spark, source_dir).sources.order_reviews)


# ---------------------------------------------------------------- analyses


def revenue_rollup_region_state_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid order value per month by region and state with subtotals."""
    layers = Layers(spark, source_dir)
    return analytics.revenue_rollup_region_state_month(layers.located, layers.enriched)


def top_sellers_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest-revenue sellers of each month."""
    s = Layers(spark, source_dir).sources
    return analytics.top_sellers_per_month(s.order_items, s.shop_orders, 10)


def category_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item revenue, orders and share of the month per category."""
    layers = Layers(spark, source_dir)
    return analytics.category_monthly_revenue(layers.details, layers.sources.shop_orders)


def payment_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, orders, value and share per month and payment type."""
    s = Layers(spark, source_dir).sources
    return analytics.payment_type_mix(s.order_payments, s.shop_orders)


def customer_order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days and hours between each person's consecutive orders."""
    return analytics.customer_order_gaps(Layers(spark, source_dir).sequenced)


def purchase_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly first-purchase cohorts and their buyers in later months."""
    return analytics.purchase_cohort_retention(Layers(spark, source_dir).sequenced)


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and money tiles per person, as of the latest purchase."""
    layers = Layers(spark, source_dir)
    as_of = layers.sources.shop_orders.agg(F.max("order_purchase_timestamp")).scalar()
    return analytics.customer_rfm_scores(layers.located, layers.enriched, as_of)


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, purchase span and paid value per person."""
    layers = Layers(spark, source_dir)
    return analytics.customer_lifetime_value(layers.located, layers.enriched)


def seller_shipping_sla(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items handed to the carrier after the shipping limit, per seller."""
    s = Layers(spark, source_dir).sources
    return analytics.seller_shipping_sla(s.order_items, s.shop_orders)


def shipping_lane_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items, freight and delivery days per seller-state to customer-state lane."""
    s = Layers(spark, source_dir).sources
    return analytics.shipping_lane_metrics(s.order_items, s.sellers, s.shop_orders, s.customers)


def order_status_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per purchase month and status."""
    return analytics.order_status_by_month(Layers(spark, source_dir).sources.shop_orders)


def seller_rolling_review_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly and trailing three-month review score per seller."""
    layers = Layers(spark, source_dir)
    s = layers.sources
    return analytics.seller_rolling_review_score(s.order_items, s.shop_orders, layers.ratings)


def rolling_30d_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily orders and revenue with a trailing 30-day revenue."""
    return analytics.rolling_30d_revenue(Layers(spark, source_dir).enriched)


def review_answer_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews, answered share and answer-time percentiles per review month."""
    return analytics.review_answer_times(Layers(spark, source_dir).sources.order_reviews)


def review_comment_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty most frequent message terms per star score."""
    return analytics.review_comment_terms(Layers(spark, source_dir).sources.order_reviews)


def review_delay_after_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from delivery to the first review of each reviewed, delivered order."""
    s = Layers(spark, source_dir).sources
    return analytics.review_delay_after_delivery(s.shop_orders, s.order_reviews)


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best-selling products of each category."""
    return analytics.top_products_per_category(Layers(spark, source_dir).details, 5)


def category_pair_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many orders hold each pair of categories."""
    return analytics.category_pair_baskets(Layers(spark, source_dir).details)


def zip_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """One representative point per zip prefix."""
    return geo.zip_centroids(Layers(spark, source_dir).sources.geolocation)


def distance_band_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery days and late share by seller-to-customer distance band."""
    s = Layers(spark, source_dir).sources
    return analytics.distance_band_delivery(
        s.geolocation, s.order_items, s.sellers, s.customers, s.shop_orders
    )


def city_name_standardization(spark: SparkSession, source_dir: str) -> DataFrame:
    """A canonical city name per zip prefix for every spelling seen."""
    s = Layers(spark, source_dir).sources
    return analytics.city_name_standardization(s.customers, s.sellers, s.geolocation)


def delivery_hub_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight delivery hubs at the centres of delivered-order demand."""
    s = Layers(spark, source_dir).sources
    return estimates.delivery_hubs(s.geolocation, s.customers, s.shop_orders)


def approx_distinct_buyers_by_state_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per state and month."""
    s = Layers(spark, source_dir).sources
    return estimates.approx_distinct_buyers_by_state_month(s.shop_orders, s.customers)


def approx_seller_revenue_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate percentiles of seller revenue."""
    s = Layers(spark, source_dir).sources
    return estimates.approx_seller_revenue_percentiles(s.order_items, s.shop_orders)


def approx_delivery_days_percentiles_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per region."""
    layers = Layers(spark, source_dir)
    return estimates.approx_delivery_days_percentiles_by_region(layers.located, layers.enriched)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products holding at least 0.1% of all item rows."""
    return estimates.approx_top_products(Layers(spark, source_dir).sources.order_items)


def stratified_order_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A seeded ten-percent sample of orders within each customer state."""
    s = Layers(spark, source_dir).sources
    return estimates.stratified_order_sample(s.shop_orders, s.customers, 0.1, 42)


def item_paid_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each item's share of what was paid for its order."""
    s = Layers(spark, source_dir).sources
    return payments.item_paid_value(s.order_items, s.order_payments)


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions of each person's address with their periods of validity."""
    s = Layers(spark, source_dir).sources
    return addresses.customer_address_history(s.customers, s.shop_orders)


def state_code_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """A valid state code for every customer and seller, with the way it was found."""
    layers = Layers(spark, source_dir)
    s = layers.sources
    return addresses.state_code_repair(s.customers, s.sellers, s.geolocation, layers.regions)


def delivery_promise_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The promise that 90% of past orders kept in each state, tested on later orders."""
    layers = Layers(spark, source_dir)
    return promises.delivery_promise_backtest(layers.located, layers.enriched)


def installment_cash_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Installments due and still outstanding per month and payment type."""
    s = Layers(spark, source_dir).sources
    return payments.installment_cash_schedule(s.shop_orders, s.order_payments)


def order_funnel_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from purchase to approval, carrier and delivery per purchase month."""
    return fulfilment.order_funnel_timing(Layers(spark, source_dir).sources.shop_orders)


def open_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders on their way and overdue per state and day."""
    layers = Layers(spark, source_dir)
    return fulfilment.open_order_backlog(layers.located, layers.enriched)


def seller_cohort_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers by month of first sale and how many of them sell again in later months."""
    s = Layers(spark, source_dir).sources
    return retention.seller_cohort_activity(s.order_items, s.shop_orders)


def return_curve_by_first_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of people who buy again within so many days of a late or timely first delivery."""
    layers = Layers(spark, source_dir)
    return retention.return_curve_by_first_delivery(layers.located, layers.enriched)


def category_review_sentiment_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean review score and share of low scores per category and purchase month."""
    layers = Layers(spark, source_dir)
    return experience.category_review_sentiment_trend(layers.details, layers.ratings, layers.enriched)


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five products to show beside each product of the catalogue."""
    s = Layers(spark, source_dir).sources
    categories = silver.product_category_translated(s.products, s.category_translation)
    return recommendations.product_recommendations(s.order_items, categories)


def nearest_seller_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far items of each category travel to each state, and how near its closest seller is."""
    layers = Layers(spark, source_dir)
    s = layers.sources
    return supply.nearest_seller_distance(layers.details, s.shop_orders, s.customers, s.sellers, s.geolocation)


def order_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One nested document per order with its customer, items, payments and reviews."""
    layers = Layers(spark, source_dir)
    s = layers.sources
    return documents.order_documents(layers.enriched, s.customers, layers.details, s.order_payments, s.order_reviews)


def expired_customer_anonymization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write customers, orders and reviews without what identifies people who last bought before 2022."""
    layers = Layers(spark, source_dir)
    s = layers.sources
    return privacy.anonymize_expired_customers(s.customers, s.shop_orders, s.order_reviews, layers.store("privacy"))


# ---------------------------------------------------------------- full and incremental builds


def warehouse_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all layers from named sources into named tables and describe every column."""
    layers = Layers(spark, source_dir)
    register_sources(spark, source_dir, list(BRONZE_TABLES))
    store = CatalogStore(spark, {"seed": "default"})
    return warehouse.describe_tables(store, refresh.build_layers(SourceCatalog(spark), layers.regions, store))


def audited_mart_release(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the five marts and release those that pass their checks to the schema ``released``."""
    layers = Layers(spark, source_dir)
    tables = {
        "silver_orders_enriched": layers.enriched,
        "silver_order_items_details": layers.details,
        "silver_reviews_aggregated": layers.ratings,
        "silver_customer_orders_sequenced": layers.sequenced,
    }
    with refresh.dealt_by_order(layers.store("release").write_all(tables, "silver")) as dealt:
        return warehouse.release_marts(refresh.build_gold(dealt), layers.regions, CatalogStore(spark))


def refresh_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the lookup, bronze, silver and gold in order; return each table's row count."""
    layers = Layers(spark, source_dir)
    return refresh.refresh_layers(layers.sources, layers.store("refresh"))


def incremental_orders_enriched_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the enriched orders table by upserting one purchase month at a time.

    Months are applied in a shuffled order and the first month is applied twice, showing that
    batch order does not matter and that re-applying a batch changes nothing.
    """
    layers = Layers(spark, source_dir)
    orders, payments = layers.sources.shop_orders, layers.sources.order_payments
    purchased = F.col("order_purchase_timestamp")
    months = sorted(r[0] for r in orders.select(F.date_format(purchased, "yyyy-MM")).distinct().collect())
    order = sorted(months, key=_batch_rank)
    store = layers.store("incremental")
    table = store.path("silver", "silver_orders_enriched")
    payments = refresh.payments_by_month(orders, payments, store.path("batches", "order_payments"))
    for m in order + order[:1]:
        start = F.to_timestamp(F.lit(f"{m}-01"))
        batch = orders.filter((purchased >= start) & (purchased < start + F.expr("INTERVAL 1 MONTH")))
        refresh.merge_orders_batch(spark, table, batch, payments.filter(F.col(refresh.MONTH_COLUMN) == m))
    return refresh.read_enriched_table(spark, table)


def _batch_rank(label: str) -> int:
    """A fixed pseudo-random rank of a month label, to apply batches out of calendar order."""
    return int.from_bytes(label.encode("utf-8"), "big") * 2654435761 % 1000003


# ---------------------------------------------------------------- streams


def _stream_workspace(spark: SparkSession, source_dir: str, name: str) -> streams.StreamWorkspace:
    """Progress and output of a stream over ``source_dir``; a later run reads only files that are new there."""
    return streams.StreamWorkspace(lasting_folder(spark, "streams", source_dir), name)


def stream_monthly_order_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders, delivered orders and paid value kept current from an order stream."""
    layers = Layers(spark, source_dir)
    return streams.stream_monthly_order_metrics(
        spark, source_dir, layers.sources.order_payments, _stream_workspace(spark, source_dir, "monthly")
    )


def stream_seller_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items, revenue and freight per seller and shipping-limit day from an item stream."""
    layers = Layers(spark, source_dir)
    return streams.stream_seller_daily_revenue(
        spark, source_dir, _stream_workspace(spark, source_dir, "seller_daily")
    )


def stream_late_delivery_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One alert per late delivered order, appended exactly once."""
    layers = Layers(spark, source_dir)
    return streams.stream_late_delivery_alerts(spark, source_dir, _stream_workspace(spark, source_dir, "alerts"))


def stream_review_daily_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily review volume and scores from a review stream, repeats counted once."""
    layers = Layers(spark, source_dir)
    return streams.stream_review_daily_scores(
        spark, source_dir, _stream_workspace(spark, source_dir, "review_daily")
    )


def stream_payments_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streamed payment rows landed exactly once, repeats dropped."""
    layers = Layers(spark, source_dir)
    return streams.stream_payments_dedup(spark, source_dir, _stream_workspace(spark, source_dir, "payments"))


# ---------------------------------------------------------------- predictions


def category_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected items per category in each month of the second half of 2023."""
    layers = Layers(spark, source_dir)
    return forecasts.category_demand_forecast(layers.details, layers.sources.shop_orders)


def review_complaint_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each later review message is a complaint."""
    return complaints.review_complaint_model(Layers(spark, source_dir).sources.order_reviews)


def _purchase_features(layers: Layers) -> DataFrame:
    s = layers.sources
    return models.purchase_features(
        s.shop_orders, s.order_items, s.customers, s.sellers, s.products, s.geolocation
    )


def late_delivery_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each later delivered order arrives after its estimated date."""
    layers = Layers(spark, source_dir)
    return models.late_delivery_model(_purchase_features(layers), layers.sources.shop_orders)


def delivery_days_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted delivery days of each later delivered order."""
    layers = Layers(spark, source_dir)
    return models.delivery_days_model(_purchase_features(layers), layers.sources.shop_orders)


def review_score_low_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each later rated order gets a mean review score of 2 or less."""
    layers = Layers(spark, source_dir)
    s = layers.sources
    return models.review_score_low_model(
        _purchase_features(layers), s.shop_orders, s.order_payments, s.order_reviews
    )
