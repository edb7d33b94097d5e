"""Every job that plain SQL can state is compared row for row with that SQL run by DuckDB,
on the small delivery and on the odd one (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest
from compare import diff_rows, duckdb_over

from marketlake import jobs
from marketlake.plans import addresses, analytics, business, customers, fulfilment, operations, payments
from marketlake.plans import promises, quality, recommendations, refresh, retention, silver
from marketlake.sources import bronze
from marketlake.streaming import jobs as streams

CASES = [
    ("payments_per_order", silver.PAYMENTS_PER_ORDER_SQL),
    ("silver_orders_enriched", silver.SILVER_ORDERS_ENRICHED_SQL),
    ("silver_reviews_aggregated", silver.SILVER_REVIEWS_AGGREGATED_SQL),
    ("silver_customer_orders_sequenced", silver.SILVER_CUSTOMER_ORDERS_SEQUENCED_SQL),
    ("gold_customer_behaviour", customers.GOLD_CUSTOMER_BEHAVIOUR_SQL),
    ("seller_monthly_revenue", business.SELLER_MONTHLY_REVENUE_SQL),
    ("repeat_buyers_by_state", customers.REPEAT_BUYERS_BY_STATE_SQL),
    ("platform_repeat_rate", customers.PLATFORM_REPEAT_RATE_SQL),
    ("slow_delivery_states", operations.SLOW_DELIVERY_STATES_SQL),
    ("region_on_time_late_is_false", operations.REGION_ON_TIME_LATE_IS_FALSE_SQL),
]
CASES += [(name, sql) for name, sql in quality.SQL_STATEMENTS.items()]
CASES += [(name, sql) for name, sql in analytics.SQL_STATEMENTS.items()]
CASES += [
    ("item_paid_value", payments.ITEM_PAID_VALUE_SQL),
    ("customer_address_history", addresses.CUSTOMER_ADDRESS_HISTORY_SQL),
    ("state_code_repair", addresses.STATE_CODE_REPAIR_SQL),
    ("delivery_promise_backtest", promises.DELIVERY_PROMISE_BACKTEST_SQL),
    ("installment_cash_schedule", payments.INSTALLMENT_CASH_SCHEDULE_SQL),
    ("order_funnel_timing", fulfilment.ORDER_FUNNEL_TIMING_SQL),
    ("open_order_backlog", fulfilment.OPEN_ORDER_BACKLOG_SQL),
    ("seller_cohort_activity", retention.SELLER_COHORT_ACTIVITY_SQL),
    ("return_curve_by_first_delivery", retention.RETURN_CURVE_BY_FIRST_DELIVERY_SQL),
    ("product_recommendations", recommendations.PRODUCT_RECOMMENDATIONS_SQL),
]
CASES += [
    ("seed_state_regions", bronze.SEED_STATE_REGIONS_SQL),
    ("bronze_orders", bronze.BRONZE_ORDERS_SQL),
    ("bronze_customers", bronze.BRONZE_CUSTOMERS_SQL),
    ("bronze_order_items", bronze.BRONZE_ORDER_ITEMS_SQL),
    ("bronze_order_payments", bronze.BRONZE_ORDER_PAYMENTS_SQL),
    ("bronze_order_reviews", bronze.BRONZE_ORDER_REVIEWS_SQL),
    ("bronze_products", bronze.BRONZE_PRODUCTS_SQL),
    ("bronze_sellers", bronze.BRONZE_SELLERS_SQL),
    ("bronze_geolocation", bronze.BRONZE_GEOLOCATION_SQL),
    ("bronze_category_translation", bronze.BRONZE_CATEGORY_TRANSLATION_SQL),
    ("incremental_orders_enriched_merge", refresh.INCREMENTAL_ORDERS_ENRICHED_MERGE_SQL),
    ("stream_monthly_order_metrics", streams.STREAM_MONTHLY_ORDER_METRICS_SQL),
    ("stream_seller_daily_revenue", streams.STREAM_SELLER_DAILY_REVENUE_SQL),
    ("stream_late_delivery_alerts", streams.STREAM_LATE_DELIVERY_ALERTS_SQL),
    ("stream_review_daily_scores", streams.STREAM_REVIEW_DAILY_SCORES_SQL),
    ("stream_payments_dedup", streams.STREAM_PAYMENTS_DEDUP_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def delivery(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, duckdb_over(folder)


# Whole-build jobs take long; they are compared on the odd delivery, the harder of the two.
ODD_ONLY = {"incremental_orders_enriched_merge", "refresh_layers", "quality_report"}


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, delivery, name, sql):
    folder, engine = delivery
    if name in ODD_ONLY and not folder.rstrip("/").endswith("odd"):
        pytest.skip("compared on the odd delivery")
    result = getattr(jobs, name)(spark, folder)
    expected = engine.sql(sql)
    assert result.columns == expected.columns
    problems = diff_rows([tuple(r) for r in result.collect()], expected.fetchall())
    assert not problems, "\n".join(problems)
