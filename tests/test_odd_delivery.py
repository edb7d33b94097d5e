"""Jobs without a plain-SQL statement, run on the odd delivery (NULLs, repeated rows and keys)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlake import jobs


@pytest.mark.parametrize(
    "name",
    [
        "approx_distinct_buyers_by_state_month",
        "approx_seller_revenue_percentiles",
        "approx_delivery_days_percentiles_by_region",
        "approx_top_products",
        "stratified_order_sample",
        "review_comment_terms",
        "distance_band_delivery",
    ],
)
def test_job_runs_on_odd_rows(spark, odd, name):
    result = getattr(jobs, name)(spark, odd)
    assert result.count() > 0


def test_hubs_on_odd_rows(spark, odd):
    hubs = jobs.delivery_hub_kmeans(spark, odd).collect()
    assert [h["hub"] for h in hubs] == list(range(1, 9))
    assert 1 <= hubs[0]["rounds"] <= 50
    delivered = (
        jobs.Layers(spark, odd).sources.shop_orders.filter(F.col("order_status") == "delivered").count()
    )
    assert 0 < sum(h["orders"] for h in hubs) <= delivered


def test_review_terms_are_normalised(spark, odd):
    terms = [r["term"] for r in jobs.review_comment_terms(spark, odd).collect()]
    assert all(t == t.lower() and len(t) >= 2 and " " not in t for t in terms)
