"""Physical-plan properties and invariants of the silver tables and marts.

Plans must stay inside the JVM (no Python UDF), never pair every row with every row, push the
status filter into the Parquet scan and read only needed columns. Silver tables keep their input
grain, numbering runs 1..n, quartiles differ in size by at most one, and repartitioning the
inputs changes no mart.
"""

from __future__ import annotations

import contextlib
import io

import pytest
from compare import diff_rows
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.plans import business, sellers
from marketlake.plans.layers import Layers


@pytest.fixture(scope="module")
def layers(spark, small):
    return Layers(spark, small)


def _plan(df) -> str:
    captured = io.StringIO()
    with contextlib.redirect_stdout(captured):
        df.explain(mode="formatted")
    return captured.getvalue()


MARTS = [
    "gold_business_overview",
    "gold_customer_behaviour",
    "gold_operations",
    "gold_sellers_performance",
    "gold_customer_experience",
]


@pytest.mark.parametrize("mart", MARTS)
def test_marts_stay_in_the_jvm_and_never_pair_all_rows(layers, mart):
    plan = _plan(getattr(layers, mart)())
    for forbidden in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


def test_status_filter_and_columns_reach_the_scan(layers):
    plan = _plan(layers.gold_business_overview())
    assert "EqualTo(order_status,delivered)" in plan
    assert "review_comment_message" not in plan
    reviews_plan = _plan(layers.ratings)
    assert "review_comment_message" not in reviews_plan


def test_overview_reads_no_product_or_seller_table(layers):
    plan = _plan(layers.gold_business_overview())
    assert "products.parquet" not in plan and "sellers.parquet" not in plan


def test_silver_tables_keep_their_grain(layers):
    s = layers.sources
    assert layers.enriched.count() == s.shop_orders.count()
    assert layers.details.count() == s.order_items.count()
    assert layers.ratings.count() == s.order_reviews.select("order_id").distinct().count()


def test_sequences_run_from_one_to_n(layers):
    per_person = layers.sequenced.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("customer_order_sequence").alias("lo"),
        F.max("customer_order_sequence").alias("hi"),
        F.count_distinct("customer_order_sequence").alias("distinct"),
    )
    bad = per_person.filter((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("distinct") != F.col("n")))
    assert bad.count() == 0


def test_quartile_sizes_differ_by_at_most_one(layers):
    tiled = sellers.seller_quartiles(
        sellers.seller_metrics(layers.details, layers.enriched, layers.ratings)
    )
    for column in ("revenue_quartile", "review_quartile"):
        sizes = [r[1] for r in tiled.groupBy(column).count().orderBy(column).collect()]
        assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)


def test_repartitioned_inputs_give_the_same_mart(layers):
    enriched = layers.enriched.repartition(13)
    details = layers.details.repartition(3, "seller_id")
    got = business.gold_business_overview(enriched, details).collect()
    expected = layers.gold_business_overview().collect()
    assert not diff_rows([tuple(r) for r in got], [tuple(r) for r in expected])


@pytest.mark.parametrize(
    "name", ["top_sellers_per_month", "top_products_per_category", "review_comment_terms"]
)
def test_rankings_keep_only_k_rows_per_group_before_the_shuffle(spark, small, name):
    assert "WindowGroupLimit" in _plan(getattr(jobs, name)(spark, small))
