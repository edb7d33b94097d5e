"""Estimates within their stated bounds, the sample's size and repeatability, clustering and
review terms against brute force, and the prediction jobs' held-out quality."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.learning import models
from marketlake.operators.geo import weighted_kmeans
from marketlake.plans import analytics
from marketlake.sources.readers import SourceFolder


def test_distinct_buyers_within_bound(spark, small):
    s = SourceFolder(spark, small)
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_buyers_by_state_month(spark, small).collect()}
    exact = (
        s.shop_orders.join(s.customers, "customer_id")
        .groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("m"), "customer_state")
        .agg(F.count_distinct("customer_unique_id").alias("n"))
        .collect()
    )
    assert len(got) == len(exact)
    for m, state, n in exact:
        assert abs(got[(m, state)] - n) <= max(0.05 * n, 2)


def test_seller_revenue_percentiles_within_rank_error(spark, small):
    s = SourceFolder(spark, small)
    revenue = sorted(
        float(r[1])
        for r in s.order_items.join(s.shop_orders.select("order_id"), "order_id")
        .groupBy("seller_id")
        .agg(F.sum("price"))
        .collect()
    )
    n = len(revenue)
    for p, value, sellers in jobs.approx_seller_revenue_percentiles(spark, small).collect():
        assert sellers == n
        share = sum(v <= value + 1e-9 for v in revenue) / n
        assert abs(share - p) <= 0.01 + 1.0 / n


def test_delivery_percentiles_within_rank_error(spark, small):
    layers_days = {}
    for region, days in (
        jobs.Layers(spark, small)
        .sequenced.join(jobs.Layers(spark, small).enriched, "order_id")
        .filter((F.col("order_status") == "delivered") & F.col("actual_delivery_days").isNotNull())
        .select("customer_region", "actual_delivery_days")
        .collect()
    ):
        layers_days.setdefault(region, []).append(days)
    for region, orders, p50, p90 in jobs.approx_delivery_days_percentiles_by_region(spark, small).collect():
        values = sorted(layers_days[region])
        assert orders == len(values)
        for p, v in ((0.5, p50), (0.9, p90)):
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            assert lo - 0.01 * orders <= p * orders <= hi + 0.01 * orders


def test_top_products_threshold(spark, small):
    items = SourceFolder(spark, small).order_items
    counts = Counter(r[0] for r in items.select("product_id").collect())
    total = sum(counts.values())
    got = {r[0]: r[1] for r in jobs.approx_top_products(spark, small).collect()}
    for product, n in counts.items():
        if n >= 0.001 * total:
            assert product in got and abs(got[product] - n) <= 0.0005 * total
        if n < 0.0005 * total:
            assert product not in got


def test_stratified_sample_size_and_repeatability(spark, small):
    first = jobs.stratified_order_sample(spark, small)
    again = jobs.stratified_order_sample(spark, small)
    assert sorted(r[1] for r in first.collect()) == sorted(r[1] for r in again.collect())
    assert first.select("order_id").distinct().count() == first.count()
    s = SourceFolder(spark, small)
    strata = Counter(
        r[0]
        for r in s.shop_orders.join(
            s.customers.select("customer_id", "customer_state", F.lit(1).alias("k")), "customer_id", "left"
        )
        .select(F.when(F.col("k").isNull(), "(unknown customer)").otherwise(F.col("customer_state")))
        .collect()
    )
    taken = Counter(r[0] for r in first.select("stratum").collect())
    for stratum, n in strata.items():
        spread = 3 * math.sqrt(n * 0.1 * 0.9) + 1
        assert n * 0.1 - spread <= taken.get(stratum, 0) <= n * 0.1 + spread


def test_weighted_kmeans_matches_numpy(spark):
    rng = np.random.default_rng(3)
    pts = np.vstack([rng.normal(c, 0.5, size=(40, 2)) for c in ((0, 0), (5, 5), (0, 6))])
    weights = rng.integers(1, 4, size=len(pts))
    df = spark.createDataFrame(
        [(float(a), float(b), int(w)) for (a, b), w in zip(pts, weights)], "lat double, lng double, weight long"
    )
    start = [tuple(map(float, pts[i])) for i in (0, 40, 80)]
    centres, totals, rounds = weighted_kmeans(df, start, 50)

    c = np.array(start)
    previous = None
    for r in range(1, 51):
        assign = np.argmin(((pts[:, None, :] - c[None, :, :]) ** 2).sum(-1), axis=1)
        if previous is not None and (assign == previous).all():
            break
        previous = assign
        c = np.array([
            (pts[assign == k] * weights[assign == k, None]).sum(0) / weights[assign == k].sum()
            if (assign == k).any() else c[k]
            for k in range(3)
        ])
    assert rounds == r
    assert np.allclose(np.array(centres), c)
    assert totals == [int(weights[assign == k].sum()) for k in range(3)]


def test_review_terms_match_python(spark):
    # Review texts made up for the test: case, accents (composed and decomposed), CRLF, emoji.
    rows = [
        (5, "Ótimo produto\r\nótimo  PRODUTO 😀"),
        (5, "Ótimo, entrega rápida"),
        (5, "Ótimo produto\r\nótimo  PRODUTO 😀"),
        (1, "péssimo; a b cd"),
        (1, None),
    ]
    reviews = spark.createDataFrame(
        [(f"r{i}", f"o{i}", s, m) for i, (s, m) in enumerate(rows)],
        "review_id string, order_id string, review_score int, review_comment_message string",
    )
    got = {(r[0], r[2]): r[3] for r in analytics.review_comment_terms(reviews).collect()}
    expected: Counter = Counter()
    for i, (score, text) in enumerate(rows):
        if text is None:
            continue
        norm = unicodedata.normalize("NFKC", text).lower()
        for term in {t for t in re.split(r"[^\w]|_", norm) if len(t) >= 2}:
            expected[(score, term)] += 1
    assert got == dict(expected)


def _auc(df, score):
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="label").evaluate(df)


def test_prediction_jobs_meet_their_quality_bars(spark, small):
    orders = SourceFolder(spark, small).shop_orders
    delay = F.datediff("order_delivered_customer_date", "order_estimated_delivery_date")
    late = orders.filter(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    ).select("order_id", (delay > 0).cast("double").alias("label"))
    assert _auc(jobs.late_delivery_model(spark, small).join(late, "order_id"), "p_late") >= 0.65

    days = orders.select(
        "order_id",
        F.datediff("order_delivered_customer_date", "order_purchase_timestamp").cast("double").alias("y"),
        "order_purchase_timestamp",
    ).filter(F.col("y").isNotNull())
    train_mean = days.filter(F.col("order_purchase_timestamp") < "2023-07-01").agg(F.avg("y")).first()[0]
    scored = jobs.delivery_days_model(spark, small).join(days, "order_id")
    row = scored.agg(
        F.avg(F.abs(F.col("predicted_days") - F.col("y"))).alias("mae"),
        F.avg(F.abs(F.lit(train_mean) - F.col("y"))).alias("base"),
    ).first()
    assert row["mae"] <= 0.92 * row["base"]

    reviews = SourceFolder(spark, small).order_reviews
    low = reviews.groupBy("order_id").agg((F.avg("review_score") <= 2).cast("double").alias("label"))
    assert _auc(jobs.review_score_low_model(spark, small).join(low, "order_id"), "p_low") >= 0.68


def test_delivery_history_is_learned_from_stored_features(spark):
    # Lanes a-b with 20 orders of 4 days, a-c with 10 of 10 days: the second falls back to the state's mean.
    rows = [(f"o{i}", "a", "b" if i < 20 else "c", 9.0) for i in range(30)] + [("new", "z", "b", 9.0)]
    features = spark.createDataFrame(rows, "order_id string, customer_state string, seller_state string, promised_days double")
    orders = features.select(
        "order_id",
        F.lit("delivered").alias("order_status"),
        F.to_timestamp(F.when(F.col("order_id") == "new", "2023-08-01").otherwise("2023-01-01")).alias("order_purchase_timestamp"),
        F.to_timestamp(F.when(F.col("seller_state") == "b", "2023-01-05").otherwise("2023-01-11")).alias("order_delivered_customer_date"),
    )
    learned = models.with_delivery_history(features, orders)
    assert learned.inputFiles()
    found = {tuple(row) for row in learned.select("customer_state", "seller_state", "lane_days", "state_days", "slack_days").collect()}
    assert found == {("a", "b", 4.0, 6.0, 5.0), ("a", "c", 6.0, 6.0, 3.0), ("z", "b", 6.0, 6.0, 3.0)}


def test_no_task_learns_from_more_orders_than_the_others(spark, monkeypatch):
    monkeypatch.setattr(models, "_TASK_ROWS", 50)
    examples = spark.range(1000).select("id", F.to_timestamp(F.lit("2023-01-01")).alias("order_purchase_timestamp")).coalesce(1)
    train, test = models._split(examples)
    assert max(row["count"] for row in train.groupBy(F.spark_partition_id()).count().collect()) <= 60
    assert train.count() == 1000 and test.isEmpty()


def test_tasks_learn_from_fewer_orders_the_more_features_those_have(spark, monkeypatch):
    monkeypatch.setattr(models, "_TASK_VALUES", 1000)
    examples = spark.range(1000).select(
        (F.col("id") % 20).alias("category"), F.to_timestamp(F.lit("2023-01-01")).alias("order_purchase_timestamp")
    ).coalesce(1)
    train, _ = models._split(examples, ["category"])
    assert max(row["count"] for row in train.groupBy(F.spark_partition_id()).count().collect()) <= 60
    assert train.count() == 1000
