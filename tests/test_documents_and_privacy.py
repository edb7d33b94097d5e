"""Order documents, anonymized customers, review trends, installments and return curves, worked by hand and by their laws."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

import pytest
from compare import diff_rows
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.plans import payments, privacy, refresh, retention
from marketlake.plans.layers import Layers
from marketlake.sources.store import TableStore


@pytest.mark.parametrize("delivery", ["sf0.001", "odd"])
def test_every_row_stands_in_the_document_of_its_order(spark, data_dir, delivery):
    folder = os.path.join(data_dir, delivery)
    found = jobs.order_documents(spark, folder).persist()
    s = Layers(spark, folder).sources
    orders = s.shop_orders.select("order_id")
    assert found.count() == orders.count()
    assert found.filter("items IS NULL OR payments IS NULL OR reviews IS NULL").count() == 0
    for name, table in (("items", s.order_items), ("payments", s.order_payments), ("reviews", s.order_reviews)):
        inside = found.select("order_id", F.explode(name).alias("row")).select("order_id", "row.*").drop("product_category_english")
        given = table.join(orders, "order_id", "left_semi").select(*inside.columns).distinct()
        assert inside.exceptAll(given).isEmpty() and given.exceptAll(inside).isEmpty()
    for row in found.select("items.order_item_id", "payments.payment_sequential", "reviews.review_creation_date", "reviews.review_id").collect():
        assert row[0] == sorted(row[0]) and row[1] == sorted(row[1])
        assert list(zip(row[2], row[3])) == sorted(zip(row[2], row[3]))


def test_anonymized_tables_keep_the_marts_and_lose_the_people(spark, tiny, tmp_path):
    layers = Layers(spark, tiny)
    s, store, cutoff = layers.sources, TableStore(spark, str(tmp_path)), datetime(2022, 7, 1)
    counts = {r[0]: r[1:] for r in privacy.anonymize_expired_customers(s.customers, s.shop_orders, s.order_reviews, store, str(cutoff)).collect()}
    given = {"customers": s.customers, "shop_orders": s.shop_orders, "order_reviews": s.order_reviews}
    new = {name: store.read("anonymized", name) for name in given}

    last = {}
    person = {r["customer_id"]: r["customer_unique_id"] for r in s.customers.collect()}
    placed = {r["order_id"]: (person.get(r["customer_id"]), r["order_purchase_timestamp"]) for r in s.shop_orders.collect()}
    for who, bought in placed.values():
        last[who] = max(bought, last.get(who, bought))
    expired = {who for who, bought in last.items() if who and bought < cutoff}
    texts = [r for r in s.order_reviews.collect() if placed.get(r["order_id"], (None,))[0] in expired and (r["review_comment_title"] is not None or r["review_comment_message"] is not None)]
    changed = {
        "customers": sum(who in expired for who in person.values()),
        "shop_orders": sum(who in expired for who, _ in placed.values()),
        "order_reviews": len(texts),
    }
    assert expired and texts
    assert counts == {name: (table.count(), changed[name]) for name, table in given.items()}

    for name, table in given.items():
        assert new[name].columns == table.columns
        assert new[name].exceptAll(table).count() == changed[name]
    kept = {r["customer_unique_id"] for r in new["customers"].collect()}
    assert not kept & expired and len(kept) == len(set(person.values()))
    assert new["customers"].filter("customer_city IS NULL AND customer_zip_code_prefix IS NULL").count() == changed["customers"]

    def marts(tables: dict) -> dict:
        bronze = {f"bronze_{n}": getattr(s, n) for n in ("order_items", "order_payments", "products", "category_translation", "sellers")}
        bronze |= {"bronze_customers": tables["customers"], "bronze_orders": tables["shop_orders"], "bronze_order_reviews": tables["order_reviews"]}
        return refresh.build_gold(refresh.build_silver(bronze, layers.regions))

    for (name, before), after in zip(marts(given).items(), marts(new).values()):
        assert not diff_rows(map(tuple, before.collect()), map(tuple, after.collect())), name


def test_review_trend_adds_up_to_the_category_mart(spark, small):
    trend = jobs.category_review_sentiment_trend(spark, small).persist()
    mart = jobs.gold_customer_experience(spark, small).select("product_category_english", "total_category_reviews")
    summed = trend.groupBy("product_category_english").agg(F.sum("reviewed_orders"))
    assert sorted(map(tuple, summed.collect())) == sorted(map(tuple, mart.collect()))
    assert trend.filter("low_score_percentage NOT BETWEEN 0 AND 100 OR avg_review_score NOT BETWEEN 1 AND 5").isEmpty()
    assert trend.filter("low_score_percentage = 100 AND avg_review_score > 2").isEmpty()


def test_installments_cut_to_the_cent(spark):
    orders = spark.createDataFrame([("a", datetime(2022, 11, 30)), ("b", datetime(2023, 1, 1))], "order_id string, order_purchase_timestamp timestamp")
    paid = [("a", "card", 3, Decimal("10.00")), ("b", "card", 0, Decimal("5.00")), ("b", "slip", 2, Decimal("0.01")), ("unknown", "card", 1, Decimal("9.00"))]
    table = spark.createDataFrame(paid, "order_id string, payment_type string, payment_installments int, payment_value decimal(18,2)")
    found = payments.installment_cash_schedule(orders, table).orderBy("payment_type", "due_month").collect()
    assert [(r[0], r[1], r[2], str(r[3]), str(r[4])) for r in found] == [
        ("2022-11", "card", 1, "3.34", "6.66"),
        ("2022-12", "card", 1, "3.33", "3.33"),
        ("2023-01", "card", 2, "8.33", "0.00"),
        ("2023-01", "slip", 1, "0.01", "0.00"),
        ("2023-02", "slip", 1, "0.00", "0.00"),
    ]


def test_return_curve_counts_people_as_long_as_they_were_observed(spark):
    day = lambda n, hour=0: datetime(2023, 1, n, hour)
    rows = [
        ("a", "a1", day(1), day(3), 0), ("a", "a2", day(2), None, None), ("a", "a3", day(5), None, None),  # back after 2 days; a2 came too early
        ("b", "b1", day(1), day(3, 8), -1), ("b", "b2", day(3, 9), None, None),  # back on the day of delivery
        ("c", "c1", day(4, 5), day(4, 1), 0),  # delivered before it was bought: its own purchase is no return
        ("d", "d1", day(1), day(2), 1), ("d", "d2", day(11), None, None),  # late, back after 9 days
        ("e", "e1", day(1), day(30), 0),  # delivered after the last purchase: not observed
    ]
    table = spark.createDataFrame(
        [(who, order, bought, arrived, delay, "delivered" if arrived else "shipped") for who, order, bought, arrived, delay in rows],
        "customer_unique_id string, order_id string, purchased_at timestamp, delivered_at timestamp, delivery_delay_days int, order_status string",
    )
    found = retention.return_curve_by_first_delivery(table.select("order_id", "customer_unique_id"), table.drop("customer_unique_id"))
    curve = sorted((r[0], r[1], r[2], r[3], round(r[4], 6)) for r in found.collect())
    assert curve == [("late", 9, 1, 1, 100.0), ("on time", 0, 3, 1, 33.333333), ("on time", 2, 2, 1, 66.666667)]
