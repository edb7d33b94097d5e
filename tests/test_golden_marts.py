"""The five marts on eight hand-built orders whose results were worked out by hand.

The rows exercise every trap of the mart definitions: on-time flags that are never false, revenue
counted once per item row, an empty slow-state list, an unreviewed seller in the worst review
quartile, ties, unknown states, a month without orders, missing payments and translations.
The ids, names and amounts are made up for the test.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlake.plans import business, customers, experience, operations, sellers, silver

REGIONS = [
    ("SP", "São Paulo", "Southeast"),
    ("RJ", "Rio de Janeiro", "Southeast"),
    ("AM", "Amazonas", "North"),
    ("PA", "Pará", "North"),
]
CUSTOMERS = [
    ("c1", "u1", "SP"),
    ("c2", "u1", "SP"),
    ("c3", "u2", "AM"),
    ("c4", "u1", "RJ"),
    ("c5", "u3", "PA"),
    ("c6", "u4", "ZZ"),
    ("c7", "u5", "SP"),
    ("c8", "u2", "AM"),
]
ORDERS = [
    ("o1", "c1", "delivered", "2018-01-05 23:50:00", "2018-01-10 00:10:00", "2018-01-15 00:00:00"),
    ("o2", "c2", "delivered", "2018-01-20 10:00:00", "2018-01-30 18:00:00", "2018-01-30 00:00:00"),
    ("o3", "c3", "delivered", "2018-02-01 09:00:00", "2018-03-03 09:00:00", "2018-02-21 00:00:00"),
    ("o4", "c4", "delivered", "2018-04-02 12:00:00", "2018-04-22 12:00:00", "2018-04-20 00:00:00"),
    ("o5", "c5", "delivered", "2018-04-03 08:00:00", "2018-04-24 08:00:00", "2018-04-28 00:00:00"),
    ("o6", "c6", "delivered", "2018-04-10 08:00:00", None, "2018-04-20 00:00:00"),
    ("o7", "c7", "canceled", "2018-04-11 08:00:00", None, "2018-04-21 00:00:00"),
    ("o8", "c8", "shipped", "2018-02-01 09:00:00", None, "2018-02-25 00:00:00"),
]
PAYMENTS = [
    ("o1", "100.00", 1),
    ("o1", "20.00", 3),
    ("o2", "50.00", 1),
    ("o3", "210.00", 6),
    ("o4", "80.00", 1),
    ("o5", "60.00", 2),
    ("o6", "40.00", 1),
    ("o7", "500.00", 1),
]
ITEMS = [
    ("o1", 1, "p1", "s1", "60.00", "10.00"),
    ("o1", 2, "p1", "s1", "40.00", "10.00"),
    ("o2", 1, "p2", "s2", "45.00", "5.00"),
    ("o3", 1, "p1", "s1", "200.00", "10.00"),
    ("o4", 1, "p2", "s2", "70.00", "10.00"),
    ("o5", 1, "p3", "s3", "55.00", "5.00"),
    ("o6", 1, "p2", "s3", "15.00", "25.00"),
    ("o7", 1, "p1", "s4", "480.00", "20.00"),
]
REVIEWS = [("r1", "o1", 5), ("r2", "o1", 4), ("r3", "o2", 4), ("r4", "o3", 1), ("r5", "o4", 2), ("r6", "o5", 1)]
PRODUCTS = [("p1", "moveis"), ("p2", "jogos"), ("p3", None)]
TRANSLATION = [("moveis", "furniture")]
SELLERS = [("s1", "SP"), ("s2", "RJ"), ("s3", "SP"), ("s4", "AM")]


@pytest.fixture(scope="module")
def tables(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ts = [F.col(c).cast("timestamp").alias(c) for c in ("p", "d", "e")]
    orders = spark.createDataFrame(
        ORDERS, "order_id string, customer_id string, order_status string, p string, d string, e string"
    ).select(
        "order_id",
        "customer_id",
        "order_status",
        ts[0].alias("order_purchase_timestamp"),
        ts[1].alias("order_delivered_customer_date"),
        ts[2].alias("order_estimated_delivery_date"),
    )
    payments = spark.createDataFrame(
        PAYMENTS, "order_id string, v string, payment_installments int"
    ).select("order_id", F.col("v").cast("decimal(18,2)").alias("payment_value"), "payment_installments")
    items = spark.createDataFrame(
        ITEMS, "order_id string, order_item_id int, product_id string, seller_id string, p string, f string"
    ).select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        F.col("p").cast("decimal(18,2)").alias("price"),
        F.col("f").cast("decimal(18,2)").alias("freight_value"),
        F.lit(None).cast("timestamp").alias("shipping_limit_date"),
    )
    regions = spark.createDataFrame(REGIONS, "state_code string, state_name string, region string")
    cust = spark.createDataFrame(CUSTOMERS, "customer_id string, customer_unique_id string, customer_state string")
    reviews = spark.createDataFrame(REVIEWS, "review_id string, order_id string, review_score int")
    products = spark.createDataFrame(PRODUCTS, "product_id string, product_category_name string")
    translation = spark.createDataFrame(
        TRANSLATION, "product_category_name string, product_category_name_english string"
    )
    sell = spark.createDataFrame(SELLERS, "seller_id string, seller_state string")
    return {
        "enriched": silver.silver_orders_enriched(orders, payments),
        "details": silver.silver_order_items_details(items, products, translation, sell),
        "ratings": silver.silver_reviews_aggregated(reviews),
        "sequenced": silver.silver_customer_orders_sequenced(cust, orders, regions),
        "orders": orders,
        "payments": payments,
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_business_overview(tables):
    got = rows(business.gold_business_overview(tables["enriched"], tables["details"]))
    assert got == [
        ("2018-01", 2, 290.0, None, 2, "s1", 100.0),
        ("2018-02", 1, 210.0, -27.59, 1, "s1", 200.0),
        ("2018-04", 3, 180.0, -14.29, 2, "s2", 70.0),
    ]


def test_business_overview_counting_each_order_once(tables):
    got = rows(business.gold_business_overview(tables["enriched"], tables["details"], True))
    assert [r[2] for r in got] == [170.0, 210.0, 180.0]
    assert got[1][3] == 23.53


def test_customer_behaviour(tables):
    got = rows(customers.gold_customer_behaviour(tables["sequenced"], tables["enriched"]))
    assert got == [
        ("SP", 670.0, 65.69, 2, 1, 50.0, 120.0, 275.0),
        ("AM", 210.0, 20.59, 1, 1, 100.0, 210.0, None),
        ("RJ", 80.0, 7.84, 1, 1, 100.0, None, 80.0),
        ("PA", 60.0, 5.88, 1, 0, 0.0, 60.0, None),
    ]


def test_operations(tables):
    got = rows(operations.gold_operations(tables["sequenced"], tables["enriched"], tables["details"]))
    assert got == [
        ("North", 2, 100.0, 25.5, "jogos", 15.0, "AM, PA"),
        ("Southeast", 3, 100.0, 11.67, "jogos", 15.0, ""),
    ]


def test_operations_with_fixed_label(tables):
    got = rows(
        operations.gold_operations(
            tables["sequenced"], tables["enriched"], tables["details"], empty_label="none"
        )
    )
    assert got[1][-1] == "none"


def test_sellers_performance(tables):
    got = rows(sellers.gold_sellers_performance(tables["details"], tables["enriched"], tables["ratings"]))
    assert got == [
        ("s4", "AM", 1, 480.0, None, None, False, False, True),
        ("s1", "SP", 2, 300.0, 3.33, 100.0, False, False, False),
        ("s2", "RJ", 2, 115.0, 3.0, 100.0, False, False, False),
        ("s3", "SP", 2, 70.0, 1.0, 100.0, False, False, False),
    ]


def test_sellers_late_is_false(tables):
    enriched = silver.silver_orders_enriched(tables["orders"], tables["payments"], late_is_false=True)
    got = {r[0]: (r[5], r[7]) for r in rows(
        sellers.gold_sellers_performance(tables["details"], enriched, tables["ratings"])
    )}
    assert got["s1"] == (66.67, True)
    assert got["s2"] == (50.0, True)


def test_region_on_time_late_is_false(tables):
    got = {r[0]: r[2] for r in rows(
        operations.region_delivery_performance(
            tables["sequenced"], tables["enriched"], late_is_false=True
        )
    )}
    assert got == {"North": 50.0, "Southeast": 66.67}


def test_customer_experience(tables):
    got = rows(
        experience.gold_customer_experience(tables["details"], tables["ratings"], tables["enriched"])
    )
    assert got == [
        ("furniture", 2, 3.33, 0.0, 10.0, -5.0, 3.0),
        ("jogos", 2, 3.0, 1.0, 0.0, 0.0, 3.0),
    ]


def test_sequence_ties_break_by_order_id(tables):
    seq = {r["order_id"]: r["customer_order_sequence"] for r in tables["sequenced"].collect()}
    assert seq["o3"] == 1 and seq["o8"] == 2
    assert "o6" not in seq
    assert Decimal("120.00") == tables["enriched"].filter("order_id = 'o1'").first()["total_order_value"]


def test_marts_of_empty_inputs_are_empty(tables):
    enriched = tables["enriched"].limit(0)
    details = tables["details"].limit(0)
    ratings = tables["ratings"].limit(0)
    sequenced = tables["sequenced"].limit(0)
    assert business.gold_business_overview(enriched, details).count() == 0
    assert customers.gold_customer_behaviour(sequenced, enriched).count() == 0
    assert operations.gold_operations(sequenced, enriched, details).count() == 0
    assert sellers.gold_sellers_performance(details, enriched, ratings).count() == 0
    assert experience.gold_customer_experience(details, ratings, enriched).count() == 0


def _orders(spark, n, status="delivered", late_from=None):
    """n made-up orders of one customer; orders numbered at or above late_from arrive late."""
    rows = []
    for i in range(n):
        late = late_from is not None and i >= late_from
        rows.append(
            (f"x{i:03d}", "c1", status, "2019-03-01 10:00:00",
             "2019-03-12 10:00:00" if late else "2019-03-05 10:00:00", "2019-03-10 00:00:00")
        )
    ts = [F.col(c).cast("timestamp") for c in ("p", "d", "e")]
    return spark.createDataFrame(
        rows, "order_id string, customer_id string, order_status string, p string, d string, e string"
    ).select(
        "order_id", "customer_id", "order_status",
        ts[0].alias("order_purchase_timestamp"),
        ts[1].alias("order_delivered_customer_date"),
        ts[2].alias("order_estimated_delivery_date"),
    )


def _items(spark, orders, seller="s1", category="moveis"):
    ids = [r[0] for r in orders.select("order_id").collect()]
    items = spark.createDataFrame(
        [(o, 1, "p1", seller, "10.00", "1.00") for o in ids],
        "order_id string, order_item_id int, product_id string, seller_id string, p string, f string",
    ).select(
        "order_id", "order_item_id", "product_id", "seller_id",
        F.col("p").cast("decimal(18,2)").alias("price"),
        F.col("f").cast("decimal(18,2)").alias("freight_value"),
        F.lit(None).cast("timestamp").alias("shipping_limit_date"),
    )
    products = spark.createDataFrame([("p1", category)], "product_id string, product_category_name string")
    translation = spark.createDataFrame([], "product_category_name string, product_category_name_english string")
    sellers_df = spark.createDataFrame([(seller, "SP")], "seller_id string, seller_state string")
    return silver.silver_order_items_details(items, products, translation, sellers_df)


def _no_payments(spark):
    return spark.createDataFrame([], "order_id string, payment_value decimal(18,2), payment_installments int")


def _no_reviews(spark):
    return silver.silver_reviews_aggregated(
        spark.createDataFrame([], "review_id string, order_id string, review_score int")
    )


@pytest.mark.parametrize("orders,high_volume", [(100, False), (101, True)])
def test_high_volume_needs_more_than_100_orders(spark, orders, high_volume):
    o = _orders(spark, orders)
    enriched = silver.silver_orders_enriched(o, _no_payments(spark))
    got = sellers.gold_sellers_performance(_items(spark, o), enriched, _no_reviews(spark)).first()
    assert got["total_orders_fulfilled"] == orders and got["is_high_volume_seller"] is high_volume


def test_rate_of_exactly_80_is_reliable(spark):
    o = _orders(spark, 10, late_from=8)
    enriched = silver.silver_orders_enriched(o, _no_payments(spark), late_is_false=True)
    got = sellers.gold_sellers_performance(_items(spark, o), enriched, _no_reviews(spark)).first()
    assert got["seller_on_time_delivery_rate_percentage"] == 80.0
    assert got["is_unreliable_shipper"] is False


def test_fewer_than_four_sellers_fill_the_first_tiles(spark):
    metrics = spark.createDataFrame(
        [("a", 10.0, 4.0), ("b", 20.0, None)],
        "seller_id string, total_seller_revenue double, seller_average_review_score double",
    )
    got = {r["seller_id"]: (r["revenue_quartile"], r["review_quartile"]) for r in sellers.seller_quartiles(metrics).collect()}
    assert got == {"a": (1, 2), "b": (2, 1)}


def test_zero_revenue_total_gives_null_share(spark):
    states = spark.createDataFrame(
        [("SP", 0.0, 1), ("RJ", 0.0, 2)], "customer_state string, revenue double, valued_orders long"
    ).withColumn("revenue", F.col("revenue").cast("decimal(28,2)"))
    got = [r["state_revenue_share_percentage"] for r in customers.revenue_share_by_state(states).collect()]
    assert got == [None, None]


def test_no_categorised_items_keeps_the_regions(spark):
    o = _orders(spark, 3)
    enriched = silver.silver_orders_enriched(o, _no_payments(spark))
    details = _items(spark, o, category=None)
    cust = spark.createDataFrame([("c1", "u1", "SP")], "customer_id string, customer_unique_id string, customer_state string")
    regions = spark.createDataFrame([("SP", "São Paulo", "Southeast")], "state_code string, state_name string, region string")
    sequenced = silver.silver_customer_orders_sequenced(cust, o, regions)
    got = operations.gold_operations(sequenced, enriched, details).collect()
    assert len(got) == 1 and got[0]["platform_slowest_category_name"] is None
    assert got[0]["platform_slowest_category_avg_days"] is None
