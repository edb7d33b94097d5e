"""Trailing seller scores and distance bands on a few hand-worked orders."""

from __future__ import annotations

from marketlake.plans import analytics


def test_rolling_score_spans_three_calendar_months(spark):
    orders = spark.sql(
        "SELECT * FROM VALUES ('o1', timestamp'2022-11-30 23:59:59'), ('o2', timestamp'2022-12-01 00:00:00'),"
        " ('o3', timestamp'2023-02-10 00:00:00'), ('o4', timestamp'2023-02-11 00:00:00'),"
        " ('o5', timestamp'2023-02-12 00:00:00') AS t(order_id, order_purchase_timestamp)"
    )
    items = spark.createDataFrame(
        [("o1", "s"), ("o2", "s"), ("o2", "s"), ("o3", "s"), ("o4", "s"), ("o5", "s")],
        "order_id string, seller_id string",
    )
    ratings = spark.createDataFrame(
        [("o1", 1.0), ("o2", 5.0), ("o3", 2.0), ("o4", None)], "order_id string, avg_review_score double"
    )
    found = {tuple(row) for row in analytics.seller_rolling_review_score(items, orders, ratings).collect()}
    assert found == {
        ("s", "2022-11", 1, 1.0, 1.0),
        ("s", "2022-12", 2, 5.0, 3.67),  # (1 + 5 + 5) / 3
        ("s", "2023-02", 1, 2.0, 4.0),  # (5 + 5 + 2) / 3: November is out, empty January counts
    }


def test_distance_bands_start_at_multiples_of_their_width(spark):
    places = [("10", 0.0), ("20", -2.24), ("30", -2.26)]  # 0, 249 and 251 km from the seller
    geolocation = spark.createDataFrame(
        [(code, lat, -50.0, "x", "SP") for code, lat in places],
        "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double,"
        " geolocation_city string, geolocation_state string",
    )
    sellers = spark.createDataFrame([("s", "10")], "seller_id string, seller_zip_code_prefix string")
    customers = spark.createDataFrame(
        [("near", "20"), ("far", "30"), ("lost", "99")], "customer_id string, customer_zip_code_prefix string"
    )
    orders = spark.sql(
        "SELECT order_id, customer_id, order_status, timestamp'2023-01-01 10:00:00' AS order_purchase_timestamp,"
        " timestamp(delivered) AS order_delivered_customer_date,"
        " timestamp'2023-01-05 00:00:00' AS order_estimated_delivery_date"
        " FROM VALUES ('o1', 'near', 'delivered', '2023-01-03 09:00:00'), ('o2', 'far', 'delivered', '2023-01-05 23:00:00'),"
        " ('o3', 'far', 'delivered', '2023-01-06 00:00:00'), ('o4', 'far', 'shipped', '2023-01-09 00:00:00'),"
        " ('o5', 'lost', 'delivered', '2023-01-09 00:00:00') AS t(order_id, customer_id, order_status, delivered)"
    )
    items = spark.createDataFrame(
        [(order, "s") for order in ("o1", "o1", "o2", "o3", "o4", "o5")], "order_id string, seller_id string"
    )
    rows = analytics.distance_band_delivery(geolocation, items, sellers, customers, orders).collect()
    found = {tuple(float(value) for value in row) for row in rows}
    assert found == {(0.0, 2.0, 1.0, 2.0, 0.0), (250.0, 2.0, 2.0, 4.5, 50.0)}
