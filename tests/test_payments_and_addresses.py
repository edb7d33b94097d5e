"""Shared payments, address histories, state codes, promises, forecasts and complaints on rows worked by hand."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.operators.ranking import number_runs
from marketlake.plans import addresses, payments, promises


def _shares(spark, items: list[tuple], paid: list[str]) -> list[str | None]:
    rows = [("o", n, "p", "s", Decimal(price), Decimal(freight)) for n, price, freight in items]
    schema = "order_id string, order_item_id int, product_id string, seller_id string, price decimal(18,2), freight_value decimal(18,2)"
    money = spark.createDataFrame([("o", Decimal(x), 1) for x in paid], "order_id string, payment_value decimal(18,2), payment_installments int")
    found = payments.item_paid_value(spark.createDataFrame(rows, schema), money).orderBy("order_item_id").collect()
    return [None if r["item_paid_value"] is None else str(r["item_paid_value"]) for r in found]


def test_payments_are_shared_by_largest_remainder(spark):
    assert _shares(spark, [(1, "10.00", "0"), (2, "10.00", "0"), (3, "10.00", "0")], ["10.00"]) == ["3.34", "3.33", "3.33"]
    assert _shares(spark, [(1, "1.00", "0"), (2, "2.00", "0")], ["0.50", "0.50"]) == ["0.33", "0.67"]
    assert _shares(spark, [(1, "0", "0"), (2, "0", "0")], ["0.03"]) == ["0.02", "0.01"]
    assert _shares(spark, [(1, "-5.00", "1.00"), (2, "2.00", "0")], ["1.00"]) == ["0.00", "1.00"]
    assert _shares(spark, [(1, "1.00", "0"), (2, "1.00", "0"), (3, "1.00", "0")], ["-1.00"]) == ["-0.33", "-0.33", "-0.34"]
    assert _shares(spark, [(1, "12.34", "5.66"), (2, "7.01", "0.99")], ["26.00"]) == ["18.00", "8.00"]
    assert _shares(spark, [(1, "1.00", "0")], []) == [None]


def test_runs_cross_partitions(spark):
    draw = random.Random(3)
    for partitions in (1, 7):
        rows = [("hot" if draw.random() < 0.8 else f"k{draw.randrange(4)}", i, draw.choice(["a", "a", "a", "b", None])) for i in range(300)]
        rows += [("still", i, "x") for i in range(200)]
        table = spark.createDataFrame(rows, "who string, at int, value string").repartition(5)
        found = {(r["who"], r["at"]): r["run"] for r in number_runs(table, ["who"], ["at"], "value", "run", partitions).collect()}
        last, number = {}, {}
        for who, at, value in sorted(rows, key=lambda r: r[1]):
            if who not in last or last[who] != value:
                number[who] = number.get(who, 0) + 1
            last[who] = value
            assert found[who, at] == number[who]
        assert len(found) == len(rows)


def test_moving_back_starts_a_new_address_version(spark):
    start = datetime(2023, 1, 1)
    homes = [("01000", "A", "SP"), ("01000", "a ", "sp"), ("02000", "B", "RJ"), ("01000", "A", "SP")]
    customers = [(f"c{i}", "p", *home) for i, home in enumerate(homes)] + [("c9", "q", "03000", "C", "MG")]
    orders = [(f"o{i}", f"c{i}", start + timedelta(days=i)) for i in range(4)] + [("o8", "unknown", start)]
    found = addresses.customer_address_history(
        spark.createDataFrame(customers, "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string"),
        spark.createDataFrame(orders, "order_id string, customer_id string, order_purchase_timestamp timestamp"),
    )
    day = lambda n: start + timedelta(days=n)
    assert [tuple(r) for r in found.orderBy("version").collect()] == [
        ("p", 1, "01000", "a ", "sp", day(0), day(2), False, 2),
        ("p", 2, "02000", "B", "RJ", day(2), day(3), False, 1),
        ("p", 3, "01000", "A", "SP", day(3), None, True, 1),
    ]


def test_states_are_repaired_in_order(spark):
    customers = [("c1", "SP", "99999"), ("c2", " sp\t", "20000"), ("c3", "XX", "1000"), ("c4", None, "01000"), ("c5", None, "70000")]
    points = [("1000", 1.0, 1.0, "SP"), ("1000", 1.0, 1.0, "SP"), ("01000", 2.0, 1.0, "RJ"), ("01000", 3.0, 1.0, "xx"), ("70000", 1.0, 1.0, "rj")]
    found = addresses.state_code_repair(
        spark.createDataFrame(customers, "customer_id string, customer_state string, customer_zip_code_prefix string"),
        spark.createDataFrame([("s1", "RJ", "01000")], "seller_id string, seller_state string, seller_zip_code_prefix string"),
        spark.createDataFrame(points, "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, geolocation_state string"),
        spark.createDataFrame([("SP", "Sudeste"), ("RJ", "Sudeste")], "state_code string, region string"),
    )
    rows = {r["account_id"]: (r["state_code"], r["method"]) for r in found.collect()}
    assert rows == {"c1": ("SP", "stored"), "c2": ("SP", "cleaned"), "c3": ("RJ", "zip"), "c4": ("RJ", "zip"), "c5": (None, "none"), "s1": ("RJ", "stored")}


def test_promise_is_the_shortest_that_nine_in_ten_kept(spark):
    past, later = datetime(2023, 6, 30), datetime(2023, 7, 1)
    rows = [("SP", past, d, 20, -1) for d in range(1, 11)] + [("SP", later, 9, 12, 0), ("SP", later, 10, 13, 2), ("RJ", past, 5, 9, 0), ("MG", later, 5, 9, 0)]
    orders = [(f"o{i}", "delivered", *row) for i, row in enumerate(rows)]
    schema = "order_id string, order_status string, customer_state string, purchased_at timestamp, actual_delivery_days int, estimated_delivery_days int, delivery_delay_days int"
    table = spark.createDataFrame(orders, schema)
    found = promises.delivery_promise_backtest(table.select("order_id", "customer_state"), table.drop("customer_state"))
    assert sorted(map(tuple, found.collect())) == [("RJ", 1, 5, 0, None, None, None), ("SP", 10, 9, 2, 12.5, 50.0, 50.0)]


def test_forecast_beats_last_years_mean(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    predicted = jobs.category_demand_forecast(spark, folder)
    layers = jobs.Layers(spark, folder)
    placed = layers.sources.shop_orders.select("order_id", F.date_format("order_purchase_timestamp", "yyyy-MM").alias("order_month"))
    demand = layers.details.join(placed, "order_id").groupBy("product_category_english", "order_month").count()
    year = demand.filter("order_month BETWEEN '2022-07' AND '2023-06'").groupBy("product_category_english").agg((F.sum("count") / 12).alias("mean"))
    joined = predicted.join(demand, ["product_category_english", "order_month"], "left").join(year, "product_category_english", "left").fillna(0)
    ours, plain = joined.agg(F.sum(F.abs(F.col("predicted_items") - F.col("count"))), F.sum(F.abs(F.col("mean") - F.col("count")))).first()
    assert ours <= 0.8 * plain
    rows = predicted.collect()
    assert {r["order_month"] for r in rows} == {f"2023-{m:02d}" for m in range(7, 13)}
    assert len(rows) == 6 * len({r["product_category_english"] for r in rows}) and min(r["predicted_items"] for r in rows) >= 0


def test_complaints_are_found_by_their_text(spark, small):
    scored = jobs.review_complaint_model(spark, small)
    reviews = jobs.Layers(spark, small).sources.order_reviews.distinct()
    labelled = scored.join(reviews, ["review_id", "order_id"]).select(
        array_to_vector(F.array(1 - F.col("p_complaint"), "p_complaint")).alias("rawPrediction"), (F.col("review_score") <= 2).cast("double").alias("label")
    )
    assert BinaryClassificationEvaluator().evaluate(labelled) >= 0.95
    assert scored.filter("p_complaint IS NULL OR p_complaint < 0 OR p_complaint > 1").count() == 0
