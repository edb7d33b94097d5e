"""Category analyses on a few hand-worked orders."""

from __future__ import annotations

from decimal import Decimal

import pytest

from marketlake.plans import analytics


@pytest.fixture(scope="module")
def details(spark):
    rows = [
        ("o1", "p1", "toys", Decimal("10.00")),
        ("o1", "p1", "toys", Decimal("10.00")),
        ("o1", "p2", "books", Decimal("20.00")),
        ("o2", "p3", "toys", Decimal("60.00")),
        ("o2", "p2", "books", Decimal("20.00")),
        ("o2", "p4", "art", Decimal("5.00")),
        ("o3", "p5", "art", Decimal("99.00")),
        ("o3", "p6", None, Decimal("1.00")),
    ]
    schema = "order_id string, product_id string, product_category_english string, price decimal(18,2)"
    return spark.createDataFrame(rows, schema)


def test_category_pairs_count_orders_once(details):
    found = {tuple(row) for row in analytics.category_pair_baskets(details).collect()}
    assert found == {("books", "toys", 2), ("art", "books", 1), ("art", "toys", 1)}


def test_top_products_rank_by_items_then_revenue(details):
    rows = analytics.top_products_per_category(details, 1).collect()
    found = {(r.product_category_english, r.rank, r.product_id, r.item_rows) for r in rows}
    assert found == {("toys", 1, "p1", 2), ("books", 1, "p2", 2), ("art", 1, "p5", 1)}


def test_category_revenue_and_share_of_delivered_orders(spark, details):
    orders = spark.sql(
        "SELECT * FROM VALUES ('o1', 'delivered', timestamp'2023-01-31 23:00:00'),"
        " ('o2', 'delivered', timestamp'2023-02-01 00:00:00'),"
        " ('o3', 'canceled', timestamp'2023-02-01 00:00:00')"
        " AS t(order_id, order_status, order_purchase_timestamp)"
    )
    rows = analytics.category_monthly_revenue(details, orders).collect()
    found = {(r.order_month, r.product_category_english, float(r.revenue), r.orders, r.share_percentage) for r in rows}
    assert found == {
        ("2023-01", "toys", 20.0, 1, 50.0),
        ("2023-01", "books", 20.0, 1, 50.0),
        ("2023-02", "toys", 60.0, 1, 70.59),
        ("2023-02", "books", 20.0, 1, 23.53),
        ("2023-02", "art", 5.0, 1, 5.88),
    }
