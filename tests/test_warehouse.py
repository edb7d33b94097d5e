"""Named tables, their description, and releases of marts that pass their checks."""

from __future__ import annotations

import pytest

from marketlake import jobs
from marketlake.plans import warehouse
from marketlake.sources.catalog import CatalogStore, ForeignTableError, point_to


def _profile(rows):
    return {(r["schema_name"], r["table_name"], r["column_name"]): r for r in rows}


def test_build_leaves_named_tables_and_describes_them(spark, tiny):
    first = jobs.warehouse_catalog(spark, tiny).collect()
    tables = {(r["schema_name"], r["table_name"]) for r in first}
    assert len(tables) == 19 and ("default", "state_regions") in tables and ("gold", "gold_operations") in tables
    for (schema, table, column), row in _profile(first).items():
        stored = spark.table(f"{schema}.{table}")
        assert stored.dtypes[row["position"] - 1] == (column, row["data_type"])
    customers = spark.table("bronze.bronze_customers")
    state = _profile(first)["bronze", "bronze_customers", "customer_state"]
    assert state["row_count"] == customers.count() == spark.table("source.customers").count()
    assert state["null_rows"] == customers.filter("customer_state IS NULL").count()
    person = _profile(first)["bronze", "bronze_customers", "customer_unique_id"]
    exact = customers.select("customer_unique_id").distinct().count()
    assert abs(person["approx_distinct"] - exact) <= max(2, 0.05 * exact)


def test_rebuild_replaces_every_table(spark, tiny, odd):
    before = {r["table_name"]: r["row_count"] for r in jobs.warehouse_catalog(spark, tiny).collect()}
    other = {r["table_name"]: r["row_count"] for r in jobs.warehouse_catalog(spark, odd).collect()}
    again = {r["table_name"]: r["row_count"] for r in jobs.warehouse_catalog(spark, tiny).collect()}
    assert before == again and before != other


def test_new_rows_and_new_columns_replace_old_ones(spark):
    store = CatalogStore(spark)
    store.write_all({"prices": spark.range(3)}, "test_prices")
    assert store.write_all({"prices": spark.range(5)}, "test_prices")["prices"].count() == 5
    staged = store.stage(spark.range(7).selectExpr("id", "id * 2 AS twice"), "test_prices", "prices")
    assert store.read("test_prices", "prices").columns == ["id"] and store.staged(staged).count() == 7
    store.publish(staged)
    assert store.read("test_prices", "prices").columns == ["id", "twice"]


def test_managed_tables_are_not_replaced(spark, tmp_path):
    spark.sql("CREATE SCHEMA IF NOT EXISTS test_own")
    spark.sql("DROP TABLE IF EXISTS test_own.kept")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS test_managed LOCATION '{tmp_path}'")
    spark.range(2).write.saveAsTable("test_managed.kept")
    spark.range(3).write.parquet(str(tmp_path / "new"))
    with pytest.raises(ForeignTableError):
        point_to(spark, "test_managed", "kept", str(tmp_path / "new"))
    assert spark.table("test_managed.kept").count() == 2


def _overview(spark, revenue: float):
    return spark.createDataFrame([("2023-01", revenue)], "order_month string, monthly_revenue double")


def _experience(spark, categories: list):
    return spark.createDataFrame([(c, 4.0) for c in categories], "product_category_english string, avg_category_review_score double")


def _other_marts(spark):
    return {
        "gold_operations": spark.createDataFrame([("Sul", 100.0)], "customer_region string, region_on_time_delivery_rate_percentage double"),
        "gold_sellers_performance": spark.createDataFrame(
            [("s", "SP", True, None)],
            "seller_id string, seller_state string, is_high_revenue_low_rating_risk boolean, seller_on_time_delivery_rate_percentage double",
        ),
        "gold_customer_behaviour": spark.createDataFrame([("SP",)], "customer_state string"),
    }


def test_failing_marts_keep_their_earlier_release(spark):
    store = CatalogStore(spark, {warehouse.RELEASED: "test_released"})
    regions = spark.createDataFrame([("SP", "Sudeste")], "state_code string, region string")
    release = lambda revenue, categories: {
        r["table_name"]: r
        for r in warehouse.release_marts(
            {"gold_business_overview": _overview(spark, revenue), "gold_customer_experience": _experience(spark, categories), **_other_marts(spark)},
            regions,
            store,
        ).collect()
    }
    first = release(10.0, ["a", "a", None])
    assert first["gold_business_overview"]["released"] and first["gold_business_overview"]["checks"] == 1
    failed = first["gold_customer_experience"]
    assert failed["failed_checks"] == "product_category_english.not_null, product_category_english.unique"
    assert (failed["released"], failed["row_count"], failed["checks"]) == (False, 3, 3)
    assert not spark.catalog.tableExists("test_released.gold_customer_experience")
    assert first["gold_customer_behaviour"]["checks"] == 0 and first["gold_customer_behaviour"]["released"]

    second = release(-1.0, ["a"])
    assert second["gold_business_overview"]["failed_checks"] == "monthly_revenue.non_negative"
    assert store.read(warehouse.RELEASED, "gold_business_overview").first()["monthly_revenue"] == 10.0
    assert store.read(warehouse.RELEASED, "gold_customer_experience").count() == 1


def test_release_of_a_delivery(spark, tiny):
    rows = {r["table_name"]: r for r in jobs.audited_mart_release(spark, tiny).collect()}
    assert len(rows) == 5 and sum(r["checks"] for r in rows.values()) == 13
    again = {r["table_name"]: r for r in jobs.audited_mart_release(spark, tiny).collect()}
    assert rows == again
    for name, row in rows.items():
        assert row["released"] == (row["failed_checks"] == "")
        if row["released"]:
            assert spark.table(f"released.{name}").count() == row["row_count"]
