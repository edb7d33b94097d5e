"""Bronze copies and the seed lookup as exact round trips, and the schema checks of the reader."""

from __future__ import annotations

import os
import tempfile

import pytest
from compare import diff_rows
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.plans import quality
from marketlake.sources import bronze
from marketlake.sources.readers import MissingColumnsError, SourceFolder, read_declared
from marketlake.sources.schemas import BRONZE_TABLES, SOURCE_SCHEMAS
from marketlake.sources.store import TableStore

JOB_OF_SOURCE = {
    "shop_orders": jobs.bronze_orders,
    "customers": jobs.bronze_customers,
    "order_items": jobs.bronze_order_items,
    "order_payments": jobs.bronze_order_payments,
    "order_reviews": jobs.bronze_order_reviews,
    "products": jobs.bronze_products,
    "sellers": jobs.bronze_sellers,
    "geolocation": jobs.bronze_geolocation,
    "category_translation": jobs.bronze_category_translation,
}


@pytest.mark.parametrize("source", sorted(BRONZE_TABLES))
def test_bronze_copy_is_the_source_as_a_multiset(spark, odd, source):
    stored = JOB_OF_SOURCE[source](spark, odd)
    raw = spark.read.parquet(os.path.join(odd, f"{source}.parquet"))
    assert stored.columns == raw.columns
    assert stored.schema == read_declared(spark, os.path.join(odd, f"{source}.parquet"), SOURCE_SCHEMAS[source], source).schema
    assert not diff_rows([tuple(r) for r in stored.collect()], [tuple(r) for r in raw.collect()])


def test_missing_required_column_fails_and_extra_columns_pass(spark, tiny):
    folder = tempfile.mkdtemp(prefix="sources-")
    orders = SourceFolder(spark, tiny).shop_orders
    orders.drop("order_status").write.parquet(os.path.join(folder, "shop_orders.parquet"))
    with pytest.raises(MissingColumnsError):
        SourceFolder(spark, folder).shop_orders
    extra = orders.withColumn("channel", F.lit("app"))
    extra.write.parquet(os.path.join(folder, "orders_with_channel.parquet"))
    copied = bronze.bronze_orders(
        read_declared(spark, os.path.join(folder, "orders_with_channel.parquet"), SOURCE_SCHEMAS["shop_orders"], "shop_orders")
    )
    assert copied.columns[-1] == "channel" and copied.count() == orders.count()


def test_seed_csv_keeps_accents_and_spaces(spark):
    # Lookup rows made up for the test, with accents and a padded name.
    folder = tempfile.mkdtemp(prefix="seed-")
    path = os.path.join(folder, "state_regions.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("state_code,state_name,region\nSP,São Paulo,Southeast\nPA, Pará ,North\n")
    rows = sorted(tuple(r) for r in bronze.load_state_regions(spark, path).collect())
    assert rows == [("PA", " Pará ", "North"), ("SP", "São Paulo", "Southeast")]


def test_seed_job_round_trips_the_lookup(spark, small):
    stored = jobs.seed_state_regions(spark, small)
    raw = spark.read.parquet(os.path.join(small, "state_regions.parquet"))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, raw.collect()))


def test_store_replaces_tables_in_full(spark, tiny):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    sellers = SourceFolder(spark, tiny).sellers
    store.write(sellers, "bronze", "bronze_sellers")
    again = store.write(sellers.limit(3), "bronze", "bronze_sellers")
    assert again.count() == 3


def test_validated_and_quarantined_orders_cover_every_order_once(spark, odd):
    sources = SourceFolder(spark, odd)
    store = TableStore(spark, tempfile.mkdtemp(prefix="validation-"))
    clean, quarantined = quality.split_validated_orders(sources.shop_orders, sources.customers, store)
    clean_ids = {r[0] for r in clean.select("order_id").collect()}
    held_ids = {r[0] for r in quarantined.select("order_id").collect()}
    assert not clean_ids & held_ids
    assert len(clean_ids) + len(held_ids) == sources.shop_orders.count()
    assert quarantined.filter(F.col("reasons") == "").count() == 0
    assert "reasons" not in clean.columns
