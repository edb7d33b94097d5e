"""Bronze layer: raw sources copied unchanged after a schema check.

Bronze keeps every row exactly as delivered (repeats, NULLs, odd spellings, long texts), so that
every later layer can be rebuilt from it and every data-quality finding can be traced back to a
stored raw row. The copy is a narrow scan-and-write: no shuffle, parallel over input splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.sources.readers import SourceFolder, read_declared, read_lookup_csv, require_columns
from marketlake.sources.schemas import BRONZE_TABLES, SOURCE_SCHEMAS
from marketlake.sources.store import TableStore


def bronze_copy(source: DataFrame, name: str) -> DataFrame:
    """The source unchanged, after checking that it carries the declared columns of ``name``."""
    require_columns(source.schema, SOURCE_SCHEMAS[name], name)
    return source


def bronze_orders(orders: DataFrame) -> DataFrame:
    return bronze_copy(orders, "shop_orders")


def bronze_customers(customers: DataFrame) -> DataFrame:
    return bronze_copy(customers, "customers")


def bronze_order_items(items: DataFrame) -> DataFrame:
    return bronze_copy(items, "order_items")


def bronze_order_payments(payments: DataFrame) -> DataFrame:
    return bronze_copy(payments, "order_payments")


def bronze_order_reviews(reviews: DataFrame) -> DataFrame:
    return bronze_copy(reviews, "order_reviews")


def bronze_products(products: DataFrame) -> DataFrame:
    return bronze_copy(products, "products")


def bronze_sellers(sellers: DataFrame) -> DataFrame:
    return bronze_copy(sellers, "sellers")


def bronze_geolocation(geolocation: DataFrame) -> DataFrame:
    return bronze_copy(geolocation, "geolocation")


def bronze_category_translation(translation: DataFrame) -> DataFrame:
    return bronze_copy(translation, "category_translation")


def load_state_regions(spark: SparkSession, path: str) -> DataFrame:
    """The state-to-region lookup, all text, accents kept byte for byte.

    The lookup may be kept as a UTF-8 CSV file with a header or as Parquet.
    """
    declared = SOURCE_SCHEMAS["state_regions"]
    if path.lower().endswith(".csv"):
        return read_lookup_csv(spark, path, declared)
    return read_declared(spark, path, declared, "state_regions").select(*declared.fieldNames())


def store_bronze(sources: SourceFolder, store: TableStore, source_name: str) -> DataFrame:
    """Copy one raw source into bronze, replacing the stored table, and return the stored rows."""
    table = BRONZE_TABLES[source_name]
    return store.write(bronze_copy(sources.table(source_name), source_name), "bronze", table)


def store_seed(spark: SparkSession, path: str, store: TableStore) -> DataFrame:
    """Load the lookup and replace the stored seed table with it."""
    return store.write(load_state_regions(spark, path), "seed", "state_regions")


def _copy_sql(name: str) -> str:
    columns = [
        f"timezone('UTC', {f.name}) AS {f.name}" if f.dataType.typeName() == "timestamp" else f.name
        for f in SOURCE_SCHEMAS[name].fields
    ]
    return f"SELECT {', '.join(columns)} FROM {name}"


# Each bronze table in plain SQL: the source unchanged, timestamps as UTC wall-clock time.
BRONZE_ORDERS_SQL = _copy_sql("shop_orders")
BRONZE_CUSTOMERS_SQL = _copy_sql("customers")
BRONZE_ORDER_ITEMS_SQL = _copy_sql("order_items")
BRONZE_ORDER_PAYMENTS_SQL = _copy_sql("order_payments")
BRONZE_ORDER_REVIEWS_SQL = _copy_sql("order_reviews")
BRONZE_PRODUCTS_SQL = _copy_sql("products")
BRONZE_SELLERS_SQL = _copy_sql("sellers")
BRONZE_GEOLOCATION_SQL = _copy_sql("geolocation")
BRONZE_CATEGORY_TRANSLATION_SQL = _copy_sql("category_translation")
SEED_STATE_REGIONS_SQL = _copy_sql("state_regions")

# The bronze statements by bronze table name.
BRONZE_SQL = {
    "bronze_orders": BRONZE_ORDERS_SQL,
    "bronze_customers": BRONZE_CUSTOMERS_SQL,
    "bronze_order_items": BRONZE_ORDER_ITEMS_SQL,
    "bronze_order_payments": BRONZE_ORDER_PAYMENTS_SQL,
    "bronze_order_reviews": BRONZE_ORDER_REVIEWS_SQL,
    "bronze_products": BRONZE_PRODUCTS_SQL,
    "bronze_sellers": BRONZE_SELLERS_SQL,
    "bronze_geolocation": BRONZE_GEOLOCATION_SQL,
    "bronze_category_translation": BRONZE_CATEGORY_TRANSLATION_SQL,
}
