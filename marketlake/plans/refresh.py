"""Building the stored layers: the full refresh, and incremental upserts of enriched orders.

``refresh_layers`` stores the lookup, then all nine bronze tables, then reads bronze back to
build the four silver tables, then reads silver back to build the five marts. Each layer is
fully written before the next one reads it, every table is replaced in full, and the result is
the stored row count of each table. The build is deterministic, so a rerun (also after a stop
part-way) leaves identical tables.

``merge_orders_batch`` keeps ``silver_orders_enriched`` current from batches of new or changed
orders and payments. The table is partitioned by purchase month; a batch replaces only the
months it touches, with the stored rows of those months minus the batch's orders plus the
batch's freshly enriched orders, so applying a batch again changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.expressions import month_label
from marketlake.plans import business, customers, experience, operations, sellers, silver
from marketlake.sources.bronze import bronze_copy, load_state_regions
from marketlake.sources.catalog import CatalogStore, SourceCatalog
from marketlake.sources.readers import SourceFolder
from marketlake.sources.schemas import BRONZE_TABLES
from marketlake.sources.store import TableStore, shared_folder

# What the marts read of each silver table.
MART_COLUMNS = {
    "silver_orders_enriched": [
        "order_id",
        "order_status",
        "purchased_at",
        "total_order_value",
        "is_installment_payment",
        "actual_delivery_days",
        "delivery_delay_days",
        "is_delivered_on_time",
    ],
    "silver_order_items_details": ["order_id", "seller_id", "price", "seller_state", "product_category_english"],
    "silver_reviews_aggregated": ["order_id", "avg_review_score"],
    "silver_customer_orders_sequenced": [
        "order_id",
        "customer_unique_id",
        "customer_state",
        "customer_region",
        "customer_order_sequence",
    ],
}


def build_silver(bronze: dict[str, DataFrame], regions: DataFrame) -> dict[str, DataFrame]:
    """The four silver tables from stored bronze tables and the stored lookup."""
    return {
        "silver_orders_enriched": silver.silver_orders_enriched(
            bronze["bronze_orders"], bronze["bronze_order_payments"]
        ),
        "silver_order_items_details": silver.silver_order_items_details(
            bronze["bronze_order_items"],
            bronze["bronze_products"],
            bronze["bronze_category_translation"],
            bronze["bronze_sellers"],
        ),
        "silver_reviews_aggregated": silver.silver_reviews_aggregated(
            bronze["bronze_order_reviews"]
        ),
        "silver_customer_orders_sequenced": silver.silver_customer_orders_sequenced(
            bronze["bronze_customers"], bronze["bronze_orders"], regions
        ),
    }


@contextmanager
def dealt_by_order(stored_silver: dict[str, DataFrame]) -> Iterator[dict[str, DataFrame]]:
    """The silver tables for building marts, each dealt to tasks by order and kept on the executors' disks meanwhile.

    All marts group and join these tables by order. Dealt once, no table moves again for each of those steps.
    """
    parts = int(next(iter(stored_silver.values())).sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = {
        name: table.select(*MART_COLUMNS[name]).repartition(parts, "order_id").persist(StorageLevel.DISK_ONLY)
        for name, table in stored_silver.items()
    }
    try:
        yield dealt
    finally:
        for table in dealt.values():
            table.unpersist()


def build_gold(stored_silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five marts from stored silver tables."""
    enriched = stored_silver["silver_orders_enriched"]
    details = stored_silver["silver_order_items_details"]
    ratings = stored_silver["silver_reviews_aggregated"]
    sequenced = stored_silver["silver_customer_orders_sequenced"]
    return {
        "gold_business_overview": business.gold_business_overview(enriched, details).select(*business.OVERVIEW_COLUMNS),
        "gold_customer_behaviour": customers.gold_customer_behaviour(sequenced, enriched),
        "gold_operations": operations.gold_operations(sequenced, enriched, details),
        "gold_sellers_performance": sellers.gold_sellers_performance(details, enriched, ratings).select(*sellers.SELLER_COLUMNS),
        "gold_customer_experience": experience.gold_customer_experience(details, ratings, enriched),
    }


def build_layers(sources: SourceFolder | SourceCatalog, regions: DataFrame, store: TableStore | CatalogStore) -> list[tuple[str, str]]:
    """Store seed, bronze, silver and gold in dependency order; returns the layer and name of each table.

    The tables of one layer are independent of each other and are written as concurrent jobs;
    a layer starts only after every table of the previous layer is stored.
    """
    seed = store.write_all({"state_regions": regions}, "seed")
    bronze = store.write_all(
        {table: bronze_copy(sources.table(source), source) for source, table in BRONZE_TABLES.items()},
        "bronze",
    )
    stored_silver = store.write_all(build_silver(bronze, seed["state_regions"]), "silver")
    with dealt_by_order(stored_silver) as dealt:
        gold = store.write_all(build_gold(dealt), "gold")
    layers = {"seed": seed, "bronze": bronze, "silver": stored_silver, "gold": gold}
    return [(layer, name) for layer, tables in layers.items() for name in tables]


def refresh_layers(sources: SourceFolder, store: TableStore) -> DataFrame:
    """Store every layer in full; one row count per table."""
    regions = load_state_regions(sources.spark, sources.path("state_regions"))
    counts = [
        store.read(layer, table).agg(
            F.lit(layer).alias("layer"),
            F.lit(table).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
        )
        for layer, table in build_layers(sources, regions, store)
    ]
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- incremental enriched orders

MONTH_COLUMN = "purchase_month"
EMPTY_COLUMN = "month_is_empty"


def enriched_batch(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Enriched rows of a batch of orders, from the batch's orders and their payments."""
    own_payments = payments.join(orders.select("order_id"), "order_id", "left_semi")
    enriched = silver.silver_orders_enriched(orders, own_payments)
    month = F.coalesce(month_label(F.col("purchased_at")), F.lit("unknown"))
    return enriched.withColumn(EMPTY_COLUMN, F.lit(False)).withColumn(MONTH_COLUMN, month)


def payments_by_month(orders: DataFrame, payments: DataFrame, path: str) -> DataFrame:
    """Payments stored under ``path`` by the purchase month of their order, so a batch reads only its own."""
    month = F.date_format("order_purchase_timestamp", "yyyy-MM").alias(MONTH_COLUMN)
    split = payments.join(orders.select("order_id", month).distinct(), "order_id")
    split.write.partitionBy(MONTH_COLUMN).parquet(path)
    return payments.sparkSession.read.schema(split.schema).parquet(path)


def _stored_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table_path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def merge_orders_batch(
    spark: SparkSession, table_path: str, orders: DataFrame, payments: DataFrame
) -> None:
    """Upsert one batch of orders (with their payments) by order id into the stored table.

    Rewrites the purchase months of the batch and those in which its orders are stored so far, so an
    order whose purchase date changed moves and is never stored twice. A month that loses its last
    order keeps a row that marks it as empty. The replacement rows are checkpointed before the write
    because they are computed from the partitions being replaced.
    """
    staged = enriched_batch(orders, payments)
    current = _stored_table(spark, table_path)
    if current is not None:
        shared_folder(spark)
        ids = staged.select("order_id")
        before = current.join(ids, "order_id", "left_semi").select(MONTH_COLUMN)
        months = before.union(staged.select(MONTH_COLUMN)).distinct().checkpoint(eager=True)
        touched = [row[0] for row in months.collect()]  # named, so no other month's files are read
        kept = current.filter(~F.col(EMPTY_COLUMN) & F.col(MONTH_COLUMN).isin(touched))
        kept = kept.join(ids, "order_id", "left_anti")
        staged = kept.unionByName(staged).checkpoint(eager=True)
        emptied = months.join(staged, MONTH_COLUMN, "left_anti").withColumn(EMPTY_COLUMN, F.lit(True))
        staged = staged.unionByName(emptied, allowMissingColumns=True)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH_COLUMN)
        .parquet(table_path)
    )


def read_enriched_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored enriched orders without the partition column."""
    stored = spark.read.parquet(table_path).filter(~F.col(EMPTY_COLUMN))
    return stored.select(*silver.ENRICHED_COLUMNS)


# After every batch is applied, the table equals the full silver build.
INCREMENTAL_ORDERS_ENRICHED_MERGE_SQL = silver.SILVER_ORDERS_ENRICHED_SQL
