"""The bronze, silver and gold layers over one delivery of raw sources.

``Layers`` builds each table lazily from a source folder and keeps it for reuse, so the marts of
one run share their silver inputs. Times are read in UTC: months, days and day spans are UTC
calendar units whatever the cluster's default zone.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans import business, customers, experience, operations, sellers, silver
from marketlake.sources.bronze import load_state_regions
from marketlake.sources.readers import SourceFolder
from marketlake.sources.store import TableStore, new_run_folder, use_utc


class Layers:
    """Silver and gold tables computed from the raw sources in ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, late_is_false: bool = False):
        use_utc(spark)
        self.spark = spark
        self.sources = SourceFolder(spark, source_dir)
        self.late_is_false = late_is_false

    @cached_property
    def regions(self) -> DataFrame:
        return load_state_regions(self.spark, self.sources.path("state_regions"))

    @cached_property
    def enriched(self) -> DataFrame:
        s = self.sources
        return silver.silver_orders_enriched(s.shop_orders, s.order_payments, self.late_is_false)

    @cached_property
    def details(self) -> DataFrame:
        s = self.sources
        return silver.silver_order_items_details(
            s.order_items, s.products, s.category_translation, s.sellers
        )

    @cached_property
    def ratings(self) -> DataFrame:
        return silver.silver_reviews_aggregated(self.sources.order_reviews)

    @cached_property
    def located(self) -> DataFrame:
        """Orders with their person, state and region; unlike ``sequenced``, nothing is numbered."""
        s = self.sources
        return silver.customer_order_regions(s.customers, s.shop_orders, self.regions)

    @cached_property
    def sequenced(self) -> DataFrame:
        s = self.sources
        return silver.silver_customer_orders_sequenced(s.customers, s.shop_orders, self.regions)

    def gold_business_overview(self, count_order_once: bool = False) -> DataFrame:
        return business.gold_business_overview(self.enriched, self.details, count_order_once)

    def gold_customer_behaviour(self) -> DataFrame:
        return customers.gold_customer_behaviour(self.sequenced, self.enriched)

    def gold_operations(self, empty_label: str = "") -> DataFrame:
        return operations.gold_operations(
            self.located, self.enriched, self.details, empty_label=empty_label
        )

    def gold_sellers_performance(self) -> DataFrame:
        return sellers.gold_sellers_performance(self.details, self.enriched, self.ratings)

    def gold_customer_experience(self) -> DataFrame:
        return experience.gold_customer_experience(self.details, self.ratings, self.enriched)

    def store(self, purpose: str) -> TableStore:
        """A table store in a fresh folder of the shared workspace."""
        return TableStore(self.spark, new_run_folder(self.spark, purpose))
