"""Estimates with stated error bounds, sampling and demand clustering.

Distinct counts use HyperLogLog++ sketches and percentiles use Greenwald-Khanna summaries, both
merged map-side, so neither keeps a group's rows in memory. Frequent products are counted with
map-side combining, which is exact and ships one row per product per task. The stratified
sample draws an exact-size, seeded, uniform sample per stratum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.expressions import month_label
from marketlake.operators.geo import Box, weighted_kmeans, zip_centroids
from marketlake.operators.ranking import sequence_within
from marketlake.plans.silver import DELIVERED
from marketlake.sources.store import shared_folder

# Relative standard deviation of the distinct-count sketch: 1%, so a 5% bound is five sigma.
DISTINCT_RSD = 0.01
# Percentile summary accuracy: rank error at most 1/10000 of the rows.
PERCENTILE_ACCURACY = 10_000

SELLER_REVENUE_PERCENTILES = [0.25, 0.5, 0.75, 0.9, 0.99]
UNKNOWN_CUSTOMER_STRATUM = "(unknown customer)"


def approx_distinct_buyers_by_state_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimated distinct persons per purchase month and customer state (NULL state kept)."""
    return (
        orders.select("customer_id", month_label(F.col("order_purchase_timestamp")).alias("order_month"))
        .join(customers.select("customer_id", "customer_state", "customer_unique_id"), "customer_id")
        .groupBy("order_month", "customer_state")
        .agg(F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).alias("approx_buyers"))
    )


def approx_seller_revenue_percentiles(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Approximate percentiles of seller revenue over items of known orders, any status."""
    revenue = (
        items.select("order_id", "seller_id", "price")
        .join(orders.select("order_id"), "order_id", "left_semi")
        .groupBy("seller_id")
        .agg(F.sum("price").alias("revenue"))
    )
    summary = revenue.agg(
        F.percentile_approx(
            F.col("revenue").cast("double"), SELLER_REVENUE_PERCENTILES, PERCENTILE_ACCURACY
        ).alias("values"),
        F.count(F.lit(1)).alias("sellers"),
    )
    return summary.select(
        F.explode(
            F.arrays_zip(
                F.array(*[F.lit(p) for p in SELLER_REVENUE_PERCENTILES]).alias("percentile"),
                F.col("values").alias("value"),
            )
        ).alias("p"),
        "sellers",
    ).select(
        F.col("p.percentile").alias("percentile"), F.col("p.value").alias("value"), "sellers"
    )


def approx_delivery_days_percentiles_by_region(
    sequenced: DataFrame, enriched: DataFrame
) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer region."""
    delivered = enriched.filter(
        (F.col("order_status") == DELIVERED) & F.col("actual_delivery_days").isNotNull()
    ).select("order_id", "actual_delivery_days")
    return (
        sequenced.select("order_id", "customer_region")
        .join(delivered, "order_id")
        .groupBy("customer_region")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.percentile_approx("actual_delivery_days", [0.5, 0.9], PERCENTILE_ACCURACY).alias("p"),
        )
        .select(
            "customer_region",
            "orders",
            F.col("p")[0].cast("int").alias("p50_days"),
            F.col("p")[1].cast("int").alias("p90_days"),
        )
    )


def approx_top_products(items: DataFrame, share: float = 0.001) -> DataFrame:
    """Products holding at least ``share`` of all item rows, with their row counts.

    Counts are combined on every map task before the shuffle, which makes them exact at the
    cost of one shuffled row per product and task; the threshold is a scalar subquery.
    """
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_items"))
    total = items.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("approx_items") >= total * F.lit(share))


def stratified_order_sample(
    orders: DataFrame, customers: DataFrame, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """A seeded uniform sample of round(n * fraction) orders from each stratum of n orders.

    The stratum is the customer's state as stored; NULL states form one stratum and orders of
    unknown customers another. Orders are ordered within their stratum by a seeded hash and the
    first round(n * fraction) are kept; the numbering is range-partitioned, so a state holding
    most orders is still spread over many tasks.
    """
    known = customers.select("customer_id", "customer_state", F.lit(True).alias("_known"))
    located = orders.join(known, "customer_id", "left").select(
        F.when(F.col("_known").isNull(), F.lit(UNKNOWN_CUSTOMER_STRATUM))
        .otherwise(F.col("customer_state"))
        .alias("stratum"),
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        F.xxhash64(F.lit(seed), "order_id").alias("_draw"),
    )
    sizes = located.groupBy(F.col("stratum").alias("_stratum")).agg(F.count(F.lit(1)).alias("_n"))
    numbered = sequence_within(
        located, ["stratum"], [F.col("_draw").asc(), F.col("order_id").asc()], "_position"
    )
    keep = F.round(F.col("_n") * F.lit(fraction)).cast("long")
    return (
        numbered.join(sizes, F.col("stratum").eqNullSafe(F.col("_stratum")))
        .filter(F.col("_position") <= keep)
        .select("stratum", "order_id", "customer_id", "order_status", "order_purchase_timestamp")
    )


def delivery_hubs(
    geolocation: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    k: int = 8,
    max_rounds: int = 50,
    box: Box = Box(),
) -> DataFrame:
    """k delivery hubs at the centres of delivered-order demand, by Lloyd's k-means.

    Points are delivered orders located at their customer's zip centroid, in degrees with plain
    Euclidean distance. Start: the centroids of the k prefixes with most orders (ties by prefix).
    Orders of one prefix share a point, so the iteration runs over prefixes weighted by orders.
    """
    spark = orders.sparkSession
    centroids = zip_centroids(geolocation, box).select("zip_code_prefix", "lat", "lng")
    demand = (
        orders.filter(F.col("order_status") == DELIVERED)
        .select("customer_id")
        .join(customers.select("customer_id", "customer_zip_code_prefix"), "customer_id")
        .groupBy(F.col("customer_zip_code_prefix").alias("zip_code_prefix"))
        .agg(F.count(F.lit(1)).alias("weight"))
        .join(centroids, "zip_code_prefix")
    )
    shared_folder(spark)
    points = demand.checkpoint(eager=True)
    start = points.orderBy(F.desc("weight"), F.asc("zip_code_prefix")).limit(k).collect()
    centres = [(row["lat"], row["lng"]) for row in start]
    final, totals, rounds = weighted_kmeans(points.select("lat", "lng", "weight"), centres, max_rounds)
    rows = [(i + 1, lat, lng, totals[i], rounds) for i, (lat, lng) in enumerate(final)]
    return spark.createDataFrame(rows, "hub int, lat double, lng double, orders bigint, rounds int")
