"""Where sellers are missing: how far items travel, and how near the closest seller of their category is."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.expressions import round_double
from marketlake.operators.geo import Box, great_circle_km, zip_centroids
from marketlake.plans.silver import DELIVERED
from marketlake.sources.store import shared_folder

_AT_ONCE = 1 << 20  # distances held in memory


def nearest_places(wanted: DataFrame, offered: DataFrame, category: str, pieces: int = 16) -> DataFrame:
    """Each distinct place of ``wanted`` with the nearest place of ``offered`` in its category, as ``near_lat`` and ``near_lng``.

    Both have ``category``, ``lat`` and ``lng``. All places of a category are compared, so the answer is exact. Places are
    zip prefixes rather than customers or sellers: there are at most 100,000, however much is sold. The wanted places of a
    category are dealt into ``pieces``, so a category that sells everywhere is worked on by many tasks.
    """
    piece = F.pmod(F.hash("lat", "lng"), F.lit(pieces)).alias("piece")
    here = wanted.select(category, "lat", "lng").distinct().select(category, piece, "lat", "lng")
    there = offered.select(category, "lat", "lng").distinct()
    own = [F.col(c).alias(c) for c in (category, "lat", "lng")]  # both sides may come from one table
    there = there.select(*own, F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))).alias("piece"))
    schema = f"{category} string, lat double, lng double, near_lat double, near_lng double"

    def on_sphere(places: pa.Table) -> np.ndarray:
        lat, lng = (np.radians(places.column(c).to_numpy()) for c in ("lat", "lng"))
        return np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)])

    def closest(near: np.ndarray, far: np.ndarray) -> np.ndarray:
        step = max(1, _AT_ONCE // far.shape[1])
        found = []
        for start in range(0, near.shape[1], step):
            piece = near[:, start : start + step]
            found.append(sum((piece[axis][:, None] - far[axis][None, :]) ** 2 for axis in range(3)).argmin(axis=1))
        return np.concatenate(found)

    def compared(left: pa.Table, right: pa.Table) -> pa.Table:
        columns = [left.column(c) for c in (category, "lat", "lng")]
        if not left.num_rows or not right.num_rows:
            nothing = pa.nulls(left.num_rows, pa.float64())
            return pa.table([*columns, nothing, nothing], names=names)
        chosen = right.take(pa.array(closest(on_sphere(left), on_sphere(right))))
        return pa.table([*columns, chosen.column("lat"), chosen.column("lng")], names=names)

    names = [category, "lat", "lng", "near_lat", "near_lng"]
    return here.groupBy(category, "piece").cogroup(there.groupBy(category, "piece")).applyInArrow(compared, schema)


def nearest_seller_distance(
    details: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame, box: Box = Box()
) -> DataFrame:
    """Per customer state and category: delivered items, their mean way in km, and the mean way from the nearest seller.

    Distances run between the centroids of zip prefixes; items whose seller or customer has none are left out. Any seller
    who ever sold an item of the category counts as near. Items are added up per customer place before places are compared.
    """
    category = "product_category_english"
    centroids = zip_centroids(geolocation, box).select("zip_code_prefix", "lat", "lng")
    seller_at = sellers.join(centroids, F.col("seller_zip_code_prefix") == F.col("zip_code_prefix")).select(
        "seller_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")
    )
    customer_at = customers.join(centroids, F.col("customer_zip_code_prefix") == F.col("zip_code_prefix")).select(
        "customer_id", "customer_state", "lat", "lng"
    )
    sold = details.filter(F.col(category).isNotNull()).groupBy("order_id", "seller_id", category).agg(F.count(F.lit(1)).alias("n"))
    placed = sold.join(seller_at, "seller_id")
    delivered = orders.filter(F.col("order_status") == DELIVERED).select("order_id", "customer_id").join(customer_at, "customer_id")
    way = great_circle_km(F.col("s_lat"), F.col("s_lng"), F.col("lat"), F.col("lng"))
    demand = placed.join(delivered, "order_id").groupBy("customer_state", category, "lat", "lng").agg(
        F.sum("n").alias("items"), F.sum(F.col("n") * way).alias("km")
    )
    shared_folder(demand.sparkSession)
    demand = demand.checkpoint(eager=True)  # read for its places and for its items
    nearest = nearest_places(demand, placed.select(category, F.col("s_lat").alias("lat"), F.col("s_lng").alias("lng")), category)
    shortest = great_circle_km(F.col("near_lat"), F.col("near_lng"), F.col("lat"), F.col("lng"))
    return (
        demand.join(nearest, [category, "lat", "lng"])
        .groupBy("customer_state", category)
        .agg(
            F.sum("items").alias("items"),
            round_double(F.sum("km") / F.sum("items")).alias("avg_distance_km"),
            round_double(F.sum(F.col("items") * shortest) / F.sum("items")).alias("avg_nearest_km"),
        )
    )


# Every item with all sellers of its category.
NEAREST_SELLER_DISTANCE_SQL = """
WITH points AS (
    SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng FROM geolocation
    WHERE geolocation_lat BETWEEN -35 AND 6 AND geolocation_lng BETWEEN -75 AND -30
), places AS (SELECT zip, radians(avg(lat)) AS lat, radians(avg(lng)) AS lng FROM points GROUP BY zip),
sold AS (
    SELECT order_id, coalesce(product_category_name_english, product_category_name) AS category, lat, lng
    FROM order_items JOIN products USING (product_id) LEFT JOIN category_translation USING (product_category_name)
    JOIN sellers USING (seller_id) JOIN places ON zip = seller_zip_code_prefix
), offered AS (SELECT DISTINCT category, lat, lng FROM sold),
bought AS (
    SELECT customer_state, category, s.lat AS s_lat, s.lng AS s_lng, p.lat, p.lng
    FROM sold s JOIN shop_orders USING (order_id) JOIN customers USING (customer_id) JOIN places p ON p.zip = customer_zip_code_prefix
    WHERE order_status = 'delivered' AND category IS NOT NULL
), wanted AS (SELECT DISTINCT category, lat, lng FROM bought),
nearest AS (
    SELECT w.category, w.lat, w.lng,
           min(12742 * asin(sqrt(sin((o.lat - w.lat) / 2) ** 2 + cos(o.lat) * cos(w.lat) * sin((o.lng - w.lng) / 2) ** 2))) AS km
    FROM wanted w JOIN offered o ON w.category = o.category GROUP BY ALL
)
SELECT customer_state, b.category AS product_category_english, count(*) AS items,
       round(avg(12742 * asin(sqrt(sin((b.lat - s_lat) / 2) ** 2 + cos(b.lat) * cos(s_lat) * sin((b.lng - s_lng) / 2) ** 2))), 2) AS avg_distance_km,
       round(avg(km), 2) AS avg_nearest_km
FROM bought b JOIN nearest n ON b.category = n.category AND b.lat = n.lat AND b.lng = n.lng GROUP BY 1, 2"""
