"""Products to show beside a product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.ranking import top_k_per_group


def product_recommendations(items: DataFrame, categories: DataFrame, k: int = 5) -> DataFrame:
    """For every product the ``k`` best others: those bought with it most often, then its category's best sellers.

    ``categories`` holds the products of the catalogue with their ``product_category_english``. Ties go to the
    product in more orders, then to the smaller id. Equal baskets are counted before they are cut into pairs, and each
    category offers its ``k + 1`` best sellers only: a product with fewer than ``k`` partners never needs more.
    """
    catalogue = categories.groupBy("product_id").agg(F.min("product_category_english").alias("product_category_english"))
    sold = items.select("order_id", "product_id").join(catalogue.select("product_id"), "product_id", "left_semi")
    popularity = sold.groupBy(F.col("product_id").alias("sold_id")).agg(F.count_distinct("order_id").alias("orders"))
    ranked = catalogue.join(popularity, F.col("product_id") == F.col("sold_id"), "left").select(
        F.col("product_id").alias("recommended_product_id"), "product_category_english", F.coalesce("orders", F.lit(0)).alias("orders")
    )
    best = [F.desc("orders_together"), F.desc("orders"), F.asc("recommended_product_id")]

    baskets = sold.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("basket")).filter(F.size("basket") > 1)
    counted = baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("n"))
    pairs = counted.select("n", "basket", F.explode("basket").alias("product_id"))
    pairs = pairs.select("n", "product_id", F.explode("basket").alias("recommended_product_id")).filter("product_id <> recommended_product_id")
    together = pairs.groupBy("product_id", "recommended_product_id").agg(F.sum("n").alias("orders_together"))
    together = together.join(ranked.drop("product_category_english"), "recommended_product_id")
    partners = top_k_per_group(together, ["product_id"], best, k).drop("rank")

    shelves = top_k_per_group(
        ranked.filter("product_category_english IS NOT NULL"),
        ["product_category_english"],
        [F.desc("orders"), F.asc("recommended_product_id")],
        k + 1,
    ).drop("rank")
    others = catalogue.join(shelves, "product_category_english").filter("product_id <> recommended_product_id")
    others = others.select("product_id", "recommended_product_id", F.lit(0).cast("long").alias("orders_together"), "orders")

    offered = partners.unionByName(others).groupBy("product_id", "recommended_product_id").agg(
        F.max("orders_together").alias("orders_together"), F.max("orders").alias("orders")
    )
    return top_k_per_group(offered, ["product_id"], best, k).select("product_id", "rank", "recommended_product_id", "orders_together")


# All candidates of every product, ranked at once.
PRODUCT_RECOMMENDATIONS_SQL = """
WITH catalogue AS (
    SELECT product_id, coalesce(product_category_name_english, product_category_name) AS category
    FROM products LEFT JOIN category_translation USING (product_category_name)
), sold AS (SELECT DISTINCT order_id, product_id FROM order_items JOIN catalogue USING (product_id)),
popularity AS (SELECT product_id, count(*) AS orders FROM sold GROUP BY product_id),
candidates AS (
    SELECT a.product_id AS product, b.product_id AS other, count(*) AS together
    FROM sold a JOIN sold b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2
    UNION ALL
    SELECT a.product_id, b.product_id, 0 FROM catalogue a JOIN catalogue b ON a.category = b.category AND a.product_id <> b.product_id
), merged AS (SELECT product, other, max(together) AS together FROM candidates GROUP BY 1, 2),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY product ORDER BY together DESC, coalesce(orders, 0) DESC, other) AS place
    FROM merged LEFT JOIN popularity ON other = product_id
)
SELECT product AS product_id, CAST(place AS INTEGER) AS rank, other AS recommended_product_id, CAST(together AS BIGINT) AS orders_together
FROM placed WHERE place <= 5"""
