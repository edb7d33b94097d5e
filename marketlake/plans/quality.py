"""Data quality: the declared checks on the gold marts, and audits of the raw sources.

``quality_report`` runs the thirteen checks declared for the marts and reports each violation
count in one table. The source audits (referential integrity, exact repeats, status consistency,
payment reconciliation, freshness, quarantine) explain where the marts' surprises come from.
Every audit is a handful of aggregations; none brings rows to the Spark driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.expressions import MONEY_SUM
from marketlake.operators.checks import (
    check_non_negative,
    check_not_null,
    check_range,
    check_relationship,
    check_unique,
    distinct_row_count,
)
from marketlake.plans import sellers
from marketlake.sources.readers import SourceFolder
from marketlake.sources.store import TableStore
from marketlake.sources.schemas import SOURCE_SCHEMAS

# The checks declared on the marts: table, column, check.
DECLARED_CHECKS = [
    ("gold_operations", "customer_region", "not_null"),
    ("gold_operations", "customer_region", "unique"),
    ("gold_operations", "region_on_time_delivery_rate_percentage", "not_null"),
    ("gold_sellers_performance", "seller_id", "unique"),
    ("gold_sellers_performance", "seller_id", "not_null"),
    ("gold_sellers_performance", "seller_state", "not_null"),
    ("gold_sellers_performance", "seller_state", "relationships"),
    ("gold_sellers_performance", "is_high_revenue_low_rating_risk", "not_null"),
    ("gold_sellers_performance", "seller_on_time_delivery_rate_percentage", "range"),
    ("gold_customer_experience", "product_category_english", "unique"),
    ("gold_customer_experience", "product_category_english", "not_null"),
    ("gold_customer_experience", "avg_category_review_score", "not_null"),
    ("gold_business_overview", "monthly_revenue", "non_negative"),
]


def _violations(table: DataFrame, column: str, check: str, regions: DataFrame) -> DataFrame:
    if check == "not_null":
        return check_not_null(table, column)
    if check == "unique":
        return check_unique(table, column)
    if check == "relationships":
        return check_relationship(table, column, regions, "state_code")
    if check == "range":
        return check_range(table, column, 0, 100)
    if check == "non_negative":
        return check_non_negative(table, column)
    raise ValueError(f"unknown check {check!r}")


def quality_report(marts: Mapping[str, DataFrame], regions: DataFrame) -> DataFrame:
    """One row per declared check: table, column, check, violation count and pass flag.

    ``marts`` maps mart names to their stored tables; a failing check is reported, not raised.
    """
    rows = [
        _violations(marts[table], column, check, regions).agg(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(check).alias("check_name"),
            F.count(F.lit(1)).alias("violations"),
        )
        for table, column, check in DECLARED_CHECKS
    ]
    report = reduce(DataFrame.unionByName, rows)
    return report.withColumn("passed", F.col("violations") == 0)


# ---------------------------------------------------------------- raw source audits

# Links between raw sources: child table, child column, parent table, parent column.
SOURCE_LINKS = [
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("customers", "customer_state", "state_regions", "state_code"),
    ("sellers", "seller_state", "state_regions", "state_code"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
]


def link_integrity(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """One row: child rows with a value, orphan rows, distinct orphan values and NULL rows."""
    keys = parent.select(F.col(parent_column).alias("_key")).distinct().withColumn("_hit", F.lit(1))
    value = F.col("_value")
    orphan = value.isNotNull() & F.col("_hit").isNull()
    joined = child.select(F.col(column).alias("_value")).join(
        keys, F.col("_value") == F.col("_key"), "left"
    )
    return joined.agg(
        F.count(value).alias("child_rows"),
        F.count(F.when(orphan, F.lit(1))).alias("orphan_rows"),
        F.count_distinct(F.when(orphan, value)).alias("orphan_values"),
        F.count(F.when(value.isNull(), F.lit(1))).alias("null_rows"),
    )


def source_referential_integrity(sources: SourceFolder) -> DataFrame:
    """For each link between raw sources, how many child rows and values point to nothing."""
    rows = [
        link_integrity(sources.table(c), cc, sources.table(p), pc).select(
            F.lit(c).alias("child_table"),
            F.lit(cc).alias("child_column"),
            F.lit(p).alias("parent_table"),
            F.lit(pc).alias("parent_column"),
            "child_rows",
            "orphan_rows",
            "orphan_values",
            "null_rows",
        )
        for c, cc, p, pc in SOURCE_LINKS
    ]
    return reduce(DataFrame.unionByName, rows)


def duplicate_rows(df: DataFrame, name: str) -> DataFrame:
    """One row: total rows, distinct rows (NULL equal to NULL) and exact repeats."""
    distinct = distinct_row_count(df)
    total = df.agg(F.count(F.lit(1)).alias("total_rows")).withColumn("distinct_rows", distinct)
    return total.select(
        F.lit(name).alias("source_table"),
        "total_rows",
        "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows"),
    )


def source_duplicate_rows(sources: SourceFolder) -> DataFrame:
    """Per raw source: total rows, distinct rows and exact repeats."""
    return reduce(
        DataFrame.unionByName,
        [duplicate_rows(sources.table(name), name) for name in SOURCE_SCHEMAS],
    )


def order_status_consistency(orders: DataFrame) -> DataFrame:
    """Per status as stored: orders whose timestamps contradict it."""
    purchased = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    return orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(delivered.isNull(), F.lit(1))).alias("missing_delivery"),
        F.count(delivered).alias("has_delivery"),
        F.count(F.when(F.col("order_approved_at").isNull(), F.lit(1))).alias("missing_approval"),
        F.count(F.when(F.col("order_delivered_carrier_date") < purchased, F.lit(1))).alias(
            "carrier_before_purchase"
        ),
        F.count(F.when(delivered < purchased, F.lit(1))).alias("delivered_before_purchase"),
    )


def order_value_reconciliation(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Orders whose payments differ from the price plus freight of their items."""
    item_totals = items.groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("items_total")
    )
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("payments_total"))
    zero = F.lit(0).cast(MONEY_SUM)
    joined = (
        orders.select("order_id")
        .join(item_totals, "order_id", "left")
        .join(paid, "order_id", "left")
        .select(
            "order_id",
            F.coalesce(F.col("items_total").cast(MONEY_SUM), zero).alias("items_total"),
            F.coalesce(F.col("payments_total").cast(MONEY_SUM), zero).alias("payments_total"),
        )
    )
    return joined.filter(F.col("items_total") != F.col("payments_total")).withColumn(
        "difference", (F.col("payments_total") - F.col("items_total")).cast(MONEY_SUM)
    )


# Rules a raw order must pass before it reaches silver, as (reason, violated-when) pairs.
def quarantine_rules(known_customer: Column) -> list[tuple[str, Column]]:
    status = F.col("order_status")
    purchased = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    return [
        ("unknown_customer", ~known_customer),
        ("delivered_without_date", (status == "delivered") & delivered.isNull()),
        ("date_on_undelivered", (status != "delivered") & delivered.isNotNull()),
        ("carrier_before_purchase", F.col("order_delivered_carrier_date") < purchased),
        ("delivered_before_purchase", delivered < purchased),
    ]


def validate_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every raw order with ``reasons``: the broken rules, sorted and joined by ','; '' if none."""
    known = customers.select(F.col("customer_id").alias("_cid")).distinct().withColumn(
        "_known", F.lit(True)
    )
    flagged = orders.join(known, orders["customer_id"] == F.col("_cid"), "left")
    rules = quarantine_rules(F.coalesce(F.col("_known"), F.lit(False)))
    reasons = F.array_sort(
        F.array_compact(
            F.array(*[F.when(F.coalesce(broken, F.lit(False)), F.lit(name)) for name, broken in rules])
        )
    )
    return flagged.withColumn("reasons", F.concat_ws(",", reasons)).drop("_cid", "_known")


def split_validated_orders(
    orders: DataFrame, customers: DataFrame, store: TableStore
) -> tuple[DataFrame, DataFrame]:
    """Store raw orders as the validated table and the quarantine table; return both.

    One scan and one write partitioned by outcome produce both tables; the validated table holds
    the orders breaking no rule, with their source columns, and the quarantine table the others
    with their reasons.
    """
    path = store.path("validation", "shop_orders")
    validated = validate_orders(orders, customers).withColumn(
        "outcome", F.when(F.col("reasons") == "", "clean").otherwise("quarantine")
    )
    validated.write.mode("overwrite").partitionBy("outcome").parquet(path)
    spark = orders.sparkSession
    stored = spark.read.schema(validated.schema).parquet(path)  # either outcome may have no rows
    clean = stored.filter("outcome = 'clean'").drop("reasons", "outcome")
    quarantined = stored.filter("outcome = 'quarantine'").drop("outcome")
    return clean, quarantined


def raw_orders_quarantine(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw orders that break at least one rule, with their reasons."""
    return validate_orders(orders, customers).filter(F.col("reasons") != "").select(
        "order_id", "order_status", "reasons"
    )


# Sources with a time column, and the column that dates their newest row.
FRESHNESS_COLUMNS = [
    ("shop_orders", "order_purchase_timestamp"),
    ("order_reviews", "review_creation_date"),
    ("order_items", "shipping_limit_date"),
]


def source_freshness(sources: SourceFolder, as_of: Column, max_age_hours: int = 24) -> DataFrame:
    """Per source: newest timestamp, rows, and whether it is within ``max_age_hours`` of as_of."""
    threshold = as_of - F.make_dt_interval(hours=F.lit(max_age_hours))
    rows = [
        sources.table(name)
        .agg(F.max(column).alias("latest"), F.count(F.lit(1)).alias("row_count"))
        .select(
            F.lit(name).alias("source_table"),
            F.lit(column).alias("time_column"),
            "latest",
            "row_count",
            F.coalesce(F.col("latest") >= threshold, F.lit(False)).alias("is_fresh"),
        )
        for name, column in FRESHNESS_COLUMNS
    ]
    return reduce(DataFrame.unionByName, rows)


def payments_deduplicated(payments: DataFrame) -> DataFrame:
    """One copy of each distinct full payment row; rows differing in any column are all kept."""
    return payments.select(
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"
    ).distinct()


def category_translation_coverage(
    products: DataFrame, translation: DataFrame, items: DataFrame
) -> DataFrame:
    """Local category names without an exact translation, with their product and item counts."""
    untranslated = products.filter(F.col("product_category_name").isNotNull()).join(
        translation.select("product_category_name"), "product_category_name", "left_anti"
    )
    item_rows = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("item_rows"))
    return (
        untranslated.select("product_category_name", "product_id")
        .join(item_rows, "product_id", "left")
        .groupBy("product_category_name")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.coalesce(F.sum("item_rows"), F.lit(0)).cast("long").alias("item_rows"),
        )
    )


def shared_review_ids(reviews: DataFrame) -> DataFrame:
    """Review ids attached to two or more distinct orders, with those orders and score count.

    Pairs are made distinct and counted before any list is built, so only qualifying ids
    collect their (bounded by the output itself) order lists.
    """
    pairs = reviews.select("review_id", "order_id", "review_score").distinct()
    counted = pairs.groupBy("review_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("review_score").alias("scores"),
    ).filter(F.col("orders") >= 2)
    lists = (
        pairs.join(counted.select("review_id"), "review_id", "left_semi")
        .select("review_id", "order_id")
        .distinct()
        .groupBy("review_id")
        .agg(F.sort_array(F.collect_list("order_id")).alias("order_ids"))
    )
    return counted.join(lists, "review_id").select("review_id", "orders", "order_ids", "scores")


# ---------------------------------------------------------------- the same queries in plain SQL


def _link_sql(child: str, column: str, parent: str, parent_column: str) -> str:
    return f"""
SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table,
       '{parent_column}' AS parent_column,
       CAST(count(c.{column}) AS BIGINT) AS child_rows,
       CAST(count(CASE WHEN c.{column} IS NOT NULL AND k.v IS NULL THEN 1 END) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT CASE WHEN c.{column} IS NOT NULL AND k.v IS NULL THEN c.{column} END)
            AS BIGINT) AS orphan_values,
       CAST(count(CASE WHEN c.{column} IS NULL THEN 1 END) AS BIGINT) AS null_rows
FROM {child} c LEFT JOIN (SELECT DISTINCT {parent_column} AS v FROM {parent}) k ON c.{column} = k.v"""


# Orphan rows and values of every link between raw sources.
SOURCE_REFERENTIAL_INTEGRITY_SQL = "\nUNION ALL".join(_link_sql(*link) for link in SOURCE_LINKS)

# Total, distinct and repeated rows of every raw source.
SOURCE_DUPLICATE_ROWS_SQL = "\nUNION ALL".join(
    f"""
SELECT '{name}' AS source_table, CAST(count(*) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS BIGINT)
           AS duplicate_rows
FROM {name}"""
    for name in SOURCE_SCHEMAS
)

# Orders per status whose timestamps contradict it.
ORDER_STATUS_CONSISTENCY_SQL = """
SELECT order_status, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(CASE WHEN order_delivered_customer_date IS NULL THEN 1 END) AS BIGINT) AS missing_delivery,
       CAST(count(order_delivered_customer_date) AS BIGINT) AS has_delivery,
       CAST(count(CASE WHEN order_approved_at IS NULL THEN 1 END) AS BIGINT) AS missing_approval,
       CAST(count(CASE WHEN order_delivered_carrier_date < order_purchase_timestamp THEN 1 END)
            AS BIGINT) AS carrier_before_purchase,
       CAST(count(CASE WHEN order_delivered_customer_date < order_purchase_timestamp THEN 1 END)
            AS BIGINT) AS delivered_before_purchase
FROM shop_orders GROUP BY order_status"""

# Orders whose payments differ from their items' price plus freight.
ORDER_VALUE_RECONCILIATION_SQL = """
WITH i AS (SELECT order_id, sum(price + freight_value) AS t FROM order_items GROUP BY order_id),
     p AS (SELECT order_id, sum(payment_value) AS t FROM order_payments GROUP BY order_id),
     x AS (
        SELECT o.order_id, CAST(coalesce(i.t, 0) AS DECIMAL(28,2)) AS items_total,
               CAST(coalesce(p.t, 0) AS DECIMAL(28,2)) AS payments_total
        FROM shop_orders o LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id))
SELECT order_id, items_total, payments_total,
       CAST(payments_total - items_total AS DECIMAL(28,2)) AS difference
FROM x WHERE items_total <> payments_total"""

# Raw orders breaking at least one rule, with the reasons in alphabetical order.
RAW_ORDERS_QUARANTINE_SQL = """
WITH flagged AS (
    SELECT o.order_id, o.order_status, concat_ws(',',
        CASE WHEN o.order_delivered_carrier_date < o.order_purchase_timestamp
             THEN 'carrier_before_purchase' END,
        CASE WHEN o.order_status <> 'delivered' AND o.order_delivered_customer_date IS NOT NULL
             THEN 'date_on_undelivered' END,
        CASE WHEN o.order_delivered_customer_date < o.order_purchase_timestamp
             THEN 'delivered_before_purchase' END,
        CASE WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date IS NULL
             THEN 'delivered_without_date' END,
        CASE WHEN c.customer_id IS NULL THEN 'unknown_customer' END) AS reasons
    FROM shop_orders o
    LEFT JOIN (SELECT DISTINCT customer_id FROM customers) c ON o.customer_id = c.customer_id)
SELECT order_id, order_status, reasons FROM flagged WHERE reasons <> ''"""

# Newest timestamp per timed source, fresh within 24 hours of the latest purchase.
SOURCE_FRESHNESS_SQL = "WITH check_time AS (SELECT max(order_purchase_timestamp) AS t FROM shop_orders)" + (
    "\nUNION ALL".join(
        f"""
SELECT '{name}' AS source_table, '{column}' AS time_column,
       timezone('UTC', max({column})) AS latest, CAST(count(*) AS BIGINT) AS row_count,
       coalesce(max({column}) >= (SELECT t FROM check_time) - INTERVAL 24 HOUR, false) AS is_fresh
FROM {name}"""
        for name, column in FRESHNESS_COLUMNS
    )
)

# Payments with exact repeated rows removed.
PAYMENTS_DEDUPLICATED_SQL = """
SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM order_payments"""

# Untranslated category names with their product and item counts.
CATEGORY_TRANSLATION_COVERAGE_SQL = """
WITH u AS (
    SELECT p.product_id, p.product_category_name FROM products p
    WHERE p.product_category_name IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM category_translation t WHERE t.product_category_name = p.product_category_name))
SELECT u.product_category_name, CAST(count(DISTINCT u.product_id) AS BIGINT) AS products,
       CAST(count(i.product_id) AS BIGINT) AS item_rows
FROM u LEFT JOIN order_items i USING (product_id)
GROUP BY u.product_category_name"""

# Review ids attached to two or more orders.
SHARED_REVIEW_IDS_SQL = """
SELECT review_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       list_sort(list(DISTINCT order_id)) AS order_ids,
       CAST(count(DISTINCT review_score) AS BIGINT) AS scores
FROM order_reviews GROUP BY review_id HAVING count(DISTINCT order_id) >= 2"""

# Sellers whose state is NULL.
CHECK_NOT_NULL_SQL = "SELECT * FROM sellers WHERE seller_state IS NULL"

# Review ids found in more than one row.
CHECK_UNIQUE_SQL = """
SELECT CAST(review_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM order_reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1"""

# Sellers whose state is no state code.
CHECK_RELATIONSHIP_SQL = """
SELECT s.* FROM sellers s
WHERE s.seller_state IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM state_regions r WHERE r.state_code = s.seller_state)"""

SQL_STATEMENTS = {
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_relationship": CHECK_RELATIONSHIP_SQL,
    "source_referential_integrity": SOURCE_REFERENTIAL_INTEGRITY_SQL,
    "source_duplicate_rows": SOURCE_DUPLICATE_ROWS_SQL,
    "order_status_consistency": ORDER_STATUS_CONSISTENCY_SQL,
    "order_value_reconciliation": ORDER_VALUE_RECONCILIATION_SQL,
    "raw_orders_quarantine": RAW_ORDERS_QUARANTINE_SQL,
    "source_freshness": SOURCE_FRESHNESS_SQL,
    "payments_deduplicated": PAYMENTS_DEDUPLICATED_SQL,
    "category_translation_coverage": CATEGORY_TRANSLATION_COVERAGE_SQL,
    "shared_review_ids": SHARED_REVIEW_IDS_SQL,
}
