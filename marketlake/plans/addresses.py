"""Where customers live: the history of each person's address, and state codes made valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.ranking import first_per_group, number_runs

_ORDER = ["purchased_at", "order_id"]


def customer_address_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per person and stretch of consecutive orders to the same zip prefix, numbered in time order.

    City and state are those of the stretch's last order. A stretch is valid from its first purchase until the next
    stretch begins. Orders of unknown customers and customers without orders are left out. A person with very many
    orders is spread over many tasks.
    """
    zip_prefix = "customer_zip_code_prefix"
    homes = customers.select("customer_id", "customer_unique_id", zip_prefix, "customer_city", "customer_state")
    placed = orders.select("customer_id", "order_id", F.col("order_purchase_timestamp").alias("purchased_at"))
    located = placed.join(homes, "customer_id").drop("customer_id")
    numbered = number_runs(located, ["customer_unique_id"], _ORDER, zip_prefix, "version")
    last = F.max(F.struct(*_ORDER, "customer_city", "customer_state")).alias("last")
    versions = numbered.groupBy("customer_unique_id", "version", F.col(zip_prefix).alias("zip_code_prefix")).agg(
        last, F.min("purchased_at").alias("valid_from"), F.count(F.lit(1)).alias("orders")
    )
    begins = versions.select("customer_unique_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"), F.lit(True).alias("followed"))
    return versions.join(begins, ["customer_unique_id", "version"], "left").select(
        "customer_unique_id",
        "version",
        "zip_code_prefix",
        F.col("last.customer_city").alias("city"),
        F.col("last.customer_state").alias("state"),
        "valid_from",
        "valid_to",
        F.col("followed").isNull().alias("is_current"),
        "orders",
    )


def _full_prefix(column: str) -> Column:
    """Zip prefixes that lost leading zeros get them back."""
    return F.when(F.length(column) < 5, F.lpad(column, 5, "0")).otherwise(F.col(column))


def state_code_repair(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame, regions: DataFrame) -> DataFrame:
    """A valid state code for every customer and seller, and the way it was found.

    In this order: the stored state if it is a code; the stored state trimmed and in upper case; the code of most
    distinct points observed in the same zip prefix, ties to the smallest code; none. Points count once however
    often they are repeated, and only if their state is a code.
    """
    codes = regions.select(F.col("state_code").alias("code"), "region").dropDuplicates(["code"])
    accounts = customers.select(
        F.lit("customer").alias("account_type"),
        F.col("customer_id").alias("account_id"),
        F.col("customer_state").alias("stored_state"),
        _full_prefix("customer_zip_code_prefix").alias("prefix"),
    ).unionByName(
        sellers.select(
            F.lit("seller").alias("account_type"),
            F.col("seller_id").alias("account_id"),
            F.col("seller_state").alias("stored_state"),
            _full_prefix("seller_zip_code_prefix").alias("prefix"),
        )
    )
    points = geolocation.select(
        _full_prefix("geolocation_zip_code_prefix").alias("of"),
        F.col("geolocation_state").alias("code"),
        "geolocation_lat",
        "geolocation_lng",
    )
    votes = points.join(codes.select("code"), "code", "left_semi").distinct().groupBy("of", "code").agg(F.count(F.lit(1)).alias("n"))
    voted = first_per_group(votes, ["of"], [-F.col("n"), F.col("code")], ["code"]).withColumnRenamed("code", "voted")
    cleaned = F.upper(F.regexp_replace("stored_state", r"^\s+|\s+$", ""))
    stored = codes.select(F.col("code").alias("as_stored"))
    clean = codes.select(F.col("code").alias("as_cleaned"))
    found = (
        accounts.join(stored, F.col("stored_state") == F.col("as_stored"), "left")
        .join(clean, cleaned == F.col("as_cleaned"), "left")
        .join(voted, F.col("prefix") == F.col("of"), "left")
        .withColumn("state_code", F.coalesce("as_stored", "as_cleaned", "voted"))
    )
    method = F.when(F.col("as_stored").isNotNull(), "stored").when(F.col("as_cleaned").isNotNull(), "cleaned")
    method = method.when(F.col("voted").isNotNull(), "zip").otherwise("none")
    return found.join(codes, F.col("state_code") == F.col("code"), "left").select(
        "account_type", "account_id", "stored_state", "state_code", "region", method.alias("method")
    )


# Stretches of a person's consecutive orders to one zip prefix.
CUSTOMER_ADDRESS_HISTORY_SQL = """
WITH located AS (
    SELECT customer_unique_id AS person, order_id, timezone('UTC', order_purchase_timestamp) AS bought,
           customer_zip_code_prefix AS zip, customer_city AS city, customer_state AS state
    FROM shop_orders JOIN customers USING (customer_id)
), marked AS (
    SELECT *, CASE WHEN zip IS NOT DISTINCT FROM lag(zip) OVER w AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS begins
    FROM located WINDOW w AS (PARTITION BY person ORDER BY bought, order_id)
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY person ORDER BY bought, order_id) AS version FROM marked
), versions AS (
    SELECT person, version, zip, arg_max(struct_pack(city := city, state := state), (bought, order_id)) AS home,
           min(bought) AS valid_from, count(*) AS orders
    FROM numbered GROUP BY person, version, zip
)
SELECT person AS customer_unique_id, CAST(version AS BIGINT) AS version, zip AS zip_code_prefix, home.city AS city, home.state AS state,
       valid_from, lead(valid_from) OVER w AS valid_to, lead(version) OVER w IS NULL AS is_current, orders
FROM versions WINDOW w AS (PARTITION BY person ORDER BY version)"""

# Stored code, cleaned code, or the code of most distinct points in the zip prefix.
STATE_CODE_REPAIR_SQL = r"""
WITH accounts AS (
    SELECT 'customer' AS account_type, customer_id AS account_id, customer_state AS stored_state, customer_zip_code_prefix AS zip FROM customers
    UNION ALL SELECT 'seller', seller_id, seller_state, seller_zip_code_prefix FROM sellers
), points AS (
    SELECT DISTINCT CASE WHEN length(geolocation_zip_code_prefix) < 5 THEN lpad(geolocation_zip_code_prefix, 5, '0') ELSE geolocation_zip_code_prefix END AS zip,
           geolocation_lat, geolocation_lng, geolocation_state AS code
    FROM geolocation WHERE geolocation_state IN (SELECT state_code FROM state_regions)
), votes AS (
    SELECT zip, code, row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, code) AS place FROM points GROUP BY zip, code
), found AS (
    SELECT a.*, s.state_code AS as_stored, c.state_code AS as_cleaned, v.code AS voted
    FROM accounts a
    LEFT JOIN state_regions s ON s.state_code = stored_state
    LEFT JOIN state_regions c ON c.state_code = upper(regexp_replace(stored_state, '^\s+|\s+$', '', 'g'))
    LEFT JOIN votes v ON place = 1 AND v.zip = CASE WHEN length(a.zip) < 5 THEN lpad(a.zip, 5, '0') ELSE a.zip END
)
SELECT account_type, account_id, stored_state, coalesce(as_stored, as_cleaned, voted) AS state_code, region,
       CASE WHEN as_stored IS NOT NULL THEN 'stored' WHEN as_cleaned IS NOT NULL THEN 'cleaned' WHEN voted IS NOT NULL THEN 'zip' ELSE 'none' END AS method
FROM found LEFT JOIN state_regions r ON r.state_code = coalesce(as_stored, as_cleaned, voted)"""
