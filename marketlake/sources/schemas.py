"""Declared schemas of the raw marketplace sources.

Each source must carry these columns with these types; any further columns pass through the
bronze layer untouched. Ids are strings, money is DECIMAL(18,2) and times are UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D, TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampType()
M = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "customers": _schema(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", S),
        ("customer_city", S),
        ("customer_state", S),
    ),
    "order_items": _schema(
        ("order_id", S),
        ("order_item_id", I),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", TS),
        ("price", M),
        ("freight_value", M),
    ),
    "order_payments": _schema(
        ("order_id", S),
        ("payment_sequential", I),
        ("payment_type", S),
        ("payment_installments", I),
        ("payment_value", M),
    ),
    "order_reviews": _schema(
        ("review_id", S),
        ("order_id", S),
        ("review_score", I),
        ("review_comment_title", S),
        ("review_comment_message", S),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
    "products": _schema(
        ("product_id", S),
        ("product_category_name", S),
        ("product_name_length", I),
        ("product_description_length", I),
        ("product_photos_qty", I),
        ("product_weight_g", I),
        ("product_length_cm", I),
        ("product_height_cm", I),
        ("product_width_cm", I),
    ),
    "sellers": _schema(
        ("seller_id", S),
        ("seller_zip_code_prefix", S),
        ("seller_city", S),
        ("seller_state", S),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", S),
        ("geolocation_lat", D),
        ("geolocation_lng", D),
        ("geolocation_city", S),
        ("geolocation_state", S),
    ),
    "category_translation": _schema(
        ("product_category_name", S),
        ("product_category_name_english", S),
    ),
    "state_regions": _schema(
        ("state_code", S),
        ("state_name", S),
        ("region", S),
    ),
}

# The nine raw sources copied to bronze, with the bronze table each one becomes.
BRONZE_TABLES: dict[str, str] = {
    "shop_orders": "bronze_orders",
    "customers": "bronze_customers",
    "order_items": "bronze_order_items",
    "order_payments": "bronze_order_payments",
    "order_reviews": "bronze_order_reviews",
    "products": "bronze_products",
    "sellers": "bronze_sellers",
    "geolocation": "bronze_geolocation",
    "category_translation": "bronze_category_translation",
}
