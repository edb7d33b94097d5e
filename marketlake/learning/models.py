"""Predictive jobs on Spark ML: late deliveries, delivery days and low review scores.

Features are built with DataFrame aggregations per order (items, sellers, products, customer
location, dates), assembled by a Spark ML pipeline and fed to gradient-boosted trees, which
train and score distributed over the cluster. Orders purchased before the cut-off date train the
model; later orders are scored, so every evaluation is on held-out, later data.

Every model passes over its training rows many times, so features and examples are stored before they are
used again, and are dealt evenly to tasks whatever state or seller they belong to.

Purchase-time features use only what is known when the order is placed: who buys, from whom,
what, at which price and freight, when, and the promised date. Delivery facts are added only for
the review model, which predicts something that happens after delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.expressions import day_span
from marketlake.llm.steps import stored
from marketlake.operators.geo import great_circle_km, zip_centroids
from marketlake.plans.silver import DELIVERED, silver_reviews_aggregated

CUTOFF = "2023-07-01 00:00:00"
_TASK_ROWS = 100_000
_TASK_VALUES = 8_000_000
CATEGORICAL = ["customer_state", "seller_state", "category"]
NUMERIC = [
    "items",
    "sellers",
    "price",
    "freight",
    "freight_share",
    "weight_g",
    "volume_cm3",
    "photos",
    "promised_days",
    "purchase_month",
    "purchase_weekday",
    "purchase_hour",
    "same_state",
    "distance_km",
    "known_distance",
    "lane_days",
    "state_days",
    "slack_days",
]
# Lateness is the promise measured against the lane's usual time; a regularised linear model on
# these few features generalises better than trees on the full set.
LATE_NUMERIC = [
    "promised_days",
    "slack_days",
    "lane_days",
    "distance_km",
    "known_distance",
    "purchase_month",
    "items",
    "freight_share",
    "same_state",
]
DELIVERY_NUMERIC = [
    "delivered",
    "has_delivery_time",
    "actual_days",
    "delay_days",
    "late",
    "carrier_days",
    "installments",
    "payment_value",
    "payment_rows",
    "voucher",
]


def purchase_features(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """One row per order: what is known when the order is placed (zeros for orders without items)."""
    centroids = zip_centroids(geolocation).select("zip_code_prefix", "lat", "lng")
    item_rows = (
        items.select("order_id", "seller_id", "product_id", "price", "freight_value")
        .join(
            products.select(
                "product_id",
                F.col("product_category_name").alias("category"),
                F.col("product_weight_g").alias("weight_g"),
                (
                    F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")
                ).alias("volume_cm3"),
                F.col("product_photos_qty").alias("photos"),
            ),
            "product_id",
            "left",
        )
        .join(
            sellers.select("seller_id", "seller_state", "seller_zip_code_prefix"), "seller_id", "left"
        )
    )
    # The main item (highest price, then id) names the order's category and seller location.
    main = F.max(
        F.struct(
            F.col("price"),
            F.col("product_id"),
            F.col("category"),
            F.col("seller_state"),
            F.col("seller_zip_code_prefix"),
        )
    )
    per_order = item_rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("seller_id").alias("sellers"),
        F.sum("price").cast("double").alias("price"),
        F.sum("freight_value").cast("double").alias("freight"),
        F.sum("weight_g").cast("double").alias("weight_g"),
        F.sum("volume_cm3").cast("double").alias("volume_cm3"),
        F.max("photos").cast("double").alias("photos"),
        main.alias("main"),
    )
    located = customers.select("customer_id", "customer_state", "customer_zip_code_prefix")
    base = (
        orders.select(
            "order_id",
            "customer_id",
            "order_purchase_timestamp",
            "order_estimated_delivery_date",
        )
        .join(per_order, "order_id", "left")
        .join(located, "customer_id", "left")
        .join(
            centroids.select(
                F.col("zip_code_prefix").alias("customer_zip_code_prefix"),
                F.col("lat").alias("c_lat"),
                F.col("lng").alias("c_lng"),
            ),
            "customer_zip_code_prefix",
            "left",
        )
        .join(
            centroids.select(
                F.col("zip_code_prefix").alias("seller_zip"),
                F.col("lat").alias("s_lat"),
                F.col("lng").alias("s_lng"),
            ),
            F.col("main.seller_zip_code_prefix") == F.col("seller_zip"),
            "left",
        )
    )
    purchased = F.col("order_purchase_timestamp")
    distance = great_circle_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
    return base.select(
        "order_id",
        "order_purchase_timestamp",
        F.coalesce(F.col("customer_state"), F.lit("?")).alias("customer_state"),
        F.coalesce(F.col("main.seller_state"), F.lit("?")).alias("seller_state"),
        F.coalesce(F.col("main.category"), F.lit("?")).alias("category"),
        F.col("items").cast("double").alias("items"),
        F.col("sellers").cast("double").alias("sellers"),
        "price",
        "freight",
        (F.col("freight") / F.greatest(F.col("price"), F.lit(0.01))).alias("freight_share"),
        F.coalesce(F.col("weight_g"), F.lit(0.0)).alias("weight_g"),
        F.coalesce(F.col("volume_cm3"), F.lit(0.0)).alias("volume_cm3"),
        F.coalesce(F.col("photos"), F.lit(0.0)).alias("photos"),
        day_span(purchased, F.col("order_estimated_delivery_date")).cast("double").alias("promised_days"),
        F.month(purchased).cast("double").alias("purchase_month"),
        F.dayofweek(purchased).cast("double").alias("purchase_weekday"),
        F.hour(purchased).cast("double").alias("purchase_hour"),
        (F.col("customer_state") == F.col("main.seller_state")).cast("double").alias("same_state"),
        F.coalesce(distance, F.lit(-1.0)).alias("distance_km"),
        distance.isNotNull().cast("double").alias("known_distance"),
    ).na.fill(0.0, subset=["items", "sellers", "price", "freight", "freight_share", "same_state"])


def delivery_features(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: delivery outcome and payment facts (for the review model)."""
    delivered_at = F.col("order_delivered_customer_date")
    paid = payments.groupBy("order_id").agg(
        F.max("payment_installments").cast("double").alias("installments"),
        F.sum("payment_value").cast("double").alias("payment_value"),
        F.count(F.lit(1)).cast("double").alias("payment_rows"),
        F.max((F.col("payment_type") == "voucher").cast("double")).alias("voucher"),
    )
    delay = day_span(F.col("order_estimated_delivery_date"), delivered_at)
    return orders.select(
        "order_id",
        (F.col("order_status") == DELIVERED).cast("double").alias("delivered"),
        delivered_at.isNotNull().cast("double").alias("has_delivery_time"),
        F.coalesce(day_span(F.col("order_purchase_timestamp"), delivered_at), F.lit(-1)).cast("double").alias("actual_days"),
        F.coalesce(delay, F.lit(0)).cast("double").alias("delay_days"),
        F.coalesce((delay > 0).cast("double"), F.lit(0.0)).alias("late"),
        F.coalesce(
            day_span(F.col("order_purchase_timestamp"), F.col("order_delivered_carrier_date")),
            F.lit(-1),
        ).cast("double").alias("carrier_days"),
    ).join(paid, "order_id", "left").na.fill(0.0)


def _pipeline(estimator, numeric: list[str]) -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_index", handleInvalid="keep") for c in CATEGORICAL
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_index" for c in CATEGORICAL],
        outputCols=[f"{c}_onehot" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=numeric + [f"{c}_onehot" for c in CATEGORICAL],
        outputCol="features",
        handleInvalid="keep",
    )
    return Pipeline(stages=[*indexers, encoder, assembler, estimator])


def with_delivery_history(features: DataFrame, orders: DataFrame) -> DataFrame:
    """Adds the mean delivery days of the order's seller-to-customer state lane and of its
    customer state, learned from delivered orders purchased before the cut-off only, and the
    slack between the promised days and the lane's usual time."""
    features = stored(features)
    days = day_span(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))
    history = (
        orders.filter(
            (F.col("order_status") == DELIVERED)
            & (F.col("order_purchase_timestamp") < F.to_timestamp(F.lit(CUTOFF)))
        )
        .select("order_id", days.alias("days"))
        .filter(F.col("days").isNotNull())
        .join(features.select("order_id", "customer_state", "seller_state"), "order_id")
    )
    # One row per pair of states, so the lookups are small and no order moves to find its lane.
    sums = stored(
        history.groupBy("customer_state", "seller_state").agg(
            F.sum("days").alias("days"), F.count(F.lit(1)).alias("lane_orders")
        )
    )
    lanes = sums.select(
        "customer_state", "seller_state", (F.col("days") / F.col("lane_orders")).alias("lane_days"), "lane_orders"
    )
    mean_days = F.sum("days") / F.sum("lane_orders")
    states = sums.groupBy("customer_state").agg(mean_days.alias("state_days"))
    overall = sums.agg(mean_days).scalar()
    enriched = features.join(F.broadcast(lanes), ["customer_state", "seller_state"], "left").join(
        F.broadcast(states), "customer_state", "left"
    )
    state_days = F.coalesce(F.col("state_days"), overall)
    # Lanes seen fewer than 20 times fall back to their customer state's mean.
    lane_days = F.when(F.col("lane_orders") >= 20, F.col("lane_days")).otherwise(state_days)
    return enriched.withColumn("state_days", state_days).withColumn(
        "lane_days", lane_days
    ).withColumn("slack_days", F.col("promised_days") - F.col("lane_days")).drop("lane_orders")


def _split(examples: DataFrame, one_hot: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Orders to learn from and orders to score, stored; no task learns from more than about ``_TASK_ROWS``.

    Each value of the columns ``one_hot`` becomes a feature that every order carries, so the more values there are,
    the fewer orders a task gets.
    """
    examples = stored(examples)
    before = F.col("order_purchase_timestamp") < F.to_timestamp(F.lit(CUTOFF))
    train, test = examples.filter(before), examples.filter(~before)
    orders, *values = train.agg(F.count(F.lit(1)), *[F.count_distinct(c) for c in one_hot]).first()
    parts = max(orders // _TASK_ROWS, orders * sum(values) // _TASK_VALUES) + 1
    return train.repartition(max(parts, train.rdd.getNumPartitions())) if parts > 1 else train, test


def _classifier(seed: int) -> GBTClassifier:
    return GBTClassifier(
        labelCol="label", featuresCol="features", maxIter=30, maxDepth=4, stepSize=0.15, seed=seed
    )


def _linear_pipeline(numeric: list[str]) -> Pipeline:
    assembler = VectorAssembler(inputCols=numeric, outputCol="raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    regression = LogisticRegression(labelCol="label", featuresCol="features", regParam=0.1)
    return Pipeline(stages=[assembler, scaler, regression])


def _probability() -> Column:
    return vector_to_array(F.col("probability")).getItem(1)


def late_delivery_model(features: DataFrame, orders: DataFrame) -> DataFrame:
    """P(delivered after the estimated date) for delivered orders purchased after the cut-off."""
    delay = day_span(F.col("order_estimated_delivery_date"), F.col("order_delivered_customer_date"))
    labels = orders.filter(
        (F.col("order_status") == DELIVERED) & F.col("order_delivered_customer_date").isNotNull()
    ).select("order_id", (delay > 0).cast("double").alias("label"))
    train, test = _split(with_delivery_history(features, orders).join(labels, "order_id"))
    model = _linear_pipeline(LATE_NUMERIC).fit(train)
    return model.transform(test).select("order_id", _probability().alias("p_late"))


def delivery_days_model(features: DataFrame, orders: DataFrame, seed: int = 7) -> DataFrame:
    """Predicted delivery days for delivered orders purchased after the cut-off."""
    days = day_span(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))
    labels = orders.filter((F.col("order_status") == DELIVERED) & days.isNotNull()).select(
        "order_id", days.cast("double").alias("label")
    )
    train, test = _split(with_delivery_history(features, orders).join(labels, "order_id"), CATEGORICAL)
    regressor = GBTRegressor(
        labelCol="label", featuresCol="features", maxIter=30, maxDepth=4, stepSize=0.15,
        lossType="absolute", seed=seed,
    )
    model = _pipeline(regressor, NUMERIC).fit(train)
    return model.transform(test).select("order_id", F.col("prediction").alias("predicted_days"))


def review_score_low_model(
    features: DataFrame, orders: DataFrame, payments: DataFrame, reviews: DataFrame, seed: int = 7
) -> DataFrame:
    """P(mean review score <= 2) for rated orders purchased after the cut-off."""
    ratings = silver_reviews_aggregated(reviews).filter(F.col("avg_review_score").isNotNull())
    labels = ratings.select("order_id", (F.col("avg_review_score") <= 2).cast("double").alias("label"))
    full = (
        with_delivery_history(features, orders)
        .join(delivery_features(orders, payments), "order_id")
        .join(labels, "order_id")
    )
    train, test = _split(full, CATEGORICAL)
    model = _pipeline(_classifier(seed), NUMERIC + DELIVERY_NUMERIC).fit(train)
    return model.transform(test).select("order_id", _probability().alias("p_low"))
