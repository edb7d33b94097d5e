"""Structured Streaming jobs that keep marketplace metrics current as raw rows arrive.

Sources are read with declared schemas from their landing folder. Every job keeps its state and
progress in a checkpoint folder, so a restarted job resumes where it stopped.

Sinks are exactly-once without a transactional table format:

* Aggregates are written in update mode through ``foreachBatch`` into an append-only change log,
  one folder per micro-batch id, replaced if Spark replays that batch after a failure. The
  current table is the newest row per key across the log, taken with a map-side combined
  aggregate, not a window.
* Row streams (alerts, landed payments) use the file sink, whose own metadata log makes every
  row visible exactly once.

No watermark drops rows: late rows are counted whenever they arrive. Aggregation state holds one
row per output key (a month, a seller-day, a day); exact-repeat detection keeps a 32-byte hash per
distinct row rather than the row itself.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.expressions import MONEY_SUM, day_span, half_up_mean, month_label, percentage
from marketlake.functions.sql_text import half_up_sql
from marketlake.plans.silver import DELIVERED, payments_per_order
from marketlake.sources.schemas import SOURCE_SCHEMAS
from marketlake.sources.store import shared_folder

BATCH_COLUMN = "_batch_id"


def read_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the ``name`` source in ``folder``, a Parquet file or a folder of them.

    ``files_per_batch`` bounds a micro-batch; by default a batch takes all files that have arrived.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(os.path.join(folder, f"{name}*.parquet"))


def row_hash(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's full content (NULLs included), used as its exact-repeat key."""
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), options), 256)


def _change_log_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(path, f"batch={batch_id}")
        )

    return write


def run_to_change_log(
    aggregated: DataFrame, log_path: str, checkpoint: str, name: str
) -> StreamingQuery:
    """Run an aggregating stream over all available input, logging updated rows per batch."""
    query = (
        aggregated.writeStream.queryName(name)
        .outputMode("update")
        .foreachBatch(_change_log_writer(log_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def latest_per_key(log: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The newest logged row of every key (highest micro-batch id wins)."""
    newest = F.max(F.struct(F.col(BATCH_COLUMN), *[F.col(v) for v in values])).alias("_row")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])


def run_file_sink(rows: DataFrame, path: str, checkpoint: str, name: str) -> StreamingQuery:
    """Append a row stream to a Parquet table exactly once, over all available input."""
    query = (
        rows.writeStream.queryName(name)
        .outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


class StreamWorkspace:
    """Folders of one streaming job: its checkpoint and its output table."""

    def __init__(self, root: str, name: str):
        self.checkpoint = os.path.join(root, name, "checkpoint")
        self.output = os.path.join(root, name, "table")


# ---------------------------------------------------------------- aggregating streams


def monthly_order_metrics_stream(
    orders: DataFrame, payments: DataFrame, totals_ready: bool = False
) -> DataFrame:
    """Per purchase month: orders, delivered orders and paid value, from an order stream.

    Payments are a static table reduced to one total per order before the stream-static join;
    ``totals_ready`` says that ``payments`` already holds those per-order totals.
    """
    totals = payments if totals_ready else payments_per_order(payments)
    totals = totals.select("order_id", "total_order_value")
    return (
        orders.join(totals, "order_id", "left")
        .groupBy(month_label(F.col("order_purchase_timestamp")).alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(F.col("order_status") == DELIVERED, F.lit(1))).alias("delivered_orders"),
            F.sum("total_order_value").cast(MONEY_SUM).alias("revenue"),
        )
    )


def stream_monthly_order_metrics(
    spark: SparkSession, source_dir: str, payments: DataFrame, workspace: StreamWorkspace
) -> DataFrame:
    """Runs the monthly metrics stream. Payment totals are aggregated once and checkpointed to
    the shared folder, so each micro-batch joins a stored table instead of re-aggregating every
    payment."""
    shared_folder(spark)
    totals = payments_per_order(payments).checkpoint(eager=True)
    orders = read_stream(spark, source_dir, "shop_orders")
    metrics = monthly_order_metrics_stream(orders, totals, totals_ready=True)
    run_to_change_log(metrics, workspace.output, workspace.checkpoint, "monthly_order_metrics")
    return latest_per_key(
        spark.read.parquet(workspace.output),
        ["order_month"],
        ["orders", "delivered_orders", "revenue"],
    )


def seller_daily_revenue_stream(items: DataFrame) -> DataFrame:
    """Per seller and shipping-limit day: item rows, revenue and freight, from an item stream."""
    return items.groupBy("seller_id", F.to_date("shipping_limit_date").alias("day")).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").cast(MONEY_SUM).alias("revenue"),
        F.sum("freight_value").cast(MONEY_SUM).alias("freight"),
    )


def stream_seller_daily_revenue(
    spark: SparkSession, source_dir: str, workspace: StreamWorkspace
) -> DataFrame:
    """Runs the seller-day stream over all available item files and returns the current table."""
    daily = seller_daily_revenue_stream(read_stream(spark, source_dir, "order_items"))
    run_to_change_log(daily, workspace.output, workspace.checkpoint, "seller_daily_revenue")
    return latest_per_key(
        spark.read.parquet(workspace.output), ["seller_id", "day"], ["items", "revenue", "freight"]
    )


def review_daily_scores_stream(reviews: DataFrame) -> DataFrame:
    """Per review day: distinct reviews, score sums and low-score and message counts.

    Exact repeats are dropped by their content hash across all micro-batches.
    """
    distinct = reviews.withColumn("_row_hash", row_hash(reviews.columns)).dropDuplicates(
        ["_row_hash"]
    )
    score = F.col("review_score")
    return distinct.groupBy(F.to_date("review_creation_date").alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum(score).alias("score_sum"),
        F.count(score).alias("scored"),
        F.count(F.when(score <= 2, F.lit(1))).alias("low"),
        F.count("review_comment_message").alias("with_message"),
    )


def stream_review_daily_scores(
    spark: SparkSession, source_dir: str, workspace: StreamWorkspace
) -> DataFrame:
    """Runs the daily review stream and returns volume, mean score, low-score share and
    messages per day, exact repeats counted once."""
    daily = review_daily_scores_stream(read_stream(spark, source_dir, "order_reviews"))
    run_to_change_log(daily, workspace.output, workspace.checkpoint, "review_daily_scores")
    latest = latest_per_key(
        spark.read.parquet(workspace.output),
        ["day"],
        ["reviews", "score_sum", "scored", "low", "with_message"],
    )
    return latest.select(
        "day",
        "reviews",
        half_up_mean(F.col("score_sum"), F.col("scored")).alias("avg_score"),
        percentage(F.col("low"), F.col("reviews")).alias("low_score_percentage"),
        "with_message",
    )


# ---------------------------------------------------------------- row streams


def late_delivery_alerts_stream(orders: DataFrame) -> DataFrame:
    """Delivered orders that arrived after their estimated date (UTC calendar days)."""
    delay = day_span(F.col("order_estimated_delivery_date"), F.col("order_delivered_customer_date"))
    return orders.filter(
        (F.col("order_status") == DELIVERED)
        & F.col("order_delivered_customer_date").isNotNull()
        & (delay > 0)
    ).select(
        "order_id",
        "customer_id",
        F.col("order_delivered_customer_date").alias("delivered_at"),
        F.col("order_estimated_delivery_date").alias("estimated_delivery_at"),
        delay.alias("delivery_delay_days"),
    )


def stream_late_delivery_alerts(
    spark: SparkSession, source_dir: str, workspace: StreamWorkspace
) -> DataFrame:
    """Runs the alert stream and returns every alert appended so far, each exactly once."""
    alerts = late_delivery_alerts_stream(read_stream(spark, source_dir, "shop_orders"))
    run_file_sink(alerts, workspace.output, workspace.checkpoint, "late_delivery_alerts")
    return spark.read.parquet(workspace.output)


PAYMENT_COLUMNS = [
    "order_id",
    "payment_sequential",
    "payment_type",
    "payment_installments",
    "payment_value",
]


def payments_dedup_stream(payments: DataFrame) -> DataFrame:
    """Payment rows with exact repeats dropped across all micro-batches."""
    rows = payments.select(*PAYMENT_COLUMNS)
    return (
        rows.withColumn("_row_hash", row_hash(PAYMENT_COLUMNS))
        .dropDuplicates(["_row_hash"])
        .drop("_row_hash")
    )


def stream_payments_dedup(
    spark: SparkSession, source_dir: str, workspace: StreamWorkspace
) -> DataFrame:
    """Runs the payment landing stream and returns the landed rows, one per distinct row."""
    landed = payments_dedup_stream(read_stream(spark, source_dir, "order_payments"))
    run_file_sink(landed, workspace.output, workspace.checkpoint, "payments_dedup")
    return spark.read.parquet(workspace.output).select(*PAYMENT_COLUMNS)


# ---------------------------------------------------------------- batch answers in plain SQL

# Monthly orders, delivered orders and paid value over the whole order table.
STREAM_MONTHLY_ORDER_METRICS_SQL = """
WITH p AS (SELECT order_id, sum(payment_value) AS v FROM order_payments GROUP BY order_id)
SELECT strftime(timezone('UTC', o.order_purchase_timestamp), '%Y-%m') AS order_month,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(count(CASE WHEN o.order_status = 'delivered' THEN 1 END) AS BIGINT) AS delivered_orders,
       CAST(sum(p.v) AS DECIMAL(28,2)) AS revenue
FROM shop_orders o LEFT JOIN p USING (order_id) GROUP BY 1"""

# Items, revenue and freight per seller and shipping-limit day.
STREAM_SELLER_DAILY_REVENUE_SQL = """
SELECT seller_id, CAST(timezone('UTC', shipping_limit_date) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS items, CAST(sum(price) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(freight_value) AS DECIMAL(28,2)) AS freight
FROM order_items GROUP BY 1, 2"""

_DELAY = (
    "CAST(date_diff('day', CAST(timezone('UTC', order_estimated_delivery_date) AS DATE), "
    "CAST(timezone('UTC', order_delivered_customer_date) AS DATE)) AS INTEGER)"
)

# Every late delivered order.
STREAM_LATE_DELIVERY_ALERTS_SQL = f"""
SELECT order_id, customer_id, timezone('UTC', order_delivered_customer_date) AS delivered_at,
       timezone('UTC', order_estimated_delivery_date) AS estimated_delivery_at,
       {_DELAY} AS delivery_delay_days
FROM shop_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND {_DELAY} > 0"""

# Daily review volume and scores over distinct review rows.
STREAM_REVIEW_DAILY_SCORES_SQL = f"""
SELECT CAST(timezone('UTC', review_creation_date) AS DATE) AS day, CAST(count(*) AS BIGINT) AS reviews,
       {half_up_sql('sum(review_score)', 'count(review_score)')} AS avg_score,
       {half_up_sql('count(CASE WHEN review_score <= 2 THEN 1 END)', 'count(*)', factor=100)}
           AS low_score_percentage,
       CAST(count(review_comment_message) AS BIGINT) AS with_message
FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY 1"""

# Distinct payment rows.
STREAM_PAYMENTS_DEDUP_SQL = """
SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM order_payments"""
