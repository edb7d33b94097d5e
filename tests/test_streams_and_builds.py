"""Streams restarted mid-way, incremental merges applied out of order and twice, the full refresh.

Each stream lands its source in files written by the test, runs, gets more files (with repeated
rows), runs again from the same checkpoint, and must equal the batch answer over all the rows.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from compare import diff_rows
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.plans import quality, refresh, silver
from marketlake.sources.readers import SourceFolder
from marketlake.sources.store import TableStore, lasting_folder
from marketlake.streaming import jobs as streams


def _land(df, folder: str, name: str, part: int) -> None:
    """Write rows of a source as one more Parquet file of the landing folder."""
    scratch = tempfile.mkdtemp(prefix="land-")
    df.coalesce(1).write.mode("overwrite").parquet(scratch)
    data = [f for f in os.listdir(scratch) if f.endswith(".parquet")][0]
    os.replace(os.path.join(scratch, data), os.path.join(folder, f"{name}-{part:03d}.parquet"))


@pytest.fixture()
def landing(spark, small):
    folder = tempfile.mkdtemp(prefix="landing-")
    return folder, SourceFolder(spark, small)


def _two_runs(spark, landing, name, run, split_column):
    folder, sources = landing
    rows = sources.table(name)
    first = rows.filter(F.xxhash64(split_column) % 2 == 0)
    second = rows.filter(F.xxhash64(split_column) % 2 != 0)
    workspace = streams.StreamWorkspace(tempfile.mkdtemp(prefix="stream-"), name)
    _land(first, folder, name, 1)
    run(folder, workspace)
    _land(second, folder, name, 2)
    _land(first.limit(50), folder, name, 3)  # rows delivered twice
    return run(folder, workspace)


def test_review_daily_scores_survive_restart_and_repeats(spark, landing):
    got = _two_runs(
        spark,
        landing,
        "order_reviews",
        lambda folder, ws: streams.stream_review_daily_scores(spark, folder, ws),
        "review_id",
    )
    reviews = landing[1].order_reviews.distinct()
    expected = reviews.groupBy(F.to_date("review_creation_date").alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count("review_comment_message").alias("m")
    )
    assert sorted((r[0], r[1], r[4]) for r in got.collect()) == sorted(map(tuple, expected.collect()))


def test_payments_land_exactly_once(spark, landing):
    got = _two_runs(
        spark,
        landing,
        "order_payments",
        lambda folder, ws: streams.stream_payments_dedup(spark, folder, ws),
        "order_id",
    )
    expected = landing[1].order_payments.distinct()
    assert got.count() == expected.count()
    assert not diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_a_later_run_of_a_job_reads_only_new_files(spark, landing):
    folder, sources = landing
    payments = sources.order_payments.distinct()
    halves = [payments.filter(F.xxhash64("order_id") % 2 == 0), payments.filter(F.xxhash64("order_id") % 2 != 0)]
    for part, half in enumerate(halves, 1):
        _land(half, folder, "order_payments", part)
        found = jobs.stream_payments_dedup(spark, folder)
    assert found.count() == payments.count()
    progress = os.path.join(lasting_folder(spark, "streams", folder), "payments", "checkpoint", "sources", "0")
    assert len([f for f in os.listdir(progress) if not f.startswith(".")]) == 2
    assert jobs.stream_payments_dedup(spark, folder).count() == payments.count()


def test_seller_daily_revenue_survives_restart(spark, landing):
    folder, sources = landing
    workspace = streams.StreamWorkspace(tempfile.mkdtemp(prefix="stream-"), "items")
    items = sources.order_items
    _land(items.filter(F.col("order_item_id") == 1), folder, "order_items", 1)
    streams.stream_seller_daily_revenue(spark, folder, workspace)
    _land(items.filter(F.col("order_item_id") != 1), folder, "order_items", 2)
    got = streams.stream_seller_daily_revenue(spark, folder, workspace)
    expected = streams.seller_daily_revenue_stream(items)
    assert not diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_monthly_metrics_and_alerts_match_batch(spark, small):
    sources = SourceFolder(spark, small)
    monthly = jobs.stream_monthly_order_metrics(spark, small)
    expected = streams.monthly_order_metrics_stream(sources.shop_orders, sources.order_payments)
    assert not diff_rows([tuple(r) for r in monthly.collect()], [tuple(r) for r in expected.collect()])
    alerts = jobs.stream_late_delivery_alerts(spark, small)
    batch = streams.late_delivery_alerts_stream(sources.shop_orders)
    assert sorted(r[0] for r in alerts.collect()) == sorted(r[0] for r in batch.collect())


def test_incremental_merge_equals_full_build(spark, small):
    sources = SourceFolder(spark, small)
    orders, payments = sources.shop_orders, sources.order_payments
    table = os.path.join(tempfile.mkdtemp(prefix="merge-"), "enriched")
    quarter = F.quarter("order_purchase_timestamp")
    batches = [orders.filter(quarter == q) for q in (3, 1, 4, 2)]
    for i, batch in enumerate(batches + batches[:2]):
        refresh.merge_orders_batch(spark, table, batch, payments)
    got = refresh.read_enriched_table(spark, table)
    expected = silver.silver_orders_enriched(orders, payments)
    assert got.count() == orders.count()
    assert not diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_changed_order_is_replaced_not_duplicated(spark, small):
    sources = SourceFolder(spark, small)
    orders, payments = sources.shop_orders, sources.order_payments
    table = os.path.join(tempfile.mkdtemp(prefix="merge-"), "enriched")
    refresh.merge_orders_batch(spark, table, orders, payments)
    one = orders.limit(1).withColumn("order_status", F.lit("canceled"))
    refresh.merge_orders_batch(spark, table, one, payments)
    got = refresh.read_enriched_table(spark, table)
    order_id = one.first()["order_id"]
    assert got.count() == orders.count()
    assert got.filter(F.col("order_id") == order_id).first()["order_status"] == "canceled"


def test_order_with_a_new_purchase_month_moves(spark, tiny):
    sources = SourceFolder(spark, tiny)
    orders, payments = sources.shop_orders, sources.order_payments
    table = os.path.join(tempfile.mkdtemp(prefix="merge-"), "enriched")
    early = orders.orderBy("order_purchase_timestamp", "order_id").limit(1)
    refresh.merge_orders_batch(spark, table, orders, payments)
    later = F.col("order_purchase_timestamp") + F.expr("INTERVAL 5000 DAYS")
    refresh.merge_orders_batch(
        spark, table, early.withColumn("order_purchase_timestamp", later), payments
    )
    got = refresh.read_enriched_table(spark, table)
    assert got.count() == orders.count() == got.select("order_id").distinct().count()


def test_stream_reads_a_source_stored_as_a_folder(spark, tiny, tmp_path):
    orders = SourceFolder(spark, tiny).shop_orders
    orders.repartition(3).write.parquet(str(tmp_path / "shop_orders.parquet"))
    stream = streams.read_stream(spark, str(tmp_path), "shop_orders")
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", str(tmp_path / "checkpoint"))
        .option("path", str(tmp_path / "out"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == orders.count()


def test_repeat_key_tells_microseconds_apart(spark):
    rows = spark.sql("SELECT timestamp'2023-01-01 00:00:00.000001' t UNION ALL SELECT timestamp'2023-01-01 00:00:00.000002'")
    assert rows.select(streams.row_hash(["t"])).distinct().count() == 2


def test_quarantine_of_clean_orders_is_empty(spark, tiny, tmp_path):
    sources = SourceFolder(spark, tiny)
    clean = quality.validate_orders(sources.shop_orders, sources.customers).filter("reasons = ''")
    store = TableStore(spark, str(tmp_path))
    kept, quarantined = quality.split_validated_orders(clean.drop("reasons"), sources.customers, store)
    assert quarantined.count() == 0 and kept.count() == clean.count()


def test_refresh_layers_is_repeatable(spark, tiny):
    sources = SourceFolder(spark, tiny)
    store = TableStore(spark, tempfile.mkdtemp(prefix="refresh-"))
    first = {r["table_name"]: r["row_count"] for r in refresh.refresh_layers(sources, store).collect()}
    marts = {
        name: [tuple(r) for r in store.read("gold", name).collect()]
        for name in ("gold_sellers_performance", "gold_customer_experience")
    }
    again = {r["table_name"]: r["row_count"] for r in refresh.refresh_layers(sources, store).collect()}
    for name, rows in marts.items():
        assert not diff_rows(rows, [tuple(r) for r in store.read("gold", name).collect()])
    assert first == again and len(first) == 19
    assert first["bronze_order_payments"] == sources.order_payments.count()
    assert first["silver_orders_enriched"] == sources.shop_orders.count()
    mart = store.read("gold", "gold_business_overview")
    assert mart.count() == first["gold_business_overview"]


def test_payments_are_kept_by_the_month_of_their_order(spark, tmp_path):
    orders = spark.sql("SELECT * FROM VALUES ('a', timestamp'2021-03-31 23:59:59'), ('a', timestamp'2021-03-31 23:59:59'), "
                       "('b', timestamp'2021-04-01 00:00:00') AS t(order_id, order_purchase_timestamp)")
    payments = spark.sql("SELECT * FROM VALUES ('a', 1), ('a', 1), ('b', 2), ('unknown', 3) AS t(order_id, payment_value)")
    kept = refresh.payments_by_month(orders, payments, str(tmp_path / "payments"))
    found = sorted((r["order_id"], r["payment_value"], r[refresh.MONTH_COLUMN]) for r in kept.collect())
    assert found == [("a", 1, "2021-03"), ("a", 1, "2021-03"), ("b", 2, "2021-04")]


def test_marts_do_not_move_the_silver_tables_again_for_each_step_by_order(spark):
    ids = spark.range(100).select(F.col("id").cast("string").alias("order_id"))
    tables = {
        name: ids.select(*["order_id" if c == "order_id" else F.lit(None).cast("int").alias(c) for c in columns])
        for name, columns in refresh.MART_COLUMNS.items()
    }
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with refresh.dealt_by_order(tables) as dealt:
            items = dealt["silver_order_items_details"].groupBy("order_id", "seller_id").count()
            joined = items.join(dealt["silver_orders_enriched"], "order_id")
            assert joined.count() == 100
            assert joined.rdd.toDebugString().decode().count("ShuffledRowRDD") == 2  # each table once
        assert not dealt["silver_orders_enriched"].is_cached
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_stored_ids_take_little_more_than_their_information(spark, tmp_path):
    ids = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("order_id")).coalesce(1)
    TableStore(spark, str(tmp_path)).write(ids, "silver", "ids")
    size = sum(f.stat().st_size for f in (tmp_path / "silver" / "ids").glob("*.parquet"))
    assert size < 24 * 20_000  # 16 bytes each, written as 32 hex digits


def test_numbering_orders_moves_each_order_once(spark, tiny):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    s = SourceFolder(spark, tiny)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        located = silver.customer_order_regions(s.customers, s.shop_orders, s.state_regions)
        numbered = silver.silver_customer_orders_sequenced(s.customers, s.shop_orders, s.state_regions)
        moves = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for df in (located, numbered)]
        assert moves[0] > 0 and moves[1] == moves[0] + 1
        assert "Scan ExistingRDD" not in numbered._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_bulk_buyers_are_found_by_person_and_by_customer_id(spark):
    customers = spark.createDataFrame(
        [(f"c{i}", "company" if i < 30 else f"p{i}") for i in range(60)], "customer_id string, customer_unique_id string"
    )
    orders = spark.createDataFrame([("c40" if i < 30 else f"c{i}",) for i in range(60)], "customer_id string")
    assert sorted(silver.bulk_buyers(customers, orders, least=20)) == ["company", "p40"]
