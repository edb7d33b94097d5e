"""Monthly demand forecasts per category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.expressions import month_label
from marketlake.sources.store import shared_folder

CUTOFF = "2023-07-01"


def category_demand_forecast(details: DataFrame, orders: DataFrame, cutoff: str = CUTOFF, months: int = 6) -> DataFrame:
    """Expected item rows of each category in the ``months`` months from ``cutoff`` on.

    Single categories are too small to show a season of their own. So the forecast is the mean monthly demand of
    all categories in the last year, times the category's share of all items in the last two, times the season: how far
    the same month of the last year stood above or below that year's mean. Learns only from orders placed before
    ``cutoff``; covers categories with an item before it. Categories count as spelt.
    """
    start = F.to_date(F.lit(cutoff))
    purchased = F.col("order_purchase_timestamp")
    past = details.filter(F.col("product_category_english").isNotNull()).select("order_id", "product_category_english")
    past = past.join(orders.filter(purchased < start.cast("timestamp")).select("order_id", purchased), "order_id")
    ago = F.months_between(start, F.trunc(purchased, "month")).cast("int")  # 1 is the month before the cut-off
    demand = past.groupBy("product_category_english", ago.alias("ago")).agg(F.count(F.lit(1)).alias("n"))
    shared_folder(demand.sparkSession)
    demand = demand.checkpoint(eager=True)  # a row per category and month, read five times below

    all_years = demand.groupBy("product_category_english").agg(
        F.sum("n").alias("ever"), F.coalesce(F.sum(F.when(F.col("ago") <= 24, F.col("n"))), F.lit(0)).alias("recent")
    )
    recent = demand.filter("ago <= 24").agg(F.sum("n")).scalar()
    last_year = demand.filter("ago <= 12").agg(F.sum("n")).scalar()
    step = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("step")
    coming = all_years.select("product_category_english", "recent", step)
    # The month that is 12 months before the forecast one; further ones repeat the year.
    same_month = demand.filter("ago <= 12").groupBy((12 - F.col("ago")).alias("of")).agg(F.sum("n").alias("then"))
    season = F.coalesce(F.col("then") * 12 / last_year, F.lit(0.0))
    predicted = F.col("recent") / recent * last_year / 12 * season
    return coming.join(same_month, F.col("step") % 12 == F.col("of"), "left").select(
        "product_category_english",
        month_label(F.add_months(start, F.col("step"))).alias("order_month"),
        F.coalesce(predicted, F.lit(0.0)).cast("double").alias("predicted_items"),
    )
