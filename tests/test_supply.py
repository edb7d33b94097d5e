"""The nearest seller of each category, compared with SQL that looks at every pair of places."""

from __future__ import annotations

import os

import pytest
from compare import duckdb_over

from marketlake import jobs
from marketlake.plans.layers import Layers
from marketlake.plans.supply import NEAREST_SELLER_DISTANCE_SQL


@pytest.mark.parametrize("delivery", ["sf0.01", "odd"])
def test_nearest_sellers_equal_comparing_all_places(spark, data_dir, delivery):
    folder = os.path.join(data_dir, delivery)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.nearest_seller_distance(spark, folder).collect()}
    expected = {r[:3]: r[3:] for r in duckdb_over(folder).sql(NEAREST_SELLER_DISTANCE_SQL).fetchall()}
    assert found and found.keys() == expected.keys()
    # Means on the edge between two hundredths may fall to either side, as sums differ in their last bits.
    assert all(km == pytest.approx(expected[key], abs=0.0101) for key, km in found.items())
    assert all(nearest <= way for way, nearest in found.values())


def test_items_are_looked_up_without_broadcasting_repeated_tables(spark, tiny):
    plan = Layers(spark, tiny).details._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [" in line]
    assert any("SortMergeJoin [product_id" in join and "_piece" in join for join in joins)
    assert any("BroadcastHashJoin [seller_id" in join for join in joins)
    assert not any("Broadcast" in join and "_piece" in join for join in joins)
