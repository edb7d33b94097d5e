"""Operators checked against brute-force Python on small rows built here, odd rows included."""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row, Window
from pyspark.sql import functions as F

from marketlake.functions.expressions import half_up_ratio, percentage
from marketlake.operators import checks
from marketlake.operators.lookups import has_few_rows, join_lookup
from marketlake.operators.percentiles import lower_percentiles
from marketlake.operators.ranking import (
    PART,
    distributed_ntile,
    frequent_values,
    first_per_group,
    pinned_ranges,
    sequence_small_groups,
    sequence_within,
    tile_of,
    top_k_per_group,
)


def _half_up(n: int, d: int, factor: int = 1, places: int = 2) -> float | None:
    if d == 0:
        return None
    q = Decimal(factor * n) / Decimal(d)
    return float(q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_half_up_ratio_is_exact(spark):
    pairs = [(i, 200) for i in range(-2000, 2001, 7)] + [(201, 200), (1, 3), (2, 3), (0, 5), (5, 0)]
    pairs += [(23, 160), (-1, 8), (7, -8), (10**15 + 5, 10**3)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(
        half_up_ratio(F.col("n"), F.col("d")).alias("r"),
        percentage(F.col("n"), F.col("d")).alias("p"),
    ).collect()
    for (n, d), row in zip(pairs, got):
        assert row["r"] == _half_up(n, d), (n, d)
        assert row["p"] == _half_up(n, d, 100), (n, d)


def test_half_up_ratio_of_money(spark):
    df = spark.createDataFrame([("2.01", 2), ("3.015", 3), ("-0.05", 2)], "v string, n long")
    got = [
        r[0]
        for r in df.select(
            half_up_ratio(F.col("v").cast("decimal(18,3)"), F.col("n"), numerator_scale=3)
        ).collect()
    ]
    assert got == [1.01, 1.01, -0.03]


@pytest.fixture(scope="module")
def skewed(spark):
    """600 rows; one key holds a third of them; ties in the order column; a NULL key."""
    rnd = random.Random(5)
    rows = []
    for i in range(600):
        key = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"k{i % 23}")
        rows.append((key, rnd.randint(0, 40), i))
    return spark.createDataFrame(rows, "key string, v int, id int")


def test_sequence_within_matches_row_number(skewed):
    expected = skewed.withColumn(
        "seq", F.row_number().over(Window.partitionBy("key").orderBy("v", "id"))
    )
    got = sequence_within(skewed, ["key"], ["v", "id"], "seq", num_partitions=7)
    assert sorted(map(tuple, got.select("id", "seq").collect())) == sorted(
        map(tuple, expected.select("id", "seq").collect())
    )


@pytest.mark.parametrize("large", [[], ["hot"], [None], ["hot", "k1", None]])
def test_small_groups_are_numbered_like_row_number(skewed, large):
    expected = skewed.withColumn("seq", F.row_number().over(Window.partitionBy("key").orderBy("v", "id")))
    got = sequence_small_groups(skewed, "key", ["v", "id"], "seq", large)
    assert sorted(map(tuple, got.select("id", "seq").collect())) == sorted(map(tuple, expected.select("id", "seq").collect()))


def test_frequent_values_name_large_groups_and_null(spark, skewed):
    assert frequent_values(skewed, "key", 100) == ["hot"]
    assert frequent_values(skewed, "key", 5).count(None) == 0 and frequent_values(skewed, "key", 4)[-1] is None
    assert frequent_values(skewed.limit(0), "key", 1) == []


def test_global_sequence_matches_row_number(skewed):
    expected = skewed.withColumn("seq", F.row_number().over(Window.orderBy("v", "id")))
    got = sequence_within(skewed, [], ["v", "id"], "seq", num_partitions=5)
    assert sorted(map(tuple, got.select("id", "seq").collect())) == sorted(
        map(tuple, expected.select("id", "seq").collect())
    )


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 7, 8, 13, 60])
def test_distributed_ntile_matches_ntile(spark, n):
    rows = [(i, None if i % 5 == 0 else i % 4) for i in range(n)]
    df = spark.createDataFrame(rows, "id int, v int")
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    expected = df.withColumn("t", F.ntile(4).over(Window.orderBy(*order)))
    got = distributed_ntile(df, order, 4, "t", num_partitions=3)
    assert sorted(map(tuple, got.select("id", "t").collect())) == sorted(
        map(tuple, expected.select("id", "t").collect())
    )


def test_tile_formula_for_every_size(spark):
    rows = [(n, r) for n in range(1, 41) for r in range(1, n + 1)]
    df = spark.createDataFrame(rows, "n long, r long")
    got = df.select("n", "r", tile_of(F.col("r"), F.col("n"), 4).alias("t")).collect()
    for n, r, t in got:
        q, m = divmod(n, 4)
        sizes = [q + 1 if i < m else q for i in range(4)]
        bounds = [sum(sizes[: i + 1]) for i in range(4)]
        assert t == next(i + 1 for i, b in enumerate(bounds) if r <= b)


def test_lower_percentiles(skewed):
    got = {
        r["key"]: (r["p50"], r["p90"])
        for r in lower_percentiles(skewed, ["key"], "v", {"p50": 0.5, "p90": 0.9}).collect()
    }
    groups: dict = {}
    for key, v, _ in skewed.collect():
        groups.setdefault(key, []).append(v)
    for key, values in groups.items():
        if key is None:
            continue
        values.sort()
        n = len(values)
        assert got[key] == (values[math.ceil(n * 0.5) - 1], values[-(-9 * n // 10) - 1])


def test_top_k_and_first_per_group(skewed):
    top = top_k_per_group(skewed, ["key"], [F.desc("v"), F.asc("id")], 3).collect()
    groups: dict = {}
    for key, v, i in skewed.collect():
        groups.setdefault(key, []).append((-v, i))
    expected = {
        (key, rank + 1, i)
        for key, vals in groups.items()
        for rank, (_, i) in enumerate(sorted(vals)[:3])
    }
    assert {(r["key"], r["rank"], r["id"]) for r in top} == expected
    first = first_per_group(skewed, ["key"], [-F.col("v"), F.col("id")], ["id"]).collect()
    assert {(r["key"], r["id"]) for r in first} == {(k, sorted(v)[0][1]) for k, v in groups.items()}


def test_checks_report_planted_faults(spark):
    sellers = spark.createDataFrame(
        [("s1", "SP"), ("s2", None), ("s3", ""), ("s3", "XX"), (None, "sp"), (None, "SP")],
        "seller_id string, seller_state string",
    )
    regions = spark.createDataFrame([("SP",), ("RJ",)], "state_code string")
    assert [r[0] for r in checks.check_not_null(sellers, "seller_state").collect()] == ["s2"]
    assert [tuple(r) for r in checks.check_unique(sellers, "seller_id").collect()] == [("s3", 2)]
    bad = {r[1] for r in checks.check_relationship(sellers, "seller_state", regions, "state_code").collect()}
    assert bad == {"", "XX", "sp"}
    rates = spark.createDataFrame([(-0.01,), (0.0,), (100.0,), (100.01,), (None,)], "r double")
    assert sorted(r[0] for r in checks.check_range(rates, "r", 0, 100).collect()) == [-0.01, 100.01]
    revenue = spark.createDataFrame([(-0.01,), (0.0,), (None,)], "r double")
    assert [r[0] for r in checks.check_non_negative(revenue, "r").collect()] == [-0.01]


def test_hot_key_is_spread_over_many_ranges(spark):
    rows = [("hot" if i % 3 == 0 else f"p{i}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "person string, t int")
    ranged = pinned_ranges(df, [F.col("person"), F.col("t")], num_partitions=12)
    pieces = ranged.filter(F.col("person") == "hot").select(PART).distinct().count()
    assert pieces >= 3
    numbered = sequence_within(df, ["person"], ["t"], "seq", num_partitions=12)
    hot = sorted(r["seq"] for r in numbered.filter(F.col("person") == "hot").collect())
    assert hot == list(range(1, 1001))


def test_empty_inputs_give_empty_results(spark, skewed):
    empty = skewed.limit(0)
    assert sequence_within(empty, ["key"], ["v", "id"], "seq").count() == 0
    assert sequence_within(empty, [], ["v", "id"], "seq").count() == 0
    assert distributed_ntile(empty, [F.col("v"), F.col("id")], 4, "t").count() == 0
    assert lower_percentiles(empty, ["key"], "v", {"p50": 0.5}).count() == 0
    assert top_k_per_group(empty, ["key"], [F.col("v")], 3).count() == 0


def test_distinct_row_count_matches_distinct(spark, skewed):
    rows = skewed.unionByName(skewed.limit(40)).unionByName(
        spark.createDataFrame([(None, None, None), (None, None, None)], "key string, v int, id int")
    )
    got = rows.agg(F.count(F.lit(1))).withColumn("d", checks.distinct_row_count(rows)).first()["d"]
    assert got == rows.distinct().count() == 601


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(min_value=-(10**15), max_value=10**15),
            st.integers(min_value=-(10**9), max_value=10**9),
            st.sampled_from([1, 100]),
        ),
        min_size=1,
        max_size=200,
    )
)
def test_half_up_ratio_matches_decimal_on_random_pairs(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long, f int")
    plain = df.filter("f = 1").select(half_up_ratio(F.col("n"), F.col("d")).alias("r"))
    scaled = df.filter("f = 100").select(half_up_ratio(F.col("n"), F.col("d"), factor=100).alias("r"))
    expected_plain = [_half_up(n, d) for n, d, f in pairs if f == 1]
    expected_scaled = [_half_up(n, d, 100) for n, d, f in pairs if f == 100]
    assert [r[0] for r in plain.collect()] == expected_plain
    assert [r[0] for r in scaled.collect()] == expected_scaled


def test_lookup_spreads_the_rows_of_a_hot_key(spark):
    rows = [("hot" if i % 3 else f"k{i % 30}", f"o{i}") for i in range(600)] + [(None, "n"), ("unknown", "u")]
    table = spark.createDataFrame(rows, "seller string, order_id string")
    lookup = spark.createDataFrame([("hot", "SP"), ("hot", "RJ"), ("k0", None)] + [(f"k{i}", "MG") for i in range(3, 30)], "seller string, state string")
    joined = join_lookup(table, lookup, "seller", "state", "order_id", pieces=8)
    state = lambda seller: {"hot": "RJ", "k0": None, "unknown": None, None: None}.get(seller, "MG")
    assert sorted(map(str, joined.collect())) == sorted(str(Row(seller=s, order_id=o, state=state(s))) for s, o in rows)
    # Without a broadcast, each piece of the hot key is a join key of its own.
    hinted = join_lookup(table, lookup.hint("merge"), "seller", "state", "order_id", pieces=8)
    assert hinted.count() == len(rows)
    assert joined.select("order_id")._jdf.queryExecution().optimizedPlan().toString().count("Join") == 0


def test_repeated_lookup_is_not_broadcast(spark):
    table = spark.range(100).selectExpr("id % 7 as seller", "id as order_id")
    lookup = spark.range(5).selectExpr("id as seller", "cast(id as string) as state")
    spread = join_lookup(table, lookup, "seller", "state", "order_id", pieces=32)
    plan = spread._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    sent = join_lookup(table, lookup, "seller", "state", "order_id", pieces=32, small=True)
    plan = sent._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "sequence" not in plan
    assert sorted(sent.collect(), key=str) == sorted(spread.collect(), key=str)
    assert has_few_rows(lookup, 5) and not has_few_rows(lookup, 4)


def test_lookup_is_reduced_before_it_is_repeated(spark):
    table = spark.range(100).selectExpr("id % 7 as seller", "id as order_id")
    lookup = spark.range(50).selectExpr("id % 5 as seller", "cast(id as string) as state")
    spread = join_lookup(table, lookup, "seller", "state", "order_id", pieces=8)
    repeated = spread._jdf.queryExecution().optimizedPlan().toString().split("Generate")[1]
    assert "Aggregate" in repeated
