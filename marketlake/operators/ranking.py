"""Numbering, tiling and top-k that stay distributed when one group holds most of the rows.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task, and a global
``ntile`` sends the whole table to one task. Here the rows are range-partitioned on the full sort
key instead, so a hot key is cut across many partitions. Each partition numbers its rows locally,
and only the groups that cross a partition edge need an offset. Those edges number at most two per
partition, so the offsets table is bounded by the partition count and is broadcast safely.
The range partitioning is pinned with a checkpoint in the shared folder: its boundaries are
sampled, and every later use (and any recomputation after a lost executor) must see the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.sources.store import shared_folder

PART, LOCAL, OFFSET, TOTAL, COUNT = "_part", "_local", "_offset", "_total", "_count"

SortKey = str | Column


def _col(key: SortKey) -> Column:
    return F.col(key) if isinstance(key, str) else key


def _partitions(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def pinned_ranges(
    df: DataFrame, keys: Sequence[SortKey], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition on ``keys``, tag each row with its partition and checkpoint the result."""
    shared_folder(df.sparkSession)
    n = _partitions(df, num_partitions)
    ranged = df.repartitionByRange(n, *[_col(k) for k in keys])
    return ranged.withColumn(PART, F.spark_partition_id()).checkpoint(eager=True)


def sequence_within(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[SortKey],
    out: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number the rows of each ``by`` group 1..n in ``order``; with no ``by``, the whole table.

    ``order`` must be a total order within a group (end it with a unique column), so the numbers
    are deterministic. With no ``by``, a ``_total`` column carries the table's row count.
    """
    by = list(by)
    order_cols = [_col(k) for k in order]
    ranged = pinned_ranges(df, [F.col(c).asc_nulls_first() for c in by] + order_cols, num_partitions)
    local = ranged.withColumn(
        LOCAL, F.row_number().over(Window.partitionBy(PART, *by).orderBy(*order_cols))
    )
    if not by:
        sizes = ranged.groupBy(PART).agg(F.count(F.lit(1)).alias(COUNT))
        whole = Window.orderBy(PART)
        offsets = sizes.select(
            PART,
            F.coalesce(
                F.sum(COUNT).over(whole.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ).alias(OFFSET),
            F.sum(COUNT).over(Window.partitionBy()).alias(TOTAL),
        )
        numbered = local.join(F.broadcast(offsets), PART)
        return numbered.withColumn(out, (F.col(LOCAL) + F.col(OFFSET)).cast("long")).drop(
            PART, LOCAL, OFFSET
        )

    counted = ranged.withColumn(COUNT, F.lit(1))
    return _after_earlier_parts(local, counted, by, COUNT, LOCAL, out).drop(PART, LOCAL)


def frequent_values(df: DataFrame, column: str, least: int) -> list:
    """The values of ``column`` that about ``least`` rows or more share, at most the thousand most frequent, and NULL.

    Counts are estimated from one small sketch per task, so no row moves.
    """
    known = df.select(column).filter(F.col(column).isNotNull())
    top = known.agg(F.expr(f"approx_top_k(`{column}`, 1000, 10000)").alias("top")).select(F.inline("top"))
    found = [row["item"] for row in top.filter(F.col("count") >= least).collect()]
    return found + [None] * (df.filter(F.col(column).isNull()).count() >= least)


def sequence_small_groups(df: DataFrame, by: str, order: Sequence[SortKey], out: str, large: Sequence) -> DataFrame:
    """``sequence_within`` for groups that one task can sort: each row moves once and nothing is checkpointed.

    ``large`` names the groups that are too big for that, which are spread over many tasks. A group missing there is
    still numbered rightly, by one task.
    """
    number = F.row_number().over(Window.partitionBy(by).orderBy(*[_col(k) for k in order])).cast("long")
    if not large:
        return df.withColumn(out, number)
    named = F.col(by).isin([key for key in large if key is not None])
    spread = F.when(F.col(by).isNull(), F.lit(None in large)).otherwise(named)
    return df.filter(~spread).withColumn(out, number).unionByName(sequence_within(df.filter(spread), [by], order, out))


def _after_earlier_parts(
    local: DataFrame, ranged: DataFrame, by: Sequence[str], amount: str, column: str, out: str
) -> DataFrame:
    """``local`` with ``out``: its ``column`` plus the sum of ``amount`` over the group's rows in earlier partitions.

    Only groups at a partition's edges have such rows, so at most two sums per partition are broadcast.
    """
    group = F.struct(*[F.col(c) for c in by])
    edges = ranged.groupBy(PART).agg(F.min(group).alias("first"), F.max(group).alias("last"))
    edge_keys = (
        edges.select(F.explode(F.array("first", "last")).alias("edge")).select("edge.*").distinct()
    )
    edge_keys = F.broadcast(edge_keys)
    edge_rows = ranged.join(edge_keys, _same_keys(ranged, edge_keys, by), "left_semi")
    edge_sums = edge_rows.groupBy(PART, *by).agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(*by).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = edge_sums.select(
        F.col(PART).alias("_o_part"),
        *[F.col(c).alias(f"_o_{c}") for c in by],
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias(OFFSET),
    )
    condition = (local[PART] == offsets["_o_part"]) & reduce(
        lambda a, b: a & b, [local[c].eqNullSafe(offsets[f"_o_{c}"]) for c in by]
    )
    summed = local.join(F.broadcast(offsets), condition, "left")
    return summed.withColumn(
        out, (F.col(column) + F.coalesce(F.col(OFFSET), F.lit(0))).cast("long")
    ).drop(OFFSET, "_o_part", *[f"_o_{c}" for c in by])


def number_runs(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number the runs of equal ``value`` in each ``by`` group 1..n, in ascending ``order``.

    Rows of a run follow each other directly; a value that comes back starts a new run. NULL equals NULL.
    ``order`` must be total within a group. A group of any size is spread over many tasks: each partition numbers
    its own runs, after asking the partition before it whether its first run goes on.
    """
    by, order = list(by), list(order)
    ranged = pinned_ranges(df, [F.col(c).asc_nulls_first() for c in by + order], num_partitions)
    group = F.struct(*[F.col(c) for c in by])
    ends = ranged.groupBy(PART).agg(F.max(F.struct(*[F.col(c) for c in by + order], F.struct(value).alias("_v"))).alias("_end"))
    before = ends.select(
        F.lead(PART).over(Window.orderBy(PART)).alias("_next"),
        F.struct(*[F.col(f"_end.{c}") for c in by]).alias("_last_group"),
        F.col(f"_end._v.{value}").alias("_last_value"),
    )
    within = Window.partitionBy(PART, *by).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    marked = ranged.join(F.broadcast(before), F.col(PART) == F.col("_next"), "left")  # one row per partition
    first = F.row_number().over(within) == 1
    goes_on = F.when(first, group.eqNullSafe(F.col("_last_group")) & F.col("_next").isNotNull() & F.col(value).eqNullSafe(F.col("_last_value")))
    goes_on = goes_on.otherwise(F.col(value).eqNullSafe(F.lag(value).over(within)))
    marked = marked.withColumn(COUNT, F.when(goes_on, 0).otherwise(1)).drop("_next", "_last_group", "_last_value")
    local = marked.withColumn(LOCAL, F.sum(COUNT).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    return _after_earlier_parts(local, marked, by, COUNT, LOCAL, out).drop(PART, LOCAL, COUNT)


def tile_of(rank: Column, total: Column, tiles: int) -> Column:
    """``ntile(tiles)`` from a 1-based rank among ``total`` rows.

    The first ``total mod tiles`` tiles hold one row more than the others, as ``ntile`` does.
    """
    q = F.floor(total / F.lit(tiles)).cast("long")
    m = (total % F.lit(tiles)).cast("long")
    cut = m * (q + 1)
    small = F.floor((rank - 1) / (q + 1)).cast("long") + 1
    large = m + F.floor((rank - cut - 1) / F.when(q > 0, q)).cast("long") + 1
    return F.when(rank <= cut, small).otherwise(large).cast("int")


def distributed_ntile(
    df: DataFrame, order: Sequence[SortKey], tiles: int, out: str, num_partitions: int | None = None
) -> DataFrame:
    """``ntile(tiles) over (order by ...)`` over the whole table without a single-task sort."""
    rank = f"_{out}_rank"
    numbered = sequence_within(df, [], order, rank, num_partitions)
    return numbered.withColumn(out, tile_of(F.col(rank), F.col(TOTAL), tiles)).drop(rank, TOTAL)


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[SortKey], k: int, out: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each group (``order`` must be total).

    A rank filter lets Spark keep only the first k rows of each group on every map task before
    the shuffle, so a hot group ships at most k rows per task.
    """
    w = Window.partitionBy(*by).orderBy(*[_col(c) for c in order])
    return df.withColumn(out, F.row_number().over(w)).filter(F.col(out) <= k)


def first_per_group(
    df: DataFrame, by: Sequence[str], best: Sequence[Column], carry: Sequence[str]
) -> DataFrame:
    """The row with the smallest ``best`` tuple per group, as one aggregate (no window).

    ``min(struct(best..., carry...))`` is combined map-side, so a hot group costs nothing extra.
    """
    packed = F.min(F.struct(*[b.alias(f"_b{i}") for i, b in enumerate(best)], *carry)).alias("_m")
    return df.groupBy(*by).agg(packed).select(*by, *[F.col(f"_m.{c}").alias(c) for c in carry])
