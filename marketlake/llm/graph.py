"""Connected components and block-wise comparison of groups of any size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.steps import stored

_AT_ONCE = 500_000  # links that a task reduces together


def forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links of one task reduced to (node, smallest node it reaches), without the roots."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if np.array_equal(root, before):
            break
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[linked], nodes[root[linked]]


def _contracted(batches):
    """Links reduced to forests of bounded size before they are shuffled."""
    left, right, held = [], [], 0

    def flush():
        ends = forest(np.concatenate(left), np.concatenate(right))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in ends], names=["u", "v"])

    for batch in batches:
        left.append(batch.column(0).to_numpy())
        right.append(batch.column(1).to_numpy())
        held += batch.num_rows
        if held > _AT_ONCE:
            yield flush()
            left, right, held = [], [], 0
    if held:
        yield flush()


def _with_roots(edges: DataFrame) -> DataFrame:
    """Every node of stars with its centre, the centre itself included."""
    roots = edges.select(F.col("v").alias("u"), "v").distinct()
    return edges.union(roots).select(F.col("u").alias("node"), F.col("v").alias("component"))


def components(rows: DataFrame, links=iter) -> DataFrame:
    """Per linked node the smallest node reachable: columns ``node`` and ``component``.

    ``links`` turns the Arrow batches of ``rows`` into batches of two long columns; ``rows`` may hold the
    links already. Each partition first reduces its links to a forest, in the same pass; then every
    node's neighbours are hung on the smallest of them, alternately above and below the node, until
    all trees are stars. Each round is a few grouped minima and joins, so no task ever holds a
    component. Links that are few enough for one forest need no such rounds. Nodes without links are
    absent from the result.
    """
    u, v = F.col("u"), F.col("v")
    edges = stored(rows.mapInArrow(lambda batches: _contracted(links(batches)), "u long, v long").distinct())
    state = None
    if edges.count() <= _AT_ONCE:
        edges = stored(edges.coalesce(1).mapInArrow(_contracted, "u long, v long"))
        return _with_roots(edges)
    while True:
        both = edges.union(edges.select(v, u))
        least = both.groupBy("u").agg(F.least(u, F.min("v")).alias("low"))
        above = both.join(least, "u").filter(v > u).select(v.alias("u"), F.col("low").alias("v")).distinct()
        least = above.groupBy("u").agg(F.min("v").alias("low"))
        below = above.join(least, "u")
        edges = stored(
            below.select(F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(v.alias("u"), F.col("low").alias("v")))).alias("e"))
            .select("e.*")
            .filter(u != v)
            .distinct()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return _with_roots(edges)
        state = now


def tiles(rows: DataFrame, key: str, row_id: str, block_rows: int) -> DataFrame:
    """``rows`` dealt to tiles in which every two rows of equal ``key`` meet exactly once.

    Adds ``block``, the row's own block within its key, and ``low`` and ``high``, the pair of blocks of
    the tile. A key of up to ``block_rows`` rows is one tile; a larger one is cut into blocks, and each
    pair of blocks is a tile of its own, so no task holds more than about two blocks. Keys with a
    single row have nothing to meet and are left out.
    """
    counted = rows.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_rows")).filter("_rows > 1")
    blocks = F.ceil(F.col("_rows") / block_rows).cast("int")
    own = F.pmod(F.xxhash64(row_id), blocks).cast("int")
    dealt = rows.join(counted, F.col(key) == F.col("_key")).select(
        *rows.columns, own.alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_other")
    )
    ends = F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high")
    return dealt.select(*rows.columns, "block", *ends)


def gathered(tiled: DataFrame, key: str) -> DataFrame:
    """The rows of each tile next to each other in one partition."""
    return tiled.repartition(key, "low", "high").sortWithinPartitions(key, "low", "high")


def each_tile(key: str, compare):
    """A function of Arrow batches of gathered tiles that applies ``compare`` to the table of every tile.

    ``compare`` returns a record batch or None. A task holds one tile at a time.
    """
    names = [key, "low", "high"]

    def compared(batches):
        waiting, last = [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = [batch.column(name).to_numpy() for name in names]
            change = np.zeros(batch.num_rows, dtype=bool)
            for part in parts:
                change[1:] |= part[1:] != part[:-1]
            change[0] = last is not None and last != tuple(part[0] for part in parts)
            last = tuple(part[-1] for part in parts)
            at = 0
            for end in np.flatnonzero(change).tolist():
                waiting.append(batch.slice(at, end - at))
                found = compare(pa.Table.from_batches(waiting))
                if found is not None:
                    yield found
                waiting, at = [], end
            waiting.append(batch.slice(at))
        if waiting:
            found = compare(pa.Table.from_batches(waiting))
            if found is not None:
                yield found

    return compared
