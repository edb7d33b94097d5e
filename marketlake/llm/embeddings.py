"""Near-duplicate embeddings by lattice hashing.

Vectors are projected to eight dimensions by several random projections, and every projection is decoded
to the nearest point of the E8 lattice, the densest packing in that dimension. Close vectors fall into
the same cell or into neighbouring ones, so a vector is entered in its own cell and in the next nearest,
and only vectors that share a cell are compared, by exact cosine. Links then join into components, within
which all links are counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.graph import components, each_tile, forest, gathered, tiles
from marketlake.llm.steps import stored
from marketlake.llm.words import mix

_BLOCK_ROWS = 1024


def _even_points(x: np.ndarray) -> list[np.ndarray]:
    """The nearest and a next nearest point whose integer coordinates have an even sum."""
    near = np.rint(x)
    gap = x - near
    order = np.argsort(-np.abs(gap), axis=1)
    step = np.where(gap >= 0, 1.0, -1.0)
    rows = np.arange(len(x))
    odd = near.sum(axis=1) % 2 != 0

    def moved(*ranks: int) -> np.ndarray:
        out = near.copy()
        for rank in ranks:
            at = order[:, rank]
            out[rows, at] += step[rows, at]
        return out

    first = np.where(odd[:, None], moved(0), near)
    return [first, np.where(odd[:, None], moved(1), moved(0, 1))]


def lattice_cells(x: np.ndarray, probes: int) -> np.ndarray:
    """The ``1 + probes`` nearest of four close E8 points per row of ``x`` (n by 8), doubled to integers.

    E8 is the integer points with even sum together with the same points moved by one half.
    """
    found = _even_points(x) + [point + 0.5 for point in _even_points(x - 0.5)]
    points = np.stack(found, axis=1)
    distance = ((points - x[:, None]) ** 2).sum(axis=2)
    nearest = np.argsort(distance, axis=1, kind="stable")[:, : 1 + probes]
    return np.rint(2 * np.take_along_axis(points, nearest[:, :, None], axis=1)).astype(np.int64)


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equal-length vectors as rows of length one."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = flat.flatten().to_numpy().astype(np.float64).reshape(len(flat), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _cell_keys(classes: DataFrame, tables: int, probes: int, scale: float) -> DataFrame:
    """Each vector once per cell it is entered in: ``cell``, ``node`` and ``embedding``."""

    def hashed(batches):
        for batch in batches:
            sizes = np.array(batch.column("size").to_pylist())
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                x = _vectors(part.column("embedding"))
                random = np.random.default_rng([7, size])
                for table in range(tables):
                    turn = random.standard_normal((size, 8)) * (scale / np.sqrt(8))
                    cells = lattice_cells(x @ turn + random.random(8), probes)
                    for k in range(cells.shape[1]):
                        keys = part.column("label").to_numpy().astype(np.int64).view(np.uint64)
                        keys = mix(keys + np.uint64(table * 4096 + size * 1_000_003))
                        for axis in range(8):
                            keys = mix(keys + cells[:, k, axis].view(np.uint64))
                        columns = [pa.array(keys.view(np.int64)), part.column("node"), part.column("embedding")]
                        yield pa.RecordBatch.from_arrays(columns, names=["cell", "node", "embedding"])

    columns = classes.select("node", "label", F.size("embedding").alias("size"), "embedding")
    return columns.mapInArrow(hashed, "cell long, node long, embedding array<double>")


def near_duplicates(
    vectors: DataFrame,
    least_cosine: float = 0.98,
    tables: int = 8,
    probes: int = 2,
    scale: float = 2.2,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least ``least_cosine``.

    Returns per row ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the smallest
    id reachable by links, itself included) and ``kept`` (the row has that id). Vectors that are null,
    empty or zero or hold null or non-finite values, and rows without a label or id, link with nothing.
    Vectors of different length never link. Repeated rows are vectors of their own and link with each
    other. Other columns are ignored; an empty table gives no rows.
    """
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("vec_id"),
        F.col(label).cast("long").alias("label"),
        F.col(embedding).cast("array<double>").alias("embedding"),
    )
    finite = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    usable = F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(usable & F.col("vec_id").isNotNull() & F.col("label").isNotNull(), F.lit(False))
    content = F.when(usable, F.struct("label", F.xxhash64("embedding").alias("a"), F.hash("embedding").alias("b")))
    rows = rows.withColumn("content", content)
    classes = stored(
        rows.filter("content is not null")
        .groupBy("content")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
        .select("content", "node", "copies", "embedding", F.col("content.label").alias("label"))
    )

    def linked(tile: pa.Table) -> pa.RecordBatch | None:
        x, nodes = _vectors(tile.column("embedding")), tile.column("node").to_numpy()
        a, b = np.nonzero(np.triu(x @ x.T >= least_cosine, 1))
        if not len(a):
            return None
        ends = forest(nodes[a], nodes[b])
        return pa.RecordBatch.from_arrays([pa.array(x) for x in ends], names=["u", "v"])

    cells = tiles(_cell_keys(classes, tables, probes, scale), "cell", "node", _BLOCK_ROWS)
    joined = components(gathered(cells, "cell"), each_tile("cell", linked))

    def counted(tile: pa.Table) -> pa.RecordBatch:
        x, block, copies = _vectors(tile.column("embedding")), *(tile.column(c).to_numpy() for c in ("block", "copies"))
        close = x @ x.T >= least_cosine
        if tile.column("low")[0] != tile.column("high")[0]:
            close &= block[:, None] != block[None, :]
        np.fill_diagonal(close, False)
        return pa.RecordBatch.from_arrays([tile.column("node").combine_chunks(), pa.array(close @ copies)], names=["node", "links"])

    members = classes.join(joined.withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left")
    members = stored(members.select("content", "node", "copies", "embedding", F.coalesce("component", "node").alias("component")))
    within = gathered(tiles(members.select("component", "node", "copies", "embedding"), "component", "node", _BLOCK_ROWS), "component")
    links = within.mapInArrow(each_tile("component", counted), "node long, links long").groupBy(F.col("node").alias("counted")).agg(F.sum("links").alias("links"))
    classed = members.join(links, F.col("node") == F.col("counted"), "left").select(
        F.col("content").alias("of"), "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", "content").join(classed, F.col("content") == F.col("of"), "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
