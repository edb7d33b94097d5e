"""Exact k-means over vectors in which most vectors are never compared with most centroids.

Every vector keeps an upper bound of the distance to its own centroid and a lower bound of that to all others.
As long as the first is smaller, the vector stays where it is. When centroids move, the bounds must give way. The
usual way lowers the second bound by the whole way that a centroid went; but a centroid that passes a cluster
sideways hardly comes closer to it. All vectors of a cluster lie in a sphere. In the plane through the sphere's
centre and the centroid's old and new places, the gain is at most the way times the cosine of the smallest angle
between the centroid's path and a vector of the sphere, seen from the middle of the path.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.steps import stored

_LARGEST = 1 << 27  # keeps squared distances of a few hundred components within 64 bits
_STATE = "vec_id long, vector array<long>, cluster int, upper double, lower double"


def approach(before: np.ndarray, after: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How much closer each moved centroid may have come to a vector of each cluster: clusters by centroids.

    A cluster's vectors lie within ``radius`` of its centroid's old place.
    """
    moved = after - before
    way = np.sqrt((moved**2).sum(axis=1))
    from_middle = before[:, None] - (before + after)[None] / 2
    distance = np.sqrt((from_middle**2).sum(axis=2))
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((from_middle * moved[None]).sum(axis=2) / (distance * way), -1, 1))
        spread = np.arcsin(np.clip(radius[:, None] / distance, 0, 1))
        gain = way * np.maximum(np.cos(np.maximum(angle - spread, 0)), 0)
    return np.where((way > 0) & (distance > radius[:, None]), gain, way)


def _squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, vectors by centroids."""
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)


def _assigned(state: DataFrame, before: np.ndarray | None, after: np.ndarray, radius: np.ndarray | None) -> DataFrame:
    """Every vector with its nearest centroid of ``after``; equal distances go to the smaller number."""
    if before is not None:
        gain = approach(before, after, radius)
        np.fill_diagonal(gain, -np.inf)
        loosened, moved = gain.max(axis=1), np.sqrt(((after - before) ** 2).sum(axis=1))

    def assigned(batches):
        for batch in batches:
            vectors = _vectors(batch)
            cluster, upper, lower = (batch.column(name).to_numpy(zero_copy_only=False).copy() for name in ("cluster", "upper", "lower"))
            if before is None:
                unsure = np.arange(batch.num_rows)
            else:
                upper, lower = upper + moved[cluster], lower - loosened[cluster]
                near = lambda at: upper[at] >= lower[at] - 1e-9 * (1 + upper[at])  # room for rounding
                unsure = np.flatnonzero(near(np.arange(len(upper))))
                upper[unsure] = np.sqrt(((vectors[unsure] - after[cluster[unsure]]) ** 2).sum(axis=1))
                unsure = unsure[near(unsure)]
            if len(unsure):
                squares = _squared(vectors[unsure], after)
                best = squares.argmin(axis=1)
                rows = np.arange(len(unsure))
                cluster[unsure], upper[unsure] = best, np.sqrt(squares[rows, best])
                others = np.sqrt(squares)
                others[rows, best] = np.inf
                lower[unsure] = others.min(axis=1)
            columns = [*batch.columns[:2], pa.array(cluster.astype(np.int32)), pa.array(upper), pa.array(lower)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "vector", "cluster", "upper", "lower"])

    return stored(state.mapInArrow(assigned, _STATE))


def _totals(batches):
    """Sums of the vectors of each cluster, by component, with the largest distance bound."""
    sums, counts, radius = {}, {}, {}
    for batch in batches:
        vectors, cluster, upper = _vectors(batch), batch.column("cluster").to_numpy(), batch.column("upper").to_numpy()
        for c in np.unique(cluster).tolist():
            own = cluster == c
            sums[c] = sums.get(c, 0) + vectors[own].sum(axis=0)
            counts[c] = counts.get(c, 0) + int(own.sum())
            radius[c] = max(radius.get(c, 0.0), float(upper[own].max()))
    rows = [(c, i, x, counts[c], radius[c]) for c in sums for i, x in enumerate(sums[c].tolist())]
    if rows:
        names = ["cluster", "component", "total", "n", "radius"]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=names)


def _moved(state: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The centroids moved to the rounded-down means of their vectors, and the radius of each cluster before."""
    totals = state.mapInArrow(_totals, "cluster long, component long, total long, n long, radius double")
    exact = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    after, radius = centroids.copy(), np.zeros(len(centroids))
    for row in totals.groupBy("cluster", "component").agg(exact, F.sum("n").alias("n"), F.max("radius").alias("radius")).collect():
        after[row["cluster"], row["component"]] = int(row["total"]) // row["n"]
        radius[row["cluster"]] = row["radius"]
    return after, radius


def integer_vectors(vectors: DataFrame, size: int, scale: int, vec_id: str, embedding: str) -> DataFrame:
    """Vectors with exactly ``size`` finite components x as whole numbers floor(scale * x)."""
    x = F.col(embedding).cast("array<double>")
    usable = (F.size(x) == size) & F.forall(x, lambda v: F.coalesce(F.abs(v * scale) < _LARGEST, F.lit(False)))
    rows = vectors.filter(F.coalesce(usable, F.lit(False)))
    return rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))


def clusters(
    vectors: DataFrame,
    count: int = 16,
    rounds: int = 3,
    size: int = 64,
    scale: int = 64,
    seed: str = "1",
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Clusters of the vectors after ``rounds`` rounds of k-means and a last assignment.

    Takes vectors of ``size`` components, rounded down to multiples of ``1 / scale``; vectors of another length,
    with null, NaN or infinite components, or with components beyond ``2**27 / scale`` are left out. The first
    centroids are the ``count`` vectors with the smallest SHA-256 of ``seed:id``; with fewer vectors there are fewer
    clusters. A centroid moves to the mean of its vectors, rounded down; one without vectors stays. Returns
    ``vec_id``, ``cluster``, ``distance`` (squared, as whole number), ``cluster_inertia`` and ``inertia`` (its sum
    over the cluster and over all) and ``centroid``. Repeated rows count each; other columns are ignored and
    an empty table gives no rows.
    """
    rows = integer_vectors(vectors, size, scale, vec_id, embedding)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = rows.orderBy(order.asc_nulls_last(), "vec_id", "vector").limit(count).collect()
    centroids = np.array([row["vector"] for row in first], dtype=np.int64).reshape(-1, size)
    state = rows.select("*", F.lit(0).alias("cluster"), F.lit(0.0).alias("upper"), F.lit(0.0).alias("lower"))
    before = radius = None
    for _ in range(rounds if len(first) else 0):
        state = _assigned(state, before, centroids, radius)
        before = centroids
        centroids, radius = _moved(state, centroids)
    if len(first):
        state = _assigned(state, before, centroids, radius)

    places = [(i, c) for i, c in enumerate(centroids.tolist())]
    table = F.broadcast(vectors.sparkSession.createDataFrame(places, "number int, centroid array<long>"))  # count rows
    away = F.aggregate(F.zip_with("vector", "centroid", lambda a, b: (a - b) * (a - b)), F.lit(0).cast("long"), lambda a, b: a + b)
    found = state.join(table, F.col("cluster") == F.col("number")).select("vec_id", "cluster", away.alias("distance"), "centroid")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()
    sums = [(row["cluster"], row["d"], sum(r["d"] for r in sums)) for row in sums]
    inertia = F.broadcast(vectors.sparkSession.createDataFrame(sums, "number int, cluster_inertia long, inertia long"))
    found = found.join(inertia, F.col("cluster") == F.col("number"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
