"""Geographic operators: zip-prefix centroids, great-circle distance and demand clustering.

Centroids collapse the observed points to one row per zip prefix. Clustering then runs over
prefixes weighted by their order counts (points of one prefix share its centroid), so each round
is one aggregation over at most as many rows as there are prefixes, and only the k centres
travel through the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.ranking import first_per_group

EARTH_RADIUS_KM = 6371.0


@dataclass(frozen=True)
class Box:
    """An inclusive latitude and longitude box."""

    lat_min: float = -35.0
    lat_max: float = 6.0
    lng_min: float = -75.0
    lng_max: float = -30.0

    def contains(self, lat: Column, lng: Column) -> Column:
        return lat.between(self.lat_min, self.lat_max) & lng.between(self.lng_min, self.lng_max)


def zip_centroids(geolocation: DataFrame, box: Box = Box()) -> DataFrame:
    """One point per zip prefix: the mean of its distinct in-box points, with city and state.

    Exact repeated rows count once; ``state`` is the most frequent state among distinct rows,
    ties to the smallest code.
    """
    prefix, lat, lng = "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"
    rows = geolocation.filter(box.contains(F.col(lat), F.col(lng))).distinct()
    points = rows.select(prefix, lat, lng).distinct().groupBy(prefix).agg(
        F.count(F.lit(1)).alias("points"), F.avg(lat).alias("lat"), F.avg(lng).alias("lng")
    )
    cities = rows.groupBy(prefix).agg(F.count_distinct("geolocation_city").alias("cities"))
    states = first_per_group(
        rows.groupBy(prefix, "geolocation_state").agg(F.count(F.lit(1)).alias("n")),
        [prefix],
        [-F.col("n"), F.col("geolocation_state")],
        ["geolocation_state"],
    )
    return (
        points.join(cities, prefix)
        .join(states, prefix)
        .select(
            F.col(prefix).alias("zip_code_prefix"),
            "points",
            "lat",
            "lng",
            "cities",
            F.col("geolocation_state").alias("state"),
        )
    )


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlng = p2 - p1, F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def nearest_centre(lat: Column, lng: Column, centres: list[tuple[float, float]]) -> Column:
    """1-based number of the nearest centre (squared Euclidean), ties to the lower number."""
    candidates = [
        F.struct(
            (F.pow(lat - F.lit(c_lat), 2) + F.pow(lng - F.lit(c_lng), 2)).alias("d"),
            F.lit(i + 1).alias("hub"),
        )
        for i, (c_lat, c_lng) in enumerate(centres)
    ]
    best = candidates[0] if len(candidates) == 1 else F.least(*candidates)
    return best.getField("hub")


def weighted_kmeans(
    points: DataFrame,
    centres: list[tuple[float, float]],
    max_rounds: int = 50,
) -> tuple[list[tuple[float, float]], list[int], int]:
    """Lloyd's iteration over weighted points (columns lat, lng, weight).

    Each round assigns every point to its nearest centre and moves each centre to the weighted
    mean of its points (an empty centre stays). It stops when no assignment changes or after
    ``max_rounds``. Returns the final centres, the weight assigned to each and the rounds run.
    ``points`` should be checkpointed or cached by the caller; each round is one aggregation.
    """
    lat, lng, weight = F.col("lat"), F.col("lng"), F.col("weight")
    previous: list[tuple[float, float]] | None = None
    current = list(centres)
    k = len(current)
    totals = [0] * k
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        hub = nearest_centre(lat, lng, current)
        aggregates = [
            F.sum(F.when(hub == i + 1, weight * lat)).alias(f"lat_{i}")
            for i in range(k)
        ] + [
            F.sum(F.when(hub == i + 1, weight * lng)).alias(f"lng_{i}") for i in range(k)
        ] + [
            F.sum(F.when(hub == i + 1, weight)).alias(f"w_{i}") for i in range(k)
        ]
        if previous is not None:
            moved = nearest_centre(lat, lng, previous) != hub
            aggregates.append(F.count(F.when(moved, F.lit(1))).alias("changed"))
        row = points.agg(*aggregates).first()
        totals = [int(row[f"w_{i}"] or 0) for i in range(k)]
        if previous is not None and row["changed"] == 0:
            break
        previous = current
        current = [
            (row[f"lat_{i}"] / totals[i], row[f"lng_{i}"] / totals[i]) if totals[i] else current[i]
            for i in range(k)
        ]
    return current, totals, rounds
