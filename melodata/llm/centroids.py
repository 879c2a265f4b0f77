"""Centroid clustering that skips most distances: bounds from a cluster's sphere and the moves of the centroids.

Each vector keeps an upper bound of the distance to its own centroid and a lower bound of that to any other.
When centroids have moved, the lower bound must fall, but seldom by the whole length of a move. In the
plane of a cluster's old centroid and another centroid's old and new place, the angle between the move and the
sphere around the cluster's vectors tells how far the move can bring that centroid towards any of them.
Only vectors whose bounds still overlap are compared with all centroids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from melodata.llm.joins import saved

# Components are held within this range, so squared distances of up to 64 components fit in a long.
LARGEST = 1 << 27
_EXACT = 1 << 53
_SLACK = 1e-9  # relative margin for the rounding of bounds
STATE = "vec_id long, point array<int>, cluster int, upper double, lower double"


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances (points x centroids) of integer vectors; doubles are used where they hold all sums."""
    reach = max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0))
    if 4 * int(reach) ** 2 * points.shape[1] < _EXACT:
        x, c = points.astype(np.float64), centroids.astype(np.float64)
        return ((x**2).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c**2).sum(axis=1)).astype(np.int64)
    return np.stack([((points - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def approach(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How much nearer each centroid's move can bring it to any vector of each cluster (clusters x centroids).

    ``radius`` bounds the distance of a cluster's vectors to its old centroid. Seen from the old place of the moved
    centroid, these vectors lie in a cone. Along its way the angle between the move and a vector only widens, so
    the length of the move times the cosine of the least angle in the cone bounds the gain. A
    negative value tells that the centroid moved away from all of them.
    """
    old, new = old.astype(np.float64), new.astype(np.float64)
    move = new - old
    length = np.sqrt((move**2).sum(axis=1))
    way = old[:, None, :] - old[None, :, :]  # from centroid j to cluster i
    apart = np.sqrt((way**2).sum(axis=2))
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((way * move).sum(axis=2) / (apart * length), -1, 1))
        cone = np.arcsin(np.clip(radius[:, None] / apart, 0, 1))
    least = np.where(apart > radius[:, None], np.maximum(angle - cone, 0), 0)
    return np.where(length > 0, length * np.cos(np.nan_to_num(least)), 0)


@dataclass
class Round:
    """The centroids of one assignment, and how the bounds of each cluster change since the last one."""

    centroids: np.ndarray
    drift: np.ndarray | None = None  # by cluster: length of its centroid's move
    nearer: np.ndarray | None = None  # by cluster: most that any other centroid can have come nearer

    def moved(self, new: np.ndarray, radius: np.ndarray) -> Round:
        gain = approach(self.centroids, new, radius)
        np.fill_diagonal(gain, -np.inf)
        drift = np.sqrt(((new - self.centroids).astype(np.float64) ** 2).sum(axis=1))
        return Round(new, drift, gain.max(axis=1))

    def assign(self, points: np.ndarray, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> int:
        """Update assignment and bounds in place; returns how many points were compared with all centroids."""
        doubtful = np.arange(len(points))
        if self.drift is not None:
            upper += self.drift[cluster]
            lower -= self.nearer[cluster]
            doubtful = np.flatnonzero(upper * (1 + _SLACK) + _SLACK >= lower)
            upper[doubtful] = np.sqrt(self.own_distances(points[doubtful], cluster[doubtful]))
            doubtful = doubtful[upper[doubtful] * (1 + _SLACK) + _SLACK >= lower[doubtful]]
        if len(doubtful):
            found = squared_distances(points[doubtful], self.centroids)
            best = found.argmin(axis=1)  # the smallest number among equals
            row = np.arange(len(doubtful))
            cluster[doubtful], upper[doubtful] = best, np.sqrt(found[row, best])
            found[row, best] = np.iinfo(np.int64).max
            lower[doubtful] = np.sqrt(found.min(axis=1))
        return len(doubtful)

    def own_distances(self, points: np.ndarray, cluster: np.ndarray) -> np.ndarray:
        """Exact squared distance of each point to the centroid of its cluster."""
        return ((points - self.centroids[cluster]) ** 2).sum(axis=1)

    def step(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = np.stack(batch["point"].to_list()).astype(np.int64)
                state = [batch[c].to_numpy(copy=True) for c in ("cluster", "upper", "lower")]
                self.assign(points, *state)
                yield batch.assign(cluster=state[0], upper=state[1], lower=state[2])

    def distances(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = np.stack(batch["point"].to_list()).astype(np.int64)
                found = self.own_distances(points, batch["cluster"].to_numpy())
                yield pd.DataFrame({"vec_id": batch["vec_id"], "cluster": batch["cluster"], "distance": found})


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """(vec_id, point) of vectors with the right number of finite components, as integers floor(scale * x)."""
    sound = (F.size("embedding") == dimensions) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    )
    held = F.transform(
        F.col("embedding").cast("array<double>"),
        lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int"),
    )
    return vectors.where(F.coalesce(sound, F.lit(False))).select(F.col("vec_id").cast("long").alias("vec_id"), held.alias("point"))


def _first_centroids(rows: DataFrame, k: int, seed: int) -> np.ndarray:
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r.point for r in rows.orderBy(place, "point").select("point").limit(k).collect()], np.int64)


def _sums(dimensions: int) -> list[Column]:
    # Longs hold the sums of 2**36 vectors of the largest components.
    return [F.sum(F.col("point")[d]).alias(f"s{d}") for d in range(dimensions)]


def cluster_vectors(
    vectors: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1
) -> DataFrame:
    """Assign vectors to ``k`` centroids that are moved ``rounds`` times to the mean of their vectors.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Vectors that are NULL, hold NULL, infinite or undefined
    components, or don't have ``dimensions`` of them, take no part. Components x count as floor(scale * x), held within
    +-``LARGEST``. The vectors whose hashed ids come first are the first centroids; there are fewer if the
    table has fewer rows. Distances are exact, and ties go to the smaller number. A centroid without vectors stays.
    Rows with the same id are vectors of their own; a NULL id is kept. An empty table gives no rows.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all, NULL beyond a long), and ``centroid_sha256``, a hash of the final centroid's components.

    Each round writes the table with its bounds once and sums it by cluster. Only centroids and
    one row of sums for each cluster pass through the driver.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, dimensions, scale)
    state = saved(
        rows.select("vec_id", "point", F.lit(0).alias("cluster"), F.lit(0.0).alias("upper"), F.lit(0.0).alias("lower")), "vectors"
    )
    now = Round(_first_centroids(state, k, seed))
    if not len(now.centroids):
        return spark.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        )
    for _ in range(rounds):
        state = saved(state.mapInPandas(now.step, STATE), "vectors")
        centroids, radius = now.centroids.copy(), np.zeros(len(now.centroids))
        totals = state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.max("upper").alias("radius"), *_sums(dimensions))
        for t in totals.collect():
            centroids[t.cluster] = [t[f"s{d}"] // t.n for d in range(dimensions)]
            radius[t.cluster] = t.radius
        now = now.moved(centroids, radius * (1 + _SLACK))
    state = saved(state.mapInPandas(now.step, STATE), "vectors")
    found = saved(state.mapInPandas(now.distances, "vec_id long, cluster int, distance long"), "distances")
    sums = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    names = [(c, sums[c], sum(sums.values()), ",".join(map(str, now.centroids[c].tolist()))) for c in sums]
    clusters = spark.createDataFrame(names, "cluster int, own decimal(38,0), whole decimal(38,0), centroid string")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id",
        "cluster",
        "distance",
        F.expr("try_cast(own AS long)").alias("cluster_inertia"),
        F.expr("try_cast(whole AS long)").alias("inertia"),
        F.sha2("centroid", 256).alias("centroid_sha256"),
    )


def centroids_report(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of the embeddings table under ``root``."""
    return cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
