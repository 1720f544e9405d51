"""Centroid clustering (k-means) that keeps bounds per vector, so that most distances are never computed.

Components are first turned into integers, floor(scale * x), so distances and means are exact. Every
vector remembers its nearest and second-nearest centroid, a distance that the nearest one cannot exceed
and one that all others cannot fall below. When the centroids move, the bounds move with them. While they
do not overlap, the vector stays where it is.

Otherwise its distances to both remembered centroids are computed and the search starts from the closer
one. The other centroids are tried in the order of their distance from it. One that lies farther from it
than the vector does, plus the second-best distance so far, can no longer matter, nor can any after it:
the ball shrinks as better centroids turn up. What lies inside is compared in integers.

Vectors with null or non-finite components, or of another length, take no part. Ties go to the smaller
cluster number. Repeated rows are vectors of their own; equal centroids to start with are allowed, and of
fewer vectors than clusters each is one. A component too large for exact distances is an error. An empty
table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import remove_work_dir, work_dir

STATE = "vec_id long, v array<int>, cluster int, second int, most double, least double, distance long"
# Largest integer component: 64 squared differences of twice its size still fit into 63 bits.
LARGEST = 1 << 26
# Share by which rounded distances are widened before they rule anything out.
SLACK = 1e-9


def integer_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """vec_id and v, the usable vectors' components as integers."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN sorts above infinity

    def whole(x):
        number = F.floor(scale * x.cast("double"))
        return F.when(F.abs(scale * x.cast("double")) < LARGEST, number).otherwise(F.raise_error(F.lit("a component is too large for exact distances"))).cast("int")

    return vectors.where((F.size("embedding") == size) & finite).select(F.col("vec_id").cast("long"), F.transform("embedding", whole).alias("v"))


class Centroids:
    """The centroids, how far each has moved, and each one's others in order of distance."""

    def __init__(self, points: np.ndarray, before: np.ndarray | None = None):
        self.points = points
        between = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2).astype(np.float64))
        self.order = np.argsort(between, axis=1, kind="stable")
        self.between = np.take_along_axis(between, self.order, axis=1)
        self.moved = np.zeros(len(points)) if before is None else np.sqrt(((points - before) ** 2).sum(axis=1).astype(np.float64))

    def distance(self, v: np.ndarray, cluster: np.ndarray | int) -> np.ndarray:
        """Squared distances."""
        return ((v - self.points[cluster]) ** 2).sum(axis=1)

    def others_moved(self) -> np.ndarray:
        """For each centroid, the farthest that any other has moved."""
        rank = np.argsort(self.moved)
        out = np.full(len(self.moved), self.moved[rank[-1]])
        out[rank[-1]] = self.moved[rank[-2]] if len(rank) > 1 else 0
        return out

    def assign(self, v: np.ndarray, first: np.ndarray, second: np.ndarray, most: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, ...]:
        """Nearest and second-nearest centroid of each vector, and the bounds ``most`` and ``least``."""
        most, least = most + self.moved[first], least - self.others_moved()[first]
        apart = lambda at: most[at] * (1 + SLACK) < least[at] * (1 - SLACK)
        open_ = np.flatnonzero(~apart(slice(None)))
        most[open_] = np.sqrt(self.distance(v[open_], first[open_]))
        open_ = open_[~apart(open_)]
        if len(self.points) == 1 or not len(open_):
            return first, second, most, least
        near, next_ = first[open_], second[open_]
        near_at, next_at = self.distance(v[open_], near), self.distance(v[open_], next_)
        swap = (next_at < near_at) | (next_at == near_at) & (next_ < near)
        near, next_ = np.where(swap, next_, near), np.where(swap, near, next_)
        near_at, next_at = np.where(swap, next_at, near_at), np.where(swap, near_at, next_at)
        centre, known = near.copy(), next_.copy()
        for start in np.unique(centre):
            inside = np.flatnonzero(centre == start)
            radius = np.sqrt(near_at[inside])
            for other, away in zip(self.order[start], self.between[start]):
                reached = away * (1 - SLACK) <= radius + np.sqrt(next_at[inside])
                inside, radius = inside[reached], radius[reached]
                if not len(inside):
                    break
                if other == start:
                    continue
                at = inside[known[inside] != other]
                found = self.distance(v[open_[at]], other)
                wins = (found < near_at[at]) | (found == near_at[at]) & (other < near[at])
                places = ~wins & (found < next_at[at])
                next_[at] = np.where(wins, near[at], np.where(places, other, next_[at]))
                next_at[at] = np.where(wins, near_at[at], np.where(places, found, next_at[at]))
                near[at], near_at[at] = np.where(wins, other, near[at]), np.where(wins, found, near_at[at])
        first, second = first.copy(), second.copy()
        first[open_], second[open_] = near, next_
        most[open_], least[open_] = np.sqrt(near_at), np.sqrt(next_at)
        return first, second, most, least


def assigned(state: DataFrame, centroids: Centroids) -> DataFrame:
    """The vectors with their clusters, bounds and exact distances."""
    names = state.columns

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = batch["v"].flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
                columns = (batch[c].to_numpy() for c in ("cluster", "second", "most", "least"))
                first, second, most, least = centroids.assign(v, *columns)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["v"], pa.array(first, pa.int32()), pa.array(second, pa.int32()), pa.array(most), pa.array(least),
                     pa.array(centroids.distance(v, first))], names=names)

    return state.mapInArrow(work, STATE)


def means(state: DataFrame, before: np.ndarray) -> np.ndarray:
    """Each cluster's exact mean, rounded down; an empty cluster's centroid stays."""
    sums = [F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(before.shape[1])]
    after = before.copy()
    for cluster, count, *total in state.groupBy("cluster").agg(F.count("*"), *sums).collect():
        after[cluster] = [s // count for s in total]
    return after


def cluster(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """vec_id, cluster, distance (squared), cluster_inertia, inertia and centroid_sha256.

    The first centroids are the vectors whose ids, hashed with ``seed``, come first. Each of ``rounds``
    rounds assigns all vectors and moves the centroids; then the vectors are assigned once more.
    """
    spark = vectors.sparkSession
    numbers = integer_vectors(vectors, size, scale)
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = numbers.where("vec_id is not null").select(hashed.alias("hash"), "v").orderBy("hash", "v").limit(clusters).collect()
    points = np.array([r["v"] for r in chosen], np.int64).reshape(len(chosen), size)
    infinite = F.lit(float("inf"))
    state = numbers.select("vec_id", "v", F.lit(0).alias("cluster"), F.lit(min(1, max(0, len(chosen) - 1))).alias("second"),
                           infinite.alias("most"), F.lit(0.0).alias("least"), F.lit(0).cast("long").alias("distance"))
    if not chosen:
        nothing = F.lit(None).cast("long")
        return state.limit(0).select("vec_id", "cluster", "distance", nothing.alias("cluster_inertia"), nothing.alias("inertia"), F.lit("").alias("centroid_sha256"))
    centroids, last = Centroids(points), None
    for round_ in range(rounds + 1):
        folder = work_dir(spark, "clusters")
        assigned(state, centroids).write.parquet(folder)
        state = spark.read.schema(STATE).parquet(folder)
        if last:
            remove_work_dir(spark, last)
        last = folder
        if round_ < rounds:
            centroids = Centroids(means(state, centroids.points), centroids.points)
    inertia = dict(state.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in centroids.points.tolist()]
    of = lambda values: F.array(*map(F.lit, values))[F.col("cluster")]
    return state.select(
        "vec_id", "cluster", "distance", of([inertia.get(i, 0) for i in range(len(points))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), of(digests).alias("centroid_sha256"))
