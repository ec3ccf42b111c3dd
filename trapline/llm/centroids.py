"""Cluster vectors around centroids, with Orchard's nearest-centroid search.

Every centroid has a list of all centroids, nearest first.  A search walks the
list of the best centroid found so far.  When it meets a closer one, it jumps to
that one's list, and centroids met before are passed over.  By the triangle
inequality nothing closer can follow once a listed centroid is more than twice
as far from the current one as the vector is, so the search ends there.

Components are scaled to whole numbers first.  All distances and means are then
exact, and do not depend on how the rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 27  # scaled components are held within this, so that squares fit


def is_complete(vector: Column) -> Column:
    """Whether a vector has no null, NaN or infinite component."""
    x = vector.cast("array<double>")
    return x.isNotNull() & F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))


def scaled(vectors: pa.Array, dims: int, scale: float) -> np.ndarray:
    """An Arrow array of lists as rows of whole numbers, floor(scale * x)."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.clip(np.floor(scale * flat), -LARGEST, LARGEST).astype(np.int64).reshape(-1, dims)


class NearestCentroid:
    """Orchard's search among the rows of ``centroids``."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        gaps = np.array([((centroids - c) ** 2).sum(axis=1) for c in centroids])
        self.lists = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.lists, axis=1)

    def search(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's nearest centroid (of equally near ones the smallest number)
        and its squared distance.  All rows take their steps together."""
        n, k = len(rows), len(self.centroids)
        current, place = np.zeros(n, np.int64), np.zeros(n, np.int64)
        best = ((rows - self.centroids[0]) ** 2).sum(axis=1)
        visited = np.zeros((n, k), bool)
        visited[:, 0] = True
        live = np.arange(n)
        while len(live):
            live = live[place[live] < k]
            live = live[self.gaps[current[live], place[live]] <= 4 * best[live]]
            other = self.lists[current[live], place[live]]
            place[live] += 1
            new = ~visited[live, other]
            at, other = live[new], other[new]
            visited[at, other] = True
            distance = ((rows[at] - self.centroids[other]) ** 2).sum(axis=1)
            closer = (distance < best[at]) | ((distance == best[at]) & (other < current[at]))
            at = at[closer]
            current[at], best[at], place[at] = other[closer], distance[closer], 0
        return current, best


@dataclass
class Clusters:
    """Centroids in scaled whole numbers, with the size and the sum of squared
    distances of the vectors nearest to each."""
    centroids: np.ndarray
    scale: float
    sizes: list[int]
    inertia: list[int]

    def digests(self) -> list[str]:
        """The sha256 of each centroid's components, joined by commas."""
        return [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in self.centroids.tolist()]


def _usable(df: DataFrame, vector: str, dims: int) -> DataFrame:
    return df.where((F.size(vector) == dims) & is_complete(F.col(vector)))


def _totals(vectors: DataFrame, centroids: np.ndarray, scale: float) -> tuple[np.ndarray, list[int], list[int]]:
    """Component sums, sizes and inertia of the clusters.  Every task sends one
    row per cluster and component, and as many rows reach the driver."""
    k, dims = centroids.shape

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest, sums = NearestCentroid(centroids), np.zeros((k, dims + 2), np.int64)
        for batch in batches:
            rows = scaled(batch.column(0), dims, scale)
            cluster, distance = nearest.search(rows)
            order = np.argsort(cluster, kind="stable")
            found, first = np.unique(cluster[order], return_index=True)
            if len(found):
                told = np.column_stack([rows, np.ones(len(rows), np.int64), distance])[order]
                sums[found] += np.add.reduceat(told, first, axis=0)
        cluster, part = np.nonzero(sums)
        yield pa.record_batch([pa.array(cluster), pa.array(part), pa.array(sums[cluster, part])],
                              names=["cluster", "part", "total"])

    sums = [[0] * (dims + 2) for _ in range(k)]
    for r in vectors.mapInArrow(partial, "cluster long, part long, total long").groupBy("cluster", "part") \
            .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        sums[r["cluster"]][r["part"]] = int(r["total"])
    return [s[:dims] for s in sums], [s[dims] for s in sums], [s[dims + 1] for s in sums]


def first_centroids(df: DataFrame, k: int, order: Column, vector: str = "embedding", dims: int = 64,
                    scale: float = 256) -> np.ndarray:
    """The ``k`` usable vectors that come first by ``order`` (then by their
    components), or all if there are fewer."""
    rows = _usable(df, vector, dims).select(order.alias("o"), F.col(vector).cast("array<double>").alias("v")) \
        .orderBy("o", "v").limit(k).collect()
    return scaled(pa.array([r["v"] for r in rows], pa.list_(pa.float64())), dims, scale)


def fit_clusters(df: DataFrame, centroids: np.ndarray, rounds: int = 5, vector: str = "embedding",
                 scale: float = 256) -> Clusters:
    """Move ``centroids`` for a number of rounds to the mean, rounded down, of
    the vectors nearest to them.  A centroid without vectors stays in place.

    Vectors that are null, of another length, or with a null, NaN or infinite
    component are left out.  Repeated rows count as often as they occur.
    Scaled components beyond 2**27 count as 2**27.
    """
    vectors = _usable(df, vector, centroids.shape[1]).select(F.col(vector).cast("array<double>"))
    if not len(centroids):
        return Clusters(centroids, scale, [], [])
    for _ in range(rounds):
        sums, sizes, _ = _totals(vectors, centroids, scale)
        centroids = np.array([[s // n for s in row] if n else old.tolist()
                              for row, n, old in zip(sums, sizes, centroids)], np.int64)
    _, sizes, inertia = _totals(vectors, centroids, scale)
    return Clusters(centroids, scale, sizes, inertia)


def with_cluster(df: DataFrame, clusters: Clusters, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(``key``, cluster, distance) for each row with a usable vector: the number
    of its nearest centroid and the squared distance in scaled units.  Rows
    that ``fit_clusters`` leaves out have no row here; other columns are not read."""
    dims = clusters.centroids.shape[1]
    rows = _usable(df, vector, dims).select(key, F.col(vector).cast("array<double>").alias("_vector"))
    schema = rows.select(key, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).schema

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = NearestCentroid(clusters.centroids)
        for batch in batches:
            cluster, distance = nearest.search(scaled(batch.column(1), dims, clusters.scale))
            yield pa.record_batch([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                  names=schema.names)
    return rows.mapInArrow(assign, schema) if len(clusters.centroids) else df.sparkSession.createDataFrame([], schema)
