"""Centroid clustering with Orchard's nearest-centroid search.

Vectors become integers, so every sum and distance is exact and the clusters do
not depend on partitioning.  The starting centroids are the vectors whose ids
have the smallest digests.  A round assigns every vector to its nearest
centroid and moves each centroid to the floor of its vectors' mean.

The search: every centroid has a list of the others, nearest first.  A vector
walks the list of its best centroid so far and jumps to the list of a closer
one as soon as it meets it.  By the triangle inequality it can stop at the
first entry that lies strictly beyond twice its current distance.  Centroids
met before are not measured again.  Only per-cluster sums reach the driver.

Defined results for odd input: rows whose vector is null, has another length or
holds a null, NaN or infinite component are left out; a null id counts as empty
text in the draw; repeated rows are vectors of their own; with fewer vectors than clusters, each starts
one; an empty table gives an empty result.  Components of ``LIMIT`` units or
more raise an error, because their distances would not fit a long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramair.sources.tables import materialize

CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
SCALE = 256  # units per 1.0
LIMIT = 1 << 27


def in_units(vectors: DataFrame, vec_id: str, vector: str, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and ``units``, the integer components of every usable vector."""
    x = F.col(vector)
    usable = (F.size(x) == dimensions) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    units = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE))
    return vectors.where(usable).select(F.col(vec_id).alias("vec_id"), units.alias("units"))


def first_centroids(kept: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ``seed:vec_id`` has the smallest SHA-256, in that order."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r.units for r in kept.orderBy(draw, "units").limit(clusters).collect()], np.int64)


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (the smaller on ties) and the squared distance."""
    gaps = ((centroids[:, None] - centroids[None]) ** 2).sum(axis=2)
    neighbours = np.argsort(gaps, axis=1, kind="stable")
    best = np.zeros(len(vectors), np.int64)
    distance = ((vectors - centroids[0]) ** 2).sum(axis=1)
    met = np.zeros((len(vectors), len(centroids)), bool)
    met[:, 0] = True
    place = np.zeros(len(vectors), np.int64)
    walking = np.arange(len(vectors))
    while len(walking):
        other = neighbours[best[walking], place[walking]]
        within = gaps[best[walking], other] <= 4 * distance[walking]
        walking, other = walking[within], other[within]
        place[walking] += 1
        new = ~met[walking, other]
        at, other = walking[new], other[new]
        met[at, other] = True
        found = ((vectors[at] - centroids[other]) ** 2).sum(axis=1)
        closer = (found < distance[at]) | ((found == distance[at]) & (other < best[at]))
        at = at[closer]
        best[at], distance[at], place[at] = other[closer], found[closer], 0
        walking = walking[place[walking] < len(centroids)]
    return best, distance


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    units = batch.column("units").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    if len(units) and np.abs(units).max() >= LIMIT:
        raise ValueError(f"a vector has a component of {LIMIT} units or more")
    return units


def _moved(kept: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: floored means of their vectors, unchanged where there are none."""
    k, dimensions = centroids.shape
    names = [f"s{i}" for i in range(dimensions)]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch)
                cluster, _ = nearest_centroids(vectors, centroids)
                order = np.argsort(cluster, kind="stable")
                present, starts = np.unique(cluster[order], return_index=True)
                sums[present] += np.add.reduceat(vectors[order], starts)
                sizes += np.bincount(cluster, minlength=k)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k)), pa.array(sizes), *map(pa.array, sums.T)],
                                         ["cluster", "size", *names])

    sums = kept.select("units").mapInArrow(partial, f"cluster long, size long, {', '.join(f'{n} long' for n in names)}")
    moved = centroids.copy()
    for row in sums.groupBy("cluster").agg(*[F.sum(n).alias(n) for n in ("size", *names)]).collect():
        if row["size"]:
            moved[row["cluster"]] = [row[n] // row["size"] for n in names]
    return moved


def _assigned(kept: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest_centroids(_matrix(batch), centroids)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    return kept.mapInArrow(assign, f"vec_id {kept.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = 2) -> tuple[DataFrame, DataFrame]:
    """The vectors' clusters, and the clusters themselves.

    The first table has ``vec_id``, ``cluster`` and the squared ``distance`` in
    units; the second ``cluster``, ``centroid`` and ``inertia``, the sum of its
    distances.
    """
    spark = vectors.sparkSession
    kept = materialize(in_units(vectors, vec_id, vector, dimensions), "vector_units")
    centroids = first_centroids(kept, clusters, seed)
    if not len(centroids):
        return (kept.selectExpr("vec_id", "0 AS cluster", "0L AS distance"),
                spark.createDataFrame([], "cluster int, centroid array<long>, inertia long"))
    for _ in range(rounds):
        centroids = _moved(kept, centroids)
    assigned = materialize(_assigned(kept, centroids), "vector_clusters")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    found = [(i, c.tolist(), inertia.get(i, 0)) for i, c in enumerate(centroids)]
    return assigned, spark.createDataFrame(found, "cluster int, centroid array<long>, inertia long")


def centroid_digest(centroid: Column) -> Column:
    """SHA-256 of a centroid's components in decimal, joined by commas."""
    return F.sha2(F.array_join(centroid.cast("array<string>"), ","), 256)
