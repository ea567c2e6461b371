"""K-means on whole numbers, with distance bounds that spare most vectors a full scan.

Every vector keeps an upper bound of the distance to its own centroid and a
lower bound of the distance to all others. When centroids move, the bounds are
loosened instead of measured again. The lower bound need not give way by all of
a centroid's drift: the members of a cluster lie in a sphere, and in the plane
through the sphere's centre and the two places of the moved centroid, a sphere
seen at an angle from the drift's direction only feels the drift's cosine.
Vectors whose bounds cross are ambiguous and measured exactly, in integers, so
the clusters equal those of a full scan.

Spark holds the vectors and their bounds, shared out over tasks; the driver
holds the centroids and one row of sums for each cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextbuy.workspace import cut, ship_code

#: Relative room left for rounding in bounds, which are floating-point numbers.
ROUNDING = 1e-9

_STATE = "point array<long>, cluster int, upper double, lower double"
_SUMS = "cluster int, members long, radius double, total array<long>"


def whole_vectors(vectors: DataFrame, vector: str, size: int, scale: int) -> DataFrame:
    """Replace ``vector`` by ``point``: each component times ``scale``, rounded down.

    Keeps rows with exactly ``size`` components, none of them null, NaN or infinite.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.filter(F.col(vector).isNotNull() & (F.size(vector) == size) & F.coalesce(finite, F.lit(False)))
    return kept.withColumn("point", F.transform(vector, lambda x: F.floor(x.cast("double") * scale))).drop(vector)


def felt_drifts(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """(cluster, other): how much nearer the other centroid can have come to any member of the cluster.

    Seen from the middle of the way from p to q, every x satisfies |x - p| - |x - q|
    <= |p - q| cos(angle between x and the way), because |x - p| + |x - q| is at
    least twice the distance to the middle. The smallest such angle in the sphere is
    that of its centre less the half-angle under which the sphere appears.
    """
    way = new - old
    drift = np.sqrt((way**2).sum(1))
    to_centre = old[:, None, :] - (old + new)[None, :, :] / 2
    far = np.sqrt((to_centre**2).sum(2))
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((to_centre * way[None]).sum(2) / (far * drift[None]), -1, 1))
        half = np.arcsin(np.clip(radius[:, None] / far, 0, 1))
    nearest = np.where((radius[:, None] < far) & (drift > 0), angle - half, 0)
    return drift[None] * np.clip(np.cos(np.clip(nearest, 0, math.pi)), 0, 1) * (1 + ROUNDING) + ROUNDING * drift[None]


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch.column("point").flatten()).reshape(batch.num_rows, -1)


def _squared(points: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    return ((points - centroid) ** 2).sum(1)


def _scan(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid (the first of equals), distance to it and to the next one."""
    squared = np.stack([_squared(points, c) for c in centroids], 1)
    best = squared.argmin(1)
    rows = np.arange(len(points))
    near = np.sqrt(squared[rows, best].astype(float))
    squared[rows, best] = np.iinfo(np.int64).max
    return best, near * (1 + ROUNDING), np.sqrt(squared.min(1).astype(float)) * (1 - ROUNDING)


def _with_columns(batch: pa.RecordBatch, **columns: np.ndarray) -> pa.RecordBatch:
    for name, values in columns.items():
        i = batch.schema.get_field_index(name)
        kind = {"cluster": pa.int32()}.get(name, pa.float64())
        batch = batch.set_column(i, name, pa.array(values, kind)) if i >= 0 else batch.append_column(name, pa.array(values, kind))
    return batch


def _assign(centroids: np.ndarray, moved: np.ndarray | None, felt: np.ndarray | None):
    """A task's turn: loosen the bounds by the last move, then measure what they leave open."""

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _points(batch)
            if moved is None:
                cluster, upper, lower = _scan(points, centroids)
            else:
                cluster, upper, lower = (np.array(batch.column(n)) for n in ("cluster", "upper", "lower"))
                upper, lower = upper + moved[cluster], lower - felt[cluster]
                doubtful = np.flatnonzero(upper >= lower)
                own = points[doubtful] - centroids[cluster[doubtful]]
                upper[doubtful] = np.sqrt((own**2).sum(1).astype(float)) * (1 + ROUNDING)
                open_ = doubtful[upper[doubtful] >= lower[doubtful]]
                if len(open_):
                    cluster[open_], upper[open_], lower[open_] = _scan(points[open_], centroids)
            yield _with_columns(batch, cluster=cluster, upper=upper, lower=lower)

    return turn


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch and cluster: members, largest upper bound and componentwise sums."""
    for batch in batches:
        points, cluster, upper = _points(batch), np.array(batch.column("cluster")), np.array(batch.column("upper"))
        found = np.unique(cluster)
        of = [cluster == c for c in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int32()), pa.array([int(m.sum()) for m in of], pa.int64()), pa.array([float(upper[m].max()) for m in of]), pa.array([points[m].sum(0) for m in of], pa.list_(pa.int64()))],
            ["cluster", "members", "radius", "total"],
        )


def k_means(vectors: DataFrame, order: Column, clusters: int = 8, rounds: int = 10) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` (point, ...) with ``cluster`` and squared ``distance``, and the final centroids.

    The first ``clusters`` rows by ``order`` are the first centroids. In each round
    every vector goes to the nearest centroid (the lower number of equals), then
    every centroid that has vectors moves to their componentwise mean, rounded
    down; after the last round the vectors are assigned once more. Repeated vectors
    count each time. With fewer rows than clusters there are fewer centroids;
    without rows the result is empty. Squared distances must fit 64 bits: no
    component may exceed 2**27. Columns named like those of the result, ``upper``
    or ``lower`` are replaced.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    points = cut(vectors.drop("cluster", "upper", "lower", "distance"))
    first = [r["point"] for r in points.orderBy(order, "point").limit(clusters).select("point").collect()]
    if not first:
        return points.withColumns({"cluster": F.lit(0), "distance": F.lit(0).cast("long")}), np.zeros((0, 0), np.int64)
    centroids, moved, felt, state = np.array(first, np.int64), None, None, points
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in points.schema) + ", cluster int, upper double, lower double"
    n = len(centroids)
    for _ in range(rounds):
        # A lost part of a stored state is computed again from the written vectors: no shuffle lies between.
        before, state = state, state.mapInArrow(_assign(centroids, moved, felt), schema).persist(StorageLevel.DISK_ONLY)
        sums = state.select("point", "cluster", "upper").mapInArrow(_sum_up, _SUMS).groupBy("cluster")
        sums = sums.agg(F.sum("members").alias("members"), F.max("radius").alias("radius"), F.array(*[F.sum(F.col("total")[i]) for i in range(centroids.shape[1])]).alias("total")).collect()
        if before is not points:
            before.unpersist()
        placed, radius = centroids.copy(), np.zeros(n)
        for row in sums:
            placed[row["cluster"]] = [t // row["members"] for t in row["total"]]
            radius[row["cluster"]] = row["radius"]
        felt = felt_drifts(centroids.astype(float), placed.astype(float), radius)
        np.fill_diagonal(felt, 0)
        felt, moved = felt.max(1), np.sqrt(_squared(centroids, placed).astype(float)) * (1 + ROUNDING)
        centroids = placed
    final = state.mapInArrow(_assign(centroids, moved, felt), schema)
    own = F.get(F.array(*[F.array(*[F.lit(int(x)) for x in c]) for c in centroids]), F.col("cluster"))
    squared = F.aggregate(F.zip_with("point", own, lambda x, y: (x - y) * (x - y)), F.lit(0).cast("long"), lambda total, x: total + x)
    done = cut(final.withColumn("distance", squared).drop("upper", "lower"))
    state.unpersist()
    return done, centroids
