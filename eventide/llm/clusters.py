"""Centroid clustering on exact integers, with centroids ruled out by simplex projection.

Distances of every vector to a few pivots are measured once and turned into coordinates of an
apex over the simplex that the pivots span. Between two apexes the plain Euclidean distance never
exceeds the true one, and with the last coordinate mirrored it is never below it. A centroid whose
lower bound exceeds the smallest upper bound can't be nearest; the others are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import stored

#: Components up to this size keep squared distances within 64 bits for up to 128 dimensions.
LARGEST = 1 << 27
ROWS = 4096


@dataclass
class Simplex:
    """Pivots as integer rows and the coordinates of their simplex (lower triangular, first pivot at 0)."""

    pivots: np.ndarray
    base: np.ndarray

    @classmethod
    def over(cls, candidates: np.ndarray, pivots: int) -> Simplex:
        """Take candidates in turn; one that lies (almost) in the span of those before adds nothing."""
        chosen, base = candidates[:1], np.zeros((min(1, len(candidates)), 0))
        reach = max((squared(candidates, c).max() for c in candidates), default=0) ** 0.5
        for c in candidates[1:]:
            if len(chosen) == pivots:
                break
            apex = cls(chosen, base).apexes(squared(chosen, c)[None].astype(float))[0]
            if apex[-1] > 1e-3 * reach:
                base = np.vstack([np.pad(base, ((0, 0), (0, 1))), apex])
                chosen = np.vstack([chosen, c])
        return cls(chosen, base)

    def apexes(self, distances: np.ndarray) -> np.ndarray:
        """Coordinates of points from their squared distances to the pivots (a row for each point)."""
        corner = self.base[1:]
        sides = (distances[:, :1] - distances[:, 1:] + (corner ** 2).sum(axis=1)) / 2
        foot = np.linalg.solve(corner, sides.T).T if len(corner) else sides
        height = np.sqrt(np.maximum(distances[:, :1] - (foot ** 2).sum(axis=1, keepdims=True), 0))
        return np.hstack([foot, height])

    def project(self, points: np.ndarray) -> np.ndarray:
        return self.apexes(np.stack([squared(points, p) for p in self.pivots], axis=1).astype(float))


def squared(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row to ``other``."""
    gap = points - other
    return np.einsum("ij,ij->i", gap, gap)


def nearest(points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point (ties: the smaller number) and its squared distance."""
    tops = simplex.project(centroids)
    plane = ((apexes[:, None, :-1] - tops[None, :, :-1]) ** 2).sum(axis=2)
    lower = np.sqrt(plane + (apexes[:, -1:] - tops[:, -1]) ** 2)
    upper = np.sqrt(plane + (apexes[:, -1:] + tops[:, -1]) ** 2).min(axis=1, keepdims=True)
    # Coordinates are rounded; the slack is far above their error and far below typical distances.
    slack = 1e-6 * (1 + np.abs(apexes).max(axis=1, keepdims=True) + np.abs(tops).max())
    possible = lower <= upper + slack
    best, found = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), np.int64)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, number])
        distance = squared(points[rows], centroid)
        closer = distance < best[rows]
        best[rows[closer]], found[rows[closer]] = distance[closer], number
    return found, best


def whole_components(vector: str, dimensions: int, scale: int) -> Column:
    """Components as whole numbers, or null for vectors that can't take part."""
    parts = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale))
    sound = F.forall(F.col(vector).cast("array<double>"),
                     lambda x: F.coalesce(F.abs(x) * scale < LARGEST, F.lit(False)) & ~F.isnan(x))
    return F.when((F.size(vector) == dimensions) & sound, parts)


def matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256,
                    pivots: int = 12, seed: int = 2) -> DataFrame:
    """Assign every vector (``vec_id, embedding``) to the nearest of ``clusters`` centroids.

    Components are compared as whole numbers ``floor(scale * x)``, so the result is the same for
    any partitioning. The first centroids are the vectors whose ids have the smallest hashes; in
    each round the centroids move to the floored mean of their vectors, empty ones stay. Returns
    ``vec_id, cluster, distance`` (squared), the distances summed over the cluster and over all,
    (null where such a sum exceeds 64 bits), and the digest of the final centroid.

    Vectors of another length, with null, infinite or NaN components, or with components whose
    distances would not fit 64 bits are left out. Repeated rows count each. With fewer vectors than
    ``clusters`` each starts a centroid; an empty table gives an empty result. Only centroids and
    their sums reach the driver: their size depends on ``clusters`` and ``dimensions`` alone.
    """
    spark = vectors.sparkSession
    whole = (vectors.select("vec_id", whole_components("embedding", dimensions, scale).alias("parts"))
             .where("parts is not null"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = whole.orderBy(order, "vec_id", "parts").limit(clusters).select("parts").collect()
    centroids = np.array([row.parts for row in first], np.int64).reshape(-1, dimensions)
    simplex = Simplex.over(centroids, pivots)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS):
                part = batch.slice(i, ROWS)
                apexes = simplex.project(matrix(part["parts"], np.int64))
                at = pa.array(np.arange(len(part) + 1) * apexes.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(at, pa.array(apexes.ravel()))],
                                                 ["vec_id", "parts", "apex"])

    id_type = whole.schema["vec_id"].dataType.simpleString()
    if len(centroids) == 0:
        return spark.createDataFrame([], f"vec_id {id_type}, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    points = stored(whole.mapInArrow(measure, f"vec_id {id_type}, parts array<bigint>, apex array<double>"))

    def assigned(batches: Iterator[pa.RecordBatch], current: np.ndarray):
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS):
                part = batch.slice(i, ROWS)
                values = matrix(part["parts"], np.int64)
                yield part, values, *nearest(values, matrix(part["apex"], float), current, simplex)

    def moved(current: np.ndarray) -> np.ndarray:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros(current.shape, np.int64), np.zeros(len(current), np.int64)
            for _, values, cluster, _ in assigned(batches, current):
                np.add.at(total, cluster, values)
                count += np.bincount(cluster, minlength=len(current))
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
                                             ["cluster", "n", "total"])

        parts = points.select("parts", "apex").mapInArrow(sums, "cluster long, n long, total array<bigint>")
        found = (parts.select("cluster", "n", F.posexplode("total").alias("at", "total")).groupBy("cluster", "at")
                 .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect())
        new = current.copy()
        for row in found:
            new[row["cluster"], row["at"]] = int(row["total"]) // row["n"]
        return new

    for _ in range(rounds):
        centroids = moved(centroids)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([part["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    final = stored(points.mapInArrow(label, f"vec_id {id_type}, cluster int, distance long"))
    inertia = {row["cluster"]: int(row["d"]) for row in
               final.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("d")).collect()}
    digest = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]

    def fitting(total: int) -> int | None:
        return total if total < 1 << 63 else None

    report = spark.createDataFrame([(c, fitting(d), fitting(sum(inertia.values())), digest[c]) for c, d in sorted(inertia.items())],
                                   "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return final.join(F.broadcast(report), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
