"""K-means over integer vectors, with most centroids ruled out by a few rotated coordinates.

Vectors are rotated to their principal axes. Each keeps its leading coordinates and
the norm of the rest. For a vector and a centroid, the squared distance of the
leading coordinates plus the squared difference of the rests' norms is never above
their squared distance. So only centroids whose bound is not above the distance to
the most promising one are compared in full, in integers. The rotation decides
how much is compared, never the result.

The table of vectors is read once per round. What comes back from it are one sum
and one count for each cluster, added up in Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorcast.llm.stored import store
from sensorcast.session import read_table

CLUSTERS = 8
ROUNDS = 10
DIMENSIONS = 64
#: Steps of the integer grid in 1.
SCALE = 1024
#: Rotated coordinates that are kept.
LEADING = 16
#: Components beyond this have squared distances that no long can hold.
LIMIT = 2.0**17


def _integers(column: pa.Array, dimensions: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * values).astype(np.int64).reshape(-1, dimensions)


def _moments(dimensions: int) -> Callable:
    """Sums of the components and of their products over a partition: place, value."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            rows = np.column_stack([_integers(batch.column("vector"), dimensions), np.ones(batch.num_rows)]).astype(np.float64)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

    return add


@dataclass
class Rotation:
    """The mean of the vectors and their leading principal axes."""

    mean: np.ndarray
    axes: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame, dimensions: int, leading: int = LEADING) -> Rotation:
        """The rotation of a table of vectors. Only its matrix of moments comes to the driver."""
        sums = vectors.mapInArrow(_moments(dimensions), "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
        total = np.zeros((dimensions + 1) ** 2)
        for row in sums.collect():
            total[row.place] = row.value
        total = total.reshape(dimensions + 1, -1)
        n = max(total[-1, -1], 1.0)
        mean = total[-1, :-1] / n
        # The axes of greatest variance come last.
        return cls(mean, np.linalg.eigh(total[:-1, :-1] / n - np.outer(mean, mean))[1][:, : -leading - 1 : -1])

    def turned(self, vectors: np.ndarray) -> np.ndarray:
        """Leading coordinates of each vector, and the norm of the rest as the last column."""
        centred = vectors - self.mean
        leading = centred @ self.axes
        rest = (centred**2).sum(1) - (leading**2).sum(1)
        return np.column_stack([leading, np.sqrt(np.maximum(rest, 0))])


def nearest(vectors: np.ndarray, turned: np.ndarray, centroids: np.ndarray, rotation: Rotation) -> tuple[np.ndarray, np.ndarray, int]:
    """For each vector its nearest centroid (the first of equally near ones), their squared distance, and how many distances it took."""
    of = rotation.turned(centroids)
    scale = (turned**2).sum(1)[:, None] + (of**2).sum(1)
    bound = scale - 2 * turned @ of.T
    # Rounding may lift a bound above the true distance, by far less than this.
    bound -= 1 + 1e-9 * scale
    rows = np.arange(len(vectors))
    best = bound.argmin(1)
    distance = ((vectors - centroids[best]) ** 2).sum(1)
    bound[rows, best] = np.inf
    row, other = np.nonzero(bound <= distance[:, None])
    exact = ((vectors[row] - centroids[other]) ** 2).sum(1)
    # In order of distance and number; the first entry of each vector counts.
    row, other, exact = (np.concatenate(x) for x in ((rows, row), (best, other), (distance, exact)))
    order = np.lexsort((other, exact, row))
    first = order[np.searchsorted(row[order], rows)]
    return other[first], exact[first], len(row)


def _turn(rotation: Rotation, dimensions: int) -> Callable:
    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _integers(batch.column("vector"), dimensions)
            packed = [pa.array([row.tobytes() for row in x], pa.binary()) for x in (vectors.astype("<i4"), rotation.turned(vectors))]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), *packed], names=["vec_id", "vector", "turned"])

    return turn


def _rows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    vectors, turned = (np.frombuffer(b"".join(batch.column(c).to_pylist()), kind).reshape(batch.num_rows, -1) for c, kind in (("vector", "<i4"), ("turned", "<f8")))
    return vectors.astype(np.int64), turned


def _sums(centroids: np.ndarray, rotation: Rotation) -> Callable:
    """Per cluster the sums of its vectors' components, then of their distances, then their number: cluster, place, value."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), centroids.shape[1] + 2), np.int64)
        for batch in batches:
            vectors, turned = _rows(batch)
            cluster, distance, _ = nearest(vectors, turned, centroids, rotation)
            np.add.at(total, cluster, np.column_stack([vectors, distance, np.ones(len(vectors), np.int64)]))
        cluster, place = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (cluster, place, total)], names=["cluster", "place", "value"])

    return add


def _assign(centroids: np.ndarray, rotation: Rotation) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance, _ = nearest(*_rows(batch), centroids, rotation)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return assign


@dataclass
class Clusters:
    """Each vector's cluster and squared distance, and of each cluster its centroid and summed distance."""

    assigned: DataFrame
    centroids: np.ndarray
    inertia: list[int]


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = 3) -> Clusters:
    """Cluster a table of vec_id and embedding.

    Kept are vectors with ``dimensions`` components, none of them null, infinite, not a
    number or beyond ``LIMIT``. They are rounded down to a grid of 1 / ``SCALE``. The
    first centroids are the vectors whose ids, with ``seed`` in front, have the least
    SHA-256. Each round moves a centroid to the mean of its vectors, rounded down; one
    without vectors stays. Rows that repeat count each; with fewer vectors than
    ``clusters`` there are fewer centroids, and without any there is no row.
    """
    valid = (F.size("embedding") == dimensions) & F.forall("embedding", lambda x: F.coalesce(F.abs(x) <= LIMIT, F.lit(False)))
    kept = vectors.where(valid).select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
    rotation = Rotation.of(kept.select("vector"), dimensions)
    turned = store(kept.mapInArrow(_turn(rotation, dimensions), "vec_id long, vector binary, turned binary"), "turned-vectors")
    drawn = turned.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256), "vector").limit(clusters)
    centroids = np.array([np.frombuffer(r.vector, "<i4") for r in drawn.collect()], np.int64).reshape(-1, dimensions)
    inertia: list[int] = []
    for k in range(rounds + 1 if len(centroids) else 0):
        found = turned.mapInArrow(_sums(centroids, rotation), "cluster long, place long, value long")
        total = np.zeros((len(centroids), dimensions + 2), np.int64)
        for row in found.groupBy("cluster", "place").agg(F.sum("value").alias("value")).collect():
            total[row.cluster, row.place] = row.value
        inertia = total[:, -2].tolist()
        moved = np.where(total[:, -1:] > 0, total[:, :-2] // np.maximum(total[:, -1:], 1), centroids)
        # Centroids that stay where they are stay there for good.
        if k == rounds or np.array_equal(moved, centroids):
            break
        centroids = moved
    assigned = turned.mapInArrow(_assign(centroids, rotation), "vec_id long, cluster int, distance long") if len(centroids) else turned.selectExpr("vec_id", "0 as cluster", "0L as distance")
    return Clusters(assigned, centroids, inertia)


def embedding_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster the whole ``embeddings`` table: cluster and distance of each vector, sums of distances, a digest of its centroid."""
    found = cluster_vectors(read_table(spark, source, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids.tolist()]

    def of_cluster(values: list, kind: str) -> F.Column:
        return F.get(F.array(*map(F.lit, values)), F.col("cluster")).cast(kind)

    return found.assigned.select(
        "vec_id",
        "cluster",
        "distance",
        of_cluster(found.inertia, "long").alias("cluster_inertia"),
        F.lit(sum(found.inertia)).cast("long").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
    )
