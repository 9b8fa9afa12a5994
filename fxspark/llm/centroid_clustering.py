"""Cluster vectors around centroids exactly, in whole numbers, comparing few coordinates first.

Each vector is stored with its leading coordinates on the principal axes and the length of what they leave out. The squared distance
between two vectors is at least that of their leading coordinates plus the squared difference of those lengths, so a centroid whose
bound is above the distance to another one is never the nearest. All others are compared in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxspark.llm.axes import principal_axes, rows_of
from fxspark.llm.vector_search import integer_weights
from fxspark.session import new_work_dir

#: Principal coordinates that are stored, and vectors that are compared at once.
LEADING, BLOCK = 16, 4096
#: Share of the compared squares by which rounding may falsify a bound.
ROUNDING = 1e-9


def _described(matrix: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leading coordinates of each row, and the length of the rest."""
    leading = matrix @ axes
    return leading, np.sqrt(np.maximum((matrix * matrix).sum(axis=1) - (leading * leading).sum(axis=1), 0))


class Centroids:
    """Centroids as whole numbers, with what is needed to rule most of them out."""

    def __init__(self, centres: np.ndarray, axes: np.ndarray) -> None:
        self.centres = centres
        self.leading, self.rest = _described(centres.astype(np.float64), axes)
        self.size = (self.leading**2).sum(axis=1) + self.rest**2

    def nearest(self, vectors: np.ndarray, leading: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid, the smaller of equally near ones, and the squared distance."""
        bound = (rest[:, None] - self.rest) ** 2
        for own, centre in zip(leading.T, self.leading.T, strict=True):
            bound += (own[:, None] - centre) ** 2
        slack = ROUNDING * ((leading**2).sum(axis=1) + rest**2 + self.size.max()) + 1
        cluster = bound.argmin(axis=1)
        distance = self._squared(vectors, cluster)
        for k in range(len(self.centres)):
            open_ = np.flatnonzero((bound[:, k] <= distance + slack) & (cluster != k))
            exact = self._squared(vectors[open_], np.full(len(open_), k))
            nearer = (exact < distance[open_]) | (exact == distance[open_]) & (k < cluster[open_])
            cluster[open_[nearer]], distance[open_[nearer]] = k, exact[nearer]
        return cluster, distance

    def _squared(self, vectors: np.ndarray, cluster: np.ndarray) -> np.ndarray:
        apart = vectors - self.centres[cluster]
        return np.einsum("ij,ij->i", apart, apart)


def _first_centres(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest hashes of the seed and their id."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return rows_of(vectors.orderBy(order, "weights").limit(clusters).select("weights").toArrow()["weights"].combine_chunks(), np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, *, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """The nearest centroid of every vector after ``rounds`` rounds, and the centroids.

    ``vectors`` has an ``id`` and ``weights``, whole numbers that are equally many in all rows (:func:`~fxspark.llm.vector_search.integer_weights`
    makes such a table). The result has ``id``, ``cluster`` and the squared ``distance``, one row for each row of ``vectors``. A round replaces
    each centroid by the mean of its vectors, rounded down; one without vectors stays. With fewer vectors than ``clusters``, each
    is a centroid. Squared distances must fit 64 bits. Only centroids and their sums reach the driver.
    """
    spark = vectors.sparkSession
    axes = principal_axes(vectors, LEADING, id="id", vector="weights")
    if not len(axes):
        return spark.createDataFrame([], "id long, cluster int, distance long"), np.empty((0, 0), np.int64)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = rows_of(batch["weights"])
            leading, rest = _described(matrix, axes)
            packed = [pa.array([r.tobytes() for r in m], pa.binary()) for m in (matrix.astype("<i8"), leading.astype("<f8"))]
            yield pa.record_batch([batch["id"], *packed, pa.array(rest)], ["id", "vector", "leading", "rest"])

    path = new_work_dir(spark, "rotated-vectors")
    centres = _first_centres(vectors, clusters, seed)
    vectors.select("id", "weights").mapInArrow(described, "id long, vector binary, leading binary, rest double").write.parquet(path)
    stored = spark.read.parquet(path)
    width = centres.shape[1]

    def assigned(batches: Iterator[pa.RecordBatch], known: Centroids) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                own = np.frombuffer(b"".join(part["vector"].to_pylist()), "<i8").reshape(-1, width)
                leading = np.frombuffer(b"".join(part["leading"].to_pylist()), "<f8").reshape(len(own), -1)
                yield part, own, *known.nearest(own, leading, part["rest"].to_numpy())

    for _ in range(rounds):
        known = Centroids(centres, axes)

        def summed(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            for _, own, cluster, _ in assigned(batches, known):
                held, at = np.unique(cluster, return_inverse=True)
                sums = np.zeros((len(held), width), np.int64)
                np.add.at(sums, at, own)
                yield pa.record_batch([pa.array(np.repeat(held, width)), pa.array(np.tile(np.arange(width), len(held))), pa.array(sums.ravel()), pa.array(np.repeat(np.bincount(at), width))], ["cluster", "component", "total", "n"])

        sums = stored.mapInArrow(summed, "cluster long, component long, total long, n long").groupBy("cluster", "component")
        centres = centres.copy()
        # A row for each centroid and component, however many vectors there are.
        for r in sums.agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total"), F.sum("n").alias("n")).collect():
            centres[r.cluster, r.component] = int(r.total) // r.n
    final = Centroids(centres, axes)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in assigned(batches, final):
            yield pa.record_batch([part["id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    path = new_work_dir(spark, "clustered-vectors")
    stored.mapInArrow(placed, "id long, cluster int, distance long").write.parquet(path)
    return spark.read.parquet(path), centres


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of the embeddings that have 64 finite components, with how tight they are."""
    vectors = integer_weights(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), 1024, id="vec_id", vector="embedding")
    found, centres = cluster_vectors(vectors.where(F.size("weights") == 64))
    digests = [(k, sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for k, c in enumerate(centres)]
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = found.agg(F.sum("distance")).scalar().alias("inertia")
    per_cluster = inertia.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster").select("*", total)
    return found.join(F.broadcast(per_cluster), "cluster").select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
