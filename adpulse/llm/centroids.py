"""Clusters of vectors around centroids, in exact integer arithmetic.

The starting centroids also serve as pivots, and the distance of every vector
to every pivot is stored once.  For a vector x, a centroid c and pivots p and q,
Ptolemy's inequality gives

    d(x, c) * d(p, q) >= |d(x, p) * d(c, q) - d(x, q) * d(c, p)|

so the stored distances bound how near x can be to c.  Each centroid is bounded
by the pivot it started from, paired with two others.  The bounds are rounded
down; only centroids that they can't rule out are compared with the vector.

A round sends one row of sums per task and centroid, and the driver holds the
centroids alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.vectors import matrix
from adpulse.session import shared_dir
from adpulse.sources.tables import read_table

# Components stay within this, so that squared distances fit into 64 bits.
LARGEST = 1 << 27
# Far above the rounding errors of a bound, in proportion to its terms.
ROUNDING = 1e-12
ROWS_AT_ONCE = 4096


def squared_distances(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Exact squared distances of the rows of ``x`` and ``c``, row by row."""
    apart = x - c
    return np.einsum("ij,ij->i", apart, apart)


def _to_each(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared_distances(x, c) for c in centroids], 1).astype(np.float64))


class Centroids:
    """Numbered centroids with their distances to the pivots that bound them."""

    def __init__(self, values: np.ndarray, pivots: np.ndarray):
        self.values = values
        self._to_pivots, self._between = _to_each(values, pivots), _to_each(pivots, pivots)

    def bounds(self, to_pivots: np.ndarray) -> np.ndarray:
        """Lower bounds of the distances from vectors to all centroids."""
        own, n = np.arange(len(self.values)), len(self.values)
        best = np.zeros((len(to_pivots), n))
        for step in (1, n // 2):
            other = (own + step) % n
            between = self._between[own, other]
            one, two = to_pivots * self._to_pivots[own, other], to_pivots[:, other] * self._to_pivots[own, own]
            bound = np.abs(one - two) - ROUNDING * (one + two)
            np.maximum(best, np.divide(bound, between, out=np.zeros_like(bound), where=between > 0), out=best)
        return best * (1 - ROUNDING)

    def nearest(self, x: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, the first of equally near ones, and its squared distance."""
        bounds = self.bounds(to_pivots)
        reached = np.sqrt(squared_distances(x, self.values[bounds.argmin(1)]).astype(np.float64)) * (1 + ROUNDING)
        row, centroid = np.nonzero(bounds <= reached[:, None])
        distance = np.full(bounds.shape, np.iinfo(np.int64).max)
        distance[row, centroid] = squared_distances(x[row], self.values[centroid])
        cluster = distance.argmin(1)
        return cluster, distance[np.arange(len(x)), cluster]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = pa.Table.from_batches([batch.slice(first, ROWS_AT_ONCE)])
            yield rows, matrix(rows, "vector").astype(np.int64)


def _moved(rows: DataFrame, centroids: Centroids, pivots: np.ndarray) -> Centroids:
    """Every centroid moved to the floored mean of its vectors; those without any stay."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(pivots), np.int64), np.zeros(pivots.shape, np.int64)
        for part, x in _parts(batches):
            cluster, _ = centroids.nearest(x, matrix(part, "to_pivots"))
            count += np.bincount(cluster, minlength=len(count))
            np.add.at(total, cluster, x)
        yield pa.record_batch(
            {"cluster": np.arange(len(count)), "n": count, "total": pa.array(list(total), pa.list_(pa.int64()))}
        )

    parts = rows.mapInArrow(sums, "cluster long, n long, total array<long>")
    parts = parts.select("cluster", "n", F.posexplode("total").alias("component", "total"))
    total = F.sum(F.col("total").cast("decimal(38,0)"))
    values = centroids.values.copy()
    # One row for each centroid and component.
    for row in parts.groupBy("cluster", "component").agg(F.sum("n").alias("n"), total.alias("total")).where("n > 0").collect():
        values[row["cluster"], row["component"]] = int(row["total"]) // row["n"]
    return Centroids(values, pivots)


def cluster_vectors(rows: DataFrame, order: Column, k: int, rounds: int) -> DataFrame:
    """Clusters of the integer ``vector`` of every row, after ``rounds`` moves of the centroids.

    The ``k`` first rows by ``order`` (nulls last, then by vector) are the
    starting centroids; with fewer rows there are fewer.  Vectors have equal
    lengths and components of at most ``LARGEST``.  Returns ``vec_id``,
    ``cluster``, ``distance`` (squared), ``centroid`` and the distances summed
    over the cluster (``cluster_inertia``) and over all (``inertia``).  Repeated
    rows count each.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    rows = rows.select("vec_id", F.col("vector").cast("array<int>").alias("vector"), order.alias("order"))
    starts = rows.orderBy(F.col("order").asc_nulls_last(), "vector").limit(k).select("vector").collect()
    pivots = np.array([r["vector"] for r in starts], np.int64)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _parts(batches):
            far = pa.array(list(_to_each(x, pivots)), pa.list_(pa.float64()))
            yield from part.append_column("to_pivots", far).to_batches()

    schema = "vec_id long, vector array<int>, to_pivots array<double>"
    measured = rows.select("vec_id", "vector").mapInArrow(measure, schema).checkpoint()
    centroids = Centroids(pivots, pivots) if starts else None
    for _ in range(rounds if starts else 0):
        centroids = _moved(measured, centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _parts(batches):
            cluster, distance = centroids.nearest(x, matrix(part, "to_pivots"))
            yield from pa.table({"vec_id": part["vec_id"], "cluster": cluster.astype(np.int32), "distance": distance}).to_batches()

    assigned = measured.mapInArrow(assign, "vec_id long, cluster int, distance long").checkpoint()
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("n")).collect()
    largest = np.iinfo(np.int64).max
    inertia = min(sum(int(r["n"]) for r in sums), int(largest))
    found = [(r["cluster"], centroids.values[r["cluster"]].tolist(), min(int(r["n"]), int(largest)), inertia) for r in sums]
    clusters = spark.createDataFrame(found, "cluster int, centroid array<long>, cluster_inertia long, inertia long")
    # One row for each of the k centroids.
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def scaled(embedding: str, scale: int) -> Column:
    """Components times ``scale``, rounded down; beyond ``LARGEST`` they count as that."""
    limit = float(LARGEST)
    return F.transform(
        embedding, lambda x: F.floor(F.least(F.greatest(x.cast("double") * scale, F.lit(-limit)), F.lit(limit)))
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings with 64 finite components; others are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    kept = read_table(spark, data_dir, "embeddings").where((F.size("embedding") == 64) & finite)
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    clusters = cluster_vectors(kept.select("vec_id", scaled("embedding", 64).alias("vector")), order, k=16, rounds=3)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return clusters.withColumn("centroid_sha256", digest).drop("centroid")
