from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from adpulse.llm.centroids import LARGEST, Centroids, cluster_vectors, embedding_clusters, squared_distances


def _plain(x, start, rounds):
    """Centroids and assignment by comparing everything, with Python's integers."""
    centroids = [list(map(int, c)) for c in start]

    def assign():
        found = []
        for row in x.tolist():
            far = [sum((a - b) ** 2 for a, b in zip(row, c, strict=True)) for c in centroids]
            found.append((far.index(min(far)), min(far)))
        return found

    for _ in range(rounds):
        clusters = [c for c, _ in assign()]
        for k in range(len(centroids)):
            own = x[np.array(clusters) == k]
            if len(own):
                centroids[k] = [sum(column) // len(own) for column in own.T.tolist()]
    return centroids, assign()


@pytest.mark.parametrize(("spread", "k"), [(3, 5), (40, 16), (LARGEST, 7), (1, 1)])
def test_clusters_match_all_comparisons(spark, spread, k):
    rng = np.random.default_rng(k)
    x = rng.integers(-spread, spread + 1, (300, 6))
    x[20:40] = x[0]
    rows = spark.createDataFrame([(i, row) for i, row in enumerate(x.tolist())], "vec_id long, vector array<long>").repartition(7)
    centroids, expected = _plain(x, x[:1].tolist() * 2 + x[40 : 40 + k - 2].tolist() if k > 2 else x[:k], 3)
    place = F.when(F.col("vec_id") == 0, 0).when(F.col("vec_id") == 20, 1)
    place = F.coalesce(place, F.when(F.col("vec_id") >= 40, F.col("vec_id")), F.lit(1000)) if k > 2 else F.col("vec_id")
    found = cluster_vectors(rows, place, k, 3).orderBy("vec_id").collect()
    assert [(r["cluster"], r["distance"]) for r in found] == expected
    assert all(list(r["centroid"]) == centroids[r["cluster"]] for r in found)
    assert {r["inertia"] for r in found} == {min(sum(d for _, d in expected), 2**63 - 1)}


def test_bounds_never_exceed_distances():
    rng = np.random.default_rng(4)
    pivots, values, x = (rng.integers(-99, 99, (n, 3)) for n in (9, 9, 500))
    to_pivots = np.sqrt(np.stack([squared_distances(x, p) for p in pivots], 1))
    exact = np.sqrt(np.stack([squared_distances(x, c) for c in values], 1))
    bounds = Centroids(values, pivots).bounds(to_pivots)
    assert (bounds <= exact).all() and bounds.mean() > 0.3 * exact.mean()


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_embeddings_match_all_comparisons(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()
    kept = [r for r in rows if r["embedding"] is not None and len(r["embedding"]) == 64]
    kept = [r for r in kept if all(v is not None and np.isfinite(v) for v in r["embedding"])]
    x = np.floor(64 * np.array([r["embedding"] for r in kept], np.float64)).astype(np.int64)
    order = sorted(range(len(kept)), key=lambda k: (sha256(f"1:{kept[k]['vec_id']}".encode()).hexdigest(), x[k].tolist()))
    centroids, assigned = _plain(x, x[order[:16]], 3)
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    total = sum(d for _, d in assigned)
    own = [sum(d for c, d in assigned if c == k) for k in range(16)]
    expected = [(r["vec_id"], c, d, own[c], total, digests[c]) for r, (c, d) in zip(kept, assigned, strict=True)]
    assert sorted(map(tuple, embedding_clusters(spark, data_dir).collect()), key=str) == sorted(expected, key=str)


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert cluster_vectors(none, F.col("vec_id"), 16, 3).count() == 0
