import numpy as np
import pytest

from adpulse.llm.nearest import nearest
from adpulse.llm.vector_links import group_vectors

ODD = [None, [], [0.0, 0.0], [float("nan"), 1.0], [float("inf"), 1.0], [None, 1.0]]


def _vectors(seed, n, width=12):
    """A few directions with close and loose copies around them."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(8, width))
    x = base[rng.integers(0, 8, n)] + rng.normal(size=(n, width)) * rng.choice([0.02, 0.3, 1.0], (n, 1))
    x[1] = x[0]
    return x


def _table(spark, x):
    rows = [(k, [float(v) for v in row]) for k, row in enumerate(x)] + [(len(x) + k, v) for k, v in enumerate(ODD)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


@pytest.mark.parametrize("block_rows", [16, 4096])
def test_groups_match_all_cosines(spark, block_rows):
    x = _vectors(1, 150)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    label = np.arange(len(x))
    for _ in label:
        label = np.array([min([label[k], *label[linked[k]]]) for k in range(len(x))])
    rows = group_vectors(_table(spark, x), block_rows=block_rows).orderBy("vec_id").collect()
    assert [r["n_links"] for r in rows] == [*linked.sum(1).tolist(), *[0] * len(ODD)]
    assert [r["component_id"] for r in rows] == [*label.tolist(), *range(len(x), len(x) + len(ODD))]


@pytest.mark.parametrize("block_rows", [16, 4096])
def test_nearest_match_all_products(spark, block_rows):
    x = _vectors(2, 120)
    rows = nearest(_table(spark, x), "vec_id % 10 = 0", 7, block_rows).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, len(x), 10):
        score = {k: float(x[q] @ x[k]) for k in range(len(x)) if k != q}
        expected += [(q, r + 1, k) for r, k in enumerate(sorted(score, key=lambda k: (-round(score[k], 9), k))[:7])]
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in rows] == expected


def test_nearest_can_be_counted_and_read_by_column(spark):
    found = nearest(_table(spark, _vectors(3, 40)), "vec_id % 10 = 0", 5)
    assert found.count() == 20 and found.select("rank").distinct().count() == 5


def test_empty_tables(spark):
    none = _table(spark, [])
    assert nearest(none, "true").count() == 0 and group_vectors(none).count() == len(ODD)
