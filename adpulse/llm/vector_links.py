"""Groups of near-duplicate vectors, found exactly with cover trees.

The vectors are scaled to length one, where a cosine is a distance.  Vectors
near the same pivot form a block, and every block gets a cover tree: nested
levels of centres with halving radii, every centre being one of the finer
level's centres as well.  Two blocks are compared only if their covering radii
let them hold a linked pair, and their trees are then walked together from the
top: a pair of nodes is dropped when its centres are further apart than both
covering radii and the link distance, and is opened otherwise.  At the bottom
the cosines are computed in double precision.

Every block meets many others, so the copies of the blocks grow with the square
of their number.  The pairs are therefore compared some at a time, and only the
copies for those are on disk at once.

Within a pair of blocks links are counted per vector and thinned to a spanning
forest, so a group of copies never becomes all its pairs in a table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.vectors import matrix, numbered_vectors, same_width, spanning_links
from adpulse.operators.components import connected_components
from adpulse.session import discard, fresh_path, stored
from adpulse.sources.tables import read_table

BLOCK_ROWS = 4096
MOST_BLOCKS = 1024
# Links are 0.45 long at a cosine of 0.9; nodes wider than these would hardly ever be far enough apart to drop.
RADII = (0.5, 0.25, 0.125)
# Single-precision products are off by less than this.
SLACK = 1e-3
PAIRS_AT_ONCE = 1 << 18
ROWS_AT_ONCE = 1024
# Fewest pairs of blocks compared at once; more when there are more blocks.
LEAST_PAIRS = 256
# Upper ends of the bands of covering radii; nodes of single vectors fall into the first.
BANDS = (4 * SLACK, 0.3)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def cover_levels(x: np.ndarray) -> list[np.ndarray]:
    """For each radius, from the largest, the centre that covers each vector's centre of the next level."""
    x = x.astype(np.float32)
    cosines = x @ x.T.copy()
    own, levels = np.arange(len(x)), []
    centre = np.ones(len(x), bool)
    for radius in reversed(RADII):
        near = (cosines >= 1 - radius * radius / 2) & centre
        np.fill_diagonal(near, centre)
        alone = centre & (np.count_nonzero(near, axis=1) == 1)
        up = np.where(alone, own, -1)
        for k in np.flatnonzero(centre & ~alone):
            if up[k] < 0:
                up[near[k] & (up < 0)] = k
        levels.append(up)
        centre = up == own
    return levels[::-1]


class _Tree:
    """A block's levels with the covering radius and the children of every node."""

    def __init__(self, x: np.ndarray, levels: np.ndarray):
        self.x, self.low = x, x.astype(np.float32)
        self.top = np.unique(levels[0][levels[0] >= 0])
        self.radius, self.children = [], []
        above = np.arange(len(x))
        radii = []
        for up in levels[::-1]:
            above = up[above]
            far = np.zeros(len(x))
            np.maximum.at(far, above, _distance(np.einsum("ij,ij->i", x, x[above])))
            radii.append(far + SLACK)
            members = np.flatnonzero(up >= 0)
            order = members[np.argsort(up[members], kind="stable")]
            count = np.bincount(up[members], minlength=len(x))
            self.children.insert(0, (order, np.cumsum(count) - count, count))
        self.radius = [*radii[::-1], np.zeros(len(x))]


def _open(a: np.ndarray, b: np.ndarray, one: tuple, other: tuple) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of children of each pair of nodes, some at a time."""
    (a_order, a_first, a_count), (b_order, b_first, b_count) = one, other
    size = a_count[a] * b_count[b]
    ends = np.cumsum(size)
    start = 0
    while start < len(a):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PAIRS_AT_ONCE, "right")))
        own = slice(start, stop)
        pair = np.repeat(np.arange(start, stop), size[own])
        step = np.arange(len(pair)) - np.repeat(np.cumsum(size[own]) - size[own], size[own])
        width = b_count[b[pair]]
        yield a_order[a_first[a[pair]] + step // width], b_order[b_first[b[pair]] + step % width]
        start = stop


def linked_pairs(one: _Tree, other: _Tree, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of vectors of two trees with at least this cosine, each once."""
    reach = float(_distance(np.float64(cosine))) + SLACK

    def descend(level: int, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for x, y in _open(a, b, one.children[level], other.children[level]):
            if level + 1 == len(RADII):
                linked = np.einsum("ij,ij->i", one.x[x], other.x[y]) >= cosine
                yield x[linked], y[linked]
                continue
            apart = _distance(np.einsum("ij,ij->i", one.low[x], other.low[y]))
            near = apart <= one.radius[level + 1][x] + other.radius[level + 1][y] + reach
            if near.any():
                yield from descend(level + 1, x[near], y[near])

    radius, other_radius = one.radius[0][one.top], other.radius[0][other.top]
    # Most nodes hold a single vector and reach little, so nodes are compared by radius, each band under its own bound.
    row_bands, column_bands = (np.searchsorted(BANDS, r) for r in (radius, other_radius))
    for band, next_band in product(np.unique(row_bands), np.unique(column_bands)):
        band_rows, columns = np.flatnonzero(row_bands == band), np.flatnonzero(column_bands == next_band)
        furthest = min(radius[band_rows].max() + other_radius[columns].max() + reach, 2)
        across = other.low[other.top[columns]].T
        for start in range(0, len(band_rows), ROWS_AT_ONCE):
            rows = band_rows[start : start + ROWS_AT_ONCE]
            cosines = one.low[one.top[rows]] @ across
            a, b = np.divmod(np.flatnonzero(cosines >= np.float32(1 - furthest * furthest / 2)), len(columns))
            near = _distance(cosines[a, b]) <= radius[rows[a]] + other_radius[columns[b]] + reach
            yield from descend(0, one.top[rows[a[near]]], other.top[columns[b[near]]])


def _block_pairs(cells: dict[int, tuple[int, float]], pivots: np.ndarray, block_rows: int, reach: float):
    """Blocks per cell, and the pairs of blocks whose covering radii let them hold a link."""
    names = np.array(sorted(cells), np.int64)
    rows, radius = (np.array([cells[c][k] for c in names.tolist()]) for k in (0, 1))
    parts = np.maximum(1, -(-rows.astype(np.int64) // block_rows))
    near = _distance(pivots[names] @ pivots[names].T) <= radius[:, None] + radius + reach + SLACK
    cell = np.repeat(np.arange(len(names)), parts)
    i, j = np.nonzero(np.triu(near[np.ix_(cell, cell)]))
    first = np.cumsum(parts) - parts
    return dict(zip(names.tolist(), zip(first.tolist(), parts.tolist(), strict=True), strict=True)), i, j


def _dealt(rows: DataFrame, cosine: float, block_rows: int, path: str) -> tuple[DataFrame, pa.Table]:
    """Rows with their ``block``, and the pairs of blocks to compare.

    Pivots are a bounded sample of the vectors.  Every row goes to the nearest
    one; cells with more rows than a block are split evenly.
    """
    spark, total = rows.sparkSession, rows.count()
    block_rows = max(block_rows, -(-total // MOST_BLOCKS))
    sample = rows.orderBy(F.xxhash64("row")).limit(max(1, -(-total // block_rows))).select("embedding").toArrow()
    pivots = _unit(matrix(sample)) if total else np.zeros((0, 1))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, p = same_width(_unit(matrix(pa.Table.from_batches([batch]))), pivots)
                products = x @ p.T
                cell = products.argmax(1)
                far = _distance(products[np.arange(len(x)), cell])
                yield pa.record_batch([*batch.columns, pa.array(cell), pa.array(far)], [*batch.schema.names, "cell", "far"])

    kind = rows.schema["embedding"].dataType.simpleString()
    placed = stored(rows.mapInArrow(assign, f"row long, embedding {kind}, cell long, far double"), path)
    # One row per pivot.
    cells = {r["cell"]: (r["n"], r["far"]) for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("far").alias("far")).collect()}
    blocks, i, j = _block_pairs(cells, pivots, block_rows, float(_distance(np.float64(cosine))))
    plan = spark.createDataFrame([(c, f, n) for c, (f, n) in blocks.items()], "cell long, first long, parts long")
    number = F.col("first") + F.pmod(F.xxhash64("row"), F.col("parts"))
    dealt = placed.join(F.broadcast(plan), "cell").select("row", "embedding", number.alias("block"))
    return dealt, pa.table({"i": i, "j": j})


def _with_levels(block: pa.Table) -> pa.Table:
    x = _unit(matrix(block))
    levels = np.stack(cover_levels(x), 1)
    return pa.table(
        {
            "block": block["block"],
            "place": np.arange(len(x)),
            "row": block["row"],
            "embedding": block["embedding"],
            "levels": pa.array(list(levels.astype(np.int32)), pa.list_(pa.int32())),
        }
    )


def vector_links(rows: DataFrame, cosine: float, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links between the vectors of ``row`` and ``embedding``.

    Rows with ``links`` add up to the number of vectors each one is linked
    with; rows with ``joined`` form a forest with the same components as all
    links.
    """
    spark = rows.sparkSession
    path, work = fresh_path(spark, "vector-links"), fresh_path(spark, "vector-blocks")
    kind = rows.schema["embedding"].dataType.simpleString()
    if kind != "array<float>":
        kind = "array<double>"
    rows = rows.select("row", F.col("embedding").cast(kind))
    dealt, pairs = _dealt(rows, cosine, block_rows, f"{work}/placed")
    schema = f"block long, place long, row long, embedding {kind}, levels array<int>"
    trees = stored(dealt.groupBy("block").applyInArrow(_with_levels, schema), f"{work}/trees")
    discard(spark, f"{work}/placed")

    def tree(side: pa.Table) -> tuple[np.ndarray, _Tree]:
        side = side.sort_by("place")
        return side["row"].to_numpy(), _Tree(_unit(matrix(side)), matrix(side, "levels").astype(np.int64).T)

    def compare(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        (a_rows, a), (b_rows, b) = tree(left), tree(right)
        same = key[0].as_py() == key[1].as_py()
        a_links, b_links = np.zeros(len(a_rows), np.int64), np.zeros(len(b_rows), np.int64)
        forest = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for x, y in linked_pairs(a, b, cosine):
            if same:
                x, y = x[x < y], y[x < y]
            a_links += np.bincount(x, minlength=len(a_rows))
            b_links += np.bincount(y, minlength=len(b_rows))
            forest = spanning_links(np.concatenate([forest[0], a_rows[x]]), np.concatenate([forest[1], b_rows[y]]))
        some_a, some_b = np.flatnonzero(a_links), np.flatnonzero(b_links)
        linked = np.concatenate([a_rows[some_a], b_rows[some_b]])
        return pa.table(
            {
                "row": np.concatenate([linked, forest[0]]),
                "links": np.concatenate([a_links[some_a], b_links[some_b], np.zeros(len(forest[0]), np.int64)]),
                "joined": pa.concat_arrays([pa.nulls(len(linked), pa.int64()), pa.array(forest[1])]),
            }
        )

    schema = "row long, links long, joined long"
    at_once = max(LEAST_PAIRS, len(pairs["i"].unique()))
    parts = []
    for first in range(0, max(1, pairs.num_rows), at_once):
        some = F.broadcast(spark.createDataFrame(pairs.slice(first, at_once)))
        left = trees.join(some, F.col("block") == F.col("i"))
        right = trees.join(some, F.col("block") == F.col("j"))
        right = right.select([F.col(c).alias(c) for c in right.columns])  # columns of its own beside those of left
        grouped = left.groupBy("i", "j").cogroup(right.groupBy("i", "j"))
        parts.append(f"{path}/from={first}")
        stored(grouped.applyInArrow(compare, schema), parts[-1])
    discard(spark, work)
    return spark.read.schema(schema).parquet(*parts)


def group_vectors(vectors: DataFrame, cosine: float = 0.9, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Two vectors are linked if their cosine is at least ``cosine``; repeated
    rows are linked like any others.  ``component_id`` is the smallest
    ``vec_id`` that can be reached by links, and rows with that id are kept.
    A vector without a direction is linked with nothing.
    """
    numbered = numbered_vectors(vectors)
    links = vector_links(numbered.where("usable"), cosine, block_rows)
    counts = links.groupBy("row").agg(F.sum("links").alias("n_links"))
    labels = connected_components(links.where("joined is not null"), src="row", dst="joined").withColumnRenamed("vertex_id", "row")
    members = numbered.select("row", "vec_id").join(counts, "row", "left").join(labels, "row", "left")
    members = members.withColumn("component", F.coalesce("component", "row")).checkpoint()
    smallest = members.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return members.join(smallest, "component").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return group_vectors(read_table(spark, data_dir, "embeddings"))
