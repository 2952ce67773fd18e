"""Nearest neighbours by largest inner product, computed tile by tile.

Queries and candidates are dealt into blocks, and every pair of blocks is one
tile.  A tile first multiplies the vectors rounded to 8-bit integers, each row
with its own scale; the rounding errors bound how far these products can be
off.  Only pairs whose upper bound reaches the k-th best lower bound of their
query are computed again from the original vectors in double precision, so no
neighbour is lost.  The best of each tile are merged per query; Spark keeps a
bounded heap of rows per query and task before it shuffles them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.vectors import matrix, numbered_vectors, same_width
from adpulse.sources.tables import read_table

BLOCK_ROWS = 4096


def _rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """8-bit integers and the scale of each row."""
    scale = np.abs(x).max(1) / 127
    scale[scale == 0] = 1
    return np.rint(x / scale[:, None]).astype(np.int8), scale


def tile_survivors(queries: np.ndarray, candidates: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that may be among the ``k`` nearest of their query; ``own`` marks pairs to leave out."""
    (q, q_scale), (c, c_scale) = _rounded(queries), _rounded(candidates)
    # Sums of 8-bit products are exact in single precision up to 1040 dimensions.
    kind = np.float32 if q.shape[1] <= 1040 else np.float64
    products = (q.astype(kind) @ c.astype(kind).T) * q_scale[:, None] * c_scale
    # x.y = x'.y' + x'.(y - y') + (x - x').y, and no component is off by more than half a scale.
    error = np.abs(q * q_scale[:, None]).sum(1)[:, None] * (c_scale / 2) + (q_scale / 2)[:, None] * np.abs(candidates).sum(1)
    error = error * (1 + 1e-6) + 1e-6 * np.abs(products)
    products[own] = -np.inf
    if k < products.shape[1]:
        least = np.partition(products - error, -k, axis=1)[:, -k]
        keep = products + error >= least[:, None]
    else:
        keep = np.ones(products.shape, bool)
    return np.nonzero(keep & ~own)


def nearest(vectors: DataFrame, is_query: str, k: int = 20, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest of every query.

    ``is_query`` is an SQL condition on ``vec_id`` that picks the queries; candidates
    are all rows but the query itself, so a repeated row finds its copy.
    Ties go to the smaller ``vec_id``.  Vectors without a direction take no
    part; without others, a query has no rows.
    """
    rows = numbered_vectors(vectors).where("usable")
    counts = rows.agg(F.count("*").alias("c"), F.count_if(F.expr(is_query)).alias("q")).first()
    c_blocks, q_blocks = (max(1, -(-n // block_rows)) for n in (counts["c"], counts["q"]))

    def dealt(name: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias(name)

    def each(name: str, blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias(name)

    queries = rows.where(is_query).select("*", dealt("q", q_blocks)).select("*", each("c", c_blocks))
    candidates = rows.select("*", dealt("c", c_blocks)).select("*", each("q", q_blocks))
    candidates = candidates.select([F.col(c).alias(c) for c in candidates.columns])  # columns of its own beside those of queries

    def tile(q: pa.Table, c: pa.Table) -> pa.Table:
        found = np.zeros(0, np.int64), np.zeros(0, np.int64)
        score = np.zeros(0)
        if q.num_rows and c.num_rows:
            x, y = same_width(matrix(q), matrix(c))
            own = q["row"].to_numpy()[:, None] == c["row"].to_numpy()
            found = tile_survivors(x, y, own, k)
            score = np.concatenate(
                [np.einsum("ij,ij->i", x[a], y[b]) for a, b in zip(*(np.array_split(f, len(f) // 65536 + 1) for f in found))]
            )
            # The best k of each query leave the tile.
            order = np.lexsort((c["vec_id"].to_numpy()[found[1]], -score, found[0]))
            counts = np.bincount(found[0], minlength=len(x))
            place = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
            best = order[place < k]
            found, score = (found[0][best], found[1][best]), score[best]
        return pa.table(
            {
                "query": q["row"].take(pa.array(found[0])),
                "query_id": q["vec_id"].take(pa.array(found[0])),
                "vec_id": c["vec_id"].take(pa.array(found[1])),
                "score": score,
            }
        )

    pairs = queries.groupBy("q", "c").cogroup(candidates.groupBy("q", "c"))
    pairs = pairs.applyInArrow(tile, "query long, query_id long, vec_id long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of every twentieth vector."""
    return nearest(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")
