"""Embedding columns as numbered rows and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.session import shared_dir


def numbered_vectors(vectors: DataFrame) -> DataFrame:
    """``row``, ``vec_id``, ``embedding`` and ``usable`` of all rows.

    Null and zero vectors and those with null or non-finite components have
    no direction and are not usable.  ``row`` numbers the rows, so that
    repeated ids stay apart; the rows are stored in the shared checkpoint
    folder to keep their numbers.
    """
    shared_dir(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    return vectors.select(
        F.monotonically_increasing_id().alias("row"), "vec_id", "embedding", usable.alias("usable")
    ).checkpoint()


def matrix(rows: pa.Table, column: str = "embedding") -> np.ndarray:
    """The vectors in double precision; shorter ones are filled up with zeros."""
    values = rows[column].combine_chunks()
    values = pa.concat_arrays(values.chunks) if isinstance(values, pa.ChunkedArray) else values
    lengths = values.value_lengths().to_numpy(zero_copy_only=False)
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = int(lengths.max(initial=0))
    if (lengths == width).all():
        return flat.reshape(len(lengths), width)
    full = np.zeros((len(lengths), width))
    full[np.arange(width) < lengths[:, None]] = flat
    return full


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per vertex that connects what the links ``a[i] - b[i]`` connect."""
    names, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(names))
    while len(x):
        low, high = np.minimum(root[x], root[y]), np.maximum(root[x], root[y])
        open_ = low != high
        x, y, low, high = x[open_], y[open_], low[open_], high[open_]
        np.minimum.at(root, high, low)
        while not np.array_equal(root, root[root]):
            root = root[root]
    child = np.flatnonzero(root != np.arange(len(names)))
    return names[child], names[root[child]]
