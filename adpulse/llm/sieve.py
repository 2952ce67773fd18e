"""Bitmaps of bounded size that tell tasks which keys may be worth sending.

A key that is in the table always passes.  Others pass by chance, the more the
larger the table is, so what passes still has to meet the table; a bitmap only
saves moving the rest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27
# 64 MB, which every Python worker holds.
MOST_BITS = 29


def fitting_bits(keys: int) -> int:
    """Bits for which one key in eight passes by chance, within the bounds of memory."""
    return min(max((8 * keys).bit_length(), 15), MOST_BITS)


def sieve(keys: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """A bitmap of 2^``bits`` bits with those of the 64-bit hashes in ``column`` set."""
    bit = F.col(column).bitwiseAND(F.lit((1 << bits) - 1)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    bitmap = np.zeros((1 << bits) // 8, np.uint8)
    for row in parts.toLocalIterator():
        at = (row["part"] - 1) * len(row["bits"])
        bitmap[at : at + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash may be in the table."""
    bit = hashes.astype(np.uint64) & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
