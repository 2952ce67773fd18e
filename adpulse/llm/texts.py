"""Arrow text columns as NumPy byte arrays.

Operators that look at every byte or word of a corpus work on whole Arrow
batches at once: the texts of a batch are one byte array with offsets, and
words, shingles and windows are found and hashed for all of them together.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; bounds the memory of the arrays derived from them.
SLICE_BYTES = 1 << 20

# Space, tab, line feed, vertical tab, form feed and carriage return separate words.
SEPARATORS = np.zeros(256, bool)
SEPARATORS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 258, dtype=np.uint64) | np.uint64(1)


@dataclass
class TextSlice:
    """Consecutive rows of a batch; a null text counts as an empty one."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)


def return_memory() -> None:
    """Give freed memory back to the system, as Spark keeps Python workers for later tasks."""
    _POWERS.forget()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut batches into runs of rows of at most ``limit`` bytes of text, or of one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
        if values.null_count:
            values = values.fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        row = 0
        while row < len(values):
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
            yield TextSlice(
                batch.slice(row, stop - row), data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
            )
            row = stop
    return_memory()


class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, as long as the longest slice so far."""

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 2)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up, self.down


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; distinct values stay distinct."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class SubstringHashes:
    """64-bit hashes of any substrings of one byte array, in constant time each."""

    def __init__(self, data: np.ndarray):
        up, self._down = _POWERS.upto(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of all texts, and where each text's words begin."""
    inside = ~SEPARATORS[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    heads = offsets[:-1][np.diff(offsets) > 0]
    first[heads] = inside[heads]
    tails = heads[1:] - 1
    last[tails] = inside[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and where each text's words begin."""
    data = LOWER[part.data]
    starts, ends, firsts = word_bounds(data, part.offsets)
    return SubstringHashes(data).of(starts, ends), firsts


def shingle_sets(part: TextSlice, words: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``words`` words in a row.

    A text with fewer words has one shingle of all of them; a text without
    words has none.
    """
    hashes, firsts = word_hashes(part)
    n = len(hashes)
    joined = np.zeros(n, np.uint64)
    for k in range(min(words, n)):
        joined[: n - k] = mix(joined[: n - k] * np.uint64(31) + hashes[k:])
    sets = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if b - a >= words:
            sets.append(np.unique(joined[a : b - words + 1]))
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for k in range(a, b):
                whole = mix(whole * np.uint64(31) + hashes[k])
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
