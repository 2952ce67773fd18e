"""Lossless coding of token ids with adaptive context mixing and a range coder.

A block of ids is cut into equal lanes that are coded side by side, one id of
every lane per step, so that each step is a few array operations.  All lanes
share one model, which starts empty in every block:

* order 2: the id that last followed the previous two ids,
* order 1: the id that last followed the previous id,
* order 0: how often each id has occurred.

How far the first two have been right lately, for each state of confidence,
sets their shares of the code range; order 0 has the rest.  The decoder makes
the same predictions from the ids it has decoded.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

STEPS = 512
MAX_LANES = 8192
BLOCK_IDS = STEPS * MAX_LANES

_TOTAL_BITS = 24
_COUNT_BITS = 20
_CONTEXT_BITS = 18
_HEADER = struct.Struct("<4sIIII")
_MAGIC = b"TIDS"
_U = np.uint64


class CorruptBlock(ValueError):
    """A block whose checksum or header is wrong."""


def _pick(chosen: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """``np.where`` for integers without branches, which random choices make slow."""
    return other + (one - other) * chosen.astype(other.dtype)


class _Mixer:
    """Predictions of the next id of every lane and their shares of the code range."""

    def __init__(self, lanes: int, vocabulary: int):
        self.vocabulary = vocabulary
        self.previous = np.zeros(lanes, np.int64)
        self.context = np.zeros(lanes, np.int64)
        # After each context the id that followed last and, in the two lowest bits, how often it was right.
        self.after1, self.after2 = np.zeros(vocabulary, np.int64), np.zeros(1 << _CONTEXT_BITS, np.int64)
        # By state: neither guess right, order 1 right, order 2 right.
        self.outcomes = np.tile([1.0, 0.5, 0.5], (32, 1))
        self.counts = np.zeros(vocabulary, np.int64)
        self.steps = 0
        self._recent: list[np.ndarray] = []
        self._rank()

    def _rank(self) -> None:
        """Cumulative order-0 frequencies; every id keeps a share."""
        spare = (1 << _COUNT_BITS) - self.vocabulary
        shares = 1 + self.counts * spare // max(1, int(self.counts.sum()))
        shares[int(np.argmax(shares))] += (1 << _COUNT_BITS) - int(shares.sum())
        self.cumulative = np.concatenate([[0], np.cumsum(shares)]).astype(_U)
        self._shares = shares
        self._symbols = None

    @property
    def symbols(self) -> np.ndarray:
        """The id at each point of the cumulative frequencies."""
        if self._symbols is None:
            self._symbols = np.repeat(np.arange(self.vocabulary), self._shares)
        return self._symbols

    def predict(self) -> None:
        self._next2, self._next1 = self.after2[self.context], self.after1[self.previous]
        self.guess2, self.guess1 = self._next2 >> 2, self._next1 >> 2
        self.state = (self._next2 & 3) * 4 + (self._next1 & 3) + 16 * (self.guess1 == self.guess2)
        share = self.outcomes * (((1 << _TOTAL_BITS) - (1 << 21)) / self.outcomes.sum(1, keepdims=True))
        share2, share1 = share[:, 2].astype(_U) + _U(1), share[:, 1].astype(_U) + _U(1)
        share1[16:] = 0
        self.width2, self.width = share2[self.state], (share2 + share1)[self.state]

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each id's share of the code range begins, and its size."""
        self._hit2, self._hit1 = ids == self.guess2, ids == self.guess1
        rest = _U(1 << _TOTAL_BITS) - self.width
        low = self.cumulative[ids] * rest >> _U(_COUNT_BITS)
        size = (self.cumulative[ids + 1] * rest >> _U(_COUNT_BITS)) - low
        begin = _pick(self._hit1, self.width2, low + self.width) * ~self._hit2
        size = _pick(self._hit1, self.width - self.width2, size)
        return begin, _pick(self._hit2, self.width2, size)

    def learn(self, ids: np.ndarray) -> None:
        """Takes the ids last given to :meth:`interval`."""
        outcome = self._hit2 * 2 + (self._hit1 & ~self._hit2)
        self.outcomes += np.bincount(self.state * 3 + outcome, minlength=96).reshape(32, 3)
        fresh = ids << 2
        self.after2[self.context] = fresh + self._hit2 * np.minimum((self._next2 & 3) + 1, 3)
        self.after1[self.previous] = fresh + self._hit1 * np.minimum((self._next1 & 3) + 1, 3)
        self.context = (self.previous * 0x9E3779B1 + ids * 0x85EBCA6B >> 7) & ((1 << _CONTEXT_BITS) - 1)
        self.previous = ids
        self._recent.append(ids)
        self.steps += 1
        if self.steps & (self.steps - 1) == 0 or self.steps % 64 == 0:
            self.counts += np.bincount(np.concatenate(self._recent), minlength=self.vocabulary)
            self._recent = []
            self._rank()


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """A self-contained, checksummed block of at most ``BLOCK_IDS`` ids below ``vocabulary``."""
    n = len(ids)
    lanes = max(1, -(-n // STEPS))
    steps = -(-n // lanes)
    grid = np.zeros(lanes * steps, np.int64)
    grid[:n] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    mixer, lane = _Mixer(lanes, vocabulary), np.arange(lanes)
    low, span = np.zeros(lanes, _U), np.full(lanes, 1 << 56, _U)
    digits, used = np.zeros((steps + 3, lanes), np.uint32), np.zeros(lanes, np.int64)
    for x in grid:
        mixer.predict()
        begin, size = mixer.interval(x)
        unit = span >> _U(_TOTAL_BITS)
        low += unit * begin
        span = unit * size
        full = np.flatnonzero(span < _U(1 << 32))
        digits[used[full], full] = low[full] >> _U(32)
        used[full] += 1
        low[full] = (low[full] & _U(0xFFFFFFFF)) << _U(24)
        span[full] <<= _U(24)
        mixer.learn(x)
    for digit in (low >> _U(32), low >> _U(8) & _U(0xFFFFFF), (low & _U(0xFF)) << _U(16)):
        digits[used, lane] = digit
        used += 1
    for k in range(len(digits) - 1, 0, -1):
        digits[k - 1] += digits[k] >> 24
        digits[k] &= 0xFFFFFF
    coded = digits.T[np.arange(len(digits)) < used[:, None]].astype("<u4")
    body = used.astype("<u2").tobytes() + coded.view(np.uint8).reshape(-1, 4)[:, :3].tobytes()
    return _HEADER.pack(_MAGIC, n, lanes, vocabulary, _checksum(n, lanes, vocabulary, body)) + body


def _checksum(n: int, lanes: int, vocabulary: int, body: bytes) -> int:
    """Checksum of a block with its header."""
    return zlib.crc32(body, zlib.crc32(_HEADER.pack(_MAGIC, n, lanes, vocabulary, 0)))


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; raises :class:`CorruptBlock` if it was damaged."""
    if len(block) < _HEADER.size:
        raise CorruptBlock("block is shorter than its header")
    magic, n, lanes, vocabulary, checksum = _HEADER.unpack_from(block)
    body = block[_HEADER.size :]
    if magic != _MAGIC or _checksum(n, lanes, vocabulary, body) != checksum:
        raise CorruptBlock("block has a wrong checksum")
    used = np.frombuffer(body, "<u2", lanes).astype(np.int64)
    packed = np.frombuffer(body, np.uint8, offset=2 * lanes).reshape(-1, 3)
    digits = np.zeros((len(packed) + 1, 4), np.uint8)
    digits[:-1, :3] = packed
    digits = digits.view("<u4").ravel().astype(_U)
    at = np.cumsum(used) - used
    code = digits[at] << _U(32) | digits[at + 1] << _U(8) | digits[at + 2] >> _U(16)
    at += 2
    steps, mixer, span = -(-n // lanes), _Mixer(lanes, vocabulary), np.full(lanes, 1 << 56, _U)
    grid = np.zeros((steps, lanes), np.int64)
    top = _U((1 << _TOTAL_BITS) - 1)
    for k in range(steps):
        mixer.predict()
        rest = _U(1 << _TOTAL_BITS) - mixer.width
        unit = span >> _U(_TOTAL_BITS)
        value = np.minimum(code // unit, top)
        literal = value >= mixer.width
        point = ((((value - mixer.width) * literal + _U(1)) << _U(_COUNT_BITS)) - _U(1)) // rest
        guess = _pick(value < mixer.width2, mixer.guess2, mixer.guess1)
        x = _pick(literal, mixer.symbols[point], guess)
        begin, size = mixer.interval(x)
        code -= unit * begin
        span = unit * size
        full = np.flatnonzero(span < _U(1 << 32))
        where = at[full]
        code[full] = code[full] << _U(24) | (digits[where] & _U(0xFFFF)) << _U(8) | digits[where + 1] >> _U(16)
        at[full] += 1
        span[full] <<= _U(24)
        mixer.learn(x)
        grid[k] = x
    return grid.T.ravel()[:n].astype(np.uint32)
