"""Cutting texts where equal passages are cut alike."""

from __future__ import annotations

import numpy as np

from adpulse.llm.texts import SubstringHashes

ANCHOR_BYTES = 32


def passages(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``length``-byte strings with the same anchor: first start, number of starts and the anchor's hash.

    A string's anchor is its substring of ``ANCHOR_BYTES`` with the smallest
    hash, the leftmost on a tie, so equal strings have equal anchors.
    """
    span = length - ANCHOR_BYTES + 1
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    place = np.arange(len(data) - ANCHOR_BYTES + 1)
    hashes = SubstringHashes(data).of(place, place + ANCHOR_BYTES)
    keyed = np.full(-(-len(place) // span) * span, np.iinfo(np.uint64).max, np.uint64)
    keyed[: len(place)] = (hashes & np.uint64(0xFFFFFFFF00000000)) | place.astype(np.uint64)
    blocks = keyed.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(data) - length + 1
    anchor = (np.minimum(behind[:starts], ahead[span - 1 : span - 1 + starts]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int64)
    long_enough = np.diff(offsets) >= length
    inside[offsets[:-1][long_enough]] += 1
    inside[offsets[1:][long_enough] - length + 1] -= 1
    inside = np.cumsum(inside[:starts]) > 0
    new = inside.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    last = inside.copy()
    last[:-1] &= new[1:] | ~inside[1:]
    return first, np.flatnonzero(last) + 1 - first, hashes[anchor[first]]
