"""Suffixes of byte strings in sorted order, by induced sorting.

A suffix that begins with a larger byte than the one after it (type L) sorts
by that byte and then as the suffix after it; the same holds from the other
end for the rest (type S).  So the order of the few suffixes where S follows L
determines all others: one queue per first byte takes the suffixes in order,
and emptying a queue fills later ones with the suffixes one byte longer.  The
few are sorted the same way first: their substrings up to the next of them are
ordered by induction and named, and the string of names is sorted.

Each queue is emptied with array operations on all its suffixes at once.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from adpulse.llm.texts import SubstringHashes


class _Queues:
    """Suffixes waiting in order, by first symbol."""

    def __init__(self, symbols: int):
        self._chunks: list[list[np.ndarray]] = [[] for _ in range(symbols)]

    def push(self, suffixes: np.ndarray, first: np.ndarray) -> None:
        order = np.argsort(first, kind="stable")
        first = first[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        for part, symbol in zip(np.split(suffixes[order], cuts), first[np.concatenate([[0], cuts])].tolist(), strict=True):
            self._chunks[symbol].append(part)

    def take(self, symbol: int) -> list[np.ndarray]:
        chunks, self._chunks[symbol] = self._chunks[symbol], []
        return chunks


def _sweep(text: np.ndarray, wanted: np.ndarray, symbols: Iterable[int], seeds: list[np.ndarray], count: int) -> list[np.ndarray]:
    """Suffixes marked in ``wanted`` by first symbol, induced from ``seeds`` that follow them in each bucket."""
    queues, result = _Queues(count), [np.zeros(0, np.int64)] * count
    for symbol in symbols:
        own = queues.take(symbol)
        edge = np.concatenate(own) if own else np.zeros(0, np.int64)
        # Runs of one symbol fill the queue that is being emptied.
        while len(edge):
            before = edge[edge > 0] - 1
            edge = before[wanted[before] & (text[before] == symbol)]
            own.append(edge)
        result[symbol] = np.concatenate(own) if own else edge
        before = np.concatenate([result[symbol], seeds[symbol]])
        before = before[before > 0] - 1
        before = before[wanted[before] & (text[before] != symbol)]
        if len(before):
            queues.push(before, text[before])
    return result


def _by_symbol(text: np.ndarray, suffixes: np.ndarray, count: int) -> list[np.ndarray]:
    first = text[suffixes]
    order = np.argsort(first, kind="stable")
    return np.split(suffixes[order], np.cumsum(np.bincount(first, minlength=count))[:-1])


def _induce(text: np.ndarray, small: np.ndarray, sorted_few: np.ndarray, count: int) -> np.ndarray:
    large = _sweep(text, ~small, range(count), _by_symbol(text, sorted_few, count), count)
    rest = _sweep(text, small, range(count - 1, -1, -1), [x[::-1] for x in large], count)
    return np.concatenate([part for c in range(count) for part in (large[c], rest[c][::-1])])


def _sort_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of a string of names by at least ``depth`` names; ties keep their places."""
    rank, reach = names, 1
    while reach < depth and int(rank.max()) + 1 < len(rank):
        later = np.zeros(len(rank), np.int64)
        later[:-reach] = rank[reach:] + 1
        _, rank = np.unique(rank * (int(later.max()) + 1) + later, return_inverse=True)
        reach *= 2
    return np.argsort(rank, kind="stable")


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of ``text`` (small integers, the last one unique and the smallest).

    Suffixes that differ within ``depth`` symbols are in order; the last one
    may be missing.
    """
    n, count = len(text), int(text.max()) + 1
    if n == 1:
        return np.zeros(0, np.int64)
    # The first place after each one with another symbol tells the type.
    change = np.flatnonzero(np.diff(text))
    small = np.ones(n, bool)
    rises = text[change + 1] > text[change]
    small[: change[-1] + 1] = np.repeat(rises, np.diff(change, prepend=-1))
    few = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    order = _induce(text, small, few, count)
    is_few = np.zeros(n, bool)
    is_few[few] = True
    ordered = np.concatenate([few[-1:], order[is_few[order] & (order != few[-1])]])
    # Equal substrings up to the next of the few get equal names.
    until = np.zeros(n, np.int64)
    until[few] = np.append(few[1:] + 1, n)
    parts = SubstringHashes(text).of(ordered, until[ordered])
    names = np.zeros(n, np.int64)
    names[ordered] = np.cumsum(np.concatenate([[0], parts[1:] != parts[:-1]]))
    return _induce(text, small, few[_sort_names(names[few], depth)], count)
