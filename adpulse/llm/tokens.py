"""Token ids of whole text columns with the ``tokenizers`` library.

Most words of a corpus repeat, while byte-pair merging costs microseconds a
word.  Texts are therefore cut where a tokenizer always splits, between a
visible character and the white space after it, and each distinct piece is
encoded once per Python worker.  The ids of a text are those of its pieces in
order, exactly as if it had been encoded whole.
"""

from __future__ import annotations

import functools
import os

import numpy as np
from tokenizers import Tokenizer

from adpulse.llm.texts import SEPARATORS, SubstringHashes

# Pieces remembered by one Python worker before it starts afresh, 32 bytes each.
REMEMBERED_PIECES = 1_500_000
# Pieces given to the library at once, as its results take far more memory than their ids.
LEARNED_AT_ONCE = 5000


def piece_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of all pieces, with the end of the data.

    A text is cut before white space that follows a visible ASCII character
    or a letter of the Latin-1 range.  Other characters are not cut after, as
    some of them are white space themselves.
    """
    space = SEPARATORS[data]
    visible = (data > 0x20) & (data < 0x7F)
    visible[1:] |= (data[1:] >= 0x80) & (data[:-1] == 0xC3)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & visible[:-1]
    cut[offsets] = True
    return np.flatnonzero(cut)


class PieceTokenizer:
    """Encodes byte arrays of many texts, remembering the pieces it has seen."""

    def __init__(self, path: str, remembered: int = REMEMBERED_PIECES):
        self._remembered = remembered
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self):
        self._keys = np.zeros(0, np.uint64)
        self._places = np.zeros(0, np.int32)
        self._ends = np.zeros(1, np.int32)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        encoded = []
        for k in range(0, len(texts), LEARNED_AT_ONCE):
            some = self._tokenizer.encode_batch_fast(texts[k : k + LEARNED_AT_ONCE], add_special_tokens=False)
            encoded += [e.ids for e in some]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter((i for e in encoded for i in e), np.uint32, int(lengths.sum()))
        at = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, at, keys)
        self._places = np.insert(self._places, at, len(self._ends) - 1 + np.arange(len(keys)))
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(lengths, dtype=np.int32)])
        self._ids = np.concatenate([self._ids, ids])

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, ``end_id`` after each, and where each text's ids begin."""
        bounds = piece_bounds(data, offsets)
        starts, ends = bounds[:-1], bounds[1:]
        keys, first, which = np.unique(SubstringHashes(data).of(starts, ends), return_index=True, return_inverse=True)
        if len(self._keys) + len(keys) > self._remembered:
            self._forget()
        if len(self._keys):
            at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            new = np.flatnonzero(self._keys[at] != keys)
        else:
            new = np.arange(len(keys))
        if len(new):
            raw = data.tobytes()
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            self._learn(keys[new], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
        place = self._places[np.searchsorted(self._keys, keys)][which] if len(keys) else np.zeros(0, np.int64)
        begin, size = self._ends[place], self._ends[place + 1] - self._ends[place]
        # Pieces before each text; every text also gets its end id.
        firsts = np.searchsorted(starts, offsets)
        before = np.concatenate([[0], np.cumsum(size)])
        text_starts = before[firsts] + np.arange(len(offsets))
        out = np.full(int(text_starts[-1]), end_id, np.uint32)
        text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
        step = np.arange(int(before[-1])) - np.repeat(before[:-1], size)
        out[step + np.repeat(before[:-1] + text_of, size)] = self._ids[step + np.repeat(begin, size)]
        return out, text_starts


@functools.lru_cache(maxsize=2)
def piece_tokenizer(path: str, remembered: int = REMEMBERED_PIECES) -> PieceTokenizer:
    """The tokenizer of a file, loaded once per Python worker."""
    return PieceTokenizer(path, remembered)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
