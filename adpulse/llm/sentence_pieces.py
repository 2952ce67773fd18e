"""SentencePiece ids of whole texts, each distinct word being segmented once.

In a vocabulary whose pieces hold white-space markers only at their start, no
piece reaches from one marked word into the next.  Texts are therefore cut
before every marker that follows a visible character.  A table holds the ids
of every distinct marked word; the library segments the words that are new to
it, and the ids are joined back to the places of their words.  The result is
what the library gives for the whole text.

Each Python worker keeps a table of its own from task to task, so texts never
move between machines.  A full table starts afresh.

A null text has the ids of an empty one, which are none.  Repeated rows all
stay.  Columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from adpulse.llm.texts import SubstringHashes, return_memory, text_slices
from adpulse.llm.tokens import tokenizer_file
from adpulse.sources.tables import read_table

MARKER = "▁"

# Words remembered by one Python worker, about 30 bytes each.
REMEMBERED_WORDS = 1_500_000


@functools.lru_cache(maxsize=2)
def _model(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def check_model(path: str) -> None:
    """Refuse a model whose texts cannot be cut at white space."""
    model = _model(path)
    crossing = next((p for p in map(model.id_to_piece, range(len(model))) if MARKER in p.lstrip(MARKER)), None)
    if crossing is not None:
        raise ValueError(f"the piece {crossing!r} reaches over white space")
    if model.normalize(" Ａ  b ") != MARKER * 2 + "Ａ" + MARKER * 2 + "b" + MARKER:
        raise ValueError("the model changes texts before it segments them")


def marked_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words without the marker in front, and where each text's words begin.

    A text begins with a marker of its own.  No cut follows a byte that may
    end a marker written out in the text.
    """
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20) & (data[:-1] != 0x81)
    heads = offsets[:-1][np.diff(offsets) > 0]
    cut[heads] = True
    cut[-1] = False
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    own_marker = np.ones(len(data) + 1, np.int64)
    own_marker[heads] = 0
    return starts + own_marker[starts], ends, np.searchsorted(starts, offsets)


class WordTable:
    """The ids of distinct words, found by the words' hashes."""

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS):
        self._model, self._remembered = SentencePieceProcessor(model_file=path), remembered
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._begins = self._sizes = np.zeros(0, np.int32)
        self._ids = np.zeros(0, np.int32)

    def _segment(self, words: list[str]) -> list[list[int]]:
        # The library puts a marker before every text but an empty one.
        return [ids or [self._model.piece_to_id(MARKER)] for ids in self._model.encode(words, num_threads=1)]

    def _add(self, hashes: np.ndarray, words: list[str]) -> None:
        found = self._segment(words)
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._begins = np.insert(self._begins, at, len(self._ids) + np.cumsum(sizes, dtype=np.int32) - sizes)
        self._sizes = np.insert(self._sizes, at, sizes)
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text's ids begin."""
        starts, ends, firsts = marked_words(data, offsets)
        hashes, first, word = np.unique(SubstringHashes(data).of(starts, ends), return_index=True, return_inverse=True)
        if len(self._hashes) + len(hashes) > self._remembered:
            self._forget()
        new = np.flatnonzero(~np.isin(hashes, self._hashes, assume_unique=True))
        raw = data.tobytes()
        spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
        self._add(hashes[new], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
        place = np.searchsorted(self._hashes, hashes)[word]
        size = self._sizes[place]
        before = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        ids = self._ids[np.arange(before[-1]) + np.repeat(self._begins[place] - before[:-1], size)]
        return ids, before[firsts]


@functools.lru_cache(maxsize=2)
def _table(path: str) -> WordTable:
    return WordTable(path)


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs``; ``model`` is the path of a SentencePiece model."""
    check_model(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            ids, begins = _table(model).encode(part.data, part.offsets)
            lists = pa.ListArray.from_arrays(begins.astype(np.int32), ids)
            yield pa.record_batch({"doc_id": part.rows["doc_id"], "ids": lists})

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the ``text`` that the library makes of the ``ids`` of each row."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([_model(model).decode(ids.values.to_numpy().tolist()) for ids in batch["ids"]], pa.string())
            yield pa.record_batch([*batch.columns, texts], [*batch.schema.names, "text"])
        return_memory()

    return encoded.mapInArrow(decode, "doc_id long, ids array<int>, text string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), model), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
