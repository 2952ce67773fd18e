"""Stupid-backoff language-model scores of texts under counts of the whole corpus.

A word scores ``c(context word) / c(context)`` for the longest context in which
the corpus has that n-gram often enough, times a penalty for every word the
context had to be shortened by (Brants et al., "Large Language Models in
Machine Translation", 2007).  An n-gram that occurs once occurs in the text
itself and says nothing, so longer n-grams count from two occurrences on.

The count table is partitioned by n-gram hash and joined with the n-grams of
the texts.  Texts are grouped into slices; a slice sends each distinct n-gram
once with its own count to the partition of its hash, which adds up all slices
and answers each with the totals.  No n-gram, however frequent, has more rows
than there are slices.  The slice then sums the scores of its documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.texts import TextSlice, mix, text_slices, word_hashes
from adpulse.sources.tables import read_table

ORDER = 2
PENALTY = 0.4
LEAST_SEEN = 2
SLICE_TEXT = 8 << 20


def pack(values: np.ndarray) -> bytes:
    """Non-negative integers in as few bytes each as the largest needs."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    width = packed[0]
    full = np.zeros(((len(packed) - 1) // width, 8), np.uint8)
    full[:, :width] = np.frombuffer(packed, np.uint8, offset=1).reshape(-1, width)
    return full.view("<u8").ravel()


def _grams(part: TextSlice, order: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of the n-grams that end at each word, by length from 0, the context each word has, and the texts' first words.

    An n-gram that would begin before its text is the whole beginning instead.
    """
    words, firsts = word_hashes(part)
    place = np.arange(len(words)) - np.repeat(firsts[:-1], np.diff(firsts))
    grams = [np.zeros(len(words), np.uint64)]
    for n in range(1, order + 1):
        # The n-gram is the shorter one that ends a word earlier, and this word.
        before = np.concatenate([np.zeros(1, np.uint64), grams[-1][:-1]]) if len(words) else grams[-1]
        longer = mix(before * np.uint64(0x9E3779B97F4A7C15) + words + np.uint64(n))
        grams.append(np.where(place >= n - 1, longer, grams[-1]) if n > 1 else mix(words + np.uint64(1)))
    return grams, np.minimum(place, order - 1), firsts


def _slice(texts: pa.Table) -> TextSlice:
    return next(text_slices(iter(texts.combine_chunks().to_batches()), limit=1 << 62))


def backoff_scores(
    docs: DataFrame, order: int = ORDER, penalty: float = PENALTY, least_seen: int = LEAST_SEEN, slice_text: int = SLICE_TEXT
) -> DataFrame:
    """``doc_id``, ``n_words`` and ``log_score`` of every row of ``docs``.

    ``log_score`` is the sum of the natural logarithms of all words' scores,
    0 for a null text and one without words.  Words are cut at ASCII white
    space and compared with A-Z lower-cased.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(1, -(-size // slice_text))
    bits = max(1, (slices - 1).bit_length())
    texts = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(slices)).cast("int").alias("slice"))

    def count(key: tuple, own: pa.Table) -> pa.Table:
        grams, context, _ = _grams(_slice(own), order)
        keys, which = np.unique(np.concatenate(grams), return_inverse=True)
        # What stands in for an n-gram before the text has been counted by its own length.
        whole = np.concatenate([context + 1 >= n for n in range(order + 1)])
        seen = np.bincount(which, whole).astype(np.int64)
        bucket = (keys >> np.uint64(64 - bits)).astype(np.int32)
        buckets, heads = np.unique(bucket, return_index=True)
        keys_of, seen_of = (np.split(x, heads[1:])[: len(heads)] for x in (keys, seen))
        return pa.table(
            {
                "slice": pa.array([key[0].as_py()] * len(keys_of), pa.int32()),
                "bucket": pa.array(buckets),
                "keys": pa.array([pack(np.diff(k, prepend=np.uint64(0))) for k in keys_of], pa.binary()),
                "seen": pa.array([pack(s) for s in seen_of], pa.binary()),
            }
        )

    def total(asked: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(k), dtype=np.uint64) for k in asked["keys"].to_pylist()]
        seen = np.concatenate([unpack(s) for s in asked["seen"].to_pylist()])
        _, which = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(which, seen).astype(np.uint64)[which]
        answers = np.split(sums, np.cumsum([len(k) for k in keys])[:-1])
        return asked.select(["slice", "bucket"]).append_column("seen", pa.array([pack(a) for a in answers], pa.binary()))

    def score(own: pa.Table, answers: pa.Table) -> pa.Table:
        grams, context, firsts = _grams(_slice(own), order)
        seen = np.concatenate([unpack(s) for s in answers.sort_by("bucket")["seen"].to_pylist()] or [np.zeros(0, np.uint64)])
        _, which = np.unique(np.concatenate(grams), return_inverse=True)
        counts = seen[which].reshape(order + 1, -1).astype(float)
        previous = np.concatenate([counts[:, :1], counts[:, :-1]], axis=1)
        result = np.log(counts[1] / counts[0]) + context * np.log(penalty)
        for n in range(2, order + 1):
            found = (context >= n - 1) & (counts[n] >= least_seen)
            longer = np.log(counts[n] / previous[n - 1]) + (context - n + 1) * np.log(penalty)
            result = np.where(found, longer, result)
        sums = np.concatenate([[0.0], np.cumsum(result)])
        return pa.table({"doc_id": own["doc_id"], "n_words": np.diff(firsts), "log_score": sums[firsts[1:]] - sums[firsts[:-1]]})

    asked = texts.groupBy("slice").applyInArrow(count, "slice int, bucket int, keys binary, seen binary")
    answers = asked.groupBy("bucket").applyInArrow(total, "slice int, bucket int, seen binary")
    answers = answers.select([F.col(c).alias(c) for c in answers.columns])
    return texts.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(
        score, "doc_id long, n_words long, log_score double"
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document and its mean per word."""
    scores = backoff_scores(read_table(spark, data_dir, "documents"))
    return scores.withColumn("mean_log_score", F.try_divide("log_score", "n_words"))
