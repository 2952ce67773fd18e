"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts of up to three bytes.  A byte that
was seen after the longest known context costs ``-log2(count / (total +
kinds))`` bits; otherwise the model escapes to the next shorter context at the
price of ``-log2(kinds / (total + kinds))`` and at last to equal odds.  The
statistics are frozen after training, so the cost of each byte after each
context is a table entry, and a text's exact code length under all languages
is the sum of a few look-ups per byte.  The language with the shortest code
wins.

Bytes are folded into 64 classes: white space, a-z (either case), digits,
other ASCII, and the lead and continuation bytes of longer characters, whose
case bit is dropped as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.columns import set_aside
from adpulse.llm.texts import SEPARATORS, TextSlice, text_slices
from adpulse.sources.tables import read_table

CLASSES = 64
SAMPLE_BYTES = 3_000_000
# Bytes of text looked at once; each has a number for every language.
COMPARED_BYTES = 1 << 18
LEAST_SEEN = 24
UNKNOWN = "und"


def _byte_classes() -> np.ndarray:
    classes = np.full(256, 28, np.int64)
    classes[SEPARATORS] = 0
    classes[ord("0") : ord("9") + 1] = 27
    for first in (ord("a"), ord("A")):
        classes[first : first + 26] = np.arange(1, 27)
    classes[0x80:0xC0] = 29 + np.arange(64) % 32
    classes[0xC0:0xC4], classes[0xC4:0xE0], classes[0xE0:] = 61, 62, 63
    return classes


BYTE_CLASSES = _byte_classes()


def _contexts(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """For every byte its class and the number of the three classes before it; texts begin after white space."""
    now = BYTE_CLASSES[part.data]
    context = np.zeros(len(now), np.int64)
    lengths = part.lengths
    for back in (1, 2, 3):
        before = np.zeros(len(now), np.int64)
        before[back:] = now[:-back]
        for k in range(back):
            before[part.offsets[:-1][lengths > k] + k] = 0
        context += before * CLASSES ** (back - 1)
    return now, context


@dataclass
class LanguageModel:
    """Languages, the tree node of each three-byte context, and code lengths by node and byte class."""

    languages: list[str]
    nodes: np.ndarray
    bits: np.ndarray

    def code_lengths(self, part: TextSlice) -> np.ndarray:
        """Bits of each text under each language."""
        now, context = _contexts(part)
        costs = self.bits[self.nodes[context] * CLASSES + now]
        sums = np.zeros((len(now) + 1, len(self.languages)))
        np.cumsum(costs, axis=0, dtype=np.float64, out=sums[1:])
        return sums[part.offsets[1:]] - sums[part.offsets[:-1]]


def _partial_match(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities after each context (rows), escaping to those of the shorter context."""
    total, kinds = counts.sum(-1, keepdims=True), (counts > 0).sum(-1, keepdims=True)
    known = np.maximum(total + kinds, 1)
    return np.where(total == 0, shorter, np.where(counts > 0, counts / known, kinds / known * shorter))


def build_model(languages: list[str], language: np.ndarray, gram: np.ndarray, seen: np.ndarray) -> LanguageModel:
    """Context trees from counts of four-class sequences; rare longest contexts are left to the shorter ones."""
    pairs = CLASSES**2
    longest = np.bincount(gram // CLASSES, seen, CLASSES**3)
    kept = np.flatnonzero(longest >= LEAST_SEEN)
    nodes = np.arange(CLASSES**3) % pairs
    nodes[kept] = pairs + np.arange(len(kept))
    bits = np.zeros(((pairs + len(kept)) * CLASSES, len(languages)), np.float32)
    for k in range(len(languages)):
        own = language == k
        two = np.bincount(gram[own] % CLASSES**3, seen[own], CLASSES**3).reshape(CLASSES, CLASSES, CLASSES)
        odds = _partial_match(two.sum((0, 1)), np.full(CLASSES, 1 / CLASSES))
        odds = _partial_match(two.sum(0), odds)
        odds = _partial_match(two, odds[None]).reshape(pairs, CLASSES)
        node = nodes[gram[own] // CLASSES] - pairs
        deep = node >= 0
        three = np.bincount(node[deep] * CLASSES + gram[own][deep] % CLASSES, seen[own][deep], len(kept) * CLASSES)
        odds3 = _partial_match(three.reshape(-1, CLASSES), odds[kept % pairs])
        bits[:, k] = -np.log2(np.concatenate([odds, odds3])).ravel()
    return LanguageModel(languages, nodes, bits)


def train(labelled: DataFrame, sample_bytes: int = SAMPLE_BYTES) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows without either are passed over.

    About ``sample_bytes`` of text per language are read, whole texts chosen
    by their hash.  The driver receives counts of byte sequences, of which a
    sample of bounded size has a bounded number.
    """
    labelled = labelled.select("lang", "text").where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("n")).collect()
    languages = sorted(r["lang"] for r in sizes)
    parts = {r["lang"]: min(1.0, sample_bytes / max(1, r["n"])) for r in sizes}
    number = {name: k for k, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            now, context = _contexts(part)
            row_language = np.array([number[x] for x in part.rows["lang"].to_pylist()])
            key = np.repeat(row_language, part.lengths) * CLASSES**4 + context * CLASSES + now
            keys, seen = np.unique(key, return_counts=True)
            yield pa.record_batch({"key": pa.array(keys), "seen": pa.array(seen)})

    if not languages:
        return build_model([], *(np.zeros(0, np.int64),) * 3)
    share = F.create_map(*[F.lit(x) for pair in parts.items() for x in pair])[F.col("lang")]
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    grams = chosen.mapInArrow(count, "key long, seen long").groupBy("key").agg(F.sum("seen").alias("seen")).toArrow()
    key, seen = grams["key"].to_numpy(), grams["seen"].to_numpy()
    return build_model(languages, key // CLASSES**4, key % CLASSES**4, seen)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, looking at ``text`` only.

    ``score`` is the probability of the language given the average code
    length of 16 bytes of the text, all languages being equally likely.  A
    text without a letter, and every text if the model knows no language, is
    ``und`` with score 0.
    """
    docs = docs.drop("lang_pred", "score").withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=COMPARED_BYTES):
            known = np.array(part.rows["_letters"].to_pylist(), bool) & bool(model.languages)
            names, score = np.full(part.rows.num_rows, UNKNOWN, object), np.zeros(part.rows.num_rows)
            if known.any():
                bits = model.code_lengths(part)[known]
                best = bits.argmin(1)
                names[known] = np.array(model.languages, object)[best]
                extra = (bits - bits.min(1, keepdims=True)) * (16 / part.lengths[known][:, None])
                score[known] = 1 / np.exp2(-extra).sum(1)
            kept = [n for n in part.rows.schema.names if n != "_letters"]
            rows = part.rows.select(kept)
            yield pa.record_batch(
                [*rows.columns, pa.array(names, pa.string()), pa.array(score)], [*kept, "lang_pred", "score"]
            )

    schema = docs.drop("_letters").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.mapInArrow(predict, schema)


def keep_known_languages(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Drop texts in no language the labels know, and put the predicted one in ``lang`` for the rest."""
    rows, restored = set_aside(docs, ["text", "lang"])
    found = identify(rows, train(docs)).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score))
    return found.withColumn("lang", F.col("lang_pred")).select(*restored)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
