"""Token ids of a corpus as compact binary blocks, written once and read anywhere.

The files are Parquet, so that Spark commits them atomically and splits them
for reading; each row holds whole documents and decodes without any other:

=============  ========================================================
``part``       number of the range of document ids the row belongs to
``before``     ids in the same part before this row
``doc_ids``    the row's documents in ascending order (nulls first)
``lengths``    ids of each document, the end id included
``blocks``     all their ids, coded by :mod:`adpulse.llm.id_coder`; several
               blocks only for one document larger than a block
=============  ========================================================

Parts follow each other in ascending order of document id.

A null or empty text is its end id alone.  Repeated document ids keep all
their rows, next to each other.  An empty table gives an empty folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.id_coder import BLOCK_IDS, decode_block, encode_block
from adpulse.llm.texts import text_slices
from adpulse.llm.tokens import piece_tokenizer, tokenizer_file
from adpulse.session import fresh_path
from adpulse.sources.tables import read_table

# Encoding words anew costs more than coding the ids, so many are remembered.
REMEMBERED_PIECES = 3_000_000
ROW_SCHEMA = "part int, before long, doc_ids array<long>, lengths array<long>, blocks array<binary>"
DOCUMENT_SCHEMA = "part int, doc_id long, start long, ids binary"


def _encoder(tokenizer: str, end_id: int, vocabulary: int, block_ids: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        pending: list[tuple[int | None, np.ndarray]] = []

        def row() -> pa.RecordBatch:
            ids = np.concatenate([x for _, x in pending])
            blocks = [encode_block(ids[k : k + block_ids], vocabulary) for k in range(0, len(ids), block_ids)]
            return pa.record_batch(
                {
                    "part": pa.array([part], pa.int32()),
                    "before": pa.array([before], pa.int64()),
                    "doc_ids": pa.array([[x for x, _ in pending]], pa.list_(pa.int64())),
                    "lengths": pa.array([[len(x) for _, x in pending]], pa.list_(pa.int64())),
                    "blocks": pa.array([blocks], pa.list_(pa.binary())),
                }
            )

        size = 0
        for piece in text_slices(batches, limit=4 << 20):
            found, starts = piece_tokenizer(tokenizer, REMEMBERED_PIECES).encode(piece.data, piece.offsets, end_id)
            for doc_id, ids in zip(piece.rows["doc_id"].to_pylist(), np.split(found, starts[1:-1]), strict=True):
                if pending and size + len(ids) > block_ids:
                    yield row()
                    before, size, pending = before + size, 0, []
                pending.append((doc_id, ids))
                size += len(ids)
        if pending:
            yield row()

    return encode


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, vocabulary: int, block_ids: int = BLOCK_IDS
) -> None:
    """Encode ``text`` of every row and write the blocks in ascending ``doc_id`` order."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_encoder(tokenizer, end_id, vocabulary, block_ids), ROW_SCHEMA).write.parquet(path)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            raw = b"".join(decode_block(x).astype("<u4").tobytes() for x in row["blocks"])
            ends = np.cumsum(np.array(row["lengths"], np.int64))
            starts = ends - row["lengths"]
            for first in range(0, len(ends), 1000):
                own = slice(first, first + 1000)
                spans = zip(starts[own].tolist(), ends[own].tolist(), strict=True)
                yield pa.record_batch(
                    {
                        "part": pa.array([row["part"]] * len(ends[own]), pa.int32()),
                        "doc_id": pa.array(row["doc_ids"][own], pa.int64()),
                        "start": pa.array(starts[own] + row["before"]),
                        "ids": pa.array([raw[4 * a : 4 * b] for a, b in spans], pa.binary()),
                    }
                )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (4 bytes each, little-endian) of every document."""
    written = spark.read.schema(ROW_SCHEMA).parquet(path)
    rows = written.mapInArrow(_decode, DOCUMENT_SCHEMA)
    sizes = written.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    # One row per written file, however large the corpus is.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("first") + F.col("start")).alias("start"), "ids")


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and list the documents read back from them."""
    path = fresh_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), 1, 49408)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
