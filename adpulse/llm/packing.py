"""Documents packed into training sequences of a fixed number of tokens.

Only documents longer than a sequence are cut; the rest stay whole.  The
pieces are packed by bin completion: around the largest piece left, fillings
of any number of pieces are tried, the fullest first; a branch ends when its waste reaches that of the best packing so far, which is
best-fit decreasing at first.  Pieces of one length are alike, so the search
works on counts per length and repeats a filling as often as they allow.

Pieces are dealt at random into groups of bounded size that are packed side
by side; each group loses less than one sequence to its last, partly filled
one when its lengths allow full ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adpulse.llm.texts import text_slices
from adpulse.llm.tokens import piece_tokenizer, tokenizer_file
from adpulse.session import shared_dir, small_batches
from adpulse.sources.tables import read_table

SEQUENCE_TOKENS = 1024
# Bytes of text encoded at once; the ids and places of its pieces take many times as much memory.
ENCODED_BYTES = 1 << 19
GROUP_PIECES = 250_000
SEARCH_STEPS = 20_000

Filling = tuple[int, ...]


def _largest_fitting(counts: np.ndarray) -> np.ndarray:
    """For each room, the largest length with pieces left that fits into it (0: none)."""
    return np.maximum.accumulate(np.where(counts > 0, np.arange(len(counts)), 0))


def _fillings(counts: np.ndarray, room: int) -> Iterator[Filling]:
    """Fillings of ``room`` with any number of pieces, the fullest first.

    Of fillings that are equally full, those with larger pieces come first, as
    they leave the small pieces that fit anywhere.
    """
    sizes = np.flatnonzero(counts[: room + 1]).tolist()
    most = [min(int(counts[n]), room // n) for n in sizes]
    # Bit t of reach[k] tells whether the first k sizes can fill t tokens.
    reach = [1]
    for n, left in zip(sizes, most, strict=True):
        sums, times = reach[-1], 1
        while left:
            times = min(times, left)
            sums |= sums << (n * times)
            left -= times
            times *= 2
        reach.append(sums & ((1 << (room + 1)) - 1))

    def fill(total: int, k: int) -> Iterator[Filling]:
        if total == 0:
            yield ()
            return
        while k and reach[k] >> total & 1:
            k -= 1
            for times in range(min(most[k], total // sizes[k]), 0, -1):
                rest = total - times * sizes[k]
                if reach[k] >> rest & 1:
                    for others in fill(rest, k):
                        yield (sizes[k],) * times + others

    for total in range(room, -1, -1):
        if reach[-1] >> total & 1:
            yield from fill(total, len(sizes))


def _take(counts: np.ndarray, filling: Filling) -> int:
    """Use ``filling`` as often as the pieces allow; returns how often."""
    sizes, needed = np.unique(filling, return_counts=True)
    times = int((counts[sizes] // needed).min())
    counts[sizes] -= times * needed
    return times


def _best_fit_decreasing(counts: np.ndarray, room: int) -> list[tuple[Filling, int]]:
    counts, bins = counts.copy(), []
    while counts.any():
        filling, left, rest = [], room, counts.copy()
        while size := int(_largest_fitting(rest)[left]):
            filling.append(size)
            rest[size] -= 1
            left -= size
        bins.append((tuple(filling), _take(counts, tuple(filling))))
    return bins


def complete_bins(counts: np.ndarray, room: int, steps: int = SEARCH_STEPS) -> list[tuple[Filling, int]]:
    """Fillings and how often each is used, for ``counts[n]`` pieces of ``n`` tokens.

    The search stops when no packing can use fewer sequences, or after
    ``steps`` fillings; it then returns the best packing found.
    """
    best = _best_fit_decreasing(counts, room)
    fewest = sum(times for _, times in best)
    total = int((counts * np.arange(len(counts))).sum())
    least = -(-total // room)

    def branches(left: np.ndarray) -> tuple[int, Iterator[Filling]]:
        largest = int(np.flatnonzero(left)[-1])
        others = left.copy()
        others[largest] -= 1
        return largest, _fillings(others, room - largest)

    stack = [(counts.copy(), [], 0, 0, *branches(counts))] if total else []
    while stack and steps and fewest > least:
        left, bins, used, waste, largest, fillings = stack[-1]
        filling = next(fillings, None)
        # Every sequence more than the best packing may waste is one too many; later fillings waste no less.
        spare = (fewest - 1) * room - total - waste
        if filling is None or room - largest - sum(filling) > spare:
            stack.pop()
            continue
        steps -= 1
        after = left.copy()
        times = _take(after, (largest, *filling))
        lost = times * (room - largest - sum(filling))
        if lost > spare:
            continue
        packed = [*bins, ((largest, *filling), times)]
        if after.any():
            stack.append((after, packed, used + times, waste + lost, *branches(after)))
        elif used + times < fewest:
            best, fewest = packed, used + times
    return best


def pack_lengths(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; lengths are 1 to ``room``."""
    bins = complete_bins(np.bincount(lengths, minlength=room + 1), room)
    order = np.argsort(lengths, kind="stable")
    ends = np.cumsum(np.bincount(lengths, minlength=room + 1))
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    first = 0
    for filling, times in bins:
        at = 0
        for size in filling:
            ends[size] -= times
            own = order[ends[size] : ends[size] + times]
            sequence[own], offset[own] = first + np.arange(times), at
            at += size
        first += times
    return sequence, offset


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (4 bytes each, little-endian) of every piece.

    A text's ids are followed by ``end_id``; a null or empty text is that id
    alone.  The first piece of a long text takes what full pieces leave over.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=ENCODED_BYTES):
            ids, bounds = piece_tokenizer(tokenizer).encode(part.data, part.offsets, end_id)
            sizes = np.diff(bounds)
            pieces = -(-sizes // room)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            end = sizes[doc] - (pieces[doc] - 1 - piece) * room
            start = np.maximum(end - room, 0)
            start[piece > 0] = end[piece > 0] - room
            raw = ids.astype("<u4").tobytes()
            spans = zip((4 * (bounds[doc] + start)).tolist(), (4 * (bounds[doc] + end)).tolist(), strict=True)
            yield pa.record_batch(
                {
                    "doc_id": part.rows["doc_id"].take(pa.array(doc)),
                    "piece": pa.array(piece.astype(np.int32)),
                    "start": pa.array(start),
                    "length": pa.array(end - start),
                    "ids": pa.array([raw[a:b] for a, b in spans], pa.binary()),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def pack_pieces(pieces: DataFrame, room: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``room``.

    The pieces are stored once in the shared checkpoint folder and packed in
    sorted order, so that a repeated task places them alike.
    """
    shared_dir(pieces.sparkSession)
    with small_batches(pieces.sparkSession):
        pieces = pieces.checkpoint()
    groups = max(1, -(-pieces.count() // group_pieces))
    schema = StructType(pieces.schema.fields).add("sequence_id", "long").add("offset", "long")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [b for b in batches if b.num_rows]
        if own:
            rows = pa.Table.from_batches(own)
            rows = rows.sort_by([(c, "ascending") for c in ("doc_id", "piece", "start", "length")])
            sequence, offset = pack_lengths(rows["length"].to_numpy(), room)
            rows = rows.append_column("sequence_id", pa.array(sequence + (TaskContext.get().partitionId() << 40)))
            yield from rows.append_column("offset", pa.array(offset)).to_batches(max_chunksize=10_000)

    spread = F.xxhash64("doc_id", "piece", "start", "length")
    return pieces.repartition(groups, spread).mapInArrow(pack, schema)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Every piece of ``docs`` with its place in the packed sequences and a checksum of its ids."""
    pieces = cut_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))
