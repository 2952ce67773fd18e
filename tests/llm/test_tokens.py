import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from adpulse.llm import packing
from adpulse.llm.id_coder import CorruptBlock, decode_block, encode_block
from adpulse.llm.packing import complete_bins, cut_documents, pack_lengths, pack_pieces
from adpulse.llm.token_files import read_token_files, write_token_files
from adpulse.llm.tokens import tokenizer_file

from .helpers import documents, odd_texts, prose


def _ids(name, text, end):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize("n", [0, 1, 511, 513, 20000])
def test_blocks_round_trip(n):
    ids = np.random.default_rng(n).zipf(1.3, n) % 50000
    block = encode_block(ids, 50000)
    assert np.array_equal(decode_block(block), ids)


# The last byte, and the lowest byte of the number of ids in the header; both are damaged on purpose.
@pytest.mark.parametrize("at", [-1, 4])
def test_damaged_block_is_refused(at):
    block = bytearray(encode_block(np.arange(900), 1000))
    block[at] ^= 1
    with pytest.raises(CorruptBlock):
        decode_block(bytes(block))


def test_token_files_hold_whole_texts_in_order(spark, scratch):
    texts = odd_texts()
    docs = documents(spark, texts, ids=[*range(len(texts) - 2, 0, -1), None, 5])
    write_token_files(docs, f"{scratch}/ids", tokenizer_file("word_bpe_49k.json"), 1, 49408, block_ids=700)
    rows = sorted(read_token_files(spark, f"{scratch}/ids").collect(), key=lambda r: r["start"])
    found = [np.frombuffer(r["ids"], "<u4").tolist() for r in rows]
    expected = {}
    for row in docs.collect():
        expected.setdefault(row["doc_id"], []).append(_ids("word_bpe_49k.json", row["text"], 1))
    keys = [(r["doc_id"] is not None, r["doc_id"] or 0) for r in rows]
    assert keys == sorted(keys)
    assert [r["start"] for r in rows] == [sum(map(len, found[:k])) for k in range(len(found))]
    assert sorted(zip(map(str, (r["doc_id"] for r in rows)), found)) == sorted((str(k), x) for k, v in expected.items() for x in v)


def test_empty_table_gives_no_documents(spark, scratch):
    write_token_files(documents(spark, []), f"{scratch}/none", tokenizer_file("word_bpe_49k.json"), 1, 49408)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def _fewest(lengths, room):
    """Fewest sequences by trying every placement of a few pieces."""
    best = len(lengths)

    def place(k, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if k == len(lengths):
            best = len(bins)
            return
        for i, used in enumerate(bins):
            if used + lengths[k] <= room:
                place(k + 1, [*bins[:i], used + lengths[k], *bins[i + 1 :]])
        place(k + 1, [*bins, lengths[k]])

    place(0, [])
    return best


@pytest.mark.parametrize("seed", range(12))
def test_bin_completion_finds_the_fewest_sequences(seed):
    lengths = np.sort(np.random.default_rng(seed).integers(1, 20, 9))[::-1]
    bins = complete_bins(np.bincount(lengths, minlength=21), 20)
    assert sum(times for _, times in bins) == _fewest(lengths.tolist(), 20)


def test_sequences_of_many_pieces_are_searched():
    counts = np.zeros(1025, np.int64)
    counts[[150, 190]] = 125_000
    bins = complete_bins(counts, 1024)
    assert sum(times for _, times in bins) == 41_667
    assert all(sum(times * f.count(n) for f, times in bins) == 125_000 for n in (150, 190))


def test_pieces_lie_side_by_side():
    lengths = np.random.default_rng(3).integers(1, 1025, 5000)
    sequence, offset = pack_lengths(lengths, 1024)
    for s in range(sequence.max() + 1):
        own = np.argsort(offset[sequence == s])
        ends = np.cumsum(lengths[sequence == s][own])
        assert offset[sequence == s][own].tolist() == [0, *ends[:-1]] and ends[-1] <= 1024
    assert sequence.max() + 1 <= -(-lengths.sum() // 1024) * 1.01 + 1


def test_only_long_documents_are_cut(spark):
    docs = documents(spark, [*odd_texts(), prose(4, 900)])
    pieces = pack_pieces(cut_documents(docs, tokenizer_file("byte_bpe_50k.json"), 2)).toPandas()
    for row in docs.collect():
        own = pieces[pieces.doc_id == row["doc_id"]].sort_values("piece")
        ids = np.array(_ids("byte_bpe_50k.json", row["text"], 2), "<u4")
        assert b"".join(own.ids) == ids.tobytes() and zlib.crc32(b"".join(own.ids)) == zlib.crc32(ids)
        assert (own.length.iloc[1:] == 1024).all() and len(own) == -(-len(ids) // 1024)
        assert own.start.tolist() == [0, *own.length.cumsum().iloc[:-1]]
    assert pieces.groupby("sequence_id").length.sum().max() <= 1024


def test_workers_encode_few_texts_at_once(spark, monkeypatch):
    slices = packing.text_slices

    def few(batches, **limit):
        for part in slices(batches, **limit):
            rows, size = part.rows.num_rows, len(part.data)
            assert rows <= 1000 and (rows == 1 or size <= 1 << 19), f"{rows} texts of {size} bytes at once"
            yield part

    monkeypatch.setattr(packing, "text_slices", few)
    docs = spark.range(0, 6000, 1, 1).selectExpr("id doc_id", "repeat('river stone ', int(id % 4 * (id div 3000) * 80)) text")
    packed = packing.pack_documents(docs)
    assert packed.select("doc_id").distinct().count() == 6000
