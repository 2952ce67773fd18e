import hashlib
import math
import re
from collections import Counter
from fractions import Fraction

import pyarrow as pa

from adpulse.llm import repeated_passages
from adpulse.llm.backoff_scores import backoff_scores
from adpulse.llm.mixing import mix_sources, share_by_weight, take_mix
from adpulse.llm.repeated_passages import remove_repeated
from adpulse.llm.sieve import sieve

from .helpers import documents, odd_texts, prose


def test_scores_match_counts(spark):
    texts = [*odd_texts(), *(prose(k, 50) for k in range(6)), prose(2, 50)]
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    one = Counter(w for ws in words for w in ws)
    two = Counter(p for ws in words for p in zip(ws, ws[1:]))
    expected = []
    for ws in words:
        score = sum(
            math.log(two[v, w] / one[v]) if v and two[v, w] > 1 else math.log(one[w] / one.total() * (0.4 if v else 1))
            for v, w in zip([None, *ws], ws)
        )
        expected.append((len(ws), round(score, 6)))
    rows = backoff_scores(documents(spark, texts), slice_text=5000).orderBy("doc_id").collect()
    assert [(r["n_words"], round(r["log_score"], 6)) for r in rows] == expected


def _without_repeats(texts, n):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + n] for d in data for i in range(len(d) - n + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - n + 1):
            if seen[d[i : i + n]] > 1:
                gone[i : i + n] = b"\1" * n
        yield len(d), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).digest()


def test_repeated_passages_match_every_string(spark):
    shared = prose(9, 30)
    texts = [*odd_texts()[:6], "ab" * 300, *(f"{prose(k, 25)} {shared} {prose(k + 50, 9)}" for k in range(5)), shared[3:], "x" * 99, "x" * 100]
    rows = remove_repeated(documents(spark, texts), length=100).orderBy("doc_id").collect()
    found = [(r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).digest()) for r in rows]
    assert found == list(_without_repeats(texts, 100))


def test_passage_of_many_documents_fits_into_groups(spark, monkeypatch):
    most, stretches = 1 << 14, repeated_passages._stretches

    def bounded(length):
        compare = stretches(length)

        def check(group):
            held = sum(map(len, group["bytes"].to_pylist()))
            assert held <= most, f"a group holds {held} bytes"
            return compare(group)

        return check

    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", most)
    monkeypatch.setattr(repeated_passages, "_stretches", bounded)
    shared = prose(9, 40)
    texts = [f"{prose(k % 290, 25)} {shared} {prose(k % 290 + 500, 20)}" for k in range(300)]
    texts += ["ab" * 3000, shared[7:], shared[:-9], prose(800, 25), None, prose(801, 20) + prose(801, 20)]
    rows = remove_repeated(documents(spark, texts), length=100).orderBy("doc_id").collect()
    found = [(r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).digest()) for r in rows]
    assert found == list(_without_repeats(texts, 100))


def test_strings_of_a_common_passage_are_looked_up_at_their_ends(spark, monkeypatch):
    joined = repeated_passages.joined_stretches

    def few(rows):
        texts = len(set(rows["key"].to_pylist()))
        assert rows.num_rows <= 8 * texts, f"{rows.num_rows} rows for {texts} texts"
        return joined(rows)

    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", 1 << 14)
    monkeypatch.setattr(repeated_passages, "joined_stretches", few)
    shared = prose(9, 40)
    texts = [f"{prose(k, 25)} {shared} {prose(k + 500, 20)}" for k in range(300)]
    rows = remove_repeated(documents(spark, texts), length=100).orderBy("doc_id").collect()
    found = [(r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).digest()) for r in rows]
    assert found == list(_without_repeats(texts, 100))


def test_copies_do_not_make_an_anchor_crowded(spark, monkeypatch):
    def none(length):
        raise AssertionError("strings are counted one by one")

    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", 1 << 14)
    monkeypatch.setattr(repeated_passages, "_strings", none)
    shared = prose(9, 40)
    texts = [f"{prose(k % 9, 25)} {shared} {prose(k % 9 + 500, 20)}" for k in range(300)]
    texts += [f"{prose(k, 25)} {shared[3 * k - 60 :]}" for k in range(20, 28)]
    rows = remove_repeated(documents(spark, texts), length=100).orderBy("doc_id").collect()
    found = [(r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).digest()) for r in rows]
    assert found == list(_without_repeats(texts, 100))


def test_chance_hits_of_a_full_bitmap_remove_nothing(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", 1 << 14)
    monkeypatch.setattr(repeated_passages, "sieve", lambda keys, column: sieve(keys, column, bits=15) | 0x77)
    shared = prose(9, 40)
    texts = [f"{prose(k % 290, 25)} {shared[k % 7 :]} {prose(k % 290 + 500, 20)}" for k in range(300)]
    rows = remove_repeated(documents(spark, texts), length=100).orderBy("doc_id").collect()
    found = [(r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).digest()) for r in rows]
    assert found == list(_without_repeats(texts, 100))


def test_shares_stop_at_the_limit_and_add_up():
    assert share_by_weight([10, 100, 100], [3, 1, 2], Fraction(210), 2) == [20, Fraction(190, 3), Fraction(380, 3)]
    assert share_by_weight([], [], Fraction(0), 2) == []


def test_mix_comes_near_its_targets(spark):
    rows = [(k, prose(k, 1 + k % 9), f"s{k % 3}" if k % 7 else None, k) for k in range(600)] + [(1, None, None, 0), (2, "", "t", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int")
    mixed = mix_sources(docs).toPandas()
    assert len(mixed) == len(rows) and (mixed.taken <= 2 * mixed["size"]).all()
    for _, own in mixed.groupby("source", dropna=False):
        assert own.source_size.iloc[0] == own["size"].sum() and abs(own.taken.sum() - own.target.iloc[0]) <= 5
    assert take_mix(docs.drop("target")).count() == (mixed.taken[mixed["size"] > 0] // mixed["size"][mixed["size"] > 0]).sum()


def test_neighbouring_stretches_of_a_text_become_one():
    rows = [(2, 0, 5, 9), (1, 0, 0, 10), (1, 0, 10, 12), (1, 0, 3, 4), (1, 1, 12, 15), (1, 0, 13, 14), (2, 0, 5, 9)]
    table = pa.table({c: pa.array(x, pa.int64()) for c, x in zip(("key", "check", "start", "end"), zip(*rows, strict=True), strict=True)})
    found = repeated_passages.joined_stretches(table)
    assert [tuple(r.values()) for r in found.to_pylist()] == [(1, 0, 0, 12), (1, 0, 13, 14), (1, 1, 12, 15), (2, 0, 5, 9)]
