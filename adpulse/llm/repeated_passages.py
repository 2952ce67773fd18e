"""Removing passages that occur more than once in a corpus, byte for byte.

Every string of ``length`` bytes that starts in two places is found, and all
bytes it covers are removed.

1. Texts are cut into fragments where the anchor of the strings changes, see
   :mod:`adpulse.llm.fragments`.  Equal strings have equal anchors, so only
   fragments whose anchor occurs twice need a closer look.  A bitmap of fixed
   size tells the tasks which ones may; what it lets through by chance is
   sorted in vain and changes nothing.
2. Fragments meet by anchor, in groups of bounded size.  Those of a group are
   joined to one string, whose suffixes are put in order by induced sorting,
   see :mod:`adpulse.llm.suffix_order`.  Suffixes with a long common prefix
   are neighbours then.
3. Anchors with more fragments than a group may hold, as around a passage of
   very many documents, have their fragments counted by hash first.  Those that
   occur twice repeat as a whole.  One copy of each different fragment is left,
   and where a group can hold these, they are sorted as above.  Otherwise their
   strings are counted by hash, and only the ends of a run of strings look up
   their counts.  What repeats then meets again by the slice of text it was cut
   from, where neighbouring pieces become one stretch.
4. The repeated stretches return to their documents.

Equal fragments of one slice of text travel once, with all their places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.fragments import passages
from adpulse.llm.sieve import passes, sieve
from adpulse.llm.suffix_order import suffix_order
from adpulse.llm.texts import SubstringHashes, text_slices
from adpulse.session import shared_dir
from adpulse.sources.tables import read_table

GROUP_BYTES = 4 << 20
# Most of a group that the fragments of one anchor may take, so that groups are of similar size.
ANCHOR_SHARE = 4
# A stretch of the text with these hashes.
STRETCH = "key long, check int, start long, end long"


def _repeats(ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which range each step belongs to, and its place there, for ranges of these sizes."""
    own = np.repeat(np.arange(len(ranges)), ranges)
    return own, np.arange(len(own)) - np.repeat(np.cumsum(ranges) - ranges, ranges)


def _anchors(length: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            anchors, seen = np.unique(passages(part.data, part.offsets, length)[2], return_counts=True)
            yield pa.record_batch({"anchor": pa.array(anchors.astype(np.int64)), "seen": pa.array(seen)})

    return count


def _fragments(length: int, repeated: np.ndarray, groups: int, crowded: np.ndarray | None = None, of_crowded: bool = False):
    """Fragments whose anchor may be repeated; with a ``crowded`` bitmap only those it lets through, or only the others."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, part in enumerate(text_slices(batches)):
            first, starts, anchors = passages(part.data, part.offsets, length)
            open_ = passes(repeated, anchors)
            if crowded is not None:
                open_ &= passes(crowded, anchors) == of_crowded
            first, size, anchors = first[open_], starts[open_] + length - 1, anchors[open_]
            same = SubstringHashes(part.data).of(first, first + size)
            _, one, which = np.unique(same, return_index=True, return_inverse=True)
            order = np.argsort(which, kind="stable")
            ends = np.concatenate([[0], np.cumsum(np.bincount(which, minlength=len(one)))]).astype(np.int32)
            text = np.searchsorted(part.offsets, first[order], "right") - 1
            raw = part.data.tobytes()
            rows = pa.record_batch(
                {
                    "bucket": pa.array((anchors[one] % np.uint64(groups)).astype(np.int32)),
                    "anchor": pa.array(anchors[one].astype(np.int64)),
                    "bytes": pa.array([raw[a : a + n] for a, n in zip(first[one].tolist(), size[one].tolist(), strict=True)], pa.binary()),
                    "key": pa.ListArray.from_arrays(ends, part.rows["key"].take(pa.array(text))),
                    "check": pa.ListArray.from_arrays(ends, part.rows["check"].take(pa.array(text))),
                    "start": pa.ListArray.from_arrays(ends, pa.array(first[order] - part.offsets[text])),
                    "slice": pa.array(np.full(len(one), task + number)),
                }
            )
            for k in range(0, rows.num_rows, 5000):
                yield rows.slice(k, 5000)

    return cut


def repeated_starts(fragments: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Fragment and offset of every ``length``-byte string that also starts elsewhere in ``fragments``."""
    sizes = np.array([len(x) for x in fragments]) + 1
    # Fragments end with a symbol below all bytes, the text with the smallest one.
    text = np.frombuffer(b"\0".join(fragments) + b"\0\0", np.uint8).astype(np.int16) + 2
    text[np.cumsum(sizes) - 1] = 1
    text[-1] = 0
    whole = np.zeros(len(text), bool)
    own, place = _repeats(sizes)
    whole[: len(own)] = place < sizes[own] - length
    order = suffix_order(text, length)
    order = order[whole[order]]
    strings = SubstringHashes(text).of(order, order + length)
    equal = np.concatenate([[False], strings[1:] == strings[:-1], [False]])
    found = np.sort(order[equal[1:] | equal[:-1]])
    return own[found], place[found]


def _stretches(length: int):
    """Repeated stretches of the fragments of one group, at all their places."""

    def compare(group: pa.Table) -> pa.Table:
        rows = group.combine_chunks()
        pieces, anchors = rows["bytes"].to_pylist(), rows["anchor"].to_numpy()
        number: dict[bytes, int] = {}
        which = np.array([number.setdefault(x, len(number)) for x in pieces])
        places = rows["start"].combine_chunks()
        places = pa.concat_arrays(places.chunks) if isinstance(places, pa.ChunkedArray) else places
        count = places.value_lengths().to_numpy(zero_copy_only=False)
        distinct = list(number)
        times = np.bincount(which, count, len(distinct))
        anchor = np.zeros(len(distinct), np.int64)
        anchor[which] = anchors
        _, kind, kinds = np.unique(anchor, return_inverse=True, return_counts=True)
        sizes = np.array([len(x) for x in distinct])
        # Fragments that occur twice repeat as a whole; others are compared with those of their anchor.
        fragment, begin, end = [np.flatnonzero(times > 1)], [np.zeros(int((times > 1).sum()), np.int64)], [sizes[times > 1]]
        mixed = np.flatnonzero(kinds[kind] > 1)
        if len(mixed):
            own, start = repeated_starts([distinct[k] for k in mixed.tolist()], length)
            once = times[mixed[own]] == 1
            own, start = own[once], start[once]
            head = np.ones(len(own), bool)
            head[1:] = (own[1:] != own[:-1]) | (start[1:] != start[:-1] + 1)
            tail = np.append(head[1:], True)[: len(own)]
            fragment.append(mixed[own[head]])
            begin.append(start[head])
            end.append(start[tail] + length)
        fragment, begin, end = map(np.concatenate, (fragment, begin, end))
        order = np.argsort(fragment, kind="stable")
        runs = np.bincount(fragment, minlength=len(distinct))
        firsts = np.cumsum(runs) - runs
        # Every place of a fragment has all its stretches.
        place_fragment = np.repeat(which, count)
        place, step = _repeats(runs[place_fragment])
        run = order[firsts[place_fragment[place]] + step]
        start = places.flatten().to_numpy()[place]
        flat = {n: pa.concat_arrays([c.flatten() for c in rows[n].chunks]) for n in ("key", "check")}
        taken = pa.array(place)
        return pa.table(
            {
                "key": flat["key"].take(taken),
                "check": flat["check"].take(taken),
                "start": start + begin[run],
                "end": start + end[run],
            }
        )

    return compare


def joined_stretches(rows: pa.Table) -> pa.Table:
    """One row for each run of overlapping or touching stretches of a text."""
    key, check, start, end = (rows[c].to_numpy() for c in ("key", "check", "start", "end"))
    order = np.lexsort((start, check, key))
    key, check, start, end = key[order], check[order], start[order], end[order]
    other = np.ones(len(key), bool)
    other[1:] = (key[1:] != key[:-1]) | (check[1:] != check[:-1])
    # Texts are laid out one after the other, so that the furthest end so far never comes from another one.
    shift = np.cumsum(other) * (end.max(initial=0) + 1)
    reached = np.maximum.accumulate(end + shift)
    head = other.copy()
    head[1:] |= (start + shift)[1:] > reached[:-1]
    tail = np.append(head[1:], True)[: len(head)]
    return pa.table({"key": key[head], "check": check[head], "start": start[head], "end": (reached - shift)[tail]})


def _joined_fragments(rows: pa.Table) -> pa.Table:
    """:func:`joined_stretches` of whole fragments at all their places."""
    rows = rows.combine_chunks()
    size = np.repeat(rows["size"].to_numpy(), pc.list_value_length(rows["start"]).to_numpy())
    places = {c: pa.concat_arrays([x.flatten() for x in rows[c].chunks]) for c in ("key", "check", "start")}
    return joined_stretches(pa.table(places | {"end": places["start"].to_numpy() + size}))


def _strings(length: int):
    """Hashes of the ``length``-byte strings of all fragments, with their number in a slice of these."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "bytes"):
            own, place = _repeats(part.lengths - length + 1)
            start = part.offsets[own] + place
            strings, seen = np.unique(SubstringHashes(part.data).of(start, start + length), return_counts=True)
            yield pa.record_batch({"string": pa.array(strings.astype(np.int64)), "seen": pa.array(seen)})

    return cut


def _string_places(length: int, repeated: np.ndarray, ends: bool = False):
    """The strings that may be ``repeated``, with their places; with ``ends`` only the first and last of neighbouring ones."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "bytes"):
            own, place = _repeats(part.lengths - length + 1)
            start = part.offsets[own] + place
            strings = SubstringHashes(part.data).of(start, start + length)
            open_ = np.flatnonzero(passes(repeated, strings))
            bound = np.ones(len(open_) + 1, bool)
            bound[1:-1] = (np.diff(open_) > 1) | (np.diff(own[open_]) > 0)
            run = np.cumsum(bound[:-1]) - 1
            more = np.bincount(run)[run] > 2
            if ends:
                outer = bound[1:] | bound[:-1]
                open_, more = open_[outer], more[outer]
            own, start = own[open_], part.rows["start"].to_numpy()[own[open_]] + place[open_]
            yield pa.record_batch(
                {
                    "string": pa.array(strings[open_].astype(np.int64)),
                    "fragment": part.rows["fragment"].take(pa.array(own)),
                    "more": pa.array(more),
                    "key": part.rows["key"].take(pa.array(own)),
                    "check": part.rows["check"].take(pa.array(own)),
                    "start": pa.array(start),
                    "end": pa.array(start + length),
                    "slice": part.rows["slice"].take(pa.array(own)),
                }
            )

    return cut


def _single_stretches(length: int):
    """Repeated stretches of those fragments of one anchor that occur once; all its different fragments are given."""

    def compare(group: pa.Table) -> pa.Table:
        own, start = repeated_starts(group["bytes"].to_pylist(), length)
        once = group["times"].to_numpy()[own] == 1
        own, start = own[once], start[once]
        place = group["start"].to_numpy()[own] + start
        rows = {c: group[c].take(pa.array(own)) for c in ("key", "check")}
        return joined_stretches(pa.table(rows | {"start": place, "end": place + length}))

    return compare


def _crowded_stretches(pieces: DataFrame, length: int, limit: int) -> DataFrame:
    """What :func:`_stretches` finds, without bringing more than ``limit`` fragments of an anchor together."""
    pieces = pieces.withColumn("fragment", F.xxhash64("bytes")).drop("bucket").checkpoint()
    one = F.struct("anchor", "bytes", "slice", *(F.col(c)[0].alias(c) for c in ("key", "check", "start")))
    distinct = pieces.groupBy("fragment").agg(F.sum(F.size("start")).alias("times"), F.first(one).alias("one"))
    distinct = distinct.select("fragment", "times", "one.*").checkpoint()
    copied = distinct.where("times > 1").select("fragment")
    whole = pieces.join(copied, "fragment", "left_semi").select("slice", "key", "check", "start", F.length("bytes").alias("size"))
    whole = whole.groupBy("slice").applyInArrow(_joined_fragments, STRETCH)
    # Few rows: each stands for over ``limit`` fragments.
    many = distinct.groupBy("anchor").count().where(F.col("count") > limit).select("anchor").checkpoint()
    few = distinct.join(F.broadcast(many), "anchor", "left_anti").select("anchor", "times", "bytes", "key", "check", "start")
    found = whole.union(few.groupBy("anchor").applyInArrow(_single_stretches(length), STRETCH))
    if many.isEmpty():
        return found
    return found.union(_counted_stretches(distinct.join(F.broadcast(many), "anchor", "left_semi"), length))


def _counted_stretches(distinct: DataFrame, length: int) -> DataFrame:
    """What :func:`_single_stretches` finds, by counting the strings of all ``distinct`` fragments."""
    strings = distinct.select("bytes").mapInArrow(_strings(length), "string long, seen long")
    strings = strings.groupBy("string").agg(F.sum("seen").alias("seen")).where("seen > 1").checkpoint()
    single = distinct.where("times = 1").select("fragment", "bytes", "slice", "key", "check", "start")
    bitmap, schema = sieve(strings, "string"), f"string long, fragment long, more boolean, {STRETCH}, slice long"
    # All strings of a fragment overlap, as they hold its anchor: the ends of a run cover what is between them.
    ends = single.mapInArrow(_string_places(length, bitmap, ends=True), schema).join(strings, "string", "left").checkpoint()
    # Where an end has passed the bitmap by chance, the run may still begin or stop further inside.
    unsure = ends.where("seen is null and more").select("fragment").distinct()
    inside = single.join(unsure, "fragment", "left_semi").mapInArrow(_string_places(length, bitmap), schema)
    parts = ends.where("seen is not null").drop("seen").unionByName(inside.join(strings, "string", "left_semi"))
    return parts.select("slice", "key", "check", "start", "end").groupBy("slice").applyInArrow(joined_stretches, STRETCH)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        raw, removed, spans, kept = part.data.tobytes(), [], [], []
        for at, n, stretches in zip(part.offsets.tolist(), part.lengths.tolist(), part.rows["stretches"].to_pylist(), strict=False):
            rest, done, gone, runs = [], 0, 0, 0
            for stretch in sorted((s["start"], s["end"]) for s in stretches or ()):
                start, end = stretch
                if start > done or not runs:
                    rest.append(raw[at + done : at + start])
                    runs += 1
                    done = start
                if end > done:
                    gone += end - done
                    done = end
            rest.append(raw[at + done : at + n])
            removed.append(gone)
            spans.append(runs)
            kept.append(b"".join(rest))
        yield pa.record_batch(
            {
                "doc_id": part.rows["doc_id"].cast(pa.int64()),
                "n_bytes": pa.array(part.lengths),
                "n_removed": pa.array(removed, pa.int64()),
                "n_spans": pa.array(spans, pa.int64()),
                "kept": pa.array(kept, pa.binary()),
            }
        )


def remove_repeated(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` of every row of ``docs``.

    Texts are UTF-8 bytes, null is empty.  Every byte covered by a string of
    ``length`` bytes that also starts anywhere else, in the same text or
    another, is removed, including the first copy; ``n_spans`` counts the
    stretches removed and ``kept`` has the other bytes.  Repeated rows remove
    each other.
    """
    shared_dir(docs.sparkSession)
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"), F.hash("text").alias("check"))
    counts = docs.select("text").mapInArrow(_anchors(length), "anchor long, seen long")
    repeated = counts.groupBy("anchor").agg(F.sum("seen").alias("seen")).where("seen > 1")
    repeated = repeated.checkpoint()
    fragment_bytes = 3 * length // 2
    fragments, most = repeated.agg(F.sum("seen"), F.max("seen")).first()
    groups = max(1, (fragments or 0) * fragment_bytes // GROUP_BYTES)
    limit = GROUP_BYTES // ANCHOR_SHARE // fragment_bytes
    open_, crowded = sieve(repeated, "anchor"), None
    if (most or 0) > limit:
        crowded = sieve(repeated.where(F.col("seen") > limit), "anchor")
    texts = keyed.select("text", "key", "check")
    schema = "bucket int, anchor long, bytes binary, key array<long>, check array<int>, start array<long>, slice long"
    pieces = texts.mapInArrow(_fragments(length, open_, groups, crowded), schema)
    found = pieces.groupBy("bucket").applyInArrow(_stretches(length), STRETCH)
    if crowded is not None:
        pieces = texts.mapInArrow(_fragments(length, open_, groups, crowded, of_crowded=True), schema)
        found = found.union(_crowded_stretches(pieces, length, limit))
    stretches = found.groupBy("key", "check").agg(F.collect_set(F.struct("start", "end")).alias("stretches"))
    stretches = stretches.select([F.col(c).alias(c) for c in stretches.columns])
    joined = keyed.join(stretches, ["key", "check"], "left").select("doc_id", "text", "stretches")
    return joined.mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that repeat."""
    rest = remove_repeated(read_table(spark, data_dir, "documents"))
    return rest.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
