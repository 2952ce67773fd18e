import math
import os
import random

import pytest

from adpulse.operators import profiles as P
from adpulse.operators.identity import busy_users
from adpulse.sources.profile_store import ProfileStore

from .helpers import event_rows, sorted_rows


# User ids and tag strings below are made up for the tests.
def test_store_upserts_by_day(spark, scratch):
    path = os.path.join(scratch, "store")
    empty = spark.createDataFrame([], "user_id string, tags string, day string")
    store = ProfileStore.create(spark, path, empty)

    def new(rows):
        return spark.createDataFrame(rows, "user_id string, tags string")

    store.upsert(new([("u1", "A,1"), ("u2", "B,1")]), "d1")
    store.upsert(new([("u1", "C,1")]), "d2")
    store.upsert(new([("u1", "A,2")]), "d1")
    expected = [("u1", "A,2", "d1"), ("u1", "C,1", "d2"), ("u2", "B,1", "d1")]
    assert sorted_rows(store.read(), "user_id", "day") == expected
    store.upsert(new([("u1", "A,2")]), "d1")
    assert sorted_rows(store.read(), "user_id", "day") == expected


def test_tags_of_busy_users_are_summed_apart(spark):
    rows = [("u", "a", 1)] * 50 + [("u", "b", 1), ("u", None, 2), ("v", "a", 1), ("v", "a", 1), ("w", "", 0), (None, "a", 3)]
    tags = spark.createDataFrame(rows, "user_id string, tag string, weight long")
    plain = sorted_rows(P.merge_tag_weights(tags, "user_id"))
    assert ("u", "a", 50) in plain and ("v", "a", 2) in plain
    assert sorted_rows(P.gathered_tag_weights(tags, "user_id", [])) == plain
    assert sorted_rows(P.gathered_tag_weights(tags, "user_id", ["u"])) == plain


def test_busy_users_would_fill_a_partition(spark):
    # Made-up ids: half of the events have a placeholder.
    events = event_rows(spark, [{"imei": "0" * 15 if k % 2 else "", "mac": f"m{k}"} for k in range(100)] + [{"imei": " "}])
    assert busy_users(events) == ["imei:" + "0" * 15]
    assert busy_users(event_rows(spark, [])) == []


def test_encode_sorts_by_tag_and_keeps_commas(spark):
    rows = spark.createDataFrame(
        [("u", "Knews", 2), ("u", "APPMaps", 1), ("u", "a,b", 3), ("v", "X", 0)], "user_id string, tag string, weight long"
    )
    got = {r.user_id: r.tags for r in P.encode_profiles(rows).collect()}
    assert got == {"u": "APPMaps,1,Knews,2,a,b,3", "v": "X,0"}


def test_top_tags_and_reach(spark):
    rows = spark.createDataFrame(
        [("u", t, w) for t, w in [("a", 1), ("b", 5), ("c", 5), ("d", 2), ("e", 2), ("f", 1), ("g", 9)]] + [("v", "a", 4)],
        "user_id string, tag string, weight long",
    )
    top = [(r.rank, r.tag) for r in P.top_tags(rows).where("user_id = 'u'").orderBy("rank").collect()]
    assert top == [(1, "g"), (2, "b"), (3, "c"), (4, "d"), (5, "e")]
    reach = {r.tag: (r.users, r.weight) for r in P.tag_reach(rows).collect()}
    assert reach["a"] == (2, 5)


def test_latest_profile(spark):
    store = spark.createDataFrame(
        [("u", "A,1", "20260222"), ("u", "B,1", "20260303"), ("v", "C,1", "20260301")], "user_id string, tags string, day string"
    )
    got = {r.user_id: (r.day, r.tags) for r in P.latest_profiles(store).collect()}
    assert got == {"u": ("20260303", "B,1"), "v": ("20260301", "C,1")}


def test_upsert_into_a_new_store(spark, scratch):
    store = ProfileStore(spark, os.path.join(scratch, "fresh"))
    assert store.read().count() == 0
    store.upsert(spark.createDataFrame([("u1", "A,1")], "user_id string, tags string"), "d1")
    assert sorted_rows(store.read()) == [("u1", "A,1", "d1")]


def _rows(spark, rows):
    return spark.createDataFrame(rows, "user_id string, tags string")


def test_an_upsert_writes_only_its_own_rows(spark, scratch):
    old = spark.range(100).selectExpr("concat('u', id) AS user_id", "'A,1' AS tags", "concat('d', id % 2) AS day")
    store = ProfileStore.create(spark, os.path.join(scratch, "store"), old)
    store.upsert(_rows(spark, [("u1", "B,2"), ("new", "C,3")]), "d1")
    newest = store.versions()["d1"][-1]
    assert spark.read.parquet(f"{store.path}/version={newest}").count() == 2
    assert len(store.versions()["d0"]) == 1
    got = {(r.user_id, r.day): r.tags for r in store.read().collect()}
    assert len(got) == 101 and got["u1", "d1"] == "B,2" and got["new", "d1"] == "C,3" and got["u3", "d1"] == "A,1"


def test_a_write_that_dies_changes_nothing(spark, scratch, monkeypatch):
    store = ProfileStore(spark, os.path.join(scratch, "store"))
    store.upsert(_rows(spark, [("u1", "A,1")]), "d1")

    def die(*_):
        raise OSError("made up: the machine is gone")

    with monkeypatch.context() as broken:
        broken.setattr(ProfileStore, "_commit", die)
        with pytest.raises(OSError):
            store.upsert(_rows(spark, [("u1", "lost,1")]), "d1")
    assert sorted_rows(ProfileStore(spark, store.path).read()) == [("u1", "A,1", "d1")]
    store.upsert(_rows(spark, [("u2", "B,1")]), "d1")
    assert sorted_rows(store.read()) == [("u1", "A,1", "d1"), ("u2", "B,1", "d1")]


def test_the_second_of_two_writers_fails(spark, scratch, monkeypatch):
    one, other = (ProfileStore(spark, os.path.join(scratch, "store")) for _ in range(2))
    commit = ProfileStore._commit

    def after_the_other(self, number, versions):
        monkeypatch.setattr(ProfileStore, "_commit", commit)
        other.upsert(_rows(spark, [("u2", "B,1")]), "d1")
        commit(self, number, versions)

    monkeypatch.setattr(ProfileStore, "_commit", after_the_other)
    with pytest.raises(FileExistsError):
        one.upsert(_rows(spark, [("u1", "A,1")]), "d1")
    assert sorted_rows(one.read()) == [("u2", "B,1", "d1")]


def test_many_versions_are_merged_and_deleted(spark, scratch):
    store = ProfileStore(spark, os.path.join(scratch, "store"), merge_after=2)
    for k in range(8):
        store.upsert(_rows(spark, [("u", f"A,{k}"), (f"u{k}", "B,1")]), "d1")
        assert len(store.versions()["d1"]) <= 2
    assert sorted_rows(store.read()) == [("u", "A,7", "d1")] + [(f"u{k}", "B,1", "d1") for k in range(8)]
    kept = [name for name in os.listdir(store.path) if name.startswith("version=")]
    assert len(kept) < 8


def _common(baskets, least):
    """Every common set and its users, grown by one tag at a time."""
    found, level = {}, {frozenset([tag]) for basket in baskets for tag in basket}
    while level:
        counts = {tags: sum(tags <= basket for basket in baskets) for tags in level}
        kept = {tags: n for tags, n in counts.items() if n >= least}
        found |= kept
        singles = {tag for tags in kept for tag in tags}
        level = {tags | {tag} for tags in kept for tag in singles - tags}
    return found


@pytest.mark.parametrize("users", [7, 30, 101])
def test_common_tag_sets(spark, users):
    rng = random.Random(users)
    baskets = [frozenset(t for t in "abcdefgH é" if rng.random() < 0.35) | {f"own{k}"} for k in range(users)]
    rows = [(f"u{k}", tag) for k, basket in enumerate(baskets) for tag in basket]
    counts = _common(baskets, -(-users // 10)) if users > 10 else _common(baskets, 1)
    expected = {}
    for tags, n in counts.items():
        if len(tags) > 1:
            expected[tuple(sorted(tags))] = (n, n / users / math.prod(counts[frozenset([t])] / users for t in tags))
    found = {tuple(r["tags"]): (r["users"], r["lift"]) for r in P.common_tag_sets(spark.createDataFrame(rows, "user_id string, tag string")).collect()}
    assert found.keys() == expected.keys()
    assert all(found[tags] == (n, pytest.approx(lift)) for tags, (n, lift) in expected.items())


def test_no_common_tags(spark):
    assert P.common_tag_sets(spark.createDataFrame([], "user_id string, tag string")).isEmpty()


def test_lookalikes_compute_the_profiles_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def profile(row):
        computed.add(1)
        return row

    rows = [("seed", "a", 3), ("seed", "b", 4), ("like", "a", 6), ("like", "b", 8), ("half", "a", 1), ("none", "c", 2), (None, "a", 1)]
    profiles = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(profile), "user_id string, tag string, weight long")
    found = dict(P.lookalike_scores(profiles, spark.createDataFrame([("seed",), ("gone",)], "user_id string")).collect())
    assert found == {"like": pytest.approx(1.0), "half": pytest.approx(0.6), "none": 0.0}
    assert computed.value == len(rows)
