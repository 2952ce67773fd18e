import os

from pyspark.sql import functions as F

from adpulse.operators.profiles import encode_profiles, merge_tag_weights
from adpulse.operators.reports import area_report
from adpulse.operators.visits import add_slots, visit_slots, visits
from adpulse.plans.profiles import user_tag_rows
from adpulse.sources.profile_store import ProfileStore
from adpulse.sources.tables import read_table
from adpulse.streaming.area_report import latest_area_report, start_area_report_stream
from adpulse.streaming.profiles import start_profile_stream
from adpulse.streaming.visits import latest_visits, start_visit_stream

from .helpers import event_rows, sorted_rows


def _split_events(spark, data_dir, folder, parts):
    """Write the event table as ``parts`` files, returned in order."""
    events = read_table(spark, data_dir, "ad_events")
    pieces = events.randomSplit([1.0] * parts, seed=11)
    paths = []
    for i, piece in enumerate(pieces):
        path = os.path.join(folder, f"part{i}")
        piece.coalesce(1).write.parquet(path)
        paths.append(next(p for p in os.listdir(path) if p.endswith(".parquet")))
        paths[-1] = os.path.join(path, paths[-1])
    return events, paths


def _stage(paths, source):
    os.makedirs(source, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(source, os.path.basename(os.path.dirname(p)) + ".parquet"))


def _close(a, b):
    key = ["provincename", "cityname"]
    ra, rb = sorted_rows(a.select(*a.columns), *key), sorted_rows(b.select(*a.columns), *key)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert x[:9] == y[:9]
        assert abs(x[9] - y[9]) < 1e-6 and abs(x[10] - y[10]) < 1e-6


def test_area_stream_survives_restart(spark, sf_small, scratch):
    events, paths = _split_events(spark, sf_small, os.path.join(scratch, "parts"), 4)
    source, work = os.path.join(scratch, "source"), os.path.join(scratch, "work")
    _stage(paths[:2], source)

    def run():
        start_area_report_stream(
            spark, source, events.schema, f"{work}/checkpoint", f"{work}/snapshots", files_per_batch=1
        ).awaitTermination()

    run()
    _stage(paths[2:], source)
    run()
    run()
    _close(latest_area_report(spark, f"{work}/snapshots"), area_report(events))


def test_profile_stream_survives_restart(spark, sf_small, scratch):
    events, paths = _split_events(spark, sf_small, os.path.join(scratch, "parts"), 5)
    day = "20260301"
    old = read_table(spark, sf_small, "profile_store")
    stream_store = ProfileStore.create(spark, os.path.join(scratch, "s1"), old)
    batch_store = ProfileStore.create(spark, os.path.join(scratch, "s2"), old)
    source, work = os.path.join(scratch, "source"), os.path.join(scratch, "work")

    def run():
        start_profile_stream(
            spark, source, events.schema, lambda b: user_tag_rows(spark, sf_small, events=b),
            stream_store, day, work, files_per_batch=1, compact_every=2,
        ).awaitTermination()

    # five one-file batches with a base every two: batches 2 and 4 start from bases
    _stage(paths[:2], source)
    run()
    _stage(paths[2:], source)
    run()
    bases = sorted(n for n in os.listdir(os.path.join(work, "bases")) if n.startswith("upto="))
    assert bases == ["upto=1", "upto=3"]
    batch_store.upsert(encode_profiles(merge_tag_weights(user_tag_rows(spark, sf_small), "user_id")), day)
    assert sorted_rows(stream_store.read_day(day), "user_id") == sorted_rows(batch_store.read_day(day), "user_id")
    assert stream_store.read().where(F.col("day") != day).count() == old.where(F.col("day") != day).count()


def test_stream_reads_a_table_stored_as_a_folder(spark, sf_small, scratch):
    from adpulse.plans.streams import event_source, stream_report_area

    events = read_table(spark, sf_small, "ad_events")
    data_dir = os.path.join(scratch, "data")
    events.repartition(3).write.parquet(os.path.join(data_dir, "ad_events.parquet"))
    assert event_source(spark, data_dir) == (os.path.join(data_dir, "ad_events.parquet"), None)
    assert event_source(spark, sf_small) == (sf_small, "ad_events.parquet")
    _close(stream_report_area(spark, data_dir, work_dir=os.path.join(scratch, "work")), area_report(events))


def test_profile_stream_starts_with_a_batch_of_unidentified_events(spark, sf_small, scratch):
    events = read_table(spark, sf_small, "ad_events").limit(50)
    blank = {c: F.lit("") for c in events.columns if c.startswith(("imei", "mac", "idfa", "openudid", "androidid"))}
    source, work = os.path.join(scratch, "source"), os.path.join(scratch, "work")
    store = ProfileStore(spark, os.path.join(scratch, "store"))
    for batch in (events.withColumns(blank), events):
        batch.coalesce(1).write.mode("append").parquet(source)
        start_profile_stream(
            spark, source, events.schema, lambda b: user_tag_rows(spark, sf_small, events=b),
            store, "20260301", work, compact_every=1, file_glob="*.parquet",
        ).awaitTermination()
    expected = encode_profiles(merge_tag_weights(user_tag_rows(spark, sf_small, events=events), "user_id"))
    assert sorted_rows(store.read_day("20260301").select("user_id", "tags")) == sorted_rows(expected)


def test_visits_are_the_same_in_any_order_and_after_a_restart(spark, sf_small, scratch):
    events, paths = _split_events(spark, sf_small, os.path.join(scratch, "parts"), 5)
    expected = sorted_rows(visits(visit_slots(events)))
    for order, first in ((paths, 2), (paths[::-1], 3)):
        work = os.path.join(scratch, f"work{first}")
        for part in (order[:first], order[first:]):
            _stage(part, f"{work}/source")
            start_visit_stream(spark, f"{work}/source", events.schema, f"{work}/state", files_per_batch=1, merge_every=2).awaitTermination()
        # A batch that is repeated after a failure replaces what its first try wrote.
        for name in ("4", ".4.crc"):
            os.remove(os.path.join(work, "state", "checkpoint", "commits", name))
        start_visit_stream(spark, f"{work}/source", events.schema, f"{work}/state", files_per_batch=1, merge_every=2).awaitTermination()
        assert sorted_rows(latest_visits(spark, f"{work}/state")) == expected


def test_a_late_event_joins_two_visits(spark):
    def rows(*times):
        return [{"imei": "1", "requestdate": f"2026-03-01 {t}"} for t in times]

    early = visit_slots(event_rows(spark, rows("10:00:00", "11:00:00")))
    late = visit_slots(event_rows(spark, rows("10:30:00") + [{"imei": "1", "requestdate": "soon"}, {"requestdate": "2026-03-01 10:00:00"}]))
    assert visits(early).count() == 2
    both = add_slots(early.union(late))
    assert sorted_rows(visits(both)) == [("imei:1", "2026-03-01 10:00:00", "2026-03-01 11:00:00", 3600, 3, 0)]
