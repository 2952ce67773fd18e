import os
import random

import pytest

from adpulse.functions.times import real_date
from adpulse.operators.identity import all_ids, identified_events
from adpulse.plans.identity import identity_changes_by_day
from adpulse.sources import component_store
from adpulse.sources.component_store import ComponentStore

from .helpers import sorted_rows


class Labels:
    """Smallest connected vertex of every vertex, by relabelling whole components."""

    def __init__(self):
        self.of = {}

    def link(self, a, b):
        low, high = sorted((self.of.setdefault(a, a), self.of.setdefault(b, b)))
        self.of = {v: low if label == high else label for v, label in self.of.items()}

    def changes(self, before):
        moved = [(label, self.of[v]) for v, label in before.items() if self.of[v] != label]
        return sorted((old, new, moved.count((old, new))) for old, new in set(moved))


def test_daily_updates_equal_one_run(spark, scratch):
    rng = random.Random(3)
    store, labels = ComponentStore(spark, os.path.join(scratch, "store"), "long"), Labels()
    for _ in range(10):
        links = [(rng.randrange(60), rng.randrange(60)) for _ in range(6)] + [(rng.randrange(60),) * 2]
        before = dict(labels.of)
        for a, b in links:
            labels.link(a, b)
        changed = store.update(spark.createDataFrame(links * 2, "src long, dst long"))
        assert sorted_rows(changed) == labels.changes(before)
        assert dict(store.components().collect()) == labels.of
    assert store.update(spark.createDataFrame(links, "src long, dst long")).isEmpty()
    assert dict(store.components().collect()) == labels.of


def test_an_update_that_dies_can_be_repeated(spark, scratch, monkeypatch):
    store = ComponentStore(spark, os.path.join(scratch, "store"))
    store.update(spark.createDataFrame([("b", "c")], "src string, dst string"))
    links = spark.createDataFrame([("a", "c"), ("d", "d")], "src string, dst string")

    def die(*_):
        raise OSError("made up: the machine is gone")

    with monkeypatch.context() as broken:
        broken.setattr(component_store, "create_text_file", die)
        with pytest.raises(OSError):
            store.update(links)
    assert dict(store.components().collect()) == {"b": "b", "c": "b"}
    assert sorted_rows(store.update(links)) == [("b", "a", 2)]
    assert dict(store.components().collect()) == {"a": "a", "b": "a", "c": "a", "d": "d"}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_changes_by_day_match_relabelling(spark, request, scratch, folder):
    data_dir = request.getfixturevalue(folder)
    events = identified_events(spark.read.parquet(f"{data_dir}/ad_events.parquet"))
    rows = events.where(real_date(events["requestdate"].substr(1, 10)).isNotNull())
    rows = rows.select(events["requestdate"].substr(1, 10).alias("day"), all_ids().alias("ids")).distinct().collect()
    labels, expected = Labels(), []
    for day in sorted({r["day"] for r in rows}):
        before = dict(labels.of)
        for row in rows:
            if row["day"] == day:
                for other in row["ids"]:
                    labels.link(row["ids"][0], other)
        expected += [(day, *change) for change in labels.changes(before)]
    path = os.path.join(scratch, "store")
    assert sorted_rows(identity_changes_by_day(spark, data_dir, path)) == expected
    assert dict(ComponentStore(spark, path).components().collect()) == labels.of
