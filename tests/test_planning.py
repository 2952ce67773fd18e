"""App plans and user segments against plain versions, and the nightly run."""

import os
import random
from collections import Counter

import numpy as np
from adpulse.operators.segments import segment_users
from adpulse.plans import audience, nightly, reports
from adpulse.plans import profiles as plans

from .helpers import sorted_rows
from .oracle import assert_matches_sql


def greedy(reach, k):
    rows, seen = [], set()
    for rank in range(1, k + 1):
        name = min(reach, key=lambda a: (-len(reach[a] - seen), a), default=None)
        if name is None or not reach[name] - seen:
            break
        new = len(reach[name] - seen)
        seen |= reach[name]
        rows.append((rank, name, len(reach[name]), new, len(seen)))
    return rows


def test_app_plan_of_odd_events(spark, odd_dir):
    rows = sorted_rows(audience.plan_app_reach(spark, odd_dir), "rank")
    assert [r[3] for r in rows] == sorted((r[3] for r in rows), reverse=True)
    assert rows[0][2] == rows[0][3] == rows[0][4]


def plain_spread(x, k, rng):
    """Spread that k-means reaches from k random users."""
    centres, own = x[rng.choice(len(x), k, replace=False)], None
    while True:
        far = ((x[:, None] - centres) ** 2).sum(2)
        new = far.argmin(1)
        if own is not None and (new == own).all():
            return far.min(1).sum()
        own = new
        centres = np.array([x[own == c].mean(0) if (own == c).any() else centres[c] for c in range(k)])


def unit_vectors(rows):
    users, tags = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    x = np.zeros((len(users), len(tags)))
    for user, tag, weight in rows:
        x[users.index(user), tags.index(tag)] = weight
    return users, x / np.linalg.norm(x, axis=1, keepdims=True)


def test_segments_are_as_tight_as_plain_ones(spark, sf_small):
    profiles = plans.profile_table(spark, sf_small).checkpoint()
    users, x = unit_vectors([tuple(r) for r in profiles.select("user_id", "tag", "weight").collect()])
    found = dict(segment_users(profiles).collect())
    assert sorted(found) == users
    own = np.array([found[u] for u in users])
    assert set(own) == set(range(10))
    centres = np.array([x[own == c].mean(0) for c in range(10)])
    far = np.stack([((x - c) ** 2).sum(1) for c in centres], 1)
    spread = far[np.arange(len(x)), own]
    assert (spread <= far.min(1) + 1e-9).mean() >= 0.99
    rng = np.random.default_rng(0)
    assert spread.sum() <= 1.05 * min(plain_spread(x, 10, rng) for _ in range(10))


def test_few_different_profiles(spark):
    def segments(kinds):
        # Users of one kind have proportional weights.
        rows = [(f"u{n}", f"t{t}", (n + 1) * w) for n in range(60) for t, w in ((n % kinds, 3), (n % kinds + 1, 1 + n % kinds))]
        found = dict(segment_users(spark.createDataFrame(rows, "user_id string, tag string, weight long")).collect())
        assert len(found) == 60 and all(found[f"u{n}"] == found[f"u{n % kinds}"] for n in range(60))
        return Counter(found.values())

    assert len(segments(4)) == 4
    assert sorted(segments(10)) == list(range(10))
    assert sorted(segments(12)) == list(range(10))
    empty = spark.createDataFrame([], "user_id string, tag string, weight long")
    assert segment_users(empty).count() == 0


def test_nightly_run(spark, odd_dir, scratch):
    target, store = os.path.join(scratch, "run"), os.path.join(scratch, "store")
    first = nightly.nightly_log_run(spark, odd_dir, target=target)
    assert_matches_sql(first, odd_dir, nightly.NIGHTLY_PROFILE_STORE_SQL)
    assert sorted(os.listdir(target)) == ["area_cache", "area_report", "events", "quarantine"]
    events = spark.read.parquet(f"{target}/events")
    assert sorted_rows(spark.read.parquet(f"{target}/area_report")) == sorted_rows(reports.R.area_report(events))
    once = sorted_rows(nightly.nightly_log_run(spark, odd_dir, store=store))
    assert once and sorted_rows(nightly.nightly_log_run(spark, odd_dir, store=store)) == once


def test_segments_compute_the_profiles_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def profile(n):
        computed.add(1)
        return f"u{n}", f"t{n % 5}", n % 3 + 1

    rows = spark.sparkContext.parallelize(range(40), 2).map(profile)
    profiles = spark.createDataFrame(rows, "user_id string, tag string, weight int")
    assert segment_users(profiles, k=2).count() == 40
    assert computed.value == 40
