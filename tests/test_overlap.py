"""Audience overlap from sketches against exact sets of users."""

import random

from adpulse.operators.identity import identified_events, primary_id
from adpulse.operators.lookups import resolve_app_name
from adpulse.operators.overlap import app_overlap_by_area, reach_sketches
from adpulse.plans import audience, inputs

from .helpers import event_rows, sorted_rows


def exact(rows, k):
    """Overlaps of ``(province, city, app, user)`` rows."""
    areas, apps = {}, {}
    for province, city, app, user in rows:
        areas.setdefault((province, city), set()).add(user)
        apps.setdefault(app, set()).add(user)
    top = sorted(apps, key=lambda a: (-len(apps[a]), a))[:k]
    return {(*at, a): (len(u), len(apps[a]), len(u & apps[a]), len(u | apps[a])) for at, u in areas.items() for a in top}


def found(overlaps):
    return {tuple(r[:3]): tuple(r[3:]) for r in overlaps.collect()}


def test_small_audiences_are_counted_exactly(spark, odd_dir, sf_small):
    for folder in (odd_dir, sf_small):
        rows = identified_events(inputs.events(spark, folder)).select("appid", "appname", "provincename", "cityname", primary_id().alias("u"))
        rows = resolve_app_name(rows, inputs.dictionary(spark, folder)).select("provincename", "cityname", "appname", "u")
        assert found(audience.app_overlap_by_area(spark, folder)) == exact(map(tuple, rows.collect()), 20)


def test_large_audiences_stay_within_four_standard_errors(spark):
    rng = random.Random(5)
    bits = 9
    events = [
        {"provincename": f"p{u % 2}", "appname": f"a{rng.randrange(3)}", "imei": str(u), "requestdate": f"2020-01-0{1 + rng.randrange(3)} 10:00:00"}
        for u in range(6000)
        for _ in range(2)
    ]
    dictionary = spark.createDataFrame([], "appid string, appname string")
    estimated = found(app_overlap_by_area(reach_sketches(event_rows(spark, events), dictionary, bits), 2, bits))
    # Which two of the three apps are largest may be estimated differently.
    true = exact([(e["provincename"], "", e["appname"], e["imei"]) for e in events], 3)
    assert len(estimated) == 4
    for key, counts in estimated.items():
        bound = 4 * 2 ** (-bits / 2) * true[key][3]
        assert all(abs(a - b) <= bound for a, b in zip(counts, true[key], strict=True))


def test_no_events_have_no_overlap(spark):
    dictionary = spark.createDataFrame([], "appid string, appname string")
    assert sorted_rows(app_overlap_by_area(reach_sketches(event_rows(spark, []), dictionary))) == []
