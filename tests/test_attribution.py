"""Credit of ad platforms against chains built step by step."""

import random
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from adpulse.operators.attribution import attribute_clicks, credit_channels, latest_impressions
from adpulse.operators.identity import primary_id

from .helpers import event_rows


def _time(text):
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if text and len(text) == 19 else None
    except ValueError:
        return None


def _paths(events):
    """The channels of every path and whether it ended with a click."""
    own = {}
    rows = events.where("iseffective = 1 and requestmode in (2, 3)").select(
        primary_id().alias("user"), "advertisersid", "requestdate", "requestmode", "adplatformproviderid"
    )
    for user, advertiser, date, mode, channel in rows.collect():
        if user is not None and advertiser is not None and _time(date):
            own.setdefault((user, advertiser), []).append((date, mode, -1 if channel is None else channel))
    paths = []
    for steps in own.values():
        path = []
        for _, mode, channel in sorted(steps):
            if mode == 2:
                path.append(channel)
            elif path:
                paths.append((path, True))
                path = []
        paths += [(path, False)] if path else []
    return paths


def _click_probability(steps, states, removed=None):
    """Solve the chain in which all steps into ``removed`` lead to the end."""
    places = {state: k for k, state in enumerate(states)}
    chain, click = np.eye(len(states)), np.zeros(len(states))
    for (source, target), n in steps.items():
        share = n / sum(m for (other, _), m in steps.items() if other == source)
        if target == "click":
            click[places[source]] += share
        elif target not in ("end", removed):
            chain[places[source], places[target]] -= share
    return np.linalg.solve(chain, click)[places["start"]]


def _check(events):
    paths = _paths(events)
    steps, shown = Counter(), Counter()
    for path, clicked in paths:
        shown.update(path)
        steps.update(zip(["start", *path], [*path, "click" if clicked else "end"], strict=True))
    states = ["start", *shown]
    whole = _click_probability(steps, states) if steps else 0
    effects = {c: 1 - _click_probability(steps, states, c) / whole if whole else 0.0 for c in shown}
    clicked, total = sum(c for _, c in paths), sum(effects.values())
    found = {-1 if r[0] is None else r[0]: tuple(r)[1:] for r in credit_channels(events).collect()}
    assert found.keys() == shown.keys()
    for channel, (impressions, effect, credit) in found.items():
        assert impressions == shown[channel]
        assert effect == pytest.approx(effects[channel], abs=1e-9)
        assert credit == pytest.approx(clicked * effects[channel] / total if clicked else 0, abs=1e-6)


def _event(mode, second, channel, user=1, **fields):
    date = f"2026-03-01 {second // 3600:02}:{second // 60 % 60:02}:{second % 60:02}"
    own = {"requestmode": mode, "iseffective": 1, "imei": str(user), "advertisersid": 1, "requestdate": date}
    return own | {"adplatformproviderid": channel} | fields


def test_random_paths(spark):
    rng = random.Random(2)
    rows = [_event(rng.choice([2, 2, 3]), rng.randrange(0, 20000, 50), rng.choice([None, 0, 1, 2, 3]), rng.randrange(9)) for _ in range(900)]
    rows += rows[:60] + [_event(2, 5, 9, imei=""), _event(3, 5, 9, requestdate="2026-02-30 10:00:00"), _event(2, 5, 9, advertisersid=None)]
    _check(event_rows(spark, rows).repartition(5))


@pytest.mark.parametrize("rows", [[], [_event(3, 1, 1)], [_event(2, 1, 1), _event(2, 2, 2)]])
def test_without_clicked_paths(spark, rows):
    _check(event_rows(spark, rows))


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_logged_paths(spark, request, folder):
    _check(spark.read.parquet(f"{request.getfixturevalue(folder)}/ad_events.parquet"))


def test_one_busy_device_is_spread_over_hours(spark):
    """No window holds more than the different events of one hour."""
    rows = event_rows(spark, [_event(2 + (k % 50 == 0), k % 40000, k % 3) for k in range(4000)])
    _check(rows.union(rows).union(rows))


def test_a_busy_device_is_ordered_by_seconds(spark):
    # One made-up device with 6,000 clicks and impressions in 20 seconds around a full hour.
    times = [f"2026-03-01 {'09:59:5' if n < 10 else '10:00:0'}{n % 10}" for n in range(20)]
    rows = [
        {"sessionid": f"s{n:05}", "imei": "1", "adorderid": 7, "iseffective": 1, "requestmode": 2 if n % 20 in (3, 12) else 3, "requestdate": times[n % 20]}
        for n in range(6000)
    ]
    events = event_rows(spark, rows).checkpoint()
    assert latest_impressions(events).count() == 18
    found = attribute_clicks(events).groupBy("clickdate", "impression_sessionid", "seconds").count().collect()
    shown = [None if n < 3 else ("s00003", n - 3) if n < 12 else ("s00012", n - 12) for n in range(20)]
    expected = {(times[n], *(shown[n] or (None, None)), 300) for n in range(20) if n not in (3, 12)}
    assert {tuple(r) for r in found} == expected
