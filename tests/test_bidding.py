"""Win probabilities on bids built for the test."""

import math
import random
from fractions import Fraction
from itertools import accumulate

import pytest

from adpulse.operators.bidding import predict_bid_wins, win_rate_by_bid_price

from .helpers import event_rows


def _bid(n, day, **fields):
    bid = {"sessionid": f"s{n}", "requestdate": f"2026-03-0{day} 10:00:00", "iseffective": 1, "isbilling": 1, "isbid": 1}
    return bid | {"adplatformproviderid": n % 5, "bidprice": float(n % 7), "iswin": int(n % 5 < 2)} | fields


def test_channel_that_decides_every_win_is_learned(spark):
    rows = [_bid(n, 1 + n % 3) for n in range(3000)]
    found = predict_bid_wins(event_rows(spark, rows)).collect()
    assert len(found) == 1000
    loss = -sum(math.log(r.probability if r.won else 1 - r.probability) for r in found) / len(found)
    assert loss < 0.5 * -(0.4 * math.log(0.4) + 0.6 * math.log(0.6))


def test_unseen_and_missing_values_are_scored_and_undated_bids_left_out(spark):
    odd = [_bid(1, 2, adplatformproviderid=None, bidprice=None, iswin=None), _bid(2, 2, bidprice=float("nan"), client=99)]
    rows = [_bid(n, 1) for n in range(50)] + odd + odd[:1] + [_bid(3, 2, requestdate="2026-02-30 10:00:00")]
    found = predict_bid_wins(event_rows(spark, rows)).collect()
    assert sorted(r.sessionid for r in found) == ["s1", "s1", "s2"]
    assert all(0 <= r.probability <= 1 for r in found)


def test_one_outcome_or_no_earlier_bids(spark):
    lost = [_bid(n, 1, iswin=0) for n in range(20)]
    assert [r.probability for r in predict_bid_wins(event_rows(spark, [*lost, _bid(1, 2)])).collect()] == [0.0]
    assert {r.probability for r in predict_bid_wins(event_rows(spark, lost)).collect()} == {None}
    assert predict_bid_wins(event_rows(spark, lost[:1])).where("won = 1").count() == 0


def _fitted(groups):
    """The least-squares curve that never falls: the greatest of the least means of runs around each group."""
    bids, wins = ([0, *accumulate(g[k] for g in groups)] for k in (0, 1))
    n = len(groups)
    least = [[Fraction(wins[b] - wins[a], bids[b] - bids[a]) for b in range(a + 1, n + 1)] for a in range(n)]
    return [float(max(min(least[a][k - a :]) for a in range(k + 1))) for k in range(n)]


def _check_curves(spark, events):
    counts = {}
    for r in events.where("iseffective = 1 and isbilling = 1 and isbid = 1").select("adplatformproviderid", "bidprice", "iswin").collect():
        if r.bidprice is not None and not math.isnan(r.bidprice):
            own = counts.setdefault(r.adplatformproviderid, {}).setdefault(r.bidprice, [0, 0])
            own[0] += 1
            own[1] += r.iswin == 1
    expected = []
    for channel, prices in counts.items():
        ordered = sorted(prices.items())
        rates = _fitted([n for _, n in ordered])
        expected += [(channel, price, *n, rate) for (price, n), rate in zip(ordered, rates, strict=True)]
    found = [tuple(r) for r in win_rate_by_bid_price(events).collect()]

    def order(row):
        return row[0] or -1, row[1]

    found, expected = sorted(found, key=order), sorted(expected, key=order)
    assert [r[:4] for r in found] == [r[:4] for r in expected]
    assert [r[4] for r in found] == pytest.approx([r[4] for r in expected], abs=1e-12)


def test_win_rates_match_the_plain_formula(spark):
    rng = random.Random(9)
    rows = []
    for n in range(900):
        price = rng.choice([float(rng.randrange(60)), rng.random() * 60])
        rows.append(_bid(n, 1, adplatformproviderid=rng.choice([None, 1, 1, 1, 2]), bidprice=price, iswin=int(rng.random() * 80 < price)))
    rows += [_bid(1, 1, bidprice=x) for x in (None, float("nan"), float("inf"), -1.0, 0.0, -0.0)]
    _check_curves(spark, event_rows(spark, rows).repartition(6))


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_win_rates_of_logged_bids(spark, request, folder):
    _check_curves(spark, spark.read.parquet(f"{request.getfixturevalue(folder)}/ad_events.parquet"))
