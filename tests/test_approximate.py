"""Approximate jobs against exact answers computed with Spark."""

from pyspark.sql import functions as F

from adpulse.functions.funnel import spend_condition
from adpulse.operators.identity import identified_events, primary_id
from adpulse.operators.lookups import resolve_app_name
from adpulse.plans import audience, inputs


def test_reach_estimates_within_five_percent(spark, sf_mid):
    approx = {r.appname: (r.users_approx, r.events) for r in audience.approx_reach_by_app(spark, sf_mid).collect()}
    rows = identified_events(inputs.events(spark, sf_mid)).select("appid", "appname", primary_id().alias("u"))
    exact = resolve_app_name(rows, inputs.dictionary(spark, sf_mid)).groupBy("appname").agg(
        F.countDistinct("u").alias("users"), F.count("*").alias("events")
    )
    exact = {r.appname: (r.users, r.events) for r in exact.collect()}
    assert approx.keys() == exact.keys()
    for name, (users, events) in exact.items():
        assert approx[name][1] == events
        assert abs(approx[name][0] - users) <= 0.05 * users


def test_quantiles_within_two_percent(spark, sf_mid):
    events = inputs.events(spark, sf_mid)
    won = events.where(spend_condition() & F.col("winprice").isNotNull())
    prices = {}
    for r in won.select("adplatformproviderid", "winprice").collect():
        prices.setdefault(r.adplatformproviderid, []).append(r.winprice)

    def exact(values, q):
        values = sorted(values)
        for v in values:
            if sum(1 for x in values if x <= v) >= q * len(values):
                return v

    got = audience.approx_spend_quantiles_by_channel(spark, sf_mid).collect()
    assert {r.adplatformproviderid for r in got} == set(prices)
    for r in got:
        values = prices[r.adplatformproviderid]
        assert r.won == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            truth = exact(values, q)
            assert abs(est - truth) <= 0.02 * abs(truth) + 1e-9
