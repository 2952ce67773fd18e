"""How likely bids are to win."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.times import real_date
from adpulse.operators.joins import settled
from adpulse.operators.reports import request_day

# What is known of a bid before its outcome.
BID_CODES = ["adplatformproviderid", "adspacetype", "client", "devicetype"]
HASHED_FEATURES = 1 << 12


def pooled(bids: list[int], wins: list[int]) -> list[int]:
    """The pool of each of these neighbouring groups of bids, numbered from 0.

    A pool whose share of wins is not above that of the pool before it is
    joined with it, until the shares rise.  Pooling pools gives what pooling
    all their groups at once would.
    """
    pools: list[list[int]] = []  # bids, wins and groups of each
    for n, won in zip(bids, wins, strict=True):
        own = [n, won, 1]
        while pools and own[1] * pools[-1][0] <= pools[-1][1] * own[0]:
            own = [a + b for a, b in zip(pools.pop(), own, strict=True)]
        pools.append(own)
    return [k for k, (_, _, groups) in enumerate(pools) for _ in range(groups)]


def _pool_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pool the prices of each platform within one part of the ordered table."""
    parts = list(batches)
    if not parts:
        return
    rows = pa.Table.from_batches(parts)
    channels, bids, wins = (rows[c].to_pylist() for c in ("adplatformproviderid", "bids", "wins"))
    pools, first = [], 0
    while first < len(channels):
        last = first
        while last < len(channels) and channels[last] == channels[first]:
            last += 1
        # Pools of later platforms get higher numbers.
        pools += [first + k for k in pooled(bids[first:last], wins[first:last])]
        first = last
    part = pa.array([TaskContext.get().partitionId()] * len(pools), pa.int32())
    yield from rows.append_column("part", part).append_column("pool", pa.array(pools, pa.int64())).to_batches()


def _pool_platform(parts: pa.Table) -> pa.Table:
    """The win rate of every pool of one platform, after joining them across parts."""
    parts = parts.sort_by([("part", "ascending"), ("pool", "ascending")])
    bids, wins = parts["bids"].to_pylist(), parts["wins"].to_pylist()
    joined = pooled(bids, wins)
    totals = [[0, 0] for _ in range(joined[-1] + 1)]
    for k, n, won in zip(joined, bids, wins, strict=True):
        totals[k][0] += n
        totals[k][1] += won
    rates = [totals[k][1] / totals[k][0] for k in joined]
    return pa.table({"part": parts["part"], "pool": parts["pool"], "win_rate": pa.array(rates, pa.float64())})


def win_rate_by_bid_price(events: DataFrame) -> DataFrame:
    """Bids, wins and the fitted win rate of every platform and bid price.

    The rate never falls as the price rises, and no such curve is nearer to the
    outcomes in squares.  Prices are ordered over all tasks and pooled in each;
    only the pools, whose rates rise and which are therefore few, then meet in
    one task per platform.
    """
    bids = events.where("iseffective = 1 and isbilling = 1 and isbid = 1 and bidprice is not null and not isnan(bidprice)")
    counts = bids.groupBy("adplatformproviderid", "bidprice").agg(F.count("*").alias("bids"), F.count_if(F.col("iswin") == 1).alias("wins"))
    order = ["adplatformproviderid", "bidprice"]
    ordered = counts.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = "adplatformproviderid int, bidprice double, bids long, wins long, part int, pool long"
    prices = settled(ordered.mapInArrow(_pool_parts, schema))
    pools = prices.groupBy("adplatformproviderid", "part", "pool").agg(F.sum("bids").alias("bids"), F.sum("wins").alias("wins"))
    rates = pools.groupBy("adplatformproviderid").applyInArrow(_pool_platform, "part int, pool long, win_rate double")
    return prices.join(settled(rates), ["part", "pool"]).select(*order, "bids", "wins", "win_rate")


def predict_bid_wins(events: DataFrame) -> DataFrame:
    """``sessionid``, ``won`` and the ``probability`` of winning of the last day's bids.

    A logistic regression on the bid price and the codes of channel, ad space
    and device learns from all earlier days.  Codes are hashed, so new ones
    need no dictionary.  Without earlier bids the probability is NULL.
    """
    price = F.col("bidprice")
    usable = F.coalesce((price > 0) & (price < float("inf")), F.lit(False))
    bids = events.where("iseffective = 1 and isbilling = 1 and isbid = 1").select(
        "sessionid",
        F.coalesce((F.col("iswin") == 1).cast("int"), F.lit(0)).alias("won"),
        real_date(request_day()).alias("day"),
        F.when(usable, F.log1p(price)).otherwise(0.0).alias("price"),
        (~usable).cast("string").alias("no_price"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("none")).alias(c) for c in BID_CODES],
    )
    last_day = bids.agg(F.max("day")).first()[0]
    scored, earlier = bids.where(F.col("day") == F.lit(last_day)), bids.where(F.col("day") < F.lit(last_day))
    if earlier.isEmpty():
        return scored.select("sessionid", "won", F.lit(None).cast("double").alias("probability"))
    hasher = FeatureHasher(inputCols=["price", "no_price", *BID_CODES], outputCol="features", numFeatures=HASHED_FEATURES)
    model = LogisticRegression(labelCol="won", regParam=1e-3, maxIter=50).fit(hasher.transform(earlier))
    return model.transform(hasher.transform(scored)).select(
        "sessionid", "won", vector_to_array("probability")[1].alias("probability")
    )
