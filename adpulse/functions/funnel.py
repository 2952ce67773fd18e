"""The ad funnel: nine per-event measures and their sums.

Counts (an event counts when):

* ``original_requests``  requestmode = 1 and processnode >= 1
* ``effective_requests`` requestmode = 1 and processnode >= 2
* ``ad_requests``        requestmode = 1 and processnode = 3
* ``join_bid``           iseffective = 1, isbilling = 1, isbid = 1
* ``bid_success``        iseffective = 1, isbilling = 1, iswin = 1, adorderid <> 0
* ``show_nums``          requestmode = 2 and iseffective = 1
* ``click_nums``         requestmode = 3 and iseffective = 1

Money, over events with iseffective = 1, isbilling = 1, iswin = 1:
``dsp_ad_consume`` = winprice / 1000 and ``dsp_ad_cost`` = adpayment / 1000.

NULL codes and prices count as zero.  Sums add the undivided prices and
divide once, which keeps the totals exact for prices on a binary grid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_MEASURES = [
    "original_requests",
    "effective_requests",
    "ad_requests",
    "join_bid",
    "bid_success",
    "show_nums",
    "click_nums",
]
MONEY_MEASURES = ["dsp_ad_consume", "dsp_ad_cost"]
MEASURES = COUNT_MEASURES + MONEY_MEASURES

# Columns the funnel reads; reports project only these and their keys.
FUNNEL_INPUTS = [
    "requestmode",
    "processnode",
    "iseffective",
    "isbilling",
    "isbid",
    "iswin",
    "adorderid",
    "winprice",
    "adpayment",
]


def _c(name: str) -> Column:
    return F.col(name)


def spend_condition() -> Column:
    return (_c("iseffective") == 1) & (_c("isbilling") == 1) & (_c("iswin") == 1)


def count_conditions() -> dict[str, Column]:
    request = _c("requestmode") == 1
    billed = (_c("iseffective") == 1) & (_c("isbilling") == 1)
    return {
        "original_requests": request & (_c("processnode") >= 1),
        "effective_requests": request & (_c("processnode") >= 2),
        "ad_requests": request & (_c("processnode") == 3),
        "join_bid": billed & (_c("isbid") == 1),
        "bid_success": billed & (_c("iswin") == 1) & (_c("adorderid") != 0),
        "show_nums": (_c("requestmode") == 2) & (_c("iseffective") == 1),
        "click_nums": (_c("requestmode") == 3) & (_c("iseffective") == 1),
    }


def qualifying_win_price() -> Column:
    return F.when(spend_condition(), F.coalesce(_c("winprice"), F.lit(0.0))).otherwise(F.lit(0.0))


def qualifying_payment() -> Column:
    return F.when(spend_condition(), F.coalesce(_c("adpayment"), F.lit(0.0))).otherwise(F.lit(0.0))


def funnel_aggregates() -> list[Column]:
    """Aggregate expressions for the nine funnel columns, in report order."""
    aggs = [F.count_if(cond).alias(name) for name, cond in count_conditions().items()]
    aggs.append((F.sum(qualifying_win_price()) / F.lit(1000.0)).alias("dsp_ad_consume"))
    aggs.append((F.sum(qualifying_payment()) / F.lit(1000.0)).alias("dsp_ad_cost"))
    return aggs


def event_measure_columns() -> list[Column]:
    """Per-event measures: 0/1 ints, the divided prices and the undivided ones."""
    cols = [F.when(cond, F.lit(1)).otherwise(F.lit(0)).alias(name) for name, cond in count_conditions().items()]
    win = qualifying_win_price()
    pay = qualifying_payment()
    cols += [
        (win / F.lit(1000.0)).alias("dsp_ad_consume"),
        (pay / F.lit(1000.0)).alias("dsp_ad_cost"),
        win.alias("win_price"),
        pay.alias("payment"),
    ]
    return cols


def sum_measure_columns() -> list[Column]:
    """Aggregates that add up per-event measure rows into the funnel."""
    aggs = [F.sum(name).cast("long").alias(name) for name in COUNT_MEASURES]
    aggs.append((F.sum("win_price") / F.lit(1000.0)).alias("dsp_ad_consume"))
    aggs.append((F.sum("payment") / F.lit(1000.0)).alias("dsp_ad_cost"))
    return aggs
