"""Funnel reports: the nine measures summed by a dimension.

Every report is one scan of the event table pruned to the key and funnel
columns, a partial aggregation in each task, one shuffle of the partial
sums and a final aggregation.  Hot keys (a big city, the top app) are
absorbed by the partial aggregation, so the shuffle carries at most one row
per key per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.funnel import (
    FUNNEL_INPUTS,
    MEASURES,
    event_measure_columns,
    funnel_aggregates,
    sum_measure_columns,
)
from adpulse.functions.text import not_blank
from adpulse.operators.joins import settled
from adpulse.operators.lookups import resolve_app_name

AREA_KEYS = ["provincename", "cityname"]

# Labels of device-type codes and the label for any other code.
DEVICE_TYPE_LABELS = {1: "手机", 2: "平板"}
DEVICE_TYPE_OTHER = "其他"

# Labels of operating-system (client) codes and the label for any other code.
OS_LABELS = {1: "android", 2: "ios", 3: "wp"}
OS_OTHER = "other"


def sum_measures(events: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Funnel per distinct key; NULL keys form their own group."""
    return events.groupBy(*keys).agg(*funnel_aggregates())


def funnel_report(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sum_measures(events.select(*keys, *FUNNEL_INPUTS), keys)


def area_report(events: DataFrame) -> DataFrame:
    return funnel_report(events, AREA_KEYS)


def event_measures(events: DataFrame, keep: Sequence[str] = ("sessionid",)) -> DataFrame:
    """One row per event with its nine measures and the undivided qualifying prices."""
    return events.select(*keep, *event_measure_columns())


def report_from_measures(measures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add up per-event measure rows; equals :func:`funnel_report` on the same keys."""
    return measures.groupBy(*keys).agg(*sum_measure_columns())


def label_code(code: Column, labels: Mapping[int, str], other: str) -> Column:
    expr = None
    for value, label in labels.items():
        expr = F.when(code == value, F.lit(label)) if expr is None else expr.when(code == value, F.lit(label))
    return expr.otherwise(F.lit(other))


def labelled_report(
    events: DataFrame, code: str, labels: Mapping[int, str], other: str, merge_other: bool = False
) -> DataFrame:
    """Funnel per code, shown by its label.

    By default each raw code (NULL included) keeps its own row, so several
    rows may carry the ``other`` label.  ``merge_other=True`` groups by label.
    """
    if merge_other:
        labelled = events.select(label_code(F.col(code), labels, other).alias(code), *FUNNEL_INPUTS)
        return sum_measures(labelled, [code])
    per_code = funnel_report(events, [code])
    return per_code.select(label_code(F.col(code), labels, other).alias(code), *MEASURES)


def device_type_report(events: DataFrame, merge_other: bool = False) -> DataFrame:
    return labelled_report(events, "devicetype", DEVICE_TYPE_LABELS, DEVICE_TYPE_OTHER, merge_other)


def os_report(events: DataFrame, merge_other: bool = False) -> DataFrame:
    return labelled_report(events, "client", OS_LABELS, OS_OTHER, merge_other)


def resolved_app_report(events: DataFrame, dictionary: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Funnel per resolved app name (blank names filled from the dictionary)."""
    return report_from_measures(_measures_by_app(events, dictionary, keys), [*keys, "appname"])


def _measures_by_app(events: DataFrame, dictionary: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Summed measures with resolved app names.

    The events are summed per app id and logged name first, so the dictionary
    join sees one row for each, however many events an app has.
    """
    groups = [*keys, "appid", "appname"]
    measures = event_measures(events, groups)
    sums = [F.sum(c).alias(c) for c in measures.columns if c not in groups]
    return resolve_app_name(measures.groupBy(*groups).agg(*sums), dictionary)


def request_day() -> Column:
    """Calendar day of ``requestdate`` (its first ten characters)."""
    return F.substring(F.col("requestdate"), 1, 10)


def daily_report(events: DataFrame) -> DataFrame:
    return sum_measures(events.select(request_day().alias("day"), *FUNNEL_INPUTS), ["day"])


def count_by_area(events: DataFrame) -> DataFrame:
    return events.groupBy(*AREA_KEYS).agg(F.count("*").alias("ct")).select("ct", *AREA_KEYS)


def ordered_preview(report: DataFrame, keys: Sequence[str], n: int = 20) -> DataFrame:
    """First ``n`` rows in ascending key order, NULLs first (a top-k, not a sort)."""
    return report.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)


def app_rates(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Click-through and win rates with spend per resolved app name."""
    report = resolved_app_report(events, dictionary)
    return report.select(
        "appname",
        "show_nums",
        "click_nums",
        "join_bid",
        "bid_success",
        F.when(F.col("show_nums") != 0, F.col("click_nums") / F.col("show_nums")).cast("double").alias("ctr"),
        F.when(F.col("join_bid") != 0, F.col("bid_success") / F.col("join_bid")).cast("double").alias("win_rate"),
        "dsp_ad_consume",
    )


def top_apps_by_spend(events: DataFrame, dictionary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` resolved app names with the highest consumption, ranked 1..k."""
    spend = _measures_by_app(events, dictionary).groupBy("appname").agg(
        (F.sum("win_price") / F.lit(1000.0)).alias("dsp_ad_consume"),
        (F.sum("payment") / F.lit(1000.0)).alias("dsp_ad_cost"),
    )
    order = [F.col("dsp_ad_consume").desc(), F.col("appname").asc()]
    top = spend.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "appname",
        "dsp_ad_consume",
        "dsp_ad_cost",
    )


# Which copy of a resent session counts: the greatest in these columns, which are all that the funnel reads.
COPY_ORDER = [
    "requestdate", "adorderid", "requestmode", "provincename", "cityname", "iseffective",
    "isbilling", "processnode", "isbid", "winprice", "iswin", "adpayment",
]


def deduplicated_area_report(events: DataFrame) -> DataFrame:
    """Funnel per province and city with each session counted once, by its latest copy.

    Events without a session id are no copies of each other; all count.
    """
    named = F.coalesce(not_blank(F.col("sessionid")), F.lit(False))
    latest = events.where(named).groupBy("sessionid").agg(F.max(F.struct(*COPY_ORDER)).alias("copy")).select("copy.*")
    return area_report(latest.unionByName(events.where(~named).select(*COPY_ORDER)))


def area_rollup_report(events: DataFrame) -> DataFrame:
    """Funnel per city, per province and in total, from one scan.

    ``level`` is 0 for a city row, 1 for a province subtotal (city NULL) and
    3 for the grand total, so a subtotal is never confused with a city whose
    name is NULL.
    """
    rolled = events.select(*AREA_KEYS, *FUNNEL_INPUTS).rollup(*AREA_KEYS).agg(
        *funnel_aggregates(), F.grouping_id().cast("int").alias("level")
    )
    return rolled.select(*AREA_KEYS, "level", *MEASURES)


def request_hour() -> Column:
    """Hour of ``requestdate`` as ``YYYY-MM-DD HH`` (its first 13 characters)."""
    return F.substring(F.col("requestdate"), 1, 13)


def hourly_report(events: DataFrame) -> DataFrame:
    return sum_measures(events.select(request_hour().alias("hour"), *FUNNEL_INPUTS), ["hour"])


def resent_events(events: DataFrame) -> DataFrame:
    """Sessions logged more than once: all copies, and how many differ from each other.

    Events without a session id are left out.  Sessions are counted by id
    first; only rows of repeated ones are then grouped on all their columns
    (exact, no hashing).  Each step is a partial aggregation, so a session id
    repeated many times never gathers its rows in one place.
    """
    columns = events.columns
    named = events.where(not_blank(F.col("sessionid")))
    repeated = named.groupBy("sessionid").count().where("count > 1").select("sessionid")
    versions = named.join(settled(repeated), "sessionid", "left_semi").groupBy(*columns).agg(F.count("*").alias("n"))
    per_session = versions.groupBy("sessionid").agg(
        F.sum("n").cast("long").alias("copies"), F.count("*").alias("versions")
    )
    return per_session.where(F.col("copies") > 1)


# Dimensions of the daily report pack and the columns that key them.
REPORT_DIMENSIONS = [
    ("area", "provincename", "cityname"),
    ("carrier", "ispname", None),
    ("network", "networkmannername", None),
    ("device_type", "devicetype", None),
    ("os", "client", None),
    ("app", "appname", None),
    ("channel", "adplatformproviderid", None),
]


def all_dimensions_report(events: DataFrame) -> DataFrame:
    """The funnel by every report dimension from one scan.

    Each event becomes one row per dimension, ``(dimension, key1, key2)``
    with codes written as text, and one aggregation sums them all; this reads
    the events once instead of once per report.  Rows match the single
    reports: area by province and city, the others by their raw value.
    """
    keys = sorted({c for _, k1, k2 in REPORT_DIMENSIONS for c in (k1, k2) if c})
    per_dimension = F.array(
        *[
            F.struct(
                F.lit(name).alias("dimension"),
                F.col(k1).cast("string").alias("key1"),
                (F.col(k2).cast("string") if k2 else F.lit(None).cast("string")).alias("key2"),
            )
            for name, k1, k2 in REPORT_DIMENSIONS
        ]
    )
    expanded = events.select(*keys, *FUNNEL_INPUTS).select(F.inline(per_dimension), *FUNNEL_INPUTS)
    return sum_measures(expanded, ["dimension", "key1", "key2"])
