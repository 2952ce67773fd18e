"""Clicks and impressions of the same user and ad order.

Users are primary device ids.  Placeholder ids belong to very many devices, so
their events are never gathered per user alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.times import second_number
from adpulse.operators.identity import identified_events, primary_id
from adpulse.operators.joins import settled


def is_impression() -> Column:
    return (F.col("requestmode") == 2) & (F.col("iseffective") == 1)


def is_click() -> Column:
    return (F.col("requestmode") == 3) & (F.col("iseffective") == 1)


def latest_impressions(events: DataFrame) -> DataFrame:
    """The latest impression (``shown``) at or before each second in which a user clicked on an order.

    Events of a user, order and second are one row before anything is
    ordered, and an hour is ordered on its own after the latest impression of
    the hours before it.  So a task orders 3,600 rows of a user and order at
    most, however busy a device id is.
    """
    at = second_number(F.col("requestdate"))
    rows = events.where(is_click() | is_impression()).select(
        "sessionid", primary_id().alias("user_id"), "adorderid", "requestdate", at.alias("at"), is_impression().alias("impression")
    )
    rows = rows.where("user_id is not null and adorderid <> 0 and at is not null").withColumn("hour", F.floor(F.col("at") / 3600))
    hour = ["user_id", "adorderid", "hour"]
    seconds = rows.groupBy(*hour, "at").agg(
        F.min("requestdate").alias("requestdate"),
        F.min(F.when(F.col("impression"), F.col("sessionid"))).alias("sessionid"),
        F.bool_or("impression").alias("impression"),
        F.bool_or(~F.col("impression")).alias("clicked"),
    )
    seconds = seconds.select(*hour, "at", "clicked", F.when(F.col("impression"), F.struct("at", "requestdate", "sessionid")).alias("own"))
    earlier = Window.partitionBy("user_id", "adorderid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = seconds.groupBy(*hour).agg(F.max("own").alias("latest"))
    hours = hours.select(*hour, F.last("latest", ignorenulls=True).over(earlier).alias("before"))
    so_far = Window.partitionBy(*hour).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = seconds.withColumn("own", F.last("own", ignorenulls=True).over(so_far)).where("clicked").join(hours, hour)
    return found.select("user_id", "adorderid", "at", F.coalesce("own", "before").alias("shown"))


def attribute_clicks(events: DataFrame) -> DataFrame:
    """Every click with the latest impression of its user and order at or before it.

    Impressions of the same second count as the one with the smallest session
    id.  The impressions are found once per second and stored before the
    clicks are joined to them, so adaptive execution can split a busy second.
    """
    clicks = events.where(is_click()).select(
        "sessionid", primary_id().alias("user_id"), "adorderid", F.col("requestdate").alias("clickdate"), second_number(F.col("requestdate")).alias("at")
    )
    return clicks.join(settled(latest_impressions(events)), ["user_id", "adorderid", "at"], "left").select(
        "sessionid",
        "user_id",
        "adorderid",
        "clickdate",
        F.col("shown.sessionid").alias("impression_sessionid"),
        F.col("shown.requestdate").alias("impressiondate"),
        (F.col("at") - F.col("shown.at")).alias("seconds"),
    )


def frequency_by_order(events: DataFrame) -> DataFrame:
    """Users and clicking users per ad order and number of impressions."""
    rows = identified_events(events).where((F.col("adorderid") != 0) & (is_impression() | is_click()))
    per_user = rows.groupBy("adorderid", primary_id().alias("user")).agg(
        F.count_if(is_impression()).alias("impressions"), F.count_if(is_click()).alias("clicks")
    )
    return per_user.where("impressions > 0").groupBy("adorderid", "impressions").agg(
        F.count("*").alias("users"), F.count_if(F.col("clicks") > 0).alias("clickers")
    )


def channel_steps(events: DataFrame) -> DataFrame:
    """How often users step ``from`` one channel ``to`` the next on their way to a click.

    A channel is an ad platform, and showing one of its ads is a visit to it.
    The events of a user and advertiser are taken in order of time, impressions
    before clicks.  Every path begins at ``start``; it ends with a ``click``, or
    with ``end`` after the last event.  States are named ``start``, ``click``,
    ``end``, and ``#`` with the platform's number or nothing if it is NULL.

    Equal events of a second are one row, and an hour of a user and advertiser
    is ordered on its own after the last event of the hours before it, so a
    task never orders more than an hour's distinct events.
    """
    path = ["user_id", "advertisersid"]
    channel = F.when(is_impression(), F.struct(F.col("adplatformproviderid").alias("id")))
    rows = events.where(is_impression() | is_click()).select(
        primary_id().alias("user_id"), "advertisersid", second_number(F.col("requestdate")).alias("at"), is_click().alias("click"), channel.alias("channel")
    )
    rows = rows.where("user_id is not null and advertisersid is not null and at is not null")
    # Clicks sort after impressions; NULL platforms sort first.
    rows = rows.groupBy(*path, F.struct("at", "click", "channel").alias("event")).agg(F.count("*").alias("n"))
    rows = settled(rows.withColumn("hour", F.floor(F.col("event.at") / 3600)))
    hours = rows.groupBy(*path, "hour").agg(F.max("event").alias("last"))
    before = F.lag("last").over(Window.partitionBy(*path).orderBy("hour"))
    hours = hours.select(*path, "hour", before.alias("before"))
    previous = F.lag("event").over(Window.partitionBy(*path, "hour").orderBy("event"))
    rows = rows.withColumn("previous", previous).join(hours, [*path, "hour"])
    came = F.coalesce("previous", "before")["channel"]

    def name(state: Column) -> Column:
        return F.concat(F.lit("#"), F.coalesce(state["id"].cast("string"), F.lit("")))

    own, source = name(F.col("event.channel")), F.when(came.isNull(), "start").otherwise(name(came))
    kind = "array<struct<from:string,to:string,n:long>>"
    shown = F.array(F.struct(source, own, F.lit(1)), F.struct(own, own, F.col("n") - 1)).cast(kind)
    clicked = F.when(came.isNotNull(), F.array(F.struct(source, F.lit("click"), F.lit(1))).cast(kind))
    steps = rows.select(F.inline(F.when(F.col("event.click"), clicked).otherwise(shown)))
    last = rows.groupBy(*path).agg(F.max("event").alias("event")).where("not event.click")
    ends = last.select(own.alias("from"), F.lit("end").alias("to"), F.lit(1).cast("long").alias("n"))
    return steps.where("n > 0").unionByName(ends).groupBy("from", "to").agg(F.sum("n").alias("n"))


def removal_effects(steps: dict[tuple[str, str], int], channels: list[str]) -> np.ndarray:
    """By which share clicks would fall if every step into a channel led to the end instead.

    With the expected visits N = (1 - Q)^-1 of the chain, a path meets channel
    c with probability (s N)_c / N_cc, and what it then clicks is lost.
    """
    places = {channel: k for k, channel in enumerate(channels)}
    moves, starts, clicks = np.zeros((len(channels),) * 2), np.zeros(len(channels)), np.zeros(len(channels))
    leaving = np.zeros(len(channels))
    for (source, target), n in steps.items():
        if source == "start":
            starts[places[target]] += n
            continue
        leaving[places[source]] += n
        if target == "click":
            clicks[places[source]] += n
        elif target != "end":
            moves[places[source], places[target]] += n
    visits = np.linalg.inv(np.eye(len(channels)) - moves / leaving[:, None])
    begin, click = starts / starts.sum(), visits @ (clicks / leaving)
    return begin @ visits / visits.diagonal() * click / (begin @ click) if clicks.any() else np.zeros(len(channels))


def credit_channels(events: DataFrame) -> DataFrame:
    """Impressions, removal effect and credit of every channel; the credits add up to the clicked paths.

    The driver holds one number for each pair of ad platforms.
    """
    steps = {(r["from"], r["to"]): r["n"] for r in channel_steps(events).collect()}
    channels = sorted({source for source, _ in steps} - {"start"})
    effects = removal_effects(steps, channels) if channels else np.zeros(0)
    clicked = sum(n for (_, target), n in steps.items() if target == "click")
    credits = clicked * effects / effects.sum() if clicked else effects
    rows = [
        (int(channel[1:]) if channel != "#" else None, sum(n for (_, target), n in steps.items() if target == channel), float(effect), float(credit))
        for channel, effect, credit in zip(channels, effects, credits, strict=True)
    ]
    return events.sparkSession.createDataFrame(rows, "adplatformproviderid int, impressions long, removal_effect double, credit double")
