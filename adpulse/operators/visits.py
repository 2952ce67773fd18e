"""Visits: a user's events with no pause longer than half an hour between them.

Events are first summed per user and half-hour slot, in which no pause can be
longer, so even a placeholder id with millions of events is a few rows an hour.
Slots can be added up in any order, and visits are made of neighbouring slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.times import second_number
from adpulse.operators.attribution import is_click
from adpulse.operators.identity import primary_id

# A longer pause ends a visit.
PAUSE_SECONDS = 1800

SLOT_SCHEMA = "user_id string, slot long, first string, last string, events long, clicks long"


def visit_slots(events: DataFrame) -> DataFrame:
    """First and last time, events and clicks per user and slot; events without a user or a real time are left out."""
    rows = events.select(
        primary_id().alias("user_id"),
        F.floor(second_number(F.col("requestdate")) / PAUSE_SECONDS).alias("slot"),
        F.col("requestdate").alias("first"),
        F.col("requestdate").alias("last"),
        F.lit(1).alias("events"),
        F.when(is_click(), 1).otherwise(0).alias("clicks"),
    )
    return add_slots(rows.where("user_id is not null and slot is not null"))


def add_slots(slots: DataFrame) -> DataFrame:
    """One row per user and slot."""
    return slots.groupBy("user_id", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"), F.sum("clicks").alias("clicks")
    )


def visits(slots: DataFrame) -> DataFrame:
    """Visits of the users of :func:`add_slots`."""
    user = Window.partitionBy("user_id").orderBy("slot")
    start, end = second_number(F.col("first")), second_number(F.col("last"))
    rows = slots.withColumns({"start": start, "end": end})
    begins = F.coalesce(F.col("start") - F.lag("end").over(user) > PAUSE_SECONDS, F.lit(True))
    rows = rows.withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(user))
    return rows.groupBy("user_id", "visit").agg(
        F.min("first").alias("visit_start"),
        F.max("last").alias("visit_end"),
        (F.max("end") - F.min("start")).alias("seconds"),
        F.sum("events").alias("events"),
        F.sum("clicks").alias("clicks"),
    ).drop("visit")
