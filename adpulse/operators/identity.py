"""Device identity of events.

An event is identified when at least one of ``imei``, ``mac``, ``idfa``,
``openudid``, ``androidid`` is not blank.  Its primary id is
``<column>:<value>`` of the first such column; its id list holds every
non-blank id, in the same column order, with the short prefixes
``IM:``, ``MC:``, ``ID:``, ``OID:``, ``AID:``.  Values are used exactly as
stored, so placeholder ids shared by many devices are ordinary ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import not_blank
from adpulse.schema import DEVICE_ID_COLUMNS
from adpulse.session import shuffle_partitions

ID_COLUMNS = [name for name, _ in DEVICE_ID_COLUMNS]


def is_identified() -> Column:
    return reduce(lambda a, b: a | b, [not_blank(F.col(c)) for c in ID_COLUMNS])


def primary_id() -> Column:
    return F.coalesce(*[F.when(not_blank(F.col(c)), F.concat(F.lit(f"{c}:"), F.col(c))) for c in ID_COLUMNS])


def all_ids() -> Column:
    return F.array_compact(
        F.array(*[F.when(not_blank(F.col(c)), F.concat(F.lit(prefix), F.col(c))) for c, prefix in DEVICE_ID_COLUMNS])
    )


def identified_events(events: DataFrame) -> DataFrame:
    return events.where(is_identified())


def busy_users(events: DataFrame) -> list[str]:
    """Primary ids with more events than an average shuffle partition; most are placeholders.

    There are fewer of them than partitions, however many users there are.
    """
    most = events.count() / shuffle_partitions(events.sparkSession)
    users = identified_events(events).groupBy(primary_id().alias("user_id")).agg(F.count("*").alias("n"))
    return [r["user_id"] for r in users.where(F.col("n") > most).collect()]


def event_user_ids(events: DataFrame) -> DataFrame:
    return identified_events(events).select(
        "sessionid", primary_id().alias("primary_id"), all_ids().alias("all_ids")
    )


def identity_links(events: DataFrame, keep: Sequence[str | Column] = ()) -> DataFrame:
    """One ``(src, dst)`` row per event and id: its first id linked to each of its ids, repeats kept."""
    ids = identified_events(events).select(*keep, all_ids().alias("_ids"))
    return ids.select("*", F.get("_ids", 0).alias("src"), F.explode("_ids").alias("dst")).drop("_ids")


def identity_edges(events: DataFrame) -> DataFrame:
    """Distinct edges from each event's first id to all of its ids (itself included)."""
    return identity_links(events).distinct()


def identity_vertices(events: DataFrame) -> DataFrame:
    """One row per event and id, with the id's position; position 0 carries the tags."""
    ids = identified_events(events).select("sessionid", all_ids().alias("ids"))
    return ids.select("sessionid", F.posexplode("ids").alias("pos", "vertex_id")).select(
        "sessionid", "vertex_id", F.col("pos").cast("int").alias("pos")
    )


def placeholder_ids(events: DataFrame, min_partners: int = 10) -> DataFrame:
    """Ids that occur with at least ``min_partners`` different ids of one other kind.

    A device has few ids of each kind, while a placeholder such as an all-zero
    id meets those of many devices.  Events are first counted per list of ids,
    which repeats for as long as a device is in use, and then per pair of ids,
    so a placeholder found in most events is spread over its partners.
    """
    lists = identified_events(events).groupBy(all_ids().alias("ids")).agg(F.count("*").alias("n"))
    pairs = lists.select("n", "ids", F.explode("ids").alias("device_id")).select("n", "device_id", F.explode("ids").alias("other"))
    met = pairs.groupBy("device_id", "other").agg(F.sum("n").alias("n"))
    partner = F.col("other") != F.col("device_id")
    kinds = [F.count_if(partner & F.col("other").startswith(prefix)) for _, prefix in DEVICE_ID_COLUMNS]
    per_id = met.groupBy("device_id").agg(F.greatest(*kinds).alias("partners"), F.max(F.when(~partner, F.col("n"))).alias("events"))
    return per_id.where(F.col("partners") >= min_partners)
