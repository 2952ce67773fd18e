"""Audiences as stored sketches that can be united and intersected later.

A theta sketch keeps the smallest hashes of an audience's users.  It counts up
to ``2**bits`` users exactly and larger audiences to within about
``2**(-bits / 2)``.  Tasks and days merge their sketches, so an audience is a
few kilobytes however often its users are seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators.identity import identified_events, primary_id
from adpulse.operators.lookups import resolve_app_name
from adpulse.operators.reports import request_day
from adpulse.session import shared_dir

# 4,096 hashes of 8 bytes each: a standard error of 1.6 % for larger audiences.
SKETCH_BITS = 12

AUDIENCE = ["kind", "provincename", "cityname", "appname"]


def reach_sketches(events: DataFrame, dictionary: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """``day``, ``kind``, ``provincename``, ``cityname``, ``appname`` and the sketch ``users`` of each day's areas and apps.

    ``kind`` is ``area`` or ``app``; names of the other kind are null.  Apps
    without a name take it from the dictionary.  One scan serves both kinds.
    """
    rows = identified_events(events).select(
        "appid", "appname", "provincename", "cityname", request_day().alias("day"), primary_id().alias("user")
    )
    none = F.lit(None).cast("string")
    area = F.struct(F.lit("area").alias("kind"), "provincename", "cityname", none.alias("appname"))
    app = F.struct(F.lit("app").alias("kind"), none.alias("provincename"), none.alias("cityname"), "appname")
    named = resolve_app_name(rows, dictionary).select("day", "user", F.explode(F.array(area, app)).alias("of"))
    return named.select("day", "of.*", "user").groupBy("day", *AUDIENCE).agg(F.theta_sketch_agg("user", bits).alias("users"))


def app_overlap_by_area(sketches: DataFrame, k: int = 20, bits: int = SKETCH_BITS) -> DataFrame:
    """For each area and each of the ``k`` apps with most users: users of the area, the app, both and either.

    ``sketches`` are those of :func:`reach_sketches`, of any days.  A user
    counts for both who was in the area and used the app, at whatever time.
    Apps with equally many users are taken by name.  Only the ``k`` names
    reach the driver.
    """
    shared_dir(sketches.sparkSession)
    whole = sketches.groupBy(*AUDIENCE).agg(F.theta_union_agg("users", bits).alias("users")).checkpoint()
    apps = whole.where("kind = 'app'").select(
        "appname", F.col("users").alias("of_app"), F.theta_sketch_estimate("users").alias("app_users")
    )
    top = [r["appname"] for r in apps.select("appname", "app_users").orderBy(F.desc("app_users"), "appname").limit(k).collect()]
    names = F.array(*map(F.lit, top)).cast("array<string>")
    areas = whole.where("kind = 'area'").select(
        "provincename", "cityname", F.col("users").alias("of_area"), F.explode(names).alias("appname")
    )
    return areas.join(apps, "appname").select(
        "provincename",
        "cityname",
        "appname",
        F.theta_sketch_estimate("of_area").alias("area_users"),
        "app_users",
        F.theta_sketch_estimate(F.theta_intersection("of_area", "of_app")).alias("both_users"),
        F.theta_sketch_estimate(F.theta_union("of_area", "of_app", bits)).alias("either_users"),
    )
