"""Lookup tables: the app dictionary and the stop-word list.

Both arrive as text, one line per row in a ``value`` column (what
``spark.read.text`` yields).  They are shared by the whole data set; the jobs
store them once parsed (:func:`adpulse.operators.joins.settled`), and the
operators here join them as given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import not_blank, split_ascii_whitespace

# Name given to an app whose logged name is blank and whose id is not in the dictionary.
UNKNOWN_APP = "未知软件"


def load_app_dictionary(lines: DataFrame) -> DataFrame:
    """One ``(appid, appname)`` row per app id.

    Each line is split on runs of ASCII white space (leading white space
    yields an empty first field); lines with at least five fields map field 4
    to field 1, zero-based.  An id listed more than once keeps the greatest
    name, which does not depend on line order.
    """
    fields = split_ascii_whitespace(F.col("value"))
    return (
        lines.select(fields.alias("f"))
        .where(F.size("f") >= 5)
        .select(F.get("f", 4).alias("appid"), F.get("f", 1).alias("appname"))
        .groupBy("appid")
        .agg(F.max("appname").alias("appname"))
    )


def load_stop_words(lines: DataFrame) -> DataFrame:
    """The distinct lines, each one word exactly as written."""
    return lines.select(F.col("value").alias("word")).distinct()


def resolve_app_name(events: DataFrame, dictionary: DataFrame, fallback: str = UNKNOWN_APP) -> DataFrame:
    """Replace blank ``appname`` values by the dictionary name, else ``fallback``."""
    lookup = dictionary.select(F.col("appid").alias("_dict_appid"), F.col("appname").alias("_dict_appname"))
    joined = events.join(lookup, events["appid"] == lookup["_dict_appid"], "left")
    name = F.when(not_blank(F.col("appname")), F.col("appname")).otherwise(
        F.coalesce(F.col("_dict_appname"), F.lit(fallback))
    )
    return joined.withColumn("appname", name).drop("_dict_appid", "_dict_appname")


def unknown_apps(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """App ids of events missing from the dictionary, with event counts.

    Events are aggregated per app id first, so the anti join only sees one
    row per id.
    """
    per_app = (
        events.where(not_blank(F.col("appid")))
        .groupBy("appid")
        .agg(
            F.count("*").alias("events"),
            F.count_if(~not_blank(F.col("appname"))).alias("blank_names"),
        )
    )
    return per_app.join(dictionary.select("appid"), "appid", "left_anti")
