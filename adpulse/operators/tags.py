"""Audience tags of events.

Each family turns an event into zero or more tags of weight 1:

* ad type     ``LC`` + adspacetype, two digits at least (none for codes <= 0)
* ad name     ``LN`` + adspacetypename unless blank
* channel     ``CN`` + adplatformproviderid (NULL read as 0)
* app         ``APP`` + app name; blank names come from the dictionary, else ``其他``
* os          client code -> ``D0001000x``
* network     connection name -> ``D0002000x``
* carrier     carrier name -> ``D0003000x``
* keyword     ``K`` + each '|'-separated piece of 3 to 8 characters not on the stop list
* area        each distinct business-area name of the event's location, unprefixed

:func:`event_tags` gives all families from one scan of the events; the others
give one family each.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import not_blank
from adpulse.operators.geo import with_cell
from adpulse.operators.reports import label_code

# Tag for an app whose name is blank and which the dictionary does not know.
OTHER_APP = "其他"

# Operating-system tags by client code, and the tag of any other code.
OS_TAGS = {1: "D00010001", 2: "D00010002", 3: "D00010003"}
OS_OTHER_TAG = "D00010004"

# Network tags by connection name (exact, case-sensitive), and the tag of any other.
NETWORK_TAGS = {"Wifi": "D00020001", "4G": "D00020002", "3G": "D00020003", "2G": "D00020004"}
NETWORK_OTHER_TAG = "D00020005"

# Carrier tags by carrier name, and the tag of any other.
CARRIER_TAGS = {"移动": "D00030001", "联通": "D00030002", "电信": "D00030003"}
CARRIER_OTHER_TAG = "D00030004"

KEYWORD_MIN_LENGTH = 3
KEYWORD_MAX_LENGTH = 8

TAG_COLUMNS = ["tag", "weight"]

# What the tags of an event are made of, besides its place.
TAGGED_COLUMNS = [
    "adspacetype",
    "adspacetypename",
    "adplatformproviderid",
    "client",
    "networkmannername",
    "ispname",
    "keywords",
    "appid",
    "appname",
]


def ad_type_tag() -> Column:
    t = F.col("adspacetype")
    return F.when(t > 0, F.format_string("LC%02d", t))


def ad_name_tag() -> Column:
    name = F.col("adspacetypename")
    return F.when(not_blank(name), F.concat(F.lit("LN"), name))


def channel_tag() -> Column:
    return F.concat(F.lit("CN"), F.coalesce(F.col("adplatformproviderid"), F.lit(0)).cast("string"))


def app_tag_constant_fallback() -> Column:
    """App tag without dictionary: a blank name gives the bare tag ``其他``."""
    name = F.col("appname")
    return F.when(not_blank(name), F.concat(F.lit("APP"), name)).otherwise(F.lit(OTHER_APP))


def _match_text(c: Column, mapping: dict[str, str], other: str) -> Column:
    expr = None
    for value, tag in mapping.items():
        expr = F.when(c == value, F.lit(tag)) if expr is None else expr.when(c == value, F.lit(tag))
    return expr.otherwise(F.lit(other))


def os_tag() -> Column:
    return label_code(F.col("client"), OS_TAGS, OS_OTHER_TAG)


def network_tag() -> Column:
    return _match_text(F.col("networkmannername"), NETWORK_TAGS, NETWORK_OTHER_TAG)


def carrier_tag() -> Column:
    return _match_text(F.col("ispname"), CARRIER_TAGS, CARRIER_OTHER_TAG)


def with_dictionary_name(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Attach ``_dict_appname``, the dictionary name of ``appid``."""
    lookup = dictionary.select(F.col("appid").alias("_dict_appid"), F.col("appname").alias("_dict_appname"))
    return events.join(lookup, events["appid"] == lookup["_dict_appid"], "left").drop("_dict_appid")


def app_tag() -> Column:
    """App tag after :func:`with_dictionary_name`."""
    name = F.when(not_blank(F.col("appname")), F.col("appname")).otherwise(
        F.coalesce(F.col("_dict_appname"), F.lit(OTHER_APP))
    )
    return F.concat(F.lit("APP"), name)


def _tag_rows(events: DataFrame, keys: Sequence[str], tag: Column) -> DataFrame:
    return events.select(*keys, tag.alias("tag"), F.lit(1).cast("long").alias("weight")).where(
        F.col("tag").isNotNull()
    )


def column_tags(events: DataFrame, keys: Sequence[str], family: str, dictionary: DataFrame | None = None) -> DataFrame:
    """Rows of one single-valued family: ``ad_type``, ``ad_name``, ``channel``, ``app``,
    ``app_constant``, ``os``, ``network`` or ``carrier``."""
    if family == "app":
        if dictionary is None:
            raise ValueError("the app family needs the app dictionary")
        return _tag_rows(with_dictionary_name(events, dictionary), keys, app_tag())
    makers = {
        "ad_type": ad_type_tag,
        "ad_name": ad_name_tag,
        "channel": channel_tag,
        "app_constant": app_tag_constant_fallback,
        "os": os_tag,
        "network": network_tag,
        "carrier": carrier_tag,
    }
    return _tag_rows(events, keys, makers[family]())


def keyword_pieces(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every '|'-separated piece of ``keywords`` with 3 to 8 characters, repeats kept."""
    pieces = events.select(*keys, F.explode(F.split(F.col("keywords"), r"\|", -1)).alias("piece"))
    return pieces.where(F.length("piece").between(KEYWORD_MIN_LENGTH, KEYWORD_MAX_LENGTH))


def filter_stop_words(pieces: DataFrame, stop_words: DataFrame, stop_mode: str = "drop", column: str = "piece") -> DataFrame:
    """Drop pieces on the stop list (``'drop'``) or keep only them (``'keep'``).

    Words compare exactly: case-sensitive, untrimmed.
    """
    how = {"drop": "left_anti", "keep": "left_semi"}[stop_mode]
    return pieces.join(stop_words.select(F.col("word").alias(column)), column, how)


def keyword_tags(events: DataFrame, keys: Sequence[str], stop_words: DataFrame, stop_mode: str = "drop") -> DataFrame:
    """``K`` + piece for qualifying pieces.

    ``stop_mode='drop'`` removes pieces on the stop list; ``'keep'`` keeps
    only those pieces instead.
    """
    kept = filter_stop_words(keyword_pieces(events, keys), stop_words, stop_mode)
    return kept.select(*keys, F.concat(F.lit("K"), F.col("piece")).alias("tag"), F.lit(1).cast("long").alias("weight"))


def area_tags(located: DataFrame, keys: Sequence[str], cell_areas: DataFrame) -> DataFrame:
    """One tag per distinct business-area name of each located event's cell.

    ``located`` carries a ``cell`` column (see :mod:`adpulse.operators.geo`);
    ``cell_areas`` maps cells to name arrays.  A small lookup is broadcast
    (see :mod:`adpulse.plans.inputs`); a large one is joined with a shuffle,
    where adaptive execution splits cells that hold many events.
    """
    joined = located.select(*keys, "cell").join(cell_areas.select("cell", "areas"), "cell", "inner")
    return joined.select(
        *keys, F.explode(F.array_distinct("areas")).alias("tag"), F.lit(1).cast("long").alias("weight")
    )


def event_tags(
    events: DataFrame,
    keys: Sequence[str],
    dictionary: DataFrame,
    stop_words: DataFrame,
    cell_areas: DataFrame | None,
    app_fallback: str = "dictionary",
    stop_mode: str = "drop",
    extra_families: Sequence[Column | Callable[[DataFrame], DataFrame]] = (),
) -> DataFrame:
    """All tags of every event as ``(*keys, tag, weight)`` rows, repeats kept.

    The events are read once: dictionary and areas are joined to them, and the
    tags of all families leave in one list per event.  ``cell_areas`` gives
    the area family; pass ``None`` to skip it.  ``extra_families`` adds
    families of one's own: a string ``Column`` (one tag per event, NULL for
    none) joins the list; a function from the events to ``(*keys, tag,
    weight)`` rows is unioned as it is.
    """
    if app_fallback not in ("dictionary", "constant"):
        raise ValueError("app_fallback must be 'dictionary' or 'constant'")
    if stop_mode not in ("drop", "keep"):
        raise ValueError("stop_mode must be 'drop' or 'keep'")
    # Large lookups shuffle the events, whose columns are shorter than their tags: the tags are made afterwards.
    own = {f"_own{n}": f for n, f in enumerate(f for f in extra_families if isinstance(f, Column))}
    kept = [F.col(k).alias(f"_key{n}") for n, k in enumerate(keys)]
    kept += [*map(F.col, TAGGED_COLUMNS), *(tag.alias(name) for name, tag in own.items())]
    if cell_areas is None:
        rows = events.select(*kept, F.lit(None).cast("array<string>").alias("_areas"))
    else:
        areas = cell_areas.select("cell", F.array_distinct("areas").alias("_areas"))
        rows = with_cell(events, kept).join(areas, "cell", "left")
    if app_fallback == "dictionary":
        rows, app = with_dictionary_name(rows, dictionary), app_tag()
    else:
        app = app_tag_constant_fallback()
    single = [ad_type_tag(), ad_name_tag(), channel_tag(), os_tag(), network_tag(), carrier_tag(), app, *map(F.col, own)]
    none = F.array().cast("array<string>")
    # Keywords come last, and become tags once they have rows of their own.
    texts = F.concat(F.array(*single), F.coalesce("_areas", none), F.coalesce(F.split("keywords", r"\|", -1), none))
    others = len(single) + F.coalesce(F.array_size("_areas"), F.lit(0))
    names = [F.col(f"_key{n}").alias(k) for n, k in enumerate(keys)]
    rows = rows.select(*names, others.alias("_others"), F.posexplode(texts).alias("_place", "_text"))
    word = F.col("_place") >= F.col("_others")
    fits = F.length("_text").between(KEYWORD_MIN_LENGTH, KEYWORD_MAX_LENGTH)
    tag = F.when(~word, F.col("_text")).when(fits, F.concat(F.lit("K"), "_text"))
    rows = rows.select(*keys, word.alias("_word"), tag.alias("tag")).where("tag is not null")
    # Tags of other families look up a word that no list has.
    stops = stop_words.select(F.concat(F.lit("K"), "word").alias("_stop"), F.lit(True).alias("_listed"))
    # A word listed twice can't drop a tag twice, but would keep it twice.
    stops = stops.distinct() if stop_mode == "keep" else stops
    look_up = F.when(F.col("_word"), F.col("tag")).otherwise(F.concat(F.lit("-"), "tag"))
    rows = rows.withColumn("_look_up", look_up).join(stops, F.col("_look_up") == F.col("_stop"), "left")
    wanted = F.col("_listed").isNull() if stop_mode == "drop" else F.col("_listed").isNotNull() | ~F.col("_word")
    out = rows.where(wanted).select(*keys, "tag", F.lit(1).cast("long").alias("weight"))
    for family in extra_families:
        if not isinstance(family, Column):
            out = out.unionByName(family(events).select(*keys, "tag", F.col("weight").cast("long")))
    return out
