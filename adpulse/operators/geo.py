"""Locations, geohash cells and business areas.

Events carry their position as text (``long``, ``lat``).  An event is
located when both parse as numbers (the log's double rules) and the point
lies in the service box; it then gets its 8-character geohash cell.  Cells
are the key of the business-area cache, which is filled from stored
reverse-geocoder answers for cells that events need.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.funnel import COUNT_MEASURES, count_conditions, qualifying_payment, qualifying_win_price
from adpulse.functions.geohash import cell_centre, with_geohash
from adpulse.functions.numbers import java_double
from adpulse.operators.identity import identified_events, primary_id
from adpulse.operators.joins import settled

# Service box: 73 <= longitude <= 135 (closed), 3 < latitude < 54 (open).
BOX_MIN_LON = 73.0
BOX_MAX_LON = 135.0
BOX_MIN_LAT = 3.0
BOX_MAX_LAT = 54.0

CELL_PRECISION = 8

EARTH_RADIUS_METRES = 6_371_000.0

# Shape of a geocoder answer as far as business areas are concerned; items
# stay raw JSON text so one odd item cannot hide the others.
BUSINESS_AREAS = "$[0].regeocode.addressComponent.businessAreas"


def in_box(
    lon: Column,
    lat: Column,
    min_lon: float = BOX_MIN_LON,
    max_lon: float = BOX_MAX_LON,
    min_lat: float = BOX_MIN_LAT,
    max_lat: float = BOX_MAX_LAT,
) -> Column:
    """Closed on longitude, open on latitude.

    NULL fails every comparison, and Spark orders NaN above all numbers, so
    NaN fails the upper bounds; no separate tests are needed.
    """
    return (lon >= min_lon) & (lon <= max_lon) & (lat > min_lat) & (lat < max_lat)


def _with_point(events: DataFrame, keep: Sequence[str | Column]) -> DataFrame:
    """Events with ``lon`` and ``lat`` parsed once.

    The point is produced through a one-row ``inline``, so later steps test the
    parsed values instead of Spark copying the parse into every comparison.
    """
    point = F.struct(java_double(F.col("long")).alias("lon"), java_double(F.col("lat")).alias("lat"))
    return events.select(*keep, F.inline(F.array(point)))


def locate(
    events: DataFrame,
    keep: Sequence[str] = ("sessionid",),
    box: tuple[float, float, float, float] = (BOX_MIN_LON, BOX_MAX_LON, BOX_MIN_LAT, BOX_MAX_LAT),
) -> DataFrame:
    """In-box events with parsed ``lon``, ``lat`` and their geohash ``cell``."""
    boxed = _with_point(events, keep).where(in_box(F.col("lon"), F.col("lat"), *box))
    located = with_geohash(boxed, "lon", "lat", "cell", CELL_PRECISION)
    # Every row here has a point, so the cell is never NULL.  Saying so keeps
    # the optimizer from inferring a NULL filter on the cell and copying the
    # whole cell expression into it below the projections.
    return located.withColumn("cell", F.coalesce(F.col("cell"), F.lit("")))


def with_cell(events: DataFrame, keep: Sequence[str | Column]) -> DataFrame:
    """All events with their ``cell``, which is a few characters of no cell outside the service box.

    Such values differ between events, so that a join on the cell spreads them.
    """
    points = _with_point(events, keep)
    inside = in_box(F.col("lon"), F.col("lat"))
    points = points.withColumns({c: F.when(inside, F.col(c)) for c in ("lon", "lat")})
    nowhere = F.concat(F.lit("-"), F.pmod(F.monotonically_increasing_id(), F.lit(1000)).cast("string"))
    located = with_geohash(points, "lon", "lat", "cell", CELL_PRECISION)
    return located.withColumn("cell", F.coalesce("cell", nowhere)).drop("lon", "lat")


def response_areas(body: Column) -> Column:
    """Business-area names of one answer: status 1, items that are objects with a text name."""
    # The parser ignores text after a complete value.  Inside an array and
    # inside an object, such text can't end both early.
    parsed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    inside = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}")))
    alone = (F.size(F.try_variant_get(parsed, "$", "array<variant>")) == 1) & inside.isNotNull()
    items = F.try_variant_get(parsed, BUSINESS_AREAS, "array<variant>")
    named = F.filter(items, lambda x: F.schema_of_variant(F.try_variant_get(x, "$.name", "variant")) == "STRING")
    names = F.filter(F.transform(named, lambda x: F.try_variant_get(x, "$.name", "string")), lambda n: F.length(n) > 0)
    return F.when(alone & (F.try_variant_get(parsed, "$[0].status", "string") == "1"), names)


def flatten_geocoder_responses(responses: DataFrame) -> DataFrame:
    """One row per answered cell: the sorted distinct names of all its answers (maybe empty)."""
    names = responses.select("cell", F.explode_outer(response_areas(F.col("body"))).alias("name"))
    return names.groupBy("cell").agg(F.array_sort(F.collect_set("name")).alias("areas"))


def non_empty_entries(cell_areas: DataFrame) -> DataFrame:
    return cell_areas.where(F.col("areas").isNotNull() & (F.size("areas") > 0))


def refresh_area_cache(needed_cells: DataFrame, cache: DataFrame, answers: DataFrame) -> DataFrame:
    """Keep every non-empty cache entry; add names for needed cells that lack one.

    ``needed_cells`` has a ``cell`` column (repeats allowed), ``cache`` and
    ``answers`` are ``(cell, areas)`` tables.  Empty or NULL cache entries
    that get no names are dropped.  Running it again on its own result changes
    nothing.
    """
    kept = non_empty_entries(cache.select("cell", "areas"))
    missing = needed_cells.select("cell").distinct().join(kept.select("cell"), "cell", "left_anti")
    added = missing.join(non_empty_entries(answers.select("cell", "areas")), "cell", "inner")
    return kept.unionByName(added)


def cell_demand(located: DataFrame, cache: DataFrame, answers: DataFrame) -> DataFrame:
    """Per needed cell: its events and whether the cache or the stored answers serve it."""
    per_cell = located.groupBy("cell").agg(F.count("*").alias("events"))
    cached = non_empty_entries(cache.select("cell", "areas")).select("cell", F.lit(True).alias("cached"))
    answered = non_empty_entries(answers.select("cell", "areas")).select("cell", F.lit(True).alias("answered"))
    return (
        per_cell.join(cached, "cell", "left")
        .join(answered, "cell", "left")
        .select(
            "cell",
            "events",
            F.coalesce("cached", F.lit(False)).alias("cached"),
            F.coalesce("answered", F.lit(False)).alias("answered"),
        )
    )


def business_area_report(located_events: DataFrame, cell_areas: DataFrame) -> DataFrame:
    """Funnel per business-area name, each event counted once per distinct name of its cell.

    Events are first summed per cell, so only one row per cell meets the
    name lookup; the per-cell sums are then spread to the cell's names.
    """
    conds = count_conditions()
    per_cell = located_events.groupBy("cell").agg(
        *[F.count_if(conds[m]).alias(m) for m in COUNT_MEASURES],
        F.sum(qualifying_win_price()).alias("win_price"),
        F.sum(qualifying_payment()).alias("payment"),
    )
    spread = per_cell.join(cell_areas.select("cell", "areas"), "cell", "inner").select(
        F.explode(F.array_distinct("areas")).alias("area"), *COUNT_MEASURES, "win_price", "payment"
    )
    return spread.groupBy("area").agg(
        *[F.sum(m).cast("long").alias(m) for m in COUNT_MEASURES],
        (F.sum("win_price") / F.lit(1000.0)).alias("dsp_ad_consume"),
        (F.sum("payment") / F.lit(1000.0)).alias("dsp_ad_cost"),
    )


def area_lookup(cache: DataFrame, answers: DataFrame) -> DataFrame:
    """Names to serve per cell: the non-empty cache entry, else the stored answers' names.

    For every cell an event needs this equals the refreshed cache of
    :func:`refresh_area_cache`, without first listing the needed cells.
    """
    kept = non_empty_entries(cache.select("cell", "areas"))
    fresh = non_empty_entries(answers.select("cell", "areas")).join(kept.select("cell"), "cell", "left_anti")
    return kept.unionByName(fresh)


def missing_cells(located: DataFrame, cache: DataFrame) -> DataFrame:
    """Distinct needed cells without a non-empty cache entry."""
    kept = non_empty_entries(cache.select("cell", "areas")).select("cell")
    return located.select("cell").distinct().join(kept, "cell", "left_anti")


def fetch_answers(cells: DataFrame, fetch: Callable[[str], str | None]) -> DataFrame:
    """``(cell, body)`` answers of a reverse geocoder for each cell, asked once per cell.

    ``fetch`` maps a cell to the response text (or ``None``); it runs inside
    the tasks over Arrow batches of distinct cells, so each executor keeps its
    own connections and no cell is requested twice.
    """

    def ask(batches):
        import pandas as pd

        for batch in batches:
            yield pd.DataFrame({"cell": batch["cell"], "body": [fetch(c) for c in batch["cell"]]})

    return cells.select("cell").mapInPandas(ask, "cell string, body string")


def geocode_missing_cells(
    located: DataFrame, cache: DataFrame, fetch: Callable[[str], str | None]
) -> DataFrame:
    """New cache entries for needed cells the cache lacks: the non-empty answers only."""
    answers = fetch_answers(missing_cells(located, cache), fetch)
    return non_empty_entries(flatten_geocoder_responses(answers))


def distance_metres(lon: Column, lat: Column, other_lon: Column, other_lat: Column) -> Column:
    """Length of the great circle between two points given in degrees."""
    a, b = F.radians(lat), F.radians(other_lat)
    half = F.pow(F.sin((b - a) / 2), F.lit(2)) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(other_lon - lon) / 2), F.lit(2))
    return 2 * EARTH_RADIUS_METRES * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def reach_near_areas(events: DataFrame, cell_areas: DataFrame, metres: float = 3000.0) -> DataFrame:
    """Users and events within ``metres`` of each business area, areas without any included.

    An area's places are the centres of the cells that list it.  Places and
    points fall into squares at least ``metres`` wide, and a place is looked
    for from its own square and the eight around it.  Each point is measured
    once, however many events it has, and meets an area once, however many of
    its places are near.
    """
    named = cell_areas.select(cell_centre(F.col("cell"), CELL_PRECISION).alias("centre"), F.explode("areas").alias("area"))
    places = settled(named.where("centre is not null and area is not null").select("area", "centre.lon", "centre.lat").distinct())
    # The squares' width in degrees; a degree of longitude is shortest at the edge of the box.
    high = math.degrees(metres / EARTH_RADIUS_METRES) * (1 + 1e-9)
    shortest = math.cos(math.radians(BOX_MAX_LAT + high))
    wide = math.degrees(2 * math.asin(min(math.sin(metres / EARTH_RADIUS_METRES / 2) / shortest, 1.0))) * (1 + 1e-9)
    column, row = F.floor(F.col("lon") / wide), F.floor(F.col("lat") / high)

    def around(place: Column) -> Column:
        return F.explode(F.sequence(place - 1, place + 1))

    squares = places.select("area", F.col("lon").alias("place_lon"), F.col("lat").alias("place_lat"), around(column).alias("x"), row.alias("y"))
    squares = squares.select("area", "place_lon", "place_lat", "x", around(F.col("y")).alias("y"))
    users = locate(identified_events(events).withColumn("user_id", primary_id()), ["user_id"])
    users = settled(users.groupBy("user_id", "lon", "lat").agg(F.count("*").alias("events")))
    points = users.select("lon", "lat").distinct().select("lon", "lat", column.alias("x"), row.alias("y"))
    apart = distance_metres(F.col("lon"), F.col("lat"), F.col("place_lon"), F.col("place_lat"))
    near = settled(points.join(squares, ["x", "y"]).where(apart <= metres).select("lon", "lat", "area").distinct())
    per_user = users.join(near, ["lon", "lat"]).groupBy("area", "user_id").agg(F.sum("events").alias("events"))
    reached = per_user.groupBy("area").agg(F.count("*").alias("users"), F.sum("events").alias("events"))
    none = places.select("area", F.lit(0).cast("long").alias("users"), F.lit(0).cast("long").alias("events")).distinct()
    return reached.unionByName(none).groupBy("area").agg(F.max("users").alias("users"), F.max("events").alias("events"))
