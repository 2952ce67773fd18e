"""Geo jobs: cells of events, geocoder answers, the business-area cache and area reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.functions.funnel import FUNNEL_INPUTS
from adpulse.functions.geohash import GEOHASH_ALPHABET
from adpulse.operators import geo as G
from adpulse.plans import inputs
from adpulse.plans.reports import FUNNEL_COLUMNS_SQL
from adpulse.session import fresh_path
from adpulse.sources.tables import read_table


def assign_geo_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-box events with their parsed point and 8-character geohash cell."""
    return G.locate(inputs.events(spark, data_dir), ["sessionid"])


def flatten_geocoder_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-area names per answered cell, from stored reverse-geocoder responses."""
    return G.flatten_geocoder_responses(read_table(spark, data_dir, "geo_responses"))


def refreshed_area_cache(spark: SparkSession, data_dir: str, events: DataFrame | None = None) -> DataFrame:
    """The refreshed cache without writing it: kept non-empty entries plus stored answers for needed cells."""
    needed = G.locate(inputs.events(spark, data_dir) if events is None else events, []).select("cell")
    return G.refresh_area_cache(needed, inputs.area_cache(spark, data_dir), inputs.geocoder_answers(spark, data_dir))


def refresh_area_cache(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Fill the cache for the cells events need and save it to a new location.

    The old cache is only read; the refreshed one is written to ``target``
    (a fresh folder under the shared folder by default) and read back.
    """
    target = target or fresh_path(spark, "area_cache")
    refreshed_area_cache(spark, data_dir).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def geocode_missing_cells(
    spark: SparkSession, data_dir: str, fetch, target: str | None = None
) -> DataFrame:
    """Ask a reverse geocoder (``fetch``: cell -> response text) for cells the cache lacks.

    Only the non-empty answers are stored, at ``target`` (a new folder under
    the shared folder by default), and returned as read back.
    """
    located = G.locate(inputs.events(spark, data_dir), [])
    answers = G.geocode_missing_cells(located, inputs.area_cache(spark, data_dir), fetch)
    target = target or fresh_path(spark, "geocoded_cells")
    answers.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def geo_cell_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per needed cell: its events and whether the cache or the stored answers can serve it."""
    located = G.locate(inputs.events(spark, data_dir), [])
    return G.cell_demand(located, inputs.area_cache(spark, data_dir), inputs.geocoder_answers(spark, data_dir))


def report_business_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad funnel per business-area name of each located event."""
    located = G.locate(inputs.events(spark, data_dir), FUNNEL_INPUTS)
    return G.business_area_report(located, inputs.cell_areas(spark, data_dir))


def reach_near_business_areas(spark: SparkSession, data_dir: str, metres: float = 3000.0) -> DataFrame:
    """Users and events near each business area of the refreshed cache."""
    return G.reach_near_areas(inputs.events(spark, data_dir), refreshed_area_cache(spark, data_dir), metres)


# --- The same results in SQL ---------------------------------------------------



def java_double_sql(column: str) -> str:
    """A double parsed with the log's rules, NULL when the text is not a number."""
    stripped = f"regexp_replace({column}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    pattern = "NaN|[+-]?Infinity|[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?"
    return (
        f"CASE WHEN regexp_full_match({stripped}, '{pattern}') "
        f"THEN TRY_CAST(regexp_replace({stripped}, '[fFdD]$', '') AS DOUBLE) END"
    )


def _cell_index_sql(value: str, low: float, span: float, bits: int) -> str:
    cells = 1 << bits
    q0 = f"floor(({value} - ({low})) / {span} * {cells})"
    edge = f"({q0}) * {span} / {cells} + ({low})"
    next_edge = f"(({q0}) + 1) * {span} / {cells} + ({low})"
    fixed = f"CASE WHEN {value} < {edge} THEN {q0} - 1 WHEN {value} >= {next_edge} THEN {q0} + 1 ELSE {q0} END"
    return f"CAST(least(greatest({fixed}, 0), {cells - 1}) AS BIGINT)"


def _interleave_sql(qlon: str, qlat: str, lon_bits: int, lat_bits: int) -> str:
    total = lon_bits + lat_bits
    terms = []
    for i in range(total):
        src, bit = (qlon, lon_bits - 1 - i // 2) if i % 2 == 0 else (qlat, lat_bits - 1 - i // 2)
        terms.append(f"((({src} >> {bit}) & 1) << {total - 1 - i})")
    return "(" + " | ".join(terms) + ")"


def _characters_sql(code: str, precision: int) -> str:
    return " || ".join(
        f"substr('{GEOHASH_ALPHABET}', CAST((({code} >> {5 * (precision - 1 - i)}) & 31) + 1 AS INTEGER), 1)"
        for i in range(precision)
    )


def located_sql(columns: str = "sessionid", where_sql: str = "TRUE", precision: int = 8) -> str:
    """In-box events with ``lon``, ``lat`` and their geohash ``cell``, plus the given columns."""
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    return f"""
SELECT * EXCLUDE (qlon, qlat, code), {_characters_sql('code', precision)} AS cell FROM (
  SELECT *, {_interleave_sql('qlon', 'qlat', lon_bits, lat_bits)} AS code FROM (
    SELECT *, {_cell_index_sql('lon', -180.0, 360.0, lon_bits)} AS qlon,
              {_cell_index_sql('lat', -90.0, 180.0, lat_bits)} AS qlat FROM (
      SELECT {columns}, {java_double_sql('long')} AS lon, {java_double_sql('lat')} AS lat FROM ad_events
      WHERE {where_sql}
    ) WHERE NOT isnan(lon) AND NOT isnan(lat) AND lon BETWEEN 73 AND 135 AND lat > 3 AND lat < 54
  )
)
"""


ASSIGN_GEO_CELLS_SQL = f"SELECT sessionid, lon, lat, cell FROM ({located_sql()})"

GEOCODER_AREAS_SQL = """
WITH parsed AS (
    SELECT cell,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                     AND json_extract_string(body, '$.status') = '1'
                     AND json_type(body, '$.regeocode.addressComponent.businessAreas') = 'ARRAY'
                THEN json_extract(body, '$.regeocode.addressComponent.businessAreas[*]') END AS items
    FROM geo_responses
), names AS (
    SELECT cell, json_extract_string(item, '$.name') AS name
    FROM (SELECT cell, unnest(items) AS item FROM parsed WHERE items IS NOT NULL)
    WHERE json_type(item) = 'OBJECT' AND json_type(item, '$.name') = 'VARCHAR'
          AND json_extract_string(item, '$.name') <> ''
)
SELECT c.cell, coalesce(n.areas, CAST([] AS VARCHAR[])) AS areas
FROM (SELECT DISTINCT cell FROM geo_responses) c
LEFT JOIN (SELECT cell, list_sort(list_distinct(list(name))) AS areas FROM names GROUP BY cell) n USING (cell)
"""

REFRESHED_AREA_CACHE_SQL = f"""
WITH kept AS (SELECT cell, areas FROM area_cache WHERE areas IS NOT NULL AND len(areas) > 0),
     answers AS ({GEOCODER_AREAS_SQL})
SELECT cell, areas FROM kept
UNION ALL
SELECT cell, areas FROM answers
WHERE len(areas) > 0 AND cell IN (SELECT cell FROM ({located_sql()})) AND cell NOT IN (SELECT cell FROM kept)
"""

BUSINESS_AREA_TAGS_SQL = f"""
SELECT l.sessionid, unnest(list_distinct(c.areas)) AS tag, CAST(1 AS BIGINT) AS weight
FROM ({located_sql()}) l JOIN ({REFRESHED_AREA_CACHE_SQL}) c USING (cell)
"""

GEO_CELL_DEMAND_SQL = f"""
SELECT l.cell, count(*) AS events,
       bool_or(l.cell IN (SELECT cell FROM area_cache WHERE areas IS NOT NULL AND len(areas) > 0)) AS cached,
       bool_or(l.cell IN (SELECT cell FROM ({GEOCODER_AREAS_SQL}) WHERE len(areas) > 0)) AS answered
FROM ({located_sql()}) l GROUP BY l.cell
"""

BUSINESS_AREA_FUNNEL_SQL = f"""
SELECT area, {FUNNEL_COLUMNS_SQL} FROM (
    SELECT l.*, unnest(list_distinct(c.areas)) AS area
    FROM ({located_sql(', '.join(FUNNEL_INPUTS))}) l JOIN ({REFRESHED_AREA_CACHE_SQL}) c USING (cell)
) GROUP BY area
"""
