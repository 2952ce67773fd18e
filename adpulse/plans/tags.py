"""Tag jobs: each family alone, and all families of every event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.operators import tags as T
from adpulse.operators.geo import locate
from adpulse.plans import inputs
from adpulse.plans.geo import REFRESHED_AREA_CACHE_SQL, located_sql
from adpulse.plans.reports import APP_DICTIONARY_SQL, not_blank_sql

KEY = ["sessionid"]


def _family(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    dictionary = inputs.dictionary(spark, data_dir) if family == "app" else None
    return T.column_tags(inputs.events(spark, data_dir), KEY, family, dictionary)


def tags_ad_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad-slot type tag (LC + two-digit code) of each event."""
    return _family(spark, data_dir, "ad_type")


def tags_ad_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad-slot name tag (LN + name) of each event with a name."""
    return _family(spark, data_dir, "ad_name")


def tags_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad platform tag (CN + id) of each event."""
    return _family(spark, data_dir, "channel")


def tags_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """App tag of each event, blank names filled from the dictionary."""
    return _family(spark, data_dir, "app")


def tags_app_constant_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """App tag of each event where a blank name gives the bare tag 其他."""
    return _family(spark, data_dir, "app_constant")


def tags_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating-system tag of each event."""
    return _family(spark, data_dir, "os")


def tags_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network connection tag of each event."""
    return _family(spark, data_dir, "network")


def tags_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier tag of each event."""
    return _family(spark, data_dir, "carrier")


def tags_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword tags of each event, stop words dropped."""
    return T.keyword_tags(inputs.events(spark, data_dir), KEY, inputs.stop_words(spark, data_dir), "drop")


def tags_keyword_keep_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword tags of each event where only stop words become tags."""
    return T.keyword_tags(inputs.events(spark, data_dir), KEY, inputs.stop_words(spark, data_dir), "keep")


def tags_business_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-area tags of each located event, from the refreshed cache."""
    located = locate(inputs.events(spark, data_dir), KEY)
    return T.area_tags(located, KEY, inputs.cell_areas(spark, data_dir))


def event_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag of every event (identified or not), default settings."""
    events = inputs.events(spark, data_dir)
    return T.event_tags(
        events,
        KEY,
        inputs.dictionary(spark, data_dir),
        inputs.stop_words(spark, data_dir),
        inputs.cell_areas(spark, data_dir),
    )


def top_keywords(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` qualifying keyword pieces found in the most events."""
    events = inputs.events(spark, data_dir).select("keywords")
    pieces = events.select(
        F.explode(
            F.array_distinct(
                F.filter(
                    F.split(F.col("keywords"), r"\|", -1),
                    lambda p: F.length(p).between(T.KEYWORD_MIN_LENGTH, T.KEYWORD_MAX_LENGTH),
                )
            )
        ).alias("keyword")
    )
    words = inputs.stop_words(spark, data_dir).select(F.col("word").alias("keyword"))
    counts = pieces.join(words, "keyword", "left_anti").groupBy("keyword").agg(F.count("*").alias("events"))
    order = [F.col("events").desc(), F.col("keyword").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "keyword", "events"
    )


# --- The same results in SQL ---------------------------------------------------

NB_ADNAME = not_blank_sql("adspacetypename")
NB_APPNAME = not_blank_sql("appname")

AD_TYPE_TAGS_SQL = """
SELECT sessionid, 'LC' || lpad(CAST(adspacetype AS VARCHAR), CAST(greatest(2, length(CAST(adspacetype AS VARCHAR))) AS INTEGER), '0')
       AS tag, CAST(1 AS BIGINT) AS weight
FROM ad_events WHERE adspacetype > 0
"""

AD_NAME_TAGS_SQL = f"""
SELECT sessionid, 'LN' || adspacetypename AS tag, CAST(1 AS BIGINT) AS weight
FROM ad_events WHERE {NB_ADNAME}
"""

CHANNEL_TAGS_SQL = """
SELECT sessionid, 'CN' || CAST(coalesce(adplatformproviderid, 0) AS VARCHAR) AS tag, CAST(1 AS BIGINT) AS weight
FROM ad_events
"""

APP_TAGS_SQL = f"""
SELECT e.sessionid,
       'APP' || CASE WHEN {not_blank_sql('e.appname')} THEN e.appname ELSE coalesce(d.appname, '其他') END AS tag,
       CAST(1 AS BIGINT) AS weight
FROM ad_events e LEFT JOIN ({APP_DICTIONARY_SQL}) d ON e.appid = d.appid
"""

APP_CONSTANT_TAGS_SQL = f"""
SELECT sessionid, CASE WHEN {NB_APPNAME} THEN 'APP' || appname ELSE '其他' END AS tag, CAST(1 AS BIGINT) AS weight
FROM ad_events
"""

OS_TAGS_SQL = """
SELECT sessionid,
       CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003' ELSE 'D00010004' END AS tag,
       CAST(1 AS BIGINT) AS weight
FROM ad_events
"""

NETWORK_TAGS_SQL = """
SELECT sessionid,
       CASE networkmannername WHEN 'Wifi' THEN 'D00020001' WHEN '4G' THEN 'D00020002'
            WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END AS tag,
       CAST(1 AS BIGINT) AS weight
FROM ad_events
"""

CARRIER_TAGS_SQL = """
SELECT sessionid,
       CASE ispname WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002'
            WHEN '电信' THEN 'D00030003' ELSE 'D00030004' END AS tag,
       CAST(1 AS BIGINT) AS weight
FROM ad_events
"""

KEYWORD_PIECES_SQL = """
SELECT sessionid, piece FROM (
    SELECT sessionid, unnest(string_split(keywords, '|')) AS piece FROM ad_events WHERE keywords IS NOT NULL
) WHERE length(piece) BETWEEN 3 AND 8
"""

KEYWORD_TAGS_SQL = f"""
SELECT sessionid, 'K' || piece AS tag, CAST(1 AS BIGINT) AS weight
FROM ({KEYWORD_PIECES_SQL}) WHERE piece NOT IN (SELECT value FROM stop_words)
"""

KEYWORD_TAGS_KEEP_STOP_WORDS_SQL = f"""
SELECT sessionid, 'K' || piece AS tag, CAST(1 AS BIGINT) AS weight
FROM ({KEYWORD_PIECES_SQL}) WHERE piece IN (SELECT value FROM stop_words)
"""

TOP_KEYWORDS_SQL = """
WITH per_event AS (
    SELECT DISTINCT rid, piece FROM (
        SELECT rid, unnest(string_split(keywords, '|')) AS piece
        FROM (SELECT row_number() OVER () AS rid, keywords FROM ad_events WHERE keywords IS NOT NULL)
    ) WHERE length(piece) BETWEEN 3 AND 8 AND piece NOT IN (SELECT value FROM stop_words)
), counts AS (SELECT piece AS keyword, count(*) AS events FROM per_event GROUP BY piece)
SELECT CAST(row_number() OVER (ORDER BY events DESC, keyword) AS INTEGER) AS rank, keyword, events
FROM counts ORDER BY rank LIMIT 50
"""


def event_tag_rows_sql(key_sql: str, where_sql: str = "TRUE") -> str:
    """``(k, tag)`` rows of every tag of the events passing ``where_sql``, keyed by ``key_sql``."""
    return f"""
WITH base AS (
    SELECT {key_sql} AS k, e.*, d.appname AS dict_appname
    FROM ad_events e LEFT JOIN ({APP_DICTIONARY_SQL}) d ON e.appid = d.appid
    WHERE {where_sql}
), fixed AS (
    SELECT k, CASE WHEN adspacetype > 0 THEN 'LC' || lpad(CAST(adspacetype AS VARCHAR),
              CAST(greatest(2, length(CAST(adspacetype AS VARCHAR))) AS INTEGER), '0') END AS tag FROM base
    UNION ALL SELECT k, CASE WHEN {NB_ADNAME} THEN 'LN' || adspacetypename END FROM base
    UNION ALL SELECT k, 'CN' || CAST(coalesce(adplatformproviderid, 0) AS VARCHAR) FROM base
    UNION ALL SELECT k, 'APP' || CASE WHEN {NB_APPNAME} THEN appname ELSE coalesce(dict_appname, '其他') END FROM base
    UNION ALL SELECT k, CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003'
              ELSE 'D00010004' END FROM base
    UNION ALL SELECT k, CASE networkmannername WHEN 'Wifi' THEN 'D00020001' WHEN '4G' THEN 'D00020002'
              WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END FROM base
    UNION ALL SELECT k, CASE ispname WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002'
              WHEN '电信' THEN 'D00030003' ELSE 'D00030004' END FROM base
), keywords AS (
    SELECT k, 'K' || piece AS tag FROM (
        SELECT k, unnest(string_split(keywords, '|')) AS piece FROM base WHERE keywords IS NOT NULL
    ) WHERE length(piece) BETWEEN 3 AND 8 AND piece NOT IN (SELECT value FROM stop_words)
), areas AS (
    SELECT l.k, unnest(list_distinct(c.areas)) AS tag
    FROM ({located_sql(f"{key_sql} AS k", where_sql)}) l JOIN ({REFRESHED_AREA_CACHE_SQL}) c USING (cell)
)
SELECT k, tag FROM fixed WHERE tag IS NOT NULL
UNION ALL SELECT k, tag FROM keywords
UNION ALL SELECT k, tag FROM areas
"""


EVENT_TAGS_SQL = f"SELECT k AS sessionid, tag, CAST(1 AS BIGINT) AS weight FROM ({event_tag_rows_sql('sessionid')})"
