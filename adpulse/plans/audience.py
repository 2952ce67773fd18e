"""Audience jobs: reach, daily users, approximate sizing, lookups and dictionary upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import attribution, bidding, overlap
from adpulse.operators import lookups as L
from adpulse.operators import reach as A
from adpulse.plans import inputs
from adpulse.plans.reports import APP_DICTIONARY_SQL, not_blank_sql
from adpulse.session import fresh_path
from adpulse.sources.tables import read_table


def load_app_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per app id from the dictionary text (field 4 -> field 1; repeated ids keep the greatest name)."""
    return L.load_app_dictionary(read_table(spark, data_dir, "app_dictionary"))


def load_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop-word list as distinct words, each line exactly as written."""
    return L.load_stop_words(read_table(spark, data_dir, "stop_words"))


def unknown_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """App ids seen in events but missing from the dictionary, with their events and blank-name events, for dictionary upkeep."""
    return L.unknown_apps(inputs.events(spark, data_dir), inputs.dictionary(spark, data_dir))


def reach_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct identified users and identified events per province and city."""
    return A.reach_by_area(inputs.events(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct identified users and their events per calendar day of the request time."""
    return A.daily_active_users(inputs.events(spark, data_dir))


def approx_reach_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users (HyperLogLog++, within a few percent) and exact events per resolved app name."""
    return A.approx_reach_by_app(inputs.events(spark, data_dir), inputs.dictionary(spark, data_dir))


def approx_spend_quantiles_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won-event count and approximate median and 90th percentile of winning prices per ad platform."""
    return A.spend_quantiles_by_channel(inputs.events(spark, data_dir))


def new_users_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many identified users are seen for the first time on each day."""
    return A.new_users_by_day(inputs.events(spark, data_dir))


def plan_app_reach(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The apps that together reach many users, each adding the most people not reached yet."""
    return A.plan_app_reach(inputs.events(spark, data_dir), inputs.dictionary(spark, data_dir), k)


def app_overlap_by_area(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """How many users each area shares with each of the largest apps, from sketches stored per day."""
    path = fresh_path(spark, "reach-sketches")
    overlap.reach_sketches(inputs.events(spark, data_dir), inputs.dictionary(spark, data_dir)).write.parquet(path)
    return overlap.app_overlap_by_area(spark.read.parquet(path), k)


def retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the users first seen on a day come back one, two or more days later."""
    return A.retention_by_cohort(inputs.events(spark, data_dir))


def frequency_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each ad order reached the same user and how many clicked, for frequency caps."""
    return attribution.frequency_by_order(inputs.events(spark, data_dir))


def attribute_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ad click with the impression that led to it and the seconds between them."""
    return attribution.attribute_clicks(inputs.events(spark, data_dir))


def predict_bid_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last day's bids with their probability of winning, learned from earlier days."""
    return bidding.predict_bid_wins(inputs.events(spark, data_dir))


def credit_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credit for ad clicks divided among the ad platforms whose impressions led up to them."""
    return attribution.credit_channels(inputs.events(spark, data_dir))


def win_rate_by_bid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad platform, the share of bids won at each bid price, as a curve that never falls."""
    return bidding.win_rate_by_bid_price(inputs.events(spark, data_dir))


# --- The same results in SQL ---------------------------------------------------

ID_COLUMNS_SQL = ["imei", "mac", "idfa", "openudid", "androidid"]
IDENTIFIED_SQL = " OR ".join(not_blank_sql(c) for c in ID_COLUMNS_SQL)
PRIMARY_ID_SQL = (
    "CASE "
    + " ".join(f"WHEN {not_blank_sql(c)} THEN '{c}:' || {c}" for c in ID_COLUMNS_SQL)
    + " END"
)

STOP_WORDS_SQL = "SELECT DISTINCT value AS word FROM stop_words"

UNKNOWN_APPS_SQL = f"""
SELECT appid, count(*) AS events, count(*) FILTER (WHERE NOT {not_blank_sql('appname')}) AS blank_names
FROM ad_events
WHERE {not_blank_sql('appid')} AND appid NOT IN (SELECT appid FROM ({APP_DICTIONARY_SQL}))
GROUP BY appid
"""

REACH_BY_AREA_SQL = f"""
SELECT provincename, cityname, count(DISTINCT {PRIMARY_ID_SQL}) AS users, count(*) AS events
FROM ad_events WHERE {IDENTIFIED_SQL} GROUP BY provincename, cityname
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT substr(requestdate, 1, 10) AS day, count(DISTINCT {PRIMARY_ID_SQL}) AS users, count(*) AS events
FROM ad_events WHERE {IDENTIFIED_SQL} GROUP BY 1
"""

NEW_USERS_BY_DAY_SQL = f"""
SELECT day, count(*) AS new_users FROM (
    SELECT {PRIMARY_ID_SQL} AS u, min(substr(requestdate, 1, 10)) AS day
    FROM ad_events WHERE {IDENTIFIED_SQL} GROUP BY 1
) GROUP BY day
"""

REAL_DAY_SQL = """CASE WHEN regexp_full_match(substr(requestdate, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN TRY_CAST(substr(requestdate, 1, 10) AS DATE) END"""

RETENTION_BY_COHORT_SQL = f"""
WITH seen AS (SELECT DISTINCT {PRIMARY_ID_SQL} AS u, {REAL_DAY_SQL} AS day FROM ad_events WHERE {IDENTIFIED_SQL}),
firsts AS (SELECT u, min(day) AS first FROM seen GROUP BY u),
sizes AS (SELECT first, count(*) AS cohort_users FROM firsts GROUP BY first)
SELECT CAST(first AS VARCHAR) AS cohort_day, CAST(day - first AS INTEGER) AS days_since, count(*) AS users,
       any_value(cohort_users) AS cohort_users, count(*) / any_value(cohort_users) AS retention
FROM seen JOIN firsts USING (u) JOIN sizes USING (first) WHERE day IS NOT NULL GROUP BY first, day
"""

FREQUENCY_BY_ORDER_SQL = f"""
SELECT adorderid, impressions, count(*) AS users, count(*) FILTER (WHERE clicks > 0) AS clickers FROM (
    SELECT adorderid, {PRIMARY_ID_SQL} AS u, count(*) FILTER (WHERE requestmode = 2) AS impressions,
           count(*) FILTER (WHERE requestmode = 3) AS clicks
    FROM ad_events WHERE ({IDENTIFIED_SQL}) AND adorderid <> 0 AND iseffective = 1 GROUP BY 1, 2
) WHERE impressions > 0 GROUP BY 1, 2
"""

ATTRIBUTED_CLICKS_SQL = f"""
WITH e AS (
    SELECT sessionid, {PRIMARY_ID_SQL} AS user_id, adorderid, requestdate, requestmode,
           CASE WHEN regexp_full_match(requestdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                THEN TRY_CAST(requestdate AS TIMESTAMP) END AS at
    FROM ad_events WHERE iseffective = 1 AND requestmode IN (2, 3)
),
c AS (SELECT row_number() OVER () AS n, * FROM e WHERE requestmode = 3),
m AS (
    SELECT c.n, e.sessionid, e.requestdate, e.at
    FROM c JOIN e ON e.requestmode = 2 AND e.user_id = c.user_id AND e.adorderid = c.adorderid AND e.at <= c.at
    WHERE c.adorderid <> 0 QUALIFY row_number() OVER (PARTITION BY c.n ORDER BY e.at DESC, e.sessionid NULLS LAST) = 1
)
SELECT c.sessionid, c.user_id, c.adorderid, c.requestdate AS clickdate, m.sessionid AS impression_sessionid,
       m.requestdate AS impressiondate, date_diff('second', m.at, c.at) AS seconds
FROM c LEFT JOIN m USING (n)
"""
