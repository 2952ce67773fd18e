"""Profile jobs: daily user profiles, their stored strings and the store upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import profiles as P
from adpulse.operators.attribution import is_click
from adpulse.operators.identity import busy_users, identified_events, primary_id
from adpulse.operators.segments import segment_users as divide_users
from adpulse.operators.tags import event_tags
from adpulse.plans import inputs
from adpulse.plans.audience import IDENTIFIED_SQL, PRIMARY_ID_SQL
from adpulse.plans.tags import event_tag_rows_sql
from adpulse.session import fresh_path
from adpulse.sources.profile_store import ProfileStore
from adpulse.sources.tables import read_table

DEFAULT_DAY = "20260301"


def user_tag_rows(spark: SparkSession, data_dir: str, events: DataFrame | None = None) -> DataFrame:
    """``(user_id, tag, weight)`` rows of every identified event, repeats kept."""
    events = inputs.events(spark, data_dir) if events is None else events
    users = identified_events(events).withColumn("user_id", primary_id())
    return event_tags(
        users,
        ["user_id"],
        inputs.dictionary(spark, data_dir),
        inputs.stop_words(spark, data_dir),
        inputs.cell_areas(spark, data_dir),
    )


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed tag weights per primary device id, all tags of a user in one partition."""
    busy = busy_users(inputs.events(spark, data_dir))
    return P.gathered_tag_weights(user_tag_rows(spark, data_dir), "user_id", busy)


def open_store(spark: SparkSession, data_dir: str, store: str | None) -> ProfileStore:
    """The store at ``store``, or a new store started from the folder's ``profile_store`` table."""
    if store is not None:
        return ProfileStore(spark, store)
    return ProfileStore.create(spark, fresh_path(spark, "profile_store"), read_table(spark, data_dir, "profile_store"))


def user_profiles(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, store: str | None = None) -> DataFrame:
    """Daily user profiles: computed once, stored under ``day`` and returned as a long table."""
    profiles = profile_table(spark, data_dir).checkpoint()
    open_store(spark, data_dir, store).upsert(P.encode_profiles(profiles), day)
    return profiles


def encode_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored profile string per user: 'tag,weight' pairs in tag order joined by commas."""
    return P.encode_profiles(profile_table(spark, data_dir))


def upsert_profile_store(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, store: str | None = None
) -> DataFrame:
    """Merge the day's new profile strings into the store and return the whole store."""
    target = open_store(spark, data_dir, store)
    target.upsert(P.encode_profiles(profile_table(spark, data_dir)), day)
    return target.read()


def profile_store_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most recent stored profile string."""
    return P.latest_profiles(read_table(spark, data_dir, "profile_store"))


def user_top_tags(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each user's strongest tags, ranked by weight then tag."""
    return P.top_tags(profile_table(spark, data_dir), k)


def tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users carrying each tag and the tag's total weight."""
    return P.tag_reach(profile_table(spark, data_dir))


def long_term_profiles(spark: SparkSession, data_dir: str, half_life: float = 7.0) -> DataFrame:
    """Each user's stored daily profiles in one, older days weighing less."""
    return P.long_term_profiles(read_table(spark, data_dir, "profile_store"), half_life)


def lookalike_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who have not clicked, scored by how much they resemble those who have."""
    clicks = identified_events(inputs.events(spark, data_dir)).where(is_click())
    return P.lookalike_scores(profile_table(spark, data_dir), clicks.select(primary_id().alias("user_id")).distinct())


def common_tag_sets(spark: SparkSession, data_dir: str, one_in: int = 10) -> DataFrame:
    """All combinations of profile tags that at least one user in ten has."""
    return P.common_tag_sets(profile_table(spark, data_dir), one_in)


def segment_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """All users divided into ``k`` segments of similar profiles."""
    return divide_users(profile_table(spark, data_dir), k)


PROFILE_STORE_LATEST_SQL = """
SELECT user_id, max(day) AS day, arg_max(tags, day) AS tags FROM profile_store GROUP BY user_id
"""

PROFILE_ROWS_SQL = f"""
SELECT k AS user_id, tag, CAST(count(*) AS BIGINT) AS weight
FROM ({event_tag_rows_sql(PRIMARY_ID_SQL, IDENTIFIED_SQL)}) GROUP BY 1, 2
"""

ENCODED_PROFILES_SQL = f"""
SELECT user_id, string_agg(tag || ',' || CAST(weight AS VARCHAR), ',' ORDER BY tag) AS tags
FROM ({PROFILE_ROWS_SQL}) GROUP BY user_id
"""

USER_TOP_TAGS_SQL = f"""
SELECT user_id, CAST(rank AS INTEGER) AS rank, tag, weight FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, tag) AS rank FROM ({PROFILE_ROWS_SQL})
) WHERE rank <= 5
"""

TAG_REACH_SQL = f"SELECT tag, count(*) AS users, CAST(sum(weight) AS BIGINT) AS weight FROM ({PROFILE_ROWS_SQL}) GROUP BY tag"

UPSERTED_DAY_SQL = f"""
WITH fresh AS ({ENCODED_PROFILES_SQL})
SELECT user_id, tags, day FROM profile_store
WHERE day = '{DEFAULT_DAY}' AND user_id NOT IN (SELECT user_id FROM fresh)
UNION ALL SELECT user_id, tags, '{DEFAULT_DAY}' AS day FROM fresh
"""

UPSERTED_PROFILE_STORE_SQL = f"""
SELECT user_id, tags, day FROM profile_store WHERE day <> '{DEFAULT_DAY}'
UNION ALL SELECT * FROM ({UPSERTED_DAY_SQL})
"""

LONG_TERM_PROFILES_SQL = r"""
WITH kept AS (
    SELECT user_id, day, CAST(strptime(day, '%Y%m%d') AS DATE) AS date, tags FROM profile_store
    WHERE regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL
      AND tags <> '' AND regexp_replace(tags, '(.+?),([0-9]{1,15})(,|$)', '', 'gs') = ''
),
pairs AS (
    SELECT user_id, day, date, unnest(regexp_extract_all(tags, '(?s)(.+?),([0-9]{1,15})(,|$)', 1)) AS tag,
           unnest(regexp_extract_all(tags, '(?s)(.+?),([0-9]{1,15})(,|$)', 2)) AS weight
    FROM kept
)
SELECT user_id, tag, sum(CAST(weight AS DOUBLE) * pow(0.5, ((SELECT max(date) FROM kept) - date) / 7.0)) AS weight,
       count(DISTINCT day) AS days, max(day) AS last_day
FROM pairs GROUP BY user_id, tag
"""

LOOKALIKE_AUDIENCE_SQL = f"""
WITH p AS ({PROFILE_ROWS_SQL}),
seeds AS (SELECT DISTINCT {PRIMARY_ID_SQL} AS user_id FROM ad_events
          WHERE ({IDENTIFIED_SQL}) AND requestmode = 3 AND iseffective = 1),
n AS (SELECT user_id, sqrt(sum(weight * weight)) AS length FROM p GROUP BY user_id),
s AS (SELECT tag, sum(weight / length) AS pull FROM p JOIN n USING (user_id) JOIN seeds USING (user_id) GROUP BY tag)
SELECT user_id, coalesce(sum(weight * pull), 0) / any_value(length) / (SELECT sqrt(sum(pull * pull)) FROM s) AS score
FROM p JOIN n USING (user_id) LEFT JOIN s USING (tag)
WHERE user_id NOT IN (SELECT user_id FROM seeds) GROUP BY user_id
"""
