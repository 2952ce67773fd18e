"""Stream jobs run to completion over a data folder's event files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.plans import inputs
from adpulse.plans.audience import IDENTIFIED_SQL, PRIMARY_ID_SQL
from adpulse.plans.profiles import DEFAULT_DAY, open_store, user_tag_rows
from adpulse.session import fresh_path
from adpulse.sources.tables import table_path
from adpulse.streaming.area_report import latest_area_report, start_area_report_stream
from adpulse.streaming.profiles import start_profile_stream
from adpulse.streaming.visits import latest_visits, start_visit_stream

EVENTS_TABLE = "ad_events"


def event_source(spark: SparkSession, data_dir: str) -> tuple[str, str | None]:
    """Folder and file-name filter to stream the event table from.

    A table stored as one file is streamed from the data folder, filtered to
    that file's name; a table stored as a folder of files is streamed from
    that folder, so files added to it later are picked up.
    """
    path = table_path(data_dir, EVENTS_TABLE)
    name = f"{EVENTS_TABLE}.parquet"
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        return data_dir, name
    return path, None


def stream_report_area(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Run the running area funnel over the folder's event files until they are all processed."""
    work_dir = work_dir or fresh_path(spark, "stream_report_area")
    schema = spark.read.parquet(table_path(data_dir, EVENTS_TABLE)).schema
    source, file_glob = event_source(spark, data_dir)
    query = start_area_report_stream(
        spark,
        source,
        schema,
        checkpoint=f"{work_dir}/checkpoint",
        target=f"{work_dir}/snapshots",
        file_glob=file_glob,
        files_per_batch=files_per_batch,
    )
    query.awaitTermination()
    return latest_area_report(spark, f"{work_dir}/snapshots")


def stream_user_profiles(
    spark: SparkSession,
    data_dir: str,
    day: str = DEFAULT_DAY,
    store: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Build the day's profiles from the event files as a stream; return the store's rows for the day."""
    target = open_store(spark, data_dir, store)
    work_dir = work_dir or fresh_path(spark, "stream_user_profiles")
    schema = inputs.events(spark, data_dir).schema
    source, file_glob = event_source(spark, data_dir)
    query = start_profile_stream(
        spark,
        source,
        schema,
        tagger=lambda batch: user_tag_rows(spark, data_dir, events=batch),
        store=target,
        day=day,
        work_dir=work_dir,
        file_glob=file_glob,
    )
    query.awaitTermination()
    return target.read_day(day)


def stream_user_visits(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Run the visit stream over the folder's event files until they are all processed; return the visits."""
    work_dir = work_dir or fresh_path(spark, "stream_user_visits")
    source, file_glob = event_source(spark, data_dir)
    schema = inputs.events(spark, data_dir).schema
    start_visit_stream(spark, source, schema, work_dir, file_glob, files_per_batch).awaitTermination()
    return latest_visits(spark, work_dir)


# --- The same results in SQL ---------------------------------------------------

USER_VISITS_SQL = f"""
WITH rows AS (
    SELECT {PRIMARY_ID_SQL} AS user_id, requestdate, try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') AS t,
           CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END AS click
    FROM ad_events WHERE ({IDENTIFIED_SQL})
      AND regexp_full_match(requestdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
),
marked AS (
    SELECT *, CASE WHEN epoch(t) - epoch(lag(t) OVER w) <= 1800 THEN 0 ELSE 1 END AS begins
    FROM rows WHERE t IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY t)
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY t) AS visit FROM marked)
SELECT user_id, min(requestdate) AS visit_start, max(requestdate) AS visit_end,
       CAST(epoch(max(t)) - epoch(min(t)) AS BIGINT) AS seconds, count(*) AS events, CAST(sum(click) AS BIGINT) AS clicks
FROM numbered GROUP BY user_id, visit
"""
