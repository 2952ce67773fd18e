"""The nightly run: from raw log lines to events, reports and the profile store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators.profiles import encode_profiles, merge_tag_weights
from adpulse.operators.reports import area_report
from adpulse.plans.geo import refreshed_area_cache
from adpulse.plans.ingest import INGESTED_EVENTS_SQL, ingest_log, log_line_rejects
from adpulse.plans.profiles import DEFAULT_DAY, UPSERTED_PROFILE_STORE_SQL, open_store, user_tag_rows
from adpulse.session import fresh_path
from adpulse.sources.sinks import write_parquet


def nightly_log_run(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, target: str | None = None, store: str | None = None
) -> DataFrame:
    """Process one batch of log lines and return the whole profile store afterwards.

    Everything but the profiles goes to new folders under ``target``:
    ``quarantine`` (rejected lines), ``events`` (the typed table), ``area_report``
    and ``area_cache`` (business areas, filled for the cells of this batch).
    The users' new tags are stored last, under ``day``; other days and users
    keep theirs.  So a run that dies leaves the store as it was, and can be
    repeated with another ``target``; repeating a finished one changes nothing.
    """
    target = (target or fresh_path(spark, "nightly_run")).rstrip("/")
    log_line_rejects(spark, data_dir, f"{target}/quarantine")
    events = ingest_log(spark, data_dir, f"{target}/events")
    write_parquet(area_report(events), f"{target}/area_report")
    write_parquet(refreshed_area_cache(spark, data_dir, events), f"{target}/area_cache")
    profiles = merge_tag_weights(user_tag_rows(spark, data_dir, events), "user_id")
    kept = open_store(spark, data_dir, store)
    kept.upsert(encode_profiles(profiles), day)
    return kept.read()


NIGHTLY_PROFILE_STORE_SQL = f"""
WITH ad_events AS ({INGESTED_EVENTS_SQL})
SELECT * FROM ({UPSERTED_PROFILE_STORE_SQL})
"""
