"""Every job against its SQL statement, run in DuckDB over the same tables."""

import pytest

from adpulse.plans import audience, geo, graph, identity, ingest, profiles, reports, sinks, streams, tags

from .oracle import assert_matches_sql

PAIRS = [
    (reports.report_area, reports.AREA_FUNNEL_SQL),
    (reports.report_area_from_measures, reports.AREA_FUNNEL_SQL),
    (reports.event_measures, reports.EVENT_MEASURES_SQL),
    (reports.report_carrier, reports.CARRIER_FUNNEL_SQL),
    (reports.report_network, reports.NETWORK_FUNNEL_SQL),
    (reports.report_device_type, reports.DEVICE_TYPE_FUNNEL_SQL),
    (reports.report_device_type_merged, reports.DEVICE_TYPE_MERGED_FUNNEL_SQL),
    (reports.report_os, reports.OS_FUNNEL_SQL),
    (reports.report_os_merged, reports.OS_MERGED_FUNNEL_SQL),
    (reports.report_app, reports.APP_FUNNEL_SQL),
    (reports.report_app_resolved, reports.RESOLVED_APP_FUNNEL_SQL),
    (reports.report_channel, reports.CHANNEL_FUNNEL_SQL),
    (reports.report_daily, reports.DAILY_FUNNEL_SQL),
    (reports.report_area_app, reports.AREA_APP_FUNNEL_SQL),
    (reports.report_area_preview, reports.AREA_FUNNEL_PREVIEW_SQL),
    (reports.count_by_area, reports.AREA_COUNTS_SQL),
    (reports.app_rates, reports.APP_RATES_SQL),
    (reports.top_apps_by_spend, reports.TOP_APPS_BY_SPEND_SQL),
    (tags.tags_ad_type, tags.AD_TYPE_TAGS_SQL),
    (tags.tags_ad_name, tags.AD_NAME_TAGS_SQL),
    (tags.tags_channel, tags.CHANNEL_TAGS_SQL),
    (tags.tags_app, tags.APP_TAGS_SQL),
    (tags.tags_app_constant_fallback, tags.APP_CONSTANT_TAGS_SQL),
    (tags.tags_os, tags.OS_TAGS_SQL),
    (tags.tags_network, tags.NETWORK_TAGS_SQL),
    (tags.tags_carrier, tags.CARRIER_TAGS_SQL),
    (tags.tags_keyword, tags.KEYWORD_TAGS_SQL),
    (tags.tags_keyword_keep_stop_words, tags.KEYWORD_TAGS_KEEP_STOP_WORDS_SQL),
    (tags.top_keywords, tags.TOP_KEYWORDS_SQL),
    (tags.event_tags, tags.EVENT_TAGS_SQL),
    (geo.assign_geo_cells, geo.ASSIGN_GEO_CELLS_SQL),
    (geo.flatten_geocoder_responses, geo.GEOCODER_AREAS_SQL),
    (geo.refresh_area_cache, geo.REFRESHED_AREA_CACHE_SQL),
    (tags.tags_business_area, geo.BUSINESS_AREA_TAGS_SQL),
    (geo.geo_cell_demand, geo.GEO_CELL_DEMAND_SQL),
    (geo.report_business_area, geo.BUSINESS_AREA_FUNNEL_SQL),
    (identity.event_user_ids, identity.EVENT_USER_IDS_SQL),
    (identity.identity_edges, identity.IDENTITY_EDGES_SQL),
    (identity.identity_vertices, identity.IDENTITY_VERTICES_SQL),
    (identity.identity_components, identity.IDENTITY_COMPONENTS_SQL),
    (identity.identity_component_sizes, identity.IDENTITY_COMPONENT_SIZES_SQL),
    (identity.placeholder_device_ids, identity.PLACEHOLDER_DEVICE_IDS_SQL),
    (identity.unified_profiles, identity.UNIFIED_PROFILES_SQL),
    (graph.connected_components, graph.PERSON_COMPONENTS_SQL),
    (graph.attach_component, graph.PERSON_WITH_COMPONENT_SQL),
    (graph.component_members, graph.COMPONENT_MEMBERS_SQL),
    (profiles.user_profiles, profiles.PROFILE_ROWS_SQL),
    (profiles.encode_profiles, profiles.ENCODED_PROFILES_SQL),
    (profiles.upsert_profile_store, profiles.UPSERTED_PROFILE_STORE_SQL),
    (profiles.profile_store_latest, profiles.PROFILE_STORE_LATEST_SQL),
    (profiles.user_top_tags, profiles.USER_TOP_TAGS_SQL),
    (profiles.tag_reach, profiles.TAG_REACH_SQL),
    (audience.load_app_dictionary, reports.APP_DICTIONARY_SQL),
    (audience.load_stop_words, audience.STOP_WORDS_SQL),
    (audience.unknown_apps, audience.UNKNOWN_APPS_SQL),
    (audience.reach_by_area, audience.REACH_BY_AREA_SQL),
    (audience.daily_active_users, audience.DAILY_ACTIVE_USERS_SQL),
    (ingest.ingest_log, ingest.INGESTED_EVENTS_SQL),
    (ingest.log_line_rejects, ingest.LOG_LINE_REJECTS_SQL),
    (ingest.ingest_field_errors, ingest.INGEST_FIELD_ERRORS_SQL),
    (sinks.area_counts_json, reports.AREA_COUNTS_SQL),
    (sinks.report_area_partitioned, reports.AREA_FUNNEL_SQL),
    (streams.stream_report_area, reports.AREA_FUNNEL_SQL),
    (streams.stream_user_profiles, profiles.UPSERTED_DAY_SQL),
    (streams.stream_user_visits, streams.USER_VISITS_SQL),
    (reports.report_area_rollup, reports.AREA_ROLLUP_FUNNEL_SQL),
    (reports.report_hourly, reports.HOURLY_FUNNEL_SQL),
    (reports.resent_events, reports.RESENT_EVENTS_SQL),
    (reports.report_all_dimensions, reports.ALL_DIMENSIONS_FUNNEL_SQL),
    (audience.new_users_by_day, audience.NEW_USERS_BY_DAY_SQL),
    (reports.report_area_deduplicated, reports.DEDUPLICATED_AREA_FUNNEL_SQL),
    (audience.retention_by_cohort, audience.RETENTION_BY_COHORT_SQL),
    (audience.frequency_by_order, audience.FREQUENCY_BY_ORDER_SQL),
    (audience.attribute_clicks, audience.ATTRIBUTED_CLICKS_SQL),
    (profiles.long_term_profiles, profiles.LONG_TERM_PROFILES_SQL),
    (profiles.lookalike_audience, profiles.LOOKALIKE_AUDIENCE_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_sql_on_small_scale(spark, sf_small, job, sql):
    assert_matches_sql(job(spark, sf_small), sf_small, sql)
