"""Inputs shared by several jobs, read from a data folder.

Lookups (app dictionary, stop words, cell areas) are parsed and stored once per
job, see :func:`adpulse.operators.joins.settled`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators.geo import area_lookup, flatten_geocoder_responses
from adpulse.operators.joins import settled
from adpulse.operators.lookups import load_app_dictionary, load_stop_words
from adpulse.sources.tables import read_table


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_events")


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return settled(load_app_dictionary(read_table(spark, data_dir, "app_dictionary")))


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return settled(load_stop_words(read_table(spark, data_dir, "stop_words")))


def area_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "area_cache")


def geocoder_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_geocoder_responses(read_table(spark, data_dir, "geo_responses"))


def cell_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-area names per cell: cache entries first, stored answers for the rest."""
    cache = area_cache(spark, data_dir)
    responses = read_table(spark, data_dir, "geo_responses")
    return settled(area_lookup(cache, flatten_geocoder_responses(responses)))
