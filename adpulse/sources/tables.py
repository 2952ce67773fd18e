"""Reading the tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
``ad_events`` (the typed log), ``adlog_lines`` (raw log text), the lookups
``app_dictionary`` and ``stop_words`` (one text line per row in ``value``),
``geo_responses`` and ``area_cache`` (geo lookups), ``profile_store`` and the
person graph ``graph_vertices`` / ``graph_edges``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Plain text files as one ``value`` row per line (log files, dictionaries)."""
    return spark.read.text(path)
