"""Jobs that deliver reports to other systems and read them back."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators.reports import AREA_KEYS
from adpulse.plans import reports
from adpulse.session import fresh_path
from adpulse.sources.sinks import append_jdbc, read_json_lines, read_partitioned, write_json_lines_file, write_partitioned


def area_counts_json(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Events per province and city saved as one JSON-lines file, returned as read back."""
    counts = reports.count_by_area(spark, data_dir)
    target = target or fresh_path(spark, "area_counts_json")
    write_json_lines_file(counts, target)
    return read_json_lines(spark, target, counts.schema)


def report_area_partitioned(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Area funnel written as one folder per province and city, returned as read back."""
    report = reports.report_area(spark, data_dir)
    target = target or fresh_path(spark, "report_area")
    write_partitioned(report, target, AREA_KEYS)
    return read_partitioned(spark, target, report.schema, AREA_KEYS)


def area_counts_jdbc(
    spark: SparkSession, data_dir: str, url: str, table: str, properties: Mapping[str, str]
) -> DataFrame:
    """Append events per province and city to a relational table; returns the appended rows.

    The counts are checkpointed first so the rows returned are exactly the
    rows written, without recomputing them.
    """
    counts = reports.count_by_area(spark, data_dir).checkpoint()
    append_jdbc(counts, url, table, properties)
    return counts
