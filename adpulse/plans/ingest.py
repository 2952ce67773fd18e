"""Ingest jobs: raw log text -> typed Parquet, quarantine of dropped lines, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import ingest as G
from adpulse.plans.geo import java_double_sql
from adpulse.schema import LOG_FIELDS, NUMERIC_FIELDS
from adpulse.session import fresh_path
from adpulse.sources.sinks import write_parquet
from adpulse.sources.tables import read_table, read_text_lines


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "adlog_lines")


def ingest_log(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Type the raw log and store it as Snappy Parquet at ``target``; return the stored table."""
    target = target or fresh_path(spark, "ad_events")
    write_parquet(G.ingest_lines(_lines(spark, data_dir)), target)
    return spark.read.parquet(target)


def ingest_text_files(spark: SparkSession, paths: str | list[str], target: str, quarantine: str | None = None) -> DataFrame:
    """Ingest comma-separated log files: typed rows to ``target``, dropped lines to ``quarantine``.

    Lines are read as plain text (no CSV quoting or header rules). Both
    outputs are map-only; the text is scanned once per output.
    """
    lines = read_text_lines(spark, paths)
    write_parquet(G.ingest_lines(lines), target)
    if quarantine is not None:
        write_parquet(G.rejected_lines(lines), quarantine)
    return spark.read.parquet(target)


def log_line_rejects(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Write the lines ingest drops to a quarantine folder and return them."""
    quarantine = quarantine or fresh_path(spark, "log_quarantine")
    write_parquet(G.rejected_lines(_lines(spark, data_dir)), quarantine)
    return spark.read.parquet(quarantine)


def ingest_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric column, how many kept log lines held text that is not a number and was stored as zero."""
    return G.field_errors(_lines(spark, data_dir))


# --- The same results in SQL ---------------------------------------------------

_KEPT_SQL = "len(string_split(value, ',')) >= 85 AND length(value) >= 85"

LOG_LINE_REJECTS_SQL = f"""
SELECT value, CAST(len(string_split(value, ',')) AS INTEGER) AS fields
FROM adlog_lines WHERE NOT ({_KEPT_SQL})
"""

_INT_OK_SQL = "(regexp_full_match(f, '[+-]?[0-9]+') AND TRY_CAST(f AS INTEGER) IS NOT NULL)"
_DOUBLE_OK_SQL = (
    "regexp_full_match(regexp_replace(f, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), "
    "'NaN|[+-]?Infinity|[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?')"
)


def _field_error_sql(name: str, kind: str, position: int) -> str:
    ok = _INT_OK_SQL if kind == "int" else _DOUBLE_OK_SQL
    return (
        f"SELECT '{name}' AS column_name, CAST(count(*) FILTER (WHERE f <> '' AND NOT {ok}) AS BIGINT) AS bad_values "
        f"FROM (SELECT string_split(value, ',')[{position + 1}] AS f FROM adlog_lines WHERE {_KEPT_SQL})"
    )


_POSITIONS = {name: i for i, (name, _) in enumerate(LOG_FIELDS)}

INGEST_FIELD_ERRORS_SQL = "\nUNION ALL\n".join(_field_error_sql(n, k, _POSITIONS[n]) for n, k in NUMERIC_FIELDS)


def _typed_field_sql(name: str, kind: str, position: int) -> str:
    f = f"f[{position + 1}]"
    if kind == "int":
        return f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN coalesce(TRY_CAST({f} AS INTEGER), 0) ELSE 0 END AS {name}"
    if kind == "double":
        return f"coalesce({java_double_sql(f)}, 0.0) AS {name}"
    return f"{f} AS {name}"


INGESTED_EVENTS_SQL = (
    "SELECT "
    + ",\n       ".join(_typed_field_sql(n, k, i) for i, (n, k) in enumerate(LOG_FIELDS))
    + f"\nFROM (SELECT string_split(value, ',') AS f FROM adlog_lines WHERE {_KEPT_SQL})"
)
