"""Small builders for test inputs."""

from pyspark.sql import functions as F

from adpulse.schema import LOG_FIELDS, LOG_SCHEMA

_DEFAULTS = {"string": "", "int": 0, "double": 0.0}


def event_rows(spark, rows):
    """An ``ad_events``-shaped DataFrame; unspecified columns are '' or 0."""
    full = []
    for r in rows:
        full.append(tuple(r.get(name, _DEFAULTS[kind]) for name, kind in LOG_FIELDS))
    return spark.createDataFrame(full, LOG_SCHEMA)


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def sorted_rows(df, *cols):
    cols = cols or df.columns
    return [tuple(r) for r in df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).collect()]
