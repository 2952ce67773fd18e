"""Raw log lines -> typed event rows.

A line is split on every comma (quotes are ordinary characters and trailing
empty fields count).  It is kept when it has at least 85 fields and at least
85 characters; fields 0-84 fill the 85 columns in order and later fields are
ignored.  Text fields are stored exactly; int and double fields that do not
parse (see :mod:`adpulse.functions.numbers`) become zero.  Everything is a
projection and a filter, so ingest runs without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.numbers import java_double, java_int
from adpulse.schema import LOG_FIELD_COUNT, LOG_FIELDS, NUMERIC_FIELDS

MIN_LINE_LENGTH = LOG_FIELD_COUNT


def fields_of(value: Column) -> Column:
    return F.split(value, ",", -1)


def is_kept(value: Column, fields: Column) -> Column:
    return F.coalesce((F.size(fields) >= LOG_FIELD_COUNT) & (F.length(value) >= MIN_LINE_LENGTH), F.lit(False))


def _field(i: int) -> Column:
    return F.get(F.col("_fields"), i)


def typed_field(i: int, kind: str) -> Column:
    raw = _field(i)
    if kind == "int":
        return F.coalesce(java_int(raw), F.lit(0))
    if kind == "double":
        return F.coalesce(java_double(raw), F.lit(0.0))
    return raw


def _split(lines: DataFrame) -> DataFrame:
    return lines.select("value", fields_of(F.col("value")).alias("_fields"))


def ingest_lines(lines: DataFrame) -> DataFrame:
    """Typed 85-column rows of the kept lines of a ``value`` text table."""
    split = _split(lines)
    kept = split.where(is_kept(F.col("value"), F.col("_fields")))
    return kept.select(*[typed_field(i, kind).alias(name) for i, (name, kind) in enumerate(LOG_FIELDS)])


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines ingest drops, unchanged, with their number of comma-separated pieces."""
    split = _split(lines)
    return split.where(~is_kept(F.col("value"), F.col("_fields"))).select(
        "value", F.size("_fields").cast("int").alias("fields")
    )


def field_errors(lines: DataFrame) -> DataFrame:
    """Per numeric column: kept lines whose field is not empty and does not parse.

    One pass with one counter per column, then unpivoted to one row per column.
    """
    split = _split(lines)
    kept = split.where(is_kept(F.col("value"), F.col("_fields")))
    index = {name: i for i, (name, _) in enumerate(LOG_FIELDS)}
    counters = []
    for name, kind in NUMERIC_FIELDS:
        raw = _field(index[name])
        parsed = java_int(raw) if kind == "int" else java_double(raw)
        counters.append(F.count_if((raw != "") & parsed.isNull()).alias(name))
    wide = kept.agg(*counters)
    names = [n for n, _ in NUMERIC_FIELDS]
    return wide.unpivot([], names, "column_name", "bad_values").select(
        "column_name", F.col("bad_values").cast("long").alias("bad_values")
    )


def coerce_numeric_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Convert the named string columns to ``int`` or ``double`` with the log's rules.

    Text that is not a number (see :mod:`adpulse.functions.numbers`) becomes 0;
    other columns pass through unchanged.
    """
    parsers = {"int": (java_int, F.lit(0)), "double": (java_double, F.lit(0.0))}
    converted = {}
    for name, kind in types.items():
        parse, zero = parsers[kind]
        converted[name] = F.coalesce(parse(F.col(name).cast("string")), zero)
    return df.withColumns(converted)
