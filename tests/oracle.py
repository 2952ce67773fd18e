"""Compare a Spark result with a DuckDB statement over the same tables."""

import glob
import math
import os

import duckdb


def duckdb_result(data_dir, sql):
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value):
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, repr(v) if isinstance(v, float) else str(v)) for v in row)


def _round(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    return v


def values_equal(a, b, rel=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(values_equal(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_matches_sql(df, data_dir, sql, ordered=False):
    cols, expected = duckdb_result(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    actual = [normalize(r) for r in df.collect()]
    expected = [normalize(r) for r in expected]
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        key = lambda r: _sort_key(tuple(_round(v) for v in r))
        actual = sorted(actual, key=key)
        expected = sorted(expected, key=key)
    for a, e in zip(actual, expected):
        assert values_equal(a, e), (a, e)
