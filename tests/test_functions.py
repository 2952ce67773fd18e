import math
import random

import pytest
from pyspark.sql import functions as F

from adpulse.functions.geohash import GEOHASH_ALPHABET, with_geohash
from adpulse.functions.numbers import java_double, java_int
from adpulse.functions.text import not_blank, split_ascii_whitespace


def bisection_geohash(lat, lon, n=8):
    lo, la = [-180.0, 180.0], [-90.0, 90.0]
    bits, even = [], True
    while len(bits) < 5 * n:
        rng, v = (lo, lon) if even else (la, lat)
        mid = (rng[0] + rng[1]) / 2
        if v >= mid:
            bits.append(1)
            rng[0] = mid
        else:
            bits.append(0)
            rng[1] = mid
        even = not even
    return "".join(GEOHASH_ALPHABET[int("".join(map(str, bits[i : i + 5])), 2)] for i in range(0, 5 * n, 5))


def test_java_int(spark):
    cases = {
        "+1": 1, "-7": -7, "007": 7, "2147483647": 2147483647, "-2147483648": -2147483648,
        "": None, " 1": None, "1.0": None, "1e3": None, "x": None, "2147483648": None, "1\r": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.i for r in df.select("v", java_int(F.col("v")).alias("i")).collect()}
    assert got == cases


def test_java_double(spark):
    cases = {
        " 1.5 ": 1.5, "1e3": 1000.0, "1d": 1.0, ".5": 0.5, "1.": 1.0, "+.5e-3D": 0.0005, "\t2\t": 2.0,
        "Infinity": math.inf, "-Infinity": -math.inf,
        "": None, "x": None, "nan": None, "inf": None, "infinity": None, "116.40.1": None, "N/A": None, "1e": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.d for r in df.select("v", java_double(F.col("v")).alias("d")).collect()}
    assert got == cases
    nan = df.sparkSession.createDataFrame([("NaN",)], "v string").select(java_double(F.col("v"))).first()[0]
    assert math.isnan(nan)


def test_not_blank(spark):
    cases = {"a": True, " a ": True, "": False, " ": False, "\t": False, "　": False, "　x": True, None: False}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.b for r in df.select("v", not_blank(F.col("v")).alias("b")).collect()}
    assert got == cases


def test_split_ascii_whitespace(spark):
    df = spark.createDataFrame([(" 67\tCe tor\t\tx\t",)], "v string")
    assert df.select(split_ascii_whitespace(F.col("v"))).first()[0] == ["", "67", "Ce", "tor", "x", ""]


@pytest.mark.parametrize(
    "lat,lon,cell",
    [
        (39.9, 116.4, "wx4fbxxf"),
        (31.23, 121.47, "wtw3sj5z"),
        (43.8, 87.6, "tzy31ms3"),
        (45.0, 90.0, "y0000000"),
        (22.5, 135.0, "xh000000"),
        (57.64911, 10.40744, "u4pruydq"),
    ],
)
def test_geohash_known_points(spark, lat, lon, cell):
    df = spark.createDataFrame([(lat, lon)], "lat double, lon double")
    assert with_geohash(df, "lon", "lat").first().cell == cell


def test_geohash_matches_bisection(spark):
    rnd = random.Random(7)
    pts = [(rnd.uniform(-89.9, 89.9), rnd.uniform(-179.9, 179.9)) for _ in range(3000)]
    # points exactly on cell edges, where rounding would show
    pts += [(-90 + rnd.randrange(2**20) * 180 / 2**20, -180 + rnd.randrange(2**20) * 360 / 2**20) for _ in range(1000)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    for r in with_geohash(df, "lon", "lat").collect():
        assert r.cell == bisection_geohash(r.lat, r.lon), (r.lat, r.lon)


def test_geohash_null(spark):
    df = spark.createDataFrame([(None, 1.0)], "lat double, lon double")
    assert with_geohash(df, "lon", "lat").first().cell is None


def test_control_characters_and_signed_nan_are_no_numbers(spark):
    df = spark.createDataFrame([("1\x7f",), ("\x7f1",), ("+NaN",), ("-NaN",)], "v string")
    rows = df.select(java_int(F.col("v")).alias("i"), java_double(F.col("v")).alias("d")).collect()
    assert [r["i"] for r in rows] == [None] * 4 and [r["d"] for r in rows[2:]] == [None, None]
