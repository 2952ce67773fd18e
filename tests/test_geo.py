import random
import re

import numpy as np
import pytest

from pyspark.sql import functions as F

from adpulse.functions.geohash import cell_centre
from adpulse.operators import geo as G
from adpulse.operators.identity import identified_events, primary_id
from adpulse.plans.geo import reach_near_business_areas, refreshed_area_cache

from .helpers import event_rows


def test_box_edges_and_bad_coordinates(spark):
    rows = [
        ("in", "116.4", "39.9"), ("west", "73", "10"), ("east", "135", "10"), ("south", "100", "3"),
        ("north", "100", "54"), ("blank", "", "10"), ("text", "N/A", "10"), ("dots", "116.40.1", "39.9"),
        ("nan", "NaN", "10"), ("pad", " 100.5 ", "10"), ("null", None, "10"), ("abroad", "10.40744", "57.64911"),
    ]
    events = event_rows(spark, [{"sessionid": s, "long": lo, "lat": la} for s, lo, la in rows])
    got = {r.sessionid: r.cell for r in G.locate(events).collect()}
    assert set(got) == {"in", "west", "east", "pad"}
    assert got["in"] == "wx4fbxxf"


# Geocoder response bodies below are made up for the tests.
def _answers(spark, bodies):
    df = spark.createDataFrame([(f"c{i}", b) for i, b in enumerate(bodies)], "cell string, body string")
    return {r.cell: r.areas for r in G.flatten_geocoder_responses(df).collect()}


def test_response_shapes(spark):
    ok = '{"status":"1","regeocode":{"addressComponent":{"businessAreas":%s}}}'
    got = _answers(
        spark,
        [
            ok % '[{"name":"B"},{"name":"A"},{"name":"A"}]',
            ok % '[[],{"name":"A"}]',
            ok % "[]",
            ok % "[[]]",
            ok % '[{"id":1},{"name":""}]',
            '{"status":"0"}',
            '{"status":1}',
            "{}",
            "<html>502</html>",
            "",
            '{"status":1,"regeocode":{"addressComponent":{"businessAreas":[{"name":"x,y"}]}}}',
        ],
    )
    assert got["c0"] == ["A", "B"]
    assert got["c1"] == ["A"]
    assert all(got[f"c{i}"] == [] for i in range(2, 10))
    assert got["c10"] == ["x,y"]


def test_several_answers_for_one_cell(spark):
    ok = '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"%s"}]}}}'
    df = spark.createDataFrame([("c", ok % "B"), ("c", ok % "A"), ("c", "bad")], "cell string, body string")
    assert G.flatten_geocoder_responses(df).first().areas == ["A", "B"]


def test_refresh_keeps_entries_and_is_idempotent(spark):
    needed = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("a",)], "cell string")
    cache = spark.createDataFrame(
        [("a", ["old"]), ("b", []), ("c", None), ("z", ["far"])], "cell string, areas array<string>"
    )
    answers = spark.createDataFrame(
        [("a", ["new"]), ("b", ["B"]), ("c", []), ("d", ["D"]), ("q", ["Q"])], "cell string, areas array<string>"
    )
    first = G.refresh_area_cache(needed, cache, answers)
    got = {r.cell: r.areas for r in first.collect()}
    assert got == {"a": ["old"], "z": ["far"], "b": ["B"], "d": ["D"]}
    again = {r.cell: r.areas for r in G.refresh_area_cache(needed, first, answers).collect()}
    assert again == got


def test_area_report_counts_each_name_once_per_event(spark):
    events = event_rows(
        spark,
        [{"long": "116.4", "lat": "39.9", "requestmode": 1, "processnode": 1}] * 2 + [{"long": "", "lat": ""}],
    )
    located = G.locate(events, ["requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
                                "adorderid", "winprice", "adpayment"])
    areas = spark.createDataFrame([("wx4fbxxf", ["N", "S", "N"])], "cell string, areas array<string>")
    got = {r.area: r.original_requests for r in G.business_area_report(located, areas).collect()}
    assert got == {"N": 2, "S": 2}


def test_cell_demand_flags(spark):
    located = spark.createDataFrame([("a",), ("a",), ("b",)], "cell string")
    cache = spark.createDataFrame([("a", ["x"]), ("b", [])], "cell string, areas array<string>")
    answers = spark.createDataFrame([("b", ["y"])], "cell string, areas array<string>")
    got = {r.cell: (r.events, r.cached, r.answered) for r in G.cell_demand(located, cache, answers).collect()}
    assert got == {"a": (2, True, False), "b": (1, False, True)}
    assert G.cell_demand(located, cache, answers).where(F.col("cached").isNull()).count() == 0


def test_geocode_missing_cells_asks_each_missing_cell_once(spark):
    events = event_rows(spark, [{"long": "116.4", "lat": "39.9"}] * 3 + [{"long": "121.47", "lat": "31.23"}])
    cache = spark.createDataFrame([("wtw3sj5z", ["Bund"])], "cell string, areas array<string>")
    ok = '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"Wangfujing"}]}}}'

    # a made-up answer in place of a live service
    def fetch(cell):
        return ok if cell == "wx4fbxxf" else None

    got = {r.cell: r.areas for r in G.geocode_missing_cells(G.locate(events), cache, fetch).collect()}
    assert got == {"wx4fbxxf": ["Wangfujing"]}
    assert G.missing_cells(G.locate(events), cache).count() == 1


def test_extra_tag_families(spark):
    from adpulse.operators.lookups import load_app_dictionary, load_stop_words
    from adpulse.operators.tags import event_tags

    from .helpers import lines

    events = event_rows(spark, [{"sessionid": "e", "provincename": "P"}])
    extra = [F.concat(F.lit("PR"), F.col("provincename")), lambda df: df.select("sessionid", F.lit("X").alias("tag"), F.lit(2).alias("weight"))]
    rows = event_tags(
        events, ["sessionid"], load_app_dictionary(lines(spark, [])), load_stop_words(lines(spark, [])), None,
        extra_families=extra,
    ).collect()
    got = {r.tag: r.weight for r in rows}
    assert got["PRP"] == 1 and got["X"] == 2


@pytest.mark.parametrize(
    "names, expected",
    [
        ('[{"name":[]},{"name":5},{"name":""},{"name":"A,B"}]', ["A,B"]),
        ('["{\\"name\\":\\"A\\"}",[],null,{"name":"B"}]', ["B"]),
        ('{"name":"A"}', []),
    ],
)
def test_only_text_names_of_objects_count(spark, names, expected):
    body = '{"status":"1","regeocode":{"addressComponent":{"businessAreas":' + names + "}}}"
    rows = [("a", body), ("b", body + " x"), ("c", body + "]"), ("d", body.replace('"', "'")), ("e", body + ",{}")]
    found = G.flatten_geocoder_responses(spark.createDataFrame(rows, "cell string, body string")).collect()
    assert {r["cell"]: r["areas"] for r in found} == {"a": expected, "b": [], "c": [], "d": [], "e": []}


def _decoded(cell):
    """The middle of a geohash cell by halving intervals."""
    sides, turn = [[-180.0, 180.0], [-90.0, 90.0]], 0
    for char in cell:
        for bit in f"{'0123456789bcdefghjkmnpqrstuvwxyz'.index(char):05b}":
            low, high = sides[turn]
            sides[turn] = [(low + high) / 2, high] if bit == "1" else [low, (low + high) / 2]
            turn = 1 - turn
    return tuple(sum(side) / 2 for side in sides)


@pytest.mark.parametrize("precision", [1, 7, 8])
def test_cell_centres(spark, precision):
    rng = random.Random(precision)
    cells = ["".join(rng.choices("0123456789bcdefghjkmnpqrstuvwxyz", k=precision)) for _ in range(50)]
    odd = ["", "a" * precision, "0" * (precision + 1), "0" * precision + "\n", None]
    rows = spark.createDataFrame([(c,) for c in cells + odd], "cell string").select("cell", cell_centre(F.col("cell"), precision).alias("centre"))
    for row in rows.collect():
        assert row["centre"] == (None if row["cell"] in odd else _decoded(row["cell"]))


def _near(events, areas, metres):
    """Users and events by measuring every event against every place."""
    expected = {}
    for area, places in areas.items():
        lon, lat = np.radians(np.array(places)).T
        users, count = set(), 0
        for user, *point in events:
            x, y = np.radians(point)
            half = np.sin((lat - y) / 2) ** 2 + np.cos(lat) * np.cos(y) * np.sin((lon - x) / 2) ** 2
            if (2 * 6371000 * np.arcsin(np.sqrt(half)) <= metres).any():
                users.add(user)
                count += 1
        expected[area] = (len(users), count)
    return expected


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_reach_near_areas_matches_all_pairs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    events = spark.read.parquet(f"{data_dir}/ad_events.parquet")
    located = G.locate(identified_events(events).withColumn("user", primary_id()), ["user"]).select("user", "lon", "lat").collect()
    areas = {}
    for row in refreshed_area_cache(spark, data_dir).collect():
        if re.fullmatch("[0-9b-hjkmnp-z]{8}", row["cell"]):
            for area in row["areas"]:
                areas.setdefault(area, []).append(_decoded(row["cell"]))
    areas.pop(None, None)
    found = {r["area"]: (r["users"], r["events"]) for r in reach_near_business_areas(spark, data_dir).collect()}
    assert found == _near(located, areas, 3000)


def test_reach_over_the_borders_of_squares(spark):
    rng = random.Random(8)
    # The highest latitude of the service box, where a square is widest in degrees.
    points = [(f"{rng.randrange(9)}", 100 + rng.random() / 5, 53.99 - rng.random() / 5) for _ in range(300)]
    events = event_rows(spark, [{"imei": user, "long": str(lon), "lat": str(lat)} for user, lon, lat in points])
    cells = [r["cell"] for r in G.locate(events).limit(12).collect()] + ["zzzzzzzz", "bad"]
    table = spark.createDataFrame([(c, [f"area{k % 4}", None]) for k, c in enumerate(cells)], "cell string, areas array<string>")
    areas = {}
    for k, cell in enumerate(cells[:-1]):
        areas.setdefault(f"area{k % 4}", []).append(_decoded(cell))
    found = {r["area"]: (r["users"], r["events"]) for r in G.reach_near_areas(events, table).collect()}
    assert found == _near(points, areas, 3000)
