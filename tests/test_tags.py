from pyspark.sql import functions as F

from adpulse.operators import tags as T
from adpulse.operators.geo import locate
from adpulse.operators.lookups import load_app_dictionary, load_stop_words

from .helpers import event_rows, lines

# One worked event, made up for the test: every family gives tags.
EVENT = {
    "sessionid": "e1",
    "adspacetype": 3,
    "adspacetypename": "全屏",
    "adplatformproviderid": 100001,
    "appid": "a1",
    "appname": "",
    "client": 2,
    "networkmannername": "WIFI",
    "ispname": "联通",
    "keywords": "tv|the|news|news|ninechars",
    "long": "116.4",
    "lat": "39.9",
}


def _inputs(spark):
    events = event_rows(spark, [EVENT])
    dictionary = load_app_dictionary(lines(spark, ["1\tMaps\tx\tx\ta1"]))
    stop = load_stop_words(lines(spark, ["the"]))
    cache = spark.createDataFrame([("wx4fbxxf", ["North", "South", "North"])], "cell string, areas array<string>")
    return events, dictionary, stop, cache


def _tags(df):
    out = {}
    for r in df.collect():
        out[r.tag] = out.get(r.tag, 0) + r.weight
    return out


def test_default_settings(spark):
    events, dictionary, stop, cache = _inputs(spark)
    got = _tags(T.event_tags(events, ["sessionid"], dictionary, stop, cache))
    assert got == {
        "LC03": 1, "LN全屏": 1, "CN100001": 1, "D00010002": 1, "D00020005": 1, "D00030002": 1,
        "North": 1, "South": 1, "APPMaps": 1, "Knews": 2,
    }


def test_as_written_settings(spark):
    events, dictionary, stop, cache = _inputs(spark)
    got = _tags(
        T.event_tags(events, ["sessionid"], dictionary, stop, cache, app_fallback="constant", stop_mode="keep")
    )
    assert got["其他"] == 1 and got["Kthe"] == 1
    assert "APPMaps" not in got and "Knews" not in got


def test_events_without_texts_keep_their_other_tags(spark):
    _, dictionary, stop, _ = _inputs(spark)
    # A made-up event whose texts are all missing, and one in a cell with a missing name.
    nothing = {"appid": None, "appname": None, "keywords": None, "long": None, "ispname": None, "adspacetypename": None}
    events = event_rows(spark, [nothing, {"appname": "Maps", "keywords": "", "long": "116.310003", "lat": "39.991957"}])
    cells = locate(events).select("cell", F.array(F.lit(None), F.lit("Knorth")).alias("areas"))
    own = F.when(F.col("appname") == "Maps", F.lit("Kthe"))
    got = _tags(T.event_tags(events, ["sessionid"], dictionary, stop, cells, extra_families=[own]))
    assert got == {"CN0": 2, "D00010004": 2, "D00020005": 2, "D00030004": 2, "APP其他": 1, "APPMaps": 1, "Knorth": 1, "Kthe": 1}


def test_ad_type_codes(spark):
    events = event_rows(spark, [{"sessionid": str(c), "adspacetype": c} for c in (10, 123, 0, -1)] + [{"adspacetype": None}])
    got = sorted(r.tag for r in T.column_tags(events, ["sessionid"], "ad_type").collect())
    assert got == ["LC10", "LC123"]


def test_channel_null_is_zero(spark):
    events = event_rows(spark, [{"adplatformproviderid": None}])
    assert T.column_tags(events, ["sessionid"], "channel").first().tag == "CN0"


def test_keyword_rules(spark):
    # pieces are not trimmed, empty pieces stay, length is in characters
    events = event_rows(spark, [{"keywords": " abc|abcdefghi|ab||😀😀😀|abc|Stop"}, {"keywords": None}])
    stop = load_stop_words(lines(spark, ["stop", "Stop "]))
    got = sorted(r.tag for r in T.keyword_tags(events, ["sessionid"], stop).collect())
    assert got == ["K abc", "KStop", "Kabc", "K😀😀😀"]


def test_blank_app_name_without_dictionary_entry(spark):
    events = event_rows(spark, [{"appid": "zz", "appname": "\t"}])
    dictionary = load_app_dictionary(lines(spark, ["1 Maps x x a1"]))
    assert T.column_tags(events, ["sessionid"], "app", dictionary).first().tag == "APP其他"


def test_dictionary_parsing(spark):
    dictionary = load_app_dictionary(
        lines(spark, ["1\tMaps\tx\tx\ta1", " 2 Lead x x a2", "3 Two Words x x a3", "4 B x x a1", "short line", ""])
    )
    got = {r.appid: r.appname for r in dictionary.collect()}
    # " 2 Lead x x a2" splits to ['', '2', 'Lead', 'x', 'x', 'a2']: id 'x', name '2';
    # "3 Two Words x x a3" gives id 'x', name 'Two'; the greatest name wins.
    # "4 B x x a1" and "1 Maps x x a1" both name a1; 'Maps' > 'B'.
    assert got == {"a1": "Maps", "x": "Two"}
