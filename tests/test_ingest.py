import math

from adpulse.operators.ingest import field_errors, ingest_lines, rejected_lines
from adpulse.schema import LOG_FIELDS

from .helpers import lines

INT_POSITION = [i for i, (_, k) in enumerate(LOG_FIELDS) if k == "int"][0]
DOUBLE_POSITION = [i for i, (_, k) in enumerate(LOG_FIELDS) if k == "double"][0]


# Log lines below are made up for the tests, including deliberately malformed ones.
def line_with(position, value):
    fields = ["s"] + [""] * 84
    fields[position] = value
    return ",".join(fields)


def test_kept_and_dropped_lines(spark):
    values = ["a" + "," * 84, "a" + "," * 83, "", "," * 84, "," * 85, "a" + "," * 90]
    kept = ingest_lines(lines(spark, values)).collect()
    assert len(kept) == 3
    assert sorted(r.sessionid for r in kept) == ["", "a", "a"]
    assert all(r.adorderid == 0 and r.winprice == 0.0 and r.title == "" for r in kept)
    rejected = {r.value: r.fields for r in rejected_lines(lines(spark, values)).collect()}
    assert rejected == {"a" + "," * 83: 84, "": 1, "," * 84: 85}


def test_every_line_lands_once(spark, sf_mid):
    from adpulse.sources.tables import read_table

    raw = read_table(spark, sf_mid, "adlog_lines")
    assert ingest_lines(raw).count() + rejected_lines(raw).count() == raw.count()


def _parse(spark, position, values):
    name = LOG_FIELDS[position][0]
    return [r[name] for r in ingest_lines(lines(spark, [line_with(position, v) for v in values])).collect()]


def test_int_fields(spark):
    values = ["+1", "-7", "007", "", " 1", "1.0", "1e3", "x", "2147483648"]
    assert _parse(spark, INT_POSITION, values) == [1, -7, 7, 0, 0, 0, 0, 0, 0]


def test_double_fields(spark):
    got = _parse(spark, DOUBLE_POSITION, [" 1.5 ", "1e3", "1d", ".5", "Infinity", "", "x", "nan", "inf", "infinity"])
    assert got == [1.5, 1000.0, 1.0, 0.5, math.inf, 0.0, 0.0, 0.0, 0.0, 0.0]
    assert math.isnan(_parse(spark, DOUBLE_POSITION, ["NaN"])[0])


def test_field_errors(spark):
    values = [line_with(INT_POSITION, "x"), line_with(INT_POSITION, ""), line_with(DOUBLE_POSITION, "nan")]
    got = {r.column_name: r.bad_values for r in field_errors(lines(spark, values)).collect()}
    assert len(got) == 37
    assert got[LOG_FIELDS[INT_POSITION][0]] == 1
    assert got[LOG_FIELDS[DOUBLE_POSITION][0]] == 1
    assert sum(got.values()) == 2


def test_text_fields_round_trip(spark):
    # a typed row written back as a line ingests to the same row
    values = [f"s{i}" if k == "string" else ("7" if k == "int" else "2.5") for i, (_, k) in enumerate(LOG_FIELDS)]
    row = ingest_lines(lines(spark, [",".join(values)])).first()
    again = ",".join(str(row[n]) for n, _ in LOG_FIELDS)
    assert ingest_lines(lines(spark, [again])).first() == row


def test_coerce_numeric_columns(spark):
    from adpulse.operators.ingest import coerce_numeric_columns

    df = spark.createDataFrame([("7", " 1", "1d", "x"), (None, "+2", "NaN", "a")], "a string, b string, c string, d string")
    got = [tuple(r) for r in coerce_numeric_columns(df, {"a": "int", "b": "int", "c": "double"}).collect()]
    assert got[0] == (7, 0, 1.0, "x")
    assert got[1][:2] == (0, 2) and math.isnan(got[1][2]) and got[1][3] == "a"


def test_ingest_text_files(spark, scratch):
    import os

    from adpulse.plans.ingest import ingest_text_files

    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    good = ",".join(["s1"] + ["7" if k == "int" else "" for _, k in LOG_FIELDS[1:]])
    with open(os.path.join(folder, "a.log"), "w", encoding="utf-8") as fh:
        fh.write(good + "\n" + "too,short\n" + "\n")
    out = ingest_text_files(spark, folder, os.path.join(scratch, "typed"), os.path.join(scratch, "bad"))
    rows = out.collect()
    assert len(rows) == 1 and rows[0].sessionid == "s1" and rows[0].adorderid == 7
    bad = sorted((r.value, r.fields) for r in spark.read.parquet(os.path.join(scratch, "bad")).collect())
    assert bad == [("", 1), ("too,short", 2)]
