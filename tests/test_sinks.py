import glob
import json
import os

from adpulse.operators.reports import AREA_KEYS
from adpulse.sources.sinks import read_json_lines, read_partitioned, write_json_lines_file, write_partitioned

from .helpers import sorted_rows


def test_single_json_lines_file(spark, scratch):
    df = spark.range(50).selectExpr("id AS ct", "CAST(id % 3 AS STRING) AS provincename", "NULL AS cityname")
    target = os.path.join(scratch, "counts")
    write_json_lines_file(df.repartition(4), target)
    (file,) = glob.glob(os.path.join(target, "part-*.json"))
    with open(file) as lines:
        assert all(set(json.loads(line)) == set(df.columns) for line in lines)
    back = read_json_lines(spark, target, df.schema)
    assert sorted_rows(back) == sorted_rows(df)


def test_partitioned_keeps_empty_and_null_keys(spark, scratch):
    df = spark.createDataFrame(
        [("", "", 1), (None, "", 2), ("", None, 3), ("P/1", "a=b", 4), ("P", "C", 5), ("(empty)", "", 6), ("(empty)(empty)", "", 7)],
        "provincename string, cityname string, n long",
    )
    target = os.path.join(scratch, "report")
    write_partitioned(df, target, AREA_KEYS)
    assert len(glob.glob(os.path.join(target, "*=*", "*=*"))) == 7
    back = read_partitioned(spark, target, df.schema, AREA_KEYS)
    assert sorted_rows(back, "n") == sorted_rows(df, "n")


def test_partitioned_write_refuses_existing_folder(spark, scratch):
    df = spark.createDataFrame([("P", "C", 1)], "provincename string, cityname string, n long")
    target = os.path.join(scratch, "report")
    write_partitioned(df, target, AREA_KEYS)
    try:
        write_partitioned(df, target, AREA_KEYS)
    except Exception as e:
        assert "already exists" in str(e).lower() or "PATH_ALREADY_EXISTS" in str(e)
    else:
        raise AssertionError("a second write must fail")


def test_partitioned_writes_a_folder_per_key_pair(spark, scratch):
    df = spark.createDataFrame(
        [("P", "C", 1), ("P", "D", 2), ("Q", "C", 3)], "provincename string, cityname string, n long"
    )
    target = os.path.join(scratch, "report")
    write_partitioned(df, target, AREA_KEYS)
    leaves = sorted(
        os.path.relpath(root, target)
        for root, dirs, files in os.walk(target)
        if any(f.endswith(".parquet") for f in files)
    )
    assert leaves == ["provincename=P/cityname=C", "provincename=P/cityname=D", "provincename=Q/cityname=C"]
