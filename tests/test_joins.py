import contextlib
import io

from adpulse.operators.joins import settled


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _hot_join(spark, lookup):
    """A key with nine tenths of the rows joined with a lookup; the tasks' row counts and the plan that ran."""
    rows = spark.range(0, 200_000, numPartitions=8).selectExpr("IF(id % 10 = 0, id, -1) AS k", "uuid() AS v")
    joined = rows.join(lookup, "k", "left")
    sizes = [len(part) for part in joined.select("k", "v", "name").rdd.glom().collect()]
    return sizes


def test_a_hot_key_is_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        lookup = spark.range(-1, 1000).selectExpr("id AS k", "CAST(id AS STRING) AS name").groupBy("k").agg({"name": "max"})
        sizes = _hot_join(spark, settled(lookup.toDF("k", "name")))
        assert sum(sizes) == 200_000 and max(sizes) < 90_000
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_a_small_lookup_is_broadcast(spark):
    lookup = spark.range(10).withColumnRenamed("id", "k").groupBy("k").count()
    assert "BroadcastHashJoin" in _plan(spark.range(1000).withColumnRenamed("id", "k").join(settled(lookup), "k"))
