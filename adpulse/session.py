"""Where jobs keep intermediate and output data.

Jobs that cut lineage or write results need a folder every executor can
reach.  They use the folder the cluster names in ``spark.checkpoint.dir``, or
else one beside the tables in ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Rows that Spark gathers before it hands them to a Python worker; whole texts make its usual 10,000 large.
BATCH_ROWS = 1000


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(named or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_intermediate")
    return sc.getCheckpointDir()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """How many partitions a shuffle starts with."""
    fixed = spark.conf.get("spark.sql.shuffle.partitions")
    return int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) or fixed)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Python workers get at most ``BATCH_ROWS`` rows at once from the jobs run inside."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    if not 0 < int(before) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written to ``path`` as Parquet, and read from there.

    They are computed once, and the shuffle files behind them go as soon as
    they are written, so that a job of many steps holds those of one at a time.
    """
    spark, setting = rows.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        with small_batches(spark):
            rows.write.parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(rows.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made in this run and needs no more."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
