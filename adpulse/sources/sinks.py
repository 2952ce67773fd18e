"""Writers for job results.

* Parquet (Snappy); by default a write fails when the target exists.
* One JSON-lines file for small aggregates: only the final write runs in a
  single task, the aggregation before it stays parallel.
* Partitioned Parquet, one folder per key value.  Spark would put ``''`` into
  the folder of NULL, so it gets a name of its own; the exact key values also
  travel inside the files and are what a read-back returns.
* JDBC append with caller-supplied connection settings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

KEY_COPY_PREFIX = "_exact_"

# Folder name of the key ``''``.
EMPTY_KEY = "(empty)"


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).option("compression", "snappy").parquet(path)


def write_json_lines_file(df: DataFrame, path: str) -> None:
    """Write ``df`` as exactly one JSON-lines file in the new folder ``path``; every object has all fields."""
    df.repartition(1).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_partitioned(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """One folder per distinct key tuple; fails if ``path`` exists.

    The folder of an empty key has a name of its own; a key that starts with
    this name gets it once more in front.
    """
    copies = {f"{KEY_COPY_PREFIX}{k}": F.col(k) for k in keys}
    marked = {k: (F.col(k) == "") | F.col(k).startswith(EMPTY_KEY) for k in keys}
    folders = {k: F.when(marked[k], F.concat(F.lit(EMPTY_KEY), F.col(k))).otherwise(F.col(k)) for k in keys}
    (
        df.withColumns(copies)
        .withColumns(folders)
        .repartition(*keys)
        .write.mode("errorifexists")
        .option("compression", "snappy")
        .partitionBy(*keys)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """Read back :func:`write_partitioned` output with the exact key values of ``schema``."""
    data_fields = [f for f in schema.fields if f.name not in keys]
    copy_fields = [StructField(f"{KEY_COPY_PREFIX}{k}", schema[k].dataType, True) for k in keys]
    partition_fields = [StructField(k, StringType(), True) for k in keys]
    read_schema = StructType(data_fields + copy_fields + partition_fields)
    df = spark.read.schema(read_schema).parquet(path)
    return df.select(*[F.col(f"{KEY_COPY_PREFIX}{k}").alias(k) if k in keys else F.col(k) for k in schema.names])


def append_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str]) -> None:
    """Append rows to a relational table; existing rows stay, a rerun appends again."""
    df.write.mode("append").jdbc(url, table, properties=dict(properties))
