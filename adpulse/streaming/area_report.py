"""Running area funnel over a stream of event files.

The funnel is a streaming aggregation: Spark keeps per-area running totals
in its state store (inside the checkpoint), so a restart resumes from the
last committed micro-batch without counting any file twice.  The money
columns are kept as undivided sums and divided when a snapshot is written.

Each micro-batch emits the complete table (one row per area, small by
nature) and writes it as the snapshot of its batch id, overwriting a
replayed batch's snapshot; readers take the newest snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from adpulse.functions.funnel import COUNT_MEASURES, FUNNEL_INPUTS, count_conditions, qualifying_payment, qualifying_win_price
from adpulse.operators.reports import AREA_KEYS


def event_stream(
    spark: SparkSession, source_dir: str, schema: StructType, file_glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def running_area_totals(events: DataFrame) -> DataFrame:
    conds = count_conditions()
    return events.select(*AREA_KEYS, *FUNNEL_INPUTS).groupBy(*AREA_KEYS).agg(
        *[F.count_if(conds[m]).alias(m) for m in COUNT_MEASURES],
        F.sum(qualifying_win_price()).alias("win_price"),
        F.sum(qualifying_payment()).alias("payment"),
    )


def _snapshot_writer(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        snapshot = batch.select(
            *AREA_KEYS,
            *COUNT_MEASURES,
            (F.col("win_price") / F.lit(1000.0)).alias("dsp_ad_consume"),
            (F.col("payment") / F.lit(1000.0)).alias("dsp_ad_cost"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        (
            snapshot.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(target)
        )

    return write


def start_area_report_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    checkpoint: str,
    target: str,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the running area funnel; snapshots go to ``target``."""
    totals = running_area_totals(event_stream(spark, source_dir, schema, file_glob, files_per_batch))
    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(
        _snapshot_writer(target)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_area_report(spark: SparkSession, target: str) -> DataFrame:
    """The newest snapshot of the running area funnel.

    The newest batch id comes from the partition folder names alone; the
    snapshot read is then pruned to that one partition.
    """
    snapshots = spark.read.parquet(target)
    newest = snapshots.select("batch_id").agg(F.max("batch_id")).first()[0]
    return snapshots.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")
