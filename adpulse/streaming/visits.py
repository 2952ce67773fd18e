"""Visits of users, kept up to date while their events arrive.

Every micro-batch writes the slots of its own events, keyed by its number, so a
batch that is repeated after a failure replaces its slots and counts once.
Every ``merge_every`` batches the slots so far are written as one base.  Slots
add up in any order, and visits are put together when they are read: an event
may come at any time, and no state is held for users who have gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from adpulse.operators.visits import SLOT_SCHEMA, add_slots, visit_slots, visits
from adpulse.sources.files import file_names
from adpulse.streaming.area_report import event_stream

DEFAULT_MERGE_EVERY = 16


def _write(slots: DataFrame, path: str) -> None:
    slots.write.mode("overwrite").parquet(path)


def _slots(spark: SparkSession, work_dir: str, upto: int | None = None) -> DataFrame:
    """The slots of all batches, or of those up to ``upto``: the newest finished base and the batches after it."""

    def finished(kind: str) -> list[int]:
        numbers = [int(name.removeprefix("number-")) for name in file_names(spark, f"{work_dir}/{kind}", "")]
        numbers = [n for n in numbers if upto is None or n <= upto]
        return [n for n in numbers if file_names(spark, f"{work_dir}/{kind}/number-{n}", "_SUCCESS")]

    # The base of the batch being written may be a leftover of its first try.
    base = max((n for n in finished("bases") if n != upto), default=-1)
    paths = [f"{work_dir}/batches/number-{n}" for n in finished("batches") if n > base]
    paths += [f"{work_dir}/bases/number-{base}"] if base >= 0 else []
    if not paths:
        return spark.createDataFrame([], SLOT_SCHEMA)
    return add_slots(spark.read.schema(SLOT_SCHEMA).parquet(*paths))


def start_visit_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    work_dir: str,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
    merge_every: int = DEFAULT_MERGE_EVERY,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; ``work_dir`` holds its progress and its slots."""

    def write(batch: DataFrame, number: int) -> None:
        _write(visit_slots(batch), f"{work_dir}/batches/number-{number}")
        if number % merge_every == merge_every - 1:
            _write(_slots(spark, work_dir, number), f"{work_dir}/bases/number-{number}")

    events = event_stream(spark, source_dir, schema, file_glob, files_per_batch)
    writer = events.writeStream.option("checkpointLocation", f"{work_dir}/checkpoint").foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_visits(spark: SparkSession, work_dir: str) -> DataFrame:
    """The visits of all events that have been processed."""
    return visits(_slots(spark, work_dir))
