"""Daily user profiles from a stream of event files, merged into the profile store.

Every micro-batch ``N``:

1. tags its identified events and sums weights per (user, tag);
2. writes those sums as the batch's partial table, keyed by batch id
   (a replayed batch overwrites its own partial, never adds a second one);
3. computes the day's running totals of the users this batch touched from
   the latest base (totals of all batches up to ``M``) plus the partials of
   batches ``M+1..N``, encodes them and upserts them into the store's day;
4. every ``compact_every`` batches, writes a new base with the totals of all
   users up to ``N``.

Batch ids are consecutive and a batch starts only after the previous one
committed, so the base a batch needs was written by batch ``M`` itself.
Totals are recomputed from durable partials and bases rather than added to
the stored strings, so a batch replayed after a failure leaves the store
exactly as one clean run would.  Users of the day's old rows that the stream
never sees keep those rows.  A batch reads one base and fewer than
``compact_every`` partials, so its cost follows the day's size, not the
number of batches so far.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from adpulse.operators.profiles import encode_profiles, merge_tag_weights
from adpulse.session import discard
from adpulse.sources.profile_store import ProfileStore
from adpulse.streaming.area_report import event_stream

DEFAULT_COMPACT_EVERY = 16

# Given when reading, as a batch without identified events writes no file to tell it.
SUMS_SCHEMA = "user_id string, tag string, weight long"


def _write_keyed(df: DataFrame, key: str, value: int, path: str) -> None:
    """Write ``df`` as the ``key=value`` partition of ``path``, replacing only that partition."""
    (
        df.withColumn(key, F.lit(value).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(key)
        .parquet(path)
    )


def _batch_writer(
    spark: SparkSession,
    tagger: Callable[[DataFrame], DataFrame],
    store: ProfileStore,
    day: str,
    work_dir: str,
    compact_every: int,
):
    partials_path, bases_path = f"{work_dir}/partials", f"{work_dir}/bases"
    made: dict[str, int] = {}

    def keyed(path: str, key: str) -> DataFrame:
        return spark.read.schema(f"{SUMS_SCHEMA}, {key} long").parquet(path)

    def drop_compacted(upto: int) -> None:
        """Delete this run's sums of batches that an earlier base holds and no replay reads."""
        for path in [p for p, last in made.items() if last <= upto]:
            discard(spark, path)
            del made[path]

    def running_totals(batch_id: int) -> DataFrame:
        base_upto = (batch_id // compact_every) * compact_every - 1
        recent = keyed(partials_path, "batch_id").where(F.col("batch_id") > base_upto).drop("batch_id")
        if base_upto < 0:
            return recent
        base = keyed(bases_path, "upto").where(F.col("upto") == base_upto).drop("upto")
        return base.unionByName(recent)

    def write(batch: DataFrame, batch_id: int) -> None:
        sums = merge_tag_weights(tagger(batch), "user_id")
        _write_keyed(sums, "batch_id", batch_id, partials_path)
        made[f"{partials_path}/batch_id={batch_id}"] = batch_id
        rows = running_totals(batch_id)
        touched = keyed(partials_path, "batch_id").where(F.col("batch_id") == batch_id).select("user_id").distinct()
        totals = merge_tag_weights(rows.join(touched, "user_id", "left_semi"), "user_id")
        store.upsert(encode_profiles(totals), day)
        if batch_id % compact_every == compact_every - 1:
            _write_keyed(merge_tag_weights(rows, "user_id"), "upto", batch_id, bases_path)
            drop_compacted(batch_id - compact_every)
            # The next base replaces this one.
            made[f"{bases_path}/upto={batch_id}"] = batch_id + 1

    return write


def start_profile_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    tagger: Callable[[DataFrame], DataFrame],
    store: ProfileStore,
    day: str,
    work_dir: str,
    file_glob: str | None = None,
    files_per_batch: int | None = None,
    compact_every: int = DEFAULT_COMPACT_EVERY,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; ``tagger`` maps an event batch to ``(user_id, tag, weight)`` rows.

    ``work_dir`` holds the stream checkpoint, the per-batch partial sums and
    the compacted bases; keep it for the life of the day's stream.  With
    ``available_now`` the stream processes what is there and stops;
    otherwise it runs a micro-batch every minute.
    """
    events = event_stream(spark, source_dir, schema, file_glob, files_per_batch)
    writer = events.writeStream.option("checkpointLocation", f"{work_dir}/checkpoint").foreachBatch(
        _batch_writer(spark, tagger, store, day, work_dir, compact_every)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
