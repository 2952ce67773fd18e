"""Mixing the sources of a corpus to target weights.

Every source gets a share of the mix by weight, at most ``most`` times its own
size; what a source cannot fill is shared among the others.  A target of
``q`` times a source's size and a rest takes each of its documents ``q`` times
and some once more.  Those are the documents whose hash lies below a
threshold: the words per hash bucket are summed for all sources at once, the
bucket in which the rest runs out is found, and only that bucket is split
again by the next bits of the hash.  Nothing is sorted, the thresholds nest
(a larger target keeps the documents of a smaller one), and a rerun takes the
same documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.columns import set_aside
from adpulse.session import shared_dir
from adpulse.sources.tables import read_table

BUCKET_BITS = 12
HASH_BITS = 60
WORDS = r"[^\x20\x09-\x0D]+"


def share_by_weight(sizes: Sequence[int], weights: Sequence[int], total: Fraction, most: int) -> list[Fraction]:
    """Split ``total`` by weight, none above ``most`` times its size; the excess goes to the others by weight."""
    targets, open_ = [Fraction(0)] * len(sizes), set(range(len(sizes)))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if total * weights[i] > most * sizes[i] * weight}
        if not full:
            for i in open_:
                targets[i] = total * weights[i] / weight
            break
        for i in full:
            targets[i] = Fraction(most * sizes[i])
        total -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def _small_table(spark: SparkSession, rows: list[tuple], **columns: pa.DataType) -> DataFrame:
    """``rows`` as a table that needs no Python workers, which would stay in memory beside those of other steps."""
    return spark.createDataFrame(pa.Table.from_pylist([dict(zip(columns, r, strict=True)) for r in rows], pa.schema(columns)))


def _thresholds(spark: SparkSession, sized: DataFrame, rests: list[tuple[str | None, float]]) -> DataFrame:
    """``source``, ``threshold``: documents with a smaller hash together hold about the rest of each source."""
    columns = {"source": pa.string(), "threshold": pa.int64(), "rest": pa.float64()}
    state = _small_table(spark, [(s, 0, r) for s, r in rests], **columns)
    for used in range(BUCKET_BITS, HASH_BITS + 1, BUCKET_BITS):
        width = 1 << (HASH_BITS - used)
        own = sized.join(F.broadcast(state.withColumnRenamed("source", "s")), F.col("source").eqNullSafe(F.col("s")))
        own = own.where((F.col("hash") >= F.col("threshold")) & (F.col("hash") < F.col("threshold") + (width << BUCKET_BITS)))
        bucket = F.floor((F.col("hash") - F.col("threshold")) / width)
        histogram = own.groupBy("source", "threshold", "rest", bucket.alias("bucket")).agg(
            F.sum("size").alias("words"), F.min("hash").alias("low"), F.max("hash").alias("high")
        )
        before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
        crossed = histogram.withColumn("before", before).where(
            (F.col("before") <= F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest"))
        )
        # One row per source.
        found = {r["source"]: r for r in crossed.collect()}
        rows, finer = [], False
        for source, threshold, rest in state.collect():
            if source in found:
                r = found[source]
                threshold += r["bucket"] * width
                rest -= r["before"]
                if r["low"] != r["high"]:
                    finer = True
                elif rest * 2 >= r["words"]:  # the document at the boundary goes where it misses the target least
                    threshold, rest = r["high"] + 1, 0.0
            rows.append((source, threshold, rest))
        state = _small_table(spark, rows, **columns)
        if not finer:
            break
    return state.select("source", "threshold")


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = (3, 1, 2), portion: Fraction = Fraction(3, 2), most: int = 2
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` to ``docs``.

    ``size`` is the number of words of ``text`` (0 for null); the sources in
    code-point order, null last, repeat ``weights``; the mix has ``portion``
    of all words.  ``taken`` is a multiple of ``size`` up to ``most`` and adds
    up to about ``target`` in each source.  Rows that agree in ``doc_id`` and
    text are taken alike.  Other columns are kept.  The driver holds one row
    per source.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    docs = docs.drop("size", "source_size", "target", "taken").withColumns(
        {
            "size": F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long"),
            "_hash": F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS),
        }
    )
    sized = docs.select("source", "size", F.col("_hash").alias("hash")).where("size > 0").checkpoint()
    totals = {r["source"]: r["n"] for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    names = [r["source"] for r in docs.select("source").distinct().collect()]
    names.sort(key=lambda s: (s is None, s or ""))
    sizes = [totals.get(s, 0) for s in names]
    targets = share_by_weight(sizes, [weights[i % len(weights)] for i in range(len(names))], portion * sum(sizes), most)
    whole = [int(t // n) if n else 0 for t, n in zip(targets, sizes, strict=True)]
    rests = [float(t - q * n) for t, q, n in zip(targets, whole, sizes, strict=True)]
    plan = _small_table(
        spark,
        [(s, n, float(t), q) for s, n, t, q in zip(names, sizes, targets, whole, strict=True)],
        _source=pa.string(),
        source_size=pa.int64(),
        target=pa.float64(),
        _times=pa.int32(),
    )
    limits = _thresholds(spark, sized, list(zip(names, rests, strict=True)))
    plan = plan.join(limits, F.col("_source").eqNullSafe(F.col("source"))).drop("source")
    once_more = F.when(F.col("_hash") < F.col("threshold"), 1).otherwise(0)
    joined = docs.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")))
    return joined.withColumn("taken", F.col("size") * (F.col("_times") + once_more)).drop(
        "_source", "_hash", "_times", "threshold"
    )


def take_mix(docs: DataFrame) -> DataFrame:
    """The rows of the mix, each as often as it is taken, with the columns of ``docs``."""
    rows, restored = set_aside(docs, ["doc_id", "source", "text"])
    mixed = mix_sources(rows).where("taken > 0")
    times = F.explode(F.array_repeat(F.lit(0), (F.col("taken") / F.col("size")).cast("int")))
    return mixed.select("*", times.alias("_copy")).select(*restored)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source")
