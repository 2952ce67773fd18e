"""From raw documents to packed training sequences.

Each stage takes all documents that the one before has kept.  Its result is
written as Parquet and read again, so that a lost executor costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.language import keep_known_languages
from adpulse.llm.mixing import take_mix
from adpulse.llm.near_duplicates import drop_near_duplicates
from adpulse.llm.packing import pack_documents
from adpulse.llm.personal_data import learn_spans, redact
from adpulse.session import fresh_path, stored
from adpulse.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a known language and correct the labels of the others."""
    return keep_known_languages(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and credentials in the texts by their kind."""
    clean = redact(docs, learn_spans(docs)).withColumn("n_chars", F.length("text").cast("long"))
    # Stored here, as the caller's write would hand whole texts to Python in large batches.
    return stored(clean, fresh_path(spark, "redacted"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop and repeat documents until the sources have their target weights."""
    return take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 1,024."""
    return pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_copies),
    ("personal data", redact_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
