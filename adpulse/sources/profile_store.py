"""The day-keyed profile store: appended versions, merged when they are read.

Layout of a store::

    <path>/version=00000007-1c9e.../day=20260301/*.parquet    user_id, tags
    <path>/manifests/00000007.json                            the valid versions of every day

A write adds one version that holds nothing but its own rows, and then a
manifest that names it.  Readers follow the newest manifest, so a write that
dies halfway leaves the store as it was, and its files are never looked at.
Of several versions of a day the newest row of each user counts.  After
``merge_after`` versions a day is written as one version again.

A manifest is moved into place and never replaces another one: of two writers
that start from the same state, the second fails instead of undoing the first.
Versions that no manifest needs any more are deleted by the store object that
wrote them, at its next merge, so that readers can finish.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adpulse.session import discard
from adpulse.sources.files import create_text_file, file_names, read_text_file

STORE_SCHEMA = StructType(
    [
        StructField("user_id", StringType(), True),
        StructField("tags", StringType(), True),
        StructField("day", StringType(), True),
    ]
)

DEFAULT_MERGE_AFTER = 8


class ProfileStore:
    """A store at ``path``; one that has not been written yet is empty."""

    def __init__(self, spark: SparkSession, path: str, merge_after: int = DEFAULT_MERGE_AFTER):
        self.spark = spark
        self.path = path.rstrip("/")
        self.merge_after = merge_after
        self._written: set[str] = set()
        self._unused: set[str] = set()

    @classmethod
    def create(cls, spark: SparkSession, path: str, rows: DataFrame) -> ProfileStore:
        """Start a store at a new ``path`` from ``(user_id, tags, day)`` rows, one for each user and day."""
        store = cls(spark, path)
        if store._newest():
            raise FileExistsError(f"there is a profile store at {path}")
        version = store._write(rows, 1)
        days = [r["day"] for r in store._read([version]).select("day").distinct().collect()]
        if None in days:
            raise ValueError("stored profiles need a day")
        store._commit(1, {day: [version] for day in days})
        return store

    def _newest(self) -> int:
        return max((int(name.removesuffix(".json")) for name in file_names(self.spark, f"{self.path}/manifests", ".json")), default=0)

    def versions(self) -> dict[str, list[str]]:
        """The valid versions of every day, oldest first."""
        newest = self._newest()
        return json.loads(read_text_file(self.spark, self._manifest(newest))) if newest else {}

    def _manifest(self, number: int) -> str:
        return f"{self.path}/manifests/{number:08}.json"

    def _commit(self, number: int, versions: dict[str, list[str]]) -> None:
        create_text_file(self.spark, self._manifest(number), json.dumps(versions, ensure_ascii=False, sort_keys=True))

    def _write(self, rows: DataFrame, number: int) -> str:
        version = f"{number:08}-{uuid.uuid4().hex}"
        rows.select("user_id", "tags", "day").write.partitionBy("day").parquet(f"{self.path}/version={version}")
        self._written.add(version)
        return version

    def _read(self, versions: list[str]) -> DataFrame:
        paths = [f"{self.path}/version={version}" for version in versions]
        schema = StructType([*STORE_SCHEMA.fields, StructField("version", StringType())])
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)

    def _merged(self, versions: dict[str, list[str]]) -> DataFrame:
        """The rows of the given days; only days of several versions are shuffled."""
        if not versions:
            return self.spark.createDataFrame([], STORE_SCHEMA)
        rows = self._read(sorted({version for own in versions.values() for version in own}))
        # Folder names carry both columns, so Spark reads the folders of valid versions alone.
        first = F.create_map(*[F.lit(x) for day, own in versions.items() for x in (day, own[0])])
        rows = rows.where(F.col("version") >= F.try_element_at(first, F.col("day")))
        several = [day for day, own in versions.items() if len(own) > 1]
        whole = rows.where(~F.col("day").isin(several)).select("user_id", "tags", "day")
        if not several:
            return whole
        newest = F.max_by(F.struct("tags"), "version").alias("row")
        merged = rows.where(F.col("day").isin(several)).groupBy("user_id", "day").agg(newest)
        return whole.unionByName(merged.select("user_id", "row.tags", "day"))

    def read(self) -> DataFrame:
        """The whole store; ``day`` stays text."""
        return self._merged(self.versions())

    def read_day(self, day: str) -> DataFrame:
        """One day's rows; no other day is read."""
        return self._merged({d: own for d, own in self.versions().items() if d == day})

    def upsert(self, new_rows: DataFrame, day: str) -> None:
        """Store ``(user_id, tags)`` rows, one for each user, under ``day``.

        Users not among them keep their rows.  Storing the same rows again changes nothing.
        """
        number, versions = self._newest() + 1, self.versions()
        own = [*versions.get(day, []), self._write(new_rows.withColumn("day", F.lit(day)), number)]
        self._commit(number, versions | {day: own})
        if len(own) > self.merge_after:
            self._merge(day)

    def _merge(self, day: str) -> None:
        number, versions = self._newest() + 1, self.versions()
        versions[day] = [self._write(self._merged({day: versions[day]}), number)]
        self._commit(number, versions)
        for version in self._unused:
            discard(self.spark, f"{self.path}/version={version}")
        self._written -= self._unused
        self._unused = self._written - {version for own in versions.values() for version in own}
