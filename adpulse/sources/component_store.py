"""Connected components that are kept on disk and take in new links.

Every vertex is labelled with the smallest vertex it is connected to.  An
update reads the labels of the vertices it links, finds the components of those
labels among each other, and leaves everything else alone.

Vertices are written once, with the label they had then.  A second, smaller
table says what has become of each such label::

    <path>/vertices-00000003-9f2c.../    vertex_id, label
    <path>/labels-00000003-9f2c.../      label, component, ids (vertices with this label)
    <path>/manifests/00000003.json       the valid folders

Only folders of the newest manifest count, so an update that dies halfway
changes nothing and can be repeated.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.components import connected_components
from adpulse.operators.joins import settled
from adpulse.sources.files import create_text_file, file_names, read_text_file


class ComponentStore:
    """The components at ``path``; a new path has none.  ``kind`` is the type of the vertices."""

    def __init__(self, spark: SparkSession, path: str, kind: str = "string"):
        self.spark, self.path = spark, path.rstrip("/")
        self._vertex_schema = f"vertex_id {kind}, label {kind}"
        self._label_schema = f"label {kind}, component {kind}, ids long"

    def _newest(self) -> tuple[int, dict[str, list[str]]]:
        numbers = [int(name.removesuffix(".json")) for name in file_names(self.spark, f"{self.path}/manifests", ".json")]
        if not numbers:
            return 0, {"vertices": [], "labels": []}
        return max(numbers), json.loads(read_text_file(self.spark, f"{self.path}/manifests/{max(numbers):08}.json"))

    def _read(self, folders: list[str], schema: str) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{folder}" for folder in folders])

    def components(self) -> DataFrame:
        """``vertex_id`` and ``component`` of all vertices so far."""
        _, valid = self._newest()
        vertices, labels = self._read(valid["vertices"], self._vertex_schema), self._read(valid["labels"], self._label_schema)
        return vertices.join(labels, "label").select("vertex_id", "component")

    def update(self, links: DataFrame) -> DataFrame:
        """Take in ``(src, dst)`` links, a vertex linked to itself being one without others.

        Returns the components whose label has changed: ``old_component``,
        ``new_component`` and ``ids``, the vertices it had before.
        """
        number, valid = self._newest()
        vertices, labels = self._read(valid["vertices"], self._vertex_schema), self._read(valid["labels"], self._label_schema)
        links = settled(links.select("src", "dst").where("src is not null and dst is not null").distinct())
        ends = links.select(F.explode(F.array("src", "dst")).alias("vertex_id")).distinct()
        known = vertices.join(ends, "vertex_id", "left_semi").join(labels, "label").select("vertex_id", "component")
        ends = ends.join(known, "vertex_id", "left")
        ends = settled(ends.select("vertex_id", F.coalesce("component", "vertex_id").alias("now"), F.col("component").isNull().alias("new")))

        one = links.join(ends.select(F.col("vertex_id").alias("src"), F.col("now").alias("a")), "src")
        both = one.join(ends.select(F.col("vertex_id").alias("dst"), F.col("now").alias("b")), "dst")
        joined = connected_components(both.select("a", "b"), src="a", dst="b")
        joined = settled(joined.select(F.col("vertex_id").alias("now"), F.col("component").alias("then")))

        added = ends.where("new").join(joined, "now").select("vertex_id", F.col("then").alias("label"))
        old = ends.where("not new").select("now").distinct()
        moved = settled(joined.where("now != then").join(old, "now", "left_semi"))
        before = labels.join(moved, F.col("component") == F.col("now"), "left")
        changed = before.where("now is not null").groupBy(F.col("now").alias("old_component"), F.col("then").alias("new_component"))
        changed = settled(changed.agg(F.sum("ids").alias("ids")))

        name = f"{number + 1:08}-{uuid.uuid4().hex}"
        added.write.parquet(f"{self.path}/vertices-{name}")
        fresh = self._read([f"vertices-{name}"], self._vertex_schema).groupBy("label").agg(F.count("*").alias("ids"))
        rows = before.select("label", F.coalesce("then", "component").alias("component"), "ids")
        rows = rows.unionByName(fresh.select("label", F.col("label").alias("component"), "ids"))
        rows = rows.groupBy("label").agg(F.min("component").alias("component"), F.sum("ids").alias("ids"))
        rows.write.parquet(f"{self.path}/labels-{name}")
        manifest = {"vertices": [*valid["vertices"], f"vertices-{name}"], "labels": [f"labels-{name}"]}
        create_text_file(self.spark, f"{self.path}/manifests/{number + 1:08}.json", json.dumps(manifest))
        return changed
