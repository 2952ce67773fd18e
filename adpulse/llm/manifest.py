"""A Merkle manifest of a dataset: digests that prove single rows.

The rows of each tree, in order, are its leaves.  While a tree has more than
one node, every eight neighbours (fewer at the end) are replaced by the digest
of their digests.  The roots of all trees, in the order of their names, are
the leaves of one last tree.

Only every third level is written: a stored node covers an aligned subtree of
512 stored nodes below it.  A proof needs the levels between as well; they are
computed again from each subtree when proofs are taken, top down, and are not
kept.  No task holds more than one subtree and the proof above it.

Leaves are numbered by a range partitioning and the row counts of its parts,
so one tree may hold most of the rows.

Null values have a digest of their own, repeated rows are leaves like any
others, and a table without rows has no root and no proofs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.operators.joins import settled
from adpulse.session import fresh_path
from adpulse.sources.tables import read_table

RUN = 8
STORED_EVERY = 3
SUBTREE = RUN**STORED_EVERY

PROOF = "array<struct<before:string,after:string>>"


def _levels(nodes: list[str], size: int) -> list[list[str]]:
    """The levels of one subtree, from its stored nodes to its top; ``size`` counts the stored nodes of its tree."""
    levels = [nodes]
    while len(levels[-1]) > 1 if size <= SUBTREE else len(levels) <= STORED_EVERY:
        below = levels[-1]
        levels.append([sha256("".join(below[k : k + RUN]).encode()).hexdigest() for k in range(0, len(below), RUN)])
    return levels


def _subtree_tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["size"].to_pylist()
        tops = [_levels(own, size)[-1][0] for own, size in zip(batch["nodes"].to_pylist(), sizes, strict=True)]
        yield pa.record_batch(
            {
                "tree": batch["tree"],
                "at": batch["at"],
                "size": pa.array([-(-size // SUBTREE) for size in sizes], pa.int64()),
                "digest": pa.array(tops, pa.string()),
            }
        )


def _siblings(own: pa.Table, above: pa.Table) -> pa.Table:
    """The stored nodes of one subtree with their ``proof``, which ends in the one of the node above."""
    own = own.sort_by("at")
    *levels, _ = _levels(own["digest"].to_pylist(), own["size"][0].as_py())
    upper = above["proof"][0].as_py()
    proofs = []
    for k in range(len(own)):
        steps = []
        for level in levels:
            first = k - k % RUN
            steps.append({"before": "".join(level[first:k]), "after": "".join(level[k + 1 : first + RUN])})
            k //= RUN
        proofs.append(steps + upper)
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return own.append_column("proof", pa.array(proofs, kind))


def _numbered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows`` written to ``path``, with their place ``at`` in their ``tree`` and its ``size``."""
    keys = ["tree", *order]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys, "digest")
    ordered.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_row", 33))
    # One row for each part and tree that meet.
    parts = stored.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    shift = F.coalesce(earlier, F.lit(0)) - F.col("_first")
    parts = settled(parts.select("tree", "_part", shift.alias("_shift"), F.sum("_n").over(tree).alias("size")))
    return stored.join(parts, ["tree", "_part"]).withColumn("at", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")


def _stored_levels(leaves: DataFrame, path: str) -> list[DataFrame]:
    """``leaves`` and every stored level above them; the last one holds one node a tree."""
    levels, size = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while len(levels) == 1 or size > 1:
        nodes = F.transform(F.array_sort(F.collect_list(F.struct("at", "digest"))), lambda x: x["digest"])
        subtrees = levels[-1].groupBy("tree", "size", F.floor(F.col("at") / SUBTREE).alias("up")).agg(nodes.alias("nodes"))
        tops = subtrees.select("tree", F.col("up").alias("at"), "size", "nodes")
        target = f"{path}/level-{STORED_EVERY * len(levels)}"
        tops.mapInArrow(_subtree_tops, "tree string, at long, size long, digest string").write.parquet(target)
        levels.append(leaves.sparkSession.read.parquet(target))
        size = -(-size // SUBTREE)
    return levels


def _prove(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with their ``proof``; ``roots`` holds that of each ``tree``'s last node."""
    above = roots.withColumn("at", F.lit(0).cast("long"))
    for level in levels[-2::-1]:
        nodes = level.withColumn("up", F.floor(F.col("at") / SUBTREE))
        above = above.select(F.col("tree").alias("above"), F.col("at").alias("above_at"), F.col("proof").alias("proof"))
        pairs = nodes.groupBy("tree", "up").cogroup(above.groupBy("above", "above_at"))
        above = pairs.applyInArrow(_siblings, ", ".join(f"`{c}` {t}" for c, t in nodes.dtypes) + f", proof {PROOF}").drop("up")
    return above


class Manifest:
    """The stored levels of all trees and of the tree of their roots."""

    def __init__(self, levels: list[DataFrame], top: list[DataFrame]):
        self.levels, self.top = levels, top

    @classmethod
    def write(cls, leaves: DataFrame, order: list[str], path: str) -> Manifest:
        """Write the manifest of ``leaves`` to the new folder ``path``.

        ``leaves`` holds ``tree`` (a name, not null), ``digest`` and any other
        columns, which stay with their row.  The leaves of a tree are sorted
        by ``order``, nulls first, and those that agree in it by digest.
        """
        levels = _stored_levels(_numbered(leaves, order, f"{path}/leaves"), f"{path}/trees")
        roots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
        return cls(levels, _stored_levels(_numbered(roots, ["name"], f"{path}/roots"), f"{path}/top"))

    def root(self) -> str | None:
        """The digest of the whole dataset; none if it has no rows."""
        last = self.top[-1].first()
        return last["digest"] if last else None

    def proofs(self) -> DataFrame:
        """Every leaf row with ``subroot``, the root of its tree, and ``proof``.

        A proof lists the siblings ``before`` and ``after`` the node on each
        level, joined, from the leaf's own run up to the last one.
        """
        last = self.top[-1].select("tree", F.expr(f"cast(array() as {PROOF})").alias("proof"))
        roots = settled(_prove(self.top, last).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "proof"))
        return _prove(self.levels, roots).join(roots.select("tree", "subroot"), "tree").drop("at", "size")


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each written as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document; a third of them are shown with a lower-cased text, which the proof has to notice.

    There is a tree for each language, and one for documents without.
    """
    docs = read_table(spark, data_dir, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select(
        "doc_id",
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
        row_digest(*fields, F.col("text")).alias("digest"),
        F.when(changed, row_digest(*fields, F.translate("text", capitals, capitals.lower()))).alias("changed"),
    )
    manifest = Manifest.write(leaves, ["doc_id"], fresh_path(spark, "manifest"))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    root = F.lit(manifest.root())
    proved = manifest.proofs().select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        root.alias("root"),
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.coalesce("changed", "digest"), F.col("proof")).alias("folded_root"),
    )
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
