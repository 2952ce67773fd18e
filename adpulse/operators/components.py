"""Connected components of large undirected graphs with DataFrames.

Every vertex is labelled with the smallest vertex id of its component.  The
job alternates the *large-star* and *small-star* steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), which reach the
answer in O(log^2 n) rounds where label propagation needs one round per hop
of the graph's diameter.

Edges are kept as ``(hi, lo)`` pairs with ``lo < hi``.

* large-star: for each vertex ``u`` with smallest neighbour-or-self ``m(u)``,
  link every neighbour ``v > u`` to ``m(u)``;
* small-star: for each vertex ``u`` with smallest neighbour-or-self ``m(u)``
  among its smaller neighbours, link ``u`` and those neighbours to ``m(u)``.

Both steps keep components intact and end in a forest of stars whose centres
are the component minima.  The rounds stop when the edges form such a forest
(every ``hi`` has exactly one edge and no ``lo`` is itself a ``hi``), which is
an exact test.  Neighbourhood minima are ``groupBy().agg(min)`` with partial
aggregation, never a collected list, so a hub shared by millions of vertices
costs one row per task.  The minima are stored before they are joined back to
the edges: adaptive execution splits the edges of a hub only if both sides of
the join come straight from a shuffle.  Each round's edges are checkpointed into the shared checkpoint folder, which cuts the
lineage and lets a lost executor's work be recovered from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.session import shared_dir

DEFAULT_MAX_ROUNDS = 100


def _normalize(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct ``(hi, lo)`` pairs with ``lo <= hi``; self loops stay so their vertex is known."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    return e.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m")).checkpoint()
    # Repeated pairs are harmless to the small-star step that follows (a
    # minimum and a join), which removes them from its own output.
    return both.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))


def _small_star(e: DataFrame) -> DataFrame:
    low = e.groupBy("hi").agg(F.min("lo").alias("m")).checkpoint()
    # Each edge (hi, lo) becomes (lo, m), linking the smaller neighbour to the
    # minimum; the edge whose lo is the minimum becomes (hi, m) itself.
    linked = e.join(low, "hi").select(
        F.when(F.col("lo") != F.col("m"), F.col("lo")).otherwise(F.col("hi")).alias("hi"), F.col("m").alias("lo")
    )
    return linked.distinct()


def _is_star_forest(e: DataFrame) -> bool:
    roles = e.select(F.col("hi").alias("x"), F.lit(1).alias("out"), F.lit(0).alias("inn")).unionByName(
        e.select(F.col("lo").alias("x"), F.lit(0).alias("out"), F.lit(1).alias("inn"))
    )
    per_vertex = roles.groupBy("x").agg(F.sum("out").alias("out"), F.sum("inn").alias("inn"))
    broken = per_vertex.where((F.col("out") > 1) | ((F.col("out") == 1) & (F.col("inn") > 0)))
    return broken.isEmpty()


def _rounds(e: DataFrame, max_rounds: int) -> DataFrame:
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint()
        if _is_star_forest(e):
            return e
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def star_edges(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """Edges ``(hi, lo)`` linking every non-minimal vertex to its component minimum."""
    shared_dir(edges.sparkSession)
    base = _normalize(edges, src, dst).checkpoint()
    return _rounds(base.where(F.col("hi") != F.col("lo")), max_rounds)


def connected_components(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    src: str = "src",
    dst: str = "dst",
    vertex: str = "vertex_id",
    max_rounds: int = DEFAULT_MAX_ROUNDS,
) -> DataFrame:
    """``(vertex_id, component)`` for every vertex of ``vertices`` and of the edges.

    Repeated edges, both directions and self loops change nothing; a vertex
    without edges labels itself.  Any orderable id type works.  The edges are
    read once: they are normalised and checkpointed, and both the vertex list
    and the first round start from that copy.
    """
    shared_dir(edges.sparkSession)
    base = _normalize(edges, src, dst).checkpoint()
    ends = base.select(F.col("hi").alias("v")).unionByName(base.select(F.col("lo").alias("v")))
    if vertices is not None:
        ends = ends.unionByName(vertices.select(F.col(vertex).alias("v")).where(F.col("v").isNotNull()))
    all_vertices = ends.distinct()
    stars = _rounds(base.where(F.col("hi") != F.col("lo")), max_rounds)
    labelled = all_vertices.join(stars, all_vertices["v"] == stars["hi"], "left")
    return labelled.select(F.col("v").alias("vertex_id"), F.coalesce(F.col("lo"), F.col("v")).alias("component"))
