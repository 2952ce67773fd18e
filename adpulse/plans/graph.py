"""Person-graph jobs: components, members and per-person labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.components import connected_components as components_of
from adpulse.sources.tables import read_table


def _graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "graph_vertices"), read_table(spark, data_dir, "graph_edges")


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person-graph vertex labelled with the smallest vertex id connected to it."""
    vertices, edges = _graph(spark, data_dir)
    return components_of(edges, vertices, src="src_id", dst="dst_id")


def attach_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed person with its component label."""
    vertices, edges = _graph(spark, data_dir)
    comps = components_of(edges, vertices, src="src_id", dst="dst_id")
    return vertices.select("vertex_id", "name", "age").join(comps, "vertex_id", "inner")


def component_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per component, its listed members sorted by id."""
    people = attach_component(spark, data_dir)
    return people.groupBy("component").agg(
        F.sort_array(F.collect_list(F.struct("vertex_id", "name", "age"))).alias("members")
    )


# --- The same results in SQL ---------------------------------------------------


def components_sql(edges_sql: str, extra_vertices_sql: str | None = None) -> str:
    """``(vertex_id, component)`` by reachability: the smallest id reachable from each vertex.

    ``edges_sql`` yields ``(src, dst)``; ``extra_vertices_sql`` yields ``(v)``.
    """
    extra = f" UNION SELECT v FROM ({extra_vertices_sql})" if extra_vertices_sql else ""
    return f"""
WITH RECURSIVE
    given AS ({edges_sql}),
    e(a, b) AS (SELECT src, dst FROM given UNION SELECT dst, src FROM given),
    verts(v) AS (SELECT a FROM e{extra}),
    reach(v, c) AS (SELECT v, v FROM verts UNION SELECT e.b, reach.c FROM reach JOIN e ON e.a = reach.v)
SELECT v AS vertex_id, min(c) AS component FROM reach GROUP BY v
"""


PERSON_COMPONENTS_SQL = components_sql(
    "SELECT src_id AS src, dst_id AS dst FROM graph_edges", "SELECT vertex_id AS v FROM graph_vertices"
)

PERSON_WITH_COMPONENT_SQL = f"""
SELECT p.vertex_id, p.name, p.age, c.component
FROM graph_vertices p JOIN ({PERSON_COMPONENTS_SQL}) c USING (vertex_id)
"""

COMPONENT_MEMBERS_SQL = f"""
SELECT component, list({{'vertex_id': vertex_id, 'name': name, 'age': age}} ORDER BY vertex_id) AS members
FROM ({PERSON_WITH_COMPONENT_SQL}) GROUP BY component
"""
