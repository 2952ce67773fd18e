import random

from hypothesis import given, settings
from hypothesis import strategies as st

from adpulse.operators.components import connected_components
from adpulse.operators.identity import event_user_ids, identity_edges

from .helpers import event_rows


def union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def run(spark, edges, vertices=()):
    e = spark.createDataFrame(edges or [], "src bigint, dst bigint")
    v = spark.createDataFrame([(x,) for x in vertices], "vertex_id bigint")
    return {r.vertex_id: r.component for r in connected_components(e, v).collect()}


def test_demo_graph(spark):
    edges = [(x, 133) for x in (1, 2, 6, 9)] + [(x, 138) for x in (6, 16, 21, 44)] + [(x, 158) for x in (5, 7)]
    vertices = [1, 2, 5, 6, 7, 9, 16, 21, 44, 133, 138, 158]
    got = run(spark, edges, vertices)
    assert {v for v, c in got.items() if c == 1} == {1, 2, 6, 9, 16, 21, 44, 133, 138}
    assert {v for v, c in got.items() if c == 5} == {5, 7, 158}


def test_isolated_vertices_self_loops_and_repeats(spark):
    got = run(spark, [(3, 3), (4, 5), (5, 4), (4, 5)], [1, 3])
    assert got == {1: 1, 3: 3, 4: 4, 5: 4}


def test_long_chain(spark):
    n = 300
    got = run(spark, [(i, i + 1) for i in range(n)])
    assert set(got.values()) == {0} and len(got) == n + 1


def test_hub_and_chains(spark):
    rnd = random.Random(3)
    edges = [(0, i) for i in range(1, 400)] + [(1000 + i, 1001 + i) for i in range(50)]
    edges += [(rnd.randrange(2000, 2100), rnd.randrange(2000, 2100)) for _ in range(150)]
    vertices = {x for e in edges for x in e}
    assert run(spark, edges) == union_find(vertices, edges)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(0, 60)), max_size=80))
def test_matches_union_find(spark, edges):
    vertices = {x for e in edges for x in e}
    assert run(spark, edges) == union_find(vertices, edges)


def test_identity_cases(spark):
    # made-up device ids for the test
    rows = [
        {"sessionid": "a", "imei": "1", "mac": "2"},
        {"sessionid": "b", "mac": "2", "idfa": "3"},
        {"sessionid": "c", "imei": "1"},
        {"sessionid": "d", "androidid": "1"},
        {"sessionid": "e", "imei": " "},
        {"sessionid": "f", "imei": "Aa"},
        {"sessionid": "g", "imei": "BB"},
    ]
    events = event_rows(spark, rows)
    ids = {r.sessionid: (r.primary_id, r.all_ids) for r in event_user_ids(events).collect()}
    assert ids["a"] == ("imei:1", ["IM:1", "MC:2"])
    assert ids["b"] == ("mac:2", ["MC:2", "ID:3"])
    assert ids["d"] == ("androidid:1", ["AID:1"])
    assert "e" not in ids
    comps = {r.vertex_id: r.component for r in connected_components(identity_edges(events)).collect()}
    assert comps["IM:1"] == comps["MC:2"] == comps["ID:3"] == "ID:3"
    assert comps["AID:1"] == "AID:1"
    assert comps["IM:Aa"] != comps["IM:BB"]


def test_real_graphs_match_union_find(spark, sf_mid):
    from adpulse.plans import graph, identity
    from adpulse.sources.tables import read_table

    edges = [(r.src_id, r.dst_id) for r in read_table(spark, sf_mid, "graph_edges").collect()]
    vertices = {r.vertex_id for r in read_table(spark, sf_mid, "graph_vertices").collect()}
    vertices |= {x for e in edges for x in e}
    got = {r.vertex_id: r.component for r in graph.connected_components(spark, sf_mid).collect()}
    assert got == union_find(vertices, edges)

    id_edges = [(r.src, r.dst) for r in identity.identity_edges(spark, sf_mid).collect()]
    ids = {x for e in id_edges for x in e}
    got = {r.vertex_id: r.component for r in identity.identity_components(spark, sf_mid).collect()}
    assert got == union_find(ids, id_edges)
