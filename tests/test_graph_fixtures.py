"""Graph operators on a small hand-built property graph and brute-force checks."""

import heapq
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import graph as g

EDGES = [
    (1, 2, 4), (2, 3, 1), (3, 1, 2), (3, 4, 7), (5, 4, 3), (5, 3, 6),
    (5, 6, 6), (2, 6, 2), (7, 5, 1), (1, 3, 9), (6, 2, 8),
]


@pytest.fixture(scope="module")
def prop_graph(spark):
    v = spark.createDataFrame(
        [(i, "low" if i < 3 else "high") for i in range(1, 9)], "id long, a string"
    )
    e = spark.createDataFrame(EDGES, "src long, dst long, weight int")
    return g.Graph(v, e)


def as_dict(df, k, v):
    return {r[k]: r[v] for r in df.collect()}


def test_degrees(prop_graph):
    d = g.degrees(prop_graph.edges)
    ins = {k: v for k, v in as_dict(d, "id", "in_degree").items() if v}
    assert ins == {1: 1, 2: 2, 3: 3, 4: 2, 5: 1, 6: 2}
    out = {k: v for k, v in as_dict(d, "id", "out_degree").items() if v}
    assert out == {1: 2, 2: 2, 3: 2, 5: 3, 6: 1, 7: 1}


def test_max_degrees(prop_graph):
    m = {r["which"]: (r["id"], r["degree"]) for r in g.max_degrees(prop_graph.edges).collect()}
    assert m == {"in": (3, 3), "out": (5, 3), "total": (3, 5)}


def test_sources_sinks_and_balance(prop_graph):
    ss = g.sources_and_sinks(prop_graph.vertices.select("id"), prop_graph.edges).collect()
    assert sorted(r.id for r in ss if r.role == "source") == [7, 8]
    assert sorted(r.id for r in ss if r.role == "sink") == [4, 8]
    v = g.attach_degrees(prop_graph.vertices.select("id"), prop_graph.edges)
    assert sorted(r.id for r in v.where("in_degree = out_degree").collect()) == [2, 8]


def test_triplets_and_diff(prop_graph):
    t = g.triplets(prop_graph.edges.where("weight > 5"), prop_graph.vertices, ["a"])
    assert t.count() == 5
    changed = prop_graph.vertices.where("a = 'high'").withColumn("a", F.lit("top"))
    diff = g.vertex_diff(prop_graph.vertices, changed, "a")
    assert sorted(r.id for r in diff.collect()) == [3, 4, 5, 6, 7, 8]


def test_common_cover(prop_graph):
    c = {r.id: (list(r.cover), r.out_edges) for r in g.common_cover(prop_graph.edges).collect()}
    assert c == {1: ([1, 2], 2), 2: ([2, 5], 2), 3: ([3], 2), 5: ([5], 3), 6: ([1, 2, 6], 1), 7: ([5, 7], 1)}


def test_common_cover_matches_brute_force(spark):
    rnd = random.Random(7)
    edges = [(rnd.randrange(12), rnd.randrange(12)) for _ in range(40)] + [(3, 3), (4, 5), (4, 5)]
    got = {r.id: list(r.cover) for r in g.common_cover(spark.createDataFrame(edges, "src long, dst long")).collect()}
    es = set(edges)
    nodes = {x for e in edges for x in e}
    want = {}
    for u in {s for s, _ in edges}:
        outs = {d for s, d in es if s == u}
        want[u] = sorted(w for w in nodes if all(w == v or (w, v) in es for v in outs))
    assert got == want


def test_cover_of_a_page_that_very_many_link_to(spark):
    edges = spark.range(1, 30_001).selectExpr("id src", "0L dst").union(spark.createDataFrame([(1, 2), (3, 2)], "src long, dst long"))
    sizes = g.common_cover(edges).groupBy("cover_size", "out_edges").count().collect()
    assert sorted(map(tuple, sizes)) == [(3, 2, 2), (30_001, 1, 29_998)]


def _dijkstra(n, edges, src):
    dist = {v: float("inf") for v in range(n)}
    dist[src] = 0.0
    pq = [(0.0, src)]
    while pq:
        d, u = heapq.heappop(pq)
        if d > dist[u]:
            continue
        for s, t, w in edges:
            if s == u and d + w < dist[t]:
                dist[t] = d + w
                heapq.heappush(pq, (dist[t], t))
    return dist


def _kosaraju(nodes, edges):
    adj, radj = {n: [] for n in nodes}, {n: [] for n in nodes}
    for s, d in edges:
        adj[s].append(d)
        radj[d].append(s)
    seen, order = set(), []
    for n in nodes:
        if n in seen:
            continue
        stack = [(n, iter(adj[n]))]
        seen.add(n)
        while stack:
            v, it = stack[-1]
            nxt = next((w for w in it if w not in seen), None)
            if nxt is None:
                order.append(v)
                stack.pop()
            else:
                seen.add(nxt)
                stack.append((nxt, iter(adj[nxt])))
    comp = {}
    for n in reversed(order):
        if n in comp:
            continue
        members, stack = [], [n]
        comp[n] = None
        while stack:
            v = stack.pop()
            members.append(v)
            for w in radj[v]:
                if w not in comp:
                    comp[w] = None
                    stack.append(w)
        low = min(members)
        for m in members:
            comp[m] = low
    return comp


def test_collect_neighbors_and_cogroup(spark):
    v = spark.createDataFrame([(1,), (2,), (3,), (9,)], "id long")
    e = spark.createDataFrame([(1, 2), (1, 2), (2, 2), (3, 1)], "src long, dst long")
    n = {r.id: list(r.neighbors) for r in g.collect_neighbors(v, e).collect()}
    assert n == {1: [2, 3], 2: [1, 2], 3: [1], 9: []}
    c = {r.id: (list(r.targets), list(r.sources)) for r in g.cogroup_edges(e).collect()}
    assert c == {1: ([2, 2], [3]), 2: ([2], [1, 1, 2]), 3: ([1], [])}


def test_build_vertices_adds_unknown_endpoints(spark):
    listed = spark.createDataFrame([(1, "b"), (1, "a"), (2, None)], "id long, title string")
    e = spark.createDataFrame([(1, 7), (7, 7)], "src long, dst long")
    v = {r.id: (r.title, r.listed) for r in g.build_vertices(listed, e, {"title": F.min("title")}).collect()}
    assert v == {1: ("a", True), 2: (None, True), 7: (None, False)}


def test_seed_states_and_maps(spark):
    v = spark.createDataFrame([(1,), (2,)], "id long")
    rows = {r.id: (r.state, r.total) for r in g.seed_states(v).collect()}
    assert rows == {1: ({1: {1: 1}}, 1), 2: ({2: {2: 1}}, 1)}
    e = spark.createDataFrame([(1, 2, 3)], "src long, dst long, weight int")
    assert g.map_edges(e, weight=F.col("weight") * 2).first().weight == 6
    assert g.Graph(v, e).reverse().edges.first().src == 2
