"""Graph measures, pointer chains and components against plain algorithms on small made-up graphs with hubs."""

import random
from collections import Counter, defaultdict, deque

import numpy as np
import pytest

from tessera.operators import network
from tessera.operators.pointers import connected_components, follow_pointers
from tessera.plans import network as jobs

from .helpers import duck


def random_graph(seed, n=80, m=260, hub=0.2):
    """Links with repeats, self-loops, a hub that many links end and start at, and vertices without links."""
    rnd = random.Random(seed)
    pick = lambda: 0 if rnd.random() < hub else rnd.randrange(n * 3 // 4)
    return list(range(n)), [(pick(), pick()) for _ in range(m)]


def frames(spark, vertices, links):
    return spark.createDataFrame([(v,) for v in vertices], "id long"), spark.createDataFrame(links, "src long, dst long").repartition(3)


def solved_ranks(vertices, links):
    at, out = {v: i for i, v in enumerate(vertices)}, Counter(s for s, _ in links)
    n = len(vertices)
    a = np.zeros((n, n))
    for s, d in links:
        a[at[d], at[s]] += 1 / out[s]
    for v in vertices:
        if not out[v]:
            a[:, at[v]] = 1 / n
    return dict(zip(vertices, np.linalg.solve(np.eye(n) - 0.85 * a, np.full(n, 0.15 / n)), strict=True))


@pytest.mark.parametrize("links", ["dangling", "ring", "no dangling"])
def test_pagerank_is_close_to_the_solution(spark, links):
    vertices, pairs = random_graph(3)
    if links == "ring":  # ranks swing from round to round
        pairs = [(i, (i + 1) % 7) for i in range(7)] + [(i, 0) for i in range(7, 80)]
    if links == "no dangling":
        pairs += [(v, 1) for v in vertices]
    got = {r.id: r.rank for r in network.pagerank(*frames(spark, vertices, pairs)).collect()}
    want = solved_ranks(vertices, pairs)
    assert got.keys() == want.keys() and max(abs(got[v] / want[v] - 1) for v in vertices) < 1e-3


def test_pagerank_of_the_link_graph(spark, data_root):
    con = duck(f"{data_root}/sf0.01")
    links = con.sql("select src_id, dst_id from graph_links").fetchall()
    vertices = [v for v, in con.sql("select node_id from graph_nodes union select src_id from graph_links union select dst_id from graph_links").fetchall()]
    got = {r.node_id: r.rank for r in jobs.graph_pagerank(spark, f"{data_root}/sf0.01").collect()}
    want = solved_ranks(vertices, links)
    assert got.keys() == want.keys() and max(abs(got[v] / want[v] - 1) for v in vertices) < 1e-3


def test_two_hop_reach_counts_hubs_and_never_itself(spark):
    vertices, pairs = random_graph(5, 9000, 20000, 0.05)
    targets = defaultdict(set)
    for s, d in pairs:
        targets[s].add(d)
    want = {v: len(set().union(targets[v], *[targets[u] for u in targets[v]]) - {v}) for v in vertices}
    got = {r.id: r.reach for r in network.two_hop_reach(*frames(spark, vertices, pairs)).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[v] - n) <= max(1, 0.05 * n) and (n or got[v] == 0) for v, n in want.items())
    assert max(want.values()) > 1000 and sum(got[v] == n for v, n in want.items()) > 0.8 * len(want)


def test_landmark_hops(spark):
    vertices, pairs = random_graph(7, 60, 90, 0.05)
    vertices += range(100, 140)
    pairs += [(i + 1, i) for i in range(100, 139)]  # a long way
    back = defaultdict(set)
    for s, d in pairs:
        back[d].add(s)
    want = {v: {} for v in vertices}
    for mark in (0, 3, 100, 59):
        rest = deque([(mark, 0)])
        while rest:
            v, n = rest.popleft()
            if mark not in want[v]:
                want[v][mark] = n
                rest += [(u, n + 1) for u in back[v]]
    got = network.landmark_hops(*frames(spark, vertices, pairs), [0, 3, 100, 59, 999]).collect()
    assert {r.id: r.hops for r in got} == want


def test_triangles_of_a_hub(spark):
    links = [(0, i) for i in range(1, 50)] + [(i, i + 1) for i in range(1, 49)] + [(5, 5), (1, 0)]
    got = {r.id: (r.neighbors, r.triangles) for r in network.triangles(*frames(spark, range(60), links)).collect()}
    assert got[0] == (49, 48) and got[1] == (2, 1) and got[20] == (3, 2) and got[55] == (0, 0)


def plain_ends(steps):
    ends = {}
    for v in set(steps) | set(steps.values()):
        way = [v]
        while way[-1] in steps and steps[way[-1]] not in way:
            way.append(steps[way[-1]])
        if way[-1] in steps:  # came round
            cycle = way[way.index(steps[way[-1]]):]
            way = way[: way.index(min(cycle)) + 1]
        ends[v] = (way[-1], len(way) - 1)
    return ends


def test_pointers_of_chains_and_cycles(spark):
    rnd = random.Random(9)
    for n in (12, 40, 300):
        steps = {i: rnd.randrange(n) for i in range(n) if rnd.random() < 0.97}
        got = follow_pointers(spark.createDataFrame(list(steps.items()), "id long, next long")).collect()
        assert {r.id: (r.root, r.steps) for r in got} == plain_ends(steps) and len(got) == len(plain_ends(steps))


def test_pointers_of_long_chains(spark):
    ids = list(range(10_001))
    random.Random(1).shuffle(ids)
    ring = [20_000 + i for i in range(999)]
    steps = [*zip(ids, ids[1:]), *zip(ring, ring[1:] + ring[:1]), *[(30_000 + i, 30_001 + i) for i in range(500)], (30_500, 20_500)]
    got = {r.id: (r.root, r.steps) for r in follow_pointers(spark.createDataFrame(steps, "id long, next long")).collect()}
    assert all(got[v] == (ids[-1], 10_000 - i) for i, v in enumerate(ids))
    assert got[20_001] == (20_000, 998) and got[20_000] == (20_000, 0) and got[30_000] == (20_000, 501 + 499)


def test_connected_components(spark):
    rnd = random.Random(4)
    links = [(rnd.randrange(400), rnd.randrange(400)) for _ in range(230)] + [(500, i) for i in range(501, 560)] + [(7, 7), (900, 900)]
    label = {}

    def root(v):
        while label.setdefault(v, v) != v:
            v = label[v]
        return v

    for a, b in links:
        x, y = sorted((root(a), root(b)))
        label[y] = x
    want = {v: root(v) for a, b in links if a != b for v in (a, b)}
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in got} == want and len(got) == len(want)
