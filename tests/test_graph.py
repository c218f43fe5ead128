"""Connected components and reachability against small brute-force versions."""

from __future__ import annotations

import random

from jobsmith.operators.graph import connected_components, reachable


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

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
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    nodes = list(range(200))
    # a long chain in shuffled order, a star, random sparse links, isolated nodes and a self-loop
    chain = list(range(0, 80))
    rng.shuffle(chain)
    edges = [(chain[i], chain[i + 1]) for i in range(len(chain) - 1)]
    edges += [(150, k) for k in range(100, 150)]
    edges += [(rng.randrange(160, 190), rng.randrange(160, 190)) for _ in range(20)]
    edges += [(195, 195)]
    node_df = spark.createDataFrame([(n,) for n in nodes], "id long")
    edge_df = spark.createDataFrame(edges, "a long, b long")
    got = {r.id: r.label for r in connected_components(spark, node_df, edge_df).collect()}
    assert got == _union_find(nodes, edges)


def test_reachable_hops_match_bfs(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("x", "y"), ("d", "e"), ("a", "e")]
    start = spark.createDataFrame([("a",), ("a",)], "url string")
    edge_df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.url: r.hops for r in reachable(spark, start, edge_df).collect()}
    assert got == {"a": 0, "b": 1, "e": 1, "c": 2, "d": 3}


def test_components_random_graph_with_string_ids(spark):
    rng = random.Random(17)
    nodes = [f"n{k:03d}" for k in range(300)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(260)]
    edges += edges[:30] + [(b, a) for a, b in edges[30:60]]
    node_df = spark.createDataFrame([(n,) for n in nodes], "id string")
    edge_df = spark.createDataFrame(edges, "a string, b string")
    got = {r.id: r.label for r in connected_components(spark, node_df, edge_df).collect()}
    assert got == _union_find(nodes, edges)
