"""Graph walks against brute-force walks on small hand-made graphs."""

import itertools

import pytest

from dimloom.operators import graph as G

# node -> parent ('' or None: no parent; a code that is no node: dangling)
GRAPH = {
    "r1": None, "a": "r1", "b": "a", "c": "b", "d": "b",          # a tree of depth 3
    "r2": "", "e": "r2",                                           # blank parent is a root
    "f": "ghost", "g": "f",                                        # dangling chain
    "x": "y", "y": "z", "z": "x", "t": "x", "u": "t",              # cycle with a tail
    "s": "s",                                                      # self loop
}


def brute_walk(graph, node):
    seen, cur, steps = [node], node, 0
    while True:
        p = graph[cur]
        if not p:
            return cur, steps, "ok"
        if p not in graph:
            return None, steps, "dangling"
        if p in seen:
            return None, None, "cycle"
        seen.append(p)
        cur, steps = p, steps + 1


def nodes_df(spark, graph):
    return spark.createDataFrame(list(graph.items()), "node string, parent string")


def test_walk_to_root(spark):
    got = {r.node: (r.root, r.depth, r.status) for r in G.walk_to_root(nodes_df(spark, GRAPH)).collect()}
    assert got == {n: brute_walk(GRAPH, n) for n in GRAPH}


def test_walk_long_chain(spark):
    chain = {f"n{i}": (f"n{i - 1}" if i else None) for i in range(300)}
    got = {r.node: (r.root, r.depth) for r in G.walk_to_root(nodes_df(spark, chain)).collect()}
    assert got == {f"n{i}": ("n0", i) for i in range(300)}


def brute_descendants(graph):
    out = {n: set() for n in graph}
    for y in graph:
        seen, cur = {y}, y
        while graph[cur] and graph[cur] in graph and graph[cur] not in seen:
            cur = graph[cur]
            seen.add(cur)
            out[cur].add(y)
    return out


def test_ancestor_pairs(spark):
    edges = [(c, p) for c, p in GRAPH.items() if p and p in GRAPH]
    df = spark.createDataFrame(edges, "child string, parent string")
    pairs = {(r.descendant, r.ancestor) for r in G.ancestor_pairs(df).collect()}
    expected = {(y, x) for x, ys in brute_descendants(GRAPH).items() for y in ys}
    assert pairs == expected


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_connected_components_match_union_find(spark, seed):
    import random

    rnd = random.Random(seed)
    members = [f"m{i:03d}" for i in range(120)]
    groups = [(rnd.choice(members), f"g{rnd.randrange(60)}") for _ in range(150)]
    parent = {m: m for m in members}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for m, g in groups:
        by_group.setdefault(g, []).append(m)
    for ms in by_group.values():
        for a, b in itertools.pairwise(ms):
            parent[find(a)] = find(b)
    expected = {}
    involved = {m for m, _ in groups}
    for m in involved:
        expected.setdefault(find(m), []).append(m)
    expected = {m: min(ms) for ms in expected.values() for m in ms}
    df = spark.createDataFrame(groups, "member string, group string")
    got = {r.member: r.component for r in G.connected_components(df).collect()}
    assert got == expected
