"""Mention-graph analyses against brute-force versions on small made-up graphs."""

import numpy as np

from postlens.operators import graph
from postlens.operators.graph import connected_components, pagerank

EDGES = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "a"), ("g", "h"),
         ("h", "i"), ("i", "j"), ("j", "k"), ("k", "l"), ("z", "y"), ("y", "x"), ("x", "w")]


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    df = spark.createDataFrame(EDGES, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == union_find(EDGES)


def brute_pagerank(edges, d=0.85, iters=2000):
    nodes = sorted({x for e in edges for x in e[:2]})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out_w = np.zeros(n)
    for s, _, w in edges:
        out_w[idx[s]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        new = np.full(n, (1 - d) / n) + d * r[out_w == 0].sum() / n
        for s, t, w in edges:
            new[idx[t]] += d * r[idx[s]] * w / out_w[idx[s]]
        r = new
    return dict(zip(nodes, r))


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0),
             ("d", "a", 3.0), ("e", "d", 1.0), ("c", "f", 1.0)]
    df = spark.createDataFrame(edges, "src string, dst string, w double")
    got = {r.node: r.score for r in pagerank(df).collect()}
    exp = brute_pagerank(edges)
    assert set(got) == set(exp)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in exp.items():
        assert abs(got[k] - v) < 1e-9


def test_rounds_hold_only_linked_nodes(spark, monkeypatch):
    """Made-up graph of many authors who name a few handles: the authors take no part in
    the rounds, whether or not scores are broadcast."""
    edges = [(f"author{i}", f"h{i % 3}", 1.0 + i % 2) for i in range(60)] + [("h0", "h1", 2.0), ("h1", "h0", 1.0)]
    sizes, write = [], graph._Iterations.write
    monkeypatch.setattr(graph._Iterations, "write", lambda self, df: sizes.append((out := write(self, df)).count()) or out)
    exp = brute_pagerank(edges)
    for most in (graph.MAX_BROADCAST_NODES, 2):
        monkeypatch.setattr(graph, "MAX_BROADCAST_NODES", most)
        got = {r.node: r.score for r in pagerank(spark.createDataFrame(edges, "src string, dst string, w double")).collect()}
        assert set(got) == set(exp) and all(abs(got[k] - v) < 1e-9 for k, v in exp.items())
    assert set(sizes) == {3}
