"""Graph jobs against brute-force Python versions on small graphs built here."""

import random

import numpy as np

from rankmart.operators import graph


def _edges(spark, pairs, weights=None):
    if weights is None:
        return spark.createDataFrame(pairs, "disease_id string, target_id string")
    return spark.createDataFrame([(a, b, w) for (a, b), w in zip(pairs, weights)], "disease_id string, target_id string, weight double")


def _brute_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for d, t in pairs:
        a, b = find(("disease", d)), find(("target", t))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        label = min(m[1] for m in members)
        for m in members:
            out[m] = (label, len(members))
    return out


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    pairs = [(f"D{rnd.randrange(30)}", f"T{rnd.randrange(60)}") for _ in range(70)]
    pairs += [("X", "X"), ("Z1", "A9"), ("Z1", "A9")]  # same text on both sides, a repeated edge
    pairs += [(f"P{i}", f"Q{i}") for i in range(6)] + [(f"P{i + 1}", f"Q{i}") for i in range(5)]  # a long path
    got = {(r.node_kind, r.node_id): (r.component_id, r.component_size) for r in graph.bipartite_components(_edges(spark, pairs)).collect()}
    assert got == _brute_components(pairs)


def test_pagerank_solves_the_stationary_equation(spark):
    rnd = random.Random(9)
    pairs = sorted({(f"D{rnd.randrange(12)}", f"T{rnd.randrange(20)}") for _ in range(45)})
    weights = [round(rnd.uniform(0.1, 1.0), 3) for _ in pairs]
    got = {(r.node_kind, r.node_id): r.pagerank for r in graph.bipartite_pagerank(_edges(spark, pairs, weights), tol=1e-11).collect()}
    nodes = sorted({("disease", d) for d, _ in pairs} | {("target", t) for _, t in pairs})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (d, t), x in zip(pairs, weights):
        i, j = index[("disease", d)], index[("target", t)]
        w[i, j] += x
        w[j, i] += x
    transition = w / w.sum(axis=1, keepdims=True)
    exact = np.linalg.solve(np.eye(n) - 0.85 * transition.T, np.full(n, 0.15 / n))
    assert abs(sum(got.values()) - 1.0) < 1e-8
    for node, i in index.items():
        assert abs(got[node] - exact[i]) < 1e-9
