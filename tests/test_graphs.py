import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeline.operators.graph import connected_components, pagerank


def numpy_pagerank(edges, d=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[idx[a], idx[b]] += x
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
        r2 = (1 - d) / n + d * (r @ p + dangling / n)
        if np.abs(r2 - r).sum() < 1e-15:
            break
        r = r2
    return {v: r2[idx[v]] for v in nodes}


def test_pagerank_matches_power_iteration(spark):
    rnd = random.Random(5)
    edges = [(rnd.randrange(30), rnd.randrange(30), rnd.randint(1, 9)) for _ in range(120)] + [(40, 41, 2)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint, weight bigint")
    got = {r["node"]: r["rank"] for r in pagerank(df).collect()}
    want = numpy_pagerank(edges)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-6)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def union_find(nodes, edges):
    parent = {v: v for v in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in nodes}


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    names = [f"B{i:04d}" for i in range(400)]
    edges = [(rnd.choice(names), rnd.choice(names)) for _ in range(300)]
    edges += [(f"C{i}", f"C{i + 1}") for i in range(60)]       # a long path
    nodes = set(names) | {a for a, _ in edges} | {b for _, b in edges}
    df = spark.createDataFrame(edges, "a string, b string")
    node_df = spark.createDataFrame([(v,) for v in nodes], "node string")
    got = {r["node"]: r["component"] for r in connected_components(df, nodes=node_df).collect()}
    want = union_find(nodes, edges)
    assert got == {v: min(u for u in nodes if want[u] == want[v]) for v in nodes}


def test_one_node_with_most_edges_keeps_its_edges_spread(spark):
    """A hub with 20,000 neighbours, a ring beside it and repeated, null and self edges."""
    hub = spark.range(1, 20_001, numPartitions=8).selectExpr("20001 as a", "id as b")
    rest = spark.createDataFrame([(30_000, 30_001), (30_001, 30_002), (30_002, 30_000), (30_001, 30_000),
                                  (5, 5), (None, 7), (40_000, 40_000)], "a bigint, b bigint")
    labels = connected_components(hub.union(rest))
    got = {(r["component"], r["n"]) for r in labels.groupBy("component").agg(F.count("*").alias("n")).collect()}
    assert got == {(1, 20_001), (30_000, 3)}


def test_components_of_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
