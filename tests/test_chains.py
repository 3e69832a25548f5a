"""Connected components against a union-find on small random graphs."""

from __future__ import annotations

import random

from hexwatch.operators import chains
from hexwatch.operators.chains import component_sizes, connected_components
from hexwatch.operators.pairs import close_pairs, linking_pairs
from hexwatch.session import cut_lineage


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
    rnd = random.Random(4)
    nodes = [f"n{i:03d}" for i in range(200)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(150)]
    edges += [(nodes[i], nodes[i + 1]) for i in range(50, 90)]  # a long chain
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id string"),
        spark.createDataFrame(edges, "a string, b string"),
    )
    rows = {r.id: r.component for r in got.collect()}
    assert rows == _union_find(nodes, edges)
    sizes = {r.id: r.size for r in component_sizes(got).collect()}
    assert sizes["n060"] >= 41


def test_long_path_takes_few_rounds(spark, monkeypatch):
    ids = random.Random(1).sample(range(10**9), 4000)
    edges = list(zip(ids, ids[1:])) + [(7, 7)]
    cuts = []
    monkeypatch.setattr(chains, "cut_lineage", lambda df: cuts.append(1) or cut_lineage(df))
    got = connected_components(spark.createDataFrame([(i,) for i in [*ids, 7, -3]], "id long"), spark.createDataFrame(edges, "a long, b long"))
    assert {r.id: r.component for r in got.collect()} == _union_find([*ids, 7, -3], edges)
    # Two cuts a round, one on the way back.
    assert len(cuts) < 3 * 30


def test_estimated_size_does_not_grow_with_the_rounds(spark):
    ids = random.Random(3).sample(range(10**6), 300)
    got = connected_components(spark.createDataFrame([(i,) for i in ids], "id long"), spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long"))
    assert got._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 40


def test_no_edges_and_no_nodes(spark):
    none = spark.createDataFrame([], "a long, b long")
    assert connected_components(spark.createDataFrame([(4,)], "id long"), none).collect() == [(4, 4)]
    assert connected_components(none.toDF("id", "x"), none).collect() == []


def test_linking_pairs_connect_what_all_pairs_connect(spark):
    rnd = random.Random(7)
    places = [(43.7 + 0.001 * rnd.randrange(12), -79.4 + 0.001 * rnd.randrange(12)) for _ in range(30)]
    rows = [(f"r{i:03d}", *rnd.choice(places), rnd.randrange(0, 40_000, 50)) for i in range(300)]
    # Exactly 1000 seconds apart is close, one more is not; three rows share a place and second.
    rows += [("s1", 10.0, 10.0, 0), ("s2", 10.0, 10.0, 1000), ("s3", 10.0, 10.0, 2001)]
    rows += [("t1", 20.0, 10.0, 5), ("t2", 20.0, 10.0, 5), ("t3", 20.0, 10.0, 5)]
    points = spark.createDataFrame(rows, "ref string, lat double, lon double, t long")
    every = [(r.ref_a, r.ref_b) for r in close_pairs(points, 150.0, 1000, order_cols=["ref"]).collect()]
    few = [(r.a, r.b) for r in linking_pairs(points, 150.0, 1000).collect()]
    refs = [r[0] for r in rows]
    groups = _union_find(refs, few)
    assert groups == _union_find(refs, every)
    assert groups["s2"] == "s1" and groups["s3"] == "s3" and groups["t3"] == "t1"
    assert {frozenset(p) for p in few} <= {frozenset(p) for p in every}
