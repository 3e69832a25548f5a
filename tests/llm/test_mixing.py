"""Budgets against a plain recursive water filling, and the documents taken."""

from collections import defaultdict

from pyspark.sql import functions as F

from hexwatch.llm.mixing import mix_sources, share_budget

WEIGHTS = {"a": {"x": 3.0, "y": 1.0, "z": 0.0}, "b": {"p": 2.0}, "c": {"2": 5.0}}


def fill(leaves, level, part):
    """Budgets of leaves (path -> capacity) below one node."""
    part = min(part, sum(leaves.values()))
    if level == 3:
        return {path: part for path in leaves}
    children = defaultdict(dict)
    for path, capacity in leaves.items():
        children[path[level]][path] = capacity
    weight = {k: WEIGHTS["abc"[level]].get(k, 1.0) for k in children}
    room, given, left = {k: sum(v.values()) for k, v in children.items()}, {}, part
    while open_ := [k for k in children if k not in given and weight[k]]:
        unit = left / sum(weight[k] for k in open_)
        full = [k for k in open_ if room[k] <= unit * weight[k] + 1e-9]
        for k in full or open_:
            given[k] = room[k] if full else unit * weight[k]
        left -= sum(given[k] for k in full)
        if not full:
            break
    return {p: b for k, v in children.items() for p, b in fill(v, level + 1, given.get(k, 0.0)).items()}


def test_budgets_equal_plain_water_filling(spark):
    capacity = {(a, b, c): float((ord(a) * 7 + ord(b) * 13 + int(c) * 29) % 50 * (1 + 9 * (c == "2"))) for a in "xyzw" for b in "pqr" for c in "123"}
    leaves = spark.createDataFrame([(*k, v) for k, v in capacity.items()], "a string, b string, c string, capacity double")
    for budget in (0, 10, 500, 3000, 10**6):
        found = {tuple(r)[:3]: r.budget for r in share_budget(leaves, ["a", "b", "c"], WEIGHTS, budget).collect()}
        expected = fill(capacity, 0, budget)
        assert found.keys() == expected.keys() and all(abs(found[k] - expected[k]) < 1e-6 for k in found), budget


def test_documents_meet_their_budget(spark):
    # Made up for the test.
    rows = [(i, "w " * (1 + i % 9), "big" if i % 3 else "small", 7) for i in range(3000)] + [(1, None, None, 7), (None, "a b", "small", 7), (5, "w", "small", 7), (5, "w", "small", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    run = lambda seed: mix_sources(docs, {"origin": F.col("source")}, {"origin": {"small": 4.0}}, epochs=3, seed=seed).collect()
    found = run(1)
    assert len(found) == len(rows)
    used, held = defaultdict(int), defaultdict(int)
    for r in found:
        used[r.origin] += r.copies * r.n_tokens
        held[r.origin] += r.n_tokens
    total = sum(held.values())
    assert abs(used["small"] - min(3 * held["small"], 0.8 * total)) < 10
    assert abs(sum(used.values()) - total) < 20
    assert {r.copies for r in found if r.n_tokens == 0} == {1}
    assert sorted(map(str, run(1))) == sorted(map(str, found)) != sorted(map(str, run(2)))
    assert mix_sources(docs.limit(0), {"origin": F.col("source")}, {}).collect() == []
