"""Bucketed distance and space-time joins against brute force."""

from __future__ import annotations

import itertools
import math
import random

from hexwatch.operators.pairs import close_pairs, pair_count

R = 6371000.0


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dphi = p2 - p1
    dl = math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(max(h, 0.0), 1.0)))


def _points(seed=3):
    rnd = random.Random(seed)
    pts = []
    # A dense city patch with snapped, repeated places and times.
    places = [(43.7 + rnd.random() * 0.02, -79.4 + rnd.random() * 0.03) for _ in range(40)]
    for i in range(300):
        lat, lon = rnd.choice(places)
        pts.append((i, lat, lon, rnd.randrange(0, 60) * 86400 // 2))
    # Near a pole and across the antimeridian.
    pts += [(1000, 89.9995, 10.0, 0), (1001, 89.9995, -170.0, 0), (1002, 0.0, 179.9995, 0), (1003, 0.0, -179.9995, 0)]
    # Exact copies.
    pts += [(2000 + i, p[1], p[2], p[3]) for i, p in enumerate(pts[:20])]
    return pts


def _brute(pts, d, s):
    n = 0
    for a, b in itertools.combinations(pts, 2):
        if _hav((a[1], a[2]), (b[1], b[2])) <= d and (s is None or abs(a[3] - b[3]) <= s):
            n += 1
    return n


def test_pair_counts_equal_brute_force(spark):
    pts = _points()
    df = spark.createDataFrame(pts, "rid long, lat double, lon double, t long")
    for d, s in ((250.0, None), (250.0, 14 * 86400), (500.0, 7 * 86400), (100.0, 86400)):
        assert pair_count(df, d, s).first()["pairs"] == _brute(pts, d, s), (d, s)
    for d, s, b in ((250.0, 14 * 86400, 86400), (250.0, 86400, 3 * 86400), (None, 86400, 86400)):
        assert pair_count(df, d, s, block_s=b).first()["pairs"] == (
            _brute(pts, d, s) if d is not None else sum(1 for a, b_ in itertools.combinations(pts, 2) if abs(a[3] - b_[3]) <= s)
        ), (d, s, b)
    assert pair_count(df, None, 86400).first()["pairs"] == sum(
        1 for a, b in itertools.combinations(pts, 2) if abs(a[3] - b[3]) <= 86400
    )


def test_close_pairs_lists_each_unordered_pair_once(spark):
    pts = _points(5)
    df = spark.createDataFrame(pts, "rid long, lat double, lon double, t long")
    got = close_pairs(df, 250.0, 14 * 86400, order_cols=["rid"]).select("rid_a", "rid_b").collect()
    pairs = {(r.rid_a, r.rid_b) for r in got}
    assert len(pairs) == len(got)
    want = {
        (a[0], b[0]) for a, b in itertools.combinations(sorted(pts), 2)
        if _hav((a[1], a[2]), (b[1], b[2])) <= 250.0 and abs(a[3] - b[3]) <= 14 * 86400
    }
    assert pairs == want


def test_join_is_not_a_nested_loop(spark):
    df = spark.createDataFrame(_points(), "rid long, lat double, lon double, t long")
    plan = close_pairs(df, 250.0, 86400, order_cols=["rid"])._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_threshold_grid_equals_brute_force(spark):
    from hexwatch.operators.pairs import pair_count_grid

    pts = _points(8)
    df = spark.createDataFrame(pts, "rid long, lat double, lon double, t long")
    distances, times = [100.0, 250.0], [86400, 7 * 86400]
    grid = pair_count_grid(df, distances, times)
    observed = {(r.d, r.s): r.pairs for r in grid["observed"].collect()}
    spatial = {r.d: r.pairs for r in grid["spatial"].collect()}
    temporal = {r.s: r.pairs for r in grid["temporal"].collect()}
    for d in distances:
        assert spatial[d] == _brute(pts, d, None)
        for s in times:
            assert observed[(d, s)] == _brute(pts, d, s)
    for s in times:
        assert temporal[s] == sum(1 for a, b in itertools.combinations(pts, 2) if abs(a[3] - b[3]) <= s)


def test_earlier_within_equals_brute_force(spark):
    from hexwatch.operators.pairs import earlier_within

    pts = _points(12)
    df = spark.createDataFrame([(str(p[0]), p[1], p[2], p[3]) for p in pts], "ref string, lat double, lon double, t long")
    for block in (None, 86400, 5 * 86400):
        got = {r.ref: r.prior for r in earlier_within(df, 250.0, 3 * 86400, "ref", block_s=block).collect()}
        for p in pts:
            want = sum(
                1 for q in pts
                if q is not p and p[3] - 3 * 86400 <= q[3] < p[3] and _hav((p[1], p[2]), (q[1], q[2])) <= 250.0
            )
            assert got[str(p[0])] == want, (block, p)
