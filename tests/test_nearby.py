"""Close rows found within blocks, against plain loops."""

from __future__ import annotations

import random

from hexwatch.operators.pairs import near_pairs, weight_before
from tests.test_pairs import _hav, _points


def test_near_pairs_equal_brute_force(spark):
    rows = [(f"r{p[0]:04d}", *p[1:]) for p in _points(5)]
    got = near_pairs(spark.createDataFrame(rows, "ref string, lat double, lon double, t long"), 250.0, 3 * 86400).collect()
    want = {}
    for k, a in enumerate(rows):
        for b in rows[k + 1:]:
            if abs(a[3] - b[3]) <= 3 * 86400 and _hav(a[1:3], b[1:3]) <= 250.0:
                want[min(a[0], b[0]), max(a[0], b[0])] = abs(a[3] - b[3])
    assert {(r.a, r.b): r.gap_s for r in got} == want and len(got) == len(want)


def test_weights_before_equal_brute_force(spark):
    rnd = random.Random(2)
    rows = [(*p[1:], rnd.choice((-1, 1, 2))) for p in _points(6)]
    asks = [(p[0], *p[1:]) for p in _points(7)] + [(1000 + i, *r[:3]) for i, r in enumerate(rows)]
    got = weight_before(spark.createDataFrame(asks, "ref long, lat double, lon double, t long"),
                        spark.createDataFrame(rows, "lat double, lon double, t long, w int"), 250.0, 86400)
    want = {a[0]: sum(r[3] for r in rows if a[3] - 86400 <= r[2] < a[3] and _hav(a[1:3], r[:2]) <= 250.0) for a in asks}
    assert {r.ref: r.weight for r in got.collect()} == {k: v for k, v in want.items() if v}
