"""Clusters in space and time against plain loops over a small made-up panel."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest

from hexwatch.operators.clusters import _positions, space_time_clusters

WEEKS = 16


def monday(i: int) -> datetime:
    """Local midnight, in UTC, of the Monday i weeks before the latest one; all in winter time."""
    return datetime(2024, 3, 4, 5) - timedelta(weeks=i)


def away(a, b):
    q, r = a[0] - b[0], a[1] - b[1]
    return max(abs(q), abs(r), abs(q + r))


def strongest(incidents, cells):
    """Each cell's best window over incidents (cell, age in weeks)."""
    n, out = len(incidents), {}
    for cell in cells:
        for k in range(3):
            ages = [age for at, age in incidents if away(at, cell) <= k]
            for w in range(1, 5):
                c = sum(age < w for age in ages)
                e = len(ages) * sum(age < w for _, age in incidents) / n
                if c > e:
                    score = c * math.log(c / e) + ((n - c) * math.log((n - c) / (n - e)) if n > c else 0)
                    if cell not in out or score > out[cell][0] + 1e-9:
                        out[cell] = (score, k, w, c, e)
    return out


def found(spark, incidents, **settings):
    rows = [("9:%d:%d" % at, monday(age), 1) for at, age in incidents]
    panel = spark.createDataFrame(rows, "cell string, week_start timestamp, count long")
    return {r.cell: r for r in space_time_clusters(panel, **settings).collect()}


def test_equals_plain_loops(spark):
    rng = random.Random(5)
    incidents = [((rng.randint(-4, 4), rng.randint(-4, 4)), rng.randrange(WEEKS)) for _ in range(150)]
    incidents += [((2, 1), rng.choice([0, 0, 1])) for _ in range(5)]
    # A cell that was only busy before the weeks scanned still is the centre of windows.
    old = [((5, 0), 30)] * 3
    cells = {at for at, _ in incidents + old}
    expected = strongest(incidents, cells)

    places, ages = zip(*incidents)
    tops = []
    for _ in range(200):
        tops.append(max(x[0] for x in strongest(list(zip(places, rng.sample(ages, len(ages)))), cells).values()))
    result = found(spark, incidents + old)
    assert result.keys() == {"9:%d:%d" % c for c in expected}
    for cell, (score, k, w, c, e) in expected.items():
        r = result["9:%d:%d" % cell]
        assert (r.steps, r.weeks, r.observed) == (k, w, c)
        assert (r.score, r.expected) == (pytest.approx(score), pytest.approx(e))
        assert abs(r.p_value - sum(t >= score - 1e-9 for t in tops) / len(tops)) < 0.13


def test_every_incident_has_its_own_number(spark):
    sizes = {(0, 0): 9000, (0, 1): 1, (3, -2): 4096, (5, 5): 0, (7, 1): 4097}
    cells = spark.createDataFrame([(*at, n) for at, n in sizes.items()], "q long, r long, total long")
    rows = _positions(cells).collect()
    assert sorted(r.p for r in rows) == list(range(sum(sizes.values())))
    assert all(sum((r.q, r.r) == at for r in rows) == n for at, n in sizes.items())


def test_one_place_and_no_rows(spark):
    # With a single place, or all incidents in one week, nothing exceeds what is expected.
    assert found(spark, [((0, 0), i) for i in range(6)], replicates=9) == {}
    assert found(spark, [((i, 0), 0) for i in range(6)], replicates=9) == {}
    assert found(spark, []) == {}
