"""Gi* and its trend against plain sums over a small made-up panel."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest

from hexwatch.operators.gi_star import gi_star

STEPS = [(0, 0), (1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)]


def brute_force(counts, cells, weeks):
    n, out = len(cells), {}
    sums, scores = {c: [] for c in cells}, {c: [] for c in cells}
    for week in weeks:
        x = {c: counts.get((c, week), 0) for c in cells}
        mean = sum(x.values()) / n
        spread = math.sqrt(sum((v - mean) ** 2 for v in x.values()) / n)
        for q, r in cells:
            near = [(q + a, r + b) for a, b in STEPS if (q + a, r + b) in x]
            total, m = sum(x[c] for c in near), len(near)
            divisor = spread * math.sqrt(m * (n - m) / (n - 1)) if n > 1 else 0
            sums[q, r].append(total)
            scores[q, r].append((total - m * mean) / divisor if divisor > 1e-12 else 0.0)
    for c in cells:
        s = sums[c]
        trend = sum((b > a) - (b < a) for i, a in enumerate(s) for b in s[i + 1 :])
        out["9:%d:%d" % c] = (pytest.approx(scores[c][-1], abs=1e-9), sum(g >= 1.96 for g in scores[c]), trend)
    return out


# Mondays around both clock changes, at local midnight in UTC.
def monday(i: int) -> datetime:
    day = datetime(2024, 11, 25) - timedelta(weeks=i)
    return day + timedelta(hours=5 if day >= datetime(2024, 11, 4) else 4)


def found(spark, rows):
    panel = spark.createDataFrame(rows, "cell string, week_start timestamp, count long")
    return {r.cell: (r.gi_star, r.hot_weeks, r.trend) for r in gi_star(panel).collect()}


def test_equals_brute_force(spark):
    rng = random.Random(2)
    cells = sorted({(rng.randint(-4, 4), rng.randint(-4, 4)) for _ in range(50)})
    counts = {(c, i): rng.choice([1, 1, 2, 3, 20 if c[0] > 2 else 1]) for c in cells[:-5] for i in range(20) if rng.random() < 0.5}
    # The last cells had incidents only before the window.
    counts |= {(c, 19): 50 for c in cells[-5:]} | {(cells[0], 0): 2}
    # A week in which all cells are alike, and one split over two rows.
    counts = {k: v for k, v in counts.items() if k[1] != 3} | {(c, 3): 4 for c in cells}
    rows = [("9:%d:%d" % c, monday(i), v) for (c, i), v in counts.items()]
    rows += [("9:%d:%d" % cells[0], monday(1), 7)]
    counts[cells[0], 1] = counts.get((cells[0], 1), 0) + 7
    assert found(spark, rows) == brute_force(counts, cells, range(15, -1, -1))


def test_one_cell_and_no_rows(spark):
    assert found(spark, [("9:1:1", monday(0), 3), ("9:1:1", monday(2), 1)]) == {"9:1:1": (0.0, 0, 27)}
    assert found(spark, []) == {}
