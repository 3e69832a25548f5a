"""Area briefings and private heat cells on small made-up rows."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from hexwatch.operators.private_heat import private_cells


def test_every_published_cell_has_enough_events(spark):
    # A busy place, a few near each other, and one far away.
    rows = [(f"a{i}", 43.7, -79.4) for i in range(6)] + [("a0", 43.7, -79.4)] * 3
    rows += [(f"b{i}", 43.75 + 0.0035 * i, -79.3) for i in range(5)] + [("c", 43.6, -79.6)] * 9
    got = private_cells(spark.createDataFrame(rows, "event_id string, lat double, lon double")).collect()
    assert all(r.events >= 5 and r.cell.startswith(f"{r.resolution}:") and len(r.geometry.coordinates[0]) == 7 for r in got)
    by_level = Counter()
    for r in got:
        by_level[r.resolution] += r.incidents
    assert by_level[9] == 9 and sum(by_level.values()) <= len(rows)
    assert len({r.cell for r in got}) == len(got)
