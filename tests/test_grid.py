"""Hexagon grid: containment, disks, rings and id parsing."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from hexwatch.functions import grid as G


def _planar(lat, lon, g=G.DEFAULT_GRID):
    x = G.EARTH_RADIUS_M * math.radians(lon - g.lon0) * g.cos_lat0
    y = G.EARTH_RADIUS_M * (math.sin(math.radians(lat)) - g.sin_lat0) / g.cos_lat0
    return x, y


def _centre(q, r, g=G.DEFAULT_GRID):
    s = g.edge_m
    return s * math.sqrt(3) * (q + r / 2), 1.5 * s * r


def test_each_point_lies_in_the_nearest_hexagon(spark):
    rnd = random.Random(7)
    pts = [(43.58 + 0.28 * rnd.random(), -79.64 + 0.51 * rnd.random()) for _ in range(2000)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    a = G.axial(F.col("lat"), F.col("lon"))
    rows = df.select("lat", "lon", a["q"].alias("q"), a["r"].alias("r")).collect()
    neighbours = [(1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)]
    for row in rows:
        x, y = _planar(row.lat, row.lon)
        cx, cy = _centre(row.q, row.r)
        own = math.hypot(x - cx, y - cy)
        assert own <= G.DEFAULT_GRID.edge_m + 1e-6
        for dq, dr in neighbours:
            nx, ny = _centre(row.q + dq, row.r + dr)
            assert own <= math.hypot(x - nx, y - ny) + 1e-6


def test_ring_is_closed_and_surrounds_the_centre(spark):
    df = spark.createDataFrame([("9:0:0",), ("9:-3:12",)], "cell string")
    rows = df.select("cell", G.cell_ring(F.col("cell")).alias("ring")).collect()
    for row in rows:
        ring = row.ring
        assert len(ring) == 7
        assert ring[0] == ring[-1]
        lons = [p[0] for p in ring]
        lats = [p[1] for p in ring]
        back = df.sparkSession.createDataFrame(
            [(sum(lats[:6]) / 6, sum(lons[:6]) / 6)], "lat double, lon double"
        ).select(G.cell_of(F.col("lat"), F.col("lon")).alias("cell")).first().cell
        assert back == row.cell


def test_foreign_and_padded_ids_are_not_grid_cells(spark):
    df = spark.createDataFrame(
        [("9:1:2",), (" 9:1:2",), ("8928308280fffff",), ("9:1",), (None,), ("9:-1:-2",)], "cell string"
    )
    got = [r.ok for r in df.select(G.is_grid_cell(F.col("cell")).alias("ok")).collect()]
    assert got == [True, False, False, False, False, True]
    assert df.select(G.cell_polygon(F.col("cell")).alias("p")).filter("p is null").count() == 4


def test_disk_has_one_plus_3k_k_plus_1_distinct_cells(spark):
    from hexwatch.operators.coverage import expand_disk

    base = spark.createDataFrame([(0, 0), (100, -50)], "q long, r long")
    for k in range(4):
        out = expand_disk(base, k).collect()
        assert len(out) == 2 * G.disk_size(k) == 2 * (1 + 3 * k * (k + 1))
        assert len({(r.q, r.r) for r in out}) == len(out)
