"""Regional hexagon grid as Spark Column expressions.

The grid is an equal-area projection around a fixed origin, tiled with
pointy-top hexagons of a given edge.  Every operation (point to cell, cell to
boundary, neighbourhood disk) is plain column arithmetic, so it runs inside
whole-stage codegen and needs no Python per row.

Cell ids are the text ``'<res>:<q>:<r>'`` of the hexagon's axial coordinates.
The origin is a parameter and never derived from data, so ids are stable
between runs and across datasets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371000.0
SQRT3 = math.sqrt(3.0)


@dataclass(frozen=True)
class HexGrid:
    """Grid parameters: projection origin in degrees, edge length in metres, resolution tag."""

    lat0: float = 43.7
    lon0: float = -79.4
    edge_m: float = 201.0
    resolution: int = 9

    @property
    def cos_lat0(self) -> float:
        return math.cos(math.radians(self.lat0))

    @property
    def sin_lat0(self) -> float:
        return math.sin(math.radians(self.lat0))

    @property
    def id_pattern(self) -> str:
        return rf"\A{self.resolution}:(-?[0-9]+):(-?[0-9]+)\z"


DEFAULT_GRID = HexGrid()


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project(lat, lon, grid: HexGrid = DEFAULT_GRID) -> tuple[Column, Column]:
    """Equal-area planar coordinates (x, y) in metres of degrees (lat, lon)."""
    lat, lon = _c(lat), _c(lon)
    x = F.lit(EARTH_RADIUS_M) * F.radians(lon - F.lit(grid.lon0)) * F.lit(grid.cos_lat0)
    y = F.lit(EARTH_RADIUS_M) * (F.sin(F.radians(lat)) - F.lit(grid.sin_lat0)) / F.lit(grid.cos_lat0)
    return x, y


def _half_up(x: Column) -> Column:
    """Nearest whole number as a double; beyond 2**52 every double is whole."""
    return F.when(F.abs(x) < F.lit(float(1 << 52)), F.floor(x + 0.5).cast("double")).otherwise(x)


def _axial_numbers(lat, lon, grid: HexGrid) -> Column:
    """Struct ``(q double, r double)`` of the hexagon containing each point, of any size.

    Fractional axial coordinates are rounded in cube space: each of q, r and
    w = -q - r is rounded half up, and the one with the largest rounding error
    (ties: q, then r, then w) is rebuilt from the other two.
    """
    x, y = project(lat, lon, grid)
    s = F.lit(grid.edge_m)
    qf = (F.lit(SQRT3) * x - y) / (F.lit(3.0) * s)
    rf = F.lit(2.0) * y / (F.lit(3.0) * s)
    wf = -qf - rf
    rq, rr, rw = _half_up(qf), _half_up(rf), _half_up(wf)
    dq, dr, dw = F.abs(rq - qf), F.abs(rr - rf), F.abs(rw - wf)
    replace_q = (dq >= dr) & (dq >= dw)
    replace_r = ~replace_q & (dr >= dw)
    q = F.when(replace_q, -rr - rw).otherwise(rq)
    r = F.when(replace_r, -rq - rw).otherwise(rr)
    return F.struct(q.alias("q"), r.alias("r"))


def axial(lat, lon, grid: HexGrid = DEFAULT_GRID) -> Column:
    """Struct ``(q long, r long)`` of the hexagon containing each point; null where a long can't hold it."""
    a = _axial_numbers(lat, lon, grid)
    return F.struct(a["q"].try_cast("long").alias("q"), a["r"].try_cast("long").alias("r"))


def cell_id(q, r, grid: HexGrid = DEFAULT_GRID) -> Column:
    """Text id ``'<res>:<q>:<r>'`` of axial coordinates."""
    return F.concat(F.lit(f"{grid.resolution}:"), _c(q).cast("string"), F.lit(":"), _c(r).cast("string"))


def cell_of(lat, lon, grid: HexGrid = DEFAULT_GRID) -> Column:
    """Cell id of the hexagon containing each point."""
    a = _axial_numbers(lat, lon, grid)
    text = lambda x: F.coalesce(x.try_cast("long").cast("string"), x.try_cast("decimal(38,0)").cast("string"))
    return F.concat(F.lit(f"{grid.resolution}:"), text(a["q"]), F.lit(":"), text(a["r"]))


def is_grid_cell(cell, grid: HexGrid = DEFAULT_GRID) -> Column:
    """True when the text is an id of this grid (no padding, integers only)."""
    return F.coalesce(_c(cell).rlike(grid.id_pattern), F.lit(False))


def parse_cell(cell, grid: HexGrid = DEFAULT_GRID) -> Column:
    """Struct ``(q long, r long)`` of a grid id, or null for any other text."""
    c = _c(cell)
    q = F.regexp_extract(c, grid.id_pattern, 1)
    r = F.regexp_extract(c, grid.id_pattern, 2)
    return F.when(
        is_grid_cell(c, grid),
        F.struct(q.try_cast("long").alias("q"), r.try_cast("long").alias("r")),
    )


def unproject(x: Column, y: Column, grid: HexGrid = DEFAULT_GRID) -> tuple[Column, Column]:
    """Degrees (lon, lat) of planar coordinates in metres."""
    lon = F.lit(grid.lon0) + F.degrees(x / (F.lit(EARTH_RADIUS_M) * F.lit(grid.cos_lat0)))
    lat = F.degrees(F.asin(F.lit(grid.sin_lat0) + y * F.lit(grid.cos_lat0) / F.lit(EARTH_RADIUS_M)))
    return lon, lat


def ring(q, r, grid: HexGrid = DEFAULT_GRID) -> Column:
    """Closed boundary ``array<array<double>>`` of 7 ``[lon, lat]`` corners.

    Corner i sits at angle 30 + 60 (i mod 6) degrees from the centre, so the
    seventh corner repeats the first exactly.
    """
    q, r = _c(q).cast("double"), _c(r).cast("double")
    s = grid.edge_m
    cx = F.lit(s * SQRT3) * (q + r / 2.0)
    cy = F.lit(1.5 * s) * r

    def corner(i: Column) -> Column:
        angle = F.radians(F.lit(30.0) + F.lit(60.0) * F.pmod(i, F.lit(6)).cast("double"))
        lon, lat = unproject(cx + F.lit(s) * F.cos(angle), cy + F.lit(s) * F.sin(angle), grid)
        return F.array(lon, lat)

    return F.transform(F.sequence(F.lit(0), F.lit(6)), corner)


def polygon(q, r, grid: HexGrid = DEFAULT_GRID) -> Column:
    """GeoJSON-shaped Polygon struct ``(type, coordinates)`` of a cell."""
    return F.struct(F.lit("Polygon").alias("type"), F.array(ring(q, r, grid)).alias("coordinates"))


def cell_polygon(cell, grid: HexGrid = DEFAULT_GRID) -> Column:
    """Polygon of a cell id; null when the id is not of this grid."""
    qr = parse_cell(cell, grid)
    return F.when(qr.isNotNull(), polygon(qr["q"], qr["r"], grid))


def cell_ring(cell, grid: HexGrid = DEFAULT_GRID) -> Column:
    """Boundary ring of a cell id; null when the id is not of this grid."""
    qr = parse_cell(cell, grid)
    return F.when(qr.isNotNull(), ring(qr["q"], qr["r"], grid))


def disk_size(k: int) -> int:
    """Number of cells within k steps of a cell, itself included."""
    return 1 + 3 * k * (k + 1)


def disk_offsets(k: int) -> Column:
    """Literal array of axial offsets ``(dq, dr)`` with max(|dq|, |dr|, |dq + dr|) <= k."""
    if k < 0:
        raise ValueError("k must be >= 0")
    offsets = [
        (a, b)
        for a in range(-k, k + 1)
        for b in range(-k, k + 1)
        if max(abs(a), abs(b), abs(a + b)) <= k
    ]
    return F.array(*[F.struct(F.lit(a).alias("dq"), F.lit(b).alias("dr")) for a, b in offsets])
