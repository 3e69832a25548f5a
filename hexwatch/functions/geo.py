"""Great-circle distance and Cartesian embedding as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hexwatch.functions.grid import EARTH_RADIUS_M


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lon1, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between points given in degrees."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    h = F.pow(F.sin(dphi / 2.0), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2.0), 2)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0))))


def cartesian(lat, lon, radius_m: float = EARTH_RADIUS_M) -> tuple[Column, Column, Column]:
    """Earth-centred Cartesian coordinates in metres.

    A chord is never longer than its arc, so two points within d metres along
    the sphere differ by at most d on every axis; bucketing each axis by d
    puts every close pair in neighbouring buckets, with no special case at the
    poles or the antimeridian.
    """
    phi, lmb = F.radians(_c(lat)), F.radians(_c(lon))
    r = F.lit(radius_m)
    return r * F.cos(phi) * F.cos(lmb), r * F.cos(phi) * F.sin(lmb), r * F.sin(phi)


def is_finite(c) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    c = _c(c)
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(float("inf"))) & (c != F.lit(float("-inf")))
