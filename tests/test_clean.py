"""Cleaning of raw exports: coordinates, date layouts, hours, categories and drop counts."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import Observation

from hexwatch.operators import clean as C
from hexwatch.sources.incidents import INCIDENT_EXPORT_SCHEMA

TZ = "America/Toronto"


def _raw(spark, rows):
    # Made-up export rows: (id, occ_date, hour, category, lat, lon).
    full = [(i, datetime(2024, 6, 1), d, h, c, "X", "House", "D1", "1", la, lo) for i, d, h, c, la, lo in rows]
    cols = ["EVENT_UNIQUE_ID", "REPORT_DATE", "OCC_DATE", "OCC_HOUR", "MCI_CATEGORY", "OFFENCE", "PREMISES_TYPE",
            "DIVISION", "HOOD_ID", "LAT_WGS84", "LONG_WGS84"]
    return spark.createDataFrame(full, INCIDENT_EXPORT_SCHEMA).select(*cols)


def test_clean_rows(spark):
    raw = _raw(spark, [
        ("a", "2024-06-10", 5.0, "Assault", " 43.7 ", "-79.4"),
        ("b", "2024/06/10", None, "ASSAULT", "43.7", "-79.4"),
        ("c", "6/10/2024 12:00:00 AM", 30.0, None, "43.7", "-79.4"),
        ("d", "2024-06-10T23:30:00-04:00", 1.0, "Robbery", "43.7", "-79.4"),
        ("e", "2024-06-10 00:00:00", float("nan"), "Robbery", "0", "0"),
        ("f", "unknown", 1.0, "Robbery", "43.7", "-79.4"),
        ("g", "2024-13-45", 1.0, "Robbery", "43.7", "-79.4"),
        ("h", "2024-06-10", 1.0, "Robbery", "N/A", "-79.4"),
        ("i", "2024-06-10", 1.0, "Robbery", "NaN", "-79.4"),
        ("j", "2024-06-10", 1.0, "Robbery", "", "-79.4"),
        ("k", None, 1.0, "Robbery", "43.7", "-79.4"),
        ("a", "2024-06-10", 5.0, "Assault", " 43.7 ", "-79.4"),
    ])
    obs = Observation("clean")
    out = C.clean_incidents(raw, TZ, observation=obs)
    rows = {(r.event_id, r.dt) for r in out.collect()}
    assert out.count() == 6
    assert rows == {
        ("a", datetime(2024, 6, 10, 9, 0)),
        ("b", datetime(2024, 6, 10, 4, 0)),
        ("c", datetime(2024, 6, 11, 3, 0)),
        ("d", datetime(2024, 6, 10, 5, 0)),
        ("e", datetime(2024, 6, 10, 4, 0)),
    }
    assert obs.get == {"input_rows": 12, "dropped_coordinates": 3, "dropped_date": 3}


def test_category_filter_is_a_case_insensitive_search(spark):
    raw = _raw(spark, [
        (str(i), "2024-06-10", 1.0, c, "43.7", "-79.4")
        for i, c in enumerate(["Theft Over", "THEFT OVER", "Théft Over", None, "Auto Theft", "Assault"])
    ])
    kept = sorted(r.category for r in C.clean_incidents(raw, TZ, pattern="theft").collect())
    assert kept == ["Auto Theft", "THEFT OVER", "Theft Over"]
    assert C.clean_incidents(raw, TZ, pattern="").count() == 6


def test_roles_follow_pool_order_and_explicit_names():
    cols = ["Y", "LAT_WGS84", "long_wgs84", "OCC_DATE", "OFFENCE", "MCI_CATEGORY"]
    chosen = C.resolve_columns(cols)
    assert chosen["latitude"] == "LAT_WGS84"
    assert chosen["category"] == "MCI_CATEGORY"
    assert chosen["time"] is None
    assert C.resolve_columns(cols, category="offence")["category"] == "OFFENCE"
    with pytest.raises(ValueError):
        C.resolve_columns(["lat", "lon"])
