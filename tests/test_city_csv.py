"""Map layers of CSV exports whose columns stand in any order."""

from __future__ import annotations

import csv
import json
import random
from datetime import date, timedelta

import pytest

from hexwatch.plans import setup as S
from hexwatch.plans.city import csv_map
from hexwatch.sources.tables import latest_version

NAMES = {"latitude": "Y", "longitude": "X", "date": "Day", "time": "Clock time"}


def write(path, columns, rows):
    with open(path, "w", newline="") as f:
        out = csv.writer(f)
        out.writerow(columns)
        out.writerows([row.get(c, "") for c in columns] for row in rows)
    return str(path)


def made_up():
    """Made up for the test: a place with more and more incidents, texts with all that CSV must quote, odd values."""
    rng = random.Random(1)
    rows = []
    for i in range(400):
        day = date(2024, 6, 30) - timedelta(days=min(rng.randrange(150), rng.randrange(150)))
        rows.append({"Y": 43.7 + 0.004 * rng.randrange(3), "X": -79.4, "Day": day, "Clock time": "13:05", "Notes": 'a "b", c\nd,e\r\n"', "More": i})
    rows += [{"Y": "NaN", "X": -79.4, "Day": "2024-06-01", "Clock time": "12:00"}, {"Y": 43.7, "X": "", "Day": "2024-06-01", "Clock time": "12:00"}]
    return rows + [{"Y": 43.7, "X": -79.4, "Day": "June", "Clock time": "12:00"}, {"Y": 43.7, "X": -79.4, "Day": "2024-06-01", "Clock time": "noon"}]


def test_columns_by_name(spark, tmp_path):
    rows = made_up()
    plain = write(tmp_path / "plain.csv", ["Y", "X", "Day", "Clock time"], rows)
    mixed = write(tmp_path / "mixed.csv", ["Notes", "Clock time", "More", "X", "Day", "Y", "Empty"], rows)
    found = [sorted(map(tuple, csv_map(spark, p, **NAMES).collect()), key=str) for p in (plain, mixed)]
    assert found[0] == found[1]
    layers = {layer: [r for r in found[0] if r[0] == layer] for layer in ("heat", "emerging", "attention")}
    assert len(layers["heat"]) == 3 and layers["emerging"] and len(layers["attention"]) >= 7
    lines = spark.read.text(latest_version(spark, S.out_path(spark, "city_heat", mixed))).orderBy("value").collect()
    assert sum(line.value.lstrip(",").startswith('{"type":"Feature"') and bool(json.loads(line.value.lstrip(","))) for line in lines) == 3


def test_missing_column_is_an_error(spark, tmp_path):
    path = write(tmp_path / "short.csv", ["Y", "X", "Day"], made_up())
    with pytest.raises(ValueError, match="Clock time"):
        csv_map(spark, path, **NAMES)
