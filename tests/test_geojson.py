"""GeoJSON layers: the part files concatenate to one valid, ordered FeatureCollection."""

from __future__ import annotations

import glob
import json
import os
import tempfile

from pyspark.sql import functions as F

from hexwatch.functions import grid as G
from hexwatch.sources.tables import read_geojson, write_feature_collection, write_geojson


def _concat(folder: str) -> str:
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    return "".join(open(p).read() for p in parts)


def _layer(spark, n=500):
    rows = [(f"9:{i % 40}:{i // 40}", (i * 7919) % 101) for i in range(n)]
    df = spark.createDataFrame(rows, "cell string, coverage long").repartition(7)
    return df.withColumn("geometry", G.cell_polygon(F.col("cell")))


def test_layer_round_trip_in_order(spark):
    layer = _layer(spark)
    out = tempfile.mkdtemp(prefix="geojson-")
    version = write_geojson(layer, out, ["cell", "coverage"], order_by=[-F.col("coverage"), F.col("cell")])
    doc = json.loads(_concat(version[5:] if version.startswith("file:") else version))
    feats = doc["features"]
    assert doc["type"] == "FeatureCollection" and len(feats) == 500
    keys = [(-f["properties"]["coverage"], f["properties"]["cell"]) for f in feats]
    assert keys == sorted(keys)
    assert all(f["geometry"]["type"] == "Polygon" and len(f["geometry"]["coordinates"][0]) == 7 for f in feats)
    back = read_geojson(spark, version)
    assert back.count() == 500
    assert back.filter(F.col("properties")["cell"] == "9:3:2").select("geometry").first()[0].coordinates[0][0] == feats[
        [f["properties"]["cell"] for f in feats].index("9:3:2")
    ]["geometry"]["coordinates"][0][0]


def test_grouped_collections_and_empty_groups(spark):
    rows = [("a", i, json.dumps({"type": "Feature", "properties": {"i": i}, "geometry": None})) for i in range(50)]
    rows += [("b", 1, json.dumps({"type": "Feature", "properties": {"i": 1}, "geometry": None}))]
    df = spark.createDataFrame(rows, "g string, i long, feature string").repartition(5)
    out = tempfile.mkdtemp(prefix="geojson-")
    version = write_feature_collection(df, out, [F.col("i")], group_by=["g"])
    root = version[5:] if version.startswith("file:") else version
    a = json.loads(_concat(os.path.join(root, "g=a")))
    b = json.loads(_concat(os.path.join(root, "g=b")))
    assert [f["properties"]["i"] for f in a["features"]] == list(range(50))
    assert len(b["features"]) == 1
