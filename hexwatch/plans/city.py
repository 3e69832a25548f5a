"""Map layers for any city from the CSV export that it publishes, given the names of its columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexwatch.operators.feed import placed_incidents
from hexwatch.operators.heat import with_geometry
from hexwatch.plans import setup as S
from hexwatch.plans.panel import publish_layer
from hexwatch.plans.segments import map_layers
from hexwatch.sources.incidents import read_csv_columns

#: Each layer's value under the name that its features carry.
VALUE_NAMES = {"heat": "count_90d", "emerging": "z", "attention": "coverage"}


def csv_incidents(spark: SparkSession, path: str, latitude: str, longitude: str, date: str, time: str, tz: str = S.TZ) -> DataFrame:
    """Incidents ``lat, lon, dt`` of a CSV export with clock times as text.

    Rows without finite coordinates, a date or a time that occurs once on that
    day are dropped.
    """
    S.start(spark)
    rows = read_csv_columns(spark, path, {"latitude": latitude, "longitude": longitude, "occurrence_date": date, "occurrence_time": time})
    typed = rows.select(
        F.lit(None).cast("string").alias("incident_ref"), F.col("latitude").try_cast("double").alias("latitude"), F.col("longitude").try_cast("double").alias("longitude"),
        F.col("occurrence_date").try_cast("date").alias("occurrence_date"), "occurrence_time", F.lit(None).cast("string").alias("offense"),
    )
    return placed_incidents(typed, tz).select("lat", "lon", "dt")


def csv_map(spark: SparkSession, path: str, latitude: str, longitude: str, date: str, time: str, tz: str = S.TZ) -> DataFrame:
    """The heat, emerging and attention layers of a CSV export, as ``layer, cell, value, label``.

    ``path`` is a file or a folder of files; ``latitude``, ``longitude``, ``date``
    and ``time`` name columns of their headers. Each layer is written as GeoJSON
    under the job outputs of ``path``.
    """
    incidents = csv_incidents(spark, path, latitude, longitude, date, time, tz).withColumn("segment", F.lit("all")).cache()
    layers = map_layers(incidents).drop("segment").cache()
    for layer, value in VALUE_NAMES.items():
        rows = with_geometry(layers.where(F.col("layer") == layer).withColumnsRenamed({"cell": "h3", "value": value}), S.GRID, cell="h3")
        publish_layer(spark, rows, f"city_{layer}", ["h3", value, *(["label"] if layer == "emerging" else [])], [F.col("h3")], folder=path)
    incidents.unpersist()
    return layers.select("layer", "cell", "value", "label")
