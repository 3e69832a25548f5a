"""Shared settings of the table jobs: zone, grid, windows and input tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from hexwatch.functions.grid import DEFAULT_GRID
from hexwatch.functions.timefn import DEFAULT_TZ
from hexwatch.operators.clean import clean_incidents
from hexwatch.session import ensure_utc, output_root
from hexwatch.sources.incidents import read_feed, read_incidents, read_layer_lines, read_segments, table_path
from hexwatch.sources.panel import read_cell_week

TZ = DEFAULT_TZ
GRID = DEFAULT_GRID
LOOKBACK_DAYS = 90
RECENT_DAYS = 14
DISTANCE_M = 250.0
TIME_DAYS = 14
PERMUTATIONS = 500
SEED = 42

INCIDENTS = "mci_incidents"
FEED = "incident_feed"
PANEL = "hex_week_panel"
LAYERS = "layer_features"
SEGMENTS = "segments"


def start(spark: SparkSession) -> None:
    """Per-job session settings: UTC session zone, adaptive execution."""
    ensure_utc(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def incidents_raw(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return read_incidents(spark, table_path(folder, INCIDENTS))


def incidents(spark: SparkSession, folder: str, floor: str = "day", pattern: str | None = None) -> DataFrame:
    """Clean incidents of the export in ``folder``."""
    return clean_incidents(incidents_raw(spark, folder), TZ, floor=floor, pattern=pattern)


def feed_raw(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return read_feed(spark, table_path(folder, FEED))


def legacy_panel(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return read_cell_week(spark, table_path(folder, PANEL))


def layer_lines(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return read_layer_lines(spark, table_path(folder, LAYERS))


def segments(spark: SparkSession, folder: str) -> DataFrame:
    start(spark)
    return read_segments(spark, table_path(folder, SEGMENTS))


def out_path(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """Stable output location of a job's table or layer.

    Outputs derived from an input folder live under a key of that folder, so
    stored state built from one dataset is never mixed with another's.
    """
    if folder is None:
        return f"{output_root(spark)}/{name}"
    key = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{key}/{name}"
