"""Cell-week panel: assign cells and weeks, count, and validate stored panels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexwatch.functions import grid as G
from hexwatch.functions import timefn


def assign_cell(df: DataFrame, grid: G.HexGrid = G.DEFAULT_GRID, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add ``cell``, the id of the hexagon containing each point."""
    return df.withColumn("cell", G.cell_of(F.col(lat), F.col(lon), grid))


def assign_week(df: DataFrame, tz: str = timefn.DEFAULT_TZ, week_start_day: str = "monday", dt: str = "dt") -> DataFrame:
    """Add ``week_start``: the instant of local midnight starting the event's week."""
    return df.withColumn("week_start", timefn.week_start(F.col(dt), tz, week_start_day))


def count_cell_weeks(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Incidents per (by..., cell, week_start); copies count separately.

    A hash aggregate with map-side partial counts, so a hot cell costs one
    partial row per task before the shuffle.
    """
    keys = [*(by or []), "cell", "week_start"]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def cell_week(clean: DataFrame, grid: G.HexGrid = G.DEFAULT_GRID, tz: str = timefn.DEFAULT_TZ,
              week_start_day: str = "monday", by: list[str] | None = None) -> DataFrame:
    """Panel ``cell, week_start, count`` from clean incidents."""
    return count_cell_weeks(assign_week(assign_cell(clean, grid), tz, week_start_day), by)


def drop_incomplete(panel: DataFrame) -> DataFrame:
    """Drop rows with a null cell, week or count."""
    return panel.dropna(subset=["cell", "week_start", "count"])


def merge_cell_weeks(panel: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per (by..., cell, week_start) with split rows' counts added."""
    keys = [*(by or []), "cell", "week_start"]
    return panel.groupBy(*keys).agg(F.sum("count").cast("long").alias("count"))


def validate_panel(panel: DataFrame, grid: G.HexGrid = G.DEFAULT_GRID) -> DataFrame:
    """Merged panel with ``valid``: whether the cell text is an id of the grid."""
    return merge_cell_weeks(drop_incomplete(panel)).withColumn("valid", G.is_grid_cell(F.col("cell"), grid))


def panel_drop_counts(panel: DataFrame) -> DataFrame:
    """Rows dropped per cause (null cell, null week, null count), one row."""
    return panel.agg(
        F.count_if(F.col("cell").isNull()).alias("null_cell"),
        F.count_if(F.col("week_start").isNull()).alias("null_week"),
        F.count_if(F.col("count").isNull()).alias("null_count"),
        F.count(F.lit(1)).alias("rows"),
    )
