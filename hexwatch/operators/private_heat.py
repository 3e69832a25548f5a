"""Heat cells that reveal no small count: sparse cells merge into larger hexagons."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexwatch.functions import grid as G
from hexwatch.session import cut_lineage


def private_cells(incidents: DataFrame, grid: G.HexGrid = G.DEFAULT_GRID, least: int = 5, steps: int = 3) -> DataFrame:
    """``cell, resolution, incidents, events, geometry`` of cells with at least ``least`` distinct events.

    ``incidents`` has ``event_id, lat, lon``. Those of cells with fewer events go on
    to the next of ``steps`` coarser grids, each with hexagons of seven times the
    area. Copies of a row add to ``incidents`` but not to ``events``; what never
    reaches ``least`` is left out.
    """
    left = cut_lineage(incidents.groupBy("event_id", "lat", "lon").agg(F.count(F.lit(1)).alias("n")))
    levels = []
    for step in range(steps + 1):
        coarse = replace(grid, edge_m=grid.edge_m * 7 ** (step / 2), resolution=grid.resolution - step)
        placed = cut_lineage(left.withColumn("cell", G.cell_of(F.col("lat"), F.col("lon"), coarse)))
        cells = placed.groupBy("cell").agg(F.sum("n").alias("incidents"), F.count_distinct("event_id").alias("events")).where(F.col("events") >= least)
        cells = cut_lineage(cells)
        levels.append(cells.select("cell", F.lit(coarse.resolution).alias("resolution"), "incidents", "events", G.cell_polygon("cell", coarse).alias("geometry")))
        left = placed.join(cells.select("cell"), "cell", "left_anti").drop("cell")
    return reduce(DataFrame.unionByName, levels)
