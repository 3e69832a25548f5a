"""Heat: recent incident concentration per cell from a cell-week panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexwatch.functions import grid as G
from hexwatch.functions.timefn import instant_literal, latest_micros, to_micros

DAY_S = 86400
DAY_US = DAY_S * 1000000


def latest_week(panel: DataFrame, col: str = "week_start") -> int | None:
    """Latest week start of a panel, as epoch microseconds (one scalar to the driver)."""
    return latest_micros(panel, col)


def since(panel: DataFrame, as_of, days: int, col: str = "week_start") -> DataFrame:
    """Keep rows with ``col >= as_of - days`` (elapsed days), with no upper bound.

    ``as_of`` (epoch microseconds or an aware datetime) becomes a literal, so
    the filter reaches the Parquet scan.
    """
    if as_of is None:
        return panel.limit(0)
    return panel.filter(F.col(col) >= instant_literal(as_of, -days * DAY_US))


def heat_counts(panel: DataFrame, by: list[str] | None = None, out: str = "count_90d") -> DataFrame:
    """Sum of counts per (by..., cell)."""
    keys = [*(by or []), "cell"]
    return panel.groupBy(*keys).agg(F.sum("count").cast("long").alias(out))


def filter_min(layer: DataFrame, col: str, minimum) -> DataFrame:
    """Keep rows with ``col >= minimum``; a non-positive minimum keeps everything."""
    if minimum is None or minimum <= 0:
        return layer
    return layer.filter(F.col(col) >= F.lit(minimum))


def with_geometry(layer: DataFrame, grid: G.HexGrid = G.DEFAULT_GRID, cell: str = "cell") -> DataFrame:
    """Attach each cell's Polygon; rows whose id is not of the grid are dropped."""
    return layer.filter(G.is_grid_cell(F.col(cell), grid)).withColumn("geometry", G.cell_polygon(F.col(cell), grid))


def heat_layer(
    panel: DataFrame,
    days: int = 90,
    min_count: int = 1,
    as_of=None,
    grid: G.HexGrid = G.DEFAULT_GRID,
    geometry: bool = True,
) -> DataFrame:
    """``cell, count_90d, geometry`` over the window ending at ``as_of``.

    ``as_of`` defaults to the panel's latest week start, so the window is
    anchored to the data rather than the wall clock.
    """
    if as_of is None:
        as_of = latest_week(panel)
    counts = filter_min(heat_counts(since(panel, as_of, days)), "count_90d", min_count)
    return with_geometry(counts, grid) if geometry else counts


def heat_windows(panel: DataFrame, windows=(30, 90, 365), as_of=None) -> DataFrame:
    """``days, cell, count`` for several windows in one pass.

    Each row is tagged with every window it falls in (a literal array), then
    one aggregate groups by window and cell.
    """
    if as_of is None:
        as_of = latest_week(panel)
    if as_of is None:
        return panel.select(F.lit(0).alias("days"), "cell", F.col("count").cast("long")).limit(0)
    widest = max(windows)
    tagged = since(panel, as_of, widest).withColumn(
        "days",
        F.explode(
            F.filter(
                F.array(*[F.lit(d) for d in windows]),
                lambda d: F.col("week_start") >= F.timestamp_micros(F.lit(to_micros(as_of)) - d * F.lit(DAY_US)),
            )
        ),
    )
    counts = tagged.groupBy("days", "cell").agg(F.sum("count").cast("long").alias("count"))
    return counts.filter(F.col("count") >= 1).select(F.col("days").cast("int"), "cell", "count")
