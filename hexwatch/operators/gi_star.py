"""Statistically hot cells: the Getis-Ord Gi* statistic and its trend over a panel's latest weeks.

For each week a cell's neighbourhood sum (itself and the panel cells next to
it) is compared with what the mean and spread of all cells lead to expect. A
missing cell-week counts as zero, and cells without a recent incident take part.

A cell is one row with a column a week, so neighbours are added by one shuffle
of seven rows a cell, whatever the number of incidents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexwatch.functions import grid as G
from hexwatch.functions import timefn
from hexwatch.operators.coverage import expand_disk
from hexwatch.operators.heat import latest_week
from hexwatch.session import cut_lineage

#: Gi* from which a cell counts as hot: a two-sided chance of one in twenty.
HOT = 1.96


def weekly_counts(panel: DataFrame, anchor: int, weeks: int, tz: str) -> tuple[DataFrame, list[str]]:
    """``cell`` and a column of counts for each of the ``weeks`` weeks up to ``anchor``, oldest first."""
    age = F.datediff(timefn.local_date(timefn.instant_literal(anchor), tz), timefn.local_date(F.col("week_start"), tz))
    names = [f"w{i}" for i in range(weeks)]
    sums = [F.coalesce(F.sum(F.when(age == 7 * (weeks - 1 - i), F.col("count"))), F.lit(0)).cast("long").alias(c) for i, c in enumerate(names)]
    return panel.groupBy("cell").agg(*sums), names


def mann_kendall(values: Column) -> Column:
    """Over all pairs of an array's numbers: how many later ones are higher, less those that are lower."""
    later = F.transform(values, lambda x, i: F.transform(F.slice(values, i + 2, F.size(values)), lambda y: F.signum(y - x)))
    return F.aggregate(F.flatten(later), F.lit(0.0), lambda total, sign: total + sign).cast("int")


def gi_star(panel: DataFrame, weeks: int = 16, k: int = 1, grid: G.HexGrid = G.DEFAULT_GRID, tz: str = timefn.DEFAULT_TZ) -> DataFrame:
    """``cell, gi_star, hot_weeks, trend`` for every cell of a panel ``cell, week_start, count``.

    ``gi_star`` is that of the latest week, ``hot_weeks`` the number of weeks with
    at least ``HOT``, and ``trend`` the Mann-Kendall sum of the neighbourhood's
    counts. Neighbours are panel cells within ``k`` steps.
    """
    anchor = latest_week(panel)
    if anchor is None:
        return panel.sparkSession.createDataFrame([], "cell string, gi_star double, hot_weeks int, trend int")
    cells, names = weekly_counts(panel, anchor, weeks, tz)
    at = G.parse_cell("cell", grid)
    cells = cut_lineage(cells.select("cell", at["q"].alias("q"), at["r"].alias("r"), *names))

    total = cells.agg(F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in names), *(F.sum(F.col(c).cast("decimal(38,0)") * F.col(c)).alias(c + "_sq") for c in names)).first()
    n = total["n"]
    near = expand_disk(cells.drop("cell"), k).groupBy("q", "r").agg(F.count(F.lit(1)).alias("m"), *(F.sum(c).alias(c) for c in names))
    near = cells.select("cell", "q", "r").join(near, ["q", "r"])

    def statistic(c: str) -> Column:
        """Whole-number sums tell exactly whether all cells are alike."""
        spread = n * int(total[c + "_sq"]) - total[c] ** 2
        if n < 2 or spread == 0:
            return F.lit(0.0)
        m = F.col("m").cast("double")
        divisor = F.lit(math.sqrt(spread) / n) * F.sqrt(m * (n - m) / (n - 1))
        return F.when(F.col("m") == n, 0.0).otherwise((F.col(c) - m * F.lit(total[c] / n)) / divisor)

    hot = sum(((statistic(c) >= HOT).cast("int") for c in names), F.lit(0))
    return near.select("cell", statistic(names[-1]).alias("gi_star"), hot.alias("hot_weeks"), mann_kendall(F.array(*names)).alias("trend"))
