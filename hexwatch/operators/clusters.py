"""Where and since when incidents cluster: a space-time scan over a panel's latest weeks.

A window is a disk of cells during the last few weeks. Its incidents are
compared with what its place's and its weeks' own totals lead to expect, by the
likelihood ratio of the space-time permutation scan. Chance is measured by
dealing the incidents' weeks out anew and taking the highest score anywhere.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexwatch.functions import grid as G
from hexwatch.functions import timefn
from hexwatch.operators.gi_star import weekly_counts
from hexwatch.operators.heat import latest_week
from hexwatch.operators.knox import with_shuffled_position
from hexwatch.session import cut_lineage

#: Incidents of a cell that one row stands for before they are dealt out, at most.
SLICE = 4096
#: Groups of cells whose incidents are numbered apart.
GROUPS = 1024


def _disk_sums(cells: DataFrame, values: list[str], steps: int, by: list[str]) -> DataFrame:
    """``by..., q, r`` and each value's sum over the disks of 0 to ``steps`` steps, as ``<value>_<k>``."""
    off = F.explode(G.disk_offsets(steps)).alias("off")
    away = F.greatest(F.abs("off.dq"), F.abs("off.dr"), F.abs(F.col("off.dq") + F.col("off.dr")))
    spread = cells.select(*by, "q", "r", *values, off).select(
        *by, (F.col("q") + F.col("off.dq")).alias("q"), (F.col("r") + F.col("off.dr")).alias("r"), away.alias("away"), *values)
    sums = [F.sum(F.when(F.col("away") <= k, F.col(v)).otherwise(0)).alias(f"{v}_{k}") for v in values for k in range(steps + 1)]
    return spread.groupBy(*by, "q", "r").agg(*sums)


def _positions(cells: DataFrame) -> DataFrame:
    """``q, r, p``: every incident of cells ``q, r, total`` with a number of its own, from 0 on without gaps."""
    grouped = cut_lineage(cells.where("total > 0").select("q", "r", "total", F.pmod(F.hash("q", "r"), F.lit(GROUPS)).alias("part")))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = grouped.groupBy("part").agg(F.sum("total").alias("size"))
    parts = parts.select("part", F.coalesce(F.sum("size").over(before.orderBy("part")), F.lit(0)).alias("start"))
    inside = F.coalesce(F.sum("total").over(before.partitionBy("part").orderBy("q", "r")), F.lit(0))
    numbered = grouped.withColumn("inside", inside).join(F.broadcast(parts), "part").withColumn("first", F.col("start") + F.col("inside"))
    end = F.col("first") + F.col("total") - 1
    slices = numbered.select("q", "r", end.alias("end"), F.explode(F.sequence("first", end, F.lit(SLICE).cast("long"))).alias("p"))
    slices = slices.repartition(cells.sparkSession.sparkContext.defaultParallelism * 4, "p")
    return slices.select("q", "r", F.explode(F.sequence("p", F.least("end", F.col("p") + SLICE - 1))).alias("p"))


def space_time_clusters(panel: DataFrame, weeks: int = 16, recent: int = 4, steps: int = 2, replicates: int = 500, seed: int = 42,
                        grid: G.HexGrid = G.DEFAULT_GRID, tz: str = timefn.DEFAULT_TZ) -> DataFrame:
    """``cell, steps, weeks, observed, expected, score, p_value`` of each panel cell's strongest window.

    Windows reach 0 to ``steps`` steps around the cell and 1 to ``recent`` weeks
    back from the panel's latest; a cell where none holds more than expected is
    left out. Of equal scores the smaller disk counts, then the shorter time.
    """
    spark = panel.sparkSession
    anchor = latest_week(panel)
    if anchor is None:
        return spark.createDataFrame([], "cell string, steps int, weeks int, observed bigint, expected double, score double, p_value double")
    counts, names = weekly_counts(panel, anchor, weeks, tz)
    at = G.parse_cell("cell", grid)
    # c1 holds the latest week, c2 the latest two, and so on.
    lately = [f"c{w}" for w in range(1, recent + 1)]
    sums = {"total": names} | {c: names[weeks - w:] for w, c in enumerate(lately, 1)}
    cells = cut_lineage(counts.select("cell", at["q"].alias("q"), at["r"].alias("r"), *(reduce(Column.__add__, map(F.col, ns)).alias(c) for c, ns in sums.items())))
    sizes = cells.agg(*(F.sum(c).alias(c) for c in sums)).first()
    n = sizes["total"]

    def windows() -> Column:
        """All windows with more incidents than expected, as (score, order among equals, details)."""
        found = []
        for k in range(steps + 1):
            for w, c in enumerate(lately, 1):
                observed = F.col(f"{c}_{k}")
                expected = F.col(f"total_{k}") * F.lit(float(sizes[c])) / F.lit(float(n))
                rest = n - observed
                score = observed * F.ln(observed / expected) + F.when(rest > 0, rest * F.ln(rest / (n - expected))).otherwise(0.0)
                window = F.struct(score.alias("score"), F.lit(-k).alias("k"), F.lit(-w).alias("w"), observed.alias("observed"), expected.alias("expected"))
                found.append(F.when(observed > expected, window))
        return F.greatest(*found)

    places = cut_lineage(_disk_sums(cells, ["total", *lately], steps, []).join(cells.select("cell", "q", "r"), ["q", "r"]))
    best = places.select("cell", windows().alias("best")).where("best IS NOT NULL")

    # An incident's new place in the order of weeks, latest first, tells its new week.
    dealt = _positions(cells).select("q", "r", "p", F.lit(n).cast("long").alias("n"), F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate"))
    dealt = with_shuffled_position(dealt, "p", "n", [F.lit(seed), F.col("replicate")], "to").where(F.col("to") < sizes[lately[-1]])
    dealt = dealt.groupBy("replicate", "q", "r").agg(*(F.count_if(F.col("to") < sizes[c]).alias(c) for c in lately))
    totals = places.select("q", "r", *(f"total_{k}" for k in range(steps + 1)))
    chance = _disk_sums(dealt, lately, steps, ["replicate"]).join(totals, ["q", "r"]).groupBy("replicate").agg(F.max(windows()["score"]).alias("top"))
    tops = F.lit([r["top"] for r in chance.where("top IS NOT NULL").collect()]).cast("array<double>")

    reached = F.size(F.filter(tops, lambda top: top >= F.col("best.score")))
    return best.select("cell", (-F.col("best.k")).alias("steps"), (-F.col("best.w")).alias("weeks"), F.col("best.observed").cast("long").alias("observed"),
                       "best.expected", "best.score", ((reached + 1) / F.lit(replicates + 1)).alias("p_value"))
