"""Next week's incidents per cell, from a model that learns how past incidents raise what follows.

A cell's expected count is a weighted sum of the counts in its own past weeks, in
those of the cells around it, and of the city's mean. The weights are learned
from earlier weeks by expectation maximisation for Poisson counts: each
incident is shared among the terms that could have caused it, and a term's
weight follows from its shares. Every step fits the learned weeks at least as
well as the one before, and the first one equals a plain yearly average.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexwatch.functions import grid as G
from hexwatch.functions import timefn
from hexwatch.operators.heat import latest_week
from hexwatch.session import cut_lineage

YEAR = 52
#: Spans of past weeks (first, last) whose counts have a weight of their own.
SPANS = [(1, 1), (2, 2), (3, 4), (5, 8), (9, 26), (27, YEAR)]
#: Share of the city's mean in the plain average.
CITY = 0.1
#: Least forecast, for cells of a city without incidents in a year.
LEAST = 1e-6


def _terms(panel: DataFrame, anchor: int, first: int, last: int, grid: G.HexGrid, tz: str) -> tuple[DataFrame, list[str]]:
    """One row per week and cell known before it, with the terms of its forecast.

    Weeks are numbered by their age against the panel's latest, ``first`` the
    newest. ``actual`` is the week's own count, ``c`` the yearly average and ``m``
    its mean over the week's cells.
    """
    days = F.datediff(timefn.local_date(timefn.instant_literal(anchor), tz), timefn.local_date(F.col("week_start"), tz))
    at = G.parse_cell("cell", grid)
    aged = cut_lineage(panel.select("cell", at["q"].alias("q"), at["r"].alias("r"), (days / 7).cast("int").alias("age"), "count"))
    known = aged.groupBy("cell", "q", "r").agg(F.max("age").alias("since"))

    # Counts of the cell itself, and those one and two steps away.
    off = F.explode(G.disk_offsets(2)).alias("off")
    away = F.greatest(F.abs("off.dq"), F.abs("off.dr"), F.abs(F.col("off.dq") + F.col("off.dr")))
    spread = aged.where(F.col("age") <= last + YEAR).select("q", "r", "age", "count", off)
    spread = spread.select((F.col("q") + F.col("off.dq")).alias("q"), (F.col("r") + F.col("off.dr")).alias("r"), "age", "count", away.alias("away"))
    rings = ["own", "next", "near"]
    counts = spread.groupBy("q", "r", "age").agg(*(F.sum(F.when(F.col("away") == i, F.col("count")).otherwise(0)).alias(c) for i, c in enumerate(rings)))

    weeks = known.select("cell", "q", "r", "since", F.explode(F.sequence(F.lit(first), F.lit(last + YEAR))).alias("age"))
    filled = weeks.join(counts, ["q", "r", "age"], "left").fillna(0, rings)
    past = Window.partitionBy("cell").orderBy(F.desc("age"))
    names = {f"{ring}_{a}_{b}": F.sum(ring).over(past.rowsBetween(-b, -a)) for ring in rings for a, b in SPANS}
    rows = filled.select("cell", "age", "since", F.col("own").alias("actual"), *(F.coalesce(x, F.lit(0)).alias(c) for c, x in names.items()))
    rows = rows.where((F.col("age") <= last) & (F.col("since") > F.col("age")))
    rows = rows.withColumn("c", sum((F.col(f"own_{a}_{b}") for a, b in SPANS), F.lit(0)) / F.lit(float(YEAR)))
    return rows.join(F.broadcast(rows.groupBy("age").agg(F.avg("c").alias("m"))), "age"), [*names, "m"]


def _expected(weights: dict[str, float]) -> Column:
    return F.greatest(sum((F.col(c) * F.lit(w) for c, w in weights.items()), F.lit(0.0)), F.lit(LEAST))


def learn_weights(rows: DataFrame, terms: list[str], rounds: int = 40) -> dict[str, float]:
    """Weights of the terms under which the rows' ``actual`` counts are most likely."""
    weights = {c: (1 - CITY) / YEAR if c.startswith("own") else CITY if c == "m" else 1e-3 for c in terms}
    # Most cells are quiet: rows with equal terms count as one.
    alike = cut_lineage(rows.groupBy(*terms).agg(F.sum("actual").alias("actual"), F.count(F.lit(1)).alias("rows")))
    size = alike.agg(*(F.sum(F.col(c) * F.col("rows")).cast("double").alias(c) for c in terms)).first()
    busy = cut_lineage(alike.where("actual > 0"))
    for _ in range(rounds):
        share = busy.withColumn("ratio", F.col("actual") / _expected(weights)).agg(*(F.sum(F.col(c) * F.col("ratio")).alias(c) for c in terms)).first()
        weights = {c: w * (share[c] or 0.0) / size[c] if size[c] else w for c, w in weights.items()}
    return weights


def risk_forecast(panel: DataFrame, tested: int = 8, learned: int = YEAR, grid: G.HexGrid = G.DEFAULT_GRID, tz: str = timefn.DEFAULT_TZ) -> DataFrame:
    """``week_start, cell, forecast, baseline, actual`` for the coming week and the ``tested`` ones before the latest.

    A week has a row for each cell with an incident before it. The weights are
    learned from the ``learned`` weeks before all of these, and a forecast uses
    only incidents before its week. ``baseline`` is the cell's yearly average
    with a tenth of the city's; ``actual`` is null for the coming week.
    """
    anchor = latest_week(panel)
    if anchor is None:
        return panel.sparkSession.createDataFrame([], "week_start timestamp, cell string, forecast double, baseline double, actual bigint")
    rows, terms = _terms(panel, anchor, -1, tested + learned, grid, tz)
    rows = cut_lineage(rows)
    past = rows.where(F.col("age") > tested)
    weights = learn_weights(past, terms)
    week = timefn.local_midnight(F.date_sub(timefn.local_date(timefn.instant_literal(anchor), tz), F.col("age") * 7), tz)
    return rows.where((F.col("age") <= tested) & (F.col("age") != 0)).select(
        week.alias("week_start"), "cell", _expected(weights).alias("forecast"), ((1 - CITY) * F.col("c") + CITY * F.col("m")).alias("baseline"),
        F.when(F.col("age") > 0, F.col("actual")).cast("long").alias("actual"))
