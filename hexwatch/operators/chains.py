"""Connected components of a pair graph by randomised contraction.

In each round every node picks, among itself and its neighbours, the one that
comes first in a random order drawn for the round, and the edges are redrawn
between the picked nodes. A round leaves about two thirds of the nodes or fewer,
however long a chain is, so the rounds grow with the logarithm of the graph
and all of them together cost little more than the first. Walking back through
the picks then gives each node its component.

Each round is stored in the shared checkpoint folder, so a lost executor
replays one round. Every step is a join or a grouped minimum: no component is
ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexwatch.session import stored_copy as cut_lineage


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id", src: str = "a", dst: str = "b") -> DataFrame:
    """``id, component`` (the smallest id of its component) for every node."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(F.col("a") != F.col("b"))
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")
    e = cut_lineage(e.select(both).select("e.*").distinct())
    picks: list[DataFrame] = []
    while not e.isEmpty():

        def place(c: str, drawn: int = len(picks)) -> Column:
            return F.struct(F.xxhash64(F.lit(drawn), c).alias("at"), F.col(c).alias("id"))

        nearest = e.groupBy("a").agg(F.min(place("b")).alias("near"))
        pick = cut_lineage(nearest.select(F.col("a").alias("id"), F.least("near", place("a"))["id"].alias("pick")))
        picks.append(pick)
        ends = e.join(pick.toDF("a", "to_a"), "a").join(pick.toDF("b", "to_b"), "b")
        e = cut_lineage(ends.filter("to_a != to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct())

    ids = nodes.select(F.col(node).alias("id")).distinct()
    if not picks:
        return ids.withColumn("component", F.col("id"))
    last = picks.pop()
    while picks:
        step = picks.pop()
        last = cut_lineage(step.join(last.toDF("pick", "end"), "pick", "left").select("id", F.coalesce("end", "pick").alias("pick")))
    labels = ids.join(last, "id", "left").select("id", F.coalesce("pick", "id").alias("end"))
    least = labels.groupBy("end").agg(F.min("id").alias("component"))
    return cut_lineage(labels.join(least, "end").select("id", "component"))


def component_sizes(labels: DataFrame) -> DataFrame:
    """Add ``size``: nodes per component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component")
