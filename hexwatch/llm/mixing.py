"""Mixing a corpus to target weights over a tree of groups.

The tree has one level for each of the given columns, such as domain, language
and source. A token budget goes down from the root: each node shares its part
among its children by weight. No child gets more than its documents hold over
the allowed epochs; what it can't take goes to its siblings first, and only
what they can't take either was withheld from their parent in the first place.

A leaf's budget is filled with whole epochs of its documents, and then with
the first documents of one more epoch in an order drawn by seed. All steps are
DataFrame operations. Within a leaf the order is cut into slices, so a source
with a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexwatch.llm.text import read_table
from hexwatch.llm.workspace import Workspace

#: Documents in a slice of a leaf's order, on average.
SLICE_ROWS = 5_000


def n_words(text: str = "text") -> Column:
    """Words of a text; none for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _weight(column: str, weights: Mapping[str, float]) -> Column:
    """The weight of a node; nodes that are not listed weigh 1."""
    if not weights:
        return F.lit(1.0)
    table = F.create_map(*(F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))))
    return F.coalesce(F.try_element_at(table, F.col(column)), F.lit(1.0))


def share_budget(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: float) -> DataFrame:
    """Each leaf's part of ``budget`` as ``budget``; ``leaves`` has the levels and a ``capacity``."""
    shared = leaves.agg(F.least(F.lit(float(budget)), F.coalesce(F.sum("capacity"), F.lit(0.0))).alias("part"))
    parent: list[str] = []
    for i, level in enumerate(levels):
        nodes = leaves.groupBy(*levels[: i + 1]).agg(F.sum("capacity").alias("capacity")).withColumn("weight", _weight(level, weights.get(level, {})))
        nodes = nodes.join(shared, parent) if parent else nodes.withColumn("part", F.lit(float(shared.first()["part"])))
        group = Window.partitionBy(*parent)
        # Nodes fill up in the order of capacity to weight, as the common level of the budget rises.
        order = group.orderBy((F.col("capacity") / F.nullif("weight", F.lit(0.0))).asc_nulls_last(), level).rowsBetween(Window.unboundedPreceding, -1)
        before, lighter = (F.coalesce(F.sum(c).over(order), F.lit(0.0)) for c in ("capacity", "weight"))
        left = F.sum("weight").over(group) - lighter
        nodes = nodes.withColumn("full", (F.col("weight") > 0) & (before * F.col("weight") + F.col("capacity") * left <= F.col("part") * F.col("weight")))
        taken = F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(group), F.lit(0.0))
        open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(group)
        part = F.when(F.col("full"), F.col("capacity")).when(F.col("weight") > 0, (F.col("part") - taken) * F.col("weight") / open_weight).otherwise(0.0)
        shared = nodes.select(*levels[: i + 1], F.greatest(F.lit(0.0), part).alias("part"))
        parent = list(levels[: i + 1])
    return leaves.join(shared, list(levels)).withColumnRenamed("part", "budget")


def mix_sources(
    docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]], share: float = 1.0, epochs: int = 4, seed: int = 0
) -> DataFrame:
    """How many copies of each document a mixture takes.

    ``levels`` names the tree's levels, from the top, with the column that each
    is read from; a null counts as ``''``. The budget is ``share`` of all
    tokens, and a leaf is used ``epochs`` times at most. Returns for each row
    ``doc_id``, the levels, ``n_tokens, copies`` and ``doc``, a key of id and
    text. Repeated rows are separate documents. Documents without tokens cost
    nothing and are taken once.
    """
    work, names = Workspace(docs.sparkSession, "mixing"), list(levels)
    keys = [F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in levels.items()]
    place = F.xxhash64("doc_id", "text", F.lit(seed))
    rows = work.keep(docs.select(F.xxhash64("doc_id", "text").alias("doc"), F.col("doc_id").cast("long"), place.alias("place"), *keys, n_words().alias("n_tokens")), "rows")

    leaves = rows.groupBy(*names).agg(F.sum("n_tokens").alias("held"), F.count(F.lit(1)).alias("n"))
    leaves = work.keep(leaves.withColumn("capacity", F.col("held").cast("double") * epochs), "leaves")
    total = leaves.agg(F.coalesce(F.sum("held"), F.lit(0))).first()[0]
    plan = share_budget(leaves, names, weights, share * total)
    whole = F.floor(F.col("budget") / F.nullif("held", F.lit(0)) + 1e-9)
    plan = plan.withColumn("whole", F.coalesce(whole, F.lit(0))).withColumn("rest", F.col("budget") - F.col("whole") * F.col("held"))
    plan = work.keep(plan.withColumn("slices", F.ceil(F.col("n") / SLICE_ROWS)).select(*names, "whole", "rest", "slices"), "plan")

    # Each epoch has an order of its own, drawn by the seed.
    turned = F.shiftrightunsigned(F.col("place").bitwiseXOR(F.xxhash64("whole", F.lit(seed))), 11) / F.lit(float(1 << 53))
    placed = rows.join(plan, names).withColumn("turned", turned).withColumn("slice", F.floor(F.col("turned") * F.col("slices")))
    sizes = placed.groupBy(*names, "slice").agg(F.sum("n_tokens").alias("size"))
    start = F.sum("size").over(Window.partitionBy(*names).orderBy("slice")) - F.col("size")
    placed = placed.join(sizes.select(*names, "slice", start.alias("start")), [*names, "slice"])
    within = F.sum("n_tokens").over(Window.partitionBy(*names, "slice").orderBy("turned", "doc").rowsBetween(Window.unboundedPreceding, 0))
    begins = F.col("start") + within - F.col("n_tokens")
    copies = F.when(F.col("n_tokens") == 0, 1).otherwise(F.col("whole") + (begins < F.col("rest") - 1e-6).cast("long"))
    return placed.select("doc_id", *names, "n_tokens", copies.cast("long").alias("copies"), "doc")


def domain() -> Column:
    """The domain of a source: its trailing number modulo 4 stands for web, books, code and news."""
    number = F.coalesce(F.regexp_extract("source", r"(\d+)$", 1).try_cast("long"), F.lit(0))
    return F.element_at(F.array(*map(F.lit, ("web", "books", "code", "news"))), (number % 4 + 1).cast("int"))


#: The mixture that training asks for: weights of domains and languages; sources weigh the same.
TARGET = {"domain": {"web": 4.0, "books": 3.0, "code": 1.0, "news": 2.0}, "language": {"en": 3.0, "de": 1.0, "fr": 1.0, "es": 1.0}}


def levels() -> dict[str, Column]:
    """The tree of domains, languages and sources that ``TARGET`` weighs."""
    return {"domain": domain(), "language": F.col("lang"), "origin": F.col("source")}


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many copies of every document the target mixture takes, at the corpus' own size."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs, levels(), TARGET).drop("doc")
