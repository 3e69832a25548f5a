"""Near-duplicate documents by circulant MinHash over 5-word shingles.

Two permutations give all coordinates of a signature: the first places each
shingle on a circle of 2**32 positions, and coordinate k is the smallest value
of the second permutation after a shift of the circle by k. Coordinates are
grouped into bands; documents that agree in a band are candidates, and a link
counts only if the full shingle sets confirm it.

Documents with equal sets form one class, so copies cost one row. Within a
bucket the classes are first compared with one centre only, the class with
most copies. What this links needs no more comparisons among itself. The rest
is compared pair by pair, behind two bounds that lose no link: the agreement
of 128 signature bits, and the number of shingles that two classes can share.
For the latter, shingles that few classes have are matched one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexwatch.llm.text import LOWER, StringHashes, Words, mix, pieces, read_table, utf8
from hexwatch.llm.workspace import Workspace
from hexwatch.operators.chains import connected_components

SHINGLE_WORDS = 5
#: Percentage of the union that two sets must share.
SIMILARITY = 75
#: 32 bands of 4 coordinates miss a pair at the threshold 5 times in a million.
BANDS, BAND_ROWS = 32, 4
#: Of 128 signature bits, a pair at the threshold agrees in 112 on average; 91 is 5.6 standard deviations below.
LEAST_EQUAL_BITS = 91

#: Shingles that at most so many classes of one search have are told apart from common ones.
RARE = 8

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SHIFTS = np.arange(BANDS * BAND_ROWS, dtype=np.uint32)[:, None]
_BIT = np.uint64(1) << np.arange(64, dtype=np.uint64)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    data, borders = utf8(column)
    data = LOWER[data]
    words = Words(data, borders)
    word = StringHashes(data).of(words.start, words.end)
    shingle = word[: max(0, len(word) - SHINGLE_WORDS + 1)].copy()
    for i in range(1, SHINGLE_WORDS):
        shingle = shingle * _ODD + word[i : len(shingle) + i]
    shingle = mix(shingle)
    sets = []
    for first, n in zip(words.first[:-1].tolist(), words.count.tolist(), strict=True):
        if n >= SHINGLE_WORDS:
            own = np.sort(shingle[first : first + n - SHINGLE_WORDS + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            whole = np.uint64(n)
            for h in word[first : first + n]:
                whole = whole * _ODD + h
            sets.append(mix(np.array([whole] * (n > 0), dtype=np.uint64)))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """The circulant MinHash coordinates of one set."""
    least = np.full(len(_SHIFTS), 0xFFFFFFFF, dtype=np.uint32)
    place = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(place), 256):
        x = place[i : i + 256] + _SHIFTS
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(13)
        x *= np.uint32(0xC2B2AE35)
        np.minimum(least, x.min(axis=1), out=least)
    return mix(least.astype(np.uint64))


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit id that equal sets share."""
    x = np.array([len(shingles)], np.uint64) + shingles.sum(dtype=np.uint64, keepdims=True) * _ODD + mix(shingles ^ _ODD).sum(dtype=np.uint64)
    return int(mix(x).view(np.int64)[0])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        sets = shingle_sets(batch.column("text"))
        rows = np.array([signature(s) for s in sets])
        bits = ((rows & np.uint64(1)).reshape(len(rows), 2, 64) * _BIT).sum(axis=2, dtype=np.uint64).view(np.int64)
        band = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(len(rows), 0)
        for i in range(BAND_ROWS):
            band = band * _ODD + rows[:, i::BAND_ROWS]
        keys = pa.FixedSizeListArray.from_arrays(pa.array(mix(band).view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_id(s) for s in sets], pa.int64()), pa.array(bits[:, 0]), pa.array(bits[:, 1]), keys],
            names=["doc_id", "n_shingles", "node", "bits0", "bits1", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        sets = shingle_sets(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [pa.array([set_id(s) for s in sets], pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["node", "shingles"]
        )


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets are similar enough."""
    own = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), "a")
    both = own.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb")), "b")
    shared = F.size(F.array_intersect("sa", "sb"))
    return both.where(100 * shared >= SIMILARITY * (F.size("sa") + F.size("sb") - shared)).select("a", "b")


def _agree(a: str, b: str) -> Column:
    differ = F.bit_count(F.col(f"{a}.bits0").bitwiseXOR(F.col(f"{b}.bits0"))) + F.bit_count(F.col(f"{a}.bits1").bitwiseXOR(F.col(f"{b}.bits1")))
    return differ <= 2 * 64 - LEAST_EQUAL_BITS


def near_copies(docs: DataFrame) -> DataFrame:
    """Group documents linked by near-equal text, and keep the first of each group.

    Returns ``doc_id, n_shingles, component_id, kept`` for each row of
    ``docs``: the size of its shingle set, the smallest ``doc_id`` reachable
    over links, and whether that is its own. Texts without words, null ones
    included, link with nothing. Repeated rows each come back; they share a
    group and a verdict. A row without a ``doc_id`` is kept and names no group.
    """
    work = Workspace(docs.sparkSession, "near-copies")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = work.keep(docs.mapInArrow(_signatures, "doc_id long, n_shingles long, node long, bits0 long, bits1 long, bands array<long>"), "signed")
    filled = signed.where("n_shingles > 0")

    copies = filled.groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("doc_id"))
    # More copies rank first; a hash decides between equals.
    rank = F.least("copies", F.lit(1 << 20)) * F.lit(1 << 40) + F.xxhash64("node").bitwiseAND(F.lit((1 << 40) - 1))
    classes = filled.join(copies, ["node", "doc_id"]).dropDuplicates(["node"]).withColumn("rank", rank)
    banded = classes.select("node", "n_shingles", "rank", "bits0", "bits1", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("top")).where("n > 1")
    buckets = work.keep(banded.join(shared, "band").drop("n"), "buckets")

    members = buckets.select("node").distinct()
    wanted = signed.join(members, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct()
    sets = work.keep(docs.join(wanted, "doc_id", "left_semi").mapInArrow(_sets, "node long, shingles array<long>"), "sets")

    centres = buckets.where("rank = top").alias("c")
    star = buckets.where("rank < top").alias("m").join(centres, (F.col("m.band") == F.col("c.band")) & _agree("m", "c"))
    links = work.keep(_confirmed(star.select(F.col("m.node").alias("a"), F.col("c.node").alias("b")).distinct(), sets), "links")
    groups = connected_components(members.withColumnRenamed("node", "id"), links).withColumnRenamed("id", "node")

    # Buckets that still hold several groups, and the shingles that few of their classes have.
    grouped = buckets.join(groups, "node")
    mixed = grouped.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("band")
    left = work.keep(grouped.join(mixed, "band", "left_semi").select("band", "node", "n_shingles", "bits0", "bits1", "component"), "open")
    nodes = left.groupBy("node", "n_shingles", "component").agg(F.sort_array(F.collect_list("band")).alias("bands"))
    # Repeated rows have stored their set repeatedly.
    own = sets.join(nodes.select("node"), "node", "left_semi").dropDuplicates(["node"])
    shingles = work.keep(own.select("node", F.explode("shingles").alias("shingle")), "shingles")
    rare = work.keep(shingles.join(shingles.groupBy("shingle").count().where(F.col("count") <= RARE), "shingle").select("node", "shingle"), "rare")
    nodes = nodes.join(rare.groupBy("node").agg(F.count(F.lit(1)).alias("n_rare")), "node", "left")
    nodes = work.keep(nodes.withColumn("common", F.col("n_shingles") - F.coalesce("n_rare", F.lit(0))).drop("n_rare"), "nodes")

    def possible(shared_rare: Column) -> Column:
        """What x and y share is at most their common shingles and the rare ones that both have."""
        most = F.least("x.common", "y.common") + shared_rare
        return (F.col("x.component") != F.col("y.component")) & ((100 + SIMILARITY) * most >= SIMILARITY * (F.col("x.n_shingles") + F.col("y.n_shingles")))

    both = rare.alias("x").join(rare.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.node") < F.col("y.node")))
    both = both.groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b")).agg(F.count(F.lit(1)).alias("shared"))
    both = both.join(nodes.alias("x"), F.col("a") == F.col("x.node")).join(nodes.alias("y"), F.col("b") == F.col("y.node")).where(possible(F.col("shared"))).select("a", "b")
    rows = left.select("node", "band", "bits0", "bits1").join(nodes, "node")
    # Each pair is taken in the first band that it shares.
    first = F.col("x.band") == F.array_intersect("x.bands", "y.bands")[0]
    rest = rows.alias("x").join(rows.alias("y"), (F.col("x.band") == F.col("y.band")) & (F.col("x.node") < F.col("y.node")) & possible(F.lit(0)) & _agree("x", "y") & first)
    more = _confirmed(rest.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).unionByName(both).distinct(), sets)
    label = nodes.select("node", "component")
    bridges = more.join(label.toDF("a", "from"), "a").join(label.toDF("b", "to"), "b").select("from", "to").distinct()
    bridges = work.keep(bridges, "bridges")
    joined = connected_components(bridges.select(F.explode(F.array("from", "to")).alias("id")), bridges, src="from", dst="to")
    groups = groups.join(joined.toDF("component", "whole"), "component", "left").select("node", F.coalesce("whole", "component").alias("component"))

    lone = copies.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = lone.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = lone.join(least, "component").select("node", "component_id")
    out = signed.join(named, "node", "left").withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    out = out.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"), F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    out = work.keep(out, "result")
    work.drop("signed", "buckets", "sets", "links", "open", "shingles", "rare", "nodes", "bridges")
    return out


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to."""
    return near_copies(read_table(spark, folder, "documents"))
