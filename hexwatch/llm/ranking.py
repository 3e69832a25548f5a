"""Ranked search for a set of items, scoring equal bags of words once.

A document matters to the items only through the words that they use: how
often it holds each, and its length. Documents that agree in these form a
class and have equal scores. Texts are therefore cut down to the items'
vocabulary first, classes are scored, and only the classes that reach an
item's best ``TOP`` are expanded into documents, smallest ids first.

Items are taken in blocks of bounded size, each sent to all tasks. A task
multiplies the classes' words with the items' weights and passes on no more
than ``TOP`` classes an item.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexwatch.llm.text import LOWER, StringHashes, Words, pieces, read_table, utf8
from hexwatch.llm.workspace import Workspace

TOP = 50
#: Percentage of a document's length that counts against the average length.
LENGTH_SHARE = 50
#: Item texts sent to the tasks at a time.
ITEM_BYTES = 1 << 23
#: Products of a word of a class with a word of an item made at a time.
PRODUCTS = 1 << 21

#: Words are ASCII letters and digits and everything beyond ASCII.
IS_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_LAST = np.iinfo(np.int64).max


def terms(column: pa.Array) -> tuple[np.ndarray, Words]:
    """A hash of each word of some texts, and where the words are."""
    data, borders = utf8(column)
    data = LOWER[data]
    words = Words(data, borders, IS_BREAK)
    return StringHashes(data).of(words.start, words.end), words


class Items:
    """The distinct words of each item, by their place in the vocabulary of all."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["item_id"].combine_chunks()
        found, words = terms(rows["text"].combine_chunks())
        self.vocabulary, term = np.unique(found, return_inverse=True)
        pairs = np.unique(term * rows.num_rows + words.row)
        self.item = pairs % max(1, rows.num_rows)
        #: The items of term t are item[first[t] : first[t + 1]].
        self.first = np.searchsorted(pairs, np.arange(len(self.vocabulary) + 1) * rows.num_rows)

    def bags(self, column: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """All words of each text, and those of the vocabulary as sorted numbers: term in the high half, count in the low."""
        found, words = terms(column)
        at = np.minimum(np.searchsorted(self.vocabulary, found), max(0, len(self.vocabulary) - 1))
        known = self.vocabulary[at] == found if len(self.vocabulary) else np.zeros(len(found), bool)
        pairs, tf = np.unique((words.row[known] << 32) + at[known], return_counts=True)
        ends = np.searchsorted(pairs, np.arange(len(column) + 1) << 32)
        return words.count, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(((pairs & 0xFFFFFFFF) << 32) + tf))

    def scores(self, length: np.ndarray, ends: np.ndarray, bag: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Scores by class and item. They are whole numbers below 2**53, so sums of doubles are exact."""
        term, tf = bag >> 32, bag & 0xFFFFFFFF
        own = np.repeat(np.arange(len(length)), np.diff(ends))
        value = weight[term] * ((1_000_000_000 * tf) // (1000 * tf + 20 * length[own]))
        n = self.first[term + 1] - self.first[term]
        item = self.item[np.arange(n.sum()) + np.repeat(self.first[term] - np.cumsum(n) + n, n)]
        total = np.bincount(np.repeat(own, n) * len(self.ids) + item, np.repeat(value, n), len(length) * len(self.ids))
        return total.reshape(len(length), len(self.ids))


def _best(found: np.ndarray) -> np.ndarray:
    """The first ``TOP`` of each item among rows (item, score, first document, class)."""
    found = found[:, np.lexsort((found[3], found[2], -found[1], found[0]))]
    return found[:, np.arange(found.shape[1]) - np.searchsorted(found[0], found[0]) < TOP]


def _rank_block(docs: DataFrame, rows: pa.Table, work: Workspace, name: str) -> DataFrame:
    """``item_id, rank, doc_id, score`` for one block of items."""
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(Items(rows))

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            n, bags = sent.value.bags(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), bags], names=["doc_id", "n", "bag"])

    bags = work.keep(docs.mapInArrow(restrict, "doc_id long, n long, bag array<long>"), f"bags-{name}")
    n_docs, n_words = bags.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(sent.value.vocabulary), dtype=np.int64)
    # One row for each word of the block's items.
    df = bags.select(F.explode("bag").alias("entry")).groupBy(F.shiftright("entry", 32).alias("term")).count().toArrow()
    holding[df["term"].to_numpy()] = df["count"].to_numpy()
    weight = spark.sparkContext.broadcast(np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64))

    length = F.expr(f"{100 - LENGTH_SHARE} + ({LENGTH_SHARE} * n * {n_docs}L) div {max(1, n_words)}L")
    members = bags.where(F.size("bag") > 0).select("doc_id", length.alias("length"), "bag")
    members = members.withColumn("class", F.xxhash64("length", "bag"))
    # Grouping by the bag itself keeps bags apart whose hashes agree.
    classes = members.groupBy("class", "length", "bag").agg(F.min("doc_id").alias("first"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = sent.value
        best = np.zeros((4, 0), dtype=np.int64)
        for batch in batches:
            column = batch.column("bag")
            ends = np.append(0, np.cumsum(column.value_lengths().to_numpy()))
            bag = column.flatten().to_numpy()
            first = batch.column("first").fill_null(_LAST).to_numpy()
            length, key = batch.column("length").to_numpy(), batch.column("class").to_numpy()
            products = np.append(0, np.cumsum(items.first[(bag >> 32) + 1] - items.first[bag >> 32]))[ends]
            i = 0
            while i < batch.num_rows:
                j = min(int(np.searchsorted(products, products[i] + PRODUCTS, side="right")) - 1, i + 1 + PRODUCTS // len(items.ids))
                j = min(max(j, i + 1), batch.num_rows)
                total = items.scores(length[i:j], ends[i : j + 1] - ends[i], bag[ends[i] : ends[j]], weight.value)
                least = np.partition(total, -TOP, axis=0)[-TOP] if j - i > TOP else np.zeros(len(items.ids))
                row, item = np.nonzero((total > 0) & (total >= least))
                best = _best(np.concatenate([best, [item, total[row, item].astype(np.int64), first[i:j][row], key[i:j][row]]], axis=1))
                i = j
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], names=["item", "score", "first", "class"])

    top = classes.mapInArrow(score, "item long, score long, first long, class long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "first", "class")
    top = top.withColumn("place", F.row_number().over(order)).where(F.col("place") <= TOP).select("item", "class", "score")
    top = work.keep(top, f"classes-{name}")

    # A class may have any number of documents; each task passes on only the first of them.
    order = Window.partitionBy("class").orderBy(F.asc_nulls_last("doc_id"))
    wanted = members.join(top.select("class").distinct(), "class", "left_semi").select("class", "doc_id")
    wanted = wanted.withColumn("place", F.row_number().over(order)).where(F.col("place") <= TOP).drop("place")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = top.join(wanted, "class").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
    names = spark.createDataFrame(pa.table({"item": pa.array(range(rows.num_rows), pa.int64()), "item_id": rows["item_id"]}))
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The ``TOP`` best documents of ``docs`` for each item, as ``item_id, rank, doc_id, score``.

    Rare words count more, repeats of a word count less each time, and long
    documents need more of them. Only documents that share a word with the item
    are listed; equal scores go by ascending ``doc_id``, null ids last.

    A null text has no words. Repeated rows of ``docs`` are ranked one by one.
    Rows of ``items`` with one ``item_id`` are one item with the words of all.
    """
    work = Workspace(docs.sparkSession, "ranking")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = items.groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n = max(1, -(-size // ITEM_BYTES))
    block = F.pmod(F.xxhash64("item_id"), F.lit(n))
    return reduce(DataFrame.unionByName, (_rank_block(docs, items.where(block == i).toArrow(), work, str(i)) for i in range(n)))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
