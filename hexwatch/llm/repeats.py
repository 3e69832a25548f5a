"""Removal of long passages that occur more than once in a corpus.

Every byte goes that lies in a ``WINDOW``-byte string which also starts
anywhere else, in the same text or another.

Not all strings are compared. Each window has an anchor: of the shorter strings
inside it, the one with the least hash. Equal windows have equal anchors at
equal distances, so a window can repeat only if its anchor does. Consecutive
windows with one anchor form a range, about one for 50 bytes. Ranges whose
anchor occurs once are done. Of the others, those whose whole text occurs
again repeat in full. Only where a copy begins or ends do the ranges of an
anchor differ; there each window is compared by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexwatch.llm.text import StringHashes, mix, pieces, read_table, utf8
from hexwatch.llm.workspace import Workspace

WINDOW = 200
ANCHOR = 100
#: A longer text is taken in overlapping parts of so many bytes.
PART_BYTES = 1 << 22

_PLACE = np.uint64((1 << 24) - 1)


def ranges(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, ...]:
    """Windows of some texts grouped by anchor.

    Returns for each range the text it is in, its first window, its number of
    windows, and hashes of its anchor and of its whole text.
    """
    n = len(data) - WINDOW + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashes = StringHashes(data)
    value = mix(hashes.sliding(ANCHOR))
    # The lowest bits hold the place, so the least number tells where the anchor is; the first of equals wins.
    least = (value & ~_PLACE) | np.arange(len(value), dtype=np.uint64)
    width, span = 1, WINDOW - ANCHOR + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    anchor = (np.minimum(least[:n], least[span - width : span - width + n]) & _PLACE).astype(np.int64)
    row = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
    inside = np.zeros(n + 1, dtype=bool)
    inside[:n] = row[:n] == row[WINDOW - 1 :]
    change = np.ones(n + 1, dtype=bool)
    change[1:n] = anchor[1:] != anchor[:-1]
    change[1:n] |= inside[1:n] != inside[: n - 1]
    change[1:n] |= row[1:n] != row[: n - 1]
    cuts = np.flatnonzero(change)
    first, end = cuts[:-1][inside[cuts[:-1]]], cuts[1:][inside[cuts[:-1]]]
    at = anchor[first]
    whole = hashes.of(first, end + WINDOW - 1) + (at - first).astype(np.uint64)
    # Fewer bits make smaller shuffles; anchors that agree by chance only cost a comparison.
    return row[first], first - borders[row[first]], end - first, value[at] >> np.uint64(16), mix(whole)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, int]]:
    """Batches as bytes and borders; a very long text comes in parts that share WINDOW - 1 bytes, with their offset."""
    for batch in pieces(batches):
        data, borders = utf8(batch.column("text"))
        if batch.num_rows == 1 and len(data) > PART_BYTES:
            for i in range(0, len(data) - WINDOW + 1, PART_BYTES):
                part = data[i : i + PART_BYTES + WINDOW - 1]
                yield batch, part, np.array([0, len(part)]), i
        else:
            yield batch, data, borders, 0


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, data, borders, _ in _parts(batches):
        yield pa.RecordBatch.from_arrays([pa.array(ranges(data, borders)[3].view(np.int64))], names=["anchor"])


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, borders, offset in _parts(batches):
        row, first, n, anchor, whole = ranges(data, borders)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc").take(pa.array(row)), pa.array(first + offset), pa.array(n), pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64))],
            names=["doc", "first", "n", "anchor", "whole"],
        )


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of the listed ranges, by a hash of its bytes."""
    for batch in pieces(batches):
        data, borders = utf8(batch.column("text"))
        hashes = StringHashes(data)
        listed = batch.column("listed")
        row = np.repeat(np.arange(batch.num_rows), listed.value_lengths().to_numpy(zero_copy_only=False))
        first, n, lone = (x.to_numpy(zero_copy_only=False) for x in listed.flatten().flatten())
        own = np.repeat(np.arange(len(n)), n)
        start = first[own] + np.arange(len(own)) - (np.cumsum(n) - n)[own]
        at = borders[row[own]] + start
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc").take(pa.array(row[own])), pa.array(start), pa.array(lone[own]), pa.array(hashes.of(at, at + WINDOW).view(np.int64))],
            names=["doc", "first", "lone", "bytes"],
        )


def _remove(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        texts = batch.column("text").to_pylist()
        out = []
        for text, found in zip(texts, batch.column("found"), strict=True):
            data = np.frombuffer((text or "").encode(), np.uint8)
            change = np.zeros(len(data) + 1, dtype=np.int64)
            if found.is_valid and len(found.values):
                first, n = (x.to_numpy(zero_copy_only=False) for x in found.values.flatten())
                np.add.at(change, first, 1)
                np.add.at(change, first + n + WINDOW - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            left = data[~gone].tobytes()
            out.append((len(data), int(gone.sum()), spans, hashlib.sha256(left).hexdigest(), left if with_text else None))
        columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def repeated_ranges(docs: DataFrame, work: Workspace) -> DataFrame:
    """``doc, first, n``: runs of windows of ``docs`` (doc, doc_id, text) that start more than once in the corpus."""
    anchors = docs.select("text").mapInArrow(_anchors, "anchor long").groupBy("anchor").count()
    anchors = work.keep(anchors.where("count > 1").select("anchor"), "anchors")
    found = docs.select("doc", "text").mapInArrow(_ranges, "doc long, first long, n long, anchor long, whole long")
    found = work.keep(found.join(anchors, "anchor"), "shared")

    copies = found.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc", "first", "n")).alias("one"))
    copies = work.keep(copies, "copies")
    in_full = found.join(copies.where("copies > 1").select("anchor", "whole"), ["anchor", "whole"]).select("doc", "first", "n")

    # An anchor with a lone range has others too, which hold the copies of its windows.
    edges = copies.where("copies = 1").select("anchor").distinct()
    compared = copies.join(edges, "anchor").select("one.*", (F.col("copies") == 1).alias("lone"))
    listed = compared.groupBy("doc").agg(F.collect_list(F.struct("first", "n", "lone")).alias("listed"))
    windows = docs.join(listed, "doc").mapInArrow(_windows, "doc long, first long, lone boolean, bytes long")
    windows = windows.withColumn("copies", F.count(F.lit(1)).over(Window.partitionBy("bytes"))).where("copies > 1 and lone")
    return in_full.unionByName(windows.select("doc", "first", F.lit(1).cast("long").alias("n")))


def remove_repeats(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Each text without the passages that the corpus holds more than once.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for each
    row: the text's bytes, those removed, the runs they form, and a hash and
    the bytes of the rest; ``kept`` is null unless asked for ``with_text``. A
    null text is an empty one. Repeated rows are copies of each other, so long
    ones go altogether.
    """
    work = Workspace(docs.sparkSession, "repeats")
    docs = docs.select(F.xxhash64("doc_id", "text").alias("doc"), F.col("doc_id").cast("long"), "text")
    # Both joins with the texts take the same columns, so that Spark shuffles these once.
    found = repeated_ranges(docs, work).groupBy("doc").agg(F.collect_list(F.struct("first", "n")).alias("found"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _remove(batches, with_text)

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return docs.join(found, "doc", "left").mapInArrow(run, schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere in the corpus, and a hash of what is left."""
    return remove_repeats(read_table(spark, folder, "documents"), with_text=False).drop("kept")
