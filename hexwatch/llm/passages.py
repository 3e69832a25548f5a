"""Removal of word passages that a corpus holds more than once, found from fixed blocks.

Every word goes that lies in ``WINDOW`` consecutive words which also start
anywhere else, in the same text or another.

Each text is cut into blocks of ``BLOCK`` words, end to end; these are the
index. A repeated window holds a whole block in at least one of its copies. So
every run of ``BLOCK`` words, at any position, is looked up among the blocks, and
only windows around a hit can repeat. From each hit the match is then extended
over those windows that do occur again; together they are the longest exact
repeats.

Texts are dealt into packs of bounded size, and hashes of runs into shards. A
pack asks each shard about its distinct runs, and a shard answers each pack with
those that repeat. So a passage that a third of all texts share costs its shard
one entry a pack.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexwatch.llm.text import StringHashes, Words, mix, pieces, read_table, utf8

WINDOW = 35
#: The longest block of which every window holds a whole one, wherever it starts.
BLOCK = (WINDOW + 1) // 2
#: Text in a pack, on average.
PACK_BYTES = 1 << 23

_ODD = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
#: The two lowest bits of a run's hash make room for what its pack says of it: it is a block of the index, and it is there twice.
_IS_BLOCK, _TWICE = np.uint64(1), np.uint64(2)
_FLAGS = _IS_BLOCK | _TWICE

QUESTIONS = "pack long, shard long, runs binary"


class Runs:
    """The words of some texts, and hashes of runs of consecutive words within one text."""

    def __init__(self, column: pa.Array):
        data, borders = utf8(column)
        self.words = Words(data, borders)
        self._word = np.zeros(len(self.words.start), dtype=np.uint64)
        for i in range(0, len(self._word), 1 << 16):
            start, end = self.words.start[i : i + (1 << 16)], self.words.end[i : i + (1 << 16)]
            self._word[i : i + len(start)] = StringHashes(data[start[0] : end[-1]]).of(start - start[0], end - start[0])

    def of(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The positions that have ``width`` words from there in the same text, and a hash of these words."""
        n = max(0, len(self._word) - width + 1)
        out = self._word[:n].copy()
        for i in range(1, width):
            out *= _ODD
            out += self._word[i : n + i]
        at = np.flatnonzero(self.words.row[:n] == self.words.row[width - 1 :][:n])
        return at, mix(out[at]) & ~_FLAGS

    def blocks(self, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of ``BLOCK`` words in texts of a window or more: position, key, and whether each is a block of the index.

        The key has the shard in its high half. 30 bits tell the runs of a shard
        apart; those that agree by chance only cost a comparison of windows.
        """
        at, key = self.of(BLOCK)
        row = self.words.row[at]
        long = self.words.count[row] >= WINDOW
        at, key, row = at[long], key[long], row[long]
        key = (((key >> _HALF) * np.uint64(shards)) & ~np.uint64(0xFFFFFFFF)) | (key & np.uint64(0xFFFFFFFF))
        return at, key, (at - self.words.first[row]) % BLOCK == 0

    def windows(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position and hash of each window that holds a block run which starts at one of ``hits``."""
        before = np.zeros(len(self._word) + 1, dtype=np.int64)
        before[hits + 1] = 1
        np.cumsum(before, out=before)
        at, key = self.of(WINDOW)
        near = before[at + WINDOW - BLOCK + 1] > before[at]
        return at[near], key[near]

    def covered(self, windows: np.ndarray) -> np.ndarray:
        """Which words lie in a window that starts at one of ``windows``."""
        change = np.zeros(len(self._word) + 1, dtype=np.int64)
        change[windows] += 1
        change[windows + WINDOW] -= 1
        return np.cumsum(change[:-1]) > 0


def _shard_of_block(key: np.ndarray, shards: int) -> np.ndarray:
    return key >> _HALF


def _shard_of_window(key: np.ndarray, shards: int) -> np.ndarray:
    return ((key >> _HALF) * np.uint64(shards)) >> _HALF


def _binaries(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of ``values``, one binary from each cut to the next."""
    ends = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])


def _ask(pack: int, keys: np.ndarray, shard_of: Callable[[np.ndarray, int], np.ndarray], shards: int, kind: type) -> pa.Table:
    """One row for each shard that knows some of a pack's keys, with these keys once each."""
    keys = np.sort(keys)
    plain = keys & ~_FLAGS
    first = np.flatnonzero(np.append(True, plain[1:] != plain[:-1])) if len(keys) else np.zeros(0, np.int64)
    if len(first):
        n = np.diff(np.append(first, len(keys)))
        keys = np.bitwise_or.reduceat(keys, first) | np.where(n > 1, _TWICE, np.uint64(0))
    shard = shard_of(keys, shards)
    cuts = np.append(np.flatnonzero(np.append(True, shard[1:] != shard[:-1])[: len(shard)]), len(shard))
    return pa.table({"pack": pa.array(np.full(len(cuts) - 1, pack)), "shard": pa.array(shard[cuts[:-1]].astype(np.int64)), "runs": _binaries(keys.astype(kind), cuts)})


def _answer(questions: pa.Table, kind: type, of_index: bool) -> pa.Table:
    """To each pack, those of its keys that are in two packs or twice in one; if ``of_index``, only those that are a block somewhere."""
    asked = questions["runs"].to_pylist()
    n = np.array([len(x) for x in asked]) // np.dtype(kind).itemsize
    keys = np.frombuffer(b"".join(asked), kind)
    order = np.argsort(keys)
    ordered = keys[order]
    plain = ordered & ~kind(_FLAGS)
    first = np.flatnonzero(np.append(True, plain[1:] != plain[:-1]))
    size = np.diff(np.append(first, len(keys)))
    flags = np.bitwise_or.reduceat(ordered, first)
    wanted = (size > 1) | (flags & kind(_TWICE) > 0)
    if of_index:
        wanted &= flags & kind(_IS_BLOCK) > 0
    back = np.zeros(len(keys), dtype=bool)
    back[order] = np.repeat(wanted, size)
    cuts = np.append(0, np.cumsum(back))[np.append(0, np.cumsum(n))]
    out = pa.table({"pack": questions["pack"], "shard": questions["shard"], "runs": _binaries(keys[back] & ~kind(_FLAGS), cuts)})
    return out.filter(pa.array(np.diff(cuts) > 0))


def _answered(answers: pa.Table, kind: type) -> np.ndarray:
    """All keys of some answers, in order."""
    found = [np.frombuffer(x, kind).astype(np.uint64) for x in answers["runs"].to_pylist()]
    if kind is np.uint32:
        found = [x | np.uint64(s << 32) for x, s in zip(found, answers["shard"].to_pylist(), strict=True)]
    return np.sort(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def _among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which keys are in the sorted array ``known``."""
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys if len(known) else np.zeros(len(keys), bool)


def _texts(table: pa.Table) -> Iterator[tuple[pa.RecordBatch, Runs]]:
    for batch in pieces(table.to_batches()):
        yield batch, Runs(batch.column("text"))


def _joined(keys: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *keys])


RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, repeats array<struct<first: long, n: long>>, kept string"


def _removed(batch: pa.RecordBatch, runs: Runs, gone: np.ndarray, with_text: bool) -> pa.RecordBatch:
    rows = []
    for i, text in enumerate(batch.column("text").to_pylist()):
        own = gone[runs.words.first[i] : runs.words.first[i + 1]]
        # Splitting bytes cuts at the same six characters.
        left = b" ".join(compress((text or "").encode().split(), (~own).tolist()))
        edges = np.flatnonzero(np.diff(np.concatenate([[0], own.astype(np.int8), [0]])))
        spans = [{"first": a, "n": b - a} for a, b in edges.reshape(-1, 2).tolist()]
        rows.append((len(own), int(own.sum()), hashlib.sha256(left).hexdigest(), spans, left.decode() if with_text else None))
    types = (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("first", pa.int64()), ("n", pa.int64())])), pa.string())
    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_words", "n_removed", "kept_sha256", "repeats", "kept"])


def remove_passages(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Each text without the word passages that the corpus holds more than once.

    Returns for each row of ``docs`` its ``doc_id``, the words of its text and
    how many of them go, a hash of the rest, the ``repeats`` by first word and
    length, and the rest as ``kept`` text with single spaces; ``kept`` is null
    unless asked for ``with_text``. A null text has no words. Repeated rows are
    copies of each other, so long ones go altogether.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    packs = shards = max(1, -(-size // PACK_BYTES))
    pack = F.pmod(F.xxhash64("doc_id", "text"), F.lit(packs))
    # All three readings take the same columns, so that Spark shuffles the texts once.
    texts = docs.select(pack.alias("pack"), F.col("doc_id").cast("long"), "text").groupBy("pack")

    def ask_blocks(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        keys = []
        for _, runs in _texts(table):
            _, run, is_block = runs.blocks(shards)
            keys.append(run | np.where(is_block, _IS_BLOCK, np.uint64(0)))
        return _ask(key[0].as_py(), _joined(keys), _shard_of_block, shards, np.uint32)

    def answer_blocks(table: pa.Table) -> pa.Table:
        return _answer(table, np.uint32, of_index=True)

    def ask_windows(key: tuple[pa.Scalar], table: pa.Table, answers: pa.Table) -> pa.Table:
        known, keys = _answered(answers, np.uint32), []
        for _, runs in _texts(table):
            at, run, _ = runs.blocks(shards)
            keys.append(runs.windows(at[_among(run, known)])[1])
        return _ask(key[0].as_py(), _joined(keys), _shard_of_window, shards, np.uint64)

    def answer_windows(table: pa.Table) -> pa.Table:
        return _answer(table, np.uint64, of_index=False)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        known, out = _answered(answers, np.uint64), []
        for batch, runs in _texts(table):
            at, run = runs.of(WINDOW)
            out.append(_removed(batch, runs, runs.covered(at[_among(run, known)]), with_text))
        return pa.Table.from_batches(out)

    blocks = texts.applyInArrow(ask_blocks, QUESTIONS).groupBy("shard").applyInArrow(answer_blocks, QUESTIONS)
    windows = texts.cogroup(blocks.groupBy("pack")).applyInArrow(ask_windows, QUESTIONS)
    repeated = windows.groupBy("shard").applyInArrow(answer_windows, QUESTIONS)
    return texts.cogroup(repeated.groupBy("pack")).applyInArrow(remove, RESULT)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages that occur elsewhere, and a hash of the rest."""
    return remove_passages(read_table(spark, folder, "documents"), with_text=False).drop("repeats", "kept")
