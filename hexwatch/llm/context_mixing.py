"""Language-model scores by logistic mixing of bit predictors.

The model reads a text byte by byte, each byte as eight bits. For each bit, one
predictor for each context of zero to four bytes gives a probability from how
often it saw a 0 or a 1 there; each context has counts of its own. The predictions
are mixed in the logistic domain with weights that a gate selects: the bits of
the current byte so far. Weights are learned online, one small step after
another, and a last table refines the mixture by how probable it said each bit
was and how often that came true.

A byte's probability depends on the four bytes before it alone. So the corpus
is counted as distinct 5-byte strings, learned from and scored once for each
of them, and the texts are scored by looking their strings up. The counts of
its contexts are kept with each string: strings that share the two bytes before
the last one are counted together, which covers all longer contexts, and the
shorter ones have 65,536 different strings at most. To score the texts, the
documents are dealt into blocks of bounded size; each block gets the counts of
its own words and the scores of its own strings, and no task needs those of
the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexwatch.llm.text import LOWER, StringHashes, Words, pieces, read_table, row_sums, utf8
from hexwatch.llm.workspace import Workspace

BLOCK_BYTES = 32 << 20
#: Bytes of the longest context.
ORDER = 4
#: Distinct strings whose contexts are counted together, about.
BLOCK_STRINGS = 1 << 16
#: Part of the mean gradient that each step of learning follows.
RATE = 0.1
#: Added to both counts of a context.
PRIOR = 0.05
#: Classes of the mixture's log odds in the refining table.
CLASSES = 33
#: Starts and ends each text; UTF-8 has no such byte.
END = 0xFF
#: Stands for the end of a text among the hashes of words.
END_WORD = 0


def byte_strings(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each text, and its end, with the ORDER bytes before it as one number; and the borders of these."""
    rows = np.arange(len(borders) - 1)
    framed = np.full(len(data) + (ORDER + 1) * len(rows), END, dtype=np.uint8)
    at = np.arange(len(data)) + np.repeat(ORDER * (rows + 1) + rows, np.diff(borders))
    framed[at] = data
    code = np.zeros(max(0, len(framed) - ORDER), dtype=np.uint64)
    for i in range(ORDER + 1):
        code = (code << np.uint64(8)) | framed[i : len(framed) - ORDER + i]
    wanted = np.ones(len(code), dtype=bool)
    starts = borders[1:-1] + (ORDER + 1) * rows[1:]
    for i in range(ORDER):  # strings that end in the bytes before a text
        wanted[starts - ORDER + i] = False
    return code[wanted], borders + np.arange(len(borders))


def _word_hashes(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, Words]:
    words = Words(data, borders)
    return StringHashes(data).of(words.start, words.end).view(np.int64), words


def _tally(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys and the sums of their weights."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[new], np.add.reduceat(weights[order], new) if len(new) else np.zeros(0, np.int64)


def _count_block(key: tuple, table: pa.Table) -> pa.Table:
    """Distinct words and strings of a block, with how often its training texts have them."""
    found: dict[bool, list] = {True: [], False: []}
    for batch in pieces(table.to_batches()):
        data, borders = utf8(batch.column("text"))
        data = LOWER[data]
        training = ~batch.column("held_out").to_numpy(zero_copy_only=False)
        hashes, words = _word_hashes(data, borders)
        found[True].append(_tally(np.append(hashes, END_WORD), np.append(training[words.row], training.sum()).astype(np.int64)))
        strings, ends = byte_strings(data, borders)
        found[False].append(_tally(strings.view(np.int64), np.repeat(training, np.diff(ends)).astype(np.int64)))
    out = []
    for is_word, parts in found.items():
        keys, n = _tally(*(np.concatenate(x) for x in zip(*parts, strict=True)))
        out.append(pa.table({"block": pa.array(np.full(len(keys), key[0].as_py()), pa.int64()), "is_word": pa.array(np.full(len(keys), is_word)), "key": keys, "n": n}))
    return pa.concat_tables(out)


def _bits(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each string and bit of its last byte: the gate and the bit."""
    byte = (strings & np.uint64(255)).astype(np.int64)
    shift = np.arange(7, -1, -1)
    return (byte[:, None] | 256) >> (shift + 1), (byte[:, None] >> shift) & 1


def context_sums(strings: np.ndarray, n: np.ndarray, orders: range) -> np.ndarray:
    """For each string, length of context and number of bits from 0 to 8: how often that context came before a byte that starts with the same bits."""
    sums = np.zeros((len(strings), len(orders), 9), dtype=np.int64)
    for i, k in enumerate(orders if len(strings) else ()):
        keys = strings & np.uint64((1 << 8 * (k + 1)) - 1)
        order = np.argsort(keys)
        keys, own = keys[order], n[order]
        for bits in range(9):
            start = keys >> np.uint64(8 - bits)
            new = np.flatnonzero(np.append(True, start[1:] != start[:-1]))
            sums[order, i, bits] = np.repeat(np.add.reduceat(own, new), np.diff(np.append(new, len(keys))))
    return sums


def with_context_sums(strings: DataFrame) -> DataFrame:
    """``key, n`` of distinct strings with ``sums``, the :func:`context_sums` of all contexts, laid end to end."""
    found = strings.groupBy(F.col("key").bitwiseAND(0xFFFF).alias("pair")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("strings")).toArrow()
    n = np.zeros(1 << 16, dtype=np.int64)
    n[found["pair"].to_numpy()] = found["n"].to_numpy()
    short = strings.sparkSession.sparkContext.broadcast(context_sums(np.arange(1 << 16, dtype=np.uint64), n, range(2)))
    blocks = max(1, -(-int(found["strings"].to_numpy().sum()) // BLOCK_STRINGS))

    def count(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy().view(np.uint64)
        sums = np.concatenate([short.value[(keys & np.uint64(0xFFFF)).astype(np.int64)], context_sums(keys, table["n"].to_numpy(), range(2, ORDER + 1))], axis=1)
        ends = np.arange(len(keys) + 1, dtype=np.int32) * (9 * (ORDER + 1))
        return pa.table({"key": table["key"], "n": table["n"], "sums": pa.ListArray.from_arrays(ends, sums.ravel())})

    block = F.pmod(F.xxhash64(F.shiftright("key", 8).bitwiseAND(0xFFFF)), F.lit(blocks))
    return strings.groupBy(block).applyInArrow(count, "key long, n long, sums array<long>")


def _strings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The strings of a batch, their counts and the sums of their contexts."""
    return batch.column("key").to_numpy().view(np.uint64), batch.column("n").to_numpy().astype(np.float64), batch.column("sums").flatten().to_numpy().reshape(-1, ORDER + 1, 9)


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Model:
    """Mixing weights by gate, and the refining table."""

    weights: np.ndarray
    refined: np.ndarray | None = None

    def inputs(self, sums: np.ndarray, bits: np.ndarray, seen: int = 0) -> np.ndarray:
        """Log odds by bit and context, as they were before ``seen`` occurrences of the string."""
        same, other = sums[..., 1:], sums[..., :-1] - sums[..., 1:]
        odds = np.log((np.maximum(same - seen, 0) + PRIOR) / (other + PRIOR))
        return odds.swapaxes(1, 2) * (2 * bits - 1)[..., None]

    def mixture(self, inputs: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return np.einsum("...k,...k->...", inputs, self.weights[gate])

    def classes(self, odds: np.ndarray) -> np.ndarray:
        return np.clip(np.rint(2 * odds) + CLASSES // 2, 0, CLASSES - 1).astype(np.int64)

    def log10(self, strings: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Log probability of each string's last byte after the others."""
        gate, bits = _bits(strings)
        odds = self.mixture(self.inputs(sums, bits), gate)
        p = _squash(odds)
        if self.refined is not None:
            p = (p + self.refined[gate, self.classes(odds)]) / 2
        return np.log10(np.where(bits == 1, p, 1 - p)).sum(axis=1)


def learn(totals: DataFrame) -> Model:
    """A model from ``key, n, sums``: the distinct strings of the training texts, their counts and those of their contexts.

    What reaches the driver is of fixed size: the weights and the refining table.
    """
    sc = totals.sparkSession.sparkContext
    model = Model(np.full((256, ORDER + 1), 0.25))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, total = Model(np.full((256, ORDER + 1), 0.25)), 0.0
        for batch in batches:
            strings, n, sums = _strings(batch)
            total += n.sum()
            for i in range(0, len(strings), 256):
                gate, bits = _bits(strings[i : i + 256])
                x = own.inputs(sums[i : i + 256], bits, seen=1)
                times = np.broadcast_to(n[i : i + 256, None], bits.shape)
                step = np.zeros_like(own.weights)
                np.add.at(step, gate, ((bits - _squash(own.mixture(x, gate))) * times)[..., None] * x)
                own.weights += RATE * step / (np.bincount(gate.ravel(), times.ravel(), minlength=256)[:, None] + 20)
        yield pa.RecordBatch.from_arrays([pa.array([total]), pa.array([own.weights.ravel()], pa.list_(pa.float64()))], names=["n", "weights"])

    learned = [r for r in totals.mapInArrow(train, "n double, weights array<double>").select("n", F.posexplode("weights").alias("at", "w")).groupBy("at").agg((F.sum(F.col("n") * F.col("w")) / F.nullif(F.sum("n"), F.lit(0.0))).alias("w")).collect() if r.w is not None]
    for r in learned:
        model.weights.flat[r["at"]] = r.w
    mixed = sc.broadcast(model)

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = mixed.value, np.zeros((2, 256, CLASSES))
        for batch in batches:
            strings, n, sums = _strings(batch)
            gate, bits = _bits(strings)
            np.add.at(seen, (bits, gate, own.classes(own.mixture(own.inputs(sums, bits, seen=1), gate))), np.broadcast_to(n[:, None], bits.shape))
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen.flat[used])], names=["cell", "n"])

    seen = np.zeros((2, 256, CLASSES))
    for r in totals.mapInArrow(refine, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        seen.flat[r.cell] = r.n
    centre = _squash((np.arange(CLASSES) - CLASSES // 2) / 2)
    model.refined = (seen[1] + 20 * centre) / (seen.sum(axis=0) + 20)
    return model


class Lookup:
    """Values by 64-bit key, for arrays of keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self._keys, self._values = keys[order], values[order]
        self._shift = np.uint64(64 - max(10, int(4 * len(keys)).bit_length()))
        self._guess = np.zeros(1 << int(np.uint64(64) - self._shift), dtype=np.int32)
        self._guess[self._place(self._keys)] = np.arange(len(keys))

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        at = self._guess[self._place(keys)]
        other = np.flatnonzero(self._keys[at] != keys)
        at[other] = np.searchsorted(self._keys, keys[other])
        return self._values[at]


SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, n_bytes long, bits_per_byte double"


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Two log10 probabilities of each text, see ``SCORES``, learned from rows that are not ``held_out``.

    ``base_score`` takes each lower-case word, and the end of the text, by its
    smoothed frequency; ``n_known`` counts those that training texts have.
    ``score`` is the mixing model's, for the lower-case text and its end;
    ``bits_per_byte`` is the same in bits, spread over the ``n_bytes`` of the
    text and its end. A null text is an empty one. Repeated rows all come back.
    """
    work = Workspace(docs.sparkSession, "scores")
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // BLOCK_BYTES))
    block = F.pmod(F.xxhash64("doc_id", F.substring("text", 1, 100)), F.lit(blocks))
    dealt = docs.select(block.alias("block"), F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))

    counted = dealt.select("block", "text", "held_out").groupBy("block").applyInArrow(_count_block, "block long, is_word boolean, key long, n long")
    counted = work.keep(counted.withColumn("n", F.sum("n").over(Window.partitionBy("key", "is_word"))), "counted")
    totals = counted.groupBy("is_word", "key").agg(F.max("n").alias("n"))
    strings = work.keep(totals.where("not is_word").select("key", "n"), "strings")
    strings = work.keep(with_context_sums(strings), "contexts")
    model = docs.sparkSession.sparkContext.broadcast(learn(strings.where("n > 0")))

    def value(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, _, sums = _strings(batch)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(model.value.log10(keys, sums))], names=["key", "value"])

    known = counted.where("is_word and n > 0").groupBy("key").agg(F.max("n").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    n_all, n_distinct = int(known[0]), int(known[1])
    words = counted.where("is_word").select("block", "is_word", "key", F.col("n").cast("double").alias("value"))
    scored = counted.where("not is_word").select("block", "is_word", "key").join(strings.mapInArrow(value, "key long, value double"), "key")
    values = words.unionByName(scored)

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        is_word, keys, numbers = (found[c].to_numpy() for c in ("is_word", "key", "value"))
        count, string = Lookup(keys[is_word], numbers[is_word]), Lookup(keys[~is_word], numbers[~is_word])
        out = []
        for batch in pieces(texts.to_batches()):
            data, borders = utf8(batch.column("text"))
            data = LOWER[data]
            hashes, found_words = _word_hashes(data, borders)
            log = lambda c: np.log10((c + 0.5) / (n_all + 0.5 * (n_distinct + 1)))
            c, end = count[hashes], count[np.array([END_WORD])]
            codes, ends = byte_strings(data, borders)
            model_score = row_sums(string[codes.view(np.int64)], ends)
            columns = [
                batch.column("doc_id"), batch.column("held_out"), pa.array(found_words.count + 1),
                pa.array(row_sums(c > 0, found_words.first) + int(end[0] > 0)), pa.array(np.full(batch.num_rows, n_all)),
                pa.array(row_sums(log(c), found_words.first) + log(end)), pa.array(model_score),
                pa.array(np.diff(borders)), pa.array(-model_score * np.log2(10) / np.diff(ends)),
            ]
            out.append(pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in SCORES.split(", ")]))
        return pa.Table.from_batches(out)

    return dealt.groupBy("block").cogroup(values.groupBy("block")).applyInArrow(score, SCORES)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document, learned from four fifths of them by a checksum of the id."""
    return score_texts(read_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
