"""Phrases whose words occur together more often than apart, by language.

Words are counted first. A phrase can only be frequent if its parts are, so a
pass over the texts gathers the pairs of frequent words, and another the
triples whose pairs are both frequent. In these passes a word is known by 32
bits and counts stop at ``LEAST``: their totals say which phrases may reach
``LEAST``, and leave none out.

These candidates are dealt into slices of bounded size by their first two words,
and so are the places of the texts where one may begin. A task makes a
double-array trie of a slice's candidates, moves many places through it at
once, word by word, and counts the states that end a phrase. However many
candidates there are, that takes one more pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexwatch.llm.text import LOWER, StringHashes, Words, mix, pieces, read_table, utf8
from hexwatch.llm.workspace import Workspace

#: Occurrences that a phrase needs.
LEAST = 10
#: A phrase goes if a longer one makes up this percentage of its occurrences.
SHARE = 50
#: Phrases listed for a language.
TOP = 2000
#: Phrases in one trie, about; more take further tries.
TRIE_PHRASES = 1 << 15
#: Keys that a task gathers before it passes them on.
GATHERED = 1 << 21
#: Bits of the filters for frequent words and pairs. Their size is fixed; a fuller one lets more candidates through.
FILTER_BITS = 27

UNKNOWN_LANGUAGE = "und"

#: A phrase ends at these characters, a word at space and tab too.
IS_BREAK = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\f\r", np.uint8))
IS_GAP = IS_BREAK | np.isin(np.arange(256), [9, 32])
_WORD_GAP = r"[ \t.,;:!?\n\x0B\f\r]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_HALF = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)


def _in_language(word: np.ndarray, language: pa.Array, row: np.ndarray) -> np.ndarray:
    """Hashes of words that differ by language. The language is mixed once more, as it may be a word itself."""
    data, borders = utf8(language)
    return mix(word ^ mix(StringHashes(data).of(borders[:-1], borders[1:]))[row])


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, word, n`` with the hash that :func:`_words` gives the word."""
    for batch in batches:
        data, borders = utf8(batch.column("word"))
        key = _in_language(StringHashes(data).of(borders[:-1], borders[1:]), batch.column("lang"), np.arange(batch.num_rows))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(key.view(np.int64))], names=["lang", "word", "n", "key"])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some texts at a time, a hash of each word, and whether the next word belongs to the same piece."""
    for batch in pieces(batches):
        data, borders = utf8(batch.column("text"))
        data = LOWER[data]
        words = Words(data, borders, IS_GAP)
        if len(words.start):
            breaks = np.append(0, np.cumsum(IS_BREAK[data]))
            joined = np.append((words.row[1:] == words.row[:-1]) & (breaks[words.start[1:]] == breaks[words.end[:-1]]), False)
            yield _in_language(StringHashes(data).of(words.start, words.end), batch.column("lang"), words.row), joined


def _bit(key: np.ndarray, bits: int) -> np.ndarray:
    return mix(key) >> np.uint64(64 - bits)


def _filter(keys: DataFrame) -> Broadcast:
    """A bit for each ``key``, sent to all tasks. The bits are set on the workers, and of fixed size in all."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = _bit(batch.column("key").to_numpy().view(np.uint64), FILTER_BITS)
            mask = np.uint64(1) << (bit & np.uint64(63))
            yield pa.RecordBatch.from_arrays([pa.array((bit >> np.uint64(6)).view(np.int64)), pa.array(mask.view(np.int64))], names=["at", "mask"])

    found = keys.select("key").mapInArrow(bits, "at long, mask long").groupBy("at").agg(F.bit_or("mask").alias("mask")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
    out[found["at"].to_numpy()] = found["mask"].to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(out)


def _passes(found: Broadcast, key: np.ndarray) -> np.ndarray:
    bit = _bit(key, (64 * len(found.value)).bit_length() - 1)
    return (found.value[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) > 0


def _gathered(keys: Iterator[tuple[np.ndarray, np.ndarray]], most: int) -> Iterator[pa.RecordBatch]:
    """Distinct (pair, third) keys with their counts up to ``LEAST``, for about ``most`` keys at a time."""

    def batch() -> pa.RecordBatch:
        pair, third = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.lexsort((third, pair)) if third.any() else np.argsort(pair)
        pair, third = pair[order], third[order]
        first = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (third[1:] != third[:-1])))
        n = np.minimum(np.diff(np.append(first, len(pair))), LEAST)
        return pa.RecordBatch.from_arrays([pa.array(pair[first].view(np.int64)), pa.array(third[first].astype(np.int64)), pa.array(n.astype(np.int32))], names=["pair", "third", "n"])

    held, size = [], 0
    for pair, third in keys:
        held.append((pair, third))
        size += len(pair)
        if size >= most:
            yield batch()
            held, size = [], 0
    if size:
        yield batch()


def _pairs(key: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """The pair of words that starts at each position but the last, by 32 bits of each."""
    return (key[:-1] & ~_LOW) | (key[1:] >> _HALF)


def candidates(texts: DataFrame, words: DataFrame, work: Workspace) -> DataFrame:
    """``lang, phrase, size, first, second, third``: phrases of 2 and 3 words that may occur ``LEAST`` times, with their words' keys."""
    frequent = _filter(words)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def keys() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for key, joined in _words(batches):
                known = _passes(frequent, key)
                pair = _pairs(key, joined)[joined[:-1] & known[:-1] & known[1:]]
                yield pair, np.zeros(len(pair), np.uint64)

        return _gathered(keys(), GATHERED)

    schema = "pair long, third long, n int"
    enough = F.sum("n") >= LEAST
    twos = texts.mapInArrow(pairs, schema).groupBy("pair").agg(enough.alias("enough")).where("enough").select("pair")
    twos = work.keep(twos, "pairs")
    frequent_pairs = _filter(twos.withColumnRenamed("pair", "key"))

    def triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def keys() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for key, joined in _words(batches):
                pair = _pairs(key, joined)
                known = joined[:-1] & _passes(frequent_pairs, pair)
                both = np.flatnonzero(known[:-1] & known[1:])
                yield pair[both], key[both + 2] >> _HALF

        return _gathered(keys(), GATHERED)

    threes = texts.mapInArrow(triples, schema).groupBy("pair", "third").agg(enough.alias("enough")).where("enough").select("pair", "third")
    found = twos.withColumn("third", F.lit(None).cast("long")).unionByName(threes)
    low = F.lit(0xFFFFFFFF)
    found = found.select(F.shiftrightunsigned("pair", 32).alias("half1"), F.col("pair").bitwiseAND(low).alias("half2"), F.col("third").alias("half3"))
    # Words that share 32 bits all come in; their phrases are told apart when counted.
    half = F.shiftrightunsigned("key", 32)
    for i in (1, 2, 3):
        word = words.select(F.col("lang").alias(f"lang{i}"), F.col("word").alias(f"word{i}"), F.col("key").alias(f"key{i}"), half.alias(f"half{i}"))
        found = found.join(word, f"half{i}", "left" if i == 3 else "inner")
    found = found.where("lang1 = lang2 and (half3 is null or lang2 = lang3)")
    return found.select(
        F.col("lang1").alias("lang"), F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), F.when(F.col("key3").isNull(), 2).otherwise(3).alias("size"),
        F.col("key1").alias("first"), F.col("key2").alias("second"), F.col("key3").alias("third"),
    )


class Trie:
    """Phrases as a double-array trie.

    A word is its number in the trie's vocabulary, spelt as three symbols of 8
    bits. State s goes to ``base[s] + symbol`` if ``check`` has s there.
    """

    def __init__(self, phrases: np.ndarray, size: np.ndarray):
        """``phrases`` has a row of three word keys for each phrase; those of two words have a ``size`` of 2."""
        used = np.arange(3) < size[:, None]
        self.vocabulary = np.unique(phrases[used])
        codes = np.where(used, np.searchsorted(self.vocabulary, phrases), 0)
        symbols = np.stack([codes >> 16, codes >> 8 & 255, codes & 255], axis=2).astype(np.uint8).reshape(len(phrases), 9)
        order = np.lexsort(symbols.T[::-1])
        symbols, size = symbols[order], size[order]

        # Nodes are numbered level by level; node 0 is the root.
        parents, marks, node, count = [], [], np.zeros(len(phrases), np.int64), 1
        last = np.zeros(len(phrases), np.int64)
        for level in range(9):
            on = np.flatnonzero(size * 3 > level)
            if len(on):
                new = np.append(True, (node[on][1:] != node[on][:-1]) | (symbols[on, level][1:] != symbols[on, level][:-1]))
                parents.append(node[on][new])
                marks.append(symbols[on, level][new])
                node[on] = count + np.cumsum(new) - 1
                count += int(new.sum())
                last[on] = node[on]
        slot, base = self._place(np.concatenate([[0], *parents]), np.concatenate([[0], *marks]))
        self.base, self.check, self.phrase = (np.full(slot.max() + 257, x, dtype=np.int32) for x in (0, -1, -1))
        self.base[slot] = base
        self.check[slot[1:]] = slot[np.concatenate(parents)] if parents else 0
        self.phrase[slot[last]] = order
        self.root = int(slot[0])

    @staticmethod
    def _place(parent: np.ndarray, mark: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A slot for each node, and a base for its children, so that no two nodes share a slot."""
        n = len(parent)
        rng = np.random.default_rng(0)
        order = np.argsort(parent[1:], kind="stable") + 1
        heads, first, width = np.unique(parent[order], return_index=True, return_counts=True)
        wide = width > 32
        slots = 256 * (int(wide.sum()) + 2) + 2 * n
        taken, owner = np.zeros(slots, bool), np.zeros(slots, np.int64)
        slot, base = np.zeros(n, np.int64), np.zeros(n, np.int64)

        def put(group: np.ndarray, at: np.ndarray) -> None:
            base[heads[group]] = at
            own = np.repeat(np.arange(len(group)), width[group])
            child = order[np.arange(len(own)) + np.repeat(first[group] - np.cumsum(width[group]) + width[group], width[group])]
            slot[child] = at[own] + mark[child]
            taken[slot[child]] = True

        put(np.flatnonzero(wide), 256 * np.arange(wide.sum()))
        for k in range(32, 1, -1):
            left = np.flatnonzero(width == k)
            while len(left):
                at = rng.integers(0, slots - 256, len(left))
                where = at[:, None] + mark[order[first[left][:, None] + np.arange(k)]]
                owner[where] = np.arange(len(left))[:, None]
                free = (~taken[where] & (owner[where] == np.arange(len(left))[:, None])).all(axis=1)
                put(left[free], at[free])
                left = left[~free]
        # The root and only children fit anywhere.
        single = np.flatnonzero(width == 1)
        free = np.flatnonzero(~taken[256:])[: len(single) + 1] + 256
        put(single, free[1:] - mark[order[first[single]]])
        slot[0] = free[0]
        return slot, base

    def count(self, key: np.ndarray, joined: np.ndarray, at: np.ndarray, total: np.ndarray, times: np.ndarray | None = None) -> None:
        """Add the phrases that start at positions ``at`` of some words to ``total``, by number. Each position counts once, or so many ``times``."""
        state = np.full(len(at), self.root, dtype=np.int32)
        times = np.ones(len(at), dtype=np.int64) if times is None else times
        for word in range(3):
            if word:
                on = joined[at + word - 1]
                at, state, times = at[on], state[on], times[on]
            code = np.minimum(np.searchsorted(self.vocabulary, key[at + word]), len(self.vocabulary) - 1)
            on = self.vocabulary[code] == key[at + word]
            at, state, code, times = at[on], state[on], code[on], times[on]
            for shift in (16, 8, 0):
                to = self.base[state] + (code >> shift & 255)
                on = self.check[to] == state
                at, state, code, times = at[on], to[on], code[on], times[on]
            phrase = self.phrase[state]
            np.add.at(total, phrase[phrase >= 0], times[phrase >= 0])


def _phrase_key(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    """One hash for the words of a phrase; ``third`` is 0 in those of two words."""
    return mix(first ^ mix(second ^ mix(third)))


def _dealt(words: np.ndarray, n: np.ndarray, slices: int, kind: int) -> pa.RecordBatch:
    """Three rows of word keys and their counts as ``DEALT``: one row for each slice, in which they are arrays."""
    part = (mix(words[0] ^ mix(words[1])) % np.uint64(slices)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    found, first = np.unique(part[order], return_index=True)
    borders = pa.array(np.append(first, len(part)).astype(np.int32))
    arrays = [pa.ListArray.from_arrays(borders, pa.array(c[order].view(np.int64))) for c in (*words, n)]
    return pa.RecordBatch.from_arrays([pa.array(2 * found + kind), *arrays], names=["place", "first", "second", "third", "n"])


DEALT = "place long, first array<long>, second array<long>, third array<long>, n array<long>"


def _windows(texts: DataFrame, known: Broadcast, slices: int) -> DataFrame:
    """Words in a row that may begin with a phrase whose key is ``known``, and how often a task met them, as ``DEALT``.

    ``third`` is 0 unless all three may be a phrase.
    """

    def distinct(held: list[np.ndarray]) -> pa.RecordBatch:
        words = np.concatenate(held, axis=1)
        words = words[:, np.argsort(_phrase_key(*words))]
        first = np.flatnonzero(np.append(True, (words[:, 1:] != words[:, :-1]).any(axis=0)))
        return _dealt(words[:, first], np.diff(np.append(first, words.shape[1])), slices, 1)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for key, joined in _words(batches):
            at = np.flatnonzero(joined)
            at = at[_passes(known, _phrase_key(key[at], key[at + 1], np.zeros(len(at), np.uint64)))]
            third = np.where(joined[at + 1], key[np.minimum(at + 2, len(key) - 1)], np.uint64(0))
            third[~_passes(known, _phrase_key(key[at], key[at + 1], third))] = 0
            held.append(np.stack([key[at], key[at + 1], third]))
            size += len(at)
            if size >= GATHERED // 4:
                yield distinct(held)
                held, size = [], 0
        if size:
            yield distinct(held)

    return texts.mapInArrow(windows, DEALT)


def _count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``first, second, third, a`` of the phrases found, from rows in order of ``place``: each slice's phrases, then its windows."""

    def rows() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for batch in batches:
            for i, place in enumerate(batch.column("place").to_pylist()):
                *words, n = (batch.column(c)[i].values.to_numpy() for c in ("first", "second", "third", "n"))
                yield place, np.stack(words, axis=1).view(np.uint64), n

    for _, parts in groupby(rows(), key=lambda row: row[0] // 2):
        phrases, trie = [], None
        for place, words, n in parts:
            if place % 2 == 0:
                phrases.append(words)
            elif phrases:
                if trie is None:
                    keys = np.concatenate(phrases)
                    trie, total = Trie(keys, np.where(keys[:, 2] == 0, 2, 3)), np.zeros(len(keys), dtype=np.int64)
                joined = np.stack([np.ones(len(n), bool), words[:, 2] != 0, np.zeros(len(n), bool)], axis=1)
                trie.count(words.ravel(), joined.ravel(), 3 * np.arange(len(n)), total, n)
        if trie is not None:
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([*(pa.array(k.view(np.int64)) for k in keys[found].T.copy()), pa.array(total[found])], names=["first", "second", "third", "a"])


def count_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """The ``phrases`` that occur ``LEAST`` times, with the number of their occurrences, ``a``.

    The texts are read once. Their windows go to the slice that holds the
    phrases with the same two first words, where a trie finds them.
    """
    slices = max(8 * texts.sparkSession.sparkContext.defaultParallelism, -(-phrases.count() // TRIE_PHRASES))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (np.stack([batch.column(c).to_numpy().view(np.uint64) for c in ("first", "second", "third")]) for batch in batches if batch.num_rows)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.RecordBatch.from_arrays([pa.array(_phrase_key(*w).view(np.int64))], names=["key"]) for w in words(batches))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_dealt(w, np.zeros(w.shape[1], np.int64), slices, 0) for w in words(batches))

    keys = phrases.select("first", "second", F.coalesce("third", F.lit(0)).alias("third")).distinct()
    rows = keys.mapInArrow(dealt, DEALT).unionByName(_windows(texts, _filter(keys.mapInArrow(hashed, "key long")), slices))
    rows = rows.repartition(slices, F.floor(F.col("place") / 2)).sortWithinPartitions("place")
    a = rows.mapInArrow(_count_slices, "first long, second long, third long, a long").where(F.col("a") >= LEAST)
    counted = phrases.withColumn("last", F.coalesce("third", F.lit(0))).join(a.withColumnRenamed("third", "last"), ["first", "second", "last"])
    return counted.drop("last")


def _score(l: str, r: str) -> Column:
    """A million times a * a / (l * r), rounded down; the products may pass 64 bits."""
    return F.expr(f"(cast(a as decimal(19, 0)) * cast(a as decimal(19, 0)) * 1000000) div (cast({l} as decimal(19, 0)) * cast({r} as decimal(19, 0)))")


def collocations(docs: DataFrame) -> DataFrame:
    """The ``TOP`` phrases of each language, as ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``text`` and ``lang``; a null ``lang`` counts as ``und``, a null
    text as empty. A phrase has 2 or 3 words without a stop or line break
    between them, and occurs at least ``LEAST`` times: ``a``. Its two parts occur
    ``l`` and ``r`` times; of the ways to part it, the one with the lowest score
    counts. ``n`` is the number of words in the language. Repeated rows all count.
    """
    work = Workspace(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    split = texts.select("lang", F.explode(F.split("text", _WORD_GAP)).alias("word")).where("word != ''").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    small = split.groupBy("lang", F.translate("word", _CAPITALS, _SMALL).alias("word")).agg(F.sum("n").alias("n"))
    every = work.keep(small, "words")
    words = work.keep(every.where(F.col("n") >= LEAST).mapInArrow(_keyed, "lang string, word string, n long, key long"), "frequent")

    phrases = work.keep(candidates(texts, words, work), "candidates")
    counted = work.keep(count_phrases(texts, phrases), "counted")

    one = words.select("key", F.col("n").alias("f"))
    two = counted.where("size = 2").select("first", "second", F.col("a").alias("f"))
    first, last = one.toDF("first", "f_first"), one.toDF("end", "f_last")
    pairs = counted.where("size = 2").withColumn("end", F.col("second")).join(first, "first").join(last, "end")
    triples = counted.where("size = 3").withColumn("end", F.col("third")).join(first, "first").join(last, "end")
    triples = triples.join(two.toDF("first", "second", "f_start"), ["first", "second"]).join(two.toDF("second", "third", "f_rest"), ["second", "third"])

    longer = triples.select(F.explode(F.array(F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("third").alias("second")))).alias("pair"), "a")
    longer = longer.groupBy("pair.first", "pair.second").agg(F.max("a").alias("longest"))
    pairs = pairs.join(longer, ["first", "second"], "left").where(F.col("longest").isNull() | (100 * F.col("longest") < SHARE * F.col("a")))

    columns = ["lang", "phrase", "a", "l", "r", "score"]
    pairs = pairs.withColumns({"l": F.col("f_first"), "r": F.col("f_last")}).withColumn("score", _score("l", "r")).select(columns)
    triples = triples.withColumns({"early": _score("f_first", "f_rest"), "late": _score("f_start", "f_last")})
    is_early = F.col("early") <= F.col("late")
    triples = triples.withColumns({
        "l": F.when(is_early, F.col("f_first")).otherwise(F.col("f_start")),
        "r": F.when(is_early, F.col("f_rest")).otherwise(F.col("f_last")),
        "score": F.least("early", "late"),
    }).select(columns)

    # The best of each share of a language's phrases, then the best of all.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    top = pairs.unionByName(triples).withColumn("share", share)
    top = top.withColumn("place", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*best))).where(F.col("place") <= TOP)
    top = top.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= TOP)
    n = every.groupBy("lang").agg(F.sum("n").alias("n"))
    return top.join(n, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of the documents whose words belong together most, by language."""
    return collocations(read_table(spark, folder, "documents"))
