"""Quality rules as a short-circuit cascade.

A document is kept if it passes every rule. The base rule needs word counts
and repeats, which every document gets. The other rules run one after
another, each only over the documents that no earlier rule rejected. Their
order comes from a sample: the rule that rejects most documents per second of
its work goes first. The order changes the cost, never the verdict.

Words are runs of bytes other than space and the control characters from tab
to carriage return. A null text has no words and fails the base rule. Rows
are judged one by one, so repeated rows get the same verdict twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexwatch.llm.text import IS_GAP, StringHashes, Words, pieces, read_table, repeated, row_sums, utf8

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Documents that the order of the rules is estimated on.
SAMPLE_ROWS = 500

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean"
)

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITAL = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_SMALL = (np.arange(256) >= 97) & (np.arange(256) <= 122)
_LETTER = _CAPITAL | _SMALL | (np.arange(256) >= 128)


class Texts:
    """Some texts with their words, as the rules see them."""

    def __init__(self, column: pa.Array):
        self.column = column
        self.data, self.borders = utf8(column)
        self.words = Words(self.data, self.borders)

    def count(self, table: np.ndarray) -> np.ndarray:
        """Bytes of each text for which ``table`` is true."""
        return row_sums(table[self.data], self.borders)


def base_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Characters in words, symbols, repeated lines and words in repeated 3-word windows."""
    data, words, n = texts.data, texts.words, len(texts.borders) - 1
    hashes = StringHashes(data)
    breaks = np.flatnonzero(data == 10)
    line_start = np.unique(np.concatenate([texts.borders[:-1], breaks + 1]))
    row = np.searchsorted(texts.borders, line_start, side="right") - 1
    line_end = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, line_start)], np.append(texts.borders, len(data))[row + 1])
    has_word = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    row, line_start, line_end = row[has_word], line_start[has_word], line_end[has_word]
    salt = np.uint64(0x9E3779B97F4A7C15)
    _, dup_line = repeated(hashes.of(line_start, line_end) ^ (row.astype(np.uint64) * salt))

    word = hashes.of(words.start, words.end)
    in_repeat = np.zeros(len(word), dtype=bool)
    if len(word) > 2:
        window = (word[:-2] * salt + word[1:-1]) * salt + word[2:]
        whole = words.row[:-2] == words.row[2:]
        at = np.flatnonzero(whole)
        often, _ = repeated(window[at] ^ (words.row[at].astype(np.uint64) * salt))
        for i in range(3):
            in_repeat[at[often] + i] = True
    return {
        "n_words": words.count,
        "word_chars": texts.count(~IS_GAP & ((np.arange(256) & 0xC0) != 0x80)),
        "n_symbols": texts.count(_SYMBOL),
        "n_dup_lines": np.bincount(row[dup_line], minlength=n),
        "n_repeat_words": np.bincount(words.row[in_repeat], minlength=n),
    }


def _too_many_symbols(texts: Texts) -> np.ndarray:
    return 10 * texts.count(_SYMBOL) > texts.words.count


def _odd_word_length(texts: Texts) -> np.ndarray:
    chars = texts.count(~IS_GAP & ((np.arange(256) & 0xC0) != 0x80))
    return (chars < 2 * texts.words.count) | (chars > 20 * texts.words.count)


def _few_words_with_letters(texts: Texts) -> np.ndarray:
    letters = np.concatenate([[0], np.cumsum(_LETTER[texts.data])])
    with_letter = letters[texts.words.end] > letters[texts.words.start]
    return 10 * np.bincount(texts.words.row[with_letter], minlength=len(texts.words.count)) < 7 * texts.words.count


def _mostly_capitals(texts: Texts) -> np.ndarray:
    return texts.count(_CAPITAL) > texts.count(_SMALL | (np.arange(256) >= 128))


def _mostly_repeated_lines(texts: Texts) -> np.ndarray:
    counts = base_counts(texts)["n_dup_lines"]
    return 2 * counts > texts.count(np.arange(256) == 10) + 1


#: Each rule takes texts and says which it rejects.
RULES: dict[str, Callable[[Texts], np.ndarray]] = {
    "symbols": _too_many_symbols,
    "word_length": _odd_word_length,
    "letters": _few_words_with_letters,
    "capitals": _mostly_capitals,
    "repeated_lines": _mostly_repeated_lines,
}


def rule_order(sample: Iterable[str | None]) -> list[str]:
    """The rules' names by rejections per second over ``sample``, most first."""
    texts = Texts(pa.array(list(sample), pa.string()))
    gain = {}
    for name, rule in RULES.items():
        began = time.perf_counter()
        rejected = int(rule(texts).sum())
        gain[name] = (rejected + 0.5) / max(time.perf_counter() - began, 1e-9)
    return sorted(gain, key=gain.get, reverse=True)


def judge(docs: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Counts and verdict for each document, see ``SCHEMA``; other columns are ignored.

    ``order`` gives the rules' names; by default it comes from a sample. An
    empty table gives an empty result.
    """
    if order is None:
        n = docs.count()
        chosen = F.xxhash64("doc_id", F.lit("rules")) % F.lit(max(1, n // SAMPLE_ROWS)) == 0
        order = rule_order(r[0] for r in docs.where(chosen).select("text").limit(SAMPLE_ROWS).collect())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = Texts(batch.column("text"))
            counts = base_counts(texts)
            n = counts["n_words"]
            failed = (n < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n)
            left = np.flatnonzero(~failed)
            for name in order:
                if not len(left):
                    break
                rejected = RULES[name](Texts(texts.column.take(pa.array(left))))
                left = left[~rejected]
            kept = np.zeros(len(n), dtype=bool)
            kept[left] = True
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts.values()), pa.array(failed), pa.array(kept)],
                names=["doc_id", *counts, "base_failed", "kept"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it."""
    return judge(read_table(spark, folder, "documents"))
