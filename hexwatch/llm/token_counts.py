"""Token counts under a unigram vocabulary, without the tokens themselves.

For each word an Aho-Corasick automaton lists all vocabulary pieces in it by
their end. Dynamic programming then carries, for each position, the best
score of a split that ends there and how many pieces it has. Ties follow the
usual unigram tokenizer: of equal scores the longest last piece wins. A
character that no piece covers scores ten below the least likely piece and
counts as one token, together with such neighbours.

Splits never cross a space, so a word's count is worked out once per Python
worker and then looked up.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexwatch.llm.text import pieces, read_table

#: Stands for a space, as the first character of a word.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0
#: Words whose counts a worker remembers; later ones are worked out each time.
REMEMBERED_WORDS = 1_000_000


def zipf_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece model in rank order, with log probabilities by Zipf's law.

    Public piece files list merges by rank and not by probability; a piece's
    probability is taken as proportional to 1 / (rank + 3).
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    kept = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (rank + 3) for rank in range(len(kept))))
    return [(piece, -math.log(rank + 3) - total) for rank, piece in enumerate(kept)]


class PieceCounts(dict):
    """Tokens of each word, worked out at first use."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        n = self.count(SPACE + word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = n
        return n

    def count(self, word: str) -> int:
        """Tokens of the best split of ``word``."""
        size = len(word)
        best, count, unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        matches = self._pieces.iter(word)
        at, found = next(matches, (size, None))
        for end in range(1, size + 1):
            top, start, single = -math.inf, end - 1, False
            while at == end - 1:  # the longest piece comes first
                length, score = found
                if best[end - length] + score > top:
                    top, start = best[end - length] + score, end - length
                single |= length == 1
                at, found = next(matches, (size, None))
            if not single and best[end - 1] + self._unknown > top:
                best[end], unknown[end] = best[end - 1] + self._unknown, True
                count[end] = count[end - 1] + (not unknown[end - 1])
            else:
                best[end], count[end] = top, count[start] + 1
        return count[size]


@lru_cache(maxsize=1)
def _counts(model_file: str) -> PieceCounts:
    return PieceCounts(zipf_vocabulary(model_file))


def words_of(text: str) -> list[str]:
    """The words that a text splits into, each without the space before it."""
    text = text.replace(SPACE, " ")
    return text.removeprefix(" ").split(" ") if text else []


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_tokens, n_chars`` for each row.

    Null and empty texts have no tokens. Rows are counted one by one, so
    repeated rows repeat and an empty table gives an empty result. The
    vocabulary file must be readable on every worker.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counts(model_file)
        for batch in pieces(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            n = [sum(map(counts.__getitem__, words_of(text))) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(map(len, texts), pa.int64())], names=["doc_id", "n_tokens", "n_chars"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long, n_chars long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the 32,000-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return count_tokens(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
