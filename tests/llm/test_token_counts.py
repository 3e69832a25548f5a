"""Token counts against a public tokenizer library given the same vocabulary."""

import os
import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from hexwatch.llm.token_counts import PieceCounts, count_tokens, words_of, zipf_vocabulary


@pytest.fixture(scope="module")
def model_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def library(vocabulary):
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], 0, False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


# Made up for the test.
TEXTS = ["", " ", "   ", "a", "The cat sat, didn't it?", " leading and trailing ", "two  spaces\nand lines\n\n", "naïve café ßß", "日本語 テスト",
         "▁x ▁▁", "\U0001f600\U0001f600 \U0001f600a", "antidisestablishmentarianism " * 50, "\x00\x01 \x02"]


def test_counts_equal_library(spark, model_file):
    vocabulary = zipf_vocabulary(model_file)
    expected = [len(library(vocabulary).encode(t, add_special_tokens=False).ids) for t in TEXTS]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)] + [(99, None, 0)], "doc_id long, text string, n_tokens int")
    found = {r.doc_id: r.n_tokens for r in count_tokens(docs, model_file).collect()}
    assert found == {**dict(enumerate(expected)), 99: 0}
    assert count_tokens(docs.limit(0), model_file).collect() == []


def test_ties_follow_the_library():
    rng = random.Random(1)
    for _ in range(200):
        pieces = {"".join(rng.choices("ab▁c", k=rng.randint(1, 4))) for _ in range(12)}
        vocabulary = [(p, float(-rng.randint(1, 4))) for p in sorted(pieces)]
        counts, other = PieceCounts(vocabulary), library(vocabulary)
        for _ in range(20):
            text = "".join(rng.choices("abcd ", k=12))
            assert sum(counts[w] for w in words_of(text)) == len(other.encode(text, add_special_tokens=False).ids), (vocabulary, text)
