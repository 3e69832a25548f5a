"""Scores against plain Python, and the mixing model against held-out texts."""

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from hexwatch.llm.context_mixing import Model, byte_strings, context_sums, document_scores, score_texts, with_context_sums
from hexwatch.llm.text import read_table, utf8

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def test_base_scores_equal_plain_python(spark):
    # Made up for the test.
    rows = [(i, t) for i, t in enumerate(["The cat the", "a b", None, "", "É é the\n", "THE the x", "new words only", "a b"])] + [(1, "a b"), (None, "the")]
    held = lambda d: d is not None and d % 3 == 2
    tokens = lambda t: [*WORD.findall((t or "").translate(CAPITALS)), None]
    counts = Counter(w for d, t in rows if not held(d) for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, block int")
    found = score_texts(docs, F.col("doc_id") % 3 == 2).collect()
    expected = [(d, held(d), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), total, round(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens(t)), 9)) for d, t in rows]
    assert sorted([(*r[:5], round(r.base_score, 9)) for r in found], key=str) == sorted(expected, key=str)
    assert all(r.score < 0 for r in found)
    assert sorted((r.n_bytes for r in found)) == sorted(len((t or "").encode()) for _, t in rows)
    assert all(math.isclose(2 ** (-r.bits_per_byte * (r.n_bytes + 1)), 10**r.score) for r in found)
    assert score_texts(docs.limit(0), F.lit(False)).collect() == []


def test_strings_of_texts():
    import pyarrow as pa

    codes, ends = byte_strings(*utf8(pa.array(["ab", "", "xyzuv"])))
    assert [int(c).to_bytes(5, "big") for c in codes] == [b"\xff\xff\xff\xffa", b"\xff\xff\xffab", b"\xff\xffab\xff", b"\xff\xff\xff\xff\xff",
                                                         b"\xff\xff\xff\xffx", b"\xff\xff\xffxy", b"\xff\xffxyz", b"\xffxyzu", b"xyzuv", b"yzuv\xff"]
    assert ends.tolist() == [0, 3, 4, 10]


def test_next_byte_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    model = Model(rng.random((256, 5)), rng.random((256, 33)))
    after = np.uint64(int.from_bytes(b"abcd\0", "big")) + np.arange(256, dtype=np.uint64)
    sums = context_sums(after, rng.integers(0, 9, 256), range(5))
    assert sums.shape == (256, 5, 9)
    assert abs((10 ** model.log10(after, sums)).sum() - 1) < 1e-9


def test_contexts_never_share_counts(spark):
    import pyarrow as pa

    # Random strings, made up for the test: their contexts want more than two million pairs of counts.
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 1 << 40, 300_000))
    n = rng.integers(0, 5, len(keys))
    found = with_context_sums(spark.createDataFrame(pa.table({"key": keys, "n": n}))).toArrow().sort_by("key")
    assert found["key"].to_numpy().tolist() == keys.tolist() and found["n"].to_numpy().tolist() == n.tolist()
    sums = found["sums"].combine_chunks().flatten().to_numpy().reshape(-1, 5, 9)
    for order in range(5):
        for bits in range(9):
            _, group = np.unique((keys & ((1 << 8 * (order + 1)) - 1)) >> (8 - bits), return_inverse=True)
            assert (sums[:, order, bits] == np.bincount(group, n)[group]).all()


def test_model_beats_byte_frequencies_on_held_out_texts(spark, sf01):
    held = {r.doc_id: r.score for r in document_scores(spark, sf01).collect() if r.held_out}
    data = "".join(r.text for r in read_table(spark, sf01, "documents").collect() if r.doc_id in held).translate(CAPITALS).encode()
    frequencies = sum(n * math.log10(n / len(data)) for n in Counter(data).values())
    assert 0.7 * frequencies < sum(held.values()) < 0
