"""Removed word passages against brute force over all windows of 35 words."""

import hashlib
import random
import re
from collections import Counter

import pytest

from hexwatch.llm import passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(docs):
    words = [WORD.findall(t or "") for _, t in docs]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    out = []
    for (d, _), w in zip(docs, words, strict=True):
        gone = [False] * len(w)
        for i in range(len(w) - 34):
            if seen[tuple(w[i : i + 35])] > 1:
                gone[i : i + 35] = [True] * 35
        left = " ".join(x for x, g in zip(w, gone, strict=True) if not g)
        out.append((d, len(w), sum(gone), hashlib.sha256(left.encode()).hexdigest(), left))
    return sorted(out, key=str)


def made_up():
    """Made up for the test: passages of about the least length at any offset, loops, copies, odd rows."""
    rng = random.Random(3)
    words = lambda n: [rng.choice("a b c d e é ß A 9  x".split(" ")) for _ in range(n)]
    shared = [words(n) for n in (34, 35, 36, 52, 53, 90, 400)]
    docs = []
    for i in range(150):
        part = rng.choice(shared)
        text = words(rng.randint(0, 60)) + part[rng.randint(0, 3) :] + words(rng.randint(0, 40)) + rng.choice(shared)[: rng.randint(30, 60)]
        docs.append((i, rng.choice([" ", "\n", " \t "]).join(text)))
    docs += [(200, None), (201, ""), (202, " \n"), (203, "z " * 35), (204, "y " * 36), (205, "x y z " * 30), (206, " ".join(words(40_000) + shared[5]))]
    return docs + [docs[3], (3, "other"), (None, docs[4][1]), (207, docs[5][1])]


@pytest.mark.parametrize("pack_bytes", [1 << 23, 5000])
def test_equals_brute_force(spark, monkeypatch, pack_bytes):
    monkeypatch.setattr(passages, "PACK_BYTES", pack_bytes)
    docs = made_up()
    frame = spark.createDataFrame([(*r, 1, 2) for r in docs], "doc_id long, text string, pack int, shard int")
    rows = passages.remove_passages(frame).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_sha256, r.kept) for r in rows), key=str) == brute_force(docs)
    assert all(sum(s.n for s in r.repeats) == r.n_removed for r in rows)


def test_empty_table(spark):
    assert passages.remove_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
