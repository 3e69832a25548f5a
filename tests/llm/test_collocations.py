"""Phrases of each language against plain counting of all phrases."""

import random
import re
from collections import Counter

import numpy as np

from hexwatch.llm import collocations

CAPITALS = {c: c + 32 for c in range(65, 91)}


def brute_force(docs, top=2000):
    f, n = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(CAPITALS)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {p: a for p, a in f.items() if a >= 10 and len(p) > 2}
    out = {}
    for (lang, *words), a in found.items():
        if any(100 * b >= 50 * a for (other, *longer), b in found.items() if other == lang and len(longer) > len(words) == 2 and words in (longer[:2], longer[1:])):
            continue
        cuts = [(f[lang, *words[:k]], f[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted((lang, i, p.decode(), -a, l, r, n[lang], -s) for lang, rows in out.items() for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], start=1))


def made_up():
    """Made up for the test: few words in many orders, set phrases, all kinds of gaps, odd rows."""
    rng = random.Random(8)
    words = "a b C d e É é ß the of-the x's 9 (q) zz".split()
    fixed = ["new york", "New York city", "é é é", "one two\tthree", "one  two, three"]
    docs = []
    for i in range(400):
        parts = [rng.choice(words) if rng.random() < 0.8 else rng.choice(fixed) for _ in range(rng.randint(0, 40))]
        docs.append((rng.choice(["en", "fr", None, "und"]), "".join(p + rng.choice([" ", "  ", "\t", ". ", "\n", " ", " "]) for p in parts)))
    return docs + [("en", None), ("en", ""), ("de", ". \n"), (None, None), ("xx", "la " * 5000)] + docs[:20]


def found(spark, docs):
    frame = spark.createDataFrame([(*r, 1, 2, 3) for r in docs], "lang string, text string, word int, n int, phrase int")
    return sorted(map(tuple, collocations.collocations(frame).collect()))


def test_equals_plain_counting(spark):
    docs = made_up()
    assert found(spark, docs) == brute_force(docs)


def test_words_that_are_language_names(spark):
    """Made up for the test: each language's texts hold the names of all languages as words."""
    rng = random.Random(3)
    names = ["de", "en", "und", "fr"]
    docs = [(lang, " ".join(rng.choices(names, k=60))) for lang in names for _ in range(5)]
    assert found(spark, docs) == brute_force(docs)


def test_several_tries_full_filters_and_short_lists(spark, monkeypatch):
    for name, value in {"TRIE_PHRASES": 200, "FILTER_BITS": 7, "GATHERED": 300, "TOP": 25}.items():
        monkeypatch.setattr(collocations, name, value)
    docs = made_up()
    assert found(spark, docs) == brute_force(docs, top=25)


def test_more_tries_read_the_texts_no_more_often(spark, monkeypatch):
    def rows_read(trie_phrases):
        read = spark.sparkContext.accumulator(0)

        def reading(batches):
            for batch in batches:
                read.add(batch.num_rows)
                yield batch

        monkeypatch.setattr(collocations, "TRIE_PHRASES", trie_phrases)
        docs = spark.createDataFrame(made_up(), "lang string, text string").mapInArrow(reading, "lang string, text string")
        collocations.collocations(docs).collect()
        return read.value

    assert rows_read(20) == rows_read(1 << 18) > 0


def test_trie_counts_phrases():
    rng = np.random.default_rng(1)
    keys = rng.integers(1, 400, (30_000, 3)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    size = rng.integers(2, 4, len(keys))
    keys[size == 2, 2] = 0
    keys = np.unique(keys, axis=0)
    size = np.where(keys[:, 2] == 0, 2, 3)
    total = np.zeros(len(keys), dtype=np.int64)
    text = rng.integers(1, 402, 20_000).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    joined = rng.random(len(text)) < 0.9
    joined[-1] = False
    collocations.Trie(keys, size).count(text, joined, np.arange(len(text)), total)
    expected = Counter()
    for i in range(len(text)):
        if joined[i]:
            expected[text[i], text[i + 1], 0] += 1
            if joined[i + 1]:
                expected[text[i], text[i + 1], text[i + 2]] += 1
    assert total.tolist() == [expected[tuple(k)] for k in keys]


def test_empty_table(spark):
    assert found(spark, []) == []
