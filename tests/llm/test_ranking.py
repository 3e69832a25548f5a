"""Ranked documents against plain scoring of every document."""

import math
import random
import re
from collections import Counter

from hexwatch.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(CAPITALS))


def brute_force(docs, items):
    bags = [(d, Counter(terms(t))) for d, t in docs]
    n_docs, n_words = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        found = []
        for d, b in bags:
            m = 50 + 50 * b.total() * n_docs // max(1, n_words)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * b[t] // (1000 * b[t] + 20 * m)) for t in set(terms(text)) if b[t])
            if score > 0:
                found.append((-score, d is None, d))
        out += [(item, rank, d, -s) for rank, (s, _, d) in enumerate(sorted(found)[:50], start=1)]
    return out


def made_up():
    """Made up for the test: random words, large groups of copies, copies up to words that no item has, odd rows."""
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdé9") for _ in range(rng.randint(1, 3))) for _ in range(150)]
    text = lambda n: rng.choice(" .-_").join(rng.choice(words) for _ in range(n))
    docs = [(i, text(rng.randint(1, 40))) for i in range(300)]
    docs += [(1000 - i, docs[7][1]) for i in range(120)] + [(2000 + i, docs[8][1] + f" qq{i}") for i in range(70)]
    docs += [(3000, None), (3001, ""), (3002, " ._\n"), (3003, "A ab AB É"), (3, docs[3][1]), (None, docs[7][1]), (3004, text(60_000))]
    rng.shuffle(docs)
    items = [(i, text(rng.randint(1, 12))) for i in range(30)] + [(40, docs[0][1]), (41, None), (42, "zzz"), (None, "ab a")]
    return docs, items


def found(spark, docs, items):
    docs = spark.createDataFrame([(*r, 1, 2) for r in docs], "doc_id long, text string, class int, item int")
    items = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, doc_id int")
    return sorted(map(tuple, ranking.rank_documents(docs, items).collect()), key=str)


def test_equals_plain_scoring(spark):
    docs, items = made_up()
    assert found(spark, docs, items) == sorted(brute_force(docs, items), key=str)


def test_items_in_blocks(spark, monkeypatch):
    docs, items = made_up()
    monkeypatch.setattr(ranking, "ITEM_BYTES", 1000)
    monkeypatch.setattr(ranking, "PRODUCTS", 500)
    assert found(spark, docs, items) == sorted(brute_force(docs, items), key=str)


def test_repeated_items_and_empty_tables(spark):
    docs = [(1, "a b"), (2, "b c"), (3, "c")]
    assert found(spark, docs, [(5, "a"), (5, "a"), (5, "c")]) == sorted(brute_force(docs, [(5, "a c")]), key=str)
    assert found(spark, [], [(5, "a")]) == [] == found(spark, docs, [])
