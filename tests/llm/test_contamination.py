"""Benchmark phrases in documents against brute force."""

import hashlib
import random
import re

from hexwatch.llm.contamination import aligned, contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(CAPITALS))


def brute_force(docs, items):
    phrases = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            phrases.setdefault(tuple(w[i : i + 13]), set()).add(item)
    out = []
    for d, text in docs:
        w, hit, found = words(text), set(), set()
        for i in range(len(w)):
            for n in range(1, 14):
                if i + n <= len(w) and tuple(w[i : i + n]) in phrases:
                    hit |= set(range(i, i + n))
                    found |= phrases[tuple(w[i : i + n])]
        names = ",".join(sorted(map(str, found)))
        out.append((d, len(w), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=str)


def test_equals_brute_force(spark):
    rng = random.Random(2)
    word = lambda: rng.choice(["the", "of", "Éa", "éa", *(f"w{i}" for i in range(60))])
    text = lambda n: " ".join(word() for _ in range(n))
    # Made up for the test.
    items = [(i, text(rng.choice([13, 20, 40]))) for i in range(12)] + [(20, "Of the"), (21, None), (22, "..."), (23, "W1, unseen-word"), (3, "of THE!"), (24, "w1 w1 w1")]
    docs = [(i, text(30) + ". " + items[i % 12][1].upper().replace(" ", ", ") + "\n" + text(rng.choice([5, 700]))) for i in range(30)]
    docs += [(50 + i, " ".join(items[i][1].split()[3:19])) for i in range(6)]
    docs += [(60, None), (61, ""), (62, "of the of the"), (62, "of the of the"), (62, "other text"), (63, "w1 " * 40), (None, "of the")]
    docs_frame = spark.createDataFrame([(*r, "x", 1) for r in docs], "doc_id long, text string, term string, pos int")
    items_frame = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, contamination(docs_frame, items_frame).collect()), key=str) == brute_force(docs, items)
    assert {r.n_hit for r in contamination(docs_frame, items_frame.limit(0)).collect()} == {0}
    assert contamination(docs_frame.limit(0), items_frame).collect() == []


def test_proximity(spark):
    postings = spark.createDataFrame([("a", 1, 4), ("b", 1, 7), ("c", 1, 8), ("a", 2, 4), ("b", 2, 5), ("c", 2, 20)], "term string, doc long, pos int")
    phrases = spark.sql("select 9L phrase_id, array(struct(1L n, 0 at, 'a' term), struct(2L n, 1 at, 'b' term), struct(3L n, 2 at, 'c' term)) terms")
    assert aligned(phrases, postings).collect() == []
    assert [tuple(r) for r in aligned(phrases, postings, slack=2).collect()] == [(1, 9, 4)]
