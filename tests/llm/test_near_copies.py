"""Near-duplicate groups against brute force over all pairs."""

import random
import re

from hexwatch.llm.near_copies import near_copies

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def shingles(text):
    words = WORD.findall((text or "").translate(CAPITALS))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {d: shingles(t) for d, t in rows}
    group = {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                ra, rb = sorted((root(a), root(b)))
                group[rb] = ra
    return {d: (len(sets[d]), root(d), root(d) == d) for d in ids}


def made_up_documents():
    """Made up for the test: a text, copies with more and more changed words, chains, odd rows."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 7)))
    texts = []
    for size in (12, 60, 150, 900):
        base = [word() for _ in range(size)]
        for i in range(25):
            own = list(base)
            for _ in range(rng.randint(0, max(1, size // 18))):
                own[rng.randrange(size)] = word()
            texts.append(" ".join(own[: size - (i % 5) * size // 12]))
        chain = list(base)
        for _ in range(12):
            chain[rng.randrange(size)] = word()
            texts.append("\n".join(chain))
    texts += [" ".join(word() for _ in range(80)) for _ in range(30)]
    texts += [None, "", " \t\n", "one", "ONE", "one two", "Éa", "éa", "a b c d", "A  b\tc d", texts[0], texts[0].upper()]
    return list(enumerate(texts, start=7))


def test_groups_equal_brute_force(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(t, d, "x", "y") for d, t in rows], "text string, doc_id long, node string, bands string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(docs).collect()}
    assert found == brute_force(rows)


def test_repeated_rows_lose_no_link(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(t, d) for d, t in rows for _ in range(3)], "text string, doc_id long")
    found = near_copies(docs).collect()
    assert len(found) == 3 * len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute_force(rows)


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame([(3, text), (3, text), (5, text), (None, text), (None, None)], "doc_id long, text string")
    found = sorted(map(tuple, near_copies(docs).collect()), key=str)
    assert found == sorted([(3, 4, 3, True), (3, 4, 3, True), (5, 4, 3, False), (None, 4, None, True), (None, 0, None, True)], key=str)
    assert near_copies(docs.limit(0)).collect() == []
