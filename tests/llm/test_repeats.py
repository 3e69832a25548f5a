"""Removed passages against brute force over all 200-byte strings."""

import hashlib
import random
from collections import Counter

from hexwatch.llm import repeats
from hexwatch.llm.repeats import remove_repeats


def brute_force(docs):
    data = [(t or "").encode() for _, t in docs]
    seen = Counter(b[i : i + 200] for b in data for i in range(len(b) - 199))
    out = []
    for (d, _), b in zip(docs, data, strict=True):
        gone = [False] * len(b)
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                gone[i : i + 200] = [True] * 200
        left = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((d, len(b), sum(gone), spans, hashlib.sha256(left).hexdigest(), left))
    return out


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("abcdefgh éß\n") for _ in range(n))
    # Made up for the test: passages of about the least length, in many surroundings.
    passages = [text(n) for n in (150, 170, 185, 190, 200, 260, 700)]
    docs = [(i, text(rng.randint(0, 300)) + rng.choice(passages)[rng.randint(0, 9) :] + text(rng.randint(0, 300)) + rng.choice(passages) + text(20)) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "short"), (103, "ab " * 400), (104, "z" * 199), (105, "y" * 200), (106, "x" * 201), (107, "x" * 200)]
    docs += [docs[3], (3, text(500)), (None, docs[4][1]), (108, text(9000) + docs[5][1] + text(9000))]
    frame = spark.createDataFrame([(*r, 1, 2) for r in docs], "doc_id long, text string, first int, doc int")
    expected = sorted(brute_force(docs), key=str)
    assert sorted(((*r[:5], bytes(r.kept)) for r in remove_repeats(frame).collect()), key=str) == expected
    assert remove_repeats(frame.limit(0)).collect() == []


def test_long_texts_in_parts(monkeypatch):
    import pyarrow as pa

    rng = random.Random(6)
    batch = pa.RecordBatch.from_pydict({"doc": [1], "text": ["".join(rng.choice("abcd") for _ in range(300_000))]})
    monkeypatch.setattr(repeats, "PART_BYTES", 70_000)
    covered = [i for b in repeats._ranges(iter([batch])) for r in b.to_pylist() for i in range(r["first"], r["first"] + r["n"])]
    assert covered == list(range(300_000 - 199))
