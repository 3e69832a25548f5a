"""Quality counts against plain Python, and the cascade's verdicts."""

import re
from collections import Counter

from hexwatch.llm.quality import RULES, judge

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    hit = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit)


# Made up for the test.
TEXTS = [
    None, "", "\n", "a", "\n\na b\na b\n", "a b\n", "a a a a", "x\ty\x0bz\x1c w v", "# * $ %%% & | < >", "é ü\né ü\n é ü\nß", "a b c a b c",
    " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(120)),
    " ".join(f"w{i}###" for i in range(80)),
    " ".join(f"SHOUT{chr(65 + i % 26)}{chr(65 + i // 26)}!!" for i in range(80)),
    "again and again " * 40,
]


def test_counts_equal_plain_python(spark):
    docs = spark.createDataFrame([(t, i, 1) for i, t in enumerate(TEXTS)], "text string, doc_id long, n_words int").coalesce(1)
    found = {r.doc_id: r for r in judge(docs).collect()}
    for i, text in enumerate(TEXTS):
        counts = plain_counts(text)
        assert tuple(found[i])[1:6] == counts, text
        assert found[i].base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
    assert [i for i, r in found.items() if r.kept] == [11]


def test_order_does_not_change_verdicts(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    forward, backward = (sorted(judge(docs, order).collect()) for order in (list(RULES), list(RULES)[::-1]))
    assert forward == backward


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, TEXTS[11]), (1, TEXTS[11])], "doc_id long, text string")
    assert [r.kept for r in judge(docs).collect()] == [False, True, True]
    assert judge(docs.limit(0)).collect() == []
