"""Licence notices against a comparison of every sentence with every template."""

import re
import textwrap
from itertools import accumulate

from hexwatch.llm.licences import EXTENDED_BY, LIKENESS, TEMPLATES, needles, reach, scan, word_pairs
from hexwatch.llm.text import read_table


def brute_force(docs):
    known = [(name, word_pairs(t), reach(t, LIKENESS)) for name, templates in TEMPLATES.items() for t in templates]
    found = {}
    for d, text in docs:
        parts = [w for p in re.split(r"[\r\n]+|(?<=[.:!?])\s+", text or "") if (w := re.findall("[a-z0-9]+", p.lower()))]
        starts = [0, *accumulate(map(len, parts))]
        runs = []
        for i in range(len(parts)):
            for j in range(i, len(parts)):
                n = starts[j + 1] - starts[i] - 1
                if i < j and n > max(r for _, _, r in known):
                    break
                own = word_pairs(" ".join(w for p in parts[i : j + 1] for w in p))
                for name, other, most in known:
                    dice = 2 * len(own & other) / max(1, len(own) + len(other))
                    if dice >= LIKENESS - 1e-9 and (i == j or n <= most):
                        runs.append((-dice, n, i, j, name))
        taken = []
        for r in sorted(runs):
            if not any(t[2] <= r[3] and r[2] <= t[3] for t in taken):
                taken.append(r)
        names = {t[4] for t in taken}
        for dice, _, _, _, name in taken:
            name = EXTENDED_BY[name] if EXTENDED_BY.get(name) in names else name
            best, n = found.get((d, name), (0, 0))
            found[d, name] = (max(best, -dice), n + 1)
    return {k: (round(v, 9), n) for k, (v, n) in found.items()}


def test_equals_brute_force(spark, sf01):
    docs = [(r.doc_id, r.text) for r in read_table(spark, sf01, "documents").collect()]
    all_sentences = [s for t in TEMPLATES.values() for s in t]
    # Made up for the test: templates with words changed, dropped and added.
    docs += [(-1, None), (-2, ""), (-3, "License. License"), (-4, "\n".join(all_sentences)), (-5, " ".join(all_sentences).upper())]
    docs += [(-10 - i, " ".join(w for k, w in enumerate(s.split()) if k % 9 != i % 9) + " and more") for i, s in enumerate(all_sentences)]
    docs += [(-100 - i, "Some code\n" + textwrap.fill(s, 30 + i, initial_indent=" * ", subsequent_indent=" * ") + "\n */ more | code\nand more") for i, s in enumerate(all_sentences)]
    docs += [(-200, "\n".join(" ".join(all_sentences).split())), (-201, "MIT License\n" * 9), (-202, "licensed under cc by 4.0 " * 9)]
    frame = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, licence string")
    found = {(r.doc_id, r.licence): (round(r.likeness, 9), r.n_sentences) for r in scan(frame).collect()}
    expected = brute_force(docs)
    assert found == expected and len(expected) > 30
    assert scan(frame.limit(0)).collect() == []


def test_every_template_has_a_needle():
    words = needles(TEMPLATES, LIKENESS)
    assert len(words) < 50
    assert all(any(w in t.lower() for w in words) for ts in TEMPLATES.values() for t in ts)


def test_wrapped_notices_are_whole(spark):
    # Made up for the test: source files whose comments hold a notice.
    notices = {"MIT": TEMPLATES["MIT"][-1], "GPL-3.0": TEMPLATES["GPL-3.0"][-1]}
    docs = [(i, "int a;\n" + textwrap.fill(notices[name], width, initial_indent=mark, subsequent_indent=mark) + "\nint main() {}", name)
            for i, (name, width, mark) in enumerate((n, w, m) for n in notices for w in (20, 70, 78) for m in ("", "# ", " * ", "// "))]
    found = {(r.doc_id, r.licence, r.n_sentences) for r in scan(spark.createDataFrame(docs, "doc_id long, text string, name string")).collect()}
    assert found == {(i, name, 1) for i, _, name in docs}


def test_each_notice_shows_only_its_own_licence(spark):
    docs = [(i, f"Some work.\n{t}\nMore of it.", name) for i, (name, t) in enumerate((n, t) for n, ts in TEMPLATES.items() for t in ts)]
    # The 3-clause licence repeats the wording of the 2-clause one.
    docs.append((-1, TEMPLATES["BSD-2-Clause"][0] + "\n" + TEMPLATES["BSD-3-Clause"][1], "BSD-3-Clause"))
    found = [(r.doc_id, r.licence) for r in scan(spark.createDataFrame(docs, "doc_id long, text string, name string")).collect()]
    assert sorted(found) == sorted((i, name) for i, _, name in docs)
