"""Licence notices in texts, by likeness to known wordings.

A text falls into parts at line breaks and sentence ends. A notice may be one
part or, wrapped over several lines, a run of them, so each run of parts is
compared with the sentences of licence templates by the Dice coefficient of
their word pairs: twice the shared pairs over all pairs. A likeness of at least
``LIKENESS`` bounds how long a run can be. It also says how many of a template's
pairs must be there: documents without any word of such pairs are never split,
and only runs with enough pairs close together are compared. All steps are
DataFrame operations.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexwatch.llm.text import read_table
from hexwatch.llm.workspace import Workspace

#: Least Dice coefficient of a notice.
LIKENESS = 0.8

#: The grant of the GNU licences, by program or library, licence and version.
_GNU = "This {what} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."

#: Attribution licences by their short names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Sentences that grant or name a licence, by its SPDX identifier.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "BSD-2-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        _GNU.format(what="program", name="GNU General Public License", version="2"),
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        _GNU.format(what="program", name="GNU General Public License", version="3"),
    ],
    "LGPL-2.1": [_GNU.format(what="library", name="GNU Lesser General Public License", version="2.1")],
    "LGPL-3.0": [_GNU.format(what="library", name="GNU Lesser General Public License", version="3")],
    "AGPL-3.0": [_GNU.format(what="program", name="GNU Affero General Public License", version="3")],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0."],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
} | {
    f"CC-{code}-{version}": [
        f"Licensed under CC {code} {version}.",
        f"This work is licensed under a Creative Commons {name} {version} {scope} License.",
    ]
    for code, name in _CREATIVE_COMMONS.items()
    for version, scope in (("3.0", "Unported"), ("4.0", "International"))
}

#: Licences whose whole wording another one repeats: beside that one, their sentences count as its own.
EXTENDED_BY = {"BSD-2-Clause": "BSD-3-Clause"}


#: Words that many texts hold, of little use to tell which ones have a notice.
COMMON = set("and by for general in is of or possible provided published purpose released required source specific subject that the this to under version work".split())


def word_pairs(text: str) -> set[str]:
    """Word pairs of a template, as the jobs make them of a sentence."""
    words = re.sub(r"[^a-z0-9]+", " ", text.lower()).split()
    return {f"{a} {b}" for a, b in zip(words, words[1:], strict=False)}


def needles(templates: dict[str, list[str]], likeness: float) -> list[str]:
    """Words of which every text that holds a notice has at least one.

    A notice shares at least ``likeness / (2 - likeness)`` of a template's
    pairs, so it can't miss a larger rest of them. Long words are taken, as they
    are rare, until their pairs make up that rest.
    """
    found = set()
    for text in (t for texts in templates.values() for t in texts):
        pairs = [p.split() for p in word_pairs(text)]
        rest = len(pairs) - math.ceil(len(pairs) * likeness / (2 - likeness) - 1e-9) + 1
        words = sorted({w for p in pairs for w in p}, key=lambda w: (w in COMMON, w not in found, -len(w), w))
        taken = set()
        while sum(not taken.isdisjoint(p) for p in pairs) < rest:
            taken.add(words.pop(0))
        found |= taken
    return sorted(found)


def _has_needle(words: list[str]) -> Column:
    """Whether the lower-case text has one of the words; short ones must stand alone."""
    long = [F.col("text").contains(w) for w in words if len(w) > 3]
    short = [F.col("text").rlike(rf"(?<![a-z0-9])({'|'.join(s)})(?![a-z0-9])") for s in [[w for w in words if len(w) <= 3]] if s]
    return reduce(Column.__or__, long + short)


def reach(template: str, likeness: float) -> int:
    """Most word pairs, repeated ones included, of a run of several parts that is compared with a template."""
    return math.floor((len(re.findall("[a-z0-9]+", template.lower())) - 1) * (2 - likeness) / likeness + 1e-9)


def _marked_words(text: str) -> Column:
    """The words of a lower-case text with spaces between; the first one of each part has a bar before it.

    Parts end at line breaks, and at spaces after a full stop, colon, ! or ?.
    """
    marked = F.regexp_replace(F.translate(text, "|", " "), r"[\r\n]+|(?<=[.:!?])\s+", "|")
    spaced = F.regexp_replace(F.regexp_replace(marked, "[^a-z0-9|]+", " "), "[ |]*[|][ |]*", " |")
    return F.regexp_replace(F.regexp_replace(spaced, "[ |]+$", ""), "^[ |]*", "|")


def _pairs(words: Column) -> Column:
    """Each two words in a row, without bars."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: F.translate(F.concat_ws(" ", a, b), "|", ""))


def _parts(words: str) -> Column:
    """Where each part starts and ends, where the next one ends, and its words with the next one's first."""
    starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.get(words, i).startswith("|"))
    end = lambda all_starts, i: F.coalesce(F.get(all_starts, i + 1), F.size(words)) - 1
    cut = lambda all_starts: F.transform(all_starts, lambda s, i: F.struct(s.alias("start"), end(all_starts, i).alias("own_end"), end(all_starts, i + 1).alias("next_end"), F.slice(words, s + 1, end(all_starts, i) - s + 2).alias("words")))
    return F.flatten(F.transform(F.array(starts), cut))


def _runs(hits: str) -> Column:
    """Runs of parts with at least ``least`` hits, as first and last word: single parts, and longer runs of up to ``reach`` pairs.

    A run starts and ends with a part that has a hit; others only make it less alike.
    """
    after = lambda i: F.get(hits, i + F.col("least") - 1)
    dense = lambda h, i: (after(i)["at"] - h["at"] <= F.col("reach")) | (after(i)["start"] == h["start"])
    fits = lambda h: lambda k: (k["end"] == h["own_end"]) | (k["end"] - h["start"] <= F.col("reach"))
    ends = lambda h, i: F.transform(F.filter(F.slice(hits, i + F.col("least"), F.col("reach") + 1), fits(h)), lambda k: F.struct(h["start"].alias("first"), k["end"].alias("last")))
    none = F.array().cast("array<struct<first:int,last:int>>")
    return F.array_distinct(F.flatten(F.transform(hits, lambda h, i: F.when(dense(h, i), ends(h, i)).otherwise(none))))


def _apart(runs: DataFrame) -> DataFrame:
    """Of a document's runs that overlap, the closest to its template, then the closest of those apart from it, and so on."""
    in_order = Window.partitionBy("doc").orderBy("first", "last")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    islands = runs.withColumn("new", F.coalesce(F.col("first") > before, F.lit(True)).cast("int"))
    islands = islands.withColumn("island", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    run = F.struct((-F.col("likeness")).alias("unlike"), (F.col("last") - F.col("first")).alias("length"), "first", "last", "licence")
    found = islands.groupBy("doc_id", "doc", "island").agg(F.sort_array(F.collect_set(run)).alias("runs"))
    is_apart = lambda taken, r: ~F.exists(taken, lambda t: (t["first"] <= r["last"]) & (r["first"] <= t["last"]))
    taken = F.aggregate("runs", F.slice("runs", 1, 0), lambda taken, r: F.when(is_apart(taken, r), F.concat(taken, F.array(r))).otherwise(taken))
    return found.select("doc_id", "doc", F.explode(taken).alias("run")).select("doc_id", "doc", "run.licence", (-F.col("run.unlike")).alias("likeness"))


def _extended(found: DataFrame) -> DataFrame:
    """Count sentences that two licences share for the longer one where a document shows it."""
    licence = F.col("licence")
    for short, long in EXTENDED_BY.items():
        has_long = F.max(F.col("licence") == long).over(Window.partitionBy("doc"))
        licence = F.when((F.col("licence") == short) & has_long, long).otherwise(licence)
    return found.withColumn("licence", licence)


def scan(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, likeness: float = LIKENESS) -> DataFrame:
    """``doc_id, licence, likeness, n_sentences`` for each licence that a document shows.

    A passage counts only for the licence whose wording is closest. ``likeness``
    is that of the closest notice and ``n_sentences`` counts all that are close
    enough and don't overlap. A document with both BSD licences shows the longer one. Null and empty texts show none.
    Rows with equal id and text are reported once; an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    most = (2 - likeness) / likeness
    rows = []
    for i, (name, text) in enumerate((n, t) for n, ts in templates.items() for t in ts):
        pairs = sorted(word_pairs(text))
        rows.append((i, name, pairs, math.ceil(len(pairs) / most - 1e-9), reach(text, likeness)))
    known = spark.createDataFrame(rows, "template int, licence string, known array<string>, least int, reach int")

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("doc"), F.lower("text").alias("text")).where(_has_needle(needles(templates, likeness)))
    words = Workspace(spark, "licences").keep(texts.select("doc_id", "doc", _marked_words("text").alias("words")), "words")

    parts = words.select("doc", F.split("words", " ").alias("w")).select("doc", F.explode(_parts("w")).alias("p")).select("doc", "p.*")
    pairs = parts.select("doc", "start", "own_end", "next_end", F.posexplode(_pairs(F.col("words"))).alias("at", "pair"))
    at = F.col("start") + F.col("at")
    hit = F.struct(at.alias("at"), "start", "own_end", F.when(at < F.col("own_end"), F.col("own_end")).otherwise(F.col("next_end")).alias("end"))
    hits = pairs.join(F.broadcast(known.select("template", "least", "reach", F.explode("known").alias("pair"))), "pair")
    hits = hits.groupBy("doc", "template", "least", "reach").agg(F.size(F.collect_set("pair")).alias("both"), F.sort_array(F.collect_set(hit)).alias("hits")).where("both >= least")
    runs = hits.select("doc", "template", _runs("hits").alias("runs")).where(F.size("runs") > 0)

    # Texts are joined as strings, which take less room than arrays, and split once for all runs.
    cut = lambda w: F.transform("runs", lambda r: F.struct(r["first"].alias("first"), r["last"].alias("last"), F.slice(w, r["first"] + 1, r["last"] - r["first"] + 1).alias("words")))
    cut = F.flatten(F.transform(F.array(F.split("words", " ")), cut))
    found = words.join(runs, "doc").select("doc_id", "doc", "template", F.explode(cut).alias("r")).select("doc_id", "doc", "template", "r.first", "r.last", F.array_distinct(_pairs(F.col("r.words"))).alias("own"))
    dice = 2 * F.size(F.array_intersect("own", "known")) / (F.size("own") + F.size("known"))
    found = found.join(F.broadcast(known), "template").select("doc_id", "doc", "licence", "first", "last", dice.alias("likeness")).where(F.col("likeness") >= likeness - 1e-9)
    return _extended(_apart(found)).groupBy("doc_id", "doc", "licence").agg(F.max("likeness").alias("likeness"), F.count(F.lit(1)).alias("n_sentences")).drop("doc")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices that documents carry."""
    return scan(read_table(spark, folder, "documents"))
