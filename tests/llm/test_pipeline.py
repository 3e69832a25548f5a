"""The corpus stages one after another, on rows that each must drop or keep."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hexwatch.llm.text import read_table


def test_stages_take_effect(spark, sf01):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = read_table(spark, sf01, "documents")
    benchmark = read_table(spark, sf01, "benchmark").first().text
    copied = docs.where("n_chars > 900").first()
    # Made up for the test: no letters, no text, a near copy and a leaked benchmark text.
    odd = [(-1, "12 345 !", None, "src1", 8), (-2, None, "en", None, None), (10**9, copied.text + " more", copied.lang, copied.source, 1), (-4, benchmark, "en", "src2", 1)]
    rows = docs.unionByName(spark.createDataFrame(odd, docs.schema))
    ids = lambda d: {r.doc_id for r in d.select("doc_id").collect()}
    gone = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, rows, sf01)
        assert kept.columns == docs.columns
        gone.append(ids(rows) - ids(kept))
        rows = spark.createDataFrame(kept.toArrow())
    assert gone[0] == {-1, -2} and 10**9 in gone[1] and -4 in gone[2]
    final = corpus_pipeline.STAGES[-1][1](spark, rows, sf01)
    assert final.count() == rows.count()
    assert set(corpus_pipeline.run(spark, sf01).columns) == {"doc_id", "start", "n_tokens", "ids_crc32"}


def test_odd_tables(spark, sf01):
    # Made up for the test: no labels, null and repeated ids, repeated rows, columns with names that the stages use.
    rows = [(None, "the first text of all", None, "src1"), (2, "another text, quite different", None, None), (2, "a third one under the same id", None, "src2")]
    rows += [rows[1], (5, "12 ²", None, "src1"), (6, None, None, "src1")]
    schema = "doc_id long, text string, lang string, source string, key int, row int, doc int, copy int, copies int"
    docs = spark.createDataFrame([(*r, 1, 2, 3, 4, 5) for r in rows], schema)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = spark.createDataFrame(stage(spark, docs, sf01).toArrow(), schema)
    assert sorted(map(tuple, docs.collect()), key=str) == sorted(((*r, 1, 2, 3, 4, 5) for r in rows[:3]), key=str)
    mixed = corpus_pipeline.target_mixture(spark, docs, sf01)
    assert mixed.schema == docs.schema
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs.limit(0), sf01).collect() == []


def test_missing_languages_are_filled(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    kept = corpus_pipeline.known_language(spark, docs.withColumn("lang", F.when(F.col("doc_id") % 3 > 0, F.col("lang"))), sf01)
    assert kept.where("lang is null").isEmpty()
    known = docs.select("doc_id", F.col("lang").alias("real")).join(kept, "doc_id")
    assert known.where("real = lang").count() > 0.97 * known.count()
