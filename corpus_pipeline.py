"""From raw documents to token files: the stages of a training corpus.

Each stage takes the documents that the one before it kept and returns those
that it keeps, with the columns of ``documents``. The last one writes the
token files and returns their index.

Null ids, extra columns and empty tables pass through all stages. Rows that are
equal in id and text share their verdicts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexwatch.llm import contamination, language, mixing, near_copies, token_files
from hexwatch.llm.text import read_table
from hexwatch.llm.workspace import Workspace


def _rows(docs: DataFrame) -> DataFrame:
    """Each document as ``row``, with a ``key`` of its id and text, so that no column of its own gets in the way."""
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("row"))


def _texts(docs: DataFrame, *columns: str) -> DataFrame:
    """The texts under their keys, for operators that answer by ``doc_id``: ids may be null or repeated."""
    return docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text", *columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text has a language; a missing ``lang`` is filled with the one found.

    Documents without text or letters go. If no document has a ``lang`` to learn
    from, all others stay as they are.
    """
    texts = _texts(docs, "lang")
    model = language.train(texts)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(texts, model).where(F.col("lang_pred") != language.UNDETERMINED)
    rows = _rows(docs).join(found.select(F.col("doc_id").alias("key"), "lang_pred").dropDuplicates(["key"]), "key")
    return rows.select(*(F.coalesce("row.lang", "lang_pred").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id; of repeated rows one stays too."""
    groups = near_copies.near_copies(_texts(docs)).select(F.col("doc_id").alias("key"), "component_id")
    ids = _rows(docs).select("key", "row.doc_id")
    first = ids.join(groups.distinct(), "key").groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "key"))["key"].alias("key"))
    kept = _rows(docs).join(first, "key", "left_semi")
    if not groups.groupBy("key").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["key"])
    return kept.select("row.*")


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't repeat the benchmark's texts."""
    clean = contamination.contamination(_texts(docs), read_table(spark, folder, "benchmark")).where("not contaminated")
    return _rows(docs).join(clean.select(F.col("doc_id").alias("key")), "key", "left_semi").select("row.*")


def target_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the proportions that training asks for; a document taken several times is there as often."""
    taken = mixing.mix_sources(docs, mixing.levels(), mixing.TARGET).where("copies > 0").select(F.col("doc").alias("key"), "copies").dropDuplicates(["key"])
    return _rows(docs).join(taken, "key").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the documents, as ``doc_id, start, n_tokens, ids_crc32``."""
    return token_files.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", distinct_texts),
    ("benchmarks", clean_of_benchmarks),
    ("mixture", target_mixture),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each result written before the next stage reads it."""
    work = Workspace(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, folder), name)
    return docs
