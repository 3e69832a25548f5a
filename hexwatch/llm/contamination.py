"""Benchmark passages in a corpus, found through a positional inverted index.

A benchmark text is cut into phrases of 13 consecutive words. Three terms of
each phrase are looked up, those that the corpus has least often. The index
stores where the corpus has these terms. Their position lists, each shifted by
the term's place in the phrase, are intersected from the rarest on; what is
left is checked word by word. All steps are DataFrame operations.

Words are runs of letters, digits and characters beyond ASCII, with A-Z in
lower case. Null texts have no words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexwatch.llm.text import read_table
from hexwatch.llm.workspace import Workspace

PHRASE_WORDS = 13
#: Terms of a phrase that are looked up before its words are compared.
LOOKED_UP = 3
#: A document is contaminated if this part of its words, as one in so many, lies in benchmark phrases.
CONTAMINATED_ONE_IN = 20
#: Tables of at most so many short rows are broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 100_000


def words(text: str = "text") -> Column:
    """The words of a text column; none for a null."""
    column = F.coalesce(text, F.lit(""))
    ascii_only = F.length(column) == F.octet_length(column)
    lower = F.when(ascii_only, F.lower(column)).otherwise(F.translate(column, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def phrases_of(items: DataFrame) -> DataFrame:
    """``item_id, phrase`` for each phrase; an item of fewer words is one phrase."""
    own = items.select("item_id", words().alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - PHRASE_WORDS + 1))
    return own.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, PHRASE_WORDS))).alias("phrase")).distinct()


def _sized(work: Workspace, frame: DataFrame, name: str) -> DataFrame:
    frame = work.keep(frame, name)
    return F.broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame


def _row_key() -> Column:
    """Names a document by its id and text, so that repeated ids stay apart."""
    return F.xxhash64("doc_id", "text").alias("doc")


def looked_up_terms(phrases: DataFrame, frequency: DataFrame) -> DataFrame:
    """Each phrase with its rarest terms as ``terms``, structs of n, at and term.

    A phrase with a term that the corpus lacks occurs nowhere and is left out.
    """
    terms = phrases.select("phrase_id", F.posexplode("phrase").alias("at", "term")).join(frequency, "term", "left")
    rarest = terms.groupBy("phrase_id").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "term"))).alias("terms"))
    return phrases.join(rarest.where("terms[0].n > 0"), "phrase_id").withColumn("terms", F.slice("terms", 1, LOOKED_UP))


def aligned(phrases: DataFrame, postings: DataFrame, slack: int = 0) -> DataFrame:
    """``doc, phrase_id, start`` wherever the looked-up terms of a phrase stand as in the phrase.

    With ``slack``, each further term may be up to so many words off its place.
    """
    hits = postings.join(phrases.select("phrase_id", "terms", F.col("terms")[0]["term"].alias("term")), "term")
    hits = hits.select("doc", "phrase_id", "terms", (F.col("pos") - F.col("terms")[0]["at"]).alias("start")).where("start >= 0")
    for k in range(1, LOOKED_UP):
        term = F.get("terms", F.lit(k))
        place = F.col("start") + term["at"]
        short = hits.where(F.size("terms") <= k)
        wanted = hits.where(F.size("terms") > k).select("*", term["term"].alias("term"), F.explode(F.sequence(place - slack, place + slack)).alias("pos"))
        found = wanted.join(postings, ["doc", "term", "pos"], "left_semi").select(hits.columns)
        hits = found.unionByName(short)
        if slack:
            hits = hits.distinct()
    return hits.select("doc", "phrase_id", "start")


def find_phrases(docs: DataFrame, items: DataFrame, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """Where benchmark phrases occur: ``doc, start, end, phrase_id``, and each phrase's ``item_id``.

    ``doc`` is the key that ``_row_key`` gives a document.
    """
    owned = work.keep(phrases_of(items).withColumn("phrase_id", F.xxhash64("phrase")), "owned")
    phrases = owned.select("phrase_id", "phrase").distinct()
    terms = _sized(work, phrases.select(F.explode("phrase").alias("term")).distinct(), "terms")
    frequency = docs.select(F.explode(words()).alias("term")).join(terms, "term").groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    phrases = work.keep(looked_up_terms(phrases, frequency), "phrases")

    wanted = _sized(work, phrases.select(F.explode("terms.term").alias("term")).distinct(), "wanted")
    postings = docs.select(_row_key(), F.posexplode(words()).alias("pos", "term")).join(wanted, "term")
    postings = work.keep(postings.select("term", "doc", "pos"), "postings")

    likely = aligned(phrases, postings).distinct().join(phrases.select("phrase_id", "phrase"), "phrase_id")
    likely = work.keep(likely.groupBy("doc").agg(F.collect_list(F.struct("start", "phrase_id", "phrase")).alias("likely")), "likely")
    own = docs.select(_row_key(), "text").join(likely, "doc").dropDuplicates(["doc"]).select("doc", "likely", words().alias("w"))
    same = F.filter("likely", lambda c: F.slice("w", c["start"] + 1, F.size(c["phrase"])) == c["phrase"])
    found = own.select("doc", F.explode(same).alias("m"))
    return found.select("doc", "m.start", (F.col("m.start") + F.size("m.phrase")).alias("end"), "m.phrase_id"), owned


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document lies in phrases of ``items``.

    Returns for each row ``doc_id, n_words, n_hit, n_items, items_sha256,
    contaminated``: its words, those inside a phrase, the items whose phrases
    occur, a hash of their sorted ids, and whether at least one word in twenty
    is hit. Null and empty texts, and tables without rows, have no hits.
    Repeated rows all come back.
    """
    docs, items = docs.select(F.col("doc_id").cast("long"), "text"), items.select("item_id", "text")
    work = Workspace(docs.sparkSession, "contamination")
    found, owned = find_phrases(docs, items, work)
    found = work.keep(found, "found")
    earlier = F.max("end").over(Window.partitionBy("doc").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(earlier, F.lit(0))))
    hit = found.select("doc", "start", "end").distinct().select("doc", new.alias("new")).groupBy("doc").agg(F.sum("new").alias("n_hit"))
    of = found.join(owned.select("phrase_id", F.col("item_id").cast("string").alias("item")), "phrase_id").groupBy("doc").agg(F.array_sort(F.collect_set("item")).alias("items"))
    hit = work.keep(hit.join(of, "doc", "left"), "hit")
    out = docs.select("doc_id", F.size(words()).cast("long").alias("n_words"), _row_key()).join(hit, "doc", "left")
    items_hit = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return out.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items_hit).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items_hit), 256).alias("items_sha256"),
        ((n_hit > 0) & (CONTAMINATED_ONE_IN * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats the texts of the benchmark table."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
