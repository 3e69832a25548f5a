"""Language identification by sparse logistic regression on character n-grams.

A text's features are TF-IDF weights of its 1- to 3-character strings, hashed
into a fixed number of slots. A multinomial logistic regression learns from
labelled documents with the follow-the-regularised-leader rule, whose elastic
net keeps most weights at zero. A temperature fitted on documents that the
regression did not see then makes its probabilities honest.

Document frequencies come from all training documents. The regression learns
from a bounded sample: at most ``SAMPLE_PER_LANGUAGE`` documents a language,
chosen by a hash of the id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexwatch.llm.text import pieces, read_table

#: Hash slots of the n-grams.
SLOTS = 1 << 15
#: Most labelled documents of each language that the regression learns from.
SAMPLE_PER_LANGUAGE = 600
#: Step size and smoothing of the learning rule, and its penalties on absolute and squared weights.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.01
EPOCHS = 3
UNDETERMINED = "und"


def has_letter(text: str | None) -> bool:
    """Whether a text has a letter; signs such as a raised 2 or a half are none."""
    return any(map(str.isalpha, text or ""))


def slot_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The slots that a text's 1- to 3-character strings fall in, and how often."""
    c = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    two = c[:-1] * np.uint32(0x9E3779B1) + c[1:]
    three = two[:-1] * np.uint32(0x85EBCA6B) + c[2:] * np.uint32(0xC2B2AE35)
    slots = np.concatenate([c * np.uint32(0x27D4EB2F), two * np.uint32(0x165667B1), three]) >> np.uint32(17)
    if len(slots) < SLOTS // 8:
        slots.sort()
        new = np.flatnonzero(np.append(True, slots[1:] != slots[:-1])) if len(slots) else np.zeros(0, np.int64)
        return slots[new], np.diff(np.append(new, len(slots)))
    counts = np.bincount(slots, minlength=SLOTS)
    found = np.flatnonzero(counts)
    return found, counts[found]


def features(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots and TF-IDF weights of a text, of length one together."""
    slots, counts = slot_counts(text)
    weights = np.log1p(counts) * idf[slots]
    return slots, weights / max(np.sqrt(weights @ weights), 1e-12)


@dataclass
class Model:
    """Learned languages, slot weights, document-frequency weights and temperature."""

    languages: list[str]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        slots, values = features(text, self.idf)
        return values @ self.weights[slots]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without a letter."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        p = _softmax(self.logits(text) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(labelled: list[tuple[str, str]], idf: np.ndarray) -> Model:
    """Learn from (text, language) pairs; every fifth pair only sets the temperature."""
    languages = sorted({lang for _, lang in labelled})
    target = {lang: i for i, lang in enumerate(languages)}
    rows = [(*features(text, idf), target[lang]) for text, lang in labelled]
    held, seen = rows[4::5], [r for i, r in enumerate(rows) if i % 5 != 4]
    z, n = np.zeros((SLOTS, len(languages))), np.zeros((SLOTS, len(languages)))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)

    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(seen)):
            slots, values, y = seen[i]
            w = weights(z[slots], n[slots])
            p = _softmax(values @ w)
            p[y] -= 1
            g = values[:, None] * p
            z[slots] += g - (np.sqrt(n[slots] + g * g) - np.sqrt(n[slots])) / ALPHA * w
            n[slots] += g * g
    model = Model(languages, weights(z, n), idf)
    if held:
        logits, y = np.array([v @ model.weights[s] for s, v, _ in held]), np.array([t for _, _, t in held])
        loss = lambda t: -np.log(np.maximum(_softmax(logits / t)[np.arange(len(y)), y], 1e-300)).mean()
        model.temperature = float(min(np.geomspace(0.02, 20, 61), key=loss))
    return model


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, n = np.zeros(SLOTS, dtype=np.int64), 0
    for batch in pieces(batches):
        for text in batch.column("text").to_pylist():
            seen[slot_counts(text or "")[0]] += 1
            n += 1
    found = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(found, -1)), pa.array(np.append(seen[found], n))], names=["slot", "n"])


def train(labelled: DataFrame) -> Model:
    """Fit a model on ``doc_id, text, lang``; rows without a language are left out.

    Without any labelled row the model knows no language and answers ``und``.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null")
    totals = labelled.select("text").mapInArrow(_document_frequencies, "slot long, n long").groupBy("slot").sum("n").collect()
    idf, n_docs = np.zeros(SLOTS), dict(totals).get(-1, 0)
    for slot, n in totals:
        if slot >= 0:
            idf[slot] = np.log((1 + n_docs) / (1 + n)) + 1
    idf[idf == 0] = np.log(1 + n_docs) + 1
    sizes = labelled.groupBy("lang").count()
    share = F.lit(float(SAMPLE_PER_LANGUAGE)) / F.col("count")
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1 << 20)) < share * (1 << 20)
    sample = labelled.join(F.broadcast(sizes), "lang").where(chosen).select("doc_id", "text", "lang")

    # Only this sample is gathered; its features are made here.
    rows = sorted((r.doc_id if r.doc_id is not None else -1, r.text or "", r.lang) for r in sample.collect())
    return fit([(text, lang) for _, text, lang in rows], idf)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row, from its text alone.

    A null text, or one without letters, gets ``und`` and score 0. Repeated
    rows get equal answers; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = [shared.value.predict(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document takes no part in training: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, with a model learned from the other three quarters."""
    docs = read_table(spark, folder, "documents")
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
