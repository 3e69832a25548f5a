"""Language predictions: accuracy on documents kept out of training, and odd rows."""

from hexwatch.llm.language import Model, document_languages, identify, train
from hexwatch.llm.text import read_table


def test_held_out_accuracy(spark, sf01):
    known = {r.doc_id: r.lang for r in read_table(spark, sf01, "documents").collect()}
    found = document_languages(spark, sf01).collect()
    assert len(found) == len(known)
    held = [r for r in found if r.held_out]
    assert sum(r.lang_pred == known[r.doc_id] for r in held) > 0.97 * len(held)
    right = sum(r.lang_pred == known[r.doc_id] for r in held) / len(held)
    assert abs(sum(r.score for r in held) / len(held) - right) < 0.05


def test_odd_rows_and_no_labels(spark):
    # Made up for the test.
    rows = [(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "en"), (None, "the end", "en"), (5, "12 34 !", None), (5, "12 34 !", None), (5, "12 ² ½ ①", None), (6, "", "fr")]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")
    found = identify(docs, train(docs)).collect()
    assert {r.lang_pred for r in found if r.doc_id in (3, 5, 6)} == {"und"} and len(found) == 8
    assert {r.lang_pred for r in found if r.doc_id in (1, 2)} == {"en", "fr"}
    assert all(0 <= r.score <= 1 for r in found)
    nothing = train(docs.limit(0))
    assert isinstance(nothing, Model) and {r.lang_pred for r in identify(docs, nothing).collect()} == {"und"}
    assert identify(docs.limit(0), nothing).collect() == []
