"""Held-out accuracy of the language and toxicity models, and their odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.odd_rows import SCHEMA, documents
from zonemart.llm import jobs
from zonemart.llm.language_mix import fit_languages, predict_languages
from zonemart.llm.toxicity import fit_toxicity, score_toxicity


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang", "text")
    found = jobs.document_languages(spark, f"{data_root}/sf0.01").where("held_out").join(docs, "doc_id").collect()
    assert np.mean([row.lang == row.lang_pred for row in found]) > 0.97
    assert all(0 <= row.score <= 1 for row in found)


def test_mixed_documents_list_their_languages(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = fit_languages(docs)
    texts = {lang: " ".join(r.text for r in docs.where(f"lang = '{lang}'").limit(3).collect())[:3000] for lang in ("de", "es")}
    mixed = spark.createDataFrame([(1, texts["de"] + texts["es"][:1500]), (2, texts["es"])], "doc_id long, text string")
    rows = {row.doc_id: row.languages for row in predict_languages(mixed, model).collect()}
    assert set(rows[1]) == {"de", "es"} and rows[1]["de"] > rows[1]["es"] > 0.2
    assert set(rows[2]) == {"es"}


def test_every_labelled_language_is_learned(spark):
    """Made-up languages, each with one word of its own; the last ones have the fewest documents."""
    words = ["".join(chr(97 + (i * 7 + k * k * (i + 3)) % 26) for k in range(9)) + f"{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(230)]
    rows = [(1000 * n + i, f"{word} " * 30, f"l{i:03}") for i, word in enumerate(words) for n in range(2 if i < 200 else 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs)
    assert len(model.languages) == 230
    found = predict_languages(docs.where("lang >= 'l200'"), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(found) == 30 and all(row.lang_pred == row.lang for row in found)


def test_toxicity_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "lang")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").join(docs, "doc_id")
    found = jobs.document_toxicity(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id").collect()
    scores, toxic = np.array([row.score for row in found]), np.array([row.toxic == 1 for row in found])
    above = (scores[toxic][:, None] > scores[~toxic]).mean() + (scores[toxic][:, None] == scores[~toxic]).mean() / 2
    assert above > 0.9
    assert np.mean([row.predicted for row in found if row.toxic == 0]) < 0.03
    for lang in ("de", "en", "es", "fr"):
        assert np.mean([row.predicted for row in found if row.toxic == 1 and row.lang == lang]) > 0.7


@pytest.mark.parametrize("labelled", [True, False])
def test_odd_documents(spark, labelled):
    docs = spark.createDataFrame(documents(), SCHEMA)
    learn = docs if labelled else docs.limit(0)
    found = predict_languages(docs, fit_languages(learn)).collect()
    assert len(found) == docs.count()
    text = {row.doc_id: row.text for row in docs.collect()}
    for row in found:
        letters = any(map(str.isalpha, text[row.doc_id] or ""))
        assert (row.lang_pred != "und") == (labelled and letters)
    marked = learn.selectExpr("doc_id", "text", "cast(doc_id % 2 as int) as toxic")
    scored = score_toxicity(docs, fit_toxicity(marked)).collect()
    assert len(scored) == docs.count() and all(0 <= row.score <= 1 for row in scored)
