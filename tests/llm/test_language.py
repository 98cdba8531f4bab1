"""Language identification by held-out accuracy, on languages that are made up for the tests."""

from statistics import mean

import numpy as np
import pytest

from chartveil.llm import language
from chartveil.llm.language import fit_language_model, identify_language
from chartveil.llm.queries import document_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_text,
    table,
    write_corpus,
)
from tests.support.extracts import read_table

DOCUMENTS = [
    (n, generate_text(n, 1 + n % 60, lang), lang)
    for n, lang in enumerate([*SYLLABLES] * 200)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "xx"), (None, "12 34", "xx"), (None, "no label", None)]
    return fit_language_model(
        table(spark, "documents", DOCUMENTS + DOCUMENTS[:9] + invalid_rows)
    )


def test_confidence_is_calibrated(model):
    labels = [*SYLLABLES] * 500
    predictions = model.predict(
        [generate_text(f"new {n}", 1 + n % 10, lang) for n, lang in enumerate(labels)]
    )
    accuracy = mean(
        lang == predicted
        for lang, (predicted, _) in zip(labels, predictions, strict=True)
    )
    assert accuracy > 0.97
    assert mean(confidence for _, confidence in predictions) == pytest.approx(
        accuracy, abs=0.03
    )


def test_logits_are_independent_of_batching_and_window_size(model, monkeypatch):
    texts = ["", generate_text(1, 40), "", "?", generate_text(2, 3, "de"), "a"]
    unbatched_logits = np.concatenate([model.logits([text]) for text in texts])
    monkeypatch.setattr(language, "CHARACTERS_AT_ONCE", 7)
    assert model.logits(texts) == pytest.approx(unbatched_logits)


def test_uses_full_text_and_rejects_unknown_languages_and_letterless_texts(
    spark, model
):
    mostly_german = f"{generate_text(0, 3000)} {generate_text(0, 20_000, 'de')}"
    russian_text = "совсем другой язык"
    texts = [*EDGE_CASE_TEXTS, mostly_german, russian_text] * 2
    documents_df = table(spark, "documents", enumerate(texts)).selectExpr(
        "*", "0 AS language"
    )
    rows = identify_language(documents_df, model).collect()
    predictions = {row.text: (row.language, row.rejected) for row in rows}
    assert len(rows) == len(texts) and all(0 <= row.confidence <= 1 for row in rows)
    assert predictions[mostly_german] == ("de", False)
    assert predictions[russian_text] == ("de", True)
    undetermined = {
        text for text, prediction in predictions.items() if prediction == ("und", True)
    }
    assert undetermined == {None, "", " \t\n", "?!", "\0"}


@pytest.mark.parametrize(("examples", "verdict"), [([], "und"), (DOCUMENTS[:1], "en")])
def test_model_with_fewer_than_two_languages_does_not_reject_words(
    spark, examples, verdict
):
    model = fit_language_model(table(spark, "documents", examples))
    predictions_df = identify_language(table(spark, "documents", [(1, "word")]), model)
    assert predictions_df.select("language", "rejected").collect() == [(verdict, False)]


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    def get_predictions(name, documents):
        (tmp_path / name).mkdir()
        corpus = write_corpus(tmp_path / name, documents=documents)
        return sorted(document_languages(spark, corpus).collect())

    baseline = get_predictions("true", DOCUMENTS)
    mislabelled = [
        (n, text, "xx" if baseline[n].held_out else lang) for n, text, lang in DOCUMENTS
    ]
    assert (
        mislabelled != DOCUMENTS
        and get_predictions("wrong", mislabelled[::-1]) == baseline
    )


def test_held_out_sample_documents_are_identified_and_accepted(spark, sample):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table(sample / "documents.parquet")
    }
    rows = document_languages(spark, sample).filter("held_out").collect()
    assert (
        mean(row.lang_pred == labels[row.doc_id] and not row.rejected for row in rows)
        > 0.99
    )
