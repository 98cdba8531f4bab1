"""Deobfuscation and toxicity scores. All insults and their disguises are made up for the tests."""

import random
from collections import Counter
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest

from chartveil.llm.deobfuscation import (
    N_CONTEXTS,
    N_SYMBOLS,
    Deobfuscator,
    fit_character_model,
    symbol_of,
)
from chartveil.llm.queries import toxicity_scores
from chartveil.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, table, write_corpus
from tests.support.extracts import read_table

INSULTS = ["idiot", "moron", "stupid", "loser", "worthless"]


def make_synthetic_text(doc_id):
    insults = random.Random(doc_id).sample(INSULTS, 2) if doc_id % 4 == 0 else []
    return " ".join([generate_text(doc_id, 20), *insults, generate_text(-doc_id, 20)])


DOCUMENTS = [(doc_id, make_synthetic_text(doc_id)) for doc_id in range(300)]
LABELS = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 1), (1, None), (2, 7), (999, 1), *LABELS[:9]]
    documents_df = table(
        spark, "documents", [*DOCUMENTS, *DOCUMENTS[:9], (None, "x"), (3, None)]
    )
    return fit_toxicity(documents_df, table(spark, "labels", LABELS + edge_case_labels))


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("1d10t, M0R0N!", "idiot moron"),
        ("$tup!d l05er", "stupid loser"),
        ("the l o s e r.", "the loser"),
        ("w.o.r.t.h.l.e.s.s", "worthless"),
        ("i d i o t  m o r o n", "idiot moron"),
        ("stuuuuupid worthlessssss", "stupid worthless"),
        ("mоrоn id​iot ｌｏｓｅｒ", "moron idiot loser"),
        ("1 d 1 0 t", "idiot"),
        ("idiot!! moron$$$ 1337 10.5", "idiot moron 1337 10 5"),
        ("хорошо", "хорошо"),
    ],
)
def test_restores_obfuscated_text_and_preserves_plain_text(model, disguised, plain):
    assert Deobfuscator(model.character_costs).restore(disguised) == plain


def test_viterbi_finds_minimum_cost_path(model):
    def compute_cost(path):
        context, cost = 0, sum(cost for _, cost in path)
        for symbol in map(symbol_of, "".join(text for text, _ in path)):
            if ngram := context * N_SYMBOLS + symbol:
                cost += float(model.character_costs[ngram])
                context = ngram % N_CONTEXTS if symbol else 0
        return cost

    deobfuscator = Deobfuscator(model.character_costs)
    rng = random.Random(0)
    for _ in range(200):
        lattice = deobfuscator.lattice("".join(rng.choices("ddtoo10$.-", k=7)))
        paths, decoded = list(product(*lattice)), deobfuscator.best_path(lattice)
        matching_paths = [
            path for path in paths if "".join(text for text, _ in path) == decoded
        ]
        assert min(map(compute_cost, matching_paths)) == pytest.approx(
            min(map(compute_cost, paths))
        )


def test_character_model_is_normalized_and_independent_of_partitioning(spark):
    documents_df = table(spark, "documents", DOCUMENTS)
    costs = fit_character_model(documents_df)
    assert np.exp(-costs).reshape(-1, N_SYMBOLS).sum(axis=1) == pytest.approx(
        1, abs=1e-4
    )
    assert (costs == fit_character_model(documents_df.coalesce(1))).all()


def test_flags_obfuscated_insults_at_any_position_but_not_edge_case_texts(spark, model):
    long_text = generate_text("long", 30_000)
    toxic_texts = ["1d10t m o r o n", f"{long_text} stuuupid l0ser w.o.r.t.h.l.e.s.s"]
    documents_df = table(
        spark, "documents", enumerate([*toxic_texts, long_text, *EDGE_CASE_TEXTS] * 2)
    )
    scored_rows = score_toxicity(
        documents_df.selectExpr("*", "'x' AS toxicity"), model
    ).collect()
    assert len(scored_rows) == documents_df.count()
    assert all(0 <= row.toxicity <= 1 for row in scored_rows)
    assert {row.text for row in scored_rows if row.toxicity >= 0.5} == set(toxic_texts)


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_flags_nothing_without_toxic_training_examples(spark, labels):
    documents_df = table(spark, "documents", DOCUMENTS[:8])
    model = fit_toxicity(documents_df, table(spark, "labels", labels))
    assert score_toxicity(documents_df, model).filter("toxicity >= 0.5").isEmpty()


def make_long_toxic_text():
    """Generate a synthetic toxic text with about 5,000 words and stems found in no other text."""
    rng = random.Random(0)
    words = ("".join(rng.sample(ascii_lowercase, 8)) for _ in range(1000))
    return " ".join([*words, "idiot"])


def get_flagged_ids(spark, model):
    scored_df = score_toxicity(table(spark, "documents", DOCUMENTS), model)
    return {row.doc_id for row in scored_df.filter("toxicity >= 0.5").collect()}


@pytest.mark.parametrize("rows_per_label", [8000, 60])
def test_training_deduplicates_long_toxic_texts(spark, rows_per_label):
    toxic_text = make_long_toxic_text()
    duplicate_ids = range(300, 450)
    documents_df = table(
        spark,
        "documents",
        [*DOCUMENTS, *((doc_id, toxic_text) for doc_id in duplicate_ids)],
    )

    def fit_model(labelled_ids):
        labels_df = table(
            spark, "labels", [*LABELS, *((doc_id, 1) for doc_id in labelled_ids)]
        )
        return fit_toxicity(documents_df, labels_df, rows_per_label=rows_per_label)

    baseline_model = fit_model(duplicate_ids[-1:])
    duplicates_model = fit_model(duplicate_ids)
    assert get_flagged_ids(spark, duplicates_model) == {
        doc_id for doc_id, toxic in LABELS if toxic
    }
    assert duplicates_model.terms == baseline_model.terms
    assert (duplicates_model.weights == baseline_model.weights).all()


def test_near_duplicate_terms_do_not_displace_insults_from_lexicon(spark):
    toxic_text = make_long_toxic_text()
    duplicate_ids = range(300, 450)
    documents = [
        *DOCUMENTS,
        *((doc_id, f"{toxic_text} {doc_id}") for doc_id in duplicate_ids),
    ]
    labels = [*LABELS, *((doc_id, 1) for doc_id in duplicate_ids)]
    model = fit_toxicity(
        table(spark, "documents", documents), table(spark, "labels", labels)
    )
    assert {f"{insult} " for insult in INSULTS} <= set(model.terms)
    assert get_flagged_ids(spark, model) == {
        doc_id for doc_id, toxic in LABELS if toxic
    }


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    def get_scores(name, labels):
        (tmp_path / name).mkdir()
        corpus = write_corpus(tmp_path / name, documents=DOCUMENTS, labels=labels)
        return sorted(toxicity_scores(spark, corpus).collect())

    baseline = get_scores("true", LABELS)
    flipped_labels = [
        (doc_id, toxic ^ baseline[doc_id].held_out) for doc_id, toxic in LABELS
    ]
    assert (
        flipped_labels != LABELS and get_scores("flipped", flipped_labels) == baseline
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark, test_data):
    corpus = test_data / "sf0.1"
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table(corpus / "labels.parquet")
    }
    held_out_rows = toxicity_scores(spark, corpus).filter("held_out").collect()
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in held_out_rows
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
