"""Toxicity scoring for text, after normalizing leetspeak, spacing and repeated characters.

The score is a logistic regression on the term frequencies of the deobfuscated text, over a learned
lexicon of words and stems. Term weights are non-negative, so benign words can't offset toxic ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartveil.llm.batches import TextFunction, map_texts, sanitize_utf8, text_batches
from chartveil.llm.deobfuscation import Deobfuscator, fit_character_model, deobfuscate
from chartveil.llm.frames import hash_uniform, sample_per_class
from chartveil.llm.optimizer import maximize
from chartveil.operators.joins import join_derived
from chartveil.operators.ranking import first_per_group
from chartveil.sources.locations import ScratchSpace

STEM_LENGTHS = (4, 5, 6, 7)
# Feature selection thresholds: a term's minimum odds ratio for toxicity, and the minimum z-score
# of its toxic rate, both relative to the base rate.
MIN_ODDS_RATIO, MIN_Z_SCORE = 3.0, 3.0
# Texts above this word count may get a length penalty, as they are more prone to spurious matches.
SHORT_TEXT_WORDS = 256
L1_PENALTY, L2_PENALTY = 0.3, 0.03

# Feature indices. Every text has the bias and length features; term features start at FIRST_TERM.
BIAS, LENGTH, FIRST_TERM = range(3)
FEATURES_TYPE = "array<struct<feature: int, value: double>>"


def _extract_terms(restored_texts: list[str]) -> pa.Table:
    """Return ``row`` and ``term`` for each word or stem occurrence. Words get a trailing space."""
    tokenized = pc.split_pattern(pa.array(restored_texts, pa.string()), " ")
    words = tokenized.flatten()
    rows = tokenized.value_parent_indices()
    tables = [
        pa.table({"row": rows, "term": pc.binary_join_element_wise(words, "", " ")})
    ]
    for length in STEM_LENGTHS:
        is_long_enough = pc.greater_equal(pc.utf8_length(words), length)
        words = words.filter(is_long_enough)
        rows = rows.filter(is_long_enough)
        tables.append(
            pa.table({"row": rows, "term": pc.utf8_slice_codeunits(words, 0, length)})
        )
    return pa.concat_tables(tables)


def _extract_features(restored_texts: list[str], terms: list[str]) -> pa.ListArray:
    """Return a sparse feature vector of type ``FEATURES_TYPE`` for each text."""
    occurrences = _extract_terms(restored_texts)
    n_features = FIRST_TERM + len(terms)
    term_idx = (
        pc.index_in(occurrences["term"], pa.array(terms, pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    matches = (occurrences["row"].to_numpy() * n_features + FIRST_TERM + term_idx)[
        term_idx >= 0
    ]
    offsets = np.arange(len(restored_texts)) * n_features
    flat_idx, counts = np.unique(
        np.r_[offsets + BIAS, offsets + LENGTH, matches], return_counts=True
    )
    feature_idx = (flat_idx % n_features).astype(np.int32)
    values = np.log2(1 + counts)
    n_words = np.array([text.count(" ") + 1 for text in restored_texts])
    values[feature_idx == LENGTH] = -np.log(np.maximum(n_words / SHORT_TEXT_WORDS, 1.0))
    entries = pa.StructArray.from_arrays([feature_idx, values], ["feature", "value"])
    return pa.ListArray.from_arrays(
        np.r_[np.flatnonzero(feature_idx == BIAS), len(flat_idx)], entries
    )


def _to_coo_arrays(features: pa.ListArray) -> list[np.ndarray]:
    """Convert sparse feature vectors to COO format: row indices, feature indices and values."""
    columns = (features.value_parent_indices(), *features.flatten().flatten())
    return [column.to_numpy() for column in columns]


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, plus the lexicon and regression weights for scoring."""

    character_costs: np.ndarray
    terms: list[str]
    weights: np.ndarray

    def scorer(self) -> TextFunction:
        deobfuscator = Deobfuscator(self.character_costs)

        def score(texts: list[str]) -> np.ndarray:
            row_idx, feature_idx, values = _to_coo_arrays(
                _extract_features(deobfuscator.restore_all(texts), self.terms)
            )
            return _sigmoid(np.bincount(row_idx, self.weights[feature_idx] * values))

        return score


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 for each row's full text, without a shuffle.

    Null or empty text scores the same as a short text with no lexicon terms. Duplicate rows are
    preserved, and an existing ``toxicity`` column is overwritten.
    """
    return documents.withColumn("toxicity", map_texts(text_col, model.scorer, "double"))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    rows_per_label: int = 8000,
) -> ToxicityModel:
    """Fit the character model on all ``documents``, and the lexicon on the labelled ones.

    The lexicon is fitted on a stratified sample of about ``rows_per_label`` texts per class, capped
    at ``3 * rows_per_label`` in total. It includes every term that passes feature selection, and
    the L1 penalty then drives uninformative weights to zero. Labels other than 0 and 1, and labels
    with no matching document, are ignored. Texts are deduplicated across keys, and conflicting
    labels resolve to toxic. With no toxic examples, every text scores below 0.5.
    """
    character_costs = fit_character_model(documents, text_col)
    labels_df = labels.select(
        F.col(key_col).alias("key"), F.col(label_col).cast("int").alias("toxic")
    )
    texts_df = documents.select(
        F.col(key_col).alias("key"), sanitize_utf8(text_col).alias("text")
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        examples = _sample_examples(
            texts_df, labels_df.filter("toxic IN (0, 1)"), rows_per_label, scratch
        )
        examples = scratch.keep(
            examples.withColumn("text", deobfuscate("text", character_costs))
        )
        terms = _select_toxic_terms(examples)
        features = map_texts(
            "text", lambda: partial(_extract_features, terms=terms), FEATURES_TYPE
        )
        featurized = examples.select(
            "digest", "toxic", "weight", features.alias("features")
        )
        sorted_examples = featurized.toArrow().sort_by("digest")
    return ToxicityModel(
        character_costs, terms, _fit_weights(sorted_examples, len(terms))
    )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, rows_per_label: int, scratch: ScratchSpace
) -> DataFrame:
    """Deduplicate and sample labelled texts by digest, so only the sampled texts are shuffled."""
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    any_toxic = F.max("toxic").alias("toxic")
    labelled = join_derived(
        texts.drop("text"), labels.groupBy("key").agg(any_toxic), "key"
    )
    deduplicated = scratch.keep(labelled.groupBy("digest").agg(any_toxic))
    stratified = sample_per_class(deduplicated, "digest", "toxic", rows_per_label)
    sample = stratified.orderBy(
        hash_uniform("digest") * F.col("weight"), "toxic"
    ).limit(3 * rows_per_label)
    return first_per_group(
        texts.join(F.broadcast(sample), "digest"), ["digest"], ["key"]
    )


def _select_toxic_terms(examples: DataFrame) -> list[str]:
    """Return the terms that meet the odds ratio and z-score thresholds, highest z-score first."""
    [base_rate] = examples.agg(F.avg("toxic")).first()
    if base_rate in (None, 0, 1):
        return []
    counts = examples.mapInArrow(
        _count_document_frequencies, "term string, n long, n_toxic long"
    )
    n_docs, n_toxic = F.sum("n"), F.sum("n_toxic")
    z_score = (n_toxic - base_rate * n_docs) / F.sqrt(
        base_rate * (1 - base_rate) * n_docs
    )
    meets_odds_ratio = n_toxic * (1 - base_rate) >= MIN_ODDS_RATIO * base_rate * (
        n_docs - n_toxic
    )
    scored = counts.groupBy("term").agg(F.when(meets_odds_ratio, z_score).alias("z"))
    significant_terms = scored.filter(F.col("z") >= MIN_Z_SCORE)
    return [
        row.term for row in significant_terms.orderBy(F.desc("z"), "term").collect()
    ]


def _count_document_frequencies(
    examples: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch counts of the documents, and the toxic documents, containing each term."""
    for batch in examples:
        for label in (0, 1):
            for texts in text_batches(
                batch["text"].filter(pc.equal(batch["toxic"], label))
            ):
                distinct_pairs = (
                    _extract_terms(texts)
                    .group_by(["row", "term"], use_threads=False)
                    .aggregate([])
                )
                terms, n_docs = distinct_pairs["term"].value_counts().flatten()
                yield pa.record_batch(
                    [terms, n_docs, pc.multiply(n_docs, label)],
                    ["term", "n", "n_toxic"],
                )


def _fit_weights(examples: pa.Table, n_terms: int) -> np.ndarray:
    row_idx, feature_idx, values = _to_coo_arrays(examples["features"].combine_chunks())
    sample_weights, labels = examples["weight"].to_numpy(), examples["toxic"].to_numpy()
    sample_weights = sample_weights / sample_weights.min(initial=np.inf)
    is_bias = np.arange(FIRST_TERM + n_terms) == BIAS

    def gradient(weights: np.ndarray) -> np.ndarray:
        residuals = labels - _sigmoid(
            np.bincount(row_idx, weights[feature_idx] * values, len(examples))
        )
        log_likelihood_grad = np.bincount(
            feature_idx, (sample_weights * residuals)[row_idx] * values, len(weights)
        )
        # The bias has no L1/L2 penalty; an empty text counts as one extra non-toxic example instead.
        return log_likelihood_grad - np.where(
            is_bias, _sigmoid(weights), L1_PENALTY + L2_PENALTY * weights
        )

    return maximize(
        gradient, np.where(is_bias, -np.inf, 0.0), steps=400, learning_rate=0.1
    )
