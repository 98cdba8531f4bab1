"""Language identification with a fastText-style classifier.

A text is represented by the mean embedding of its subwords: the character n-grams of its words,
hashed into a fixed number of buckets. A linear softmax classifier predicts the language, as in
Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). Probabilities are
calibrated by temperature scaling on held-out texts, and low-confidence predictions are rejected.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from chartveil.llm.batches import map_characters, map_texts
from chartveil.llm.frames import hash_uniform, sample_per_class

UNDETERMINED = "und"
MAX_SUBWORD_LENGTH = 4
BUCKET_BITS = 18
CHARACTERS_AT_ONCE = 2**16

# Split each training text into passages of about one of these lengths to also cover short inputs.
PASSAGE_LENGTHS = (24, 96, 384, 1024)
CALIBRATION_SHARE = 5
LEARNING_RATE = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """Classifier with one ``embeddings`` row per bucket and one ``output`` column per language."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray

    def logits(self, texts: Sequence[str]) -> np.ndarray:
        sums = np.zeros((len(texts), self.embeddings.shape[1]))
        counts = np.zeros(len(texts))
        for rows, starts, buckets in _iter_subword_buckets(texts):
            position_sums = sum(self.embeddings.take(row, axis=0) for row in buckets)
            sums[rows] += np.add.reduceat(position_sums, starts, dtype=float)
            counts[rows] += np.add.reduceat(np.count_nonzero(buckets, axis=0), starts)
        return sums / np.maximum(counts, 1)[:, None] @ self.output

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return each text's most likely language and its probability, breaking ties by name."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        probs = _softmax(self.logits(texts))
        predictions = [self.languages[idx] for idx in probs.argmax(axis=1)]
        return list(zip(predictions, probs.max(axis=1).round(9).tolist(), strict=True))


def _letter_code_point(character: str) -> int:
    return ord(character) if unicodedata.category(character)[0] in "LM" else 0


def _iter_subword_buckets(
    texts: Sequence[str],
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the slice of ``texts``, their start offsets and the buckets for each character window.

    The bucket matrix has one row per subword length and one column per position. Bucket 0 means
    that no subword starts there. A subword may begin or end with a word boundary.
    """
    lowered = [f" {text.lower()}" for text in texts]
    offsets = np.cumsum([0, *map(len, lowered)])
    joined = "".join(lowered) + " " * MAX_SUBWORD_LENGTH
    for start in range(0, offsets[-1], CHARACTERS_AT_ONCE):
        size = min(CHARACTERS_AT_ONCE, offsets[-1] - start)
        letters = map_characters(
            joined[start : start + size + MAX_SUBWORD_LENGTH], _letter_code_point
        )
        buckets = np.empty((MAX_SUBWORD_LENGTH, size), np.intp)
        hashes = np.ones(size, np.uint32)
        in_word = letters[1 : size + 1] != 0
        for last in range(MAX_SUBWORD_LENGTH):
            hashes = (hashes ^ hashes >> 15 ^ letters[last : last + size]) * np.uint32(
                0x9E3779B1
            )
            if last > 1:
                in_word &= letters[last - 1 : last - 1 + size] != 0
            is_subword = in_word if last else letters[:size] != 0
            buckets[last] = (hashes >> 32 - BUCKET_BITS) * is_subword
        rows = slice(
            offsets.searchsorted(start, "right") - 1, offsets.searchsorted(start + size)
        )
        yield rows, np.maximum(offsets[rows] - start, 0), buckets


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify_language(
    documents: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_confidence: float = 0.5,
) -> DataFrame:
    """Classify each full text and add ``language``, ``confidence`` and ``rejected`` columns.

    Null texts and texts without letters get ``und`` with confidence 0 and are rejected. All others
    get a language the model was trained on and are rejected below ``min_confidence``. A model with
    no languages labels every text ``und`` and does not reject those that contain a letter.
    Duplicate rows are kept and existing output columns are overwritten. Requires no shuffle.
    """
    prediction = map_texts(
        text, lambda: model.predict, "struct<language: string, confidence: double>"
    )
    has_letter = _has_letter(text)
    is_low_confidence = prediction["confidence"] < (
        min_confidence if model.languages else 0.0
    )
    return documents.withColumns(
        {
            "language": F.when(has_letter, prediction["language"]).otherwise(
                UNDETERMINED
            ),
            "confidence": F.when(has_letter, prediction["confidence"]).otherwise(0.0),
            "rejected": ~has_letter | is_low_confidence,
        }
    )


def fit_language_model(
    examples: DataFrame,
    text: str = "text",
    label: str = "lang",
    texts_per_language: int = 2000,
    max_passages: int = 16_000,
    dimensions: int = 16,
    epochs: int = 3,
) -> LanguageModel:
    """Train a classifier on the deduplicated rows that have a label and contain a letter.

    About ``texts_per_language`` texts per language are sampled and split into passages. At most
    ``max_passages`` passages, each under 1,100 characters, are collected to the driver. Every fifth
    text of each language is held out to calibrate the confidence.
    """
    labelled_df = examples.select(
        F.col(text).alias("text"), F.col(label).cast("string").alias("lang")
    )
    valid_df = labelled_df.filter(F.isnotnull("lang") & _has_letter("text"))
    passages = _sample_passages(
        sample_per_class(valid_df, "text", "lang", texts_per_language), max_passages
    )
    languages = tuple(sorted({row.lang for row in passages}))
    train_rows, holdout_rows = _train_holdout_split(passages)
    model = _train(train_rows, languages, dimensions, epochs)
    return replace(model, output=model.output / _fit_temperature(model, holdout_rows))


def _sample_passages(sample_df: DataFrame, max_passages: int) -> list[Row]:
    """Sample passages from any position, taking about as many from short texts as long ones."""
    patterns = F.lit([rf"(?s).{{1,{length}}}\S{{0,32}}" for length in PASSAGE_LENGTHS])
    source_hash = F.xxhash64("text", "lang")
    pattern = patterns[F.pmod(source_hash, F.lit(len(PASSAGE_LENGTHS))).cast("int")]
    passages = F.regexp_extract_all(F.make_valid_utf8("text"), pattern, 0)
    return (
        sample_df.select("lang", source_hash.alias("origin"), passages.alias("parts"))
        .select(
            "lang",
            "origin",
            F.size("parts").alias("n"),
            F.explode("parts").alias("text"),
        )
        .filter(_has_letter("text"))
        .orderBy(hash_uniform("origin", "text") * F.col("n"))
        .limit(max_passages)
        .collect()
    )


def _train_holdout_split(passages: list[Row]) -> tuple[list[Row], list[Row]]:
    train_rows = []
    holdout_rows = []
    source_ordinals = defaultdict(dict)
    for row in passages:
        ordinal = source_ordinals[row.lang].setdefault(
            row.origin, len(source_ordinals[row.lang]) + 1
        )
        (train_rows if ordinal % CALIBRATION_SHARE else holdout_rows).append(row)
    return train_rows, holdout_rows


def _train(
    passages: list[Row], languages: tuple[str, ...], dimensions: int, epochs: int
) -> LanguageModel:
    """Run stochastic gradient descent, one passage per step, with linear learning rate decay."""
    rng = np.random.default_rng(0)
    # Unseen subwords keep zero embeddings, so out-of-vocabulary text gets a uniform distribution.
    embeddings = np.zeros((2**BUCKET_BITS, dimensions), np.float32)
    output = rng.normal(size=(dimensions, len(languages))).astype(np.float32)
    examples = [
        (*_bag_of_subwords(row.text), languages.index(row.lang)) for row in passages
    ]
    order = [idx for _ in range(epochs) for idx in rng.permutation(len(examples))]
    for step, idx in enumerate(order):
        buckets, frequencies, language_idx = examples[idx]
        subword_embeddings = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ subword_embeddings
        error = _softmax(mean_embedding @ output)
        error[language_idx] -= 1
        error *= LEARNING_RATE * (1 - step / len(order))
        embeddings[buckets] = subword_embeddings - np.outer(frequencies, output @ error)
        output -= np.outer(mean_embedding, error)
    # Only the output's column space affects the logits, so fewer languages need fewer dimensions.
    basis, output = np.linalg.qr(output)
    return LanguageModel(languages, embeddings @ basis, output)


def _bag_of_subwords(text: str) -> tuple[np.ndarray, np.ndarray]:
    all_buckets = np.concatenate(
        [buckets[buckets > 0] for _, _, buckets in _iter_subword_buckets([text])]
    )
    buckets, counts = np.unique(all_buckets.astype(np.int32), return_counts=True)
    return buckets, (counts / max(len(all_buckets), 1)).astype(np.float32)


def _fit_temperature(model: LanguageModel, holdout_rows: list[Row]) -> float:
    """Return the temperature that minimizes log loss on held-out passages.

    Targets use add-one smoothing, as in Platt scaling, so that a small holdout set with no
    misclassifications doesn't make the model overconfident.
    """
    if not holdout_rows:
        return 1.0
    logits = model.logits([row.text for row in holdout_rows])
    one_hot = np.equal.outer([row.lang for row in holdout_rows], model.languages)
    targets = (one_hot * len(holdout_rows) + 1) / (
        len(holdout_rows) + len(model.languages)
    )

    def log_loss(temperature: float) -> float:
        return -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()

    return min(np.geomspace(1 / 8, 8, 49), key=log_loss)
