"""Restore words obfuscated by leetspeak, spacing or repetition.

Obfuscation is modeled as a noisy channel. Each run of one character has a few candidate decodings,
each with a channel cost, and together they form a lattice. The Viterbi algorithm finds the
lowest-cost path under the channel model and a character language model trained on the corpus.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartveil.llm.batches import (
    MemoCache,
    map_characters,
    map_texts,
    sanitize_utf8,
    text_batches,
)

# A fixed alphabet keeps the model size constant: word boundary, a to z, other letters, and digits.
GAP = 0
OTHER_LETTER = 27
DIGIT = 28
N_SYMBOLS = 29
NGRAM_ORDER = 4
N_CONTEXTS = N_SYMBOLS ** (NGRAM_ORDER - 1)

# Maps digits, symbols, and Cyrillic and Greek letters to the Latin letters they can replace.
HOMOGLYPHS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "g",
        "7": "t",
        "8": "b",
    },
    **{"9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"},
    **{
        "а": "a",
        "с": "c",
        "е": "e",
        "і": "i",
        "о": "o",
        "р": "p",
        "ѕ": "s",
        "х": "x",
        "у": "y",
    },
    **{"α": "a", "ι": "i", "ο": "o"},
    "*": "aeiou",
}

# Channel cost of each edit type, in nats.
SUBSTITUTION_COST = 3.0
INSERTION_COST = 1.5
DOUBLING_COST = 6.0
ELONGATION_COST = 1.0
# In text spelled out letter by letter, a separator is rarely a real word boundary.
WORD_END_COST = 4.0
# The corpus also contains obfuscated words, which biases the model toward leaving them unchanged.
LITERAL_COST = 3.0

# A span is a word, or three or more space-separated single characters. Trailing commas and
# periods are unambiguous, so they are excluded.
_SPAN = re.compile(
    r"(?:\S {1,3}){2,}\S(?=[.,;:!?]*(?!\S))|[^\s.,]++(?:[.,]++[^\s.,]++)*"
)
_TWO_LETTERS = re.compile(r"[^\W_]{2}")
_HOMOGLYPH_CHARS = re.escape("".join(HOMOGLYPHS))
# A run of one character that may have several decodings: a symbol, homoglyph or repeated letter.
_AMBIGUOUS_RUN = re.compile(rf"([\W_{_HOMOGLYPH_CHARS}])\1*|(.)\2+")
_LATIN_LETTER = re.compile("[a-z]")

Candidate = tuple[str, float]


def symbol_of(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - ord("a") + 1
    category = unicodedata.category(character)[0]
    return OTHER_LETTER if category in "LM" else DIGIT if category == "N" else GAP


def _normalize_text(text: str) -> str:
    return unicodedata.normalize("NFKC", text).lower()


def fit_character_model(corpus: DataFrame, text: str = "text") -> np.ndarray:
    """Fit a character 4-gram model and return each n-gram's conditional negative log-probability.

    Counts are pre-aggregated per task, so each task emits at most ``N_SYMBOLS**NGRAM_ORDER`` rows.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_SYMBOLS**NGRAM_ORDER, np.int64)
        for batch in batches:
            for texts in text_batches(batch.column(0)):
                counts += np.bincount(
                    _encode_ngrams(" ".join(texts)), minlength=len(counts)
                )
        ngram_ids = np.flatnonzero(counts)
        yield pa.record_batch({"gram": ngram_ids, "n": counts[ngram_ids]})

    task_counts = corpus.select(sanitize_utf8(text)).mapInArrow(
        count_ngrams, "gram long, n long"
    )
    totals = task_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(N_SYMBOLS**NGRAM_ORDER)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    return (
        -np.log(_witten_bell(counts.reshape([N_SYMBOLS] * NGRAM_ORDER)))
        .astype(np.float32)
        .ravel()
    )


def _encode_ngrams(text: str) -> np.ndarray:
    """Encode the n-gram ending at each symbol as an integer. Context resets at word boundaries."""
    symbols = map_characters(
        " " * (NGRAM_ORDER - 1) + _normalize_text(text) + " ", symbol_of
    )
    ngram_ids = symbols[NGRAM_ORDER - 1 :].copy()
    in_word = np.ones(len(ngram_ids), bool)
    for lag in range(1, NGRAM_ORDER):
        lagged = symbols[NGRAM_ORDER - 1 - lag : -lag]
        in_word &= lagged != GAP
        ngram_ids += lagged * in_word * N_SYMBOLS**lag
    return ngram_ids[ngram_ids > 0]


def _witten_bell(counts: np.ndarray) -> np.ndarray:
    """Estimate P(last symbol | context) from counts, using Witten-Bell smoothing."""
    lower_order = _witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / N_SYMBOLS
    n_distinct = np.maximum((counts > 0).sum(axis=-1, keepdims=True), 1)
    return (counts + n_distinct * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + n_distinct
    )


class Deobfuscator:
    """Decodes texts with a character language model, caching the result for each span."""

    def __init__(self, character_costs: np.ndarray) -> None:
        self._costs = memoryview(character_costs)
        self._spans = MemoCache(self._restore_span)
        self._readings = MemoCache(lambda args: generate_candidates(*args))
        self._symbols = MemoCache(symbol_of)

    def restore(self, text: str) -> str:
        """Return the most likely decoding of ``text``, lowercased and without punctuation."""
        return " ".join(
            filter(
                None, map(self._spans.__getitem__, _SPAN.findall(_normalize_text(text)))
            )
        )

    def restore_all(self, texts: list[str]) -> list[str]:
        return [self.restore(text) for text in texts]

    def _restore_span(self, span: str) -> str:
        if not _AMBIGUOUS_RUN.search(span):
            return span
        # Assume a span with no Latin letters, such as a number or a Russian word, isn't obfuscated.
        if not _LATIN_LETTER.search(span):
            return " ".join(
                "".join(c if self._symbols[c] else " " for c in span).split()
            )
        return " ".join(self.best_path(self.lattice(span)).split())

    def lattice(self, span: str) -> list[list[Candidate]]:
        """Build the candidates for each segment of ``span``, including its final word boundary."""
        is_spelled_out = not _TWO_LETTERS.search(span)
        lattice, offset = [], 0
        for run in _AMBIGUOUS_RUN.finditer(span):
            lattice += [
                [(span[offset : run.start()], 0.0)],
                self._readings[run[0], is_spelled_out],
            ]
            offset = run.end()
        return [*lattice, [(span[offset:] + " ", 0.0)]]

    def best_path(self, lattice: list[list[Candidate]]) -> str:
        """Return the lowest-cost decoding of a lattice. Viterbi states are n-gram contexts."""
        costs = self._costs
        symbol_of = self._symbols.__getitem__
        paths = {GAP: (0.0, None)}
        for candidates in lattice:
            next_paths = {}
            for prev_context, (prev_cost, backpointer) in paths.items():
                for text, cost in candidates:
                    context, cost = prev_context, cost + prev_cost
                    for symbol in map(symbol_of, text):
                        if ngram_id := context * N_SYMBOLS + symbol:
                            cost += costs[ngram_id]
                            context = ngram_id % N_CONTEXTS if symbol else GAP
                    if context not in next_paths or cost < next_paths[context][0]:
                        next_paths[context] = (cost, (backpointer, text))
            paths = next_paths
        (_, backpointer), parts = paths[GAP], []
        while backpointer:
            backpointer, text = backpointer
            parts.append(text)
        return "".join(reversed(parts))


def generate_candidates(run: str, is_spelled_out: bool) -> list[Candidate]:
    """Return the candidate decodings for a run of one character, with their channel costs."""
    character = run[0]
    letter_costs = dict.fromkeys(HOMOGLYPHS.get(character, ""), SUBSTITUTION_COST)
    looks_obfuscated = bool(letter_costs) or len(run) > 2
    if character.isalpha():
        letter_costs[character] = 0.0
    if symbol_of(character) != GAP:
        candidates = {run: LITERAL_COST if looks_obfuscated else 0.0}
    elif is_spelled_out and len(run) == 1:
        candidates = {" ": WORD_END_COST, "": 0.0}
    else:
        candidates = {" ": 0.0, "": INSERTION_COST}
    repetition_cost = {1: 0.0, 2: DOUBLING_COST}.get(len(run), ELONGATION_COST)
    for letter, cost in letter_costs.items():
        candidates.setdefault(letter, cost + repetition_cost)
        if len(run) > 1:
            candidates.setdefault(
                2 * letter, cost + (repetition_cost if len(run) > 2 else 0.0)
            )
    return list(candidates.items())


def deobfuscate(text: Column | str, character_costs: np.ndarray) -> Column:
    """Deobfuscate a text column. Nulls are treated as empty strings."""
    return map_texts(text, lambda: Deobfuscator(character_costs).restore_all, "string")
