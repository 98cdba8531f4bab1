"""Count the tokens in the most likely (Viterbi) segmentation under a unigram model.

The best score of a prefix is independent of what follows it. Each task therefore inserts distinct
pre-tokens into a trie and computes the forward score once per node, however many words share the
prefix. Counts at terminal nodes are cached, so counting a text takes one lookup per word.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame

from chartveil.llm.batches import MemoCache, TextFunction, map_texts
from chartveil.llm.vocabulary import TOKENIZER_BATCH_BYTES, Vocabulary

# Scores are quantized to this step, so sums are exact and ties do not depend on summation order.
RESOLUTION = 2.0**-16
# An out-of-vocabulary character scores this much below the rarest piece.
UNKNOWN_PENALTY = 10.0
MAX_NODES = 2**19


def log_probabilities(scores: Mapping[str, float]) -> dict[str, float]:
    """Return a model's scores as unigram log probabilities.

    A unigram model stores these directly. A BPE model stores integer scores that rank its pieces
    by frequency, which are converted to probabilities using Zipf's law.
    """
    if all(score.is_integer() for score in scores.values()):
        harmonic = sum(1 / rank for rank in range(1, len(scores) + 1))
        ranked = enumerate(sorted(scores, key=scores.get, reverse=True), 1)
        scores = {piece: -math.log(rank * harmonic) for rank, piece in ranked}
    return {
        piece: round(score / RESOLUTION) * RESOLUTION for piece, score in scores.items()
    }


class PrefixTrie:
    """Stores the score and token count of the best segmentation of each prefix."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        # Index all piece suffixes, so the search for longer pieces can stop at the first miss.
        suffixes = (piece[start:] for piece in scores for start in range(1, len(piece)))
        self._endings = {**dict.fromkeys(suffixes, -math.inf), **scores}
        self._clear()

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._best, self._n_tokens = array("d", [0.0]), array("q", [0])

    def __len__(self) -> int:
        return len(self._children)

    def insert(self, word: str) -> int:
        """Insert ``word``, creating any missing nodes, and return its token count."""
        if len(self._children) > MAX_NODES:
            self._clear()
        children, node, path = self._children, 0, [0]
        for code_point in map(ord, word):
            edge = node << 21 | code_point
            if (node := children.get(edge)) is None:
                node = children[edge] = self._add_node(word, path)
            path.append(node)
        return self._n_tokens[node]

    def _add_node(self, word: str, path: list[int]) -> int:
        """Add the node extending ``path`` by one character, scoring each candidate final piece."""
        end = len(path)
        best_scores = self._best
        token_counts = self._n_tokens
        best_score = best_scores[path[-1]] + self._unknown_score
        n_unknown = len(word[end - 1].encode()) if self._byte_fallback else 1
        n_tokens = token_counts[path[-1]] + n_unknown
        for start in range(end - 1, -1, -1):
            if (score := self._endings.get(word[start:end])) is None:
                break
            prev_node = path[start]
            score += best_scores[prev_node]
            if (
                score > best_score
                or score == best_score
                and token_counts[prev_node] < n_tokens
            ):
                best_score = score
                n_tokens = token_counts[prev_node] + 1
        best_scores.append(best_score)
        token_counts.append(n_tokens)
        return len(best_scores) - 1


def count_tokens(documents: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``n_pre_tokens`` and ``n_tokens`` columns for each full text using a SentencePiece model.

    Ties go to the segmentation with the fewest tokens. An out-of-vocabulary character counts as one
    token per byte if the model has byte fallback, and as one token otherwise. For a BPE model this
    is the unigram segmentation over its vocabulary, which only approximates the BPE result.

    Null or empty text has a count of 0. Duplicate rows are preserved, and existing columns with the
    same names are overwritten. Does not shuffle.
    """

    def make_counter() -> TextFunction:
        vocabulary = Vocabulary(model)
        trie = PrefixTrie(
            log_probabilities(vocabulary.scores), bool(vocabulary.byte_ids)
        )
        count_cache = MemoCache(trie.insert)

        def count_batch(texts: list[str]) -> list[tuple[int, int]]:
            distinct, indices, offsets = vocabulary.pre_tokens(texts)
            counts = np.fromiter(map(count_cache.__getitem__, distinct), int)
            token_offsets = np.concatenate([[0], np.cumsum(counts[indices])])[offsets]
            return list(zip(np.diff(offsets), np.diff(token_offsets), strict=True))

        return count_batch

    result_type = "struct<n_pre_tokens: long, n_tokens: long>"
    counts = map_texts(text, make_counter, result_type, TOKENIZER_BATCH_BYTES)
    return documents.withColumns(
        {name: counts[name] for name in ("n_pre_tokens", "n_tokens")}
    )
