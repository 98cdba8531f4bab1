"""Encoding and comparison of vectors as permutations of their nearest pivots.

Implements the metric inverted file of Amato and Savino, "Approximate Similarity Search in Metric
Spaces using Inverted Files" (2008): similar vectors have similar pivot rankings.
"""

from __future__ import annotations

import numpy as np

ROWS_PER_BATCH = 1024


def split_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split non-zero vectors into unit vectors and L2 norms, scaling first to avoid overflow."""
    scale = np.abs(vectors).max(axis=1, keepdims=True, initial=0.0)
    scaled_norms = np.linalg.norm(vectors / scale, axis=1, keepdims=True)
    return vectors / scale / scaled_norms, (scale * scaled_norms).ravel()


class InvertedFile:
    """Inverted index from each pivot to the permutations that contain it and its rank in each."""

    def __init__(self, permutations: np.ndarray, n_pivots: int) -> None:
        self.n_rows, self.depth = permutations.shape
        sort_order = np.argsort(permutations, axis=None, kind="stable")
        rows, ranks = np.divmod(sort_order, self.depth)
        splits = np.searchsorted(
            permutations.ravel()[sort_order], np.arange(1, n_pivots)
        )
        weights = (2 * (self.depth - ranks)).astype(np.uint16)
        self._postings = list(
            zip(np.split(rows, splits), np.split(weights, splits), strict=True)
        )

    def footrule(self, queries: InvertedFile) -> np.ndarray:
        """Return Spearman's footrule distance per query-vector pair, reading only shared pivots.

        A pivot missing from a permutation is ranked just after its last entry. Disjoint
        permutations have distance ``depth * (depth + 1)``, and each shared pivot reduces it.
        """
        max_distance = self.depth * (self.depth + 1)
        distances = np.full(queries.n_rows * self.n_rows, max_distance, np.uint16)
        posting_pairs = zip(queries._postings, self._postings, strict=True)
        for (query_rows, query_weights), (rows, weights) in posting_pairs:
            flat_idx = np.add.outer(query_rows * self.n_rows, rows).ravel()
            np.subtract.at(
                distances, flat_idx, np.minimum.outer(query_weights, weights).ravel()
            )
        return distances.reshape(queries.n_rows, self.n_rows)


class Pivots:
    """Unit-length pivots selected from a sample of vectors by farthest-first traversal."""

    def __init__(self, sample: np.ndarray, n_pivots: int, depth: int) -> None:
        directions, _ = split_norms(sample)
        pivot_rows = []
        max_similarity = np.full(len(sample), -np.inf)
        # A cluster of near-duplicates yields one pivot, even if it dominates the sample.
        while len(pivot_rows) < n_pivots and max_similarity.min() < 1 - 1e-9:
            pivot_rows.append(max_similarity.argmin())
            max_similarity = np.maximum(
                max_similarity, directions @ directions[pivot_rows[-1]]
            )
        self.directions = directions[pivot_rows]
        self.depth = min(depth, len(pivot_rows))
        self.cosine_at = self._cosines_by_footrule(directions[:ROWS_PER_BATCH])

    def __len__(self) -> int:
        return len(self.directions)

    def order(self, vectors: np.ndarray, n_nearest: int) -> np.ndarray:
        """Return each vector's nearest pivots in descending order of cosine similarity."""
        similarity = split_norms(vectors)[0] @ self.directions.T
        return np.argsort(-similarity.astype(np.float32), axis=1)[:, :n_nearest].astype(
            np.int16
        )

    def _cosines_by_footrule(self, directions: np.ndarray) -> np.ndarray:
        """Estimate the cosine similarity for each footrule distance by quantile matching."""
        index = InvertedFile(self.order(directions, self.depth), len(self))
        n_distances = self.depth * (self.depth + 1) + 1
        n_pairs = np.bincount(index.footrule(index).ravel(), minlength=n_distances)
        cosines_desc = np.sort(directions @ directions.T, axis=None)[::-1]
        observed_distances = np.flatnonzero(n_pairs)
        midranks = (np.cumsum(n_pairs) - 1 - n_pairs // 2)[observed_distances]
        cosines = np.interp(
            np.arange(n_distances), observed_distances, cosines_desc[midranks]
        )
        return (cosines - np.linspace(0, 0.01, n_distances)).astype(np.float32)


def top_n_columns(scores: np.ndarray, n: int) -> np.ndarray:
    """Return each row's top ``n`` column indices in ascending order, preferring lower on ties."""
    threshold = np.partition(scores, -n, axis=1)[:, [-n]]
    is_above = scores > threshold
    is_tied = scores == threshold
    n_remaining = n - is_above.sum(axis=1, keepdims=True)
    is_selected = is_above | is_tied & (
        is_tied.cumsum(axis=1, dtype=np.int32) <= n_remaining
    )
    return np.flatnonzero(is_selected).reshape(len(scores), n) % scores.shape[1]


def inner_products(
    queries: np.ndarray, components: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return each query's inner products with its ``candidates`` columns of ``components``.

    Terms are summed in a fixed order, so duplicate vectors get identical scores across tasks.
    """
    scores = np.zeros(candidates.shape)
    for query_component, vector_component in zip(queries.T, components, strict=True):
        scores += query_component[:, None] * vector_component.take(candidates)
    return scores
