"""BPE merging of characters into pieces, using a priority queue (agenda) of adjacent pairs.

Every adjacent pair that forms a vocabulary piece is queued. The highest-scoring pair is merged,
leftmost first on ties, and the two resulting pairs are queued. This repeats until none remain.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd

NO_PIECE = -1


def merge_pairs(pre_token: str, scores: Mapping[str, float]) -> list[str]:
    """Apply BPE merges to a single pre-token of any length, using a heap as the agenda."""
    size = len(pre_token)
    # Symbols are indexed by start offset. An end offset of 0 marks a symbol removed by a merge.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    agenda = [
        (-score, start, start + 1, start + 2)
        for start in range(size - 1)
        if (score := scores.get(pre_token[start : start + 2])) is not None
    ]
    heapify(agenda)
    while agenda:
        _, start, middle, end = heappop(agenda)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        left, right = prev_starts[start], ends[end]
        if left >= 0 and (score := scores.get(pre_token[left:end])) is not None:
            heappush(agenda, (-score, left, start, end))
        if end < size and (score := scores.get(pre_token[start:right])) is not None:
            heappush(agenda, (-score, start, end, right))
    return [pre_token[start : ends[start]] for start in range(size) if ends[start]]


class BatchPairMerger:
    """Vectorized BPE merging for batches of short pre-tokens, with one matrix row per agenda."""

    def __init__(self, ids: Mapping[str, int], scores: Mapping[str, float]) -> None:
        piece_id_by_pair = {
            (ids[piece[:split]] << 32) + ids[piece[split:]]: piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        # The piece and score arrays both end with a sentinel entry for NO_PIECE.
        self._pairs = pd.Index(list(piece_id_by_pair), np.int64)
        self._pieces = np.array([*piece_id_by_pair.values(), NO_PIECE], np.int32)
        self._scores = np.full(max(ids.values()) + 2, -np.inf, np.float32)
        self._scores[list(ids.values())] = [scores[piece] for piece in ids]

    def merge(
        self, char_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge character id sequences and yield their indices and pieces, grouped by piece count.

        Each step shortens every row by one, so sequences of the new length can then be appended.
        """
        max_length = lengths.max(initial=0)
        seq_ids = np.empty(0, int)
        symbols, agenda = (
            np.empty((0, max_length + padding), np.int32) for padding in (2, 1)
        )
        for length in range(max_length, 0, -1):
            new_seq_ids = np.flatnonzero(lengths == length)
            new_rows = char_ids[starts[new_seq_ids, None] + np.arange(length)]
            new_rows = np.pad(new_rows, [(0, 0), (1, 1)], constant_values=NO_PIECE)
            seq_ids, symbols = np.concatenate([seq_ids, new_seq_ids]), np.concatenate(
                [symbols, new_rows]
            )
            agenda = np.concatenate(
                [agenda, self._spelled(new_rows[:, :-1], new_rows[:, 1:])]
            )

            best = self._scores[agenda].argmax(axis=1)
            # The first pair includes padding, so argmax only selects it when no merges remain.
            done = best == 0
            yield seq_ids[done], symbols[done, 1:-1]
            seq_ids, symbols, agenda, best = (
                arr[~done] for arr in (seq_ids, symbols, agenda, best)
            )

            row = np.arange(len(seq_ids))
            symbols[row, best] = merged = agenda[row, best]
            symbols, agenda = _drop_column_per_row(
                symbols, best + 1
            ), _drop_column_per_row(agenda, best)
            agenda[row, best - 1] = self._spelled(symbols[row, best - 1], merged)
            agenda[row, best] = self._spelled(merged, symbols[row, best + 1])

    def _spelled(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left.astype(np.int64) << 32) + right
        return self._pieces[self._pairs.get_indexer(pairs.ravel())].reshape(pairs.shape)


def _drop_column_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    width = matrix.shape[1]
    return matrix[np.arange(width) != columns[:, None]].reshape(len(matrix), width - 1)
