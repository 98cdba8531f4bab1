"""A linear-chain conditional random field (CRF) for binary sequence labeling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from chartveil.llm.optimizer import maximize

Chain = Sequence[Sequence[str]]

# Training pads chains into one batch, so longer chains are split into chunks of this length.
MAX_CHAIN_LENGTH = 64


@dataclass(frozen=True)
class ChainModel:
    """``weights`` score features for the true label; ``transitions[a][b]`` scores b following a."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, chain: Chain) -> list[bool]:
        """Return the most likely labels using Viterbi decoding. Ties resolve to false."""
        (stay_false, to_true), (to_false, stay_true) = self.transitions
        score0 = score1 = 0.0
        backpointers = []
        for features in chain:
            if backpointers:
                scores = (score0 + stay_false, score1 + to_false), (
                    score0 + to_true,
                    score1 + stay_true,
                )
                backpointers.append(
                    [from_true > from_false for from_false, from_true in scores]
                )
                score0, score1 = map(max, scores)
            else:
                backpointers.append([False, False])
            score1 += sum([self.weights.get(feature, 0.0) for feature in features])
        label, labels = score1 > score0, []
        for step in reversed(backpointers):
            labels.append(label)
            label = step[label]
        return labels[::-1]


def fit_chain_model(
    chains: Sequence[Chain],
    labels: Sequence[Sequence[bool]],
    penalty: float = 1.0,
    steps: int = 120,
    learning_rate: float = 0.2,
) -> ChainModel:
    """Fit the CRF by maximizing the log-likelihood of the labels with an L2 ``penalty``."""
    vocab = sorted(
        {feature for chain in chains for features in chain for feature in features}
    )
    feature_index = {name: i for i, name in enumerate(vocab)}
    chunks = [
        (
            chain[start : start + MAX_CHAIN_LENGTH],
            targets[start : start + MAX_CHAIN_LENGTH],
        )
        for chain, targets in zip(chains, labels, strict=True)
        for start in range(0, len(chain), MAX_CHAIN_LENGTH)
    ]
    mask, y_true = np.zeros((2, MAX_CHAIN_LENGTH, len(chunks)), bool)
    occurrences, observed_pairs = [], np.zeros((2, 2))
    for column, (chain, targets) in enumerate(chunks):
        mask[: len(targets), column], y_true[: len(targets), column] = True, targets
        np.add.at(
            observed_pairs, (np.array(targets[:-1], int), np.array(targets[1:], int)), 1
        )
        for row, features in enumerate(chain):
            occurrences += [
                (row * len(chunks) + column, feature_index[name]) for name in features
            ]
    positions, feature_ids = np.array(occurrences, int).reshape(-1, 2).T.copy()

    def gradient(params: np.ndarray) -> np.ndarray:
        scores = np.bincount(positions, params[feature_ids], mask.size).reshape(
            mask.shape
        )
        marginals, expected_pairs = compute_marginals(
            scores, mask, params[-4:].reshape(2, 2)
        )
        weight_grad = np.bincount(
            feature_ids, (y_true - marginals).ravel()[positions], len(vocab)
        )
        return (
            np.append(weight_grad, observed_pairs - expected_pairs) - penalty * params
        )

    params = maximize(gradient, np.full(len(vocab) + 4, -np.inf), steps, learning_rate)
    weights = dict(zip(vocab, params[:-4].tolist(), strict=True))
    return ChainModel(weights, params[-4:].reshape(2, 2).tolist())


def compute_marginals(
    scores: np.ndarray, mask: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm, with one chain per column of ``scores``.

    Returns each position's marginal probability of being true, and the expected transition counts.
    """
    potentials = np.exp(transitions)
    emissions = np.exp(np.stack([-scores, scores], axis=-1) / 2)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for row in range(1, len(scores)):
        forward[row] *= _normalize(forward[row - 1]) @ potentials
    for row in range(len(scores) - 1, 0, -1):
        message = _normalize(emissions[row] * backward[row] @ potentials.T)
        backward[row - 1] = np.where(mask[row, :, None], message, 1.0)
    left = forward[:-1][mask[1:]]
    right = (emissions * backward)[1:][mask[1:]]
    normalizer = (left @ potentials * right).sum(axis=1, keepdims=True)
    return (
        _normalize(forward * backward)[..., 1],
        (left / normalizer).T @ right * potentials,
    )


def _normalize(pairs: np.ndarray) -> np.ndarray:
    return pairs / (pairs[..., :1] + pairs[..., 1:])
