"""Gradient ascent for small models fitted on a sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def maximize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    lower_bounds: np.ndarray,
    steps: int,
    learning_rate: float,
) -> np.ndarray:
    """Run Adam gradient ascent from zero, clipping parameters to ``lower_bounds`` at each step."""
    params, first_moment, second_moment = np.zeros((3, len(lower_bounds)))
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        rms = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        params = np.maximum(
            params + learning_rate * first_moment / (1 - 0.9**step) / rms, lower_bounds
        )
    return params
