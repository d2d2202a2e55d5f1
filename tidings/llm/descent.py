"""Gradient descent utilities for small models fitted on bounded samples."""

from __future__ import annotations

import numpy as np


def softmax(scores: np.ndarray, axis: int = -1) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=axis, keepdims=True))
    return weights / weights.sum(axis=axis, keepdims=True)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015).

    Updates ``parameters`` in place, with a learning rate that decays linearly to zero over ``steps``.
    """

    def __init__(self, parameters: list[np.ndarray], rate: float, steps: int):
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._done = 0
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: list[np.ndarray]) -> None:
        rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        for param, grad, mean, mean_sq in zip(
            self._parameters, gradients, self._means, self._squares
        ):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.01 * (grad**2 - mean_sq)
            param -= (
                rate
                * mean
                / (1 - 0.9**self._done)
                / (np.sqrt(mean_sq / (1 - 0.99**self._done)) + 1e-8)
            )
