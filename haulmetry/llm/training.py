"""Training utilities shared by the two small neural networks: flat weight vectors and the Adam optimiser."""

from __future__ import annotations

import math
from collections.abc import Mapping
from types import SimpleNamespace

import numpy as np

Shapes = Mapping[str, tuple[int, ...]]


def zero_weights(shapes: Shapes) -> np.ndarray:
    """Allocate a flat zero vector large enough to hold arrays of all ``shapes``."""
    return np.zeros(sum(map(math.prod, shapes.values())), np.float32)


def named_weight_views(weights: np.ndarray, shapes: Shapes) -> SimpleNamespace:
    """Split a flat weight vector into consecutive views with the given names and shapes."""
    parts = np.split(
        weights, np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
    )
    return SimpleNamespace(
        **{
            name: part.reshape(shape)
            for (name, shape), part in zip(shapes.items(), parts)
        }
    )


class Adam:
    """Adam optimiser that updates ``weights`` in place and clips gradients to a maximum L2 norm of 1."""

    def __init__(self, weights: np.ndarray):
        self._weights = weights
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one Adam update to the weights using ``gradient``."""
        gradient = gradient / max(1.0, float(np.linalg.norm(gradient)))
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        bias_correction = math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        self._weights -= (
            learning_rate
            * bias_correction
            * self._mean
            / (np.sqrt(self._square) + 1e-6)
        )
