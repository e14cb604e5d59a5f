"""Gradient descent utilities for small models trained on a bounded sample."""

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Return smoothed targets that keep calibration finite on separable data (Platt, 1999)."""
    num_positives = labels.sum()
    return np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )


class Adam:
    """Adam optimizer that updates weight arrays in place (Kingma and Ba, 2015)."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self._weights = weights
        self._rate = rate
        self._steps = 0
        self._means = [np.zeros_like(param) for param in weights]
        self._squares = [np.zeros_like(param) for param in weights]

    def step(self, gradients: list[np.ndarray]) -> None:
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for param, gradient, first_moment, second_moment in zip(
            self._weights, gradients, self._means, self._squares, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
