"""Maximal-scoring segments of a score sequence and their statistical significance."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    start: int
    end: int
    score: float


def best_score(scores: np.ndarray) -> float:
    """Return the maximum subarray sum, or 0 if no score is positive."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    return float((prefix_sums - np.minimum.accumulate(prefix_sums)).max())


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal-scoring segments, ordered from left to right.

    These are the top-scoring segment and, recursively, the top-scoring segments on either side of
    it. Runs in a single linear-time pass (Ruzzo and Tompa, 1999). If two nested segments have equal
    sums, the shorter one is returned.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive = np.flatnonzero(scores > 0)
    # Each entry holds a range, the prefix sums at both ends, and the stack index of the nearest
    # earlier entry with a lower starting prefix sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for i, low, high in zip(
        positive.tolist(),
        prefix_sums[positive].tolist(),
        prefix_sums[positive + 1].tolist(),
    ):
        start, lower_idx = i, len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx][2] >= low:
                lower_idx = stack[lower_idx][4]
            if lower_idx < 0 or stack[lower_idx][3] >= high:
                break
            start, _, low, _, prev_idx = stack[lower_idx]
            del stack[lower_idx:]
            lower_idx = prev_idx
        stack.append((start, i + 1, low, high, lower_idx))
    return [Segment(start, end, high - low) for start, end, low, high, _ in stack]


@dataclass(frozen=True)
class ExtremeValues:
    """Gumbel distribution of the top segment score in background text (Karlin and Altschul, 1990).

    In a text of n tokens, the expected number of segments that reach a score by chance (the
    E-value) is ``n * exp(log_rate - steepness * score)``.
    """

    steepness: float = 1.0
    log_rate: float = 0.0

    @classmethod
    def fit(
        cls, max_scores: np.ndarray, lengths: np.ndarray, tail_fraction: float = 0.1
    ) -> "ExtremeValues":
        """Fit to the maximum scores of background texts using the peaks-over-threshold method.

        One pseudo-observation that exceeds the threshold by 1 keeps the fit defined for any input.
        """
        if not lengths.sum():
            return cls()
        threshold = float(np.quantile(max_scores, 1 - tail_fraction))
        excess = max_scores[max_scores > threshold] - threshold
        steepness = (len(excess) + 1) / (float(excess.sum()) + 1)
        return cls(
            steepness,
            math.log((len(excess) + 1) / lengths.sum()) + steepness * threshold,
        )

    def surprise(
        self, score: np.ndarray | float, length: np.ndarray | int
    ) -> np.ndarray:
        """Return the negative log E-value of a segment score in a text of the given length."""
        return self.steepness * score - self.log_rate - np.log(length)
