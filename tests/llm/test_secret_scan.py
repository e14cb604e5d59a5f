"""All credentials in these tests are synthetic."""

import hashlib
import random
import re
import string
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from colink.llm import crf, queries

OFFSETS = np.array([0, 1, 1, 6, 9])


def generate_random_crf(seed: int) -> tuple[crf.ChainCRF, np.ndarray]:
    rng = np.random.default_rng(seed)
    weights = rng.normal(-1, 3, (crf.NUM_TAGS, 8))
    weights[crf.OUTSIDE] = 0
    transitions = rng.normal(0, rng.choice([0.1, 2]), (crf.NUM_TAGS, crf.NUM_TAGS))
    return crf.ChainCRF(weights, transitions), rng.integers(0, 8, (2, OFFSETS[-1]))


def compute_path_scores(
    model: crf.ChainCRF, features: np.ndarray
) -> dict[tuple, float]:
    emission_scores = model.emissions(features)
    transition_scores = model.moves()
    return {
        tags: sum(emission_scores[position, tag] for position, tag in enumerate(tags))
        + sum(
            transition_scores[tag_pair]
            for tag_pair in pairwise([crf.OUTSIDE, *tags, crf.OUTSIDE])
        )
        for tags in product(range(crf.NUM_TAGS), repeat=len(emission_scores))
    }


@settings(deadline=None, max_examples=200)
@given(st.integers(0, 10**6))
def test_decode_returns_highest_scoring_path(seed):
    model, features = generate_random_crf(seed)
    tags = model.decode(features, OFFSETS)
    for start, end in pairwise(OFFSETS):
        path_scores = compute_path_scores(model, features[:, start:end])
        assert path_scores[tuple(tags[start:end])] == pytest.approx(
            max(path_scores.values())
        )


def test_gradients_match_finite_differences():
    model, features = generate_random_crf(1)
    tags = np.array([1, 0, 1, 2, 2, 0, 0, 1, 2])

    def negative_log_likelihood() -> float:
        total = 0.0
        for start, end in pairwise(OFFSETS):
            path_scores = compute_path_scores(model, features[:, start:end])
            total += (
                np.logaddexp.reduce(list(path_scores.values()))
                - path_scores[tuple(tags[start:end])]
            )
        return total

    gradients = model.gradients(features, tags, OFFSETS)
    baseline_loss = negative_log_likelihood()
    for params, gradient in zip([model.weights, model.transitions], gradients):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            assert (negative_log_likelihood() - baseline_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            params[index] -= 1e-6
