"""A linear-chain conditional random field (Lafferty et al., 2001) for BIO tagging of token spans.

Sequences are concatenated in flat arrays. ``features`` has one row per feature template and one
column per token, and each cell is an index into the weights. Every sequence is implicitly padded
with an ``OUTSIDE`` token at both ends.
"""

from dataclasses import dataclass

import numpy as np

from colink.llm.optimizer import Adam

OUTSIDE, BEGIN, INSIDE = range(3)
NUM_TAGS = 3

_FORBIDDEN_SCORE = -1e4


@dataclass(frozen=True)
class ChainCRF:
    """A CRF with ``weights[tag, feature]`` (0 for ``OUTSIDE``) and ``transitions[from, to]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        offsets: np.ndarray,
        feature_count: int,
        l2_penalty: float = 0.3,
        num_steps: int = 80,
    ) -> "ChainCRF":
        """Fit a model by maximizing the L2-regularized conditional log-likelihood of the tags."""
        model = cls(np.zeros((NUM_TAGS, feature_count)), np.zeros((NUM_TAGS, NUM_TAGS)))
        parameters = [model.weights, model.transitions]
        optimizer = Adam(parameters, rate=0.15)
        for _ in range(num_steps):
            gradients = model.gradients(features, tags, offsets)
            optimizer.step(
                [
                    grad + l2_penalty * param
                    for grad, param in zip(gradients, parameters)
                ]
            )
        return model

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score of each tag for each token."""
        scores = np.zeros((NUM_TAGS, features.shape[1]))
        for template in features:
            feature_indices = template.astype(np.intp)
            for tag in (BEGIN, INSIDE):
                scores[tag] += self.weights[tag].take(feature_indices)
        return scores.T

    def moves(self) -> np.ndarray:
        """Return the transition scores with the invalid ``OUTSIDE`` to ``INSIDE`` entry masked."""
        transitions = self.transitions.copy()
        transitions[OUTSIDE, INSIDE] = _FORBIDDEN_SCORE
        return transitions

    def gradients(
        self, features: np.ndarray, tags: np.ndarray, offsets: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the negative log-likelihood for the weights and transitions.

        Each is the expected counts, computed by forward-backward, minus the observed counts.
        """
        scores = self.emissions(features)
        exp_transitions = np.exp(self.moves())
        exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        steps = _token_indices_by_step(offsets[:-1], np.diff(offsets))
        first_tokens = offsets[:-1][np.diff(offsets) > 0]
        last_tokens = offsets[1:][np.diff(offsets) > 0] - 1

        # Forward messages over the previous token's tag, and backward messages from later tokens.
        prev_alpha = np.zeros_like(exp_emissions)
        beta = np.empty_like(exp_emissions)
        prev_alpha[first_tokens, OUTSIDE], beta[last_tokens] = (
            1,
            exp_transitions[:, OUTSIDE],
        )
        for idx in steps[1:]:
            prev_alpha[idx] = _normalize_rows(
                prev_alpha[idx - 1] @ exp_transitions * exp_emissions[idx - 1]
            )
        for idx in reversed(steps[1:]):
            beta[idx - 1] = _normalize_rows(
                (beta[idx] * exp_emissions[idx]) @ exp_transitions.T
            )
        forward = prev_alpha @ exp_transitions
        backward = exp_emissions * beta
        backward /= (forward * backward).sum(axis=1, keepdims=True)

        observed = np.eye(NUM_TAGS)[tags]
        residuals = forward * backward - observed
        prev_observed = np.roll(observed, 1, axis=0)
        prev_observed[first_tokens] = prev_alpha[first_tokens]
        transition_grad = (
            prev_alpha.T @ backward * exp_transitions - prev_observed.T @ observed
        )
        transition_grad[:, OUTSIDE] += residuals[last_tokens].sum(axis=0)
        weight_grad = np.zeros_like(self.weights)
        for tag in (BEGIN, INSIDE):
            tiled_residuals = np.tile(residuals[:, tag], len(features))
            weight_grad[tag] = np.bincount(
                features.ravel(), tiled_residuals, self.weights.shape[1]
            )
        return [weight_grad, transition_grad]

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tags for every sequence, using Viterbi decoding.

        A token whose in-span score is too low for any transitions to offset must be ``OUTSIDE`` on
        the best path. Such tokens are pruned, and only the segments between them are decoded. The
        pruning bound allows for the next token becoming ``BEGIN`` when a token is removed from a
        span.
        """
        scores = self.emissions(features)
        transitions = self.moves()
        next_token_loss = np.maximum(
            np.roll(scores[:, INSIDE] - scores[:, BEGIN], -1), 0
        )
        best_in_span = np.maximum(scores[:, BEGIN], scores[:, INSIDE])
        candidates = np.flatnonzero(
            best_in_span + next_token_loss + 3 * np.ptp(self.transitions) >= 0
        )
        segment_starts = np.flatnonzero(
            (np.diff(candidates, prepend=-2) > 1) | np.isin(candidates, offsets)
        )
        tags = np.full(len(scores), OUTSIDE, np.int8)
        tags[candidates] = viterbi(
            scores[candidates], transitions, np.append(segment_starts, len(candidates))
        )
        return tags


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring tag path for each sequence. Sequences must be non-empty."""
    steps = _token_indices_by_step(offsets[:-1], np.diff(offsets))
    best_scores = scores + transitions[OUTSIDE]
    backpointers = np.zeros(scores.shape, np.int8)
    for idx in steps[1:]:
        path_scores = best_scores[idx - 1][:, :, None] + transitions
        backpointers[idx], best_scores[idx] = (
            path_scores.argmax(axis=1),
            path_scores.max(axis=1) + scores[idx],
        )
    tags = np.empty(len(scores), np.int8)
    last_tokens = offsets[1:] - 1
    tags[last_tokens] = (best_scores[last_tokens] + transitions[:, OUTSIDE]).argmax(
        axis=1
    )
    for idx in reversed(steps[1:]):
        tags[idx - 1] = backpointers[idx, tags[idx]]
    return tags


def tags_to_spans(tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the first and last token of each span."""
    is_last = (tags != OUTSIDE) & (np.roll(tags, -1) != INSIDE)
    return np.flatnonzero(tags == BEGIN), np.flatnonzero(is_last)


def _token_indices_by_step(starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """For each time step n, return the index of the n-th token of every sequence that has one."""
    order = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    starts = starts[order]
    return [starts[:count] + step for step, count in enumerate(active_counts)]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
