"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

from colink.llm.optimizer import Adam, sigmoid, smooth_labels

_BATCH_ROWS = 128
# Clip inputs to this many standard deviations so that one outlier cannot dominate the prediction.
_INPUT_RANGE = 8


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardized inputs, one hidden ReLU layer and one output logit."""

    centre: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        hidden_units: int = 32,
        steps: int = 2000,
        l2_penalty: float = 1e-3,
        seed: int = 0,
    ) -> "Network":
        """Train the weights on 80% of the rows and fit the temperature on the held-out 20%.

        If either class is missing, the model predicts the smoothed positive rate for every input.
        """
        rng = np.random.default_rng(seed)
        num_features = inputs.shape[1]
        prior_logit = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        hidden_weights = rng.normal(0, num_features**-0.5, (num_features, hidden_units))
        weights = [
            hidden_weights,
            np.zeros(hidden_units),
            np.zeros(hidden_units),
            np.array([prior_logit]),
        ]
        if len(np.unique(labels)) < 2:
            return cls(np.zeros(num_features), np.ones(num_features), weights)

        network = cls(inputs.mean(axis=0), inputs.std(axis=0) + 1e-6, weights)
        stratified_order = np.lexsort([rng.random(len(labels)), labels])
        holdout_indices = stratified_order[4::5]
        train_indices = np.setdiff1d(stratified_order, holdout_indices)
        optimizer = Adam(weights, rate=0.003)
        for _ in range(steps):
            batch_indices = rng.choice(train_indices, _BATCH_ROWS)
            gradients = network.gradients(inputs[batch_indices], labels[batch_indices])
            optimizer.step(
                [grad + l2_penalty * param for grad, param in zip(gradients, weights)]
            )
        temperature = fit_temperature(
            network.logits(inputs[holdout_indices]), labels[holdout_indices]
        )
        return replace(network, temperature=temperature)

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(inputs) / self.temperature)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self._forward(inputs)[-1]

    def gradients(self, inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each weight array."""
        scaled, activations, logits = self._forward(inputs)
        logit_grads = (sigmoid(logits) - labels) / len(labels)
        preactivation_grads = np.outer(logit_grads, self.weights[2]) * (activations > 0)
        hidden_layer_grads = [
            scaled.T @ preactivation_grads,
            preactivation_grads.sum(axis=0),
        ]
        return [
            *hidden_layer_grads,
            logit_grads @ activations,
            logit_grads.sum(keepdims=True),
        ]

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        scaled = np.clip(
            (inputs - self.centre) / self.spread, -_INPUT_RANGE, _INPUT_RANGE
        )
        activations = np.maximum(scaled @ hidden_weights + hidden_bias, 0)
        return scaled, activations, activations @ output_weights + output_bias


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature (logit divisor) that minimizes cross-entropy (Guo et al., 2017)."""
    if not len(labels):
        return 1.0
    temperatures = np.geomspace(0.1, 20, 200)
    scaled = logits / temperatures[:, None]
    losses = (np.logaddexp(0, scaled) - smooth_labels(labels) * scaled).sum(axis=1)
    return float(temperatures[losses.argmin()])
