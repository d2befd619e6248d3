"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

HIDDEN_UNITS = 64
TRAINING_STEPS = 3000
BATCH_SIZE = 256
LEARNING_RATE = 0.005
WEIGHT_DECAY = 1e-3
# Every Nth row is held out from training to calibrate the temperature.
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(1 / 8, 8, 121)


class Network(NamedTuple):
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self.hidden(inputs) @ self.output_weights + self.output_bias

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(inputs) / self.temperature)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def fit_network(inputs: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Fit a network on pre-shuffled rows. With no rows, the network always predicts 0.5."""
    rng = np.random.default_rng(seed)
    n_features = inputs.shape[1]
    network = Network(
        rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.zeros(1),
    )
    if not len(labels):
        return network
    mean = inputs.mean(axis=0)
    scale = (inputs - mean).std() + 1e-3
    standardized = (inputs - mean) / scale
    is_holdout = np.arange(1, len(labels) + 1) % CALIBRATION_STRIDE == 0
    _train_with_adam(network, standardized[~is_holdout], labels[~is_holdout], rng)
    # Fold the standardization into the first layer.
    return network._replace(
        hidden_weights=network.hidden_weights / scale,
        hidden_bias=network.hidden_bias - (mean / scale) @ network.hidden_weights,
        temperature=fit_temperature(
            network.logits(standardized[is_holdout]), labels[is_holdout]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss (Guo et al. 2017), or 1 for empty input.

    Uses Platt's label smoothing to avoid overconfidence when every row is classified correctly.
    """
    if not len(labels):
        return 1.0
    n_pos = labels.sum()
    targets = np.where(
        labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2)
    )
    scaled = logits / TEMPERATURES[:, None]
    return float(
        TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _train_with_adam(
    network: Network, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Train `network` in place on log loss, using Adam with linear learning rate decay to zero."""
    params = network[:4]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
        batch = inputs[batch_indices]
        hidden = network.hidden(batch)
        predicted = sigmoid(hidden @ network.output_weights + network.output_bias)
        error = (predicted - labels[batch_indices]) / BATCH_SIZE
        hidden_grad = np.outer(error, network.output_weights) * (hidden > 0)
        grads = (
            batch.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            error @ hidden,
            error.sum(),
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            params, grads, first_moments, second_moments, strict=True
        ):
            grad = grad + WEIGHT_DECAY * param
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
