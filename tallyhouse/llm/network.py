"""A two-layer MLP for binary classification, calibrated with temperature scaling.

Temperature scaling follows Guo, Pleiss, Sun and Weinberger, "On Calibration of Modern Neural
Networks".
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

HIDDEN_UNITS = 32

_TRAINING_STEPS = 3000
_BATCH_SIZE = 128
_LEARNING_RATE = 1e-2
_WEIGHT_DECAY = 3e-4
_CALIBRATION_STRIDE = 5
_TEMPERATURE_GRID = np.geomspace(1 / 8, 8, 121)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class MLPClassifier(NamedTuple):
    """An MLP with standardised inputs, one ReLU hidden layer and a temperature-scaled logit."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def activations(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.mean) / self.scale
        hidden_outputs = np.maximum(inputs @ self.hidden + self.hidden_bias, 0)
        return inputs, hidden_outputs, hidden_outputs @ self.output + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.activations(features)[2] / self.temperature)


def _descend(
    model: MLPClassifier,
    features: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Minimise cross-entropy in place with Adam, decaying the learning rate linearly to zero."""
    params = [model.hidden, model.hidden_bias, model.output, model.output_bias]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        inputs, hidden_outputs, logits = model.activations(features[batch_indices])
        logit_grads = (_sigmoid(logits) - labels[batch_indices]) / _BATCH_SIZE
        hidden_grads = np.outer(logit_grads, model.output) * (hidden_outputs > 0)
        gradients = [
            inputs.T @ hidden_grads + _WEIGHT_DECAY * model.hidden,
            hidden_grads.sum(axis=0),
            logit_grads @ hidden_outputs + _WEIGHT_DECAY * model.output,
            logit_grads.sum(),
        ]
        for param, gradient, m, v in zip(
            params, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient * gradient - v)
            denom = np.sqrt(v / (1 - 0.999**step)) + 1e-8
            param -= (
                _LEARNING_RATE
                * (1 - step / _TRAINING_STEPS)
                * m
                / (1 - 0.9**step)
                / denom
            )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the maximum-likelihood temperature, or 1 if either class is missing.

    Labels are smoothed as in Platt scaling, because a small, perfectly classified sample would
    otherwise produce overconfident probabilities.
    """
    num_pos = labels.sum()
    num_neg = len(labels) - labels.sum()
    if not num_pos or not num_neg:
        return 1.0
    targets = np.where(labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    scaled = logits / _TEMPERATURE_GRID[:, None]
    return float(
        _TEMPERATURE_GRID[
            (np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()
        ]
    )


def fit_mlp(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> MLPClassifier:
    """Train on 0/1 labels, holding out every fifth row of each class to calibrate the temperature.

    If either class is missing, the model predicts (positives + 1) / (rows + 2) for every input.
    """
    num_features = features.shape[1]
    num_pos = labels.sum()
    num_neg = len(labels) - labels.sum()
    rng = np.random.default_rng(seed)
    model = MLPClassifier(
        mean=np.zeros(num_features),
        scale=np.ones(num_features),
        hidden=rng.normal(0, num_features**-0.5, (num_features, HIDDEN_UNITS)),
        hidden_bias=np.zeros(HIDDEN_UNITS),
        output=np.zeros(HIDDEN_UNITS),
        output_bias=np.log([(num_pos + 1) / (num_neg + 1)]),
    )
    if not num_pos or not num_neg:
        return model
    holdout_mask = np.zeros(len(labels), bool)
    for label in (0, 1):
        holdout_mask[
            np.flatnonzero(labels == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    train_features = features[~holdout_mask].astype(np.float64)
    model = model._replace(
        mean=train_features.mean(axis=0), scale=train_features.std(axis=0) + 1e-3
    )
    _descend(model, train_features, labels[~holdout_mask], rng)
    logits = model.activations(features[holdout_mask])[2]
    return model._replace(temperature=fit_temperature(logits, labels[holdout_mask]))
