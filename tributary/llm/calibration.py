"""Calibrate raw classifier scores into probabilities using held-out data."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_TEMPERATURES = np.geomspace(0.05, 20, 121)
_NEWTON_STEPS = 100


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Compute class log-probabilities along the last axis."""
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimizes cross-entropy, or 1 if there are no examples.

    The targets use label smoothing equivalent to one extra example. Without it, a perfectly
    classified validation set would drive the temperature to zero.
    """
    num_examples, num_classes = logits.shape
    if not num_examples:
        return 1.0
    targets = (num_examples * np.eye(num_classes)[labels] + 1 / num_classes) / (
        num_examples + 1
    )
    return float(
        max(_TEMPERATURES, key=lambda t: (targets * log_softmax(logits / t)).sum())
    )


@dataclass(frozen=True)
class SigmoidCalibrator:
    """A monotonically non-decreasing mapping from a score to the positive-class probability."""

    slope: float
    intercept: float

    def __call__(self, score: float) -> float:
        return 0.5 + 0.5 * math.tanh(0.5 * (self.slope * score + self.intercept))

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> SigmoidCalibrator:
        """Fit with Platt scaling, using the smoothed class prior if scores are uninformative."""
        pos_weight = weights[labels == 1].sum()
        neg_weight = weights[labels == 0].sum()
        prior = cls(0.0, math.log((pos_weight + 1) / (neg_weight + 1)))
        if not pos_weight or not neg_weight or not np.ptp(scores):
            return prior
        targets = np.where(
            labels == 1, (pos_weight + 1) / (pos_weight + 2), 1 / (neg_weight + 2)
        )
        features = np.column_stack([scores, np.ones(len(scores))])

        def loss(params: np.ndarray) -> float:
            logits = features @ params
            return weights @ (np.logaddexp(0, logits) - targets * logits)

        params = np.array([prior.slope, prior.intercept])
        for _ in range(_NEWTON_STEPS):
            probs = 0.5 + 0.5 * np.tanh(0.5 * features @ params)
            hessian = (features.T * weights * probs * (1 - probs)) @ features
            step = np.linalg.pinv(hessian) @ features.T @ (weights * (probs - targets))
            while loss(params - step) > loss(params):
                step /= 2
            params -= step
            if np.abs(step).max() < 1e-9:
                break
        return cls(*map(float, params)) if params[0] > 0 else prior
