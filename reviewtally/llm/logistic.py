"""Logistic regression fitted on a bounded sample and applied to every row as a Spark expression."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Calibration fits only two or three parameters, so it needs little regularization.
CALIBRATION_PENALTY = 0.1

_NEWTON_STEPS = 50


class Logistic(NamedTuple):
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, penalty: float = 1.0
    ) -> "Logistic":
        """Fit with Newton's method on standardized features. The L2 `penalty` keeps weights finite on any sample."""
        if not len(labels):
            return cls(np.zeros(features.shape[1]), 0.0)
        mean = features.mean(axis=0, dtype=np.float64)
        scale = features.std(axis=0, dtype=np.float64) + 0.01
        design = np.column_stack(((features - mean) / scale, np.ones(len(labels))))

        def loss(weights: np.ndarray) -> float:
            log_odds = design @ weights
            return (
                np.logaddexp(0, log_odds) - labels * log_odds
            ).sum() + penalty * weights @ weights / 2

        weights = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = (1 + np.tanh(design @ weights / 2)) / 2
            hessian = (design.T * (probs * (1 - probs))) @ design + penalty * np.eye(
                len(weights)
            )
            step = np.linalg.solve(
                hessian, design.T @ (probs - labels) + penalty * weights
            )
            while loss(weights - step) > loss(weights) + 1e-9:
                step /= 2
            weights -= step
            if np.abs(step).max() < 1e-4:
                break
        coefficients = weights[:-1] / scale
        return cls(coefficients, float(weights[-1] - coefficients @ mean))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def column(self, features: Column) -> Column:
        """Return a Spark expression that computes `log_odds` for an array column of features."""
        terms = F.zip_with(
            features, F.lit(self.weights.tolist()), lambda value, weight: value * weight
        )
        return F.aggregate(terms, F.lit(self.bias), lambda acc, term: acc + term)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Logistic":
        """Return a copy of the model calibrated on held-out rows with Platt scaling (Platt, 1999)."""
        calibrator = Logistic.fit(
            self.log_odds(features)[:, None], labels, CALIBRATION_PENALTY
        )
        return Logistic(
            self.weights * calibrator.weights[0],
            float(self.bias * calibrator.weights[0] + calibrator.bias),
        )


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
