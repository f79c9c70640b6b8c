"""Calibrate raw classifier scores into probabilities."""

from dataclasses import dataclass

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Calibration:
    """Platt scaling over a small set of score features."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls, evidence: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.05
    ) -> "Calibration":
        """Fit on held-out data. If the input is empty, every predicted probability is 0.5."""
        num_positives = np.count_nonzero(labels)
        num_negatives = np.count_nonzero(~labels)
        targets = np.where(
            labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
        )
        design_matrix = np.column_stack([evidence, np.ones(len(evidence))])
        weights = np.zeros(design_matrix.shape[1])
        for _ in range(100):
            probs = sigmoid(design_matrix @ weights)
            hessian = design_matrix.T * (
                probs * (1 - probs)
            ) @ design_matrix + l2_penalty * np.eye(len(weights))
            step = np.linalg.solve(
                hessian, design_matrix.T @ (targets - probs) - l2_penalty * weights
            )
            weights += step / max(1.0, np.abs(step).max())
        return cls(weights)

    def __call__(self, evidence: np.ndarray) -> np.ndarray:
        return sigmoid((evidence * self.weights[:-1]).sum(axis=1) + self.weights[-1])
