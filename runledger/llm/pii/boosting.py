"""Gradient-boosted trees that are trained on a small sample and evaluated in the tasks that hold the text.

The trees are oblivious: all nodes at a level use the same split, so prediction is a table lookup.
"""

from dataclasses import dataclass

import numpy as np

from runledger.llm.calibration import sigmoid

_BINS = 32
_LEARNING_RATE = 0.4
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class ObliviousTree:
    """A decision tree with one ``feature > cut`` split per level and a leaf value per combination of outcomes."""

    features: list[int]
    cuts: list[float]
    values: np.ndarray

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return self.values[
            (rows[:, self.features] > self.cuts) @ (1 << np.arange(len(self.cuts)))
        ]


@dataclass(frozen=True)
class BoostedTrees:
    """An additive tree ensemble that predicts the log-odds of a binary label."""

    trees: list[ObliviousTree]

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, n_trees: int = 80, depth: int = 5
    ) -> "BoostedTrees":
        """Fit ``n_trees`` trees by Newton boosting on the logistic loss, with histogram-based split finding."""
        bin_edges = [
            np.quantile(np.unique(column), np.linspace(0, 1, _BINS - 1), method="lower")
            for column in rows.T
        ]
        binned_features = [
            np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)
        ]
        margins, trees = np.zeros(len(rows)), []
        for _ in range(n_trees):
            probabilities = sigmoid(margins)
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            leaf_ids, features, thresholds = np.zeros(len(rows), np.int64), [], []
            for level in range(depth):
                gains = _split_gains(
                    binned_features, leaf_ids, 2**level, residuals, hessians
                )
                feature, split_bin = divmod(int(gains.argmax()), _BINS - 1)
                leaf_ids |= (binned_features[feature] > split_bin) << level
                features.append(feature)
                thresholds.append(bin_edges[feature][split_bin])
            residual_sums, hessian_sums = (
                np.bincount(leaf_ids, weights, 2**depth)
                for weights in (residuals, hessians)
            )
            leaf_values = _LEARNING_RATE * residual_sums / (hessian_sums + _L2_PENALTY)
            margins += leaf_values[leaf_ids]
            trees.append(ObliviousTree(features, thresholds, leaf_values))
        return cls(trees)

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the log-odds of each row as a column vector."""
        return sum(tree(rows) for tree in self.trees)[:, None]


def _split_gains(
    binned_features: list[np.ndarray],
    leaf_ids: np.ndarray,
    n_leaves: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Compute the split score for every feature and threshold, summed over all ``n_leaves`` leaves."""
    leaf_offsets = leaf_ids * _BINS
    histogram_indices = [leaf_offsets + column for column in binned_features]
    residual_sums, hessian_sums = (
        np.reshape(
            [
                np.bincount(column, weights, n_leaves * _BINS)
                for column in histogram_indices
            ],
            (-1, n_leaves, _BINS),
        ).cumsum(axis=2)
        for weights in (residuals, hessians)
    )
    left_scores = residual_sums**2 / (hessian_sums + _L2_PENALTY)
    right_scores = (residual_sums[..., -1:] - residual_sums) ** 2 / (
        hessian_sums[..., -1:] - hessian_sums + _L2_PENALTY
    )
    return (left_scores + right_scores).sum(axis=1)[:, :-1]
