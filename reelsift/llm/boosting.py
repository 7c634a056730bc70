"""Gradient-boosted trees (Friedman, 2001), fitted on a bounded sample and evaluated as a single SQL expression.

Features are non-negative integers below ``NUM_FEATURE_LEVELS``. Splits are chosen from histograms of the gradients
and Hessians of the logistic loss (Chen and Guestrin, 2016).
"""

from typing import NamedTuple

import numpy as np

NUM_FEATURE_LEVELS = 64

LEARNING_RATE = 0.3
LEAF_L2_PENALTY = 1.0
MIN_SPLIT_GAIN = 0.5
CALIBRATION_STEPS = 50


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


class Split(NamedTuple):
    """An internal tree node. Rows with ``feature`` at most ``limit`` go to the ``low`` child. Leaves are floats."""

    feature: int
    limit: int
    low: "Split | float"
    high: "Split | float"


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, max_depth: int
) -> Split | float:
    def leaf_gain(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + LEAF_L2_PENALTY)

    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    num_features = features.shape[1]
    if max_depth:
        bins = (features + NUM_FEATURE_LEVELS * np.arange(num_features)).ravel()
        low_residual, low_hessian = (
            np.bincount(
                bins, np.repeat(values, num_features), num_features * NUM_FEATURE_LEVELS
            )
            .reshape(num_features, NUM_FEATURE_LEVELS)
            .cumsum(axis=1)
            for values in (residuals, hessians)
        )
        gains = leaf_gain(low_residual, low_hessian) + leaf_gain(
            residual_sum - low_residual, hessian_sum - low_hessian
        )
        if gains.max() - leaf_gain(residual_sum, hessian_sum) > MIN_SPLIT_GAIN:
            feature, threshold = divmod(int(gains.argmax()), NUM_FEATURE_LEVELS)
            low_mask = features[:, feature] <= threshold
            children = (
                _grow_tree(
                    features[mask], residuals[mask], hessians[mask], max_depth - 1
                )
                for mask in (low_mask, ~low_mask)
            )
            return Split(feature, threshold, *children)
    return float(LEARNING_RATE * residual_sum / (hessian_sum + LEAF_L2_PENALTY))


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    return np.where(
        features[:, tree.feature] <= tree.limit,
        _predict_tree(tree.low, features),
        _predict_tree(tree.high, features),
    )


def _tree_to_sql(tree: Split | float, features_col: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree:.6f}D"
    low_sql = _tree_to_sql(tree.low, features_col)
    high_sql = _tree_to_sql(tree.high, features_col)
    return f"if({features_col}[{tree.feature}] <= {tree.limit}, {low_sql}, {high_sql})"


class Forest(NamedTuple):
    """A tree ensemble whose outputs sum to a margin. ``scale`` and ``shift`` map the margin to calibrated log odds."""

    trees: list[Split | float]
    scale: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, num_trees: int, max_depth: int
    ) -> "Forest":
        trees, margins = [], np.zeros(len(labels))
        for _ in range(num_trees):
            probs = sigmoid(margins)
            trees.append(
                _grow_tree(features, labels - probs, probs * (1 - probs), max_depth)
            )
            margins += _predict_tree(trees[-1], features)
        return cls(trees)

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Forest":
        """Return a copy calibrated on held-out rows. Label smoothing keeps the coefficients finite (Platt, 1999)."""
        num_positives = labels.sum()
        num_negatives = len(labels) - labels.sum()
        targets = np.where(
            labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
        )
        inputs = np.column_stack([self.margins(features), np.ones(len(labels))])
        coefficients = np.zeros(2)
        for _ in range(CALIBRATION_STEPS):
            probs = sigmoid(inputs @ coefficients)
            hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-3 * np.eye(2)
            coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probs))
        return Forest(self.trees, *coefficients.tolist())

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.scale * self.margins(features) + self.shift)

    def probability_sql(self, features_col: str) -> str:
        """Return a SQL expression that computes ``probabilities`` from the array column ``features_col``."""
        margin_sql = " + ".join(
            ["0D", *(_tree_to_sql(tree, features_col) for tree in self.trees)]
        )
        return f"1 / (1 + exp({-self.shift:.9f}D - {self.scale:.9f}D * ({margin_sql})))"


def find_threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 such that the rows above it reach ``min_precision``, or else 1.0."""
    for threshold in np.unique([0.5, *probabilities[probabilities > 0.5]]):
        selected_labels = labels[probabilities > threshold]
        if len(selected_labels) and selected_labels.mean() >= min_precision:
            return float(threshold)
    return 1.0
