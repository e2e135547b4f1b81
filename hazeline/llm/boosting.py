"""Gradient-boosted trees over binary features, fitted on a bounded sample and compiled to Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_L2_PENALTY = 1.0


class Split(NamedTuple):
    """An internal tree node. A leaf is a float holding its contribution to the log odds."""

    feature: int
    if_set: Split | float
    otherwise: Split | float


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 * (1 + np.tanh(log_odds / 2))


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 50,
    max_depth: int = 4,
    learning_rate: float = 0.3,
) -> list[Split | float]:
    """Fit trees by Newton boosting on logistic loss. ``features`` has one row of booleans per label."""
    margins, trees = np.zeros(len(labels)), []

    def build_tree(
        rows: np.ndarray, grad_hess: np.ndarray, remaining_depth: int
    ) -> Split | float:
        """Build a subtree and update ``margins``. ``grad_hess`` holds the gradient and Hessian for each of ``rows``."""
        node_sums = grad_hess.sum(axis=1, keepdims=True)
        true_sums = grad_hess @ features[rows]
        gains = _gain(true_sums) + _gain(node_sums - true_sums) - _gain(node_sums)
        if remaining_depth == 0 or gains.max() < 1e-6:
            leaf = float(
                -learning_rate * node_sums[0, 0] / (node_sums[1, 0] + _L2_PENALTY)
            )
            margins[rows] += leaf
            return leaf
        best_feature = int(gains.argmax())
        masks = (features[rows, best_feature], ~features[rows, best_feature])
        return Split(
            best_feature,
            *(
                build_tree(rows[mask], grad_hess[:, mask], remaining_depth - 1)
                for mask in masks
            ),
        )

    for _ in range(n_trees):
        probs = sigmoid(margins)
        trees.append(
            build_tree(
                np.arange(len(labels)),
                np.array([probs - labels, probs * (1 - probs)]),
                max_depth,
            )
        )
    return trees


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def margin_sql(trees: Sequence[Split | float], features_sql: str) -> str:
    """Build SQL that sums the tree outputs, given a SQL expression for the feature array."""

    def node_to_sql(node: Split | float) -> str:
        if isinstance(node, Split):
            return f"if({features_sql}[{node.feature}], {node_to_sql(node.if_set)}, {node_to_sql(node.otherwise)})"
        return f"{node:.6f}D"

    return f"aggregate(array({', '.join(map(node_to_sql, trees))}), 0D, (margin, leaf) -> margin + leaf)"


def fit_calibration(
    margins: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept from margins to calibrated log odds (Platt, 1999), given label counts per margin."""
    negatives = totals - positives
    targets = positives * (1 - 1 / (positives.sum() + 2)) + negatives / (
        negatives.sum() + 2
    )
    inputs = np.array([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(weights @ inputs)
        hessian = (inputs * totals * probs * (1 - probs)) @ inputs.T + 1e-6 * np.eye(2)
        weights -= np.linalg.solve(hessian, inputs @ (totals * probs - targets))
    return float(weights[0]), float(weights[1])
