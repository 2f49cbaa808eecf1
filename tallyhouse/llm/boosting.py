"""Gradient-boosted trees trained on aggregated counts and evaluated as a SQL expression.

The features are small integers, so Spark can aggregate any number of examples into a small table with positive and
total counts per combination of feature values. Training on these groups is equivalent to training on the examples.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

L2_REGULARIZATION = 1.0
MIN_GAIN = 0.5


class FeatureGroup(NamedTuple):
    """Label counts for the examples that share the same feature values."""

    features: Mapping[str, int]
    positives: int
    total: int


class SplitNode(NamedTuple):
    """An internal tree node. Leaves are represented as floats."""

    feature: str
    at_most: int
    low: SplitNode | float
    high: SplitNode | float


class TreeEnsemble(NamedTuple):
    """An ensemble whose scaled and shifted sum of tree outputs is the log odds of the positive class."""

    trees: Sequence[SplitNode | float]
    scale: float = 1.0
    shift: float = 0.0

    def log_odds(self, features: Mapping[str, int]) -> float:
        """Predict the log odds for one example."""
        return (
            self.scale * sum(_predict_tree(tree, features) for tree in self.trees)
            + self.shift
        )

    def probability_sql(self, struct_col: str) -> str:
        """Return a SQL expression that computes the predicted probability from a struct of features."""
        margin_sql = " + ".join(_tree_to_sql(tree, struct_col) for tree in self.trees)
        return f"1 / (1 + exp(-({self.scale!r}D * ({margin_sql}) + {self.shift!r}D)))"

    def calibrated(self, holdout: Sequence[FeatureGroup]) -> TreeEnsemble:
        """Return a copy with scale and shift refitted on held-out examples using Platt scaling (Platt, 1999)."""
        margins, scale, shift = (
            [TreeEnsemble(self.trees).log_odds(group.features) for group in holdout],
            0.0,
            0.0,
        )

        def newton_step(inputs: Sequence[float], prior_gradient: float) -> float:
            derivatives = [
                _gradient_and_hessian(group, scale * margin + shift)
                for group, margin in zip(holdout, margins)
            ]
            total_gradient = (
                sum(gradient * x for (gradient, _), x in zip(derivatives, inputs))
                + L2_REGULARIZATION * prior_gradient
            )
            return total_gradient / (
                sum(hessian * x * x for (_, hessian), x in zip(derivatives, inputs))
                + L2_REGULARIZATION
            )

        for _ in range(50):
            scale += newton_step(margins, 1 - scale)
            shift += newton_step([1.0] * len(margins), -shift)
        return TreeEnsemble(self.trees, scale, shift)


def probability(log_odds: float) -> float:
    """Convert log odds to a probability with the logistic function."""
    return (1 + math.tanh(log_odds / 2)) / 2


def fit_boosted_trees(
    groups: Sequence[FeatureGroup],
    n_trees: int = 30,
    max_depth: int = 4,
    learning_rate: float = 0.5,
) -> TreeEnsemble:
    """Fit trees sequentially to the gradient of the logistic loss, using Newton steps for the leaf values."""
    trees, margins = [], [0.0] * len(groups)
    for _ in range(n_trees):
        gradient_rows = [
            (group.features, *_gradient_and_hessian(group, margin))
            for group, margin in zip(groups, margins)
        ]
        trees.append(_grow_tree(gradient_rows, max_depth, learning_rate))
        margins = [
            margin + _predict_tree(trees[-1], group.features)
            for group, margin in zip(groups, margins)
        ]
    return TreeEnsemble(trees)


def _gradient_and_hessian(group: FeatureGroup, log_odds: float) -> tuple[float, float]:
    """Return the first derivative and the negated second derivative of the group's log likelihood."""
    predicted = probability(log_odds)
    return group.positives - group.total * predicted, group.total * predicted * (
        1 - predicted
    )


def _grow_tree(
    rows: list[tuple[Mapping[str, int], float, float]],
    max_depth: int,
    learning_rate: float,
) -> SplitNode | float:
    gradient = sum(row[1] for row in rows)
    hessian = sum(row[2] for row in rows)
    best_split = None
    best_score = gradient**2 / (hessian + L2_REGULARIZATION) + MIN_GAIN
    for feature in rows[0][0] if rows and max_depth else ():
        gradients = defaultdict(float)
        hessians = defaultdict(float)
        for features, row_gradient, row_hessian in rows:
            gradients[features[feature]] += row_gradient
            hessians[features[feature]] += row_hessian
        low_gradient = low_hessian = 0.0
        for threshold in sorted(gradients)[:-1]:
            low_gradient = low_gradient + gradients[threshold]
            low_hessian = low_hessian + hessians[threshold]
            score = low_gradient**2 / (low_hessian + L2_REGULARIZATION) + (
                gradient - low_gradient
            ) ** 2 / (hessian - low_hessian + L2_REGULARIZATION)
            if score > best_score:
                best_split = (feature, threshold)
                best_score = score
    if best_split is None:
        return learning_rate * gradient / (hessian + L2_REGULARIZATION)
    feature, threshold = best_split
    low_rows, high_rows = (
        [row for row in rows if (row[0][feature] <= threshold) == is_low]
        for is_low in (True, False)
    )
    return SplitNode(
        feature,
        threshold,
        _grow_tree(low_rows, max_depth - 1, learning_rate),
        _grow_tree(high_rows, max_depth - 1, learning_rate),
    )


def _predict_tree(tree: SplitNode | float, features: Mapping[str, int]) -> float:
    while isinstance(tree, SplitNode):
        tree = tree.low if features[tree.feature] <= tree.at_most else tree.high
    return tree


def _tree_to_sql(tree: SplitNode | float, struct_col: str) -> str:
    if not isinstance(tree, SplitNode):
        return f"{tree!r}D"
    low_sql = _tree_to_sql(tree.low, struct_col)
    high_sql = _tree_to_sql(tree.high, struct_col)
    return f"if({struct_col}.{tree.feature} <= {tree.at_most}, {low_sql}, {high_sql})"
