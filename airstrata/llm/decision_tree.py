"""A binary classification tree, grown greedily by Gini impurity (Breiman et al., 1984)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Tree:
    """A leaf or a split on `feature` <= `threshold`. `share` is the fraction of positive samples at the node."""

    share: float
    feature: int = 0
    threshold: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict True for each row that reaches a leaf where at least half of the training samples were positive."""
        predictions = np.zeros(len(features), bool)
        stack = [(self, np.arange(len(features)))]
        while stack:
            node, rows = stack.pop()
            if node.low is None:
                predictions[rows] = node.share >= 0.5
            elif len(rows):
                is_low = features[rows, node.feature] <= node.threshold
                stack += [(node.low, rows[is_low]), (node.high, rows[~is_low])]
        return predictions

    def describe(self, feature_names: Sequence[str], indent: str = "") -> str:
        """Format the decision rules as indented text."""
        if self.low is None:
            return f"{indent}{self.share:.0%} positive\n"
        low, high = (
            child.describe(feature_names, indent + "  ")
            for child in (self.low, self.high)
        )
        return f"{indent}if {feature_names[self.feature]} <= {self.threshold:.3g}:\n{low}{indent}else:\n{high}"


def fit_tree(
    features: np.ndarray, labels: np.ndarray, *, max_depth: int = 12, min_leaf: int = 5
) -> Tree:
    """Fit a tree by splitting recursively until a node is pure, reaches `max_depth` or is too small to split.

    Ties are broken by first feature, then lowest threshold. Splits whose two leaves predict the same class are pruned.
    An empty training set yields a tree that always predicts positive.
    """
    leaf = Tree(float(labels.mean()) if len(labels) else 1.0)
    split = (
        _find_best_split(features, labels, min_leaf)
        if max_depth > 0 and 0 < leaf.share < 1
        else None
    )
    if split is None:
        return leaf
    is_low = features[:, split[0]] <= split[1]
    low, high = (
        fit_tree(
            features[mask], labels[mask], max_depth=max_depth - 1, min_leaf=min_leaf
        )
        for mask in (is_low, ~is_low)
    )
    if (
        low.low is None
        and high.low is None
        and (low.share >= 0.5) == (high.share >= 0.5)
    ):
        return leaf
    return Tree(leaf.share, *split, low, high)


def _find_best_split(
    features: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[int, float] | None:
    order = np.argsort(features.T, axis=1, kind="stable")
    values = np.take_along_axis(features.T, order, axis=1).astype(float)
    low_counts = np.arange(1, len(labels))
    low_positives = labels[order].cumsum(axis=1)[:, :-1]
    high_counts = len(labels) - low_counts
    high_positives = labels.sum() - low_positives
    impurity = low_positives * (1 - low_positives / low_counts) + high_positives * (
        1 - high_positives / high_counts
    )
    is_valid = (values[:, :-1] < values[:, 1:]) & (
        np.minimum(low_counts, high_counts) >= min_leaf
    )
    if not is_valid.any():
        return None
    feature, split_index = np.unravel_index(
        np.where(is_valid, impurity, np.inf).argmin(), impurity.shape
    )
    return int(feature), float(values[feature, split_index : split_index + 2].mean())
