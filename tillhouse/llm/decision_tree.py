"""A decision tree classifier, fitted on a small table and applied as a Spark expression."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Minimum fraction of training rows per leaf, to avoid overfitting to outliers.
MIN_LEAF_FRACTION = 0.002


class Split(NamedTuple):
    feature: str
    threshold: float
    at_most: Split | bool
    above: Split | bool


Tree = Split | bool


def fit_tree(
    names: Sequence[str], values: np.ndarray, labels: np.ndarray, max_depth: int
) -> Tree:
    """Fit greedily by Gini impurity. Ties favor the earlier feature; tied leaves predict True."""
    min_rows = MIN_LEAF_FRACTION * len(labels)

    def build_node(values: np.ndarray, labels: np.ndarray, depth: int) -> Tree:
        majority_class = bool(2 * labels.sum() >= len(labels))
        if depth == max_depth or labels.all() or not labels.any():
            return majority_class
        candidates = [_best_threshold(column, labels, min_rows) for column in values.T]
        best_idx = np.argmin([impurity for impurity, _ in candidates])
        impurity, threshold = candidates[best_idx]
        if np.isinf(impurity):
            return majority_class
        is_left = values[:, best_idx] <= threshold
        nodes = [
            build_node(values[mask], labels[mask], depth + 1)
            for mask in (is_left, ~is_left)
        ]
        return (
            nodes[0]
            if nodes[0] == nodes[1]
            else Split(names[best_idx], threshold, *nodes)
        )

    return build_node(values, labels, 0)


def predict_tree(tree: Tree, features: Column) -> Column:
    """Return the tree's prediction for a struct column with one field per feature."""
    if isinstance(tree, bool):
        return lit(tree)
    is_left = features[tree.feature] <= tree.threshold
    return when(is_left, predict_tree(tree.at_most, features)).otherwise(
        predict_tree(tree.above, features)
    )


def _best_threshold(
    column: np.ndarray, labels: np.ndarray, min_rows: float
) -> tuple[float, float]:
    """Return the impurity and threshold of the best split with at least `min_rows` per side."""
    uniques, inverse = np.unique(column, return_inverse=True)
    if len(uniques) < 2:
        return np.inf, 0.0
    n_left, pos_left = (
        np.cumsum(np.bincount(inverse, weights))[:-1] for weights in (None, labels)
    )
    child_counts = ((n_left, pos_left), (len(labels) - n_left, labels.sum() - pos_left))
    impurity = sum(
        positives * (count - positives) / count for count, positives in child_counts
    )
    impurity[np.minimum(n_left, len(labels) - n_left) < min_rows] = np.inf
    best_idx = impurity.argmin()
    return float(impurity[best_idx]), float(uniques[best_idx : best_idx + 2].mean())
