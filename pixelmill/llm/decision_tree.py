"""A small classification tree (Breiman et al., 1984) that tasks can apply without the JVM."""

from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """A split node: rows with ``feature`` at most ``threshold`` go to ``low``, else to ``high``."""

    feature: int
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


Tree = Split | bool


def build_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf_rows: int
) -> Tree:
    """Build a tree by greedily minimising Gini impurity.

    Each leaf predicts its majority label, or False if it is tied or empty.
    """
    majority_label = bool(2 * labels.sum() > len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority_label
    impurity, feature, threshold = min(
        (impurity, feature, threshold)
        for feature, values in enumerate(features.T)
        for impurity, threshold in [_find_best_split(values, labels, min_leaf_rows)]
    )
    if impurity == np.inf:
        return majority_label
    is_low = features[:, feature] <= threshold
    low, high = (
        build_tree(features[mask], labels[mask], max_depth - 1, min_leaf_rows)
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(feature, threshold, low, high)


def predict(tree: Tree, features: tuple) -> bool:
    """Predict the label of one row."""
    while isinstance(tree, Split):
        tree = tree.low if features[tree.feature] <= tree.threshold else tree.high
    return tree


def _find_best_split(values, labels, min_leaf_rows):
    order = np.argsort(values, kind="stable")
    values = values[order]
    n_low = np.arange(1, len(order))
    pos_low = np.cumsum(labels[order])[:-1]
    n_high = len(order) - n_low
    pos_high = labels.sum() - pos_low
    impurity = pos_low * (1 - pos_low / n_low) + pos_high * (1 - pos_high / n_high)
    impurity[
        (values[:-1] == values[1:]) | (np.minimum(n_low, n_high) < min_leaf_rows)
    ] = np.inf
    best_index = impurity.argmin()
    return impurity[best_index], float(values[best_index] + values[best_index + 1]) / 2
