"""Gradient-boosted trees trained on a bounded sample and compiled to a single SQL expression.

Spark ML scores one row at a time. A SQL expression can score array elements in place, which
avoids exploding the candidates and shuffling them back to their source documents.
"""

from typing import NamedTuple

import numpy as np

_SHRINKAGE = 0.4
_LEAF_PENALTY = 1.0
_MIN_GAIN = 0.5


class Split(NamedTuple):
    """An internal tree node. Leaves are represented as plain floats."""

    feature: int
    limit: int
    up_to: "Split | float"
    above: "Split | float"


Tree = Split | float


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
) -> list[Tree]:
    """Fit trees on integer features using Newton boosting with logistic loss."""
    trees, margin = [], np.zeros(len(labels))
    for _ in range(n_trees):
        p = sigmoid(margin)
        trees.append(_grow_tree(features, labels - p, p * (1 - p), depth))
        margin += _predict(trees[-1], features)
    return trees


def predict_margins(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return the raw margin for each row: the sum of all tree predictions."""
    return sum((_predict(tree, features) for tree in trees), np.zeros(len(features)))


def margin_sql(trees: list[Tree], features: str) -> str:
    """Compile :func:`predict_margins` to SQL, where ``features`` is a SQL array expression."""

    def tree_to_sql(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return f"{tree:.17e}"
        condition = f"{features}[{tree.feature}] <= {tree.limit}"
        return f"IF({condition}, {tree_to_sql(tree.up_to)}, {tree_to_sql(tree.above)})"

    return " + ".join(map(tree_to_sql, trees))


def fit_sigmoid(margin: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map held-out margins to probabilities."""
    n_pos = labels.sum()
    target = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2))
    design = np.c_[margin, np.ones(len(margin))]
    weights = np.zeros(2)
    for _ in range(25):
        p = sigmoid(design @ weights)
        hessian = design.T * (p * (1 - p)) @ design + 1e-3 * np.eye(2)
        weights += np.linalg.solve(hessian, design.T @ (target - p))
    return float(weights[0]), float(weights[1])


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function."""
    return 0.5 * (1 + np.tanh(x / 2))


def _grow_tree(
    features: np.ndarray, residual: np.ndarray, hessian: np.ndarray, depth: int
) -> Tree:
    total_resid = residual.sum()
    total_hess = hessian.sum() + _LEAF_PENALTY
    best_split = None
    best_gain = total_resid**2 / total_hess + _MIN_GAIN
    for feature in range(features.shape[1] if depth else 0):
        values, bins = np.unique(features[:, feature], return_inverse=True)
        left_resid, left_hess = (
            np.bincount(bins, stat).cumsum()[:-1] for stat in (residual, hessian)
        )
        gains = left_resid**2 / (left_hess + _LEAF_PENALTY) + (
            total_resid - left_resid
        ) ** 2 / (total_hess - left_hess)
        if len(gains) and gains.max() > best_gain:
            best_split = (feature, int(values[gains.argmax()]))
            best_gain = gains.max()
    if best_split is None:
        return float(_SHRINKAGE * total_resid / total_hess)
    is_left = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(features[mask], residual[mask], hessian[mask], depth - 1)
        for mask in (is_left, ~is_left)
    )
    return Split(*best_split, *children)


def _predict(tree: Tree, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    is_left = features[:, tree.feature] <= tree.limit
    return np.where(
        is_left, _predict(tree.up_to, features), _predict(tree.above, features)
    )
