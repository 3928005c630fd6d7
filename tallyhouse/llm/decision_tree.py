"""A small classification tree that is evaluated as a SQL expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SplitNode:
    feature: str
    threshold: float
    low: Tree
    high: Tree


Tree = SplitNode | bool


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> tuple[float, float]:
    """Return the Gini impurity and threshold of the best split on a feature's values."""
    order = np.argsort(values)
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    left_sizes = np.flatnonzero(np.diff(values)) + 1
    left_sizes = left_sizes[
        (left_sizes >= min_samples_leaf)
        & (len(values) - left_sizes >= min_samples_leaf)
    ]
    if not len(left_sizes):
        return np.inf, 0.0
    left_positives = cum_positives[left_sizes - 1]
    right_positives = cum_positives[-1] - cum_positives[left_sizes - 1]
    impurity = left_positives * (1 - left_positives / left_sizes) + right_positives * (
        1 - right_positives / (len(values) - left_sizes)
    )
    split_index = left_sizes[impurity.argmin()]
    return impurity.min(), float(values[split_index - 1] + values[split_index]) / 2


def fit_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    min_samples_leaf: int,
    strata: Sequence[str] = (),
) -> Tree:
    """Fit a tree greedily, splitting on the features in `strata` first whenever they have a valid split.

    Ties between features are broken in favour of the first.
    """
    majority_label = bool(2 * labels.sum() > len(labels))
    if max_depth == 0 or (labels == majority_label).all():
        return majority_label
    splits = {
        name: _find_best_split(values, labels, min_samples_leaf)
        for name, values in features.items()
    }
    splittable_features = [
        name for name, (impurity, _) in splits.items() if impurity < np.inf
    ]
    if not splittable_features:
        return majority_label
    feature = min(
        splittable_features, key=lambda name: (name not in strata, splits[name][0])
    )
    threshold = splits[feature][1]

    def fit_subtree(mask: np.ndarray) -> Tree:
        child_features = {name: values[mask] for name, values in features.items()}
        return fit_tree(
            child_features, labels[mask], max_depth - 1, min_samples_leaf, strata
        )

    low = fit_subtree(features[feature] <= threshold)
    high = fit_subtree(features[feature] > threshold)
    return low if low == high else SplitNode(feature, threshold, low, high)


def predict(tree: Tree, features: Mapping[str, Column]) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return F.when(is_low, predict(tree.low, features)).otherwise(
        predict(tree.high, features)
    )
