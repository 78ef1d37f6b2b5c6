"""Gradient-boosted trees for a yes-or-no label, in a form that tasks can apply to NumPy arrays.

All nodes on one level of a tree make the same test, so a tree is applied with one comparison of
whole columns per level. That lets a task score the nodes of its pages and decide on each page in
one pass, where a model that takes rows would need them shuffled back together.
"""

from dataclasses import dataclass

import numpy as np

_BINS = 24


@dataclass(frozen=True)
class BoostedTrees:
    """For each tree: the feature and threshold of each level, and the value of each leaf."""

    tests: list[list[tuple[int, float]]]
    leaves: list[np.ndarray]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Each example's score. ``features`` has a row per feature and a column per example."""
        total = np.zeros(features.shape[1])
        for tests, values in zip(self.tests, self.leaves):
            leaf = np.zeros(features.shape[1], np.uint16)
            for feature, threshold in tests:
                leaf += leaf + (features[feature] > threshold)
            total += values.take(leaf)
        return total


def fit_boosted_trees(
    features: np.ndarray,
    positive: np.ndarray,
    trees: int = 80,
    depth: int = 5,
    learning_rate: float = 0.4,
    feature_share: float = 0.4,
    l2: float = 1.0,
) -> BoostedTrees:
    """Minimize the log loss by Newton steps. Each tree may use a random share of the features."""
    levels = np.linspace(0, 1, _BINS - 1)
    cuts = [
        np.unique(np.quantile(values, levels, method="lower")) for values in features
    ]
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(cuts, features)], np.uint8
    )
    draw = np.random.default_rng(0)
    model = BoostedTrees([], [])
    score = np.zeros(len(positive))
    for _ in range(trees):
        chance = (1 + np.tanh(score / 2)) / 2
        residual, curvature = positive - chance, chance * (1 - chance)
        usable = draw.permutation(len(features))[
            : max(1, round(feature_share * len(features)))
        ]
        leaf, tests = np.zeros(len(positive), np.intp), []
        for level in range(depth):
            gains = _compute_split_gains(
                binned[usable], leaf, 2**level, residual, curvature, l2
            )
            choice, cut = np.unravel_index(gains.argmax(), gains.shape)
            feature = int(usable[choice])
            tests.append((feature, float(cuts[feature].take(cut, mode="clip"))))
            leaf += leaf + (binned[feature] > cut)
        residuals, curvatures = (
            np.bincount(leaf, x, 2**depth) for x in (residual, curvature)
        )
        model.tests.append(tests)
        model.leaves.append(learning_rate * residuals / (curvatures + l2))
        score += model.leaves[-1][leaf]
    return model


def _compute_split_gains(
    binned: np.ndarray,
    leaf: np.ndarray,
    leaves: int,
    residual: np.ndarray,
    curvature: np.ndarray,
    l2: float,
) -> np.ndarray:
    """For each feature and bin, how far the loss falls if all leaves are cut after that bin."""
    first_cell = leaf * _BINS
    sums = np.empty((len(binned), 2, leaves * _BINS))
    for feature, bins in enumerate(binned):
        cell = first_cell + bins
        sums[feature] = [
            np.bincount(cell, x, leaves * _BINS) for x in (residual, curvature)
        ]
    left = sums.reshape(len(binned), 2, leaves, _BINS).cumsum(axis=-1)
    sides = left, left[..., -1:] - left
    return sum((side[:, 0] ** 2 / (side[:, 1] + l2)).sum(axis=1) for side in sides)
