"""Gradient-boosted trees with logistic loss (Friedman, 2001), for dense features.

The trees are symmetric (oblivious): all nodes at a level share the same split, so evaluating a
tree on a batch takes one comparison per level. Inputs have shape (n_features, n_samples).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from modulelake.llm.labelled import sigmoid
from modulelake.sources.records import register_pickle_by_value

NUM_BINS = 16


class BoostedTrees(NamedTuple):
    """Tree ensemble. Level ``l`` of tree ``t`` splits ``features[t][l]`` at its threshold."""

    features: list[list[int]]
    thresholds: list[list[float]]
    leaves: list[list[float]]

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        margins = np.zeros(values.shape[1])
        for features, thresholds, leaves in zip(*self):
            margins += np.take(leaves, _leaf_indices(values, features, thresholds))
        return margins


def _leaf_indices(
    values: np.ndarray, features: list[int], thresholds: list[float]
) -> np.ndarray:
    leaf_idx = np.zeros(values.shape[1], np.uint16)
    for feature, threshold in zip(features, thresholds):
        leaf_idx += leaf_idx + (values[feature] > threshold)
    return leaf_idx


def _find_best_split(
    binned: np.ndarray,
    leaf_idx: np.ndarray,
    level: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[int, int]:
    """Return the (feature, bin) split with the highest gain summed over the current leaves."""
    shape = len(binned), 1 << level, NUM_BINS
    histogram_idx = (
        (np.arange(len(binned))[:, None] << level | leaf_idx) * NUM_BINS + binned
    ).ravel()
    cum_grad, cum_hess = (
        np.bincount(histogram_idx, np.tile(weights, len(binned)), np.prod(shape))
        .reshape(shape)
        .cumsum(2)
        for weights in (gradients, hessians)
    )
    gain = cum_grad**2 / (cum_hess + 1)
    gain += (cum_grad[..., -1:] - cum_grad) ** 2 / (cum_hess[..., -1:] - cum_hess + 1)
    return divmod(int(gain.sum(axis=1)[:, :-1].argmax()), NUM_BINS - 1)


def fit_trees(
    values: np.ndarray,
    labels: np.ndarray,
    trees: int = 120,
    depth: int = 6,
    learning_rate: float = 0.4,
    samples_per_tree: int = 1500,
) -> BoostedTrees:
    """Fit trees sequentially, each taking a Newton step on the loss of the current ensemble.

    Splits are chosen on a subsample drawn with probability proportional to the absolute gradient.
    Leaf values are fitted on all samples.
    """
    quantiles = np.linspace(0, 1, NUM_BINS)[:-1]
    bin_edges = [
        np.quantile(np.unique(row), quantiles, method="lower") for row in values
    ]
    binned = np.array(
        [np.searchsorted(edges, row) for edges, row in zip(bin_edges, values)], np.uint8
    )
    model = BoostedTrees([], [], [])
    margins = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(trees):
        probs = sigmoid(margins)
        gradients, hessians = probs - labels, probs * (1 - probs)
        sample_probs = np.minimum(
            np.abs(gradients) * samples_per_tree / np.abs(gradients).sum(), 1
        )
        sample_idx = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        sample = binned[:, sample_idx]
        weighted_grad_hess = (
            np.stack([gradients, hessians])[:, sample_idx] / sample_probs[sample_idx]
        )
        features, thresholds, leaf_idx = [], [], np.zeros(len(sample_idx), np.int64)
        for level in range(depth):
            feature, split_bin = _find_best_split(
                sample, leaf_idx, level, *weighted_grad_hess
            )
            features.append(feature)
            thresholds.append(float(bin_edges[feature][split_bin]))
            leaf_idx += leaf_idx + (sample[feature] > split_bin)
        leaf_idx = _leaf_indices(values, features, thresholds)
        grad_sum, hess_sum = (
            np.bincount(leaf_idx, weights, 1 << depth)
            for weights in (gradients, hessians)
        )
        leaf_values = -learning_rate * grad_sum / (hess_sum + 1)
        margins += leaf_values[leaf_idx]
        for field, value in zip(model, (features, thresholds, leaf_values.tolist())):
            field.append(value)
    return model


register_pickle_by_value(__name__)
