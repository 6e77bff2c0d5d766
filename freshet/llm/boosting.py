"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

The trees are fitted on the driver to a bounded sample of labelled rows. Tasks then score whole
batches by traversing all trees level by level with NumPy.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. ``max_rows`` caps the labelled sample collected to the driver.

    Each tree subsamples a random ``feature_share`` of the features. With few labels, many features
    separate the classes equally well, and the model would otherwise rely on only the first of them.
    """

    n_trees: int = 60
    depth: int = 4
    bins: int = 256
    feature_share: float = 0.5
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 3
    max_rows: int = 50_000
    seed: int = 42


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node ``i`` has children ``2i+1`` and ``2i+2``.

    A sample goes to the right child if its ``feature`` value exceeds the ``threshold``. A node that
    does not split has an infinite threshold.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of a feature matrix."""
        n_trees, n_internal = self.feature.shape
        tree_idx = np.arange(n_trees)
        row_idx = np.arange(len(features))[:, None]
        node = np.zeros((len(features), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            go_right = (
                features[row_idx, self.feature[tree_idx, node]]
                > self.threshold[tree_idx, node]
            )
            node = 2 * node + 1 + go_right
        return _sigmoid(
            self.base + self.leaf_value[tree_idx, node - n_internal].sum(axis=1)
        )

    def probability(self, features: Column | str) -> Column:
        """Apply :meth:`predict` to a column of equal-length feature arrays."""

        @F.arrow_udf("double")
        def boosted_trees(arrays: pa.Array) -> pa.Array:
            return pa.array(self.predict(_to_matrix(arrays)))

        return boosted_trees(features)


def fit_boosted_trees(
    examples: DataFrame, config: BoostingConfig = BoostingConfig()
) -> BoostedTrees:
    """Fit a model to rows with ``key``, ``features`` (an array) and ``label`` (0 or 1).

    Samples the ``max_rows`` rows with the smallest key hash, so the model does not depend on
    partitioning. If the input is empty, the model always predicts 0.5.
    """
    sample = (
        examples.orderBy(F.xxhash64("key"), "label", "features")
        .limit(config.max_rows)
        .select("features", "label")
        .toArrow()
    )
    if not len(sample):
        return BoostedTrees(
            0.0, np.zeros((1, 0), np.intp), np.zeros((1, 0)), np.zeros((1, 1))
        )
    features = _to_matrix(sample["features"].combine_chunks())
    return _fit_gradient_boosting(features, sample["label"].to_numpy(), config)


def _fit_gradient_boosting(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> BoostedTrees:
    edges = np.array([_bin_edges(column, config.bins) for column in features.T])
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, features.T, strict=True)]
    )
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margin = np.full(len(labels), base_margin)
    trees = []
    rng = np.random.default_rng(config.seed)
    for _ in range(config.n_trees):
        feature_subset = rng.permutation(len(binned))[
            : math.ceil(config.feature_share * len(binned))
        ]
        prob = _sigmoid(margin)
        residual, hessian = labels - prob, prob * (1 - prob)
        leaf, levels = np.zeros(len(labels), np.intp), []
        for level in range(config.depth):
            splits = _find_best_splits(
                binned[feature_subset], leaf, 2**level, residual, hessian, config
            )
            feature = feature_subset[splits[0]]
            split_bin = splits[1]
            leaf = 2 * leaf + (
                binned[feature[leaf], np.arange(len(leaf))] > split_bin[leaf]
            )
            levels.append((feature, edges[feature, split_bin]))
        residual_sum, hessian_sum = (
            np.bincount(leaf, x, 2**config.depth) for x in (residual, hessian)
        )
        leaf_values = config.learning_rate * residual_sum / (hessian_sum + config.l2)
        margin += leaf_values[leaf]
        trees.append((*map(np.concatenate, zip(*levels, strict=True)), leaf_values))
    return BoostedTrees(base_margin, *map(np.array, zip(*trees, strict=True)))


def _bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway between two observed values."""
    values = np.append(np.unique(column), np.inf)
    quantiles = np.quantile(column, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (quantiles + values[np.searchsorted(values, quantiles, side="right")]) / 2


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residual: np.ndarray,
    hessian: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    histogram_idx = binned + node * config.bins

    def sum_left_right(weights: np.ndarray | None) -> np.ndarray:
        histograms = np.array(
            [np.bincount(row, weights, n_nodes * config.bins) for row in histogram_idx]
        )
        left = (
            histograms.reshape(len(histogram_idx), n_nodes, -1)
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )
        return np.array([left, left[:, :, -1:] - left]).reshape(2, n_nodes, -1)

    score = (sum_left_right(residual) ** 2 / (sum_left_right(hessian) + config.l2)).sum(
        axis=0
    )
    gain = np.where(
        sum_left_right(None).min(axis=0) >= config.min_leaf_rows,
        score - score[:, -1:],
        0,
    )
    feature, split_bin = np.divmod(gain.argmax(axis=1), config.bins)
    return feature, np.where(gain.max(axis=1) > 1e-9, split_bin, config.bins - 1)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def _to_matrix(arrays: pa.Array) -> np.ndarray:
    values = arrays.flatten().to_numpy().astype(np.float64)
    return values.reshape(len(arrays), len(values) // max(len(arrays), 1))
