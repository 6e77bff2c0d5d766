"""Train one station's random forest in memory within a single task.

Spark ML runs one job per model, and there is one model per station. This implementation follows
the same rules: Gini impurity, sqrt(n_features) candidate features per node, split thresholds at
the same bin edges, and the same maximum depth.
"""

import math
from itertools import pairwise

import numpy as np

from freshet.models.trees import PAIRS_PER_BATCH, Trees, lengths_to_offsets
from freshet.settings import FOREST_DEPTH, STATION_BINS

# The split search packs each row's sort key into one integer. From high to low bits, it holds the
# candidate (a node and one of its sampled features), the row's bin and the row's class.
_BIN_BITS = STATION_BINS.bit_length()
_CLASS_BITS = 4
_CLASS_MASK = (1 << _CLASS_BITS) - 1
_BIN_MASK = ((1 << _BIN_BITS) - 1) << _CLASS_BITS


def get_spark_ml_params(n_features: int) -> dict[str, int | str]:
    """Return Spark ML params that match this module's binning and feature subsampling.

    The subset size is explicit because Spark ML would round the square root up.
    """
    features_per_node = str(math.isqrt(n_features))
    return {
        "maxBins": STATION_BINS,
        "featureSubsetStrategy": features_per_node,
        "cacheNodeIds": True,
    }


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    copies: np.ndarray,
    class_weights: np.ndarray,
    n_trees: int,
    rng: np.random.Generator,
) -> Trees:
    """Fit each tree on a bootstrap sample of all rows, stopping at pure leaves or maximum depth.

    ``y`` holds indices into ``class_weights``, and ``copies`` holds each row's frequency weight.
    The result is independent of row order, so a retried task produces the same trees.
    """
    order = np.lexsort((copies, y, *x.T))
    x, y, copies = x[order], y[order], copies[order]
    edges = np.full((x.shape[1], 1 << _BIN_BITS), np.inf)
    bins = np.empty(x.shape, int)
    for i, column in enumerate(x.T):
        upper_edges = _bin_upper_edges(column, copies)
        edges[i, : len(upper_edges)], bins[:, i] = (
            upper_edges,
            upper_edges.searchsorted(column),
        )
    batch_size = max(1, PAIRS_PER_BATCH // len(x))
    tree_batches = []
    for start in range(0, n_trees, batch_size):
        bootstrap_counts = rng.multinomial(
            copies.sum(), copies / copies.sum(), min(batch_size, n_trees - start)
        )
        tree_batches.append(
            _fit_tree_batch(edges, bins, y, bootstrap_counts, class_weights, rng)
        )
    return Trees(*map(np.concatenate, zip(*tree_batches, strict=True)))


def _bin_upper_edges(values: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Return the upper edge of every bin but the last, using midpoints as Spark ML does.

    Each distinct value gets its own bin if there are enough bins. Otherwise, the bins have
    approximately equal frequency.
    """
    distinct, inverse = np.unique(values, return_inverse=True)
    low, high = distinct[:-1], distinct[1:]
    midpoints = low / 2 + high / 2
    edges = np.where(midpoints < high, midpoints, low)
    if len(distinct) > STATION_BINS:
        rows_per_bin = int(copies.sum()) / STATION_BINS
        edge_indices = []
        cumulative_counts = np.bincount(inverse, copies).cumsum().tolist()
        for i, (current_count, next_count) in enumerate(pairwise(cumulative_counts)):
            target = rows_per_bin * (len(edge_indices) + 1)
            if abs(current_count - target) < abs(next_count - target):
                edge_indices.append(i)
        edges = edges[edge_indices]
    return edges


def _fit_tree_batch(edges, bins, y, bootstrap_counts, class_weights, rng) -> Trees:
    """Fit one tree per row of ``bootstrap_counts``, which counts the draws of each training row."""
    n_trees = len(bootstrap_counts)
    n_classes = len(class_weights)
    bin_class_keys = bins << _CLASS_BITS | y[:, None]
    pairs = np.flatnonzero(bootstrap_counts > 0)
    node = pairs // len(y)
    count = bootstrap_counts.take(pairs)
    row = pairs - node * len(y)
    tree = np.arange(n_trees)
    sizes = np.ones(n_trees, int)
    levels = []
    while len(tree):
        totals = np.bincount(
            (y * len(tree)).take(row) + node, count, n_classes * len(tree)
        )
        totals = totals.reshape(n_classes, -1)
        can_split = (np.count_nonzero(totals, axis=0) > 1) & (
            len(levels) < FOREST_DEPTH
        )
        node, row, count = _filter_by_nodes(can_split, node, row, count)
        feature, split_bin = _find_best_splits(
            bin_class_keys, node, row, count, totals * can_split, class_weights, rng
        )

        has_split = feature >= 0
        split_idx = has_split.cumsum() - 1
        threshold = np.where(has_split, edges[feature, split_bin], 0.0)
        splits_per_tree = np.bincount(tree[has_split], minlength=n_trees)
        left_child = sizes[tree] + 2 * (
            split_idx - lengths_to_offsets(splits_per_tree)[tree]
        )
        weighted = totals * class_weights[:, None]
        levels.append(
            (
                tree,
                feature,
                threshold,
                left_child,
                left_child + 1,
                (weighted / weighted.sum(axis=0)).T,
            )
        )
        sizes += 2 * splits_per_tree

        if (has_split != can_split).any():
            node, row, count = _filter_by_nodes(has_split, node, row, count)
        row_bin = bins.take(row * bins.shape[1] + feature.take(node))
        node = (2 * split_idx).take(node) + (row_bin > split_bin.take(node))
        tree = tree[has_split].repeat(2)
    tree, *node_fields = map(np.concatenate, zip(*levels, strict=True))
    tree_order = np.argsort(tree, kind="stable")
    return Trees(sizes, *(column.take(tree_order, axis=0) for column in node_fields))


def _filter_by_nodes(node_mask, node, row, count):
    indices = node_mask.take(node).nonzero()[0]
    return node.take(indices), row.take(indices), count.take(indices)


def _find_best_splits(bin_class_keys, node, row, count, totals, class_weights, rng):
    """Return the feature and last left-side bin that minimize Gini impurity for each node.

    The feature is -1 for nodes with zero ``totals`` or no valid split. Each node evaluates
    sqrt(n_features) features, and tries more only while all those evaluated are constant.
    """
    n_features, (n_classes, n_nodes) = bin_class_keys.shape[1], totals.shape
    shuffled_features = rng.permuted(
        np.arange(n_features)[:, None].repeat(n_nodes, axis=1), axis=0
    )
    feature = np.full(n_nodes, -1)
    split_bin = np.zeros(n_nodes, int)
    best_purity = np.zeros(n_nodes)
    for start, stop in pairwise([0, *range(math.isqrt(n_features), n_features + 1)]):
        totals = totals * (feature < 0)
        if not totals.any():
            break
        if start:
            node, row, count = _filter_by_nodes(feature < 0, node, row, count)
        feature_subset = shuffled_features[start:stop]
        run_keys, run_counts = _aggregate_class_runs(
            bin_class_keys, feature_subset, node, row, count
        )
        changed_bits = (run_keys[1:] ^ run_keys[:-1]) >> _CLASS_BITS
        boundaries = ((changed_bits > 0) & (changed_bits < 1 << _BIN_BITS)).nonzero()[0]
        candidate = run_keys.take(boundaries).astype(int) >> (_BIN_BITS + _CLASS_BITS)

        class_counts = run_counts * (
            (run_keys & _CLASS_MASK) == np.arange(n_classes)[:, None]
        )
        candidate_totals = np.concatenate([totals] * len(feature_subset), axis=1)
        right_counts = candidate_totals.cumsum(axis=1).take(
            candidate, 1
        ) - class_counts.cumsum(axis=1).take(boundaries, 1)
        left_counts = candidate_totals.take(candidate, 1) - right_counts
        purity = _purity(right_counts, class_weights) + _purity(
            left_counts, class_weights
        )

        split_node = candidate - candidate // n_nodes * n_nodes
        np.maximum.at(best_purity, split_node, purity)
        best_idx = (purity == best_purity.take(split_node)).nonzero()[0]
        split_node = split_node.take(best_idx)
        candidate = candidate.take(best_idx)
        run_keys = run_keys.take(boundaries.take(best_idx))
        feature[split_node], split_bin[split_node] = (
            feature_subset.take(candidate),
            (run_keys & _BIN_MASK) >> _CLASS_BITS,
        )
    return feature, split_bin


def _aggregate_class_runs(bin_class_keys, feature_subset, node, row, count):
    """Sort each node's rows by each candidate feature and aggregate runs of the same class.

    The best split never falls inside such a run. Returns each run's last sort key and total count.
    """
    # Pack each row's count into the low bits of its key, since sort is much faster than argsort.
    count_bits = int(count.max()).bit_length()
    candidate_shift = count_bits + _BIN_BITS + _CLASS_BITS
    key_dtype = np.int32 if feature_subset.size << candidate_shift < 2**31 else np.int64
    packed_keys = (bin_class_keys.astype(key_dtype) << count_bits).take(
        feature_subset.take(node, axis=1) + row * bin_class_keys.shape[1]
    )
    packed_keys |= (node << candidate_shift | count).astype(key_dtype)
    packed_keys.sort(axis=1)
    packed_keys += (
        np.arange(0, feature_subset.size, feature_subset.shape[1], dtype=key_dtype)[
            :, None
        ]
        << candidate_shift
    )
    sort_keys = packed_keys.ravel() >> count_bits

    key_ends = _find_run_ends(sort_keys[1:] != sort_keys[:-1])
    sort_keys = sort_keys.take(key_ends)
    changed_bits = sort_keys[1:] ^ sort_keys[:-1]
    run_ends = (changed_bits & ~_BIN_MASK) != 0
    same_bin = changed_bits <= _CLASS_MASK
    # A bin with multiple classes ends the runs on both sides of it.
    run_ends[1:] |= same_bin[:-1]
    run_ends[:-1] |= same_bin[1:]
    run_ends = _find_run_ends(run_ends)

    run_counts = (
        (packed_keys & ((1 << count_bits) - 1)).cumsum().take(key_ends.take(run_ends))
    )
    run_counts[1:] -= run_counts[:-1].copy()
    return sort_keys.take(run_ends), run_counts.astype(float)


def _find_run_ends(between: np.ndarray) -> np.ndarray:
    """Return the last index of each run, given a mask of boundaries between adjacent elements."""
    return np.concatenate((between, [True])).nonzero()[0]


def _purity(counts: np.ndarray, class_weights: np.ndarray) -> np.ndarray:
    """Return total weight * (1 - Gini impurity) for each column of class counts."""
    weighted = counts * class_weights[:, None]
    return (weighted * weighted).sum(axis=0) / weighted.sum(axis=0)
