"""Array representations of saved decision trees, and batch inference within a task.

Traversal is vectorized across many trees, one level at a time, to keep the work in NumPy. When rows
far outnumber a tree's nodes, it is even cheaper to partition the rows node by node.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Number of (row, tree) pairs per batch. NumPy is fastest on arrays that fit in the CPU cache.
PAIRS_PER_BATCH = 20_000
_STEPS_PER_PASS = 3

# Minimum rows per tree node at which partitioning is cheaper than level-wise traversal.
_ROWS_PER_NODE = 150


class Trees(NamedTuple):
    """Concatenated nodes of several trees. Child indices ``lo`` and ``hi`` are root-relative."""

    sizes: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    lo: np.ndarray
    hi: np.ndarray
    shares: np.ndarray


class FlatForest(NamedTuple):
    """Trees with global node indices. Node ``i`` has its ``children`` at ``2i`` and ``2i+1``."""

    roots: np.ndarray
    inner: np.ndarray
    children: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    shares: np.ndarray


def from_arrow(trees: pa.ListArray, n_classes: int) -> Trees:
    """Deserialize trees from Arrow. A leaf's null feature becomes -1."""
    nodes = trees.flatten()
    feature, threshold, left_child, right_child = (
        nodes.field(name).fill_null(-1).to_numpy()
        for name in ("feature", "cut", "lo", "hi")
    )
    probabilities = np.zeros((len(nodes), n_classes))
    leaf_probabilities = nodes.field("shares").filter(feature < 0)
    probabilities[feature < 0] = (
        leaf_probabilities.flatten().to_numpy().reshape(-1, n_classes)
    )
    return Trees(
        trees.value_lengths().to_numpy(),
        feature,
        threshold,
        left_child,
        right_child,
        probabilities,
    )


def to_arrow(trees: Trees) -> pa.ListArray:
    """Serialize trees to Arrow as one list of nodes per tree."""
    is_leaf = trees.feature < 0
    fields = {
        "feature": pa.array(trees.feature, pa.int32(), mask=is_leaf),
        "cut": pa.array(trees.cut, mask=is_leaf),
        "lo": pa.array(trees.lo, pa.int32(), mask=is_leaf),
        "hi": pa.array(trees.hi, pa.int32(), mask=is_leaf),
        "shares": pa.ListArray.from_arrays(
            lengths_to_offsets(is_leaf * trees.shares.shape[1]),
            trees.shares[is_leaf].ravel(),
            mask=pa.array(~is_leaf),
        ),
    }
    nodes = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(lengths_to_offsets(trees.sizes), nodes)


def flatten_forest(trees: Trees) -> FlatForest:
    """Flatten trees for traversal. This scans every node, so call it once per forest."""
    roots = np.cumsum(trees.sizes) - trees.sizes
    is_internal = trees.feature >= 0
    # Leaves point to themselves, so traversal can run several steps before dropping finished paths.
    children = np.stack([trees.lo, trees.hi]) + np.repeat(roots, trees.sizes)
    children = np.where(is_internal, children, np.arange(len(is_internal))).T.ravel()
    feature = np.where(is_internal, trees.feature, 0).astype(np.intp)
    return FlatForest(roots, is_internal, children, feature, trees.cut, trees.shares)


def sum_leaf_probabilities(forest: FlatForest, x: np.ndarray) -> np.ndarray:
    """Sum the leaf class probabilities over all trees for each row of ``x``."""
    row_type = pa.binary(x.itemsize * x.shape[1])
    row_bytes = pa.Array.from_buffers(
        row_type, len(x), [None, pa.py_buffer(x.tobytes())]
    )
    inverse = row_bytes.dictionary_encode().indices.to_numpy()
    x = x[np.unique(inverse, return_index=True)[1]]
    use_partitioning = len(x) * len(forest.roots) >= _ROWS_PER_NODE * len(forest.inner)
    return (_sum_probabilities_by_partitioning if use_partitioning else _walked_shares)(
        forest, x
    )[inverse]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)


def _sum_probabilities_by_partitioning(forest: FlatForest, x: np.ndarray) -> np.ndarray:
    roots, is_internal, children, feature, threshold, probabilities = forest
    columns = np.ascontiguousarray(x.T)
    all_row_idx = np.arange(len(x))
    total = np.zeros((len(x), probabilities.shape[1]))
    leaf_idx = np.empty_like(all_row_idx)
    for root in roots:
        stack = [(root, all_row_idx)]
        while stack:
            node, row_idx = stack.pop()
            if not is_internal[node]:
                leaf_idx[row_idx] = node
            elif len(row_idx):
                right_mask = columns[feature[node]].take(row_idx) > threshold[node]
                stack.append((children[2 * node], row_idx.compress(~right_mask)))
                stack.append((children[2 * node + 1], row_idx.compress(right_mask)))
        total += probabilities.take(leaf_idx, axis=0)
    return total


def _walked_shares(forest: FlatForest, x: np.ndarray) -> np.ndarray:
    roots, is_internal, children, feature, threshold, probabilities = forest
    total = np.zeros((len(x), probabilities.shape[1]))
    batch_size = max(1, PAIRS_PER_BATCH // max(len(x), 1))
    for batch_roots in np.split(roots, range(batch_size, len(roots), batch_size)):
        leaf_idx = node = np.repeat(batch_roots, len(x))
        pair_idx = np.arange(len(node))
        row_offset = np.tile(np.arange(len(x)) * x.shape[1], len(batch_roots))
        while len(pair_idx):
            for _ in range(_STEPS_PER_PASS):
                node = children.take(
                    2 * node
                    + (x.take(row_offset + feature.take(node)) > threshold.take(node))
                )
            leaf_idx[pair_idx] = node
            active = np.flatnonzero(is_internal.take(node))
            pair_idx = pair_idx.take(active)
            node = node.take(active)
            row_offset = row_offset.take(active)
        total += (
            probabilities.take(leaf_idx, axis=0)
            .reshape(len(batch_roots), *total.shape)
            .sum(axis=0)
        )
    return total
