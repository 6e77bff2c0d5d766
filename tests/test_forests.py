"""Tests for tree training and scoring, including checks against brute-force references."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from freshet.models import station_trees, trees
from freshet.models.per_station import fit_station_forests
from freshet.models.scoring import with_forest_predictions
from freshet.runtime.session import MODEL_ROWS_SETTING
from freshet.settings import EVENT_FEATURES, FOREST_DEPTH
from tests.building import collect_sorted

WEIGHTS = np.array([1.0, 2.5, 0.5])


@pytest.fixture
def noise():
    rng = np.random.default_rng(3)
    return rng.normal(size=(200, 4)).round(2), rng.integers(3, size=200)


def grow_trees(x, y, n_trees, copies=1):
    rng = np.random.default_rng(0)
    return station_trees.fit_trees(x, y, np.full(len(y), copies), WEIGHTS, n_trees, rng)


def mean_class_probabilities(fitted_trees, x):
    return trees.sum_leaf_probabilities(trees.flatten_forest(fitted_trees), x) / len(
        fitted_trees.sizes
    )


def depth(nodes: list[dict], index: int = 0) -> int:
    node = nodes[index]
    return (
        0
        if node["feature"] is None
        else 1 + max(depth(nodes, node[child]) for child in ("lo", "hi"))
    )


def traverse_tree(nodes: list[dict], values) -> list[float]:
    node = nodes[0]
    while node["feature"] is not None:
        node = nodes[
            node["lo"] if values[node["feature"]] <= node["cut"] else node["hi"]
        ]
    return node["shares"]


def test_probabilities_match_traversal_of_serialized_trees(noise):
    x, y = noise
    serialized = trees.to_arrow(grow_trees(x, y, 130))
    x_test = np.vstack([x[:150] + 0.005, x[:40], x[:40]])
    nodes = serialized.to_pylist()
    expected = [
        np.mean([traverse_tree(tree, values) for tree in nodes], axis=0)
        for values in x_test
    ]
    np.testing.assert_allclose(
        mean_class_probabilities(trees.from_arrow(serialized, 3), x_test), expected
    )


def test_trees_grow_until_pure_even_if_most_features_are_constant(noise):
    _, y = noise
    x = np.zeros((len(y), 9))
    x[:, 4] = np.arange(len(y))
    np.testing.assert_array_equal(
        mean_class_probabilities(grow_trees(x, y, 5, copies=100), x), np.eye(3)[y]
    )


def test_root_split_minimises_weighted_impurity(noise):
    x, y = noise[0][:, :1], noise[1]

    def gini_impurity(threshold):
        is_left = x[:, 0] <= threshold
        child_counts = (
            np.bincount(y[mask], minlength=3) * WEIGHTS for mask in (is_left, ~is_left)
        )
        return sum(
            counts.sum() * (1 - ((counts / counts.sum()) ** 2).sum())
            for counts in child_counts
        )

    root_threshold = grow_trees(x, y, 1, copies=10**12).cut[0]
    assert gini_impurity(root_threshold) == pytest.approx(
        min(map(gini_impurity, np.unique(x)[:-1]))
    )


def test_splits_are_evaluated_only_at_class_boundaries(monkeypatch):
    original_purity = station_trees._purity
    candidate_counts = []

    def purity_spy(counts, class_weights):
        candidate_counts.append(counts.shape[1])
        return original_purity(counts, class_weights)

    monkeypatch.setattr(station_trees, "_purity", purity_spy)
    x = np.append(np.arange(200.0), 150)[:, None]
    y = np.append(np.arange(200) > 150, 1)
    fitted_trees = grow_trees(x, y, 1, copies=10**6)
    assert max(candidate_counts) == 2 and sorted(
        fitted_trees.cut[fitted_trees.feature == 0]
    ) == [149.5, 150.5]


def test_rows_with_identical_features_share_a_class_weighted_leaf():
    fitted_trees = grow_trees(np.ones((3, 2)), np.arange(3), 1, copies=10**12)
    np.testing.assert_allclose(
        fitted_trees.shares, [WEIGHTS / WEIGHTS.sum()], rtol=1e-4
    )


def test_row_order_does_not_change_the_trees(noise):
    x, y = noise
    assert trees.to_arrow(grow_trees(x, y, 3)) == trees.to_arrow(
        grow_trees(x[::-1], y[::-1], 3)
    )


def test_station_tree_is_limited_only_by_shared_max_depth():
    x = np.arange(200.0)[:, None]
    (tree,) = trees.to_arrow(
        grow_trees(x, np.arange(200) % 2, 1, copies=10**12)
    ).to_pylist()
    assert depth(tree) == FOREST_DEPTH


@pytest.mark.parametrize(
    ("n_values", "one_in", "n_cuts"), [(100, 2, 99), (5000, 6, 255)]
)
def test_single_task_and_distributed_trainers_use_same_bins(
    spark, configure, n_values, one_in, n_cuts
):
    amount = F.pmod(F.xxhash64("id"), F.lit(n_values)) / 8
    is_flood = F.pmod(F.xxhash64("id", F.lit("flood")), F.lit(one_in)) == 0
    days_df = spark.range(12_000).select(
        F.lit("hot").alias("posto"),
        F.col("id").alias("row_id"),
        is_flood.cast("int").alias("flag_evento"),
        *(amount.alias(name) for name in EVENT_FEATURES),
    )

    def fit_split_thresholds(rows_per_task):
        configure(MODEL_ROWS_SETTING, rows_per_task)
        nodes_df = fit_station_forests(days_df, n_trees=8).select(
            F.inline(F.flatten("trees"))
        )
        return set(collect_sorted(nodes_df.select("cut").dropna().distinct()))

    single_task = fit_split_thresholds(100_000)
    distributed = fit_split_thresholds(50)
    assert len(single_task) == n_cuts
    # Spark ML merges sibling leaves that predict the same class, so its trees omit some bin edges.
    assert distributed <= single_task and len(distributed) > 32
