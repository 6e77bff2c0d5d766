"""Scoring many rows with small trees: the fast path matches row-wise tree traversal."""

import numpy as np
import pyarrow as pa

from freshet.models import scoring, station_trees, trees
from freshet.models.packages import load_current_forest_package, build_forest_package_df


def small_trees() -> trees.Trees:
    rng = np.random.default_rng(2)
    x = rng.uniform(0, 100, size=(30, 2))
    y = rng.integers(3, size=30)
    return station_trees.fit_trees(x, y, np.ones(30, int), np.ones(3), 5, rng)


def test_large_input_is_partitioned_by_node_and_matches_traversal(monkeypatch):
    forest = trees.flatten_forest(small_trees())
    values = np.append(np.arange(100.0), [*forest.cut[forest.inner], np.inf, np.nan])
    x = np.random.default_rng(4).choice(values, size=(30_000, 2))
    expected = np.vstack(
        [trees.sum_leaf_probabilities(forest, batch) for batch in np.split(x, 100)]
    )
    monkeypatch.delattr(trees, "_walked_shares")
    np.testing.assert_allclose(trees.sum_leaf_probabilities(forest, x), expected)


def test_empty_input_returns_empty_probabilities():
    assert trees.sum_leaf_probabilities(
        trees.flatten_forest(small_trees()), np.empty((0, 2))
    ).shape == (0, 3)


def test_batches_are_coalesced_up_to_size_threshold():
    batches = (pa.nulls(90_000) for _ in range(7))
    assert [len(group) for group in scoring._coalesce_batches(batches)] == [3, 3, 1]


def test_predictions_stay_aligned_with_rows_in_coalesced_batches(spark):
    fitted_trees = small_trees()
    trees_table = pa.table(
        {"trees": pa.ListArray.from_arrays([0, 5], trees.to_arrow(fitted_trees))}
    )
    package_df = build_forest_package_df(
        spark.createDataFrame(trees_table), "ab", [0, 1, 2]
    )
    df = spark.range(0, 230_000, 1, 1).selectExpr("id % 101 AS a", "id % 97 AS b")
    predictions = scoring.with_forest_predictions(
        df, load_current_forest_package(package_df, "ab")
    ).toArrow()
    x = np.column_stack([predictions["a"], predictions["b"]]).astype(float)
    probabilities = (
        predictions["shares"].combine_chunks().flatten().to_numpy().reshape(-1, 3)
    )
    np.testing.assert_allclose(
        probabilities, trees._walked_shares(trees.flatten_forest(fitted_trees), x) / 5
    )
