"""Train one flood model per station or district.

A station typically has a few hundred rainy days, far too few to justify its own Spark job. A single
shuffle sends each station to a task that fits its model in memory. Stations over the per-task row
limit are detected up front and use the distributed trainer, with the same rules and on all rows.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.models.logistic import fit_logistic
from freshet.models.packages import load_current_forest_package, build_forest_package_df
from freshet.models.recipes import (
    FLOOD_LABEL,
    FLOOD_CLASSES,
    fit_flood_forest,
    build_flood_training_set,
    materialize_flood_features,
)
from freshet.models.scoring import class_probability, with_forest_predictions
from freshet.models.station_trees import fit_trees, get_spark_ml_params
from freshet.models.trees import flatten_forest, sum_leaf_probabilities, to_arrow
from freshet.operators.sampling import with_holdout_and_copies_per_group
from freshet.operators.series import find_hot_keys
from freshet.runtime.session import (
    model_rows_per_task,
    run_concurrently,
    shuffle_partitions,
    create_small_df,
)
from freshet.runtime.workspace import materialize
from freshet.settings import EVENT_FEATURES, FOREST_TREES, MAX_ITERATIONS, SEED
from freshet.sources.tables import TREES_TYPE

_LOGISTIC_SCHEMA = (
    "coefficients array<double>, intercept double, n_rows bigint, objective double"
)
_FOREST_SCHEMA = f"""
    posto string, trees {TREES_TYPE},
    tested array<struct<row_id:bigint, {FLOOD_LABEL}:int, probability:double>>"""


def fit_logistic_per_group(
    features_df: DataFrame, key: str, weight: Column | float = 1.0
) -> DataFrame:
    """Fit a logistic model per ``key`` that has both classes; include ``n_rows`` and ``objective``."""
    schema = (
        f"{key} {features_df.schema[key].dataType.simpleString()}, {_LOGISTIC_SCHEMA}"
    )

    def fit_in_task(group_key: tuple, table: pa.Table) -> pa.Table:
        fitted = _fit_logistic_in_task(table)
        return pa.table({key: [group_key[0]], **fitted} if fitted else {})

    def fit_small_groups(df: DataFrame) -> DataFrame:
        return df.groupBy(key).applyInArrow(fit_in_task, schema)

    def fit_large_group(df: DataFrame, group_key: object) -> DataFrame | None:
        model = fit_logistic(df, EVENT_FEATURES, FLOOD_LABEL, F.col("weight"))
        if model is None:
            return None
        fit_stats = model.objective(df, FLOOD_LABEL, F.col("weight"))
        fitted = (group_key, model.coefficients, model.intercept, *fit_stats)
        return create_small_df(df.sparkSession, [fitted], schema)

    df = materialize_flood_features(
        features_df.withColumn("weight", F.lit(weight)), key, "weight"
    )
    return _fit_per_group(df, key, fit_small_groups, fit_large_group)


def fit_station_forests(
    features_df: DataFrame, n_trees: int = FOREST_TREES, seed: int = SEED
) -> DataFrame:
    """Split, oversample, fit and test a forest per station with both classes in its training set.

    Each station's output rows contain its ``trees`` and its scored test rows in ``tested``.
    """

    def fit_in_task(group_key: tuple, table: pa.Table) -> pa.Table:
        x = _to_matrix(table, EVENT_FEATURES)
        y = table[FLOOD_LABEL].to_numpy()
        copies = table["copies"].to_numpy()
        is_test = table["is_test"].to_numpy()
        is_train = ~is_test & (copies > 0)
        if len(np.unique(y[is_train])) < 2:
            return pa.table({})
        rng = np.random.default_rng(seed)
        trees = fit_trees(
            x[is_train], y[is_train], copies[is_train], np.ones(2), n_trees, rng
        )
        test_table = table.select(["row_id", FLOOD_LABEL]).filter(is_test)
        probability_sums = sum_leaf_probabilities(flatten_forest(trees), x[is_test])
        test_table = test_table.append_column(
            "probability", [probability_sums[:, 1] / n_trees]
        )
        return pa.table(
            {
                "posto": [group_key[0]],
                "trees": _to_single_list_array(to_arrow(trees)),
                "tested": _to_single_list_array(
                    test_table.to_struct_array().combine_chunks()
                ),
            }
        )

    def fit_small_groups(df: DataFrame) -> DataFrame:
        prepared_df = with_holdout_and_copies_per_group(
            df, "posto", FLOOD_LABEL, ["row_id"], seed
        )
        return prepared_df.groupBy("posto").applyInArrow(fit_in_task, _FOREST_SCHEMA)

    def fit_large_group(df: DataFrame, station_id: str) -> DataFrame | None:
        prepared_df, counts = build_flood_training_set(df, ["row_id"], seed)
        if not all(counts["oversampled"].values()):
            return None
        params = get_spark_ml_params(len(EVENT_FEATURES))
        trees_df = materialize(
            fit_flood_forest(prepared_df, n_trees, seed, params), "station-forest"
        )
        package_df = build_forest_package_df(trees_df, EVENT_FEATURES, FLOOD_CLASSES)
        package = load_current_forest_package(package_df, EVENT_FEATURES)
        prediction = F.struct(
            "row_id", FLOOD_LABEL, class_probability(package, 1).alias("probability")
        )
        test_df = with_forest_predictions(prepared_df.filter("is_test"), package)
        test_df = test_df.select(F.array(prediction).alias("tested"))
        return trees_df.unionByName(test_df, allowMissingColumns=True).withColumn(
            "posto", F.lit(station_id)
        )

    return _fit_per_group(
        materialize_flood_features(features_df, "posto", "row_id"),
        "posto",
        fit_small_groups,
        fit_large_group,
    )


def _fit_per_group(
    df: DataFrame,
    key: str,
    fit_small_groups: Callable[[DataFrame], DataFrame],
    fit_large_group: Callable[[DataFrame, object], DataFrame | None],
) -> DataFrame:
    spark, key_col = df.sparkSession, F.col(key)
    hot_keys = [
        row[0] for row in find_hot_keys(df, [key], model_rows_per_task(spark)).collect()
    ]
    # Fitting is CPU-intensive, so use a fixed partition count rather than one based on data size.
    models = [
        fit_small_groups(
            df.filter(~key_col.isin(hot_keys)).repartition(
                shuffle_partitions(spark), key
            )
        )
    ]
    if hot_keys:
        # Sort before materializing so each large group can be read without scanning the others.
        sorted_df = df.filter(key_col.isin(hot_keys)).orderBy(key, *EVENT_FEATURES)
        large_groups_df = materialize(sorted_df, "large-groups")
        fit_jobs = (
            partial(
                fit_large_group, large_groups_df.filter(key_col == hot_key), hot_key
            )
            for hot_key in hot_keys
        )
        models += run_concurrently(spark, *fit_jobs)
    return reduce(DataFrame.unionByName, filter(None, models))


def _to_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in columns]).astype(float)


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _fit_logistic_in_task(table: pa.Table) -> dict[str, list]:
    """Minimize one group's L2-regularized log loss using Newton's method with step halving."""
    y = table[FLOOD_LABEL].to_numpy()
    sample_weights = table["weight"].to_numpy()
    if y.min() == y.max():
        return {}
    x = np.column_stack([_to_matrix(table, EVENT_FEATURES), np.ones(len(y))])
    penalty_mask = np.append(np.ones(len(EVENT_FEATURES)), 0.0)

    def objective(weights: np.ndarray) -> float:
        return (
            sample_weights @ np.logaddexp(0, (1 - 2 * y) * (x @ weights))
            + penalty_mask @ weights**2 / 2
        )

    weights = np.zeros(x.shape[1])
    for _ in range(MAX_ITERATIONS):
        p = np.exp(-np.logaddexp(0, -(x @ weights)))
        weighted_std = np.sqrt(np.maximum(sample_weights * p * (1 - p), 1e-30))
        # Solve as scaled least squares so the step is defined even for a huge, erroneous reading.
        design_matrix = np.vstack([x * weighted_std[:, None], np.diag(penalty_mask)])
        residuals = np.append(
            sample_weights * (p - y) / weighted_std, penalty_mask * weights
        )
        scale = abs(design_matrix).max(axis=0)
        step = np.linalg.lstsq(design_matrix / scale, residuals)[0] / scale
        prev_loss = objective(weights)
        while objective(weights - step) > prev_loss:
            step /= 2
        weights -= step
        if prev_loss - objective(weights) <= 1e-14 * prev_loss:
            break
    return {
        "coefficients": [weights[:-1]],
        "intercept": [weights[-1]],
        "n_rows": [len(y)],
        "objective": [objective(weights)],
    }
