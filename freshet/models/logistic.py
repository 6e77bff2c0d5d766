"""Logistic regression: fit with Spark ML, refine with Newton's method, score as column expressions.

Every fit minimises the weighted sum of log losses plus an L2 penalty of half the sum of squared
coefficients. Features are not scaled and intercepts are not penalised.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.functions.numbers import linear_predictor, log_loss, argmax_class, sigmoid
from freshet.models.newton import finish_fit
from freshet.operators.sampling import class_index
from freshet.runtime.workspace import cached, materialize
from freshet.settings import MAX_ITERATIONS

# If Spark ML converges at all, it gets close to the minimum within this many iterations.
_SPARK_ML_ITERATIONS = 60

# Each iteration is a Spark job. With smaller tasks, startup overhead would exceed compute time.
_MIN_ROWS_PER_TASK = 150_000


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with one coefficient per named feature and an intercept."""

    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float

    def log_odds(self) -> Column:
        """Return the linear predictor computed from the feature columns."""
        return linear_predictor(self.features, self.coefficients, self.intercept)

    def probability(self) -> Column:
        """Return the predicted probability of class 1."""
        return sigmoid(self.log_odds())

    def penalty(self) -> float:
        """Return the L2 penalty term of the objective."""
        return sum(coefficient**2 for coefficient in self.coefficients) / 2

    def objective(
        self, df: DataFrame, label_col: str, weight: Column | float = 1.0
    ) -> tuple[int, float]:
        """Return the row count and the objective value (weighted log loss plus L2 penalty)."""
        loss = weight * log_loss(self.log_odds(), F.col(label_col))
        n_rows, total_loss = df.agg(F.count("*"), F.sum(loss)).first()
        return n_rows, total_loss + self.penalty()

    def terms(self) -> list[tuple[str, float]]:
        """Return ``(name, coefficient)`` pairs, with the intercept last."""
        return [
            *zip(self.features, self.coefficients, strict=True),
            ("intercept", self.intercept),
        ]


@dataclass(frozen=True)
class MultinomialModel:
    """A multinomial logistic model with one linear predictor per class seen in training."""

    by_class: Mapping[int, LogisticModel]

    def with_log_probabilities(self, df: DataFrame) -> DataFrame:
        """Add ``log_p``, an array of log-probabilities in ``by_class`` order."""
        scores = [F.col("log_p")[i] for i in range(len(self.by_class))]
        max_score = F.greatest(*scores)
        log_sum_exp = max_score + F.log(
            sum(F.exp(score - max_score) for score in scores)
        )
        return df.withColumn(
            "log_p", F.array(*(model.log_odds() for model in self.by_class.values()))
        ).withColumn("log_p", F.array(*(score - log_sum_exp for score in scores)))

    def objective(
        self, df: DataFrame, label_col: str, weight: Column
    ) -> tuple[int, float]:
        """Return the row count and the objective value (weighted log loss plus L2 penalty)."""
        true_class_log_p = F.col("log_p")[class_index(label_col, self.by_class)]
        scored_df = self.with_log_probabilities(df)
        n_rows, total_loss = scored_df.agg(
            F.count("*"), F.sum(-weight * true_class_log_p)
        ).first()
        return n_rows, total_loss + sum(
            model.penalty() for model in self.by_class.values()
        )

    def prediction(self) -> Column:
        """Return the most probable class."""
        return argmax_class(
            {label: model.log_odds() for label, model in self.by_class.items()}
        )


def fit_logistic(
    df: DataFrame, features: Sequence[str], label_col: str, weight: Column | float = 1.0
) -> LogisticModel | None:
    """Fit a binary model on a 0/1 label, or return None if either class is missing.

    A weight of n is equivalent to n copies of the row.
    """
    models = _fit(df, features, label_col, weight, "binomial")
    return models[0] if models else None


def fit_multinomial(
    df: DataFrame, features: Sequence[str], label_col: str, weight: Column | float = 1.0
) -> MultinomialModel | None:
    """Fit a multinomial model on the observed classes, or return None if there are fewer than two.

    Dry weather produces many duplicate rows. These are first aggregated into weighted rows, since
    fitting makes many passes over the data.
    """
    aggregated_df = df.groupBy(*features, label_col).agg(
        F.sum(F.lit(weight)).alias("weight")
    )
    models = _fit(
        materialize(aggregated_df, "fit-rows"),
        features,
        label_col,
        F.col("weight"),
        "multinomial",
    )
    return MultinomialModel(models) if models else None


def _fit(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    weight: Column | float,
    family: str,
) -> dict[int, LogisticModel]:
    weighted_df = df.withColumn("weight", F.lit(weight).cast("double")).filter(
        F.col("weight") > 0
    )
    class_stats = sorted(
        weighted_df.groupBy(label_col).agg(F.sum("weight"), F.count("*")).collect()
    )
    if len(class_stats) < 2:
        return {}
    labels, weights, row_counts = zip(*class_stats)
    n_partitions = math.ceil(sum(row_counts) / _MIN_ROWS_PER_TASK)
    examples = weighted_df.select(
        *features, "weight", class_index(label_col, labels).alias("label")
    )
    with cached(examples.coalesce(n_partitions)) as training_df:
        model = LogisticRegression(
            family=family,
            weightCol="weight",
            # Spark ML divides the loss by the total weight, so scale the penalty to match.
            regParam=1 / sum(weights),
            standardization=False,
            maxIter=_SPARK_ML_ITERATIONS,
        ).fit(
            VectorAssembler(inputCols=list(features), outputCol="features").transform(
                training_df
            )
        )
        initial_params = np.column_stack(
            [model.coefficientMatrix.toArray(), model.interceptVector]
        )
        params = finish_fit(
            training_df, features, initial_params, MAX_ITERATIONS - _SPARK_ML_ITERATIONS
        )
    return {
        class_id: LogisticModel(tuple(features), tuple(coefficients), intercept)
        for class_id, (*coefficients, intercept) in zip(labels, params.tolist())
    }
