"""An interpretable ridge regression of customer value, solved in closed form from the training table's moments.

Moments are additive, so one pass over the table covers every fold and every penalty.
"""

import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tallyworth.functions.numbers import sum_columns
from tallyworth.models.holdout import error_metrics
from tallyworth.operators.moments import (
    Moments,
    compute_grouped_moments,
    compute_moments,
)
from tallyworth.operators.ranking import with_row_index
from tallyworth.sources.schemas import LABEL, MODEL_INPUTS
from tallyworth.sources.scratch import literal_frame

PENALTIES = (0.001, 0.01, 0.1, 1.0)

_COLUMNS = (*MODEL_INPUTS, LABEL)


def _solve_ridge_weights(moments: Moments, penalty: float) -> np.ndarray:
    """Solve for the ridge weights of the standardised features. The label must be the last column."""
    if penalty <= 0:
        raise ValueError(
            "the penalty must be above 0, as several inputs repeat each other"
        )
    scale = moments.inverse_spread[:-1]
    correlations = moments.covariance[:-1, :-1] * np.outer(scale, scale)
    return np.linalg.solve(
        correlations + penalty * np.eye(len(scale)), moments.covariance[:-1, -1] * scale
    )


def _solve_unscaled_coefficients(
    moments: Moments, penalty: float
) -> tuple[float, list[float]]:
    """Return the ridge intercept and coefficients on the original feature scale."""
    coefficients = _solve_ridge_weights(moments, penalty) * moments.inverse_spread[:-1]
    return (
        float(moments.mean[-1] - coefficients @ moments.mean[:-1]),
        coefficients.tolist(),
    )


def fit_linear_weights(features: DataFrame, penalty: float = 0.1) -> DataFrame:
    """Return the 'intercept' and each feature's weight, as the change in value per standard deviation."""
    moments = compute_moments(features, _COLUMNS)
    weights = (
        [moments.mean[-1], *_solve_ridge_weights(moments, penalty)] if moments else []
    )
    terms = zip(("intercept", *MODEL_INPUTS), weights)
    return literal_frame(features.sparkSession, terms, "term string, weight double")


def cross_validate(
    features: DataFrame, penalties: Sequence[float] = PENALTIES, num_folds: int = 5
) -> DataFrame:
    """Return validation errors per fold and penalty. Customers are assigned to folds round-robin in id order."""
    indexed_df = with_row_index(
        features.select("customer_id", *_COLUMNS), "customer_id"
    )
    folds_df = indexed_df.select(
        (col("before") % num_folds).cast("int").alias("fold"), *_COLUMNS
    )
    fold_moments = compute_grouped_moments(folds_df, _COLUMNS, col("fold"))

    def sum_training_moments(fold: int) -> Moments:
        return reduce(
            operator.add,
            (
                moments
                for other_fold, moments in fold_moments.items()
                if other_fold != fold
            ),
        )

    validation_folds = range(num_folds) if len(fold_moments) == num_folds else ()
    coefficients_df = literal_frame(
        features.sparkSession,
        [
            (
                fold,
                penalty,
                *_solve_unscaled_coefficients(sum_training_moments(fold), penalty),
            )
            for fold in validation_folds
            for penalty in penalties
        ],
        "fold int, penalty double, intercept double, slopes array<double>",
    )
    prediction = col("intercept") + sum_columns(
        col("slopes")[i] * col(name) for i, name in enumerate(MODEL_INPUTS)
    )
    return (
        folds_df.join(broadcast(coefficients_df), "fold")
        .withColumn("prediction", prediction)
        .groupBy("fold", "penalty")
        .agg(*error_metrics(LABEL))
        .drop("r_squared")
    )
