"""Forward feature selection for linear models, using Gram matrices computed once in Spark."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from cabstand.models.linear import compute_gram_matrix, solve_least_squares
from cabstand.operators.columns import create_small_df
from cabstand.operators.correlation import column_means
from cabstand.operators.splits import SUBSET, TRAIN, VALIDATION, in_subset
from cabstand.schema import LABEL

# Tolerance for treating two MSEs as tied, as a fraction of the label's variance.
_EPSILON = 1e-12

_STEP_SCHEMA = "step_no int, feature string, train_rmse double, validation_rmse double, selected boolean"


def select_features_forward(
    split_df: DataFrame, features: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Greedily add the feature that most reduces training error, returning one row per step.

    Ties are broken by name. Missing values are imputed with the training mean, and features that
    are constant or collinear with earlier ones get no weight. Steps up to the first one with the
    lowest validation error are marked ``selected``. The result is empty without training rows.
    """
    means = column_means(split_df.filter(in_subset(TRAIN)), [*features, label])
    grams = {
        name: np.array(gram)
        for name, gram in compute_gram_matrix(split_df, means, [SUBSET]).collect()
    }
    if TRAIN not in grams:
        return create_small_df(split_df.sparkSession, [], _STEP_SCHEMA)

    def compute_mse(subset: str, residual: np.ndarray) -> float:
        return max(residual @ grams[subset] @ residual / grams[subset][0, 0], 0)

    active, remaining, steps = [], sorted(features), []
    residual = _fit_residual(grams[TRAIN], means, active)
    tolerance = _EPSILON * compute_mse(TRAIN, residual)
    while remaining:
        fits = {
            name: _fit_residual(grams[TRAIN], means, [*active, name])
            for name in remaining
        }
        errors = {
            name: compute_mse(TRAIN, residual if fit is None else fit)
            for name, fit in fits.items()
        }
        best_feature = next(
            name
            for name in remaining
            if errors[name] <= min(errors.values()) + tolerance
        )
        remaining.remove(best_feature)
        if fits[best_feature] is not None:
            active, residual = [*active, best_feature], fits[best_feature]
        steps.append(
            (
                best_feature,
                *(math.sqrt(compute_mse(s, residual)) for s in (TRAIN, VALIDATION)),
            )
        )

    best_step = min(range(len(steps)), key=lambda step: steps[step][-1], default=0)
    rows = ((index + 1, *step, index <= best_step) for index, step in enumerate(steps))
    return create_small_df(split_df.sparkSession, rows, _STEP_SCHEMA)


def _fit_residual(
    gram: np.ndarray, means: dict[str, float], features: list[str]
) -> np.ndarray | None:
    """Fit least squares and return the residual as coefficients over the Gram matrix columns.

    Return None if the solution is not unique.
    """
    *_, label = names = list(means)
    indices = [0, *(names.index(name) + 1 for name in (*features, label))]
    fit_means = {name: means[name] for name in (*features, label)}
    model = solve_least_squares(gram[np.ix_(indices, indices)], fit_means)
    residual = np.zeros(len(gram))
    residual[indices] = [model.intercept - means[label], *model.weights.values(), -1]
    return residual if model.unique else None
