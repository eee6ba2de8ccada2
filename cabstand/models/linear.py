"""Least-squares models, solved from sufficient statistics computed in one Spark aggregation."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.times import year_month
from cabstand.operators.columns import create_small_df
from cabstand.operators.correlation import centred_sql, column_means
from cabstand.operators.lookup import Lookup
from cabstand.schema import LABEL, PICKUP_TIME, PREDICTION
from cabstand.scratch import collect_bounded
from cabstand.sources.filesystem import SharedPath

MAX_MONTHS = 120_000
MIN_BACKTEST_ROWS = 100

# Relative tolerance below which a variance or eigenvalue is treated as rounding error.
_EPSILON = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """A linear model: ``intercept`` plus the weighted sum of features centred on ``centres``.

    Missing features are imputed with their centre. If features are constant or collinear,
    ``unique`` is False and the model is the minimum-norm solution on the scaled features.
    """

    centres: Mapping[str, float]
    weights: Mapping[str, float]
    intercept: float
    unique: bool

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``pred_trip_duration``, unclipped."""
        weights = {name: f"{weight!r}D" for name, weight in self.weights.items()}
        formula = _prediction_sql(f"{self.intercept!r}D", weights, self.centres)
        return df.withColumn(PREDICTION, F.expr(formula))

    def save(self, model_dir: SharedPath) -> None:
        """Save the model to a new directory."""
        (model_dir / "weights.json").create_json(asdict(self))

    @classmethod
    def load(cls, model_dir: SharedPath) -> "LinearModel":
        """Load a model written by :meth:`save`."""
        return cls(**(model_dir / "weights.json").read_json())


def fit_least_squares(
    train_df: DataFrame, features: Sequence[str], label: str = LABEL
) -> LinearModel:
    """Fit ordinary least squares with an intercept, imputing missing features with the training mean.

    MLlib's solver falls back to an iterative estimate on collinear features; this one stays exact.
    """
    centres = column_means(train_df, [*features, label])
    [gram_matrix] = compute_gram_matrix(train_df, centres).first()
    return solve_least_squares(gram_matrix, centres)


def fit_lines_by_group(
    df: DataFrame, group_cols: Sequence[str], feature: str, label: str = LABEL
) -> DataFrame:
    """Fit a simple linear regression per group, returning ``n``, ``intercept``, ``slope`` and ``rmse``.

    All but ``n`` are null for groups with fewer than three distinct feature values.
    """
    points_df = df.selectExpr(
        *group_cols, f"double({feature}) AS x", f"double({label}) AS y"
    )
    points_df = points_df.dropna(subset=["x", "y"])
    regression_exprs = ("regr_intercept(y, x) AS a", "regr_slope(y, x) AS b")
    range_exprs = ("min(x) AS low", "max(x) AS high")
    group_fits = Lookup.compute(
        points_df.groupBy(*group_cols).agg(*map(F.expr, regression_exprs + range_exprs))
    )
    # A value strictly between min and max implies three distinct values, avoiding a distinct count.
    has_enough_values = F.expr("bool_or(x > low AND x < high)")
    return (
        group_fits.join_to(points_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n"),
            F.when(has_enough_values, F.any_value("a")).alias("intercept"),
            F.when(has_enough_values, F.any_value("b")).alias("slope"),
            F.when(has_enough_values, F.expr("sqrt(avg(pow(a + b * x - y, 2)))")).alias(
                "rmse"
            ),
        )
    )


def backtest_by_month(
    df: DataFrame,
    features: Sequence[str],
    label: str = LABEL,
    min_rows: int = MIN_BACKTEST_ROWS,
) -> DataFrame:
    """Run an expanding-window backtest, evaluating each month with a fit on all earlier months.

    Months with fewer than ``min_rows`` training rows are skipped. The model's error metrics are null
    if the fit is not unique. Each month's Gram matrix is computed once and reused for later months.
    """
    month_col = year_month(F.col(PICKUP_TIME)).alias("validation_month")
    trips_df = df.filter(F.isnotnull(PICKUP_TIME)).select(month_col, *features, label)
    centres = column_means(trips_df, [*features, label])
    monthly_gram_df = compute_gram_matrix(trips_df, centres, ["validation_month"])
    monthly_grams = collect_bounded(monthly_gram_df, MAX_MONTHS, "months").sort_by(
        "validation_month"
    )

    fits = []
    cumulative_gram = np.zeros((len(centres) + 1,) * 2)
    for month, gram_matrix in zip(*monthly_grams.to_pydict().values()):
        train_rows = int(cumulative_gram[0, 0])
        if train_rows >= max(min_rows, 1):
            model = solve_least_squares(cumulative_gram, centres)
            coefficients = (
                [model.intercept, *model.weights.values()] if model.unique else None
            )
            fits.append(
                (
                    month,
                    train_rows,
                    centres[label] + cumulative_gram[0, -1] / train_rows,
                    coefficients,
                )
            )
        cumulative_gram += gram_matrix

    schema = "validation_month string, train_rows long, mean double, line array<double>"
    weights = {name: f"line[{index}]" for index, name in enumerate(features, start=1)}
    return (
        Lookup.compute(create_small_df(df.sparkSession, fits, schema))
        .join_to(trips_df, ["validation_month"])
        .withColumn(
            "error", F.expr(f"{_prediction_sql('line[0]', weights, centres)} - {label}")
        )
        .groupBy("validation_month", "train_rows")
        .agg(
            F.expr("count(*) AS validation_rows"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
            F.expr("avg(abs(error)) AS mae"),
            F.expr(f"sqrt(avg(pow(mean - {label}, 2))) AS baseline_rmse"),
        )
    )


def _centred_or_zero_sql(name: str, centre: float) -> str:
    return f"coalesce({centred_sql(name, centre)}, 0)"


def _prediction_sql(
    intercept: str, weights: Mapping[str, str], centres: Mapping[str, float]
) -> str:
    terms = (
        f"({weight}) * {_centred_or_zero_sql(name, centres[name])}"
        for name, weight in weights.items()
    )
    return " + ".join([intercept, *terms])


def compute_gram_matrix(
    df: DataFrame, means: Mapping[str, float], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's Gram matrix ``sums`` of a constant 1 and the columns centred on ``means``."""
    centred_cols = {
        f"c{index}": F.expr(_centred_or_zero_sql(*item))
        for index, item in enumerate(means.items())
    }

    def entry_sql(left: str, right: str) -> str:
        # Spark's codegen handles at most 100 aggregates, so avoid redundant ones: symmetric
        # entries share an expression, and centred columns sum to zero over the whole table.
        left, right = sorted((left, right))
        return (
            "0D"
            if left == "1D" != right and not group_cols
            else f"sum({left} * {right})"
        )

    terms = ["1D", *centred_cols]
    row_exprs = (
        f"array({', '.join(entry_sql(left, right) for right in terms)})"
        for left in terms
    )
    return (
        df.withColumns(centred_cols)
        .groupBy(*group_cols)
        .agg(F.expr(f"array({', '.join(row_exprs)}) AS sums"))
    )


def solve_least_squares(
    gram_matrix: ArrayLike, centres: Mapping[str, float]
) -> LinearModel:
    """Regress the last column in ``centres`` on the others, using :func:`compute_gram_matrix` output."""
    if not gram_matrix[0][0]:
        raise ValueError("least squares needs at least one train row")
    *features, label = centres
    moments = np.array(gram_matrix) / gram_matrix[0][0]
    means = moments[0, 1:]
    second_moments = moments[1:, 1:]
    covariance = second_moments - np.outer(means, means)
    variance = covariance.diagonal()[:-1]
    # Rounding errors in the mean and squares give a constant feature a tiny nonzero variance.
    magnitude = second_moments.diagonal()[:-1] + [
        centres[name] ** 2 * 1e-6 for name in features
    ]
    scale = np.where(variance > _EPSILON * magnitude, variance, np.inf) ** -0.5

    correlation = covariance[:-1, :-1] * np.outer(scale, scale)
    solution, _, rank, _ = np.linalg.lstsq(
        correlation, covariance[:-1, -1] * scale, _EPSILON
    )
    weights = solution * scale
    intercept = float(centres[label] + means[-1] - weights @ means[:-1])
    weights_by_feature = dict(zip(features, weights.tolist()))
    return LinearModel(
        centres, weights_by_feature, intercept, unique=bool(rank == len(features))
    )
