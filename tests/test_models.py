from dataclasses import replace

import numpy as np
import pytest
from cabstand.models.linear import (
    backtest_by_month,
    fit_least_squares,
    fit_lines_by_group,
)
from cabstand.models.selection import select_features_forward
from cabstand.operators.splits import TRAIN, VALIDATION, in_subset, split_at_random
from tests.builders import (
    NAN,
    columns,
    make_df,
    make_trip,
    collect_sorted_tuples,
    values,
)

FEATURES = ["x", "kind", "noise"]
NOISE_LEVEL = 10


@pytest.fixture(scope="module")
def split(spark):
    """Split noisy samples of a known function, with missing values and one heavily duplicated row."""
    rng, num_rows = np.random.default_rng(0), 7000
    x = rng.uniform(0, 3, num_rows)
    kind = rng.integers(6, size=num_rows)
    is_missing = rng.random(num_rows) < 0.05
    signal = 300 + np.where(is_missing, 0, 100 * x**2) + 150 * (kind % 2)
    data = {
        "x": np.where(is_missing, NAN, x),
        "kind": kind,
        "noise": rng.normal(size=num_rows),
        "trip_duration": signal + rng.normal(0, NOISE_LEVEL, num_rows),
    }
    row_indices = np.append(np.arange(num_rows), np.zeros(num_rows // 2, dtype=int))
    return split_at_random(
        columns(spark, **{name: column[row_indices] for name, column in data.items()})
    )


def test_least_squares_matches_numpy_with_collinear_and_missing_features(spark):
    rng = np.random.default_rng(0)
    latitude = 43.2 + rng.normal(0, 0.01, 300)
    size = rng.choice([NAN, 1, 2, 6], 300)
    label = 5e4 * (latitude - 43) + 20 * np.nan_to_num(size) + rng.normal(0, 30, 300)
    degenerate_features = {
        "twice": 2 * latitude,
        "flat": np.full(300, 0.1),
        "empty": np.full(300, NAN),
    }
    df = columns(
        spark, latitude=latitude, size=size, **degenerate_features, trip_duration=label
    )

    model = fit_least_squares(df, ["latitude", "size", *degenerate_features])
    design_matrix = np.column_stack(
        [np.ones(300), latitude, np.nan_to_num(size, nan=np.nanmean(size))]
    )
    expected = np.sort(design_matrix @ np.linalg.lstsq(design_matrix, label)[0])
    assert values(model.predict(df), "pred_trip_duration") == pytest.approx(
        expected, abs=1e-6
    )
    assert not model.unique and model.weights["flat"] == 0


def test_forward_selection_matches_numpy_refit_at_each_step(spark):
    rng = np.random.default_rng(3)
    a, b, noise = rng.normal(size=(3, 60))
    features = {
        "b": np.where(b > 1, NAN, b),
        "twice": 2 * a,
        "a": a,
        "flat": [4] * 60,
        "noise": noise,
    }
    label = 9 * a + 3 * b + rng.random(60)
    split_df = split_at_random(columns(spark, **features, trip_duration=label))
    steps = sorted(select_features_forward(split_df, list(features)).collect())
    assert [step.feature for step in steps] == ["a", "b", "noise", "flat", "twice"]

    pdf = split_df.toPandas().assign(one=1)
    is_train = pdf.subset == TRAIN
    pdf = pdf.fillna(pdf[is_train].mean(numeric_only=True))
    for step in steps:
        design_matrix = pdf[
            ["one", *(included_step.feature for included_step in steps[: step.step_no])]
        ]
        weights = np.linalg.lstsq(design_matrix[is_train], pdf.trip_duration[is_train])[
            0
        ]
        squared_errors = (design_matrix @ weights - pdf.trip_duration) ** 2
        assert step[2:4] == pytest.approx(
            np.sqrt([squared_errors[is_train].mean(), squared_errors[~is_train].mean()])
        )
    best_step = min(steps, key=lambda step: step.validation_rmse)
    assert [step.selected for step in steps] == [
        step.step_no <= best_step.step_no for step in steps
    ]
    assert select_features_forward(
        split_df.where(in_subset(VALIDATION)), list(features)
    ).isEmpty()


def test_grouped_regression_requires_three_distinct_distances(spark):
    keys = [None, None, None, 1, 1, 1, 2]
    distances = [1, 2, 3, 1, 2, 2, 5]
    df = columns(spark, key=keys, x=distances, trip_duration=[3, 5, 7, 3, 5, 7, 1])
    assert collect_sorted_tuples(fit_lines_by_group(df, ["key"], "x")) == [
        pytest.approx((None, 3, 1, 2, 0)),
        (1, 3, None, None, None),
        (2, 1, None, None, None),
    ]


def test_backtest_trains_on_prior_months_and_requires_unique_solution(spark):
    passenger_counts_by_month = {
        "2023-12-01": [2, 2, 2],
        "2024-01-01": [1, 3],
        "2024-03-01": [5],
    }
    rows = [
        make_trip(count, month_start, passenger_count=count, trip_duration=100 * count)
        for month_start, passenger_counts in passenger_counts_by_month.items()
        for count in passenger_counts
    ]
    assert collect_sorted_tuples(
        backtest_by_month(make_df(spark, rows), ["passenger_count"], min_rows=3)
    ) == [
        pytest.approx(("2024-01", 3, 2, None, None, 100)),
        pytest.approx(("2024-03", 5, 1, 0, 0, 300), abs=1e-9),
    ]
