"""Tests for the random forest, which fits greedy trees to bootstrap samples in shared passes."""

import numpy as np
import pytest
from pyspark import RDD

from cabstand.models import forest
from cabstand.models.forest import ForestSettings, fit_forest
from cabstand.models.routing import get_leaf_ids
from cabstand.schema import PREDICTION
from tests.builders import NAN, columns, values


@pytest.fixture(scope="module")
def train(spark):
    rng = np.random.default_rng(0)
    a = rng.choice([NAN, *range(12)], 900)
    b = rng.integers(9, size=900)
    label = (np.nan_to_num(a, nan=20) * b + rng.normal(0, 5, 900)).astype(int)
    return columns(spark, row_no=range(900), a=a, b=b, trip_duration=label)


@pytest.mark.parametrize("rows", [1, 50])
def test_constant_label_is_predicted_with_zero_feature_importance(spark, rows):
    constant_label_df = columns(
        spark, row_no=range(rows), a=range(rows), trip_duration=[7] * rows
    )
    fitted = fit_forest(constant_label_df, ["a"], ForestSettings(trees=9))
    assert values(fitted.predict(constant_label_df), PREDICTION) == [
        7
    ] * rows and fitted.shares == [0]


def test_deeper_trees_launch_no_extra_python_tasks(train, monkeypatch):
    def count_map_calls(depth):
        mapped_rdds.clear()
        [tree] = fit_forest(train, ["a", "b"], ForestSettings(1, depth)).model.trees
        assert len(get_leaf_ids(tree)) == 2**depth
        return len(mapped_rdds)

    def spy_map_partitions(*args, **kwargs):
        mapped_rdds.append(original_map_partitions(*args, **kwargs))
        return mapped_rdds[-1]

    mapped_rdds = []
    original_map_partitions = RDD.mapPartitionsWithIndex
    monkeypatch.setattr(RDD, "mapPartitionsWithIndex", spy_map_partitions)
    assert count_map_calls(3) == count_map_calls(1) > 0
