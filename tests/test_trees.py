import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from cabstand.models.routing import EMPTY_LEAF, Node, Router, get_leaf_ids
from cabstand.models.trees import (
    TreeEnsemble,
    _sum_tree_predictions,
    predict_all_versions,
)
from cabstand.operators.splits import TRAIN, VALIDATION
from tests.builders import INF, NAN, columns, collect_sorted_tuples


def find_leaf_id(tree, row):
    node_id = 1
    while (node := tree.get(node_id, EMPTY_LEAF)).feature is not None:
        value = row.get(node.feature, NAN)
        node_id = 2 * node_id + (
            value in node.categories if node.categories else value > node.value
        )
    return node_id


def make_random_tree(rng, num_splits):
    tree, leaf_ids = {}, [1]
    for _ in range(num_splits):
        node_id = leaf_ids.pop(rng.integers(len(leaf_ids)))
        categories = (
            rng.choice(8, 3).astype(float).tolist() if rng.random() < 0.3 else None
        )
        threshold = float(rng.choice([-INF, 0, 1, 2.5, 4, 6, INF]))
        tree[node_id] = Node(
            str(rng.choice(["a", "b", "c", "absent"])), threshold, categories
        )
        leaf_ids += [2 * node_id, 2 * node_id + 1]
    return tree


def make_stump(feature, threshold, left, right):
    return {1: Node(feature, threshold), 2: Node(None, left), 3: Node(None, right)}


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(sizes=st.lists(st.sampled_from([0, 1, 5, 62, 63, 64, 127, 300]), max_size=4))
def test_router_matches_naive_tree_traversal(sizes):
    rng = np.random.default_rng(sizes or 0)
    trees = [make_random_tree(rng, size) for size in sizes]
    batch = {
        name: rng.choice([NAN, -INF, INF, 2.5, 0.5, *range(8)], 600) for name in "abc"
    }
    rows = [dict(zip(batch, map(float, row))) for row in zip(*batch.values())]
    for tree, leaf_indices in zip(
        trees, Router(trees).route(batch, len(rows)), strict=True
    ):
        leaf_ids = get_leaf_ids(tree)
        assert [leaf_ids[index] for index in leaf_indices] == [
            find_leaf_id(tree, row) for row in rows
        ]


def test_threshold_search_runs_once_per_value_regardless_of_tree_count(monkeypatch):
    def searchsorted_spy(thresholds, values, **kwargs):
        search_sizes.append(np.size(values))
        return original_searchsorted(thresholds, values, **kwargs)

    rng = np.random.default_rng(0)
    trees = [make_random_tree(rng, 4) for _ in range(300)]
    trees += [
        make_stump("a", threshold, 1.0, 2.0)
        for threshold in np.linspace(0, 7, 70).tolist()
    ]
    trees = [
        tree | {leaf_id: Node(None, rng.random()) for leaf_id in get_leaf_ids(tree)}
        for tree in trees
    ]
    batch = {
        name: rng.choice([NAN, -INF, INF, 2.5, 0.5, *range(8)], 600) for name in "abc"
    }
    search_sizes = []
    original_searchsorted = np.searchsorted
    monkeypatch.setattr(np, "searchsorted", searchsorted_spy)
    [predictions] = _sum_tree_predictions(
        trees, list(batch), [tuple(map(pa.array, batch.values()))]
    )

    rows = [dict(zip(batch, map(float, row))) for row in zip(*batch.values())]
    expected = [
        sum(tree[find_leaf_id(tree, row)].value for tree in trees) for row in rows
    ]
    assert predictions.to_pylist() == pytest.approx(expected, rel=1e-12)
    assert sum(search_sizes) < 1.2 * len(batch) * len(rows)


def test_missing_values_absent_columns_and_string_features_route_left(spark):
    trees = [
        make_stump("x", 2, 1, 2),
        make_stump("X", 0, 10, 20),
        make_stump("text", 0, 100, 200),
    ]
    df = columns(spark, no=[1, 2, 3, 4], x=[2, 2.1, NAN, None], text=["5"] * 4)
    scored_df = TreeEnsemble(trees).predict(df).select("no", "pred_trip_duration")
    assert collect_sorted_tuples(scored_df) == [(1, 111), (2, 112), (3, 111), (4, 111)]


def test_missing_nodes_contribute_zero_to_prediction(spark):
    models = {
        1: TreeEnsemble([{1: Node(None, 7.0), 2: Node(None, 99.0)}]),
        2: TreeEnsemble(
            [{1: Node("x", 0.0), 2: Node(None, 5.0)}, {3: Node(None, 99.0)}]
        ),
    }
    scored_df = predict_all_versions(models, columns(spark, x=[-1, 1]))
    assert collect_sorted_tuples(scored_df) == [
        (-1, 1, 7),
        (-1, 2, 5),
        (1, 1, 7),
        (1, 2, 0),
    ]
    assert predict_all_versions({}, columns(spark, x=[1])).isEmpty()


def test_model_round_trips_through_node_table(spark):
    rng = np.random.default_rng(0)
    model = TreeEnsemble([make_random_tree(rng, 20) for _ in range(12)])
    assert TreeEnsemble.from_nodes(model.to_nodes(spark)) == model
