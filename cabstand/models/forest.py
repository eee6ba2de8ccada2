"""Random forests for trip duration.

Trees are grown in parallel, one Spark job per level, from histograms aggregated across partitions.
MLlib's random forest uses the same approach but stores a weight and a node id per row and tree,
which for 200 trees is many times the size of the training data.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.models.blocks import Tests
from cabstand.models.bootstrap import CachedTable, bootstrap_histograms
from cabstand.models.histograms import bin_table
from cabstand.models.routing import Node, Tree
from cabstand.models.tree_growth import Split, best_splits, leaf_values
from cabstand.models.trees import TreeEnsemble
from cabstand.operators.columns import create_small_df
from cabstand.operators.splits import SEED
from cabstand.schema import LABEL, PREDICTION
from cabstand.sources.filesystem import SharedPath

# Memory budget per job. Trees are batched so that their deepest-level histograms fit within it.
HISTOGRAM_MEGABYTES = 64

_BYTES_PER_BIN = 16


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each extra level doubles the histogram data tasks exchange."""

    trees: int = 200
    max_depth: int = 7
    max_bins: int = 64
    seed: int = SEED

    def __post_init__(self) -> None:
        if not (self.trees >= 1 and 0 <= self.max_depth <= 30 and self.max_bins >= 2):
            raise ValueError(f"unusable settings: {self}")


@dataclass(frozen=True)
class Forest:
    """A fitted random forest with its feature names and gain-based importances (``shares``)."""

    model: TreeEnsemble
    features: Sequence[str]
    shares: Sequence[float]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``pred_trip_duration``, the mean prediction across trees."""
        features_df = df.selectExpr(
            *(f"double(`{name}`) AS `{name}`" for name in self.features)
        )
        return df.withColumn(
            PREDICTION, self.model.tree_sum(features_df) / len(self.model.trees)
        )

    def save(self, model_dir: SharedPath) -> None:
        """Save the model to a new directory."""
        self.model.save(model_dir)
        (model_dir / "features.json").create_json(list(self.features))
        (model_dir / "shares.json").create_json(list(self.shares))

    @classmethod
    def load(cls, model_dir: SharedPath) -> "Forest":
        """Load a model written by :meth:`save`."""
        metadata = (
            (model_dir / name).read_json() for name in ("features.json", "shares.json")
        )
        return cls(TreeEnsemble.load(model_dir), *metadata)

    def importances(self, spark: SparkSession) -> DataFrame:
        """Rank features by their mean share of each tree's reduction in squared error."""
        feature_importances = zip(self.features, self.shares)
        ranked = enumerate(
            sorted(feature_importances, key=lambda item: (-item[1], item[0])), start=1
        )
        rows = [(name, importance, rank) for rank, (name, importance) in ranked]
        return create_small_df(
            spark, rows, "feature string, importance double, rank_no int"
        )


def fit_forest(
    train_df: DataFrame,
    features: Sequence[str],
    settings: ForestSettings = ForestSettings(),
    label: str = LABEL,
) -> Forest:
    """Fit a random forest on the training split.

    Each tree is trained on its own bootstrap sample, and all features are considered at every split.
    """
    binned = bin_table(
        train_df, features, (), F.col(label), F.lit(True), settings.max_bins
    )
    if not binned:
        raise ValueError("a forest needs a feature and labelled rows")
    deepest_level_bins = (
        2 ** max(settings.max_depth - 1, 0) * len(features) * settings.max_bins
    )
    batch_size = max(
        HISTOGRAM_MEGABYTES * 2**20 // (deepest_level_bins * _BYTES_PER_BIN), 1
    )

    trees, importances = [], np.zeros(len(features))
    table = CachedTable.of(train_df.sparkSession, binned)
    try:
        for tree_ids in batched(range(settings.trees), batch_size):
            for tree, gains in _grow_trees(table, tree_ids, settings):
                trees.append(tree)
                importances += gains / (gains.sum() or 1)
    finally:
        table.pieces.unpersist()
    return Forest(
        TreeEnsemble(trees),
        list(features),
        (importances / (importances.sum() or 1)).tolist(),
    )


def _grow_trees(
    table: CachedTable, tree_ids: Sequence[int], settings: ForestSettings
) -> list[tuple[Tree, np.ndarray]]:
    """Grow a batch of trees and return each with its per-feature gain.

    Only the smaller child of each split is aggregated; its sibling uses histogram subtraction.
    """
    features = np.arange(len(table.bins))
    is_categorical = np.zeros(len(table.bins), bool)
    splits_by_tree = {tree_id: {} for tree_id in tree_ids}
    conditions = {tree_id: {} for tree_id in tree_ids}
    requests = {tree_id: (conditions[tree_id], [1]) for tree_id in tree_ids}
    while current_requests := requests:
        requests = {}
        for tree_id, histograms in bootstrap_histograms(
            table, current_requests, settings.seed
        ):
            splits, (_, nodes) = splits_by_tree[tree_id], current_requests[tree_id]
            if splits:
                sibling_histograms = (
                    np.stack([splits[node // 2].histogram for node in nodes])
                    - histograms
                )
                nodes, histograms = nodes + [n ^ 1 for n in nodes], np.concatenate(
                    [histograms, sibling_histograms]
                )
            splits |= zip(
                nodes, best_splits(histograms, features, is_categorical, min_rows=1)
            )

            depth = nodes[0].bit_length()
            parents = [
                n for n in nodes if splits[n].gain > 0 and depth <= settings.max_depth
            ]
            conditions[tree_id] |= {node: splits[node].test for node in parents}
            if parents and depth < settings.max_depth:
                smaller_children = [
                    2 * node + int(splits[node].side_rows.argmin()) for node in parents
                ]
                requests[tree_id] = conditions[tree_id], smaller_children
    return [
        _finalize_tree(table, splits_by_tree[tree_id], conditions[tree_id])
        for tree_id in tree_ids
    ]


def _finalize_tree(
    table: CachedTable, splits: Mapping[int, Split], conditions: Tests
) -> tuple[Tree, np.ndarray]:
    """Return a tree that splits on raw values, and each feature's reduction in squared error."""
    label_sum, row_count = splits[1].histogram[:, 0].sum(axis=1).tolist()
    leaf_means = (
        leaf_values(splits, conditions, rate=1.0)
        if conditions
        else {1: label_sum / max(row_count, 1)}
    )
    tree = {
        leaf: Node(None, mean + table.mean_label) for leaf, mean in leaf_means.items()
    }
    gains = np.zeros(len(table.bins))
    for node, (feature, right_bins) in conditions.items():
        tree[node] = table.bins[feature].as_node(right_bins)
        gains[feature] += splits[node].gain
    return tree, gains
