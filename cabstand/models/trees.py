"""Serialization and scoring of tree ensembles."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.models.routing import EMPTY_LEAF, Node, RouterChain, Tree, get_leaf_ids
from cabstand.operators.columns import numeric_columns, create_small_df
from cabstand.schema import PREDICTION
from cabstand.scratch import collect_bounded
from cabstand.sources.filesystem import SharedPath
from cabstand.sources.parquet import read_parquet, write_parquet

# The model is shipped to every task, so its size is checked on load.
MAX_MODEL_NODES = 2_000_000

# A router's lookup tables grow quadratically with the number of trees.
TREES_PER_ROUTER = 64

NODE_SCHEMA = "tree_no int, node_no long, feature string, node_value double, categories array<double>"


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive ensemble of regression trees. With ``log_target`` the sum is ln(1 + seconds)."""

    trees: list[Tree]
    log_target: bool = False

    @classmethod
    def from_nodes(
        cls, nodes_df: DataFrame, log_target: bool = False
    ) -> "TreeEnsemble":
        """Load a model from a DataFrame with one row per node; ``categories`` is optional."""
        trees = defaultdict(dict)
        for row in collect_bounded(
            nodes_df, MAX_MODEL_NODES, "nodes in a model"
        ).to_pylist():
            node = Node(row["feature"], row["node_value"], row.get("categories"))
            trees[row["tree_no"]][row["node_no"]] = node
        return cls([trees[tree_no] for tree_no in sorted(trees)], log_target)

    def to_nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per node, in the format that :meth:`from_nodes` reads."""
        rows = (
            (tree_no, node_no, *node)
            for tree_no, tree in enumerate(self.trees)
            for node_no, node in tree.items()
        )
        return create_small_df(spark, rows, NODE_SCHEMA)

    def save(self, model_dir: SharedPath) -> None:
        """Write the model to a new directory."""
        write_parquet(self.to_nodes(model_dir.spark), (model_dir / "nodes").uri)
        (model_dir / "log_target.json").create_json(self.log_target)

    @classmethod
    def load(cls, model_dir: SharedPath) -> "TreeEnsemble":
        """Load a model written by :meth:`save`."""
        nodes_df = read_parquet(model_dir.spark, (model_dir / "nodes").uri)
        return cls.from_nodes(nodes_df, (model_dir / "log_target.json").read_json())

    def tree_sum(self, df: DataFrame) -> Column:
        """Return the sum of the tree predictions for each row of ``df``.

        Features are matched by exact name and treated as missing if ``df`` has no such numeric
        column. A SQL expression for a model this large would be too long for the JVM to compile
        efficiently, so Arrow batches of only the split features are scored with NumPy.
        """
        trees = self.trees
        split_features = {node.feature for tree in trees for node in tree.values()} - {
            None
        }
        input_cols = [name for name in numeric_columns(df) if name in split_features]

        @F.arrow_udf("double")
        def sum_trees(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            return _sum_tree_predictions(trees, input_cols, batches)

        # Pad with literals to at least two arguments, so a batch is always a tuple with a row count.
        udf_args = [F.expr(f"double(`{name}`)") for name in input_cols]
        return sum_trees(*udf_args, *(F.lit(0.0) for _ in range(len(input_cols), 2)))

    def seconds(self, df: DataFrame) -> Column:
        """Return the predicted duration in seconds for each row of ``df``."""
        return F.expm1(self.tree_sum(df)) if self.log_target else self.tree_sum(df)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``pred_trip_duration``, preceded by ``pred_log`` for a log-target model."""
        if not self.log_target:
            return df.withColumn(PREDICTION, self.tree_sum(df))
        log_pred_df = df.withColumn("pred_log", self.tree_sum(df))
        return log_pred_df.withColumn(PREDICTION, F.expm1("pred_log"))


def predict_all_versions(
    models: Mapping[int, TreeEnsemble], df: DataFrame
) -> DataFrame:
    """Score ``df`` in a single scan, returning one row per input row and ``model_version``."""
    scores = F.array(
        *(
            F.struct(F.lit(version), model.seconds(df))
            for version, model in models.items()
        )
    )
    scores_type = f"array<struct<model_version: int, {PREDICTION}: double>>"
    return df.select("*", F.inline(scores.cast(scores_type)))


def _sum_tree_predictions(
    trees: Sequence[Tree],
    features: Sequence[str],
    batches: Iterator[tuple[pa.Array, ...]],
) -> Iterator[pa.Array]:
    routers = RouterChain(batched(trees, TREES_PER_ROUTER))
    values_by_tree = [
        np.array([tree.get(n, EMPTY_LEAF).value for n in get_leaf_ids(tree)])
        for tree in trees
    ]
    for batch in batches:
        columns = {
            name: array.to_numpy(zero_copy_only=False)
            for name, array in zip(features, batch)
        }
        total = np.zeros(len(batch[0]))
        for leaf_values, leaf_indices in zip(
            values_by_tree, routers.route(columns, len(total))
        ):
            total += leaf_values.take(leaf_indices)
        yield pa.array(total)
