"""Model registry: track training runs, register model versions and load imported node tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.models.forest import Forest
from cabstand.models.linear import LinearModel
from cabstand.models.trees import TreeEnsemble
from cabstand.operators.columns import create_small_df
from cabstand.scratch import collect_bounded
from cabstand.sources.filesystem import SharedPath
from cabstand.sources.parquet import read_parquet, write_parquet

Model = TreeEnsemble | LinearModel | Forest

MAX_VERSIONS = 1000

_MODEL_TYPES = {model_cls.__name__: model_cls for model_cls in get_args(Model)}

RUN_SCHEMA = (
    "run_id string, experiment string, model string, nrows long, train_rows long,"
    " validation_rows long, num_features int, n_estimators int, learning_rate double,"
    " num_leaves int, best_round int, rmse double, validation_start timestamp_ntz"
)


class RunRecord(NamedTuple):
    """Metadata for one training run. Fields that do not apply to its model or split type are None."""

    run_id: str
    experiment: str
    model: str
    nrows: int
    train_rows: int
    validation_rows: int
    num_features: int
    n_estimators: int | None = None
    learning_rate: float | None = None
    num_leaves: int | None = None
    best_round: int | None = None
    rmse: float | None = None
    validation_start: datetime | None = None


@dataclass(frozen=True)
class ModelRegistry:
    """A file-based registry holding one model per run, a run log and versions of named models."""

    spark: SparkSession
    path: str

    def save_run(
        self,
        record: RunRecord,
        model: Model,
        features: Sequence[str],
        hubs_id: str | None = None,
    ) -> None:
        """Save a run's model and feature list, then append the run to the log.

        For a model with hub features, ``hubs_id`` identifies the hubs it was trained with.
        """
        model.save(self._folder("runs") / record.run_id)
        metadata = {
            "kind": type(model).__name__,
            "features": list(features),
            "hubs": hubs_id,
        }
        self._description(record.run_id).create_json(metadata)
        # Write each log entry to its own directory so that concurrent runs do not conflict.
        entry_dir = self._folder("log") / record.run_id
        write_parquet(create_small_df(self.spark, [record], RUN_SCHEMA), entry_dir.uri)

    def runs(self, experiment: str | None = None) -> DataFrame:
        """Return the run log, optionally filtered to one experiment."""
        reader = self.spark.read.schema(RUN_SCHEMA).option("recursiveFileLookup", True)
        runs_df = reader.parquet(self._folder("log").uri)
        return (
            runs_df.filter(F.col("experiment") == experiment) if experiment else runs_df
        )

    def register(self, name: str, run_id: str) -> int:
        """Register a run's model as the next version of ``name`` and return the version number."""
        version = max(self.versions(name), default=0) + 1
        while not self._version_file(name, version).create_json(run_id):
            version += 1
        return version

    def versions(self, name: str) -> list[int]:
        """List the registered versions of a model, oldest first."""
        filenames = (self._folder("models") / name).names()
        return sorted(
            int(filename.removesuffix(".json"))
            for filename in filenames
            if filename.endswith(".json")
        )

    def run_id(self, uri: str) -> str:
        """Resolve ``runs:/<id>`` or ``models:/<name>/<version or latest>`` to a run id."""
        match uri.removesuffix("/model").split("/"):
            case ["runs:", run_id] if self._description(run_id).exists():
                return run_id
            case ["models:", name, "latest"] if versions := self.versions(name):
                return self._version_file(name, versions[-1]).read_json()
            case ["models:", name, version] if version in map(str, self.versions(name)):
                return self._version_file(name, int(version)).read_json()
        raise LookupError(f"no model {uri} in {self.path}")

    def features(self, uri: str) -> list[str]:
        """Return the features a model was trained on."""
        return self._description(self.run_id(uri)).read_json()["features"]

    def load(self, uri: str) -> Model:
        """Load the model for a run or registered version."""
        run_id = self.run_id(uri)
        model_cls = _MODEL_TYPES[self._description(run_id).read_json()["kind"]]
        return model_cls.load(self._folder("runs") / run_id)

    def hubs_path(self, hubs_id: str) -> str:
        """Return the storage path for a set of fitted hubs."""
        return (self._folder("hubs") / hubs_id).uri

    def hubs_of(self, uri: str) -> str | None:
        """Return the path of the hubs a model was trained with, or None if it has no hub features."""
        hubs_id = self._description(self.run_id(uri)).read_json()["hubs"]
        return hubs_id and self.hubs_path(hubs_id)

    def _description(self, run_id: str) -> SharedPath:
        return self._folder("runs") / run_id / "model.json"

    def _version_file(self, name: str, version: int) -> SharedPath:
        return self._folder("models") / name / f"{version}.json"

    def _folder(self, name: str) -> SharedPath:
        return SharedPath(self.spark, self.path) / name


def is_model_uri(version: int | str | None) -> bool:
    """Return whether ``version`` is a registry URI rather than a version number in a node table."""
    return isinstance(version, str) and ":/" in version


def load_model(
    spark: SparkSession, path: str, version: int | str | None = None
) -> Model:
    """Load a model from a registry by URI, or from a versioned node table by version number.

    If ``version`` is omitted, the highest version in the table is loaded.
    """
    if is_model_uri(version):
        return ModelRegistry(spark, path).load(version)
    if (SharedPath(spark, path) / "runs").exists():
        raise LookupError(
            f"{path} is a registry; name a model in it by runs:/ or models:/ URI"
        )
    nodes_df = read_parquet(spark, path)
    if version is None:
        [version] = nodes_df.agg(F.max("model_version")).first()
    model = TreeEnsemble.from_nodes(nodes_df.filter(F.col("model_version") == version))
    if not model.trees:
        raise LookupError(f"no model version {version} in {path}")
    return model


def load_all_versions(spark: SparkSession, path: str) -> dict[int, TreeEnsemble]:
    """Load every model in a versioned node table, keyed by version."""
    nodes_df = read_parquet(spark, path)
    versions = collect_bounded(
        nodes_df.select("model_version").distinct(), MAX_VERSIONS, "versions"
    )
    return {
        version: TreeEnsemble.from_nodes(
            nodes_df.filter(F.col("model_version") == version)
        )
        for version in sorted(versions["model_version"].to_pylist())
    }
