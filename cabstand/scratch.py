"""Helpers for materializing intermediate results and collecting small ones to the driver.

All data is written under the shared folder set by ``spark.checkpoint.dir``, so it
survives executor loss.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cabstand.sources.filesystem import ManagedFolder, SharedPath

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cabstand-"))
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Configure ``checkpoint()`` to use the shared folder, unless Spark did so at startup."""
    folder = get_checkpoint_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder, deleted when its scope (or else the application) exits."""
    folder = ManagedFolder(SharedPath(spark, get_checkpoint_folder(spark)), purpose)
    if (scope := _scoped_folders.get()) is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so long runs do not accumulate them."""
    folders = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    Unlike caching, this truncates the lineage and freezes values that depend on row order. It also
    gives the planner accurate size statistics, so joins broadcast the table only if it is small.
    """
    path = f"{create_scratch_folder(df.sparkSession, 'table')}/rows"
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it has more than ``max_rows`` rows."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``df``, raising a ValueError that names ``description`` if over ``max_rows``."""
    table = collect_if_small(df, max_rows)
    if table is None:
        raise ValueError(f"expected at most {max_rows} {description}")
    return table
