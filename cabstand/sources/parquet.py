"""Read and write partitioned and unpartitioned Parquet tables."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from cabstand.operators.columns import quoted, create_small_df
from cabstand.operators.skew import GroupSizes, repartition_salted
from cabstand.sources.filesystem import SharedPath

# The schema is saved because partition paths are untyped and empty partitioned tables lack files.
SCHEMA_FILE = "_schema.json"

MAX_ROWS_PER_FILE = 1_000_000


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    overwrite: bool = False,
    largest: GroupSizes | None = None,
) -> None:
    """Write a Parquet table. Overwriting replaces all partitions, even those absent from ``df``.

    Without ``overwrite``, a partitioned table is appended to and an unpartitioned table must not
    exist yet. Passing the sizes of the ``largest`` partitions avoids an extra pass over ``df``.
    """
    mode = "overwrite" if overwrite else "append" if partition_by else "errorifexists"
    if mode == "append":
        check_schema(df, path)
    writer = partitioned_writer(df, partition_by, largest) if partition_by else df.write
    writer.mode(mode).option("partitionOverwriteMode", "static").parquet(path)
    save_schema_if_absent(df.sparkSession, path, df.schema)


def clear_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Overwrite ``path`` with an empty table that has the given schema and no data files."""
    # An empty partitioned write creates no data files, so its columns need not match the schema.
    empty_df = create_small_df(spark, [], "folder int, value int")
    writer = empty_df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("folder").parquet(path)
    save_schema_if_absent(spark, path, schema)


def partitioned_writer(
    df: DataFrame, partition_by: Sequence[str], largest: GroupSizes | None = None
) -> DataFrameWriter:
    """Return a writer that emits one file per small partition and salts the skewed ones."""
    writer = repartition_salted(df, partition_by, largest).write.partitionBy(
        *partition_by
    )
    return writer.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)


def save_schema_if_absent(spark: SparkSession, path: str, schema: StructType) -> None:
    """Save the schema of the table at ``path``, unless one is already saved."""
    (SharedPath(spark, path) / SCHEMA_FILE).create_json(schema.jsonValue())


def load_saved_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the schema saved with the table at ``path``, if any."""
    schema_path = SharedPath(spark, path) / SCHEMA_FILE
    return (
        StructType.fromJson(schema_path.read_json()) if schema_path.exists() else None
    )


def check_schema(df: DataFrame, path: str) -> None:
    """Raise if ``df`` differs from the saved schema, as readers would drop or misread columns."""
    if saved_schema := load_saved_schema(df.sparkSession, path):
        expected = {
            (field.name, field.dataType.simpleString()) for field in saved_schema
        }
        if mismatched := sorted(expected ^ set(df.dtypes)):
            raise ValueError(f"columns differ from those of {path}: {mismatched}")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file, directory or glob, using the saved column order and types if present.

    A glob over a table's partition directories preserves the partition columns.
    """
    reader = spark.read
    base_path = re.sub(r"/[^/]*[*?\[{].*", "", path)
    if base_path != path:
        reader = reader.option("basePath", base_path)
    schema = load_saved_schema(spark, base_path)
    if schema is None:
        return reader.parquet(path)
    return reader.schema(schema).parquet(path).select(*map(quoted, schema.names))
