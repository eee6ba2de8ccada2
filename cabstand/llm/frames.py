"""Helpers for adding computed columns to a DataFrame while preserving its existing columns."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabstand.llm.characters import lengths_to_offsets
from cabstand.session import get_shuffle_partitions

# Process texts in slices of about this size so that intermediate arrays stay in the CPU cache.
SLICE_BYTES = 2**18

# Tokenization uses larger slices because the encoder scans its whole word cache once per slice.
ENCODING_SLICE_BYTES = 4 * 2**20

_ROW_BYTES = 64
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(name: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def text_key(name: str) -> Column:
    """Return a 64-bit hash to shuffle in place of the text. Exact duplicates share the same key."""
    return F.xxhash64(F.coalesce(F.col(name).cast("string"), F.lit("")))


def isolate_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Add ``temp_columns``, renaming the original columns to avoid name collisions."""
    aliases = (f"_own{position}" for position in range(len(df.columns)))
    return df.select("*", *temp_columns.values()).toDF(*aliases, *temp_columns)


def restore_columns(
    isolated_df: DataFrame, df: DataFrame, **results: Column
) -> DataFrame:
    """Undo :func:`isolate_columns` and add ``results``, overwriting same-named columns of ``df``."""
    restored_columns = (
        (
            results[name.lower()].alias(name.lower())
            if name.lower() in results
            else F.col(f"_own{position}").alias(name)
        )
        for position, name in enumerate(df.columns)
    )
    existing_names = {name.lower() for name in df.columns}
    new_columns = (
        result.alias(name)
        for name, result in results.items()
        if name not in existing_names
    )
    return isolated_df.select(*restored_columns, *new_columns)


def add_text_features(
    df: DataFrame,
    text: Column,
    compute: Callable[[pa.Array], Mapping[str, ArrayLike]],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns that ``compute`` returns per slice of texts. Only the text leaves the JVM."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def compute_features(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(compute(texts[row_slice]), arrow_schema)
            for row_slice in slice_by_bytes(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    _limit_arrow_batch_size(df.sparkSession)
    # Unpack with a generator expression, or a downstream filter on a feature would rerun the UDF.
    features_df = isolate_columns(df, _text=text).select(
        "*", F.inline(F.array(compute_features("_text")))
    )
    return restore_columns(
        features_df, df, **{name: F.col(name) for name in schema.names}
    )


def map_slices(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Mapping[str, ArrayLike]],
    schema_ddl: str,
    sized_by: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute`` to each slice of ``df`` and return the resulting rows."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch[sized_by], size):
                yield pa.record_batch(compute(batch[row_slice]), arrow_schema)

    return map_batches(df, process_batches, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` over batches of a few megabytes."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_by_bytes(
    rows: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES
) -> list[slice]:
    """Split an array of texts or lists into slices of about ``size`` bytes, at row boundaries."""
    cumulative_bytes = np.cumsum(_estimate_row_bytes(rows) + _ROW_BYTES, dtype=np.int64)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(cumulative_bytes // size)) + 1).tolist(),
        len(rows),
    ]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def repartition_single_file(df: DataFrame) -> DataFrame:
    """Repartition single-file input, which may have one row group and so run as a single task."""
    if len(df.inputFiles()) != 1:
        return df
    return df.repartition(get_shuffle_partitions(df.sparkSession))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small size limit for Arrow batches sent to Python, unless one is already configured.

    Each batch has several off-heap copies, and text data fills the default limit of 64 MB.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "3m")


def _estimate_row_bytes(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if not pa.types.is_list(rows.type):
        return pc.binary_length(rows).to_numpy()
    lengths = pc.list_value_length(rows).to_numpy()
    values = pc.list_flatten(rows)
    if pa.types.is_primitive(values.type):
        return lengths * values.type.byte_width
    return np.diff(
        lengths_to_offsets(_estimate_row_bytes(values))[lengths_to_offsets(lengths)]
    )
