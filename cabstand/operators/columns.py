"""Helpers for selecting, casting and reshaping columns."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StructType,
    TimestampNTZType,
)

from cabstand.functions.numbers import is_finite
from cabstand.functions.times import parse_time
from cabstand.schema import DURATION_COLUMNS, LABEL, ROW_NO

MEASURE_COLUMN = "measure"
VALUE_COLUMN = "value"


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def feature_columns(df: DataFrame, label: str = LABEL) -> list[str]:
    """Return the numeric columns, excluding the label, the row number and any that leak the label."""
    return [
        name
        for name in numeric_columns(df)
        if name not in (label, ROW_NO, *DURATION_COLUMNS)
    ]


def is_null_or_nan(df: DataFrame, name: str) -> Column:
    """Check whether a column of ``df`` is null or, for floating-point types, NaN."""
    if isinstance(df.schema[name].dataType, DoubleType | FloatType):
        return F.isnull(name) | F.isnan(name)
    return F.isnull(name)


def content_hash(df: DataFrame) -> Column:
    """Hash each row's values, skipping columns that contain maps, which Spark cannot hash."""
    return F.xxhash64(
        *(quoted(name) for name, dtype in df.dtypes if "map<" not in dtype)
    )


def with_parsed_time(df: DataFrame, name: str, strict: bool = True) -> DataFrame:
    """Parse a column as ``timestamp_ntz``. Invalid strings raise if ``strict``, else become null."""
    if isinstance(df.schema[name].dataType, TimestampNTZType):
        return df
    return df.withColumn(name, parse_time(F.col(name), strict))


def mark_categorical(df: DataFrame, cardinalities: Mapping[str, int]) -> DataFrame:
    """Mark columns encoded as 0 to cardinality - 1 as nominal features for MLlib estimators."""
    for name, cardinality in cardinalities.items():
        # MLlib only honours this metadata on double columns.
        df = df.withColumn(name, F.col(name).cast("double"))
        df = df.withMetadata(
            name, {"ml_attr": {"type": "nominal", "num_vals": cardinality}}
        )
    return df


def unpivot_measures(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to one row per finite value: the ``by`` keys, ``measure`` and ``value``.

    The statistics operators use this long format to process all columns and groups in one pass.
    """
    cast_df = df.select(*by, *(F.col(name).cast("double") for name in columns))
    return cast_df.unpivot(list(by), list(columns), MEASURE_COLUMN, VALUE_COLUMN).where(
        is_finite(F.col(VALUE_COLUMN))
    )


def series_keys(long_df: DataFrame) -> list[str]:
    """Return the key columns that identify a series in the output of :func:`unpivot_measures`."""
    return [name for name in long_df.columns if name != VALUE_COLUMN]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a run record, with known size statistics."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def complete_column_report(
    report_df: DataFrame, columns: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Add zero-count rows for columns without values and rename ``measure`` to ``column_name``."""
    names_df = create_small_df(
        report_df.sparkSession, zip(columns), f"{MEASURE_COLUMN} string"
    )
    completed_df = names_df.join(report_df, MEASURE_COLUMN, "left").fillna(
        0, list(counts)
    )
    return completed_df.withColumnRenamed(MEASURE_COLUMN, "column_name")
