"""Sorting and row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.operators.columns import content_hash, create_small_df
from cabstand.schema import PICKUP_TIME, ROW_NO
from cabstand.scratch import materialize
from cabstand.session import get_shuffle_partitions

# monotonically_increasing_id stores the row position within a partition in its lowest 33 bits.
POSITION_MASK = 2**33 - 1


class NumberedRows(NamedTuple):
    """Rows with a consecutive ``row_no`` from 1 to ``total``."""

    rows: DataFrame
    total: int


def time_sort_keys(df: DataFrame, time_column: str = PICKUP_TIME) -> list[Column]:
    """Return sort keys for time, then id, with nulls last. Missing columns are skipped."""
    return [
        F.asc_nulls_last(name) for name in (time_column, "id") if name in df.columns
    ]


def number_rows(df: DataFrame, order_by: Sequence[Column]) -> NumberedRows:
    """Assign global row numbers in the given order, regardless of input partitioning.

    Rows are range-partitioned, numbered within each partition, and offset by the row count of the
    preceding partitions. Ties are broken by content hash and then by source partition id, which
    spreads large numbers of duplicate rows across tasks.
    """
    sort_keys = [*order_by, F.col("_content"), F.col("_origin")]
    # Duplicates compress very well, so size-based coalescing would merge their partitions again.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sorted_df = materialize(
        df.withColumns(
            {"_content": content_hash(df), "_origin": F.spark_partition_id()}
        )
        .repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id()
            .bitwiseAND(POSITION_MASK)
            .alias("_position"),
        )
    )
    # Safe to collect: one row per shuffle partition, regardless of input size.
    partition_sizes = dict(sorted(sorted_df.groupBy("_part").count().collect()))
    *offsets, total = accumulate(partition_sizes.values(), initial=0)
    offsets_df = create_small_df(
        df.sparkSession, zip(partition_sizes, offsets), "_part int, _start long"
    )
    row_no = (F.col("_start") + F.col("_position") + 1).alias(ROW_NO)
    return NumberedRows(
        sorted_df.join(F.broadcast(offsets_df), "_part").select(row_no, *df.columns),
        total,
    )


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows in order, numbered from 1. Each task emits at most ``n`` rows."""
    top_df = df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.withColumn(
        rank_column, (F.monotonically_increasing_id() + 1).cast("int")
    )
